"""Cache token ids so that each distinct piece of text is tokenised once.

Tokenizers that pre-tokenise into words never merge across word boundaries. Texts are split at
those boundaries, and each worker keeps a size-bounded cache of the token ids for each piece.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from codeloom.llm.arrays import as_strings, flat_bytes, flat_values

MEMO_BYTES = 40 << 20

# Covers every kind of split boundary.
_PROBE_TEXT = "It's a.b, c  d.\n\ne\tf \n g, 12 3é (h) i.'s j!\r\nk... "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker[T](
    spark: SparkSession, path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a getter that calls ``factory`` on its contents once per worker process."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            # Spark allocates one core per task, so disable the library's own threading.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_create


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachedPieceEncoder:
    """Text encoder that calls ``encode_pieces`` only on cache misses.

    If splitting would change the ids that ``tokenizer`` produces, each text is treated as a single piece.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_pieces: Callable[[list[str]], pa.ListArray]
    ):
        self._encode_pieces = encode_pieces
        self._may_cut = _is_split_invariant(tokenizer)
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets into them."""
        data, offsets = flat_bytes(texts)
        split_offsets = _cuts(data, offsets) if self._may_cut else offsets
        pieces = as_strings(data, split_offsets).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)
        ids, id_offsets = flat_values(
            self._ids.take(cache_indices).take(pieces.indices)
        )
        return ids, id_offsets[np.searchsorted(split_offsets, offsets)]

    def _remember(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Encode and cache any missing pieces, then return the cache index of each piece."""
        while len(self._pieces) and self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Evict the newer half, since common words tend to be cached early.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        input_indices = pc.index_in(self._pieces, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        if len(miss_indices):
            cache_indices[miss_indices] = len(self._pieces) + np.arange(
                len(miss_indices)
            )
            new_pieces = distinct_pieces.take(miss_indices)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_pieces(new_pieces.to_numpy(False).tolist())]
            )
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return cache_indices


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, where whitespace begins, and between an ASCII letter and a comma or period."""
    may_be_space = data <= ord(" ")
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    may_be_space[1:] |= data[:-1] == 0xC2
    may_be_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    lowercased = data[:-1] | 0x20
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~may_be_space[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= (
        (lowercased >= ord("a"))
        & (lowercased <= ord("z"))
        & ((next_bytes == ord(",")) | (next_bytes == ord(".")))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_split_invariant(tokenizer: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " x ".join([_PROBE_TEXT, *added_tokens, ""])
    data, offsets = flat_bytes(pa.array([probe]))
    texts = [probe, *as_strings(data, _cuts(data, offsets)).to_pylist()]
    unsplit_ids, *ids_per_piece = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    return unsplit_ids == [
        token_id for piece_ids in ids_per_piece for token_id in piece_ids
    ]
