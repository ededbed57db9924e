"""Encode and decode a corpus with a byte-level BPE vocabulary in the ``tokenizers`` format.

The library is used only for normalisation and pre-tokenization, so that its Unicode rules apply
exactly. Merges use segment trees, and decoding looks up and concatenates tokens. There is no
shuffle, and only the tokenizer file is broadcast.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from codeloom.llm.arrays import (
    as_lists,
    as_packed_ids,
    cut_rows,
    flat_values,
    lengths_to_offsets,
)
from codeloom.llm.merge_trees import GAP, MergeTable
from codeloom.llm.pieces import CachedPieceEncoder, load_tokenizer, cache_per_worker
from codeloom.llm.texts import text_rows, text_slices

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
# Each added token is replaced by a single placeholder character outside the byte-level alphabet.
_FIRST_PLACEHOLDER = 0x200


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row, without adding special tokens.

    Null or empty texts produce no tokens, and texts are never truncated. Identical pairs merge
    leftmost first. Duplicate rows and null ids are kept; empty input returns no rows.
    """
    get_codec = cache_per_worker(docs.sparkSession, tokenizer_path, Codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, offsets = get_codec().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "token_ids": as_lists(ids, offsets),
                }
            )

    return text_rows(docs).mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, token_ids array<int>"
    )


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``, including special tokens.

    Null lists are treated as empty; null and unknown ids are skipped. If the tokenizer has no
    decoder, the raw tokens are joined with spaces.
    """
    get_codec = cache_per_worker(encoded_df.sparkSession, tokenizer_path, Codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in cut_rows(batch["token_ids"].offsets.to_numpy(), 1 << 20):
                chunk = batch[start:end]
                text = get_codec().decode(*flat_values(chunk["token_ids"]))
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": text})

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id)", "cast(array_compact(token_ids) AS array<int>) AS token_ids"
    )
    return ids_df.mapInArrow(decode, "doc_id bigint, text string")


def round_trip(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Encode and decode in one pass, returning the :func:`encode_texts` columns plus ``decoded``.

    If ``packed`` is set, each row's ids are one binary value of little-endian unsigned 32-bit integers.
    """
    get_codec = cache_per_worker(docs.sparkSession, tokenizer_path, Codec)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, offsets = get_codec().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "token_ids": (
                        as_packed_ids(ids, offsets)
                        if packed
                        else as_lists(ids, offsets)
                    ),
                    "decoded": get_codec().decode(ids, offsets),
                }
            )

    schema = f"doc_id bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return text_rows(docs).mapInArrow(encode_and_decode, schema)


class Codec:
    """Batch encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        _check_supported(config)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._inner_symbol, self._last_symbol = (
            np.array(
                [
                    *(
                        vocab.get(chr(c) + suffix, GAP)
                        for c in range(_FIRST_PLACEHOLDER)
                    ),
                    *added_tokens.values(),
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._stand_ins = {
            token: chr(_FIRST_PLACEHOLDER + index)
            for index, token in enumerate(added_tokens)
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._split_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._memo = CachedPieceEncoder(tokenizer, self._encode_pieces)

        self._restores_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: self._spell(token)
            for token, token_id in (vocab | added_tokens).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into flat token ids and per-text offsets."""
        return self._memo.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids into text."""
        tokens = self._spellings.take(
            np.minimum(ids.astype(np.uint32), len(self._spellings) - 1)
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        if not self._restores_bytes:
            return pc.binary_join(as_lists(tokens, offsets), b" ").view(pa.string())
        joined = pc.binary_join(as_lists(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _spell(self, token: str) -> bytes:
        if self._restores_bytes and all(
            character in _CHAR_TO_BYTE for character in token
        ):
            return bytes(map(_CHAR_TO_BYTE.get, token))
        return token.encode()

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        words, piece_offsets = [], [0]
        for piece in pieces:
            for part in self._split_added(piece):
                if part in self._stand_ins:
                    words.append(self._stand_ins[part])
                else:
                    words += [
                        word for word, _ in self._split_words(self._normalise(part))
                    ]
            piece_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_symbol[code_points]
        symbols[offsets[1:] - 1] = self._last_symbol[code_points[offsets[1:] - 1]]
        in_vocab = symbols != GAP
        ids, id_offsets = self._merges.apply(
            symbols[in_vocab], lengths_to_offsets(in_vocab)[offsets]
        )
        return as_lists(ids, id_offsets[piece_offsets])


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += [
        name
        for token in config["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    ]
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
    steps = [
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1],
        config["decoder"] or {"type": "ByteLevel"},
    ]
    if model["type"] != "BPE" or any(step.get("type") != "ByteLevel" for step in steps):
        raise ValueError("only byte-level BPE tokenizers are supported")
