"""Shared helpers for the text operators: input preparation, batch slicing and word tokenization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.llm.arrays import cut_rows, lengths_to_offsets
from codeloom.plans.sizing import estimated_bytes, use_all_cores

SLICE_BYTES = 2 << 20
# A row counts as at least this many bytes, which bounds the per-row arrays of a slice too.
ROW_BYTES = 1 << 10


class Words(NamedTuple):
    """Dictionary-encoded texts: a vocabulary of distinct words, and each text as indices into it."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.codes
        ]

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the characters and offsets of the vocabulary words, each followed by one space."""
        joined = " ".join([*self.vocabulary.to_numpy(False), ""])
        lengths = pc.utf8_length(self.vocabulary).to_numpy()
        return np.frombuffer(joined.encode("utf-32-le"), "<U1"), lengths_to_offsets(
            lengths + 1
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(trimmed)
    # Arrow splits a blank text into one empty word, which must not be counted.
    counts = pc.list_value_length(word_lists).to_numpy() - (
        pc.binary_length(trimmed).to_numpy() == 0
    )
    words = word_lists.flatten()
    if not counts.all():
        words = words.filter(pc.not_equal(words, ""))
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp),
        lengths_to_offsets(counts),
    )


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches so that task memory scales with ``SLICE_BYTES`` or the longest ``text``."""
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), ROW_BYTES)
        for start, end in cut_rows(lengths_to_offsets(sizes), SLICE_BYTES):
            yield batch[start:end]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to use all cores. A large one is returned unchanged."""
    return use_all_cores(df, estimated_bytes(df))


def text_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text``."""
    return repartition_if_small(docs).select(doc_id(), sanitized_text())


def unpack_doc_with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct. Where ``text`` is not null, replace the text and recompute ``n_chars``."""
    doc = F.col("doc").withField("text", F.coalesce("new_text", "doc.text"))
    doc_schema = docs.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        doc = doc.withField("n_chars", F.coalesce(length, "doc.n_chars"))
    return (
        docs.select("doc", text.alias("new_text"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )
