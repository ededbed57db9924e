"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share hash functions and are
stored slot by slot, one bit per language, so one lookup returns all languages that contain an
n-gram. A text is assigned the language with the most hits after correcting for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.llm.arrays import row_numbers, row_sums, mix64
from codeloom.llm.texts import (
    Words,
    split_words,
    repartition_if_small,
    text_rows,
    text_slices,
    sanitized_text,
)
from codeloom.plans.grouping import summarise
from codeloom.plans.staging import stage

UNDETERMINED = "und"
MAX_LANGUAGES = 512
LONGEST_NGRAM = 4
# An n-gram's slots are three 21-bit fields of its hash, so the filter takes 2 MB per 8 languages.
SLOT_BITS = 21
_SLOT_SHIFTS = (0, SLOT_BITS, 2 * SLOT_BITS)
_LAST_SLOT = (1 << SLOT_BITS) - 1


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters. Bit ``n % 8`` of ``masks[n // 8, slot]`` stores that slot for language n."""

    languages: list[str]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        set_bit_counts = [
            np.count_nonzero(self.masks[n // 8] & 1 << n % 8)
            for n in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / self.masks.shape[1]) ** len(_SLOT_SHIFTS)


def fit_language_filter(
    labelled_df: DataFrame, min_share: float = 1e-6, min_ratio: float = 0.25
) -> LanguageFilter:
    """Fit the Bloom filters on the n-grams of all rows with a non-null ``text`` and ``lang``.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_share``, and at least ``min_ratio`` times that in any other language. This keeps quoted
    foreign text and larger corpora from saturating the filter. Rows are not deduplicated.
    """
    texts = repartition_if_small(labelled_df.filter("lang IS NOT NULL")).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, ngram bigint, count bigint"
    )
    counts = stage(summarise(partial_counts, ["ngram", "lang"], "sum(count) AS count"))
    totals = (
        summarise(counts, ["lang"], "sum(count) AS total")
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in totals]
    masks = np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8)
    if not languages:
        return LanguageFilter(languages, masks)

    indexed_df = counts.withColumn(
        "number", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    )
    shares = indexed_df.withColumn(
        "share", F.col("count") / F.get(F.lit([row.total for row in totals]), "number")
    )
    typical_ngrams = shares.selectExpr(
        "*", "max(share) OVER (PARTITION BY ngram) AS top_share"
    ).filter(f"share >= {min_share} AND share >= {min_ratio} * top_share")
    slot_exprs = ", ".join(
        f"shiftright(ngram, {shift}) & {_LAST_SLOT}" for shift in _SLOT_SHIFTS
    )
    bits = typical_ngrams.selectExpr(
        "number", f"explode(array({slot_exprs})) AS slot"
    ).selectExpr(
        f"(shiftleft(number DIV 8, {SLOT_BITS}) + slot) * 8 + number % 8 AS bit"
    )
    # The driver collects at most one row per 64 bits of the filter, regardless of corpus size.
    mask_words = summarise(
        bits, ["bit DIV 64 AS place"], "bit_or(shiftleft(1L, int(bit % 64))) AS bits"
    ).toArrow()
    masks.ravel().view("<i8")[mask_words["place"].to_numpy()] = mask_words[
        "bits"
    ].to_numpy()
    return LanguageFilter(languages, masks)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's corrected n-gram hit rate) for each row.

    Predictions use only the text, without truncation. Texts that are null or have no letters get
    ``und`` and 0, as do all texts if the model has no languages. Ties go to the language that sorts
    first. Duplicate rows and null ids are kept; empty input returns no rows.
    """
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(model.masks)
    labels = pa.array([UNDETERMINED, *model.languages])
    fp_rates = model.false_positive_rates()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            totals, *hits = _count_hits(
                batch["text"], broadcast_masks.value, len(fp_rates)
            )
            corrected_rates = [
                (n / np.maximum(totals, 1) - rate) / (1 - rate)
                for n, rate in zip(hits, fp_rates)
            ]
            scores = np.array([np.where(totals > 0, -np.inf, 0.0), *corrected_rates])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(scores.argmax(axis=0)),
                    "score": scores.max(axis=0).clip(0, 1),
                }
            )

    return text_rows(docs).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def _ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram hashes of the distinct words and their per-word offsets.

    Non-letters are treated as spaces, which may appear only at the start or end of an n-gram.
    """
    characters, offsets = words.characters()
    is_letter = np.append(False, np.strings.isalpha(characters))
    codes = np.append(np.uint64(0), characters.view(np.uint32)) * is_letter + np.uint64(
        1
    )
    hashes = mix64(codes)
    has_letter = is_letter
    no_inner_space = np.ones(len(codes), bool)
    for length in range(1, LONGEST_NGRAM + 1):
        starts = np.flatnonzero(has_letter & no_inner_space)
        yield hashes[starts].view(np.int64), np.searchsorted(starts, offsets)
        no_inner_space = (
            no_inner_space[:-1] & is_letter[length - 1 : -1]
            if length > 1
            else no_inner_space[:-1]
        )
        hashes = mix64(hashes[:-1] + codes[length:])
        has_letter = has_letter[:-1] | is_letter[length:]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_language = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for batch in text_slices(by_language):
        words = split_words(pc.utf8_lower(batch["text"]))
        word_counts = np.bincount(words.codes)
        for hashes, offsets in _ngrams(words):
            ngrams = pa.array(hashes).dictionary_encode()
            counts = np.bincount(
                ngrams.indices.to_numpy(), word_counts[row_numbers(offsets)]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(batch["lang"][0], len(counts)),
                    "ngram": ngrams.dictionary,
                    "count": counts,
                }
            )


def _count_hits(
    texts: pa.Array, masks: np.ndarray, num_languages: int
) -> list[np.ndarray]:
    """Return the n-gram count of each text, followed by its hit count for each language."""
    words = split_words(pc.utf8_lower(texts))
    counts_per_word = np.zeros((1 + num_languages, len(words.vocabulary)), np.int64)
    for hashes, offsets in _ngrams(words):
        hit_masks = np.bitwise_and.reduce(
            [masks.take(hashes >> shift & _LAST_SLOT, 1) for shift in _SLOT_SHIFTS]
        )
        counts_per_word[0] += np.diff(offsets)
        for lang_index in range(num_languages):
            counts_per_word[1 + lang_index] += row_sums(
                hit_masks[lang_index // 8] >> lang_index % 8 & 1, offsets
            )
    return [row_sums(counts[words.codes], words.offsets) for counts in counts_per_word]
