"""Detect personal data with fixed rules, then bootstrap from the matches to find identifiers the rules miss.

An *instance* is a distinct rule match or identifier-like token. A *pattern* is the one or two
words before a mention, or the two after it. Rule matches are the seeds. Each iteration scores a
pattern by the confidence-weighted fraction of its instances that are known. High-confidence patterns
propagate their score to their other instances, which become seeds for the next iteration.

Only *specific* patterns are used: those adjacent to an identifier in a large enough fraction of
their occurrences in the corpus. "reach me at" is specific and "the" is not, however many seeds
follow it. The graph stores only hashes, so no personal data is written to intermediate tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.llm.arrays import as_strings, flat_bytes, row_numbers, mix64
from codeloom.llm.mentions import RULE_CHARACTERS, RULES, find_mentions, rule_matches
from codeloom.llm.shared_ids import with_findings
from codeloom.llm.texts import (
    doc_id,
    split_words,
    text_rows,
    text_slices,
    sanitized_text,
    unpack_doc_with_text,
)
from codeloom.plans.grouping import summarise
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage, stage_measured

DISCOVERED_KIND = "identifier"
KINDS = (*RULES, DISCOVERED_KIND)
CONTEXT_CHARACTERS = 64
# Size in 64-bit words of the bitmap that prefilters phrases before counting: 4 MB regardless of corpus size.
PREFILTER_WORDS = 1 << 19
SLICES_PER_COUNT = 8

_TEXT_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text)) AS text_key"
_MENTION_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
# Normalise contexts: lowercase ASCII letters and replace ASCII digits and punctuation with spaces.
_CONTEXT_BYTE_MAP = np.array(
    [b | 0x20 if chr(b).isalpha() else 0x20 for b in range(128)] + [*range(128, 256)],
    np.uint8,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for accepting patterns and instances."""

    iterations: int = 5
    # Minimum number of known instances a pattern must occur with.
    min_support: int = 3
    # Minimum pattern confidence: the summed score of its known instances / (its instance count + 1).
    min_confidence: float = 0.4
    # Minimum fraction of a pattern's occurrences that have an instance, and of an instance's that have the pattern.
    min_specificity: float = 0.2


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, with spans sorted by kind (in ``KINDS`` order), then start.

    A span has ``kind``, ``start``, ``end`` (code points, exclusive) and ``confidence``. Rule matches
    are always included, with confidence 1. ``seeds`` can supply known identifiers in a ``value`` column.

    Texts are never truncated; null or empty texts have no spans. Spans from different rules may
    overlap. Duplicate rows and null ids each produce an output row; empty input returns no rows.
    """
    keys = docs.select(doc_id(), sanitized_text()).selectExpr("doc_id", _TEXT_KEY)
    rule_matches, discovered = _believed_mentions(docs, seeds, settings)
    joined = with_findings(
        keys,
        _collect_spans_per_text(rule_matches.unionByName(discovered)),
        ["text_key"],
    )
    return joined.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return all rows and columns of ``docs``, replacing each span with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder. Texts without spans, including nulls, are unchanged.
    ``n_chars`` is updated if present. The rules are applied map-side, so the corpus is shuffled
    only if the discovered spans are too large to broadcast.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, (text.as_py() for text in texts), spans.to_pylist()),
            pa.string(),
        )

    keyed_docs = docs.select(
        doc_id(), sanitized_text(), F.struct("*").alias("doc")
    ).selectExpr("doc_id", _TEXT_KEY, "doc")
    _, discovered = _believed_mentions(docs, seeds, settings)
    joined = with_findings(
        keyed_docs, stage(_collect_spans_per_text(discovered)), ["text_key"]
    )
    may_need_redaction = F.col("spans").isNotNull() | F.col("doc.text").rlike(
        RULE_CHARACTERS
    )
    return unpack_doc_with_text(
        joined,
        redact_texts(
            F.when(may_need_redaction, F.make_valid_utf8("doc.text")), "spans"
        ),
    )


def _believed_mentions(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rule matches and the additional mentions found via ``seeds`` or high-confidence patterns."""
    texts = text_rows(docs)
    schema = """text_key struct<doc_id: bigint, text_hash: bigint>, kind string, start int, end int,
        instance bigint, word_before bigint, words_before bigint, words_after bigint"""
    mentions = stage(
        texts.selectExpr(_TEXT_KEY, "text").mapInArrow(_list_mentions, schema)
    )
    user_seeds = (
        mentions.select("instance").limit(0)
        if seeds is None
        else _hash_seed_instances(seeds)
    )
    all_seeds = user_seeds.union(
        mentions.filter("kind IS NOT NULL").select("instance")
    ).distinct()
    learned = _bootstrap_instances(
        _specific_edges(mentions, texts, settings), all_seeds, settings
    )
    accepted_instances = learned.union(
        user_seeds.distinct().selectExpr("instance", "1D")
    )

    rule_matches = mentions.filter("kind IS NOT NULL").withColumn(
        "confidence", F.lit(1.0)
    )
    discovered = lookup_join(
        mentions.filter("kind IS NULL"), accepted_instances, ["instance"]
    ).withColumn("kind", F.lit(DISCOVERED_KIND))
    return rule_matches, discovered


def _collect_spans_per_text(mentions: DataFrame) -> DataFrame:
    spans = mentions.withColumn(
        "place", F.array_position(F.lit(list(KINDS)), F.col("kind"))
    )
    sorted_spans_expr = "sort_array(collect_set(struct(place, start, struct(kind, start, end, confidence) AS span)))"
    return summarise(spans, ["text_key"], f"{sorted_spans_expr}.span AS spans")


def _specific_edges(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Build edges from specific patterns to their instances, flagging whether the pattern is typical of the instance."""
    contexts = mentions.selectExpr(
        "instance",
        "posexplode(array(word_before, words_before, words_after)) AS (side, phrase)",
    )
    cooccurrences = stage(
        summarise(contexts, ["side", "phrase", "instance"], "count(*) AS together")
    )
    edges = cooccurrences.filter("phrase IS NOT NULL")
    patterns = summarise(
        edges, ["side", "phrase"], "count(*) AS instances", "sum(together) AS filled"
    )
    patterns = stage(patterns.filter(f"instances > {settings.min_support}"))
    specific_patterns = patterns.join(_count_phrases(texts, patterns), "phrase").filter(
        f"filled >= {settings.min_specificity} * occurrences"
    )
    mention_counts = summarise(
        cooccurrences.filter("side = 0"), ["instance"], "sum(together) AS mentions"
    )
    graph = lookup_join(edges, stage(specific_patterns), ["side", "phrase"])
    return lookup_join(graph, mention_counts, ["instance"], keys_like=edges).selectExpr(
        "xxhash64(side, phrase) AS pattern",
        "instances",
        "instance",
        f"together >= {settings.min_specificity} * mentions AS is_typical",
    )


def _bootstrap_instances(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the non-seed instances found by high-confidence patterns, with their ``confidence``."""
    graph = stage_measured(edges, "count(*) AS edges")
    scored_seeds = seeds.selectExpr("instance", "1D AS confidence")
    learned = scored_seeds.limit(0)
    total_confidence = 0.0
    for _ in range(settings.iterations if graph.metrics["edges"] else 0):
        scored_edges = lookup_join(
            graph.rows, scored_seeds.union(learned), ["instance"]
        )
        # Decimal sums are independent of row order, which keeps the threshold checks deterministic.
        patterns = summarise(
            scored_edges,
            ["pattern"],
            "count(*) AS support",
            "double(sum(cast(confidence AS decimal(10, 9)))) / (max(instances) + 1) AS confidence",
        ).filter(
            f"support >= {settings.min_support} AND confidence >= {settings.min_confidence}"
        )
        candidates = lookup_join(graph.rows.filter("is_typical"), patterns, ["pattern"])
        staged = stage_measured(
            summarise(candidates, ["instance"], "max(confidence) AS confidence").join(
                seeds, "instance", "left_anti"
            ),
            "coalesce(double(sum(cast(confidence AS decimal(4, 3)))), 0) AS total",
        )
        learned = staged.rows
        previous_total = total_confidence
        total_confidence = staged.metrics["total"]
        if total_confidence == previous_total:
            break
    return learned


def _count_phrases(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count corpus occurrences of each ``phrase`` in ``candidates``; the result may include prefilter false positives."""
    bitmap_words = summarise(
        candidates,
        [f"shiftright(phrase, 6) & {PREFILTER_WORDS - 1} AS place"],
        "bit_or(shiftleft(1L, int(phrase & 63))) AS bits",
    ).toArrow()
    bitmap = np.zeros(PREFILTER_WORDS, np.int64)
    bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def prefilter_phrases(batch: pa.RecordBatch) -> np.ndarray:
        word_hashes, offsets = _context_words(batch["text"])
        bigram_hashes = _combine_hashes(word_hashes[:-1], word_hashes[1:])[
            np.diff(row_numbers(offsets)) == 0
        ]
        phrases = np.concatenate([word_hashes, bigram_hashes]).view(np.int64)
        return phrases[
            broadcast_bitmap.value[phrases >> 6 & PREFILTER_WORDS - 1] >> (phrases & 63)
            & 1
            > 0
        ]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for phrase_arrays in batched(
            map(prefilter_phrases, text_slices(batches)), SLICES_PER_COUNT
        ):
            yield pa.record_batch(
                list(np.unique_counts(np.concatenate(phrase_arrays))),
                ["phrase", "count"],
            )

    partial_counts = texts.select("text").mapInArrow(
        compute_partial_counts, "phrase bigint, count bigint"
    )
    return summarise(partial_counts, ["phrase"], "sum(count) AS occurrences")


def _list_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        row_indices = []
        mentions = []
        values = []
        left_contexts = []
        right_contexts = []
        for row_index, text in enumerate(batch["text"].to_numpy(False)):
            for kind, start, end in find_mentions(text):
                row_indices.append(row_index)
                mentions.append((kind, start, end))
                values.append(text[start:end])
                left_contexts.append(text[max(0, start - CONTEXT_CHARACTERS) : start])
                right_contexts.append(text[end : end + CONTEXT_CHARACTERS])
        if row_indices:
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(row_indices),
                    **dict(
                        zip(
                            _MENTION_TYPE.names,
                            pa.array(mentions, _MENTION_TYPE).flatten(),
                        )
                    ),
                    "instance": _hash_values(values),
                    **_patterns(pa.array(left_contexts), pa.array(right_contexts)),
                }
            )


def _patterns(left_contexts: pa.Array, right_contexts: pa.Array) -> dict[str, pa.Array]:
    """Return the hashed phrases adjacent to each mention, or null where the context has too few words."""
    (left, ends), (right, starts) = _context_words(left_contexts), _context_words(
        right_contexts
    )
    left = np.pad(left, (2, 0))
    right = np.pad(right, (0, 2))
    phrases = {
        "word_before": (left[ends[1:] + 1], np.diff(ends) < 1),
        "words_before": (
            _combine_hashes(left[ends[1:]], left[ends[1:] + 1]),
            np.diff(ends) < 2,
        ),
        "words_after": (
            _combine_hashes(right[starts[:-1]], right[starts[:-1] + 1]),
            np.diff(starts) < 2,
        ),
    }
    return {
        name: pa.array(hashes.view(np.int64), mask=is_short)
        for name, (hashes, is_short) in phrases.items()
    }


def _context_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(texts)
    words = split_words(as_strings(_CONTEXT_BYTE_MAP[data], offsets))
    return words.hashes(), words.offsets


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first) + second


def _hash_values(values: list[str]) -> pa.Array:
    hashes = [xxhash.xxh3_64_intdigest(value.lower().encode()) for value in values]
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _hash_seed_instances(seeds: DataFrame) -> DataFrame:
    @F.arrow_udf("bigint")
    def hash_instances(values: pa.Array) -> pa.Array:
        return _hash_values(values.to_pylist())

    return seeds.select(
        hash_instances(F.coalesce("value", F.lit(""))).alias("instance")
    )


def _redact(text: str | None, discovered: list[dict] | None) -> str | None:
    """Replace rule matches and discovered spans with placeholders; return None if there is nothing to redact."""
    spans = rule_matches(text) if text else []
    spans += [(span["kind"], span["start"], span["end"]) for span in discovered or ()]
    if not spans:
        return None
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
