"""Tests for source mixing against a reference water-filling implementation."""

import re
from collections import Counter

import pytest

from codeloom.llm.mixing import mix_sources, plan_mix
from codeloom.plans.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    same_rows,
    shuffles,
)

SOURCES = ["hot"] * 6 + ["Z", "a", "a", "é", "", None, "😀", "￮"]
ROWS = [
    (n, generate_text(n, 5 + n % 40), None, SOURCES[n % len(SOURCES)])
    for n in range(200)
]
ROWS += [(200 + n, text, "en", "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (300, None, None, "empty"),
    (301, generate_text(0, 20_000), None, "hot"),
    (None, "no id", None, "a"),
]
ROWS += [(302, generate_text(1, 2000), None, "copies")] * 5


def size(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def plain_targets(weights, share=1.0):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += size(text)
    if not isinstance(weights, dict):
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                weights * len(sizes),
            )
        )
    targets = {source: 0 for source in sizes if not weights.get(source)}
    while unallocated := sizes.keys() - targets.keys():
        level = (share * sizes.total() - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: 3 * sizes[source]
            for source in unallocated
            if level * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {source: level * weights[source] for source in unallocated}
    return sizes, targets


@pytest.mark.parametrize(
    "weights, share", [([5, 2, 1], 1.0), ({"hot": 1, None: 3}, 0.5), ([1], 4.0)]
)
def test_each_source_is_sampled_to_exact_budget(spark, as_if_huge, weights, share):
    plan = plan_mix(documents(spark, ROWS), weights, share).collect()
    sizes, targets = plain_targets(weights, share)
    same_rows(
        [(r.doc_id, r.size, r.source_size) for r in plan],
        [(r[0], size(r[1]), sizes[r[3]]) for r in ROWS],
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) - min(epochs) <= 1
            and sum(epoch % 1 > 0 for epoch in epochs) <= 1
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS)
    mixed_df = mix_sources(docs, [5, 2, 1])
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs.repartition(7), [5, 2, 1]).collect():
        planned_counts[row.doc_id] += row.taken
    texts = {row[0]: row[1] for row in ROWS}
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        actual_counts[row.doc_id] += size(row.text)
    assert mixed_df.dtypes == docs.dtypes and actual_counts == planned_counts
    assert not re.search(
        "Python|Pandas|InArrow",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_mixes_sources_without_shuffling_corpus(spark):
    docs = stage(
        documents(
            spark, [(n, "one two three four", None, "ab"[n % 2]) for n in range(10)]
        )
    )
    mixed_df = mix_sources(docs, {"a": 3, "b": 1})
    assert not shuffles(mixed_df)
    expected = {("a", 18): 7, ("a", 7): 1, ("b", 18): 2, ("b", 7): 1}
    assert Counter((row.source, row.n_chars) for row in mixed_df.collect()) == expected


def test_handles_budget_cutoff_within_duplicate_rows(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("codeloom.llm.mixing.COPIES_PER_RUN", 7)
    docs = documents(spark, [(None, "one two three four")] * 50).selectExpr(
        "*", "map('a', 1) AS tags"
    )
    assert Counter(row.taken for row in plan_mix(docs, [1], share=1.45).collect()) == {
        8: 22,
        6: 1,
        4: 27,
    }
    mixed_rows = mix_sources(docs, [1], share=1.45).collect()
    assert Counter(row.text for row in mixed_rows) == {
        "one two three four": 72,
        "one two": 1,
    }
    assert all(row.tags == {"a": 1} for row in mixed_rows)


def test_handles_empty_input(spark):
    assert (
        plan_mix(documents(spark, []), [1]).count()
        == mix_sources(documents(spark, []), [1]).count()
        == 0
    )
