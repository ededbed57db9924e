"""Test BWT merging against a full rotation sort, and repeat removal against a brute-force window index."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codeloom.llm import bwt, passages
from codeloom.llm.repeats import remove_repeats
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    rows_and_tasks,
    same_rows,
    with_odd_rows,
)

SHARD_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30)


def brute_force_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window):
    actual = remove_repeats(documents(spark, rows), window).collect()
    same_rows(
        [(*row[:2], list(map(tuple, row.spans)), row.kept) for row in actual],
        brute_force_repeats(rows, window),
    )


def corpus():
    base = generate_text(1, 200)
    line = generate_text(2, 15)
    long_text = generate_text(3, 30_000)
    texts = [
        base,
        base,
        *(replace_random_words(base, n, 4) for n in range(12)),
        long_text,
        "start " + long_text[999:],
        "é" * 40_000,
    ]
    texts += [
        f"{generate_text(n, 20)}\n{line}\n{generate_text(-n - 99, 9)}"
        for n in range(10, 40)
    ]
    texts += [
        "è" + "é" * 25 + "ê",
        base[:49],
        base[:50],
        base[-30:],
        long_text[:30],
        base[-30:] + long_text[:30],
    ]
    return [
        *with_odd_rows([*texts, generate_text(4, 30) * 3]),
        (3, line),
        (-5, base[300:400]),
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(SHARD_STRATEGY, min_size=1, max_size=4), st.integers(1, 20))
def test_bwt_merge_matches_full_rotation_sort(shards, depth):
    rotations = [
        (shard * (depth + 1))[start : start + depth]
        for shard in shards
        for start in range(len(shard))
    ]
    shards = [np.array(shard, np.uint8) for shard in shards]
    suffixes, intervals = bwt.repeated_intervals(shards, depth)
    sorted_rotations = sorted(rotations)
    assert [rotations[position] for position in suffixes] == sorted_rotations
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *sorted_rotations], sorted_rotations)
    ]
    _, actual_lcp = bwt.merge_transforms(
        [shard[bwt.sort_rotations(shard, depth) - 1] for shard in shards], depth
    )
    assert actual_lcp.tolist() == expected_lcp
    assert intervals.tolist() == [
        row for row, length in enumerate([*expected_lcp, 0]) if length < depth
    ]


def test_repeat_removal_matches_brute_force(spark):
    assert_matches_brute_force(spark, corpus(), 50)


def test_skewed_routes_are_split_without_data_loss(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("codeloom.plans.skew.ROWS_PER_PIECE", 200)
    monkeypatch.setattr("codeloom.llm.repeats.ROUTE_BYTES", 400)
    monkeypatch.setattr("codeloom.llm.repeats.SHARD_BYTES", 500)
    monkeypatch.setattr("codeloom.llm.passages.CHUNK_BYTES", 30_000)
    assert_matches_brute_force(spark, corpus(), 50)


def test_heavily_duplicated_row_is_searched_once(spark, monkeypatch):
    original_anchor_runs = passages._anchor_runs

    def anchor_runs_with_size_limit(texts, *args):
        if len(texts) > 3:
            raise MemoryError(f"{len(texts)} texts in one chunk")
        return original_anchor_runs(texts, *args)

    monkeypatch.setattr(passages, "_anchor_runs", anchor_runs_with_size_limit)
    text = generate_text(1, 60)
    assert_matches_brute_force(
        spark, [(1, text[:100]), *[(2, text)] * 300, (3, text[-100:])], 50
    )


@pytest.mark.parametrize("window", [1, 11])
def test_small_windows_match_brute_force_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    assert_matches_brute_force(
        spark,
        [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(40)],
        window,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_heavily_duplicated_row_is_processed_by_multiple_tasks(spark, as_if_huge):
    passage = generate_text(0, 30)
    docs_df = documents(
        spark, [(1, passage), *[(2, f"<{passage}>")] * 120]
    ).repartition(8)
    actual, task_count = rows_and_tasks(remove_repeats(docs_df).filter("doc_id = 2"))
    assert task_count > 1 and [row.kept for row in actual] == [b"<>"] * 120
