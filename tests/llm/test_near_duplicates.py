"""Tests for ProbMinHash and near-duplicate clustering against a brute-force all-pairs comparison."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from codeloom.llm import near_duplicates, probminhash
from codeloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from codeloom.plans.staging import stage
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    same_rows,
    shuffles,
    find_connected_components,
    with_odd_rows,
)

BASE_TEXT = generate_text(1, 150)
WEIGHTED_TEXTS = [
    BASE_TEXT,
    replace_random_words(BASE_TEXT, 1, 3),
    BASE_TEXT + " " + BASE_TEXT[:400] * 5,
    BASE_TEXT[:500] * 2,
    "one two",
    "",
]


def weighted_shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    weights = np.array([(x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y])
    return (
        1 / (weights / weights[weights.all(axis=1), None]).max(axis=2).sum(axis=1)
    ).sum()


def brute_force_duplicate_classes(rows):
    doc_shingles = [
        (doc_id, weighted_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    pairs = (
        pair
        for pair in combinations(doc_shingles, 2)
        if not pair[0][1].keys().isdisjoint(pair[1][1])
    )
    edges = [
        (a, b) for (a, x), (b, y) in pairs if probability_jaccard(x, y) >= 0.8 - 1e-9
    ]
    return find_connected_components([doc_id for doc_id, _ in doc_shingles], edges)


def corpus():
    edit_chain = [generate_text(2, 150)]
    long_text = generate_text(3, 1500)
    threshold_words = generate_text(4, 14).split()
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        BASE_TEXT,
        BASE_TEXT,
        BASE_TEXT.upper().replace(" ", "\n "),
        *(replace_random_words(BASE_TEXT, n, 1 + n % 6) for n in range(45)),
    ]
    texts += [
        *edit_chain,
        long_text,
        replace_random_words(long_text, 0, 9),
        long_text[:4000],
        " ".join(threshold_words),
        " ".join(threshold_words[:12]),
        "x",
        "y",
    ]
    return with_odd_rows(
        [
            *texts,
            *(BASE_TEXT[:300] + generate_text(n, 60) for n in range(10, 25)),
            generate_text(5, 80_000),
        ]
    )


def test_similarity_is_exact_and_within_upper_bound():
    shingles = probminhash.build_shingles(pa.array(WEIGHTED_TEXTS), 5)
    codes = np.unique(shingles.hashes, return_inverse=True)[1]
    for a, b in combinations(range(len(WEIGHTED_TEXTS)), 2):
        expected = probability_jaccard(
            weighted_shingles(WEIGHTED_TEXTS[a]), weighted_shingles(WEIGHTED_TEXTS[b])
        )
        assert probminhash.similarity(shingles, a, b) == pytest.approx(expected)
        assert (
            probminhash.similarity_bounds(shingles, codes, a, np.array([b]))[0]
            >= expected - 1e-12
        )


def test_register_match_rate_approximates_similarity():
    shingles = probminhash.build_shingles(pa.array(WEIGHTED_TEXTS), 5)
    signatures = probminhash.signatures(shingles, 8192)
    for a, b in combinations(range(len(WEIGHTED_TEXTS)), 2):
        match_rate = (signatures[a] == signatures[b]).mean()
        assert match_rate == pytest.approx(
            probminhash.similarity(shingles, a, b), abs=0.02
        )


def test_early_stopping_does_not_change_signatures():
    shingles = probminhash.build_shingles(pa.array(WEIGHTED_TEXTS), 5)
    for text_index, signature in enumerate(probminhash.signatures(shingles, 16)):
        hashes = shingles.hashes[shingles.of(text_index)]
        weights = shingles.weights[shingles.of(text_index)]
        interarrival_times, target_registers = probminhash.arrivals(
            hashes, np.arange(500, dtype=np.uint64)[:, None], 16
        )
        arrival_times = np.cumsum(interarrival_times, axis=0) / weights
        earliest_indices = [
            np.where(target_registers == register, arrival_times, np.inf)
            .min(axis=0)
            .argmin()
            for register in range(16)
        ]
        assert signature.tolist() == hashes[earliest_indices].tolist()


def assert_matches_brute_force(spark, rows):
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_duplicate_classes(rows).items()
    ]
    same_rows(near_duplicate_classes(documents(spark, rows)).collect(), expected)


def test_clusters_match_brute_force(spark):
    assert_matches_brute_force(spark, corpus())


def test_finds_all_duplicates_in_large_buckets(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("codeloom.llm.near_duplicates.BLOCK_BYTES", 6000)
    assert_matches_brute_force(spark, corpus())


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = with_odd_rows(
        [BASE_TEXT, replace_random_words(BASE_TEXT, 0, 1), generate_text(2, 50)]
    )
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    same_rows(
        deduplicated_df.collect(),
        {row for row in docs.collect() if row.doc_id not in (1, 4, 5)},
    )


def test_avoids_shuffling_corpus_when_duplicates_are_few(spark):
    deduplicated_df = drop_near_duplicates(
        stage(documents(spark, [(1, BASE_TEXT), (2, BASE_TEXT), (3, "other")]))
    )
    assert not shuffles(deduplicated_df) and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [1, 3]


def test_heavily_duplicated_row_is_verified_once(spark, monkeypatch):
    original_tile_links = near_duplicates._tile_links

    def tile_links_with_size_limit(tile, *args):
        if tile.num_rows > 3:
            raise MemoryError(f"{tile.num_rows} rows in one tile")
        return original_tile_links(tile, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", tile_links_with_size_limit)
    docs = documents(
        spark,
        [(1, BASE_TEXT)] * 300
        + [
            (1, "zzz"),
            (2, replace_random_words(BASE_TEXT, 0, 1)),
            (None, "x"),
            (None, "x"),
        ],
    )
    same_rows(
        drop_near_duplicates(docs).select("doc_id", "text").collect(),
        [(1, BASE_TEXT), (None, "x"), (None, "x")],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
