"""Top-k search and embedding components, against comparing all pairs."""

import math

import numpy as np
import pytest

from codeloom.llm import norm_buckets
from codeloom.llm.embedding_duplicates import Hyperplanes, embedding_components
from codeloom.llm.inner_products import top_inner_products
from codeloom.llm.vectors import quantise
from tests.llm.corpus import embeddings, same_rows, find_connected_components

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def brute_force_top_k(vectors, query_ids, k):
    for query in query_ids:
        scores = [
            (-sum(map(int.__mul__, vectors[query], v)), other)
            for other, v in vectors.items()
            if other != query
        ]
        yield from (
            (query, rank, other, -score)
            for rank, (score, other) in enumerate(sorted(scores)[:k], 1)
        )


def varied_vectors(count, dimensions):
    chance = np.random.default_rng(0)
    return chance.standard_normal((count, dimensions)) * chance.lognormal(
        0, 0.5, (count, 1)
    )


@pytest.fixture
def tiny_tiles(as_if_huge, monkeypatch):
    sizes = {
        "FIRST_SHELF_VECTORS": 12,
        "SHELF_COMPONENTS": 640,
        "BLOCK_COMPONENTS": 320,
        "MAX_SECTIONS": 4,
    }
    for name, value in sizes.items():
        monkeypatch.setattr(f"codeloom.llm.inner_products.{name}", value)
    monkeypatch.setattr("codeloom.llm.norm_buckets.BUCKET_VECTORS", 16)
    monkeypatch.setattr("codeloom.llm.norm_buckets.SCATTER_COST", 2)
    monkeypatch.setattr("codeloom.llm.embedding_duplicates.TILE_VECTORS", 25)


@pytest.mark.parametrize("k", [5, 20])
def test_top_scores_are_exact(spark, tiny_tiles, k):
    usable = [
        *varied_vectors(300, 4).tolist(),
        *[[2.0, 2.0, -1.0, 0.5]] * 40,
        [0.0] * 4,
        [],
        [3.0],
        [-0.001] * 4,
    ]
    rows = list(enumerate([*usable, *INVALID_VECTORS]))
    vectors = quantise(embeddings(spark, [*rows, rows[0], (None, [9.0] * 4)]), 64)
    integers = {
        n: [math.floor(64 * x) for x in vector] for n, vector in enumerate(usable)
    }
    found = top_inner_products(
        vectors.filter("vec_id % 5 = 0 OR vec_id > 335"), vectors, k
    )
    same_rows(
        found.collect(),
        brute_force_top_k(integers, [n for n in integers if n % 5 == 0 or n > 335], k),
    )


def test_few_candidates_large_scores_and_empty_tables(spark):
    integers = {1: [2**31 + 1, 1], 2: [2**31 - 1, 0], 3: [-(2**30), 7], 4: [0, 0]}
    vectors = embeddings(spark, list(integers.items()), "bigint")
    same_rows(
        top_inner_products(vectors, vectors, 20).collect(),
        brute_force_top_k(integers, integers, 20),
    )
    huge = embeddings(spark, [(1, [2**62])], "bigint")
    same_rows(
        top_inner_products(huge, huge, 1, skip_own=False).collect(),
        [(1, 1, 1, 2**63 - 1)],
    )
    assert top_inner_products(vectors, vectors.limit(0), 3).count() == 0
    assert top_inner_products(vectors.limit(0), vectors, 3).count() == 0


def test_both_prunings_are_used_and_leave_few_pairs(monkeypatch):
    values = (varied_vectors(20_000, 3) * 1000).astype(np.int64)
    values[:5000] = (
        values[:5000] * 20_000 / np.linalg.norm(values[:5000], axis=1, keepdims=True)
    )
    lengths = np.linalg.norm(values, axis=1)
    vectors = norm_buckets.Vectors(np.arange(len(values)), values, lengths).take(
        np.argsort(-lengths)
    )
    queries = vectors.take(slice(0, None, 100))
    choices = []
    prune = norm_buckets._by_coordinates

    def watched(some_queries, *others):
        result = prune(some_queries, *others)
        choices.append((len(some_queries.ids), len(result[0])))
        return result

    monkeypatch.setattr(norm_buckets, "_by_coordinates", watched)
    floors = (
        np.full(200, value) for value in (norm_buckets.NO_THRESHOLD, norm_buckets.NO_ID)
    )
    found = norm_buckets.search(queries, *floors, vectors, 2, False)
    assert (
        found[:, 2].tolist()
        == np.sort(queries.values @ values.T)[:, :-3:-1].ravel().tolist()
    )
    visits, by_coordinates = np.sum(choices, axis=0)
    assert 0 < by_coordinates < visits and len(choices) < 8


def test_components_equal_those_of_all_pairs(spark, tiny_tiles):
    chance = np.random.default_rng(1)
    arc = np.zeros((12, 16))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(12) * 0.3), np.sin(np.arange(12) * 0.3)
    crowd = chance.standard_normal(16) + 0.25 * chance.standard_normal((70, 16))
    matrix = np.vstack(
        [
            arc,
            crowd,
            crowd[:1].repeat(30, axis=0),
            chance.standard_normal((80, 16)),
            arc[:1],
        ]
    )
    rows = list(
        enumerate(
            [
                *matrix[:-1].tolist(),
                [1e300],
                [0.0] * 16,
                [0.0] * 16,
                [],
                *INVALID_VECTORS,
            ]
        )
    )
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_link = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    counts = dict(enumerate(is_link.sum(axis=1).tolist()))
    classes = find_connected_components(range(len(rows)), np.argwhere(is_link).tolist())
    found = embedding_components(
        embeddings(spark, [*rows, rows[3], (None, [1.0])]), recall=1 - 1e-9
    )
    same_rows(
        found.collect(),
        [(n, counts.get(n, 0), first, n == first) for n, first in classes.items()],
    )


def test_recall_just_above_the_threshold_and_no_link_below(spark):
    one, other = np.linalg.qr(np.random.default_rng(2).standard_normal((1000, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    cosines = np.where(np.arange(1000) < 500, 0.9001, 0.8999)[:, None]
    matrix = np.vstack([one, cosines * one + np.sqrt(1 - cosines**2) * other])
    found = embedding_components(
        embeddings(spark, list(enumerate(matrix.tolist())), "float")
    )
    linked = [row.vec_id for row in found.filter("n_links > 0 AND kept").collect()]
    assert len(linked) >= 495 and max(linked) < 500


@pytest.mark.parametrize("vectors", [10, 10**6, 10**10])
def test_tables_keep_the_recall_at_every_size(vectors):
    planes = Hyperplanes.sized_for(vectors, 64, threshold=0.9, recall=0.999, seed=0)
    assert (
        1 - 0.8564**planes.bits
    ) ** planes.tables < 0.00102 and vectors / 2**planes.bits <= 256


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_usable_vectors(spark, rows):
    same_rows(
        embedding_components(embeddings(spark, rows)).collect(),
        [(1, 0, 1, True)] * len(rows),
    )
