"""Check that skew-resistant plans match reference implementations and balance rows across partitions."""

import random
from pathlib import Path

import pytest

from codeloom.plans import components, ordering, sieve, skew, staging, traversal
from codeloom.plans.pagerank import page_rank
from tests.support import plain_search
from tests.support.tables import assert_same_rows, create_df, collect_rows


def create_edges_df(spark, edges):
    return create_df(spark, list(edges), "src string, dst string")


def create_seeds_df(spark, origins):
    return create_df(
        spark,
        [(origin, origin, 0) for origin in origins],
        "vertex string, origin string, hops int",
    )


def random_links(seed, num_vertices, num_edges):
    rng = random.Random(seed)
    return [
        (f"v{rng.randrange(num_vertices)}", f"v{rng.randrange(num_vertices)}")
        for _ in range(num_edges)
    ]


def generate_chain_edges(prefix, length):
    return [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(length)]


def largest_share(rows):
    partition_sizes = [
        row["count"]
        for row in collect_rows(
            rows.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(300).selectExpr(
        "id", "CASE WHEN id < 240 THEN 0 WHEN id < 290 THEN id % 9 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(8).selectExpr("nullif(id % 6, 5) AS key", "id AS value")
    assert_same_rows(
        skew.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_lookup_join_preserves_unhashable_columns(spark, skewed, as_if_huge):
    df = skewed.selectExpr(
        "*",
        "struct(map('id', id) AS tags) AS nested",
        "parse_json(string(id)) AS loose",
    )
    joined_df = skew.lookup_join(df, spark.range(1).toDF("key"), ["key"], "left")
    assert sorted(
        joined_df.selectExpr("nested.tags.id", "bigint(loose)").collect()
    ) == [(n, n) for n in range(300)]


def test_hot_key_is_distributed_across_partitions(spark, skewed, as_if_huge):
    right_df = skewed.withColumnRenamed("id", "other_id")
    salted_join_df = skew.salted_join(skewed, right_df, ["key"])
    assert_same_rows(salted_join_df, skewed.join(right_df, "key"))
    lookup_join_df = skew.lookup_join(skewed, spark.range(9).toDF("key"), ["key"])
    assert largest_share(skewed.join(right_df, "key")) > 0.9
    assert (
        max(
            map(
                largest_share,
                (salted_join_df, lookup_join_df, skew.cluster_by(skewed, ["key"])),
            )
        )
        < 0.45
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(0, 3000, numPartitions=60).selectExpr(
        "id DIV 3000 AS key"
    )
    assert (
        largest_share(
            skew.lookup_join(duplicates_df, spark.range(9).toDF("key"), ["key"])
        )
        < 0.45
    )


def test_chunked_window_matches_native_window(skewed, as_if_huge):
    df = skewed.dropna().selectExpr(
        "key", "id - 50 AS place", "if(id % 13 < 2, id, NULL) AS value"
    )
    window = "OVER (PARTITION BY key ORDER BY place)"
    expected_df = df.selectExpr(
        "*",
        f"lag(value) IGNORE NULLS {window} AS before",
        f"lead(value) IGNORE NULLS {window} AS after",
        f"sum(place) {window} AS so_far",
        "sum(value) OVER (PARTITION BY key) AS total",
    )
    chunked_df = ordering.with_chunked_window(
        df,
        ["key"],
        ["place"],
        before=ordering.previous("value"),
        after=ordering.next_non_null("value"),
        so_far=ordering.running_sum("place"),
        total=ordering.group_sum("value"),
    )
    assert_same_rows(chunked_df, expected_df)


def test_rank_is_consecutive_across_partitions(spark, as_if_huge):
    ranked_df = ordering.with_rank(
        spark.range(1000).selectExpr("id * 37 % 1000 AS value"), "place", "value"
    )
    assert_same_rows(
        ranked_df, [{"value": value, "place": value + 1} for value in range(1000)]
    )


def test_deep_graph_traversal_converges_in_few_passes(spark, monkeypatch):
    monkeypatch.setattr(traversal, "STEPS_PER_BLOCK", 0)
    edges = generate_chain_edges("a", 1500) + [
        edge
        for n in range(0, 1500, 3)
        for edge in ((f"a{n}", f"b{n}"), (f"b{n}", f"a{n + 3}"))
    ]
    edges += [*generate_chain_edges("lost", 40), ("lost40", "lost0"), ("a900", "a100")]
    staging_calls = []
    monkeypatch.setattr(
        traversal,
        "stage_measured",
        lambda *args: staging_calls.append(1) or staging.stage_measured(*args),
    )
    actual = collect_rows(
        traversal.nearest_origins(
            create_edges_df(spark, edges), create_seeds_df(spark, ["a0"])
        )
    )
    assert {
        row["vertex"]: (row["hops"], row["origin"]) for row in actual
    } == plain_search.find_nearest_origins(edges, ["a0"])
    assert len(staging_calls) < 20


@pytest.mark.parametrize(("steps", "block_rows"), [(3, 50), (10_000, 1000)])
def test_traversals_match_reference_on_random_graph(
    spark, as_if_huge, monkeypatch, steps, block_rows
):
    monkeypatch.setattr(traversal, "STEPS_PER_BLOCK", steps)
    monkeypatch.setattr("codeloom.plans.blocks.ROWS_PER_BLOCK", block_rows)
    edges = random_links(1, 60, 110)
    origins = ["v1", "v2", "v3", "alone"]
    input_dfs = create_edges_df(spark, edges), create_seeds_df(spark, origins)
    nearest = {
        row["vertex"]: (row["hops"], row["origin"])
        for row in collect_rows(traversal.nearest_origins(*input_dfs))
    }
    assert nearest == plain_search.find_nearest_origins(edges, origins)
    expected = [
        {"vertex": vertex, "origin": origin, "hops": hops}
        for start in origins
        for vertex, (hops, origin) in plain_search.find_nearest_origins(
            edges, [start]
        ).items()
    ]
    assert_same_rows(traversal.all_origins(*input_dfs), expected)


def test_connected_components_across_blocks(spark, as_if_huge):
    edges = (
        generate_chain_edges("a", 300)
        + random_links(2, 200, 130)
        + [("hub", f"spoke{i}") for i in range(60)]
    )
    actual = collect_rows(
        components.connected_components(create_edges_df(spark, edges))
    )
    groups = plain_search.successors(
        (row["component"], row["vertex"]) for row in actual
    )
    component_by_vertex = {
        vertex: min(group) for group in groups.values() for vertex in group
    }
    assert component_by_vertex == plain_search.components([], edges)


@pytest.mark.parametrize("block_rows", [1000, 40])
def test_cyclic_components(spark, monkeypatch, block_rows):
    monkeypatch.setattr("codeloom.plans.blocks.ROWS_PER_BLOCK", block_rows)
    cycle_edges = [
        edge
        for name in "abc"
        for edge in (*generate_chain_edges(name, 30), (f"{name}30", f"{name}0"))
    ]
    edges = (
        cycle_edges
        + [("a5", "b5"), ("b9", "c1"), ("c2", "self"), ("self", "self")]
        + random_links(3, 40, 55)
    )
    expected = [
        {"vertex": vertex, "group_id": min(group), "group_size": len(group)}
        for vertex, group in plain_search.cycles(edges).items()
    ]
    assert_same_rows(components.cyclic_groups(create_edges_df(spark, edges)), expected)


def test_acyclic_hub_edges_are_pruned_without_traversal(spark, monkeypatch):
    monkeypatch.setattr("codeloom.plans.blocks.ROWS_PER_BLOCK", 50)
    monkeypatch.delattr(components, "nearest_origins")
    edges = [
        *((f"user{n}", "hub") for n in range(500)),
        *generate_chain_edges("user", 2),
        ("hub", "user0"),
    ]
    actual = collect_rows(components.cyclic_groups(create_edges_df(spark, edges)))
    assert sorted(row["vertex"] for row in actual) == ["hub", "user0", "user1", "user2"]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, as_if_huge):
    df = spark.range(20_000).selectExpr("id", "-nullif(id DIV 2, 7) AS half")
    filtered_df = sieve.bloom_filter_any(
        df,
        (["id"], spark.range(100, 150)),
        (["half"], spark.range(-5009, -4999).toDF("half")),
    )
    retained_ids = {row["id"] for row in collect_rows(filtered_df)}
    assert (
        retained_ids >= {*range(100, 150), *range(10_000, 10_020)}
        and len(retained_ids) < 80
    )


def test_distinct_rows_for_smallest_keys_with_many_duplicates(spark):
    df = spark.range(200).selectExpr(
        "greatest(id - 150, 0) DIV 4 AS major", "greatest(id - 150, 0) % 2 AS minor"
    )
    assert_same_rows(
        ordering.distinct_rows_for_smallest_keys(df, df.columns, 5),
        df.distinct().orderBy(df.columns).limit(5),
    )


def test_page_rank_matches_with_and_without_broadcast(spark, request):
    vertices_df = spark.range(30).selectExpr("concat('v', id) AS vertex")
    edges_df = create_edges_df(
        spark, set(random_links(4, 25, 60)) | {("v0", f"v{i}") for i in range(20)}
    )

    def compute_scores():
        return {
            row["vertex"]: row["score"]
            for row in collect_rows(page_rank(vertices_df, edges_df, iterations=5))
        }

    broadcast_scores = compute_scores()
    request.getfixturevalue("as_if_huge")
    assert compute_scores() == pytest.approx(broadcast_scores) and sum(
        broadcast_scores.values()
    ) == pytest.approx(1)


def test_staging_uses_shared_folder_and_deletes_temporary_files(spark):
    retained_df = staging.stage(spark.range(3))
    with staging.temporary_staging(spark):
        temp_file = staging.stage(spark.range(3)).inputFiles()[0]
    shared_dir = staging.shared_folder(spark).removeprefix("file:")
    assert (
        temp_file.startswith(f"file://{shared_dir}/")
        and not Path(temp_file.removeprefix("file://")).exists()
    )
    assert retained_df.count() == 3
