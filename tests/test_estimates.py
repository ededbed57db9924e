"""Tests that sketches stay within their error bounds and models outperform their baselines."""

import math
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from codeloom.analysis import estimates as sketches
from codeloom.analysis.clustering import cluster_files
from codeloom.queries import estimates
from codeloom.sources.message_formats import TOPICS
from tests.support.plain_messages import json_object, moment
from tests.support.tables import create_df, load_rows, collect_rows, save_rows


def assert_near_percentile(estimate, values, percentile, tolerance):
    sorted_values, count = sorted(values), len(values)
    min_rank = math.floor((percentile - tolerance) * count / 100)
    max_rank = math.ceil((percentile + tolerance) * count / 100)
    assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_approx_live_keys(spark, data_dir):
    keys_by_group = defaultdict(list)
    for topic in TOPICS:
        for row in load_rows(data_dir, topic.table):
            for time_span in (row["msg_time"].date().isoformat(), "all"):
                keys_by_group[topic.name, time_span].append(row["msg_key"])
    for row in collect_rows(estimates.approx_live_keys(spark, data_dir)):
        delivered_keys = keys_by_group.pop((row["topic"], row["time_span"]))
        assert row["deliveries"] == len(delivered_keys)
        assert row["approx_keys"] == pytest.approx(
            len(set(delivered_keys) - {None}), rel=0.05, abs=2
        )
    assert not keys_by_group


def test_distinct_key_estimate_when_cardinality_exceeds_sketch_size(spark):
    messages_df = spark.range(600_000).selectExpr(
        "'t' AS topic",
        "timestamp_seconds(id % 3 * 86400) AS msg_time",
        "string(id DIV 3) AS msg_key",
    )
    assert [
        row["approx_keys"] for row in collect_rows(sketches.live_keys(messages_df))
    ] == [pytest.approx(200_000, rel=0.03)] * 4


def test_approx_delivery_lag(spark, data_dir):
    lags = defaultdict(list)
    for topic in TOPICS:
        for row in load_rows(data_dir, topic.table):
            if event_time := moment(
                str((json_object(row["msg_value"]) or {}).get("event_time"))
            ):
                lags[topic.name, row["msg_partition"]].append(
                    (row["msg_time"] - event_time) // event_time.resolution
                )
    result = collect_rows(estimates.approx_delivery_lag(spark, data_dir))
    assert len(result) == 3 * len(lags)
    for row in result:
        values = lags[row["topic"], row["msg_partition"]]
        assert (row["deliveries"], row["max_lag"]) == (len(values), max(values))
        assert_near_percentile(row["approx_lag"], values, row["pct"], 0.5)


def test_approx_size_quantiles(spark, data_dir):
    documents = sorted(
        load_rows(data_dir, "file_documents"),
        key=lambda row: row["doc_id"],
        reverse=True,
    )
    current_documents = {row["file_id"]: row for row in documents}.values()
    result = collect_rows(estimates.approx_size_quantiles(spark, data_dir))
    assert len(result) == 9
    for row in result:
        values = [
            document[row["metric"]]
            for document in current_documents
            if document[row["metric"]] is not None
        ]
        assert (row["files"], row["max_value"]) == (len(values), max(values))
        assert_near_percentile(row["approx_value"], values, row["pct"], 1)


def assert_frequency_estimates(result_df, exact_counts):
    total = exact_counts.total()
    rows_by_name = {row["var_name"]: row for row in collect_rows(result_df)}
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= rows_by_name.keys()
    for name, row in rows_by_name.items():
        assert exact_counts[name] >= 0.004 * total and row["total_names"] == total
        assert abs(row["approx_uses"] - exact_counts[name]) <= 0.001 * total


def test_approx_frequent_names(spark, data_dir):
    labels = (
        row["node_label"]
        for row in load_rows(data_dir, "graph_nodes")
        if row["node_type"] == "Name"
    )
    assert_frequency_estimates(
        estimates.approx_frequent_names(spark, data_dir),
        Counter(x for x in labels if x is not None),
    )


def test_frequent_names_when_cardinality_exceeds_sketch_size(spark):
    nodes_df = spark.range(400_000).selectExpr(
        "'Name' AS node_type", "string(if(id % 2 = 0, id % 200, id)) AS node_label"
    )
    exact_counts = Counter(str(i if i % 2 else i % 200) for i in range(400_000))
    assert_frequency_estimates(sketches.frequent_names(nodes_df), exact_counts)


def predictions(spark, data_dir, test_label_scale):
    rng, entries, documents = random.Random(5), [], []
    for i in range(400):
        file_id = f"{i % 16:x}{i}"
        size = int(rng.lognormvariate(6, 1.5))
        node_count = int(size * rng.uniform(0.1, 0.2)) * (
            test_label_scale if file_id < "4" else 1
        )
        entries.append(
            {
                "rel_path": f"{i}.py",
                "file_id": file_id,
                "size_bytes": size,
                "content_hash": "h",
            }
        )
        counts = {
            "num_ast_nodes": node_count,
            "num_edges": node_count if i % 11 else None,
        }
        documents.append(
            {
                "doc_id": file_id,
                "file_id": file_id,
                "file_hash": "h" if i % 7 else "old",
                **counts,
            }
        )
    entries.append(
        {"rel_path": "empty.py", "file_id": "e", "size_bytes": 0, "content_hash": "h"}
    )
    save_rows(data_dir, "manifest_entries", entries)
    save_rows(data_dir, "file_documents", documents)
    return sorted(
        collect_rows(estimates.predict_graph_size(spark, str(data_dir))),
        key=lambda row: row["rel_path"],
    )


def assert_beats_constant_baseline(rows):
    baseline = median(row["actual"] for row in rows if row["split_name"] == "train")
    test_rows = [row for row in rows if row["split_name"] == "test"]
    model_error = median(abs(row["actual"] - row["predicted"]) for row in test_rows)
    assert model_error <= median(abs(row["actual"] - baseline) for row in test_rows) / 2
    assert all(1 <= row["predicted"] < math.inf for row in rows)
    assert all(
        (row["actual"] is None) == (row["split_name"] == "unlabelled") for row in rows
    )


def test_size_model_has_no_test_label_leakage(spark, tmp_path):
    original = predictions(spark, tmp_path / "honest", 1)
    perturbed = predictions(spark, tmp_path / "tampered", 50)
    assert_beats_constant_baseline(original)
    assert [row["predicted"] for row in original] == [
        row["predicted"] for row in perturbed
    ]


def test_size_model_beats_baseline_on_largest_sample(spark, samples):
    assert_beats_constant_baseline(
        collect_rows(estimates.predict_graph_size(spark, f"{samples}/sf0.1"))
    )


def profiles_and_distances(result, nodes):
    """Validate the clustering and return each file's node type frequencies and distance to every centroid."""
    type_counts = Counter(
        (file_id, node_type)
        for _, file_id, node_type in set(nodes)
        if None not in (file_id, node_type)
    )
    node_types = sorted({node_type for _, node_type in type_counts})
    assert sorted(row["file_id"] for row in result) == sorted(
        {file_id for file_id, _ in type_counts}
    )
    count_matrix = np.array(
        [
            [type_counts[row["file_id"], node_type] for node_type in node_types]
            for row in result
        ]
    )
    profiles = count_matrix / np.array([[row["nodes"]] for row in result])
    cluster_ids, labels = np.unique(
        [row["cluster_no"] for row in result], return_inverse=True
    )
    centroids = np.array(
        [profiles[labels == label].mean(0) for label in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert set(cluster_ids) <= set(range(8)) and np.allclose(profiles.sum(1), 1)
    assert [row["centre_distance"] for row in result] == pytest.approx(
        distances[range(len(result)), labels], abs=1e-9
    )
    return profiles, distances


def test_clusters_are_compact_and_deterministic(spark, samples, tmp_path):
    sample_dir = f"{samples}/sf0.1"
    nodes = [
        (row["node_id"], row["file_id"], row["node_type"])
        for row in load_rows(sample_dir, "graph_nodes")
    ]
    result = collect_rows(estimates.cluster_files_by_syntax(spark, sample_dir))
    profiles, distances = profiles_and_distances(result, nodes)
    assigned_distances = np.array([row["centre_distance"] for row in result])
    assert np.mean(assigned_distances <= distances.min(1) + 1e-9) >= 0.9
    assert np.sum(assigned_distances**2) <= 0.7 * np.sum(
        (profiles - profiles.mean(0)) ** 2
    )

    reordered_df = create_df(
        spark, nodes[::-1], "node_id string, file_id string, node_type string"
    ).repartition(3)
    clusters = {
        row["file_id"]: row["cluster_no"]
        for row in collect_rows(cluster_files(reordered_df, str(tmp_path)))
    }
    assert clusters == {row["file_id"]: row["cluster_no"] for row in result}


def test_clustering_few_files_with_many_node_types(spark, tmp_path):
    nodes = [
        (f"{file_id}{i}", file_id, f"T{i % 300}")
        for file_id in "ab"
        for i in range(300)
    ]
    nodes += [("c", "c", "T1"), ("c", "c", "T1"), ("d", None, "T1"), ("e", "e", None)]
    result = collect_rows(
        cluster_files(
            create_df(spark, nodes, "node_id string, file_id string, node_type string"),
            str(tmp_path),
        )
    )
    profiles_and_distances(result, nodes)
    clusters = {row["file_id"]: row["cluster_no"] for row in result}
    assert clusters["a"] == clusters["b"] != clusters["c"]


def test_clustering_separates_files_by_rare_node_types(spark, tmp_path):
    common_types = [f"Common{i}" for i in range(170)]
    nodes = [
        (f"{file_index} {i}", str(file_index), node_type)
        for file_index in range(70)
        for i, node_type in enumerate(
            common_types + [f"Rare{file_index % 7}"] * (60 + file_index // 7)
        )
    ]
    nodes_df = create_df(
        spark, nodes, "node_id string, file_id string, node_type string"
    )
    result = collect_rows(cluster_files(nodes_df, str(tmp_path)))
    profiles, _ = profiles_and_distances(result, nodes)
    assert sum(row["centre_distance"] ** 2 for row in result) <= 0.2 * np.sum(
        (profiles - profiles.mean(0)) ** 2
    )
