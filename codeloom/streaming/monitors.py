"""Streaming monitors for topic throughput, directory totals, parse failures, completeness and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.functions import paths
from codeloom.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_micros
from codeloom.operators.decoding import (
    decode_edges,
    decode_envelopes,
    decode_errors,
    decode_metadata,
    decode_nodes,
    filter_valid_messages,
)
from codeloom.operators.metadata import SIZE_TOTALS
from codeloom.plans.grouping import latest_per_key, summarise, union_all
from codeloom.plans.ordering import next_non_null, with_chunked_window
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.sources.keyed_table import KeyedTable
from codeloom.sources.message_formats import EDGES, ERRORS, METADATA, NODES, TOPICS
from codeloom.sources.schemas import POSITION, Schema
from codeloom.sources.topics import TopicReader
from codeloom.streaming.rollup import HashClusteredTable, Monitor, Rollup, SeenMessages

LATE_THRESHOLD_MICROS = 10 * MICROS_PER_MINUTE
JOIN_WINDOW_MICROS = MICROS_PER_HOUR


class TopicRates(Rollup):
    """Count messages, files, bytes and late arrivals per topic and UTC hour of event time.

    The stream is stateless. Each batch adds its unprocessed messages to the counts per file and hour.
    """

    group = ("topic", "hour")
    result_key = ("topic", "hour_start")
    detail_key = (*group, "has_file", "file_id")
    result_schema = {
        "topic": "string",
        "hour_start": "timestamp",
        "messages": "bigint",
        "files": "bigint",
        "value_bytes": "bigint",
        "late_messages": "bigint",
    }

    def __init__(self, topics: TopicReader, path: str) -> None:
        messages = decode_envelopes(topics.stream(*TOPICS)).selectExpr(
            "topic",
            *POSITION,
            f"{floor_micros('event_micros', MICROS_PER_HOUR)} AS hour",
            "file_id IS NOT NULL AS has_file",
            "coalesce(file_id, '') AS file_id",
            "octet_length(msg_value) AS value_bytes",
            f"unix_micros(msg_time) - event_micros > {LATE_THRESHOLD_MICROS} AS is_late",
        )
        super().__init__(messages, path)
        self.seen = SeenMessages(self.spark, f"{path}/seen")

    def detail_table(self, path: str, schema: Schema) -> KeyedTable:
        count_schema = dict.fromkeys(
            ("messages", "value_bytes", "late_messages", "batch_id"), "bigint"
        )
        return super().detail_table(
            path, {name: schema[name] for name in self.detail_key} | count_schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        new_messages = self.seen.unseen(stage(batch_df.distinct()))
        agg_exprs = (
            "count(*) AS messages",
            "sum(value_bytes) AS value_bytes",
            "count_if(is_late) AS late_messages",
        )
        deltas = stage(summarise(new_messages, self.detail_key, *agg_exprs))
        self.details.add(deltas, batch_id)
        self.refresh(deltas)
        self.seen.mark(new_messages)
        return {}

    def summarise(self, details: DataFrame) -> DataFrame:
        sum_exprs = (
            f"sum({name}) AS {name}"
            for name in ("messages", "value_bytes", "late_messages")
        )
        group_keys = ["topic", "timestamp_micros(hour) AS hour_start"]
        return summarise(details, group_keys, "count_if(has_file) AS files", *sum_exprs)


class DirectoryTotals(Monitor):
    """Maintain totals per top-level directory, replacing a replayed file's previous contribution.

    Each batch adds its files' new metrics to the totals and subtracts their previous metrics.
    """

    result_schema = {
        "top_dir": "string",
        "files": "bigint",
        **dict.fromkeys(SIZE_TOTALS, "bigint"),
    }

    def __init__(self, topics: TopicReader, path: str) -> None:
        file_metrics = filter_valid_messages(
            decode_metadata(topics.stream(METADATA))
        ).selectExpr(
            "file_id",
            *POSITION,
            f"coalesce({paths.top_directory('rel_path')}, '') AS top_dir",
            *SIZE_TOTALS.values(),
        )
        super().__init__(
            latest_per_key(file_metrics, ["file_id"], POSITION), f"{path}/checkpoint"
        )
        self.details = HashClusteredTable(
            self.spark,
            f"{path}/details",
            dict(file_metrics.dtypes),
            ["file_id"],
            ["file_id"],
        )
        totals_schema = self.result_schema | {"batch_id": "bigint"}
        self.results = HashClusteredTable(
            self.spark, f"{path}/results", totals_schema, ["top_dir"], ["top_dir"]
        )

    def current(self) -> DataFrame:
        return super().current().filter("files > 0")

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        incoming = stage(batch_df)
        previous = self.details.of_groups(incoming)
        deltas = union_all(
            [
                incoming.selectExpr("*", "1L AS sign"),
                previous.selectExpr("*", "-1L AS sign"),
            ]
        )
        sum_exprs = (
            f"sum(sign * {field}) AS {alias}" for alias, field in SIZE_TOTALS.items()
        )
        # Write the totals first. If the job stops after both writes, the retried batch has a net delta of zero.
        self.results.add(
            summarise(deltas, ["top_dir"], "sum(sign) AS files", *sum_exprs), batch_id
        )
        self.details.upsert(incoming)
        return {}


class BrokenFiles(Rollup):
    """Track files with parse errors as ``broken``, or as ``mended`` once newer metadata arrives."""

    group = result_key = ("file_id",)
    detail_key = ("file_id", "is_error", *POSITION)
    result_schema = {
        "file_id": "string",
        "rel_path": "string",
        "errors": "bigint",
        "error_type": "string",
        "last_error_at": "timestamp",
        "last_parsed_at": "timestamp",
        "open_errors": "bigint",
        "file_state": "string",
    }

    def __init__(self, topics: TopicReader, path: str) -> None:
        errors = filter_valid_messages(decode_errors(topics.stream(ERRORS))).selectExpr(
            "file_id",
            "true AS is_error",
            *POSITION,
            "msg_time",
            "rel_path",
            "error_type",
        )
        # Each error gets its own detail row, while a file's successful parses are aggregated into one.
        successes = filter_valid_messages(
            decode_metadata(topics.stream(METADATA))
        ).selectExpr(
            "file_id",
            "false AS is_error",
            "0L AS msg_offset",
            "0 AS msg_partition",
            "msg_time",
        )
        max_exprs = (
            f"max({name}) AS {name}" for name in ("msg_time", "rel_path", "error_type")
        )
        super().__init__(
            summarise(union_all([errors, successes]), self.detail_key, *max_exprs), path
        )

    def summarise(self, details: DataFrame) -> DataFrame:
        successes = details.filter("NOT is_error").selectExpr(
            "file_id", "msg_time AS last_parsed_at"
        )
        error_stats = summarise(
            lookup_join(details.filter("is_error"), successes, ["file_id"], "left"),
            ["file_id", "last_parsed_at"],
            "count(*) AS errors",
            "count_if(last_parsed_at IS NULL OR msg_time > last_parsed_at) AS open_errors",
            """max_by(struct(rel_path, error_type, msg_time AS last_error_at),
                (msg_time, msg_offset, msg_partition)) AS last""",
        )
        return error_stats.selectExpr(
            "*", "last.*", "if(open_errors > 0, 'broken', 'mended') AS file_state"
        )


class GenerationArrivals(Rollup):
    """Track whether and when all expected nodes and edges arrived for each file version."""

    group = result_key = ("file_id", "file_hash")
    detail_key = (*group, "kind", "element_id")
    result_schema = {
        "file_id": "string",
        "file_hash": "string",
        "nodes_seen": "bigint",
        "edges_seen": "bigint",
        "nodes_expected": "int",
        "edges_expected": "int",
        "is_complete": "boolean",
        "ready_at": "timestamp",
    }

    def __init__(self, topics: TopicReader, path: str) -> None:
        def select_arrivals(
            decoded: DataFrame, kind: str, id_expr: str, *extra_cols: str
        ) -> DataFrame:
            versioned = filter_valid_messages(decoded).filter(
                "file_id IS NOT NULL AND file_hash IS NOT NULL"
            )
            element_exprs = (
                f"'{kind}' AS kind",
                f"{id_expr} AS element_id",
                *extra_cols,
            )
            return versioned.selectExpr(
                *self.group, *POSITION, "msg_time", *element_exprs
            )

        count_cols = ("num_ast_nodes", "num_edges")
        messages = union_all(
            [
                select_arrivals(decode_nodes(topics.stream(NODES)), "node", "node_id"),
                select_arrivals(decode_edges(topics.stream(EDGES)), "edge", "edge_id"),
                select_arrivals(
                    decode_metadata(topics.stream(METADATA)),
                    "metadata",
                    "''",
                    *count_cols,
                ),
            ]
        )
        latest_exprs = (
            f"max_by({name}, (msg_offset, msg_partition)) AS {name}"
            for name in count_cols
        )
        super().__init__(
            summarise(
                messages, self.detail_key, "min(msg_time) AS first_at", *latest_exprs
            ),
            path,
        )

    def summarise(self, details: DataFrame) -> DataFrame:
        is_complete = (
            "(nodes_seen <=> nodes_expected AND edges_seen <=> edges_expected)"
        )
        return summarise(
            details,
            self.group,
            "count_if(kind = 'node') AS nodes_seen",
            "count_if(kind = 'edge') AS edges_seen",
            "max(num_ast_nodes) AS nodes_expected",
            "max(num_edges) AS edges_expected",
            "max(first_at) AS all_at",
        ).selectExpr(
            "*",
            f"{is_complete} AS is_complete",
            f"if({is_complete}, all_at, NULL) AS ready_at",
        )

    def ready(self, manifest_entries: DataFrame) -> DataFrame:
        """Return the manifest entries whose file version is complete and therefore eligible for a sweep."""
        complete = self.current().filter("is_complete")
        versions = complete.selectExpr("file_id", "file_hash AS content_hash")
        return manifest_entries.join(versions, ["file_id", "content_hash"], "left_semi")


class EdgeWaits(Rollup):
    """Measure the latency from each edge message to the arrival of both of its nodes.

    Edges and nodes of a file version are matched with an as-of join rather than pairwise: each
    endpoint takes the first node message sent no earlier than an hour before the edge. An edge
    with missing nodes is reported as unmatched immediately, and updated if they arrive later.
    """

    group = ("version_hash",)
    detail_key = ("is_edge", *POSITION)
    result_key = ("msg_partition", "msg_offset")
    result_schema = {
        "msg_partition": "int",
        "msg_offset": "bigint",
        "edge_id": "string",
        "arrival_kind": "string",
        "wait_micros": "bigint",
    }

    def __init__(self, topics: TopicReader, path: str) -> None:
        common_exprs = (
            *POSITION,
            "coalesce(file_hash, '') AS version_hash",
            "unix_micros(msg_time) AS sent",
        )
        edges = filter_valid_messages(decode_edges(topics.stream(EDGES))).selectExpr(
            *common_exprs,
            "true AS is_edge",
            "edge_id",
            "src_id",
            "dst_id",
            "file_hash IS NOT NULL AS has_hash",
        )
        nodes = filter_valid_messages(decode_nodes(topics.stream(NODES))).filter(
            "file_hash IS NOT NULL"
        )
        super().__init__(
            union_all(
                [edges, nodes.selectExpr(*common_exprs, "false AS is_edge", "node_id")]
            ),
            path,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return super().apply(batch_df.distinct(), batch_id)

    def detail_table(self, path: str, schema: Schema) -> KeyedTable:
        return KeyedTable(self.spark, path, schema, self.detail_key, sort_by="sent")

    def details_around(self, changed: DataFrame) -> DataFrame:
        """Return the edges within the join window of the changed rows, and all nodes that can match them."""
        earliest, latest = changed.selectExpr(
            "coalesce(min(sent), 0)", "coalesce(max(sent), 0)"
        ).first()
        edge_filter, node_filter = (
            f"sent BETWEEN {earliest - window_micros} AND {latest + window_micros}"
            for window_micros in (JOIN_WINDOW_MICROS, 2 * JOIN_WINDOW_MICROS)
        )
        candidates = self.details.read(
            f"{node_filter} AND (NOT is_edge OR {edge_filter})"
        )
        return lookup_join(
            candidates,
            stage(changed.select(*self.group).distinct()),
            self.group,
            "left_semi",
        )

    def summarise(self, details: DataFrame) -> DataFrame:
        timeline = details.selectExpr(
            "* EXCEPT (node_id, src_id, dst_id)",
            "explode(if(is_edge, array(src_id, dst_id), array(node_id))) AS end_id",
            f"if(is_edge, sent - {JOIN_WINDOW_MICROS}, sent) AS moment",
        )
        matched = with_chunked_window(
            timeline,
            ["version_hash", "end_id"],
            ["moment", "NOT is_edge"],
            chunk_width=MICROS_PER_MINUTE,
            arrival=next_non_null("if(is_edge, NULL, sent)"),
        )
        latencies = summarise(
            matched.filter("is_edge"),
            [*self.result_key, "edge_id"],
            f"""if(count_if(has_hash AND arrival - sent <= {JOIN_WINDOW_MICROS}) = 2,
                greatest(max(arrival - sent), 0), NULL) AS wait_micros""",
        )
        kind_expr = "CASE WHEN wait_micros = 0 THEN 'ready' WHEN wait_micros > 0 THEN 'early' ELSE 'unmatched' END"
        return latencies.selectExpr("*", f"{kind_expr} AS arrival_kind")
