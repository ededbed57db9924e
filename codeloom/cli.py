"""Command-line interface. Each command prints one JSON object and exits with 1 if its status is FAIL."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from codeloom.jobs import (
    acceptance,
    discovery,
    parsing,
    proofs,
    recovery,
    sweeps,
    upkeep,
)
from codeloom.jobs.pipeline import Pipeline
from codeloom.queries.catalog import all_queries
from codeloom.session import build_session
from codeloom.sources.databases import FolderDocuments, FolderGraph, MongoDB, Neo4j
from codeloom.sources.mirror import Mirror
from codeloom.sources.outputs import Output, read_summary, write_table
from codeloom.sources.schemas import FILE_SAVE, SOURCE_FILE, to_ddl
from codeloom.sources.stores import Stores
from codeloom.sources.tables import stream_parquet
from codeloom.sources.topics import FolderTopics, KafkaTopics
from codeloom.streaming import ingest as ingest_jobs
from codeloom.streaming import monitors
from codeloom.streaming.job import StreamJob
from codeloom.streaming.saves import SaveReplay

Command = Callable[[SparkSession, Namespace], dict]

_MONITORS = {
    "rates": monitors.TopicRates,
    "totals": monitors.DirectoryTotals,
    "broken": monitors.BrokenFiles,
    "arrivals": monitors.GenerationArrivals,
    "waits": monitors.EdgeWaits,
}

_BOOLEAN_FLAG = {"action": "store_true"}
_ARGUMENTS = {
    "source": {
        "help": "a folder of source files, or a table of them whose name ends in .parquet"
    },
    "workspace": {
        "help": "the folder that holds the manifest, topics, stores and reports"
    },
    "manifest": {"help": "where discover wrote the manifest"},
    "output": {"help": "where to write the result"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "a folder of exported tables"},
    "saves": {"help": "a folder in which Parquet files of saves arrive"},
    "monitor": {"choices": list(_MONITORS)},
    "--only": {"metavar": "REL_PATH", "help": "work on this one file"},
    "--limit": {"type": int, "help": "list only the first files"},
    "--no-exclude": {**_BOOLEAN_FLAG, "help": "keep test, build and generated files"},
    "--kafka": {"metavar": "SERVERS", "help": "use Kafka instead of topic folders"},
    "--every": {"metavar": "INTERVAL", "help": "keep running, e.g. every '30 seconds'"},
    "--dry-run": {**_BOOLEAN_FLAG, "help": "report, but delete nothing"},
    "--prefix": {"help": "delete the nodes whose id starts with this instead"},
    "--tables": {
        "metavar": "DATA_DIR",
        "help": "write a new folder for the query command",
    },
    "--mongodb": {"metavar": "URI", "help": "keep the documents current here"},
    "--neo4j": {"metavar": "URL", "help": "keep the graph current here"},
    "--databases": {
        "metavar": "FOLDER",
        "help": "keep both current in folder databases instead",
    },
    "--files-per-batch": {
        "type": int,
        "help": "bound batches by topic files instead of bytes",
    },
}
_MIRROR_ARGUMENTS = ("--mongodb", "--neo4j", "--databases")
_OPTIONAL_ARGUMENTS = (
    "kafka",
    "mongodb",
    "neo4j",
    "databases",
    "files_per_batch",
    "only",
)

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(*arguments: str) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        _commands[function.__name__] = function, arguments
        return function

    return register


@_command("source", "output")
def scan(spark: SparkSession, args: Namespace) -> dict:
    """Import the Python files under a directory into a table."""
    file_count = discovery.import_folder(spark, args.source, args.output).count()
    return {"files": file_count, "path": Output(spark, args.output).current_path()}


@_command("source", "output", "--limit", "--no-exclude")
def discover(spark: SparkSession, args: Namespace) -> dict:
    """Write the manifest of a source tree."""
    return discovery.discover(
        spark,
        _read_source_files(spark, args),
        args.output,
        args.limit,
        not args.no_exclude,
    ).totals


@_command("manifest", "source", "output", "--only")
def parse(spark: SparkSession, args: Namespace) -> dict:
    """Parse the files in a manifest and write their messages as JSON Lines."""
    return parsing.parse_to_files(
        spark, args.manifest, _read_source_files(spark, args), args.output, args.only
    )


@_command("manifest", "source", "workspace", "--only", "--kafka")
def publish(spark: SparkSession, args: Namespace) -> dict:
    """Parse the files in a manifest and publish their messages to the topics."""
    graph = parsing.parse_manifest(
        spark, args.manifest, _read_source_files(spark, args), args.only
    )
    return parsing.publish_graph(graph, _build_pipeline(spark, args).topics)


@_command("workspace", "--kafka", "--every", "--files-per-batch", *_MIRROR_ARGUMENTS)
def ingest(spark: SparkSession, args: Namespace) -> dict:
    """Stream the topics into the stores."""
    pipeline = _build_pipeline(spark, args)
    job_factories = (
        ingest_jobs.node_ingest,
        ingest_jobs.edge_ingest,
        ingest_jobs.metadata_ingest,
    )
    return _run_streams(
        [factory(pipeline.topics, pipeline.stores) for factory in job_factories],
        args.every,
    )


@_command("monitor", "workspace", "--kafka", "--every", "--files-per-batch")
def watch(spark: SparkSession, args: Namespace) -> dict:
    """Run a streaming monitor on the topics and update its output table."""
    job = _MONITORS[args.monitor](
        _build_pipeline(spark, args).topics, f"{args.workspace}/monitors/{args.monitor}"
    )
    return _run_streams([job], args.every)


@_command("saves", "workspace", "--every", *_MIRROR_ARGUMENTS)
def follow(spark: SparkSession, args: Namespace) -> dict:
    """Update the stores from a stream of file save events."""
    save_events = stream_parquet(spark, args.saves, FILE_SAVE)
    job = SaveReplay(
        save_events, _build_pipeline(spark, args).stores, f"{args.workspace}/saves"
    )
    return _run_streams([job], args.every)


@_command("source", "workspace", "--kafka", "--files-per-batch", *_MIRROR_ARGUMENTS)
def load(spark: SparkSession, args: Namespace) -> dict:
    """Discover, parse, publish, ingest and verify a source tree."""
    return _build_pipeline(spark, args).load(_read_source_files(spark, args))


@_command("source", "workspace", "--kafka", *_MIRROR_ARGUMENTS)
def backfill(spark: SparkSession, args: Namespace) -> dict:
    """Backfill new stores directly, without publishing the graph to the topics."""
    pipeline = _build_pipeline(spark, args)
    pipeline.backfill(_read_source_files(spark, args))
    return pipeline.verify()


@_command("source", "workspace", "--only", "--kafka", *_MIRROR_ARGUMENTS)
def replay(spark: SparkSession, args: Namespace) -> dict:
    """Update the stores to a new source revision."""
    result = _build_pipeline(spark, args).replay(
        _read_source_files(spark, args), args.only
    )
    return {"messages": result.messages, "swept": result.swept.count()}


@_command("source", "workspace", "--kafka", *_MIRROR_ARGUMENTS)
def judge(spark: SparkSession, args: Namespace) -> dict:
    """Replay a new revision, compare before and after snapshots, and write a verdict per edited file."""
    path = f"{args.workspace}/reports/judgement"
    return _verdict_counts(
        proofs.judge_replay(
            _build_pipeline(spark, args), _read_source_files(spark, args), path
        )
    )


@_command("source", "workspace", "--kafka", *_MIRROR_ARGUMENTS)
def drill(spark: SparkSession, args: Namespace) -> dict:
    """Replay the standard marker edit of every loaded file into the stores and validate the result."""
    path = f"{args.workspace}/reports/drill"
    return _verdict_counts(
        proofs.marker_drill(
            _build_pipeline(spark, args), _read_source_files(spark, args), path
        )
    )


@_command("workspace", "--only", "--dry-run", *_MIRROR_ARGUMENTS)
def sweep(spark: SparkSession, args: Namespace) -> dict:
    """Delete stale nodes and edges from old versions of the files in the manifest."""
    pipeline = _build_pipeline(spark, args)
    path = f"{args.workspace}/reports/sweep"
    report = sweeps.sweep_generations(
        pipeline.stores, pipeline.manifest.entries, path, args.only, args.dry_run
    )
    return {"status": "PASS" if report.passed else "FAIL", **report.leftovers}


@_command("workspace", *_MIRROR_ARGUMENTS)
def settle(spark: SparkSession, args: Namespace) -> dict:
    """Delete stale elements of files whose current version is fully ingested, and list the pending files."""
    pipeline = _build_pipeline(spark, args)
    path = f"{args.workspace}/reports/waiting"
    file_stats = sweeps.sweep_complete_generations(
        pipeline.stores, pipeline.manifest.entries, path
    )
    return dict(file_stats.groupBy("gate").count().collect())


@_command("workspace", "--prefix", *_MIRROR_ARGUMENTS)
def purge(spark: SparkSession, args: Namespace) -> dict:
    """Delete stored data for files that are no longer in the manifest."""
    pipeline = _build_pipeline(spark, args)
    if args.prefix is not None:
        return {
            "elements": sweeps.delete_by_prefix(pipeline.stores, args.prefix).count()
        }
    file_stats = sweeps.purge_removed_files(pipeline.stores, pipeline.manifest.entries)
    return {"files": file_stats.filter("removed").count()}


@_command("workspace", "output", "--only")
def evidence(spark: SparkSession, args: Namespace) -> dict:
    """Write a snapshot of each file's stored counts as JSON."""
    pipeline = _build_pipeline(spark, args)
    proofs.write_evidence(
        *pipeline.stores.read(), pipeline.manifest.entries, args.output, args.only
    )
    return {"path": Output(spark, args.output).current_path()}


@_command("workspace", "--kafka")
def verify(spark: SparkSession, args: Namespace) -> dict:
    """Count the rows in the stores and check for duplicates and missing or incomplete files."""
    return _build_pipeline(spark, args).verify()


@_command("workspace", "--kafka")
def accept(spark: SparkSession, args: Namespace) -> dict:
    """Check every file's stored graph against its document, and write the list of files to replay."""
    pipeline = _build_pipeline(spark, args)
    path = f"{args.workspace}/reports/acceptance"
    return acceptance.run_acceptance_checks(
        *pipeline.stores.read(), pipeline.manifest.entries, pipeline.topics, path
    ).summary


@_command("workspace", "--kafka", "--files-per-batch", *_MIRROR_ARGUMENTS)
def sync(spark: SparkSession, args: Namespace) -> dict:
    """Ingest pending messages and delete stale elements, replicating every change to the databases."""
    pipeline = _build_pipeline(spark, args)
    return {
        "swept": upkeep.synchronise(
            pipeline.topics, pipeline.stores, pipeline.manifest.entries
        ).count()
    }


@_command("workspace", "--kafka")
def validate(spark: SparkSession, args: Namespace) -> dict:
    """Validate every message against its topic's schema."""
    violation_count = upkeep.validate_topics(
        _build_pipeline(spark, args).topics, f"{args.workspace}/reports/validation"
    ).count()
    return {
        "status": "FAIL" if violation_count else "PASS",
        "violations": violation_count,
    }


@_command("workspace", "--kafka")
def rebuild(spark: SparkSession, args: Namespace) -> dict:
    """Truncate the graph store and reload it from the earliest offsets of its topics."""
    pipeline = _build_pipeline(spark, args)
    file_stats = upkeep.rebuild_graph(pipeline.topics, pipeline.stores)
    return (
        file_stats.selectExpr(
            *(f"sum({name}) AS {name}" for name in file_stats.columns[1:])
        )
        .first()
        .asDict()
    )


@_command("workspace", "output", "--kafka")
def tidy(spark: SparkSession, args: Namespace) -> dict:
    """Write copies of the topics with log compaction applied, or seven-day retention for errors."""
    retained = upkeep.tidy_topics(
        _build_pipeline(spark, args).topics, args.output, datetime.now(UTC)
    )
    return {topic.name: messages.count() for topic, messages in retained.items()}


@_command("workspace")
def compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact the topic directories, run a test rebuild, and list the paths that are safe to delete."""
    pipeline = _build_pipeline(spark, args)
    path = f"{args.workspace}/reports/compaction"
    elements = recovery.compact_and_verify_recovery(
        pipeline.topics, path, datetime.now(UTC)
    )
    summary = read_summary(spark, f"{path}/summary") | dict(
        elements.groupBy("outcome").count().collect()
    )
    return summary | {
        "superseded": [*summary["superseded"], *pipeline.stores.superseded_paths()]
    }


@_command("workspace")
def superseded(spark: SparkSession, args: Namespace) -> dict:
    """List the topic and store directories that are no longer read and can be deleted manually."""
    pipeline = _build_pipeline(spark, args)
    return {
        "superseded": [
            *pipeline.topics.superseded_paths(),
            *pipeline.stores.superseded_paths(),
        ]
    }


@_command("workspace", "--kafka")
def reseed(spark: SparkSession, args: Namespace) -> dict:
    """Publish stored elements that are missing from the topics."""
    pipeline = _build_pipeline(spark, args)
    path = f"{args.workspace}/reports/reseed"
    recovery.reseed(pipeline.topics, pipeline.stores, path)
    return read_summary(spark, f"{path}/summary")


@_command("workspace", "--tables", "--kafka", *_MIRROR_ARGUMENTS)
def export(spark: SparkSession, args: Namespace) -> dict:
    """Export the workspace as tables, or resend a full copy of the stores to the databases."""
    Stores(
        spark, f"{args.workspace}/stores", _build_mirror(spark, args)
    ).copy_to_mirror(again=True)
    if args.tables:
        _build_pipeline(spark, args).export_tables(args.tables)
    return {
        "exported": [
            name
            for name in ("tables", "mongodb", "neo4j", "databases")
            if getattr(args, name)
        ]
    }


@_command("name", "data_dir", "output")
def query(spark: SparkSession, args: Namespace) -> dict:
    """Run a predefined query on exported tables and write the result as Parquet."""
    row_count = write_table(
        all_queries()[args.name](spark, args.data_dir), args.output
    ).count()
    return {"rows": row_count, "path": Output(spark, args.output).current_path()}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = ArgumentParser(prog="codeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (function, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(run=function, **dict.fromkeys(_OPTIONAL_ARGUMENTS))
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("codeloom").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    print(json.dumps(result))
    return int(result.get("status") == "FAIL")


def _read_source_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.source.endswith(".parquet"):
        return discovery.as_tree(spark, args.source, args.only)
    version = next(Output(spark, args.source).versions(), None)
    return spark.read.schema(to_ddl(SOURCE_FILE)).parquet(
        version.path if version else args.source
    )


def _build_pipeline(spark: SparkSession, args: Namespace) -> Pipeline:
    if args.kafka:
        topics = KafkaTopics(spark, args.kafka)
    else:
        topics = FolderTopics(spark, f"{args.workspace}/topics", args.files_per_batch)
    return Pipeline(spark, args.workspace, topics, _build_mirror(spark, args))


def _build_mirror(spark: SparkSession, args: Namespace) -> Mirror:
    if folder := args.databases:
        return Mirror(
            FolderGraph(spark, f"{folder}/graph"),
            FolderDocuments(spark, f"{folder}/documents"),
        )
    return Mirror(
        args.neo4j and Neo4j(args.neo4j), args.mongodb and MongoDB(args.mongodb)
    )


def _run_streams(jobs: Sequence[StreamJob], trigger_interval: str | None) -> dict:
    queries = [job.start(trigger_interval) for job in jobs]
    try:
        while not all(
            [streaming_query.awaitTermination(1) for streaming_query in queries]
        ):
            pass
    finally:
        for streaming_query in queries:
            streaming_query.stop()
    return {"batches": sum(job.batches().count() for job in jobs)}


def _verdict_counts(verdicts: DataFrame) -> dict:
    counts = verdicts.selectExpr(
        "count(*) AS files", "count_if(verdict = 'FAIL') AS failed"
    ).first()
    return {"status": "FAIL" if counts.failed else "PASS", **counts.asDict()}
