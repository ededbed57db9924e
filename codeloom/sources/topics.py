"""A common interface for three topic backends: Parquet directories, Kafka, and exported tables.

Every backend returns rows with the :data:`codeloom.sources.schemas.MESSAGE` schema plus a
``topic`` column containing the topic name.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from codeloom.functions.sql import quote
from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.grouping import union_all
from codeloom.plans.sizing import estimated_bytes, use_all_cores
from codeloom.plans.staging import observe_metrics
from codeloom.session import task_count
from codeloom.sources import filesystem
from codeloom.sources.message_formats import TOPICS, Topic
from codeloom.sources.outputs import Output, write_parquet
from codeloom.sources.schemas import MESSAGE, to_ddl
from codeloom.sources.tables import read_table, stream_parquet, stream_table

KAFKA_FORMAT = "kafka"
KAFKA_BATCH_MESSAGES_PER_TASK = 1_000_000


class TopicReader(ABC):
    """Base class for batch and streaming reads of topics from the earliest offset."""

    def read(self, *topics: Topic) -> DataFrame:
        """Read all messages currently in the given topics."""
        return union_all(
            _with_topic_column(self._read(topic), topic) for topic in topics
        )

    def stream(self, *topics: Topic) -> DataFrame:
        """Stream all existing and new messages from the given topics."""
        return union_all(
            _with_topic_column(self._stream(topic), topic) for topic in topics
        )

    @abstractmethod
    def _read(self, topic: Topic) -> DataFrame: ...

    @abstractmethod
    def _stream(self, topic: Topic) -> DataFrame: ...


class Topics(TopicReader):
    """Base class for topic backends that also support publishing."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def publish(self, messages_by_topic: Mapping[Topic, DataFrame]) -> dict[str, int]:
        """Append (``msg_key``, ``msg_value``) rows and return the number published per topic."""
        writes = [
            partial(self._append, topic, messages)
            for topic, messages in messages_by_topic.items()
        ]
        counts = run_concurrently(self.spark, *writes)
        return {topic.name: count for topic, count in zip(messages_by_topic, counts)}

    @abstractmethod
    def _append(self, topic: Topic, messages: DataFrame) -> int: ...


class ExportedTopics(TopicReader):
    """Read-only topics backed by the exported ``<event type>_messages`` tables in a data directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.files_per_batch = files_per_batch

    def _read(self, topic: Topic) -> DataFrame:
        return read_table(self.spark, self.data_dir, topic.table)

    def _stream(self, topic: Topic) -> DataFrame:
        stream_df = stream_table(
            self.spark, self.data_dir, topic.table, self.files_per_batch
        )
        return use_all_cores(stream_df, estimated_bytes(self._read(topic)))


class FolderTopics(Topics):
    """Append-only topics stored as Parquet directories, with one subdirectory per publishing run.

    Messages are hash-partitioned by key. Offsets are unique and increase across runs.
    They are not consecutive, which lets each task assign its own offsets without a shuffle.
    A rewritten topic moves to a new directory, which streams pick up when they are restarted.
    """

    def __init__(
        self, spark: SparkSession, root: str, files_per_batch: int | None = None
    ) -> None:
        """Create any missing topics, leaving existing ones unchanged."""
        super().__init__(spark)
        self.root = root
        self.files_per_batch = files_per_batch
        for topic in TOPICS:
            filesystem.make_folder(spark, self._folder(topic))

    def copy_from(self, source: TopicReader, *topics: Topic) -> FolderTopics:
        """Overwrite the given topics with their messages from ``source``."""
        run_concurrently(
            self.spark,
            *(partial(self.switch_to, topic, source.read(topic)) for topic in topics),
        )
        return self

    def switch_to(self, topic: Topic, messages: DataFrame) -> None:
        """Replace the topic's contents with ``messages``, preserving their partitions and offsets.

        The switch is atomic, and publishing resumes after the highest offset ever used.
        """
        next_offset = self._next_offset(topic)
        df, observation = observe_metrics(
            messages.select(*MESSAGE), "greatest(max(msg_offset), 0) + 1 AS next_offset"
        )
        with self._homes(topic).new_version() as version:
            write_parquet(df, f"{version.path}/{_format_run_name(0)}")
            next_run = _format_run_name(
                max(next_offset, observation.get["next_offset"])
            )
            filesystem.make_folder(self.spark, f"{version.path}/{next_run}")

    def superseded_paths(self) -> list[str]:
        """List the directories of old topic versions, for retention cleanup."""
        topic_paths = (
            [*(v.path for v in self._homes(t).versions()), f"{self.root}/{t.name}"]
            for t in TOPICS
        )
        return [
            path
            for paths in topic_paths
            for path in paths[1:]
            if filesystem.exists(self.spark, path)
        ]

    def _read(self, topic: Topic) -> DataFrame:
        return self._scan(self._folder(topic))

    def _stream(self, topic: Topic) -> DataFrame:
        return stream_parquet(
            self.spark, self._folder(topic), MESSAGE, self.files_per_batch
        )

    def _append(self, topic: Topic, messages: DataFrame) -> int:
        first_offset = self._next_offset(topic)
        records = messages.selectExpr(
            f"{first_offset} + monotonically_increasing_id() AS msg_offset",
            f"int(pmod(xxhash64(msg_key), {topic.partitions})) AS msg_partition",
            "current_timestamp() AS msg_time",
            "msg_key",
            "msg_value",
        )
        records, observation = observe_metrics(
            records, "count(*) AS messages", "max(msg_offset) AS last_offset"
        )
        write_parquet(records, self._run_folder(topic, first_offset), "append")
        metrics = observation.get
        if metrics["messages"]:
            # The name of this empty directory records the starting offset for the next run.
            filesystem.make_folder(
                self.spark, self._run_folder(topic, metrics["last_offset"] + 1)
            )
        return metrics["messages"]

    def _next_offset(self, topic: Topic) -> int:
        run_names = filesystem.list_names_descending(self.spark, self._folder(topic))
        first_offset = int(next(run_names, "from-0").removeprefix("from-"))
        last_run_dir = self._run_folder(topic, first_offset)
        if not any(filesystem.list_names_descending(self.spark, last_run_dir)):
            return first_offset
        # The last run was empty or interrupted. Its messages may have been consumed, and its
        # uncommitted files would be committed along with anything else written to its directory.
        next_offset_expr = f"coalesce(max(msg_offset), {first_offset}) + 1"
        return self._scan(last_run_dir).selectExpr(next_offset_expr).first()[0]

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(MESSAGE)).parquet(
            path, recursiveFileLookup=True
        )

    def _homes(self, topic: Topic) -> Output:
        return Output(self.spark, f"{self.root}/moved/{topic.name}")

    def _folder(self, topic: Topic) -> str:
        return next(
            (version.path for version in self._homes(topic).versions()),
            f"{self.root}/{topic.name}",
        )

    def _run_folder(self, topic: Topic, first_offset: int) -> str:
        return f"{self._folder(topic)}/{_format_run_name(first_offset)}"


class KafkaTopics(Topics):
    """Topics backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str) -> None:
        super().__init__(spark)
        self._options = {"kafka.bootstrap.servers": bootstrap_servers}

    def _read(self, topic: Topic) -> DataFrame:
        return self._subscribe(self.spark.read, topic)

    def _stream(self, topic: Topic) -> DataFrame:
        batch_size = KAFKA_BATCH_MESSAGES_PER_TASK * task_count(self.spark)
        return self._subscribe(
            self.spark.readStream.option("maxOffsetsPerTrigger", batch_size), topic
        )

    def _subscribe(
        self, reader: DataFrameReader | DataStreamReader, topic: Topic
    ) -> DataFrame:
        records = reader.load(
            format=KAFKA_FORMAT,
            subscribe=topic.name,
            startingOffsets="earliest",
            # Without this, read parallelism is limited to the topic's partition count.
            minPartitions=task_count(self.spark),
            **self._options,
        )
        return records.selectExpr(
            "offset AS msg_offset",
            "partition AS msg_partition",
            "timestamp AS msg_time",
            "string(key) AS msg_key",
            "string(value) AS msg_value",
        )

    def _append(self, topic: Topic, messages: DataFrame) -> int:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records, observation = observe_metrics(records, "count(*) AS messages")
        options = {
            **self._options,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        records.write.save(
            format=KAFKA_FORMAT, mode="append", topic=topic.name, **options
        )
        return observation.get["messages"]


def _format_run_name(first_offset: int) -> str:
    return f"from-{first_offset:019d}"


def _with_topic_column(messages: DataFrame, topic: Topic) -> DataFrame:
    return messages.selectExpr(f"{quote(topic.name)} AS topic", "*")
