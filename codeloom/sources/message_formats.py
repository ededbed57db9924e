"""Definitions of the four topics and their JSON message schemas.

Each schema is declared once and shared by the lenient readers and the strict validator.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from codeloom.sources.schemas import EDGE_TYPES

SCHEMA_VERSION = "1.0.0"


@dataclass(frozen=True)
class Field:
    """A field of a JSON object. Additional, undeclared fields are always allowed.

    ``kind`` is ``string``, ``date-time``, ``integer``, ``strings`` (an array), ``object``, or
    ``counts`` (an object whose entries are parsed but not validated).
    """

    name: str
    kind: str = "string"
    required: bool = False
    nullable: bool = False
    choices: tuple[str, ...] = ()
    children: tuple[Field, ...] = ()


@dataclass(frozen=True)
class Topic:
    """A topic of keyed messages. If ``retention`` is unset, log compaction keeps the latest message per key."""

    name: str
    event_type: str
    partitions: int
    payload: tuple[Field, ...]
    retention: timedelta | None = None

    @property
    def table(self) -> str:
        """The table name used when exporting the topic."""
        return f"{self.event_type}_messages"

    @property
    def fields(self) -> tuple[Field, ...]:
        """The common envelope fields, followed by this topic's payload fields."""
        return (
            Field("schema_version", required=True),
            Field("event_type", required=True, choices=(self.event_type,)),
            EVENT_TIME,
            FILE_ID,
            *self.payload,
        )


EVENT_TIME = Field("event_time", "date-time", required=True)
FILE_ID = Field("file_id", required=True)

NODES = Topic(
    name="cpg.nodes",
    event_type="node",
    partitions=6,
    payload=(
        Field("rel_path"),
        Field("file_hash", required=True),
        Field(
            "node",
            "object",
            required=True,
            children=(
                Field("id", required=True),
                Field("type", required=True),
                Field("label"),
                Field("code"),
                Field("start_line", "integer", nullable=True),
                Field("end_line", "integer", nullable=True),
                Field("scope_id"),
            ),
        ),
    ),
)

EDGES = Topic(
    name="cpg.edges",
    event_type="edge",
    partitions=6,
    payload=(
        Field("file_hash", required=True),
        Field(
            "edge",
            "object",
            required=True,
            children=(
                Field("id", required=True),
                Field("type", required=True, choices=EDGE_TYPES),
                Field("src_id", required=True),
                Field("dst_id", required=True),
                Field("field"),
                Field("kind"),
                Field("var"),
                Field("callee"),
            ),
        ),
    ),
)

METADATA = Topic(
    name="cpg.metadata",
    event_type="metadata",
    partitions=1,
    payload=(
        Field("rel_path", required=True),
        Field("file_hash", required=True),
        Field("loc", "integer"),
        Field("num_ast_nodes", "integer"),
        Field("num_edges", "integer"),
        Field(
            "edge_counts",
            "counts",
            children=tuple(Field(t, "integer") for t in EDGE_TYPES),
        ),
        Field("num_functions", "integer"),
        Field("num_classes", "integer"),
        Field("imports", "strings"),
    ),
)

ERRORS = Topic(
    name="cpg.errors",
    event_type="error",
    partitions=1,
    retention=timedelta(days=7),
    payload=(
        Field("rel_path", required=True),
        Field("error_type", required=True),
        Field("message", required=True),
    ),
)

TOPICS = (NODES, EDGES, METADATA, ERRORS)
COMPACTED_TOPICS = tuple(topic for topic in TOPICS if topic.retention is None)
