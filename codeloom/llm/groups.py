"""Helpers for mapping over many bounded-size groups and finding connected components in the resulting links."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from codeloom.llm.arrays import run_offsets
from codeloom.plans.components import connected_components
from codeloom.plans.grouping import summarise
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage_measured

GroupMapFunc = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]

TILE_KEY = ("low_block", "high_block")


def map_groups(
    df: DataFrame, keys: Sequence[str], func: GroupMapFunc, schema: str
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete groups, with ``offsets`` marking group boundaries.

    Unlike ``applyInArrow``, this makes one call per batch instead of one per group. Keys must be
    non-null integers, and the caller must ensure that groups are small.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending_group = batch[offsets[-1] :]
        if pending_group is not None:
            yield from func(pending_group, np.array([0, pending_group.num_rows]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def into_tiles(df: DataFrame, num_blocks_expr: str) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with blocks 0 to ``num_blocks_expr`` - 1."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {num_blocks_expr} - 1)) AS partner"
    ).selectExpr(
        *df.columns,
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )


def linked_classes(edges: DataFrame) -> DataFrame:
    """Return each ``src`` and ``dst`` vertex as ``id``, with its component's smallest id as ``class_id``."""
    staged = stage_measured(edges.select("src", "dst"), "count(*) AS links")
    components = connected_components(staged.rows, staged.metrics["links"])
    min_ids = summarise(components, ["component"], "min(vertex) AS class_id")
    return lookup_join(components, min_ids, ["component"]).selectExpr(
        "vertex AS id", "class_id"
    )
