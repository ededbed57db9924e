"""Graph combiners that process rows in bounded-size blocks, regardless of key distribution."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

ROWS_PER_BLOCK = 250_000


def with_locality(df: DataFrame, default_sql: str) -> DataFrame:
    """Add the ``locality`` column used to group rows into blocks, unless it already exists."""
    return (
        df
        if "locality" in df.columns
        else df.selectExpr("*", f"{default_sql} AS locality")
    )


def fits_one_block(row_count: int) -> bool:
    """Return whether a partition of ``row_count`` rows is passed to the combiner as a single block."""
    return row_count <= ROWS_PER_BLOCK


def map_blocks(
    df: DataFrame,
    combine: Callable[[pa.RecordBatch], pa.RecordBatch | Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``combine`` to consecutive blocks of each partition and append a ``block_id`` column.

    If ``df`` has a ``locality`` column, blocks end where its value changes, unless a single value
    fills the block. That column is not passed to ``combine``, which may yield a large result in
    multiple batches.
    """
    rows_per_block = ROWS_PER_BLOCK

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in zip(
            count(TaskContext.get().partitionId() << 32),
            _blocks(batches, rows_per_block),
        ):
            combined = combine(
                block.select(
                    [name for name in block.schema.names if name != "locality"]
                )
            )
            for batch in (
                [combined] if isinstance(combined, pa.RecordBatch) else combined
            ):
                yield batch.append_column(
                    "block_id", pa.array(np.full(batch.num_rows, block_id))
                )

    return df.mapInArrow(combine_partition, f"{schema}, block_id bigint")


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Return the lowest vertex index in each vertex's connected component, using union-find."""
    roots = np.arange(num_vertices)
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


class Links:
    """Directed edges between integer-indexed vertices, with vectorised frontier traversal."""

    def __init__(
        self, sources: np.ndarray, targets: np.ndarray, num_vertices: int
    ) -> None:
        self.degrees = np.bincount(sources, minlength=num_vertices)
        self._ends = np.cumsum(self.degrees)
        self._targets = targets[np.argsort(sources)]

    def follow(self, frontier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source's index in ``frontier`` and the target vertex for each outgoing edge."""
        degrees = self.degrees[frontier]
        indices = np.repeat(np.arange(len(frontier)), degrees)
        return (
            indices,
            self._targets[
                (self._ends[frontier] - np.cumsum(degrees))[indices]
                + np.arange(len(indices))
            ],
        )

    def spread_lowest(
        self,
        labels: np.ndarray,
        frontier: np.ndarray,
        edge_weight: int = 0,
        edge_budget: float = np.inf,
    ) -> np.ndarray:
        """Propagate minimum labels from ``frontier`` in place, adding ``edge_weight`` per edge.

        Traverses at most ``edge_budget`` edges and returns the remaining frontier.
        """
        while (
            len(frontier)
            and (edge_budget := edge_budget - self.degrees[frontier].sum()) >= 0
        ):
            indices, targets = self.follow(frontier)
            candidate_labels = labels[frontier][indices] + edge_weight
            is_lower = candidate_labels < labels[targets]
            np.minimum.at(labels, targets[is_lower], candidate_labels[is_lower])
            frontier = np.unique(targets[is_lower])
        return frontier


def strongly_connected_components(
    sources: np.ndarray, targets: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Return the representative vertex of each vertex's strongly connected component."""
    pivots = np.arange(num_vertices)
    rng = np.random.default_rng(0)
    while len(sources):
        active_vertices = rng.permutation(np.union1d(sources, targets))
        forward_labels = np.zeros(num_vertices, np.int64)
        forward_labels[active_vertices] = np.arange(len(active_vertices))
        backward_labels = forward_labels.copy()
        Links(sources, targets, num_vertices).spread_lowest(
            forward_labels, active_vertices
        )
        Links(targets, sources, num_vertices).spread_lowest(
            backward_labels, active_vertices
        )
        resolved_vertices = active_vertices[
            forward_labels[active_vertices] == backward_labels[active_vertices]
        ]
        pivots[resolved_vertices] = active_vertices[forward_labels[resolved_vertices]]
        colours = forward_labels * num_vertices + backward_labels
        is_active_edge = (colours[sources] == colours[targets]) & (
            forward_labels != backward_labels
        )[sources]
        sources = sources[is_active_edge]
        targets = targets[is_active_edge]
    return pivots


def _blocks(
    batches: Iterator[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= rows_per_block:
            block = pa.concat_batches(buffer)
            boundary = _last_locality_boundary(block)
            # Copy the remaining rows, because a zero-copy slice would keep the whole block in memory.
            buffer = [pa.concat_batches([block.slice(boundary)])]
            row_count = row_count - boundary
            yield block.slice(0, boundary)
    if row_count:
        block, buffer = pa.concat_batches(buffer), []
        yield block


def _last_locality_boundary(block: pa.RecordBatch) -> int:
    if "locality" not in block.schema.names:
        return block.num_rows
    localities = block["locality"].to_numpy(zero_copy_only=False)
    mismatch_indices = np.flatnonzero(localities != localities[-1])
    return int(mismatch_indices[-1]) + 1 if len(mismatch_indices) else block.num_rows
