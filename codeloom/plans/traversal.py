"""Shortest paths over a table of directed edges, with no limit on path length.

Plain breadth-first search needs one Spark job per hop. Two optimisations reduce that here.

First, like a map-side combiner, each task traverses the edges that fall in the same bounded
block of rows. A connected component of a block that shares no vertex with another block is then
finished. When edges stay within files this covers nearly all of the graph, and only the
unfinished components remain. They are searched as a single block if they fit, otherwise with
iterative joins.

Second, each iteration also applies pointer jumping: an edge whose source has in-degree one is
re-attached to that source's predecessor, and an edge whose source has in-degree zero has nothing
left to propagate and is dropped. The edge count never grows, and trees, chains and chains of
diamonds that span many blocks converge in a number of iterations logarithmic in their depth.

The iteration state is one table of (``vertex``, ``via``, ``origin``, ``hops``, ``fresh``). A row
with a non-null ``via`` is an edge from ``via`` to ``vertex``. Any other row is a known path from
``origin``. ``fresh`` marks the rows that the last iteration added or improved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from codeloom.plans.blocks import (
    Links,
    fits_one_block,
    find_component_roots,
    map_blocks,
    with_locality,
)
from codeloom.plans.grouping import summarise
from codeloom.plans.skew import cluster_by, lookup_join, salted_join
from codeloom.plans.staging import StagedTable, stage, stage_measured

# Below this product of edge and path counts, no vertex can fan out enough to justify a salted join.
TILING_THRESHOLD = 200_000_000
# A block that exceeds this step budget defers the rest to the iterative joins, which balance the load.
STEPS_PER_BLOCK = 2_000_000
# A block's paths are held as integer codes and decoded to strings in batches of this size.
ROWS_PER_BATCH = 10_000

_PATH_COLUMNS = ("vertex", "origin", "hops")
_UNREACHED = np.iinfo(np.int64).max
_COMPONENT_KEY = ["block_id", "piece_no"]
_SEARCH_RESULT_SCHEMA = "vertex string, via string, origin string, hops int, piece_no bigint, is_cut_short boolean"


def nearest_origins(
    links: DataFrame, seeds: DataFrame, hops_per_link: int = 1
) -> DataFrame:
    """Return each reachable vertex's nearest origin and hop count, breaking ties by smallest origin.

    ``links`` has ``src`` and ``dst``. ``seeds`` and the result have ``vertex``, ``origin`` and
    ``hops``. Both inputs may have a ``locality`` that connected rows tend to share; it affects
    only performance. With ``hops_per_link`` 0 this finds the smallest origin that reaches a vertex.
    """
    return _search(links, seeds, hops_per_link, every_origin=False)


def all_origins(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Like :func:`nearest_origins`, but return a row for each origin that reaches a vertex."""
    return _search(links, seeds, 1, every_origin=True)


def _search(
    links: DataFrame, seeds: DataFrame, hops: int, every_origin: bool
) -> DataFrame:
    seed_paths = with_locality(seeds, "vertex").selectExpr(
        "vertex", "NULL AS via", "origin", "hops", "locality"
    )
    edges = with_locality(links, "src").selectExpr(
        "dst", "src", "NULL", str(hops), "locality"
    )
    rows = seed_paths.union(edges).selectExpr(
        "* EXCEPT (locality)", "xxhash64(locality) AS locality"
    )
    return _search_blocks(cluster_by(rows, ["locality"]), hops, every_origin)


def _search_blocks(blocks: DataFrame, hops: int, every_origin: bool) -> DataFrame:
    block_results = stage_measured(
        map_blocks(
            blocks, partial(_search_block, hops, every_origin), _SEARCH_RESULT_SCHEMA
        ),
        "count_if(is_cut_short) AS cut_short",
        "min(block_id) < max(block_id) AS is_split",
    )
    paths = block_results.rows.filter("via IS NULL")
    if not any(block_results.metrics.values()):
        return paths.selectExpr(*_PATH_COLUMNS)
    unfinished_components = stage_measured(
        _open_pieces(block_results.rows), "count(*) AS pieces"
    )
    if not unfinished_components.metrics["pieces"]:
        return paths.selectExpr(*_PATH_COLUMNS)

    finished_paths = paths.join(
        unfinished_components.rows, _COMPONENT_KEY, "left_anti"
    ).selectExpr(*_PATH_COLUMNS)
    unfinished_rows = block_results.rows.join(
        unfinished_components.rows, _COMPONENT_KEY, "left_semi"
    )
    state = _keep_best(unfinished_rows.selectExpr("*", "true AS fresh"), every_origin)
    if not block_results.metrics["cut_short"] and fits_one_block(
        state.metrics["links"] + state.metrics["paths"]
    ):
        block = state.rows.select("vertex", "via", "origin", "hops").coalesce(1)
        return finished_paths.union(_search_blocks(block, hops, every_origin))
    while state.metrics["links"] and state.metrics["fresh_paths"]:
        previous_state = state
        state = _keep_best(_extend_paths(state, every_origin), every_origin)
        previous_state.discard()
    return finished_paths.union(
        state.rows.filter("via IS NULL").selectExpr(*_PATH_COLUMNS)
    )


def _open_pieces(block_results: DataFrame) -> DataFrame:
    """Return the components that share a vertex across blocks or whose search hit the step budget.

    A vertex belongs to at most one component per block. Hash collisions only cause extra work.
    """
    endpoints = block_results.selectExpr(
        "explode(array(vertex, via)) AS id", *_COMPONENT_KEY
    ).filter("id IS NOT NULL")
    memberships = endpoints.selectExpr("xxhash64(id) AS id", *_COMPONENT_KEY)
    shared_vertices = summarise(
        memberships, ["id"], "min(block_id) < max(block_id) AS is_shared"
    ).filter("is_shared")
    boundary_components = lookup_join(
        memberships, stage(shared_vertices), ["id"], "left_semi"
    ).select(_COMPONENT_KEY)
    return boundary_components.union(
        block_results.filter("is_cut_short").select(_COMPONENT_KEY)
    ).distinct()


def _extend_paths(state: StagedTable, every_origin: bool) -> DataFrame:
    """Propagate known paths along the edges, and re-attach or drop edges by pointer jumping."""
    edges = state.rows.filter("via IS NOT NULL")
    paths = state.rows.filter("via IS NULL")
    in_edges = summarise(
        edges,
        ["vertex"],
        "if(count(*) = 1, min(via), vertex) AS via",
        "NULL AS origin",
        "if(count(*) = 1, min(hops), 0) AS hops",
        "count(*) = 1 AS fresh",
    )
    out_edges = edges.selectExpr(
        "via AS vertex", "vertex AS target", "hops AS length", "fresh AS unused"
    )
    prefixes = paths.unionByName(in_edges)
    if (
        every_origin
        and state.metrics["links"] * state.metrics["paths"] > TILING_THRESHOLD
    ):
        joined = salted_join(out_edges, prefixes, ["vertex"])
    else:
        joined = lookup_join(out_edges, prefixes, ["vertex"])
    extended = joined.filter("via IS NOT NULL OR fresh OR unused").selectExpr(
        "target AS vertex",
        "via",
        "origin",
        "hops + length AS hops",
        "via IS NULL OR fresh AS fresh",
    )
    return extended.union(
        paths.selectExpr("vertex", "via", "origin", "hops", "false AS fresh")
    )


def _keep_best(rows: DataFrame, every_origin: bool) -> StagedTable:
    """Deduplicate edges and paths by fewest hops; ties keep the existing row so the search terminates."""
    keys = ["vertex", "via", "origin"] if every_origin else ["vertex", "via"]
    sort_key = "struct(hops, fresh)" if every_origin else "struct(hops, origin, fresh)"
    shortest = summarise(
        rows.filter("NOT vertex <=> via"), keys, f"min({sort_key}) AS best"
    )
    return stage_measured(
        shortest.selectExpr(*keys, "best.*"),
        "count(via) AS links",
        "count_if(via IS NULL) AS paths",
        "count_if(via IS NULL AND fresh) AS fresh_paths",
    )


def _search_block(
    hops_per_link: int, every_origin: bool, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the block's edges and the paths found within it, each labelled with its component."""
    is_edge = block["via"].is_valid().to_numpy(zero_copy_only=False)
    edge_indices = np.flatnonzero(is_edge)
    seed_indices = np.flatnonzero(~is_edge)
    via, vertex = (
        pa.chunked_array([block["via"], block["vertex"]]).dictionary_encode().chunks
    )
    origin = block["origin"].dictionary_encode()
    ids = vertex.dictionary
    origin_ids = origin.dictionary.sort()
    ranks = pc.rank(origin.dictionary).to_numpy().astype(np.int64) - 1
    sources = _codes(via, edge_indices)
    targets = _codes(vertex, edge_indices)
    seeds = (
        _codes(vertex, seed_indices),
        ranks[_codes(origin, seed_indices)],
        block["hops"].take(seed_indices).to_numpy(),
    )
    search = (
        _search_all_origins
        if every_origin
        else partial(_search_nearest_origin, hops_per_link)
    )
    (vertices, origins, hops), frontier = search(
        Links(sources, targets, len(ids)), np.array(seeds)
    )

    roots = find_component_roots(sources, targets, len(ids))
    is_truncated = np.isin(roots, roots[frontier])

    def with_component(rows: pa.RecordBatch, endpoints: np.ndarray) -> pa.RecordBatch:
        rows = rows.append_column("piece_no", pa.array(roots[endpoints]))
        return rows.append_column("is_cut_short", pa.array(is_truncated[endpoints]))

    for batch_slice in _parts(len(edge_indices)):
        yield with_component(
            block.take(edge_indices[batch_slice]), targets[batch_slice]
        )
    for batch_slice in _parts(len(hops)):
        endpoints = vertices[batch_slice]
        columns = [
            ids.take(endpoints),
            pa.nulls(len(endpoints)),
            origin_ids.take(origins[batch_slice]),
            hops[batch_slice].astype(np.int32),
        ]
        yield with_component(pa.record_batch(columns, block.schema), endpoints)


def _codes(encoded: pa.DictionaryArray, row_indices: np.ndarray) -> np.ndarray:
    return encoded.indices.take(row_indices).to_numpy().astype(np.int64)


def _parts(rows: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_BATCH) for start in range(0, rows, ROWS_PER_BATCH)
    )


def _search_nearest_origin(
    hops_per_link: int, links: Links, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return nearest-origin paths as (vertex, origin, hops) columns, and the unexpanded frontier."""
    seed_vertices, origins, hops = seeds
    num_origins = origins.max(initial=0) + 1
    labels = np.full(len(links.degrees), _UNREACHED)
    np.minimum.at(labels, seed_vertices, hops * num_origins + origins)
    frontier = links.spread_lowest(
        labels, np.unique(seed_vertices), hops_per_link * num_origins, STEPS_PER_BLOCK
    )
    reached = np.flatnonzero(labels != _UNREACHED)
    return (
        np.array(
            [reached, labels[reached] % num_origins, labels[reached] // num_origins]
        ),
        frontier,
    )


def _search_all_origins(
    links: Links, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run BFS over (origin, vertex) pairs at one hop per edge; return the paths and unexpanded frontier."""
    num_vertices = len(links.degrees)
    steps_left = STEPS_PER_BLOCK
    visited = _Int64Set()
    paths = []
    while seeds.size:
        hops = seeds[2].min()
        (vertices, origins, _), deferred_seeds = (
            seeds[:, seeds[2] == hops],
            seeds[:, seeds[2] > hops],
        )
        new_pairs = visited.add(origins * num_vertices + vertices)
        origins, vertices = np.divmod(new_pairs, num_vertices)
        if (steps_left := steps_left - links.degrees[vertices].sum()) < 0:
            break
        paths.append([vertices, origins, np.full(len(new_pairs), hops)])
        source_indices, targets = links.follow(vertices)
        seeds = np.hstack(
            [
                deferred_seeds,
                [
                    targets,
                    origins[source_indices],
                    np.full(len(source_indices), hops + 1),
                ],
            ]
        )
    return np.hstack([*paths, seeds]), seeds[0]


class _Int64Set:
    """A set using eight bytes per value. Recent values are buffered separately to keep small inserts cheap."""

    def __init__(self) -> None:
        self._older = self._recent = np.array([_UNREACHED])

    def add(self, values: np.ndarray) -> np.ndarray:
        """Add ``values`` and return those that were not already present."""
        new_values = np.unique(values)
        for existing in (self._older, self._recent):
            new_values = new_values[
                existing[existing.searchsorted(new_values)] != new_values
            ]
        self._recent = np.sort(np.append(self._recent, new_values), kind="stable")
        if len(self._recent) > ROWS_PER_BATCH:
            self._older = np.sort(np.append(self._older, self._recent), kind="stable")
            self._recent = np.array([_UNREACHED])
        return new_values
