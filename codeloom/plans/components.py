"""Connected and strongly connected components of a table of links between ids.

Links have ``src`` and ``dst``, and may have a ``locality`` that connected links tend to share, such
as their file. The locality affects only the speed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from codeloom.plans.blocks import (
    fits_one_block,
    find_component_roots,
    map_blocks,
    strongly_connected_components,
    with_locality,
)
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.skew import cluster_by, lookup_join
from codeloom.plans.staging import StagedTable, stage, stage_measured
from codeloom.plans.traversal import nearest_origins

# Trimming is repeated while it leaves at most this share of the links.
TRIM_RATIO_THRESHOLD = 0.9


def connected_components(links: DataFrame, link_count: int | None = None) -> DataFrame:
    """Give both ends of every link a ``component``, ignoring direction.

    The component is one of its vertices, with no promise which. Tasks merge the links of
    bounded blocks into pieces; vertices that lie in several pieces link those pieces, and this
    much smaller graph is treated the same way until no link is left. A known ``link_count``
    saves jobs where the links fill only one block.
    """
    levels, id_type = [], dict(links.dtypes)["src"]
    while True:
        is_last = link_count is not None and fits_one_block(link_count)
        dealt = (
            links.coalesce(1)
            if is_last
            else cluster_by(with_locality(links, "src"), ["locality"])
        )
        ranked = dealt.selectExpr(
            "src",
            "dst",
            f"xxhash64({len(levels)}, src) AS src_rank",
            f"xxhash64({len(levels)}, dst) AS dst_rank",
        )
        pieces = stage(
            map_blocks(
                ranked, _find_block_components, f"vertex {id_type}, piece_id {id_type}"
            )
        )
        if is_last:
            levels.append(pieces.selectExpr("vertex", "piece_id AS component"))
            break
        homes = stage_measured(
            summarise(
                pieces,
                ["vertex"],
                "min(piece_id) AS component",
                "max(piece_id) AS other",
            ),
            "count_if(component != other) AS shared",
        )
        levels.append(homes.rows.drop("other"))
        if not homes.metrics["shared"]:
            break
        bridges = lookup_join(
            pieces, homes.rows.filter("component != other"), ["vertex"]
        )
        both_ways = "inline(array((piece_id AS a, component AS b), (component AS a, piece_id AS b)))"
        between_pieces = stage_measured(
            bridges.filter("piece_id != component")
            .selectExpr(f"{both_ways} AS (src, dst)")
            .distinct(),
            "count(*) AS links",
        )
        links = between_pieces.rows
        link_count = between_pieces.metrics["links"]

    components = levels.pop()
    for level in reversed(levels):
        merged = components.selectExpr("vertex AS component", "component AS merged")
        components = stage(
            lookup_join(level, merged, ["component"], "left").selectExpr(
                "vertex", "coalesce(merged, component) AS component"
            )
        )
    return components


def cyclic_groups(links: DataFrame) -> DataFrame:
    """The vertices that lie on a directed cycle, grouped by mutual reachability.

    Returns ``vertex``, ``group_id`` (the group's smallest vertex) and ``group_size``. Vertices
    without a way in or out are trimmed off. Every other one learns the first of its ancestors and
    the first of its descendants in a hashed order. Where both are the same vertex, that vertex
    names its group. Members of a group always agree on both, so links between vertices that
    disagree are dropped before the next attempt, until one task can finish the rest. No step
    lists the pairs within a group. ``links`` is read repeatedly and should be staged.
    """
    remaining = with_locality(links, "src")
    link_count = links.count()
    found = []
    may_trim = True
    while not fits_one_block(link_count):
        colours = (
            _find_cycle_candidates(remaining)
            if may_trim
            else _colour(remaining, attempt=len(found))
        )
        if not may_trim:
            found.append(colours.filter("pivot IS NOT NULL").select("vertex", "pivot"))
        left = _within_colours(remaining, colours.filter("pivot IS NULL"))
        may_trim = (
            not may_trim or left.metrics["links"] <= TRIM_RATIO_THRESHOLD * link_count
        )
        remaining = left.rows
        link_count = left.metrics["links"]
    last_block = map_blocks(
        remaining.select("src", "dst").coalesce(1),
        _find_block_sccs,
        "vertex string, pivot string",
    )
    found.append(stage(last_block.drop("block_id")))

    loops = (
        links.filter("src = dst")
        .selectExpr("src AS vertex", "true AS loops")
        .distinct()
    )
    members = union_all(found)
    groups = summarise(
        members.join(loops, "vertex", "left"),
        ["pivot"],
        "min(vertex) AS group_id",
        "count(*) AS group_size",
        "count(loops) AS loops",
    ).filter("group_size > 1 OR loops > 0")
    return lookup_join(members, stage(groups), ["pivot"]).drop("pivot", "loops")


def _find_cycle_candidates(links: DataFrame) -> DataFrame:
    """The vertices with both a way in and a way out, all in one colour."""
    ends = links.selectExpr("posexplode(array(src, dst)) AS (side, vertex)")
    vertices = summarise(
        ends, ["vertex"], "min(side) < max(side) AS is_passable"
    ).filter("is_passable")
    return stage(vertices.selectExpr("vertex", "0 AS colour", "string(NULL) AS pivot"))


def _colour(links: DataFrame, attempt: int) -> DataFrame:
    """Each vertex with a hash of its first ancestor and descendant, and its group's pivot if known.

    Both searches run as one, on copies of the graph that are told apart by a prefix.
    """
    both_ways = links.selectExpr(
        "locality",
        "stack(2, '>' || src, '>' || dst, '<' || dst, '<' || src) AS (src, dst)",
    )
    seeds = (
        links.selectExpr("locality", "explode(array(src, dst)) AS id")
        .distinct()
        .selectExpr(
            "locality",
            "explode(array('>' || id, '<' || id)) AS vertex",
            f"concat(hash({attempt}, id), ':', id) AS origin",
            "0 AS hops",
        )
    )
    reached = nearest_origins(both_ways, seeds, hops_per_link=0).withColumnRenamed(
        "vertex", "copied"
    )
    firsts = summarise(
        reached,
        ["substr(copied, 2) AS vertex"],
        "min(origin) FILTER (WHERE startswith(copied, '>')) AS ancestor",
        "min(origin) FILTER (WHERE startswith(copied, '<')) AS descendant",
    )
    pivot = "if(ancestor = descendant, substr(ancestor, instr(ancestor, ':') + 1), NULL) AS pivot"
    return stage(
        firsts.selectExpr("vertex", "xxhash64(ancestor, descendant) AS colour", pivot)
    )


def _within_colours(links: DataFrame, colours: DataFrame) -> StagedTable:
    coloured = links
    for end in ("src", "dst"):
        ends = colours.selectExpr(f"vertex AS {end}", f"colour AS {end}_colour")
        coloured = lookup_join(coloured, ends, [end], keys_like=links)
    agreeing = coloured.filter("src_colour = dst_colour").select(
        "src", "dst", "locality"
    )
    return stage_measured(agreeing, "count(*) AS links")


def _find_block_sccs(links: pa.RecordBatch) -> pa.RecordBatch:
    ends = pa.concat_arrays([links["src"], links["dst"]]).dictionary_encode()
    pivots = strongly_connected_components(
        *np.split(ends.indices.to_numpy(), 2), len(ends.dictionary)
    )
    return pa.record_batch(
        {"vertex": ends.dictionary, "pivot": ends.dictionary.take(pivots)}
    )


def _find_block_components(links: pa.RecordBatch) -> pa.RecordBatch:
    """The connected pieces of one block, each named after its vertex of the lowest rank."""
    ends = pa.concat_arrays([links["src"], links["dst"]]).dictionary_encode()
    codes = ends.indices.to_numpy()
    ranks = np.empty(len(ends.dictionary), np.int64)
    ranks[codes] = np.concatenate([links["src_rank"], links["dst_rank"]])
    by_rank = np.argsort(ranks)
    sources, targets = np.split(np.argsort(by_rank)[codes], 2)
    roots = find_component_roots(sources, targets, len(ranks))
    vertices = ends.dictionary.take(by_rank)
    return pa.record_batch({"vertex": vertices, "piece_id": vertices.take(roots)})
