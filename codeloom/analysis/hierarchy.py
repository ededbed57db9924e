"""Resolve cross-file inheritance: each class's method resolution order (MRO) and where its methods are defined."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Sequence
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame

from codeloom.analysis.symbols import SymbolTable, dotted_names
from codeloom.functions import ids, roles
from codeloom.plans.grouping import summarise
from codeloom.plans.skew import lookup_join, salted_join
from codeloom.plans.staging import stage
from codeloom.plans.traversal import all_origins

Mro = list[str] | None

# Classes are linearised in batches whose combined ancestor count is roughly this size.
MEMBERS_PER_BATCH = 20_000

# Matches a base expression, with or without its subscripts, and captures the class path and base index.
_BASE_CLASS_PATTERN = (
    r"r'^(.*:ClassDef)/bases\[(\d+)\]:(?:Subscript/value\[0\]:)*+\w+$'"
)


def ancestors_and_methods(syntax: DataFrame) -> DataFrame:
    """Return one row per class in staged syntax rows and MRO entry, with the methods that entry provides.

    A base is included only if its file's module-level symbols resolve it to a class in the source tree.
    """
    classes = syntax.filter("node_type = 'ClassDef'").selectExpr(
        "node_id AS class_id", "file_id"
    )
    mros = stage(resolution_orders(classes, stage(_declared_bases(syntax))))
    resolved_methods = summarise(
        summarise(
            salted_join(mros, methods(syntax), ["ancestor_id"]),
            ["class_id", "member"],
            "min(mro_position) AS mro_position",
        ),
        ["class_id", "mro_position"],
        "sort_array(collect_list(member)) AS members",
    )
    return (
        mros.join(classes, "class_id")
        .join(resolved_methods, ["class_id", "mro_position"], "left")
        .selectExpr(
            "class_id",
            "ancestor_id",
            "file_id",
            "mro_position",
            "consistent",
            "coalesce(members, array()) AS supplied_methods",
        )
    )


def methods(syntax: DataFrame) -> DataFrame:
    """Return the last method definition for each class (``ancestor_id``) and ``member`` name."""
    return summarise(
        syntax.filter(roles.IS_METHOD),
        ["parent_id AS ancestor_id", "node_label AS member"],
        "max_by(node_id, preorder) AS method_id",
    )


def resolution_orders(classes: DataFrame, bases: DataFrame) -> DataFrame:
    """Return each ``class_id`` with every ``ancestor_id`` and its ``mro_position`` (0 for the class itself).

    ``bases`` has the columns ``class_id``, ``base_no`` and ``base_id``. A graph traversal collects the
    ancestors so that each class can be linearised from a single row. A class with no valid MRO has
    ``consistent`` set to false and lists only itself as an ancestor.
    """
    base_lists = summarise(
        bases,
        ["class_id AS origin"],
        "sort_array(collect_list((base_no, base_id))).base_id AS bases",
    )
    ancestors = all_origins(
        bases.selectExpr("base_id AS src", "class_id AS dst"),
        classes.selectExpr("class_id AS vertex", "class_id AS origin", "0 AS hops"),
    )
    hierarchies = summarise(
        lookup_join(ancestors, base_lists, ["origin"], "left"),
        ["vertex AS class_id"],
        "map_from_entries(collect_list((origin, coalesce(bases, array())))) AS family",
    )
    return hierarchies.mapInArrow(
        _linearise, "class_id string, classes array<string>"
    ).selectExpr(
        "class_id",
        "classes IS NOT NULL AS consistent",
        "posexplode(coalesce(classes, array(class_id))) AS (mro_position, ancestor_id)",
    )


def _declared_bases(syntax: DataFrame) -> DataFrame:
    base_nodes = syntax.filter("contains(node_path, ':ClassDef/bases[')")
    base_positions = base_nodes.filter(
        f"node_path RLIKE {_BASE_CLASS_PATTERN}"
    ).selectExpr(
        "node_id",
        f"{ids.element_id('file_id', f'regexp_extract(node_path, {_BASE_CLASS_PATTERN}, 1)')} AS class_id",
        f"try_cast(regexp_extract(node_path, {_BASE_CLASS_PATTERN}, 2) AS int) AS base_no",
    )
    resolved = SymbolTable(syntax).resolve(
        stage(dotted_names(base_nodes).join(base_positions, "node_id"))
    )
    return resolved.filter("target_kind = 'class'").selectExpr(
        "class_id", "base_no", "target_id AS base_id"
    )


def _linearise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        mros: dict[str, Mro] = {}
        for hierarchy in batch["family"]:
            pending = {
                class_id: bases
                for class_id, bases in hierarchy.as_py()
                if class_id not in mros
            }
            try:
                topological_order = list(TopologicalSorter(pending).static_order())
            except CycleError:
                continue
            for class_id in filter(pending.__contains__, topological_order):
                mros[class_id] = _c3_merge(
                    class_id, [*map(mros.get, pending[class_id]), pending[class_id]]
                )
        mro_array = pa.array(
            map(mros.get, batch["class_id"].to_pylist()), pa.list_(pa.string())
        )
        yield pa.record_batch({"class_id": batch["class_id"], "classes": mro_array})


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = ancestor_count = 0
        for end, hierarchy in enumerate(batch["family"], 1):
            ancestor_count += len(hierarchy)
            if ancestor_count >= MEMBERS_PER_BATCH or end == batch.num_rows:
                yield batch[start:end]
                start, ancestor_count = end, 0


def _c3_merge(class_id: str, mros: Sequence[Mro]) -> Mro:
    """Merge MROs with C3: repeatedly take the first head that is not in the tail of any list."""
    if None in mros:
        return None
    merged, queues = [class_id], [deque(mro) for mro in mros]
    tail_counts = Counter(ancestor_id for mro in mros for ancestor_id in mro[1:])
    while queues := [queue for queue in queues if queue]:
        head = next((queue[0] for queue in queues if not tail_counts[queue[0]]), None)
        if head is None:
            return None
        merged.append(head)
        for queue in queues:
            if queue[0] == head:
                queue.popleft()
                tail_counts.subtract(queue and [queue[0]])
    return merged
