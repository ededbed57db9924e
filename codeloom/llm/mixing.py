"""Mix sources to target weights using only DataFrame operations.

Each document is assigned a pseudorandom hash key. Range partitioning by source and key, followed
by a prefix sum, gives its word offset within its source. Each source contributes as many full
epochs as fit its word budget, then documents in key order until the budget is met exactly.
A source can span range partitions, so large sources are distributed across many tasks. Only keys
and sizes are sorted: texts are filtered map-side by comparing their key with the source's cutoff key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.llm.texts import doc_id, repartition_if_small, unpack_doc_with_text
from codeloom.plans.grouping import summarise
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import StagedTable, stage, stage_measured
from codeloom.session import task_count

Weights = Mapping[str | None, float] | Sequence[float]

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"
COPIES_PER_RUN = 10_000

# Non-null source key that sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', source), '1') AS source_key"
_DOCUMENT_KEY = ["source_key", "random_key", "identity"]
_SORT_KEY = "struct(random_key, identity)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned cyclically to the sources in code point order. The total budget is ``share`` times the
    corpus word count. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the other sources in proportion to their weights.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (per source), ``taken``
    (words sampled across all epochs) and ``source``. For each source, ``taken`` sums to the rounded
    target. Null sources and ids are valid values, and the null source sorts last. Null and empty
    texts have size 0. Duplicate rows are counted and returned individually. Empty input returns no rows.
    """
    deduplicated = _distinct_documents(docs, seed)
    plan_df = _build_plan(deduplicated.rows, weights, share, max_epochs)
    return _numbered_copies(plan_df, deduplicated.metrics["most_copies"]).selectExpr(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        "epochs * size + least(size, greatest(0, extra - copy * size)) AS taken",
        "if(source_key = '1', NULL, substr(source_key, 2)) AS source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with the same columns as ``docs``.

    A document appears once per epoch in which it is sampled, always with its original id. At most
    one row per source is truncated to fit the word budget. Rows with no words are dropped.
    Rows with the same id, source and text are duplicates. Each keeps its other column values, unless
    the cutoff falls within the duplicate group: then an arbitrary row represents the group in the last epoch.
    """
    plan_df = _build_plan(
        _distinct_documents(docs, seed).rows, weights, share, max_epochs
    )
    cutoff_docs_df = plan_df.filter(
        "cut >= words_before AND cut < words_before + size * copies"
    )
    cutoffs = stage_measured(
        cutoff_docs_df.selectExpr(
            "source_key",
            f"{_SORT_KEY} AS cut_place",
            "epochs",
            "size",
            "copies",
            "extra",
        ),
        "coalesce(max(copies), 0) AS most_copies",
    )
    keyed_df = _add_document_keys(
        docs.filter(F.col("text").rlike(NON_WHITESPACE)),
        seed,
        F.struct("*").alias("doc"),
    )
    joined_df = lookup_join(
        keyed_df, cutoffs.rows, ["source_key"], keys_like=docs.selectExpr(_SOURCE_KEY)
    )
    words = F.split("doc.text", f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
    truncated_text = F.array_join(F.slice(words, 1, F.col("cut_after").cast("int")), "")
    return unpack_doc_with_text(
        _taken_rows(joined_df, cutoffs.metrics["most_copies"]),
        F.when(F.col("cut_after").isNotNull(), truncated_text),
    )


def _taken_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Emit each ``doc`` once per time it is sampled, with a ``cut_after`` word limit (null if not truncated)."""
    is_at_cutoff = f"{_SORT_KEY} = cut_place AND extra > 0"
    full_docs_sql = (
        f"array_repeat(bigint(NULL), int(epochs) + int({_SORT_KEY} < cut_place))"
    )
    partial_doc_sql = f"if({is_at_cutoff} AND copies = 1, array(extra), array())"
    sampled_df = df.selectExpr(
        "doc", f"explode(concat({full_docs_sql}, {partial_doc_sql})) AS cut_after"
    )
    if max_copies < 2:
        return sampled_df
    # Duplicates share a sort key, so comparing keys cannot determine which ones precede the cutoff.
    tied_df = df.filter(f"{is_at_cutoff} AND copies > 1").dropDuplicates(["source_key"])
    copies_df = _numbered_copies(tied_df, max_copies).selectExpr(
        "doc", "size", "extra - copy * size AS words_left"
    )
    return sampled_df.union(
        copies_df.filter("words_left > 0").selectExpr(
            "doc", "if(words_left < size, words_left, NULL)"
        )
    )


def _numbered_copies(documents: DataFrame, max_copies: int) -> DataFrame:
    """Explode each document into one row per ``copy``, batching large duplicate groups across tasks."""
    batches_df = documents.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_RUN})) AS first_copy"
    )
    if max_copies > COPIES_PER_RUN:
        batches_df = batches_df.repartition(
            task_count(documents.sparkSession), "random_key", "first_copy"
        )
    copy_indices_sql = (
        f"sequence(first_copy, least(first_copy + {COPIES_PER_RUN}, copies) - 1)"
    )
    return batches_df.selectExpr(
        *documents.columns, f"explode({copy_indices_sql}) AS copy"
    )


def _add_document_keys(docs: DataFrame, seed: int, payload: Column) -> DataFrame:
    identity = F.struct(doc_id(), F.xxhash64("text").alias("text_hash"))
    random_key = F.xxhash64(F.lit(seed), identity)
    return docs.select(
        F.expr(_SOURCE_KEY),
        random_key.alias("random_key"),
        identity.alias("identity"),
        payload,
    )


def _distinct_documents(docs: DataFrame, seed: int) -> StagedTable:
    """Stage the distinct document keys with their word count (``size``) and row count (``copies``)."""
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"{NON_WHITESPACE}+")
    ).cast("long")
    keyed_df = _add_document_keys(
        repartition_if_small(docs), seed, word_count.alias("size")
    )
    return stage_measured(
        summarise(keyed_df, [*_DOCUMENT_KEY, "size"], "count(*) AS copies"),
        "coalesce(max(copies), 0) AS most_copies",
    )


def _build_plan(
    documents: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """For each distinct document, add its source's full ``epochs`` and the ``extra`` words from its ``copies``."""
    offsets_df = _with_prefix_sums(
        documents, _DOCUMENT_KEY, words_before="size * copies"
    )
    budgets_df = _budgets(documents, weights, share, max_epochs)
    return lookup_join(
        offsets_df, budgets_df, ["source_key"], keys_like=documents
    ).selectExpr("*", "least(size * copies, greatest(0, cut - words_before)) AS extra")


def _budgets(
    documents: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, full epoch count and cutoff offset (``cut``) in the sorted corpus."""
    sizes_df = summarise(documents, ["source_key"], "sum(size * copies) AS source_size")
    indexed_df = _with_prefix_sums(
        sizes_df, ["source_key"], source_no="1", source_start="source_size"
    )
    sources = stage_measured(
        indexed_df.withColumns(
            {
                "weight": _source_weight_column(weights),
                "cap": F.col("source_size") * max_epochs,
            }
        ),
        "coalesce(sum(source_size), 0) AS words",
        "sum(weight) AS weight",
    )
    uncapped_words, uncapped_weight = _compute_uncapped_share(
        sources.rows, share * sources.metrics["words"], sources.metrics["weight"]
    )
    targets_df = sources.rows.withColumn(
        "target", F.least("cap", F.col("weight") * uncapped_words / uncapped_weight)
    )
    return targets_df.selectExpr("*", "bigint(round(target)) AS budget").selectExpr(
        "source_key",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "source_start + budget % greatest(source_size, 1) AS cut",
    )


def _compute_uncapped_share(
    sources: DataFrame, word_budget: float, total_weight: float | None
) -> tuple[float, float]:
    """Return the remaining word budget and total weight of the sources that stay below their cap.

    Sources reach their caps in ascending order of cap / weight. Each prefix of that order is a
    candidate set of capped sources; the correct one maximises words per unit weight for the rest.
    """
    weighted_df = sources.filter("weight > 0").selectExpr("*", "cap / weight AS room")
    candidates_df = _with_prefix_sums(
        weighted_df, ["room", "source_key"], caps="cap", capped_weight="weight"
    ).select(
        (F.lit(float(word_budget)) - F.col("caps")).alias("words"),
        F.greatest(F.lit(total_weight) - F.col("capped_weight"), "weight").alias(
            "weight"
        ),
    )
    best = candidates_df.orderBy(F.expr("-words / weight"), "weight").first()
    return tuple(best) if best else (0.0, 1.0)


def _source_weight_column(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    weights_array = F.lit([float(value) for value in values])
    if not isinstance(weights, Mapping):
        return F.get(weights_array, (F.col("source_no") % len(values)).cast("int"))
    source_keys = F.lit(["1" if source is None else f"0{source}" for source in weights])
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(source_keys, weights_array), "source_key"),
        F.lit(0.0),
    )


def _with_prefix_sums(df: DataFrame, order: Sequence[str], **values: str) -> DataFrame:
    """Add an exclusive prefix sum for each expression in ``values``. ``order`` must have no ties.

    The range partitions are staged so that task retries see the same boundaries. The totals have
    one row per shuffle partition, which bounds the size of the global window and the broadcast.
    """
    partitioned_df = stage(
        df.repartitionByRange(*order).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )
    totals_df = summarise(
        partitioned_df,
        ["range_no"],
        *(f"sum({expr}) AS {name}" for name, expr in values.items()),
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = totals_df.selectExpr(
        "range_no",
        *(
            f"coalesce(sum({name}) OVER (ORDER BY range_no {window_frame}), 0) AS {name}"
            for name in values
        ),
    )
    partition_window = (
        f"PARTITION BY range_no ORDER BY {', '.join(order)} {window_frame}"
    )
    return partitioned_df.join(F.broadcast(offsets_df), "range_no").selectExpr(
        *df.columns,
        *(
            f"{name} + coalesce(sum({expr}) OVER ({partition_window}), 0) AS {name}"
            for name, expr in values.items()
        ),
    )
