"""PageRank with a fixed number of iterations.

Each iteration gives every vertex the same base score (the teleport term plus the mass of dangling
vertices), which then propagates along the edges. A score is therefore a weighted sum over walks:
the mass reaching a vertex after 0, 1, 2, ... steps, starting from one unit per vertex. Walks need
no global aggregation between steps, so several steps can run in one Spark job, and they only track
vertices that still receive mass. The weights are derived from the total mass at each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.sizing import fits_broadcast
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage, stage_measured

STEPS_PER_JOB = 4


def page_rank(
    vertices: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to ``vertices`` (one row per ``vertex``). ``links`` must be distinct."""
    vertex_count = max(vertices.count(), 1)
    link_weights = summarise(links, ["src"], f"{damping}D / count(*) AS share")
    weighted_links = stage(lookup_join(links, link_weights, ["src"]))
    walks, step_totals = _propagate_scores(weighted_links, iterations)

    # Scores always sum to 1, so each base score distributes the mass not propagated from earlier ones.
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * total for base, total in zip(reversed(base_scores), step_totals)
        )
        base_scores.append((1 - propagated_mass) / vertex_count)

    step_weights = ", ".join(f"{base!r}D" for base in reversed(base_scores))
    contributions = summarise(
        walks,
        ["src AS vertex"],
        f"sum(amount * array({step_weights})[step]) AS received",
    )
    return vertices.join(contributions, "vertex", "left").selectExpr(
        *vertices.columns, f"{base_scores[-1]!r}D + coalesce(received, 0) AS score"
    )


def _propagate_scores(
    links: DataFrame, num_steps: int
) -> tuple[DataFrame, list[float]]:
    """Return the mass at each vertex after each step (starting at 1) and the total mass per step."""
    can_broadcast_links = fits_broadcast(links)
    walks, step_totals, vertex_mass = [], [], None
    while len(step_totals) < num_steps and all(step_totals):
        job_steps = range(
            len(step_totals) + 1, min(len(step_totals) + STEPS_PER_JOB, num_steps) + 1
        )
        step_dfs = []
        for step in job_steps:
            if vertex_mass is None:
                contributions = links.selectExpr("*", "1 AS amount")
            elif can_broadcast_links:
                contributions = vertex_mass.join(links.hint("broadcast"), "src")
            else:
                contributions = lookup_join(links, vertex_mass, ["src"])
            vertex_mass = summarise(
                contributions, ["dst AS src"], "sum(amount * share) AS amount"
            )
            step_dfs.append(vertex_mass.selectExpr("*", f"{step} AS step"))
        staged = stage_measured(
            union_all(step_dfs),
            *(f"sum(if(step = {n}, amount, 0)) AS step_{n}" for n in job_steps),
        )
        walks.append(staged.rows)
        step_totals += [staged.metrics[f"step_{n}"] or 0.0 for n in job_steps]
        vertex_mass = staged.rows.filter(f"step = {job_steps[-1]}").drop("step")
    return union_all(walks), step_totals
