"""Audit the metadata stream's logs for missing and duplicate batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.plans.grouping import summarise
from codeloom.plans.ordering import (
    next_non_null,
    previous,
    running_sum,
    with_chunked_window,
)
from codeloom.plans.staging import stage

# Templates for the lines that the metadata stream logs per batch and on startup.
BATCH_REPORT = "batch {}: upserted {} metadata docs"
RUN_MARKER = "=== spark {}"

_NUMBER_PATTERN = "([0-9]{1,18})"
_REPORT_PATTERN = BATCH_REPORT.format(_NUMBER_PATTERN, _NUMBER_PATTERN)
_MARKER_PATTERN = "(?i)^" + RUN_MARKER.format("(?:re)?start")

_REPORTS_SQL = f"""zip_with(
    regexp_extract_all(log_line, '{_REPORT_PATTERN}', 1),
    regexp_extract_all(log_line, '{_REPORT_PATTERN}', 2),
    (batch, docs) -> struct(bigint(batch) AS batch_id, bigint(docs) AS docs))"""


def batch_reports(log_lines: DataFrame) -> DataFrame:
    """Extract batch reports and classify each batch id relative to the previous one in the same log."""
    reports = log_lines.selectExpr(
        "log_id", "line_no", f"posexplode({_REPORTS_SQL})"
    ).selectExpr("log_id", "line_no", "pos + 1 AS match_no", "col.*")
    windowed = with_chunked_window(
        reports,
        ["log_id"],
        ["line_no", "match_no"],
        previous_id=previous("batch_id"),
        next_id=next_non_null("batch_id"),
    )
    transition_sql = _batch_transition_sql(
        "batch_id", "previous_id", "first", "next", "repeat", "gap", "rewind"
    )
    return windowed.selectExpr(
        *reports.columns, f"{transition_sql} AS step_kind", "next_id IS NULL AS is_last"
    )


def runs(log_lines: DataFrame) -> DataFrame:
    """Split each log into runs at start markers, and classify how each run resumed from the preceding batch."""
    parsed_lines = log_lines.selectExpr(
        "log_id",
        "line_no",
        f"int(log_line RLIKE '{_MARKER_PATTERN}') AS marker",
        f"{_REPORTS_SQL} AS reports",
    )
    reports = with_chunked_window(
        parsed_lines, ["log_id"], ["line_no"], run_no=running_sum("marker")
    ).selectExpr(
        "log_id", "run_no", "line_no", "posexplode_outer(reports) AS (match_no, report)"
    )
    run_totals = summarise(
        reports,
        ["log_id", "run_no"],
        "count(report) AS batches",
        "coalesce(sum(report.docs), 0) AS docs",
        "min_by(report.batch_id, (line_no, match_no)) FILTER (WHERE match_no >= 0) AS first_batch",
        "max_by(report.batch_id, (line_no, match_no)) FILTER (WHERE match_no >= 0) AS last_batch",
    )
    windowed = with_chunked_window(
        stage(run_totals), ["log_id"], ["run_no"], left_off=previous("last_batch")
    )
    transition_sql = _batch_transition_sql(
        "first_batch", "left_off", "initial", "resumed", "repeated", "skipped", "reset"
    )
    return windowed.selectExpr(
        *run_totals.columns, f"if(batches = 0, 'idle', {transition_sql}) AS resume_kind"
    )


def _batch_transition_sql(
    current: str,
    previous: str,
    first: str,
    consecutive: str,
    repeat: str,
    gap: str,
    rewind: str,
) -> str:
    return f"""CASE
        WHEN {previous} IS NULL THEN '{first}'
        WHEN {current} = {previous} + 1 THEN '{consecutive}'
        WHEN {current} = {previous} THEN '{repeat}'
        WHEN {current} > {previous} THEN '{gap}'
        ELSE '{rewind}' END"""
