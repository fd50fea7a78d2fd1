"""Reports on the run log and data quality findings.

Findings can be heavily skewed toward one run, so they are aggregated or limited to the top N rows before
being joined to the log.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import timestamp_ntz_literal
from tidegauge.functions.measures import severity_counts, severity_column_names
from tidegauge.operators.catalog import get_tracked_series
from tidegauge.operators.quality import summarize_findings
from tidegauge.schemas import CRITICAL, SEVERITIES, SUCCESS, WARNING
from tidegauge.skew.groups import SkewedGroups, top_n_per_group
from tidegauge.skew.joins import KeySet, join_aggregate

LATEST = "latest"
ALL_SEVERITIES = "all"
MAX_REPORT_LIMIT = 500
TREND_DAYS = 30

FINDING_COLUMNS = [
    "report_id",
    "finding_timestamp",
    "severity",
    "code",
    "series_id",
    "message",
    "metadata",
]

# HLL sketches with 2**14 buckets estimate a distinct count with a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def resolve_run_ids(log: DataFrame, run_ids: Sequence[str] = ()) -> DataFrame:
    """Return the run ids as a DataFrame. Empty input or 'latest' (case-insensitive) resolves to the latest run."""
    resolved_ids = {run_id for run_id in run_ids if run_id.lower() != LATEST}
    if not run_ids or len(resolved_ids) < len(set(run_ids)):
        latest_run = get_latest_run(log).select("run_id").first()
        if latest_run is None:
            raise LookupError("The log holds no run yet.")
        resolved_ids.add(latest_run.run_id)
    return log.sparkSession.range(1).select(
        F.explode(F.lit(sorted(resolved_ids))).alias("run_id")
    )


def get_latest_run(log: DataFrame) -> DataFrame:
    """Return the audit row of the most recently finished run across all configs."""
    return log.orderBy(*_newest_runs_first()).limit(1)


def get_recent_runs(log: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest `count` audit rows per config, with a 1-based `recency` rank."""
    return top_n_per_group(log, ["config_id"], _newest_runs_first(), count, "recency")


def look_up_runs(log: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Return the main audit columns for the given runs, omitting ids that are not in the log."""
    return log.join(run_ids, "run_id", "semi").selectExpr(
        "run_id",
        "run_timestamp",
        "mode",
        "status",
        "total_rows_fetched AS rows_fetched",
        "total_rows_inserted AS rows_inserted",
        "duration_seconds",
        "error_message",
    )


def with_finding_counts(
    runs: DataFrame, findings: DataFrame, name_pattern: str = "{}_count"
) -> DataFrame:
    """Add `total_findings` and per-severity count columns named by `name_pattern`. Counts default to 0."""
    counts = findings.groupBy("run_id").agg(
        F.count("*").alias("total_findings"), *severity_counts(name_pattern)
    )
    return runs.join(counts, "run_id", "left").fillna(
        0, ["total_findings", *severity_column_names(name_pattern)]
    )


def summarize_runs(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Return every logged run with its finding counts."""
    return with_finding_counts(
        log.select("run_id", "run_timestamp", "mode", "status"), findings
    )


def join_runs_with_findings(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join logged runs to their findings. Runs without findings get null finding columns."""
    runs = log.selectExpr(
        "run_id",
        "run_timestamp",
        "mode",
        "status AS run_status",
        "total_rows_fetched",
        "total_rows_inserted",
        "duration_seconds",
    )
    # Spark can split a skewed key on either side of an inner join, but not on the right side of a left join.
    runs_with_findings = runs.join(
        findings.select("run_id", *FINDING_COLUMNS), "run_id"
    )
    runs_without_findings = runs.join(
        findings.select("run_id").distinct(), "run_id", "anti"
    )
    return runs_with_findings.unionByName(
        runs_without_findings, allowMissingColumns=True
    )


def get_latest_findings(
    findings: DataFrame, severity: str = ALL_SEVERITIES, limit: int = 50
) -> DataFrame:
    """Return each run's latest findings for one severity or 'all', with a 1-based `finding_no` rank."""
    if severity not in (ALL_SEVERITIES, *SEVERITIES):
        raise ValueError(
            f"Unknown severity {severity!r}; use {', '.join(SEVERITIES)} or {ALL_SEVERITIES}."
        )
    if not 1 <= limit <= MAX_REPORT_LIMIT:
        raise ValueError(
            f"The limit must be between 1 and {MAX_REPORT_LIMIT}, not {limit}."
        )
    if severity != ALL_SEVERITIES:
        findings = findings.filter(F.col("severity") == severity)
    return top_n_per_group(
        findings, ["run_id"], _newest_findings_first(), limit, "finding_no"
    )


def build_triage_report(
    log: DataFrame,
    findings: DataFrame,
    run_ids: DataFrame | None = None,
    severity: str = ALL_SEVERITIES,
    limit: int = 50,
) -> DataFrame:
    """Return the status, finding counts and latest findings of the given runs (all runs by default).

    The counts ignore `severity` and `limit`. A run with no matching findings gets one row with `finding_no` 0.
    """
    if run_ids is not None:
        run_keys = KeySet(run_ids.select("run_id"))
        log = run_keys.matching(log, F.col("run_id"))
        findings = run_keys.matching(findings, F.col("run_id"))
    detail_cols = [name for name in FINDING_COLUMNS if name != "finding_timestamp"]
    return (
        with_finding_counts(log, findings)
        .join(get_latest_findings(findings, severity, limit), "run_id", "left")
        .fillna(0, ["finding_no"])
        .select(
            "run_id",
            "finding_no",
            "mode",
            "status",
            *severity_column_names(),
            *detail_cols,
        )
    )


def build_findings_summary(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Return a one-line summary of each logged run's earliest findings, for logs and error messages."""
    summaries = summarize_findings(findings, ["finding_timestamp", "report_id"])
    defaults = {"finding_count": 0, "summary": "No findings."}
    return log.select("run_id").join(summaries, "run_id", "left").fillna(defaults)


def get_active_warnings(findings: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest warning and critical findings across all runs."""
    return (
        findings.filter(F.col("severity").isin(WARNING, CRITICAL))
        .orderBy(*_newest_findings_first())
        .limit(limit)
    )


def compute_finding_trends(
    findings: DataFrame, today: date, days: int = TREND_DAYS
) -> DataFrame:
    """Return the count and first/last occurrence per series, check and severity since midnight `days` days ago."""
    since = timestamp_ntz_literal(datetime.combine(today - timedelta(days), time.min))
    return (
        findings.filter(
            F.isnotnull("series_id") & (F.col("finding_timestamp") >= since)
        )
        .groupBy("series_id", "code", "severity")
        .agg(
            F.count("*").alias("occurrence_count"),
            F.max("finding_timestamp").alias("last_seen"),
            F.min("finding_timestamp").alias("first_seen"),
        )
    )


def estimate_flagged_series(findings: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Estimate the distinct count of series flagged by each check, per day and over a trailing window of `days`.

    One HLL sketch is built per check and day, and the trailing estimate is the union of those sketches.
    """
    trailing_window = (
        Window.partitionBy("code")
        .orderBy(F.unix_date("finding_date"))
        .rangeBetween(1 - days, 0)
    )
    # Hash the id first, because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("series_id"), HLL_LG_CONFIG_K)
    return (
        findings.filter("series_id IS NOT NULL")
        .groupBy("code", F.expr("cast(finding_timestamp AS date) AS finding_date"))
        .agg(F.count("*").alias("finding_count"), sketch.alias("sketch"))
        .select(
            "code",
            "finding_date",
            "finding_count",
            F.hll_sketch_estimate("sketch").alias("series_day"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_window)
            ).alias(f"series_{days}d"),
        )
    )


def compute_ingest_reliability(log: DataFrame, config: DataFrame) -> DataFrame:
    """For each tracked series, count its config's runs that ingested it and those missed since the last ingestion."""
    totals = log.groupBy("config_id").agg(F.count("*").alias("runs_total"))
    later_run_counts = (
        SkewedGroups(log, ["config_id"])
        .number(
            log.select("config_id", "run_timestamp", "run_id"), _newest_runs_first()
        )
        .groupBy("config_id", F.col("run_timestamp").alias("last_ingested_at"))
        .agg((F.min("place") - 1).alias("runs_later"))
    )
    ingest_counts = (
        log.selectExpr(
            "config_id",
            "run_timestamp",
            "explode(array_distinct(series_ingested)) AS series_id",
        )
        .groupBy("config_id", "series_id")
        .agg(
            F.count("*").alias("runs_ingested"),
            F.max("run_timestamp").alias("last_ingested_at"),
        )
    )
    ingest_stats = join_aggregate(
        ingest_counts, later_run_counts, ["config_id", "last_ingested_at"]
    )
    series = get_tracked_series(config).join(
        ingest_stats, ["config_id", "series_id"], "left"
    )
    return (
        join_aggregate(series, totals, ["config_id"], "left")
        .fillna(0, ["runs_total", "runs_ingested"])
        .selectExpr(
            "config_id",
            "series_id",
            "runs_total",
            "runs_ingested",
            "last_ingested_at",
            "coalesce(runs_later, runs_total) AS runs_missed_since",
        )
    )


def compute_ingestion_metrics(log: DataFrame) -> DataFrame:
    """Compute the success rate, rows inserted and seconds per ingested series for each config and month with runs."""
    return (
        log.groupBy(
            "config_id", F.expr("trunc(date(run_timestamp), 'month') AS month_start")
        )
        .agg(
            F.count("*").alias("run_count"),
            F.expr(f"100 * count_if(status = '{SUCCESS}') / count(*) AS success_pct"),
            F.sum("total_rows_inserted").alias("rows_inserted"),
            F.sum("duration_seconds").alias("seconds"),
            F.sum(F.size(F.array_distinct(F.array_compact("series_ingested")))).alias(
                "series"
            ),
        )
        .selectExpr(
            "* EXCEPT (seconds, series)",
            "sum(rows_inserted) OVER (PARTITION BY config_id ORDER BY month_start) AS rows_inserted_to_date",
            "try_divide(seconds, series) AS seconds_per_series",
        )
    )


def _newest_runs_first() -> list[Column]:
    return [F.desc("run_timestamp"), F.asc("run_id")]


def _newest_findings_first() -> list[Column]:
    return [F.desc("finding_timestamp"), F.asc("report_id")]
