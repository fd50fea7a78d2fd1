"""Data quality checks. Each finding has a severity, a code, a message and supporting values as JSON metadata."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidegauge.functions.dates import freshness_days
from tidegauge.functions.measures import is_rapid_change, percent_change
from tidegauge.functions.parsing import to_upper_code
from tidegauge.functions.text import (
    MAX_LISTED_ITEMS,
    format_truncated_list,
    metadata_json,
)
from tidegauge.operators.series import get_latest_change
from tidegauge.schemas import BACKFILL, CRITICAL, OBSERVATION_KEY, TREASURY, WARNING
from tidegauge.skew.groups import SkewedGroups, top_n_per_group
from tidegauge.skew.joins import join_aggregate

MAX_REPORTED_DUPLICATES = 5

# Severity and message template for each finding code.
FINDING_KINDS = {
    "missing_series_data": (
        CRITICAL,
        "No rows fetched during backfill for required series.",
    ),
    "incremental_no_new_rows": (
        WARNING,
        "Incremental run fetched no rows for all configured series.",
    ),
    "duplicate_observations": (CRITICAL, "Found duplicate observations (count=%d)."),
    "series_has_no_observations": (
        WARNING,
        "Series has no observations in the database.",
    ),
    "stale_series_data": (WARNING, "Latest observation is %d days old (threshold %d)."),
    "rapid_change_detected": (WARNING, "Large latest-period change detected (%.2f%%)."),
}

# Sort order of the findings within a run.
MISSING_DATA, DUPLICATES, FRESHNESS, RAPID_CHANGE = range(4)


def missing_data(runs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Report each series with no rows fetched in a backfill, and each non-backfill run that fetched no rows at all."""
    is_backfill = F.col("mode") == BACKFILL
    # Add a placeholder row per non-backfill run, so that runs with no series are still checked.
    run_placeholders = runs.filter(~is_backfill).selectExpr(
        "run_id", "mode", "0L AS rows_fetched"
    )
    finding = F.when(
        is_backfill,
        _build_finding("missing_series_data", mode="mode", rows_fetched="fetched"),
    )
    finding = finding.otherwise(
        _build_finding("incremental_no_new_rows", mode="mode", total_fetched="fetched")
    )
    return (
        deliveries.select("run_id", "mode", "series_id", "entry_id", "rows_fetched")
        .unionByName(run_placeholders, allowMissingColumns=True)
        .groupBy(
            "run_id",
            "mode",
            F.when(is_backfill, F.struct("series_id", "entry_id")).alias("subject"),
        )
        .agg(F.sum("rows_fetched").alias("fetched"))
        .filter("fetched = 0")
        .withColumn("finding", finding)
        .select("run_id", "subject.*", "finding.*", "mode")
    )


def check_duplicates(
    df: DataFrame, within: Sequence[str] = (), limit: int = MAX_REPORTED_DUPLICATES
) -> DataFrame:
    """Report the first `limit` duplicate (series, date) keys, overall or per group of the `within` columns."""
    duplicate_keys = (
        df.filter("observation_date IS NOT NULL")
        .groupBy(*within, *OBSERVATION_KEY)
        .agg(F.count("*").alias("duplicate_count"))
        .filter("duplicate_count > 1")
    )
    return report_duplicates(duplicate_keys, within, limit)


def report_duplicates(
    duplicate_keys: DataFrame,
    within: Sequence[str] = (),
    limit: int = MAX_REPORTED_DUPLICATES,
) -> DataFrame:
    """Build the `check_duplicates` findings from keys with a precomputed `duplicate_count`."""
    if within:
        reported = top_n_per_group(
            duplicate_keys, within, OBSERVATION_KEY, limit, "place"
        )
    else:
        reported = duplicate_keys.orderBy(*OBSERVATION_KEY).limit(limit)
    finding = _build_finding(
        "duplicate_observations", "duplicate_count", duplicate_count="duplicate_count"
    )
    return reported.withColumn("finding", finding).select(
        *within, *OBSERVATION_KEY, "finding.*", "duplicate_count"
    )


def check_freshness(
    catalog: DataFrame, observations: DataFrame, today: date
) -> DataFrame:
    """Report catalog series that have no observations, or whose latest observation is stale for their frequency."""
    latest_dates = observations.groupBy("series_id").agg(
        F.max("observation_date").alias("observation_date")
    )
    return (
        _with_freshness_finding(
            catalog.join(latest_dates, "series_id", "left"), F.lit(today)
        )
        .filter("freshness IS NOT NULL")
        .select("series_id", "freshness.*", "frequency", "age_days", "threshold_days")
    )


def check_rapid_changes(observations: DataFrame) -> DataFrame:
    """Report series whose latest value changed by more than 100 percent."""
    return (
        _with_rapid_change_finding(get_latest_change(observations))
        .filter("rapid_change IS NOT NULL")
        .selectExpr(
            "series_id",
            "rapid_change.*",
            "value AS latest_value",
            "prev_value AS previous_value",
            "pct_change",
        )
    )


def check_rate_range(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return stored TREASURY interest rates that are negative or at least 100 percent."""
    rate_series = catalog.filter(
        f"{to_upper_code('source')} = '{TREASURY}' AND startswith({to_upper_code('units')}, 'PERCENT')"
    )
    return (
        observations.filter("value < 0 OR value >= 100")
        .join(rate_series, "series_id", "semi")
        .selectExpr(
            *OBSERVATION_KEY,
            "value",
            "if(value < 0, 'negative', 'too_high') AS problem",
        )
    )


def run_quality_checks(
    runs: DataFrame,
    stats: DataFrame,
    observations: DataFrame,
    duplicate_findings: Sequence[Row],
    run_groups: SkewedGroups,
) -> DataFrame:
    """Check every run against the merged observations, numbering the findings within each run as `finding_no`.

    `stats` holds the runs' deliveries with their write statistics. The table is evaluated once per series,
    however many runs track that series, and each run measures freshness from its own start date.
    `duplicate_findings` holds the table's few `check_duplicates` findings, which are reported for every run.
    """
    latest_changes = join_aggregate(
        stats, get_latest_change(observations), ["series_id"], "left"
    )
    checked = _with_rapid_change_finding(
        _with_freshness_finding(latest_changes, F.col("started_at"))
    )
    unpivot_expr = f"stack(2, {FRESHNESS}, if(in_catalog, freshness, NULL), {RAPID_CHANGE}, rapid_change)"
    series_findings = (
        checked.selectExpr("run_id", "series_id", f"{unpivot_expr} AS (stage, finding)")
        .filter("finding IS NOT NULL")
        .select("run_id", "series_id", "stage", "finding.*")
    )
    findings = missing_data(runs, stats).withColumn("stage", F.lit(MISSING_DATA))
    findings = findings.unionByName(series_findings, allowMissingColumns=True)

    for row in duplicate_findings:
        fields = {
            name: F.lit(value)
            for name, value in {**row.asDict(), "stage": DUPLICATES}.items()
        }
        findings = findings.unionByName(
            runs.select("run_id").withColumns(fields), allowMissingColumns=True
        )

    return run_groups.number(
        findings, ["stage", "entry_id", "series_id", "message"]
    ).selectExpr(
        "run_id",
        "cast(place AS int) AS finding_no",
        "severity",
        "code",
        "series_id",
        "message",
        "metadata",
    )


def summarize_findings(
    findings: DataFrame, order_by: Sequence[str], max_listed: int = MAX_LISTED_ITEMS
) -> DataFrame:
    """For each run with findings, return `finding_count` and a one-line `summary` of the first `max_listed`."""
    label = F.expr(
        "if(series_id != '', concat(code, '(', series_id, ')'), code) AS label"
    )
    top_findings = (
        top_n_per_group(findings, ["run_id"], order_by, max_listed, "place")
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", label))).alias("shown"))
    )
    summary = format_truncated_list(
        F.col("shown.label"), F.col("finding_count"), ", +%d more"
    )
    return (
        findings.groupBy("run_id")
        .agg(F.count("*").alias("finding_count"))
        .join(top_findings, "run_id")
        .select("run_id", "finding_count", summary.alias("summary"))
    )


def _build_finding(code: str, *message_values: str, **figures: Column | str) -> Column:
    severity, template = FINDING_KINDS[code]
    return F.struct(
        F.lit(severity).alias("severity"),
        F.lit(code).alias("code"),
        F.format_string(template, *message_values).alias("message"),
        metadata_json(**figures).alias("metadata"),
    )


def _with_freshness_finding(series: DataFrame, today: Column) -> DataFrame:
    """Add a nullable `freshness` finding, based on each series' `frequency` and latest `observation_date`."""
    empty_finding = _build_finding("series_has_no_observations", frequency="frequency")
    metadata_cols = {name: name for name in ("age_days", "threshold_days", "frequency")}
    stale_finding = _build_finding(
        "stale_series_data", "age_days", "threshold_days", **metadata_cols
    )
    return series.withColumns(
        {
            "age_days": F.datediff(today, "observation_date"),
            "threshold_days": freshness_days("frequency"),
        }
    ).withColumn(
        "freshness",
        F.when(F.isnull("age_days"), empty_finding).when(
            F.expr("age_days > threshold_days"), stale_finding
        ),
    )


def _with_rapid_change_finding(latest_changes: DataFrame) -> DataFrame:
    """Add a nullable `rapid_change` finding, based on each series' latest `value` and `prev_value`."""
    value = F.col("value")
    prev_value = F.col("prev_value")
    finding = _build_finding(
        "rapid_change_detected", "pct_change", pct_change=F.round("pct_change", 4)
    )
    return latest_changes.withColumn(
        "pct_change", F.abs(percent_change(value, prev_value))
    ).withColumn("rapid_change", F.when(is_rapid_change(value, prev_value), finding))
