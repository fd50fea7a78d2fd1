"""Alert rule evaluation over logged runs, before cooldowns are applied.

Every `evaluate_*_rules` function takes rules from `flatten_rules` and returns `ALERT_COLUMNS`, followed by the
metrics that triggered the alert.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.text import (
    MAX_LISTED_ITEMS,
    format_truncated_list,
    metadata_json,
    format_compact_number,
)
from tidegauge.operators.catalog import get_tracked_series
from tidegauge.schemas import CRITICAL, INFO
from tidegauge.skew.groups import top_n_per_group
from tidegauge.skew.joins import explode_salts, join_aggregate, hash_salt

INGESTION_STATUS = "ingestion_status"
DQ_COUNT = "dq_count"
DATA_FRESHNESS = "data_freshness"
MISSING_DATA = "missing_data"
ERROR_RATE = "error_rate"

DEFAULT_COOLDOWN_HOURS = 24.0

# Maps each flattened setting to its SQL expression per rule type, including the default value.
SETTING_EXPRS = {
    "statuses": {INGESTION_STATUS: "coalesce(condition.statuses, array())"},
    "finding_severity": {DQ_COUNT: f"coalesce(condition.severity, '{CRITICAL}')"},
    "operator": {
        DQ_COUNT: "coalesce(condition.operator, '>=')",
        ERROR_RATE: "coalesce(condition.operator, '>=')",
    },
    "threshold": {
        DQ_COUNT: "coalesce(condition.threshold, 1D)",
        ERROR_RATE: "coalesce(condition.threshold, 0.2D)",
    },
    "days": {
        DATA_FRESHNESS: "coalesce(condition.max_age_days, 60)",
        MISSING_DATA: "coalesce(condition.days, 30)",
    },
}

ALERT_COLUMNS = [
    "run_id",
    "rule_id",
    "config_id",
    "rule_name",
    "severity",
    "description",
    "cooldown_hours",
    "timestamp",
    "details",
    "metadata",
]


def flatten_rules(rules: DataFrame) -> DataFrame:
    """Flatten the named rules and apply defaults. Settings that do not apply to a rule's type are null."""
    setting_exprs = [
        "CASE condition.type {} END AS {}".format(
            " ".join(
                f"WHEN '{rule_type}' THEN {expr}"
                for rule_type, expr in exprs_by_type.items()
            ),
            name,
        )
        for name, exprs_by_type in SETTING_EXPRS.items()
    ]
    return rules.filter("name IS NOT NULL").selectExpr(
        "rule_id",
        "name",
        "coalesce(enabled, true) AS enabled",
        f"coalesce(severity, '{INFO}') AS severity",
        "coalesce(description, '') AS description",
        "condition.type AS rule_type",
        *setting_exprs,
        f"coalesce(cooldown_hours, {DEFAULT_COOLDOWN_HOURS}D) AS cooldown_hours",
    )


def get_rule_identities(rules: DataFrame) -> DataFrame:
    """Return each flattened rule's id, cooldown and edit-stable key: its name and occurrence within that name."""
    occurrence_expr = (
        "row_number() OVER (PARTITION BY name ORDER BY rule_id) AS rule_occurrence"
    )
    return rules.selectExpr(
        "rule_id", "name AS rule_name", occurrence_expr, "cooldown_hours"
    )


def evaluate_status_rules(rules: DataFrame, log: DataFrame) -> DataFrame:
    """Return an alert for each run whose final status is in a rule's `statuses`."""
    triggered = _cross_join_rules(
        log, _filter_enabled_rules(rules, INGESTION_STATUS), "run_id"
    ).filter("array_contains(statuses, status)")
    details = F.format_string("Ingestion run completed with status: %s", "status")
    return _build_alerts(
        triggered, details, metadata_json(run_id="run_id", status="status"), "status"
    )


def evaluate_finding_count_rules(
    rules: DataFrame, log: DataFrame, findings: DataFrame
) -> DataFrame:
    """Return an alert for each run whose finding count at a rule's `finding_severity` meets its threshold."""
    counts = findings.groupBy(
        "run_id", F.col("severity").alias("finding_severity")
    ).agg(F.count("*").alias("finding_count"))
    triggered = (
        _cross_join_rules(log, _filter_enabled_rules(rules, DQ_COUNT), "run_id")
        .join(counts, ["run_id", "finding_severity"], "left")
        .fillna(0, ["finding_count"])
        .filter(_meets_threshold("finding_count", ">=", ">", "="))
    )
    threshold = format_compact_number(F.col("threshold"))
    details = F.format_string(
        "%d %s DQ findings detected (threshold: %s)",
        "finding_count",
        "finding_severity",
        threshold,
    )
    metadata = metadata_json(
        count="finding_count", severity="finding_severity", threshold="threshold"
    )
    return _build_alerts(triggered, details, metadata, "finding_count")


def evaluate_error_rate_rules(
    rules: DataFrame, log: DataFrame, config: DataFrame
) -> DataFrame:
    """Return an alert for each run where the fraction of tracked series not ingested meets a rule's threshold."""
    tracked_series = get_tracked_series(config)
    totals = tracked_series.groupBy("config_id").agg(F.count("*").alias("total_series"))
    run_series = log.selectExpr(
        "run_id", "config_id", "explode(array_distinct(series_ingested)) AS series_id"
    )
    ingested_counts = (
        join_aggregate(run_series, tracked_series, ["config_id", "series_id"], "semi")
        .groupBy("run_id")
        .agg(F.count("*").alias("ingested"))
    )
    error_rates = (
        join_aggregate(log, totals, ["config_id"])
        .join(ingested_counts, "run_id", "left")
        .withColumn("failed_series", F.expr("total_series - coalesce(ingested, 0)"))
        .withColumn("error_rate", F.expr("failed_series / total_series"))
    )
    triggered = _cross_join_rules(
        error_rates, _filter_enabled_rules(rules, ERROR_RATE), "run_id"
    ).filter(_meets_threshold("error_rate", ">=", ">"))
    # Round half up with integer arithmetic, because a double can fall just short of an exact half.
    percent = F.expr(
        "((2000 * failed_series + total_series) div (2 * total_series)) / 10"
    )
    details = F.format_string(
        "High API error rate: %.1f%% (%d/%d series failed)",
        percent,
        "failed_series",
        "total_series",
    )
    metadata = metadata_json(
        error_rate="error_rate", failed="failed_series", total="total_series"
    )
    return _build_alerts(
        triggered, details, metadata, "failed_series", "total_series", "error_rate"
    )


def evaluate_overdue_rules(
    rules: DataFrame,
    log: DataFrame,
    config: DataFrame,
    observations: DataFrame,
    rule_types: tuple[str, ...] = (DATA_FRESHNESS, MISSING_DATA),
) -> DataFrame:
    """Return an alert for each run whose config has series with no observation within a rule's `days`.

    A series with no rows counts as missing but not stale. Each alert includes the overdue `series_count` and a
    `series_list` of the first few ids. Runs are never joined directly to series: runs are aggregated by run date
    and series by latest date first, so the number of distinct dates bounds the work for even the largest config.
    """
    runs = log.withColumn("run_date", F.col("run_timestamp").cast("date"))
    run_dates = runs.select("config_id", "run_date").distinct()
    enabled_rules = _filter_enabled_rules(rules, *rule_types)
    run_date_rules = _cross_join_rules(
        run_dates, enabled_rules, "config_id", "run_date"
    )
    overdue = _find_overdue_series(
        run_date_rules, _group_series_by_latest_date(config, observations)
    )
    is_freshness_rule = F.col("rule_type") == DATA_FRESHNESS
    stale_details = F.format_string(
        "%d series haven't been updated in %d days", "series_count", "days"
    )
    missing_details = F.format_string(
        "%d series have no data in the last %d days", "series_count", "days"
    )
    stale_metadata = metadata_json(
        stale_count="series_count", max_age_days="days", series="series_list"
    )
    missing_metadata = metadata_json(
        missing_count="series_count", days="days", series="series_list"
    )
    return _build_alerts(
        runs.join(overdue, ["config_id", "run_date"]).join(enabled_rules, "rule_id"),
        F.when(is_freshness_rule, stale_details).otherwise(missing_details),
        F.when(is_freshness_rule, stale_metadata).otherwise(missing_metadata),
        "series_count",
        "series_list",
    )


def evaluate_rules(
    rules: DataFrame,
    log: DataFrame,
    findings: DataFrame,
    config: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Evaluate all enabled rules, returning at most one alert per rule and run. Unknown rule types are ignored."""
    alerts_by_type = [
        evaluate_status_rules(rules, log),
        evaluate_finding_count_rules(rules, log, findings),
        evaluate_overdue_rules(rules, log, config, observations),
        evaluate_error_rate_rules(rules, log, config),
    ]
    return reduce(
        DataFrame.unionByName,
        [alerts.select(ALERT_COLUMNS) for alerts in alerts_by_type],
    )


def _group_series_by_latest_date(
    config: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the `series` count and `first_ids` per config and latest date (null for series with no rows)."""
    group_keys = ["config_id", "newest_date"]
    latest_dates = observations.groupBy("series_id").agg(
        F.max("observation_date").alias("newest_date")
    )
    series = join_aggregate(
        get_tracked_series(config), latest_dates, ["series_id"], "left"
    )
    counts = series.groupBy(*group_keys).count()
    return (
        top_n_per_group(series, group_keys, ["series_id"], MAX_LISTED_ITEMS, "place")
        .unionByName(counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.max("count").alias("series"),
            F.collect_list("series_id").alias("first_ids"),
        )
    )


def _find_overdue_series(
    run_date_rules: DataFrame, series_by_latest_date: DataFrame
) -> DataFrame:
    """Return `series_count` and `series_list` for each config, run date and rule that has overdue series.

    A config's latest dates and cutoff dates are unioned and sorted together, so running window aggregates give
    the result at each cutoff.
    """
    rule_types_expr = f"array_compact(array('{MISSING_DATA}', if(newest_date IS NULL, NULL, '{DATA_FRESHNESS}')))"
    series = (
        series_by_latest_date.withColumn("day", F.unix_date("newest_date"))
        .selectExpr(
            "*",
            f"explode({rule_types_expr}) AS rule_type",
            "posexplode(first_ids) AS (place, series_id)",
        )
        .selectExpr(
            "config_id",
            "rule_type",
            "day",
            "series_id",
            "if(place = 0, series, 0) AS n",
        )
    )
    cutoffs = run_date_rules.selectExpr(
        "config_id",
        "rule_type",
        "unix_date(run_date) - bigint(days) AS day",
        "run_date",
        "rule_id",
    )
    window = Window.partitionBy("config_id", "rule_type").orderBy("day", "series_id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    timeline = series.unionByName(cutoffs, allowMissingColumns=True).withColumns(
        {"series_count": F.sum("n").over(preceding), "contender": F.col("series_id")}
    )
    # Running k smallest ids: the larger of an id and the preceding minimum is the candidate for the next rank.
    rank_cols = [f"smallest_{rank}" for rank in range(MAX_LISTED_ITEMS)]
    for rank_col in rank_cols:
        larger_id = F.when(
            F.isnotnull("contender") & F.isnotnull(rank_col),
            F.greatest("contender", rank_col),
        )
        timeline = timeline.withColumn(
            rank_col, F.min("contender").over(preceding)
        ).withColumn("contender", larger_id)
    series_list = format_truncated_list(
        F.array_compact(F.array(*rank_cols)), F.col("series_count"), " and %d more"
    )
    return timeline.filter("rule_id IS NOT NULL AND series_count > 0").select(
        "config_id",
        "run_date",
        "rule_id",
        "series_count",
        series_list.alias("series_list"),
    )


def _filter_enabled_rules(rules: DataFrame, *rule_types: str) -> DataFrame:
    return rules.filter(F.col("enabled") & F.col("rule_type").isin(*rule_types))


def _cross_join_rules(df: DataFrame, rules: DataFrame, *salt_cols: str) -> DataFrame:
    """Pair every row with every rule using a salted join.

    The rules table is small, and Spark broadcasts it when its measured size allows. Otherwise the salt distributes
    the rows across many tasks, each with its own copy of the rules.
    """
    return df.withColumn("salt", hash_salt(salt_cols)).join(
        rules.withColumn("salt", explode_salts()), "salt"
    )


def _meets_threshold(metric_col: str, *operators: str) -> str:
    """Build a SQL predicate that applies the rule's operator. Operators not in `operators` never match."""
    return " OR ".join(
        f"(operator = '{operator}' AND {metric_col} {operator} threshold)"
        for operator in operators
    )


def _build_alerts(
    triggered: DataFrame, details: Column, metadata: Column, *metric_cols: str
) -> DataFrame:
    return (
        triggered.withColumns({"details": details, "metadata": metadata})
        .withColumnsRenamed({"name": "rule_name", "run_timestamp": "timestamp"})
        .select(*ALERT_COLUMNS, *metric_cols)
    )
