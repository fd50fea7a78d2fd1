"""Alert history operations: filtering, summaries, daily digests, acknowledgements and retention."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.dates import timestamp_ntz_literal
from tidegauge.functions.measures import severity_counts
from tidegauge.schemas import CRITICAL, INFO, WARNING
from tidegauge.skew.groups import SkewedGroups, top_n_per_group
from tidegauge.skew.joins import join_aggregate

DIGEST_KEY = ["config_id", "digest_date"]

# Maximum number of alerts shown in a digest, per severity.
SECTION_SIZES = {CRITICAL: 10, WARNING: 10, INFO: 5}

RETENTION_DAYS = 90
MAX_ALERTS_PER_DAY = 100


def get_recent_alerts(
    history: DataFrame,
    now: datetime,
    days: int = 30,
    severities: Sequence[str] = (),
    acknowledged: bool | None = None,
) -> DataFrame:
    """Return alerts from the last `days` days, optionally filtered by severity and acknowledgement status."""
    alerts = history.filter(
        F.col("timestamp") >= timestamp_ntz_literal(now - timedelta(days))
    )
    if severities:
        alerts = alerts.filter(F.col("severity").isin(*severities))
    if acknowledged is not None:
        alerts = alerts.filter(F.col("acknowledged") == acknowledged)
    return alerts


def summarize_alerts(history: DataFrame, now: datetime, days: int = 7) -> DataFrame:
    """Return one row of alert counts by severity and acknowledgement status for the last `days` days."""
    return get_recent_alerts(history, now, days).agg(
        F.count("*").alias("total_count"),
        *severity_counts(),
        F.expr("count_if(acknowledged) AS acknowledged_count"),
        F.expr("count_if(NOT acknowledged) AS unacknowledged_count"),
    )


def count_digest_alerts(history: DataFrame, *extra_keys: str) -> DataFrame:
    """Count alerts per config and day, by severity and in total. Also works on streaming DataFrames."""
    grouped = history.groupBy("config_id", _digest_date(), *extra_keys)
    return grouped.agg(*severity_counts(), F.count("*").alias("total_count"))


def get_digest_top_alerts(history: DataFrame) -> DataFrame:
    """Return each digest's earliest alerts per severity, with their rank (`place`) and the `omitted_count`."""
    section_key = [*DIGEST_KEY, "severity"]
    alerts = history.filter(F.col("severity").isin(*SECTION_SIZES)).select(
        "*", _digest_date()
    )
    section_size = F.coalesce(
        *[
            F.when(F.col("severity") == name, limit)
            for name, limit in SECTION_SIZES.items()
        ]
    )
    omitted_counts = alerts.groupBy(*section_key).agg(
        F.greatest(F.count("*") - section_size, F.lit(0)).alias("omitted_count")
    )
    return (
        top_n_per_group(
            alerts,
            section_key,
            ["timestamp", "alert_id"],
            max(SECTION_SIZES.values()),
            "place",
        )
        .filter(F.col("place") <= section_size)
        .join(omitted_counts, section_key)
        .select(
            "alert_id",
            *section_key,
            "place",
            "rule_name",
            "timestamp",
            "details",
            "omitted_count",
        )
    )


def build_full_digests(history: DataFrame) -> DataFrame:
    """Return every alert with its rank in its digest (`place`) and the digest's counts.

    `featured` flags the alerts that also appear in the short digest.
    """
    alerts = history.select("*", _digest_date())
    ranked = SkewedGroups(alerts, DIGEST_KEY).number(alerts, ["timestamp", "alert_id"])
    featured = get_digest_top_alerts(history).selectExpr("alert_id", "true AS featured")
    flagged = ranked.join(featured, "alert_id", "left").fillna(False, "featured")
    return join_aggregate(flagged, count_digest_alerts(history), DIGEST_KEY)


def get_acknowledged_ids(actions: DataFrame) -> DataFrame:
    """Return the distinct `alert_id` values acknowledged by operator actions."""
    return (
        actions.filter("kind = 'acknowledge'")
        .selectExpr("target_id AS alert_id")
        .distinct()
    )


def get_newly_acknowledged(history: DataFrame, alert_ids: DataFrame) -> DataFrame:
    """Return the previously unacknowledged alerts in `alert_ids`, with `acknowledged` set to true."""
    return (
        history.filter("acknowledged IS NOT TRUE")
        .join(alert_ids, "alert_id", "semi")
        .withColumn("acknowledged", F.lit(True))
    )


def apply_retention(
    history: DataFrame,
    now: datetime,
    days: int = RETENTION_DAYS,
    max_per_day: int = MAX_ALERTS_PER_DAY,
) -> DataFrame:
    """Keep alerts within the retention period, limited to the earliest `max_per_day` per config and day."""
    recent = get_recent_alerts(history, now, days).select("*", _digest_date())
    return top_n_per_group(
        recent, DIGEST_KEY, ["timestamp", "alert_id"], max_per_day, "place"
    ).select(history.columns)


def _digest_date() -> Column:
    return F.expr("cast(timestamp AS date) AS digest_date")
