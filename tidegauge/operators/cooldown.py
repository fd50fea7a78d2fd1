"""Alert cooldowns: after an alert is emitted, further alerts from its rule are suppressed for a set period.

Suppressed alerts do not extend the cooldown, so whether an alert is emitted depends on all preceding alerts,
which a window function cannot express. Normal-sized groups use a sequential fold. Groups too large to fold
(alert storms) use pointer jumping (Wyllie, 1979), which needs only a logarithmic number of joins.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.rules import DEFAULT_COOLDOWN_HOURS
from tidegauge.session import materialize
from tidegauge.skew.groups import SkewedGroups, group_limit, sequence
from tidegauge.skew.joins import join_aggregate

# Maximum number of alerts whose timestamps and ids are collected into a single row for folding.
MAX_FOLD_ROWS = 100_000

# Spark copies a fold's accumulator at every step, so a group is folded in chunks of this many alerts.
FOLD_CHUNK_SIZE = 128

# The cooldown as an interval of whole microseconds. The cap of 100 million hours exceeds the supported date range.
_COOLDOWN_INTERVAL = "cast(round(least(greatest(cooldown_hours, 0), 1e8) * 3.6e9) AS bigint) * INTERVAL 1 MICROSECOND"


def with_cooldown_hours(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `cooldown_hours` from the first flat rule matching each alert's rule_name, falling back to the default."""
    rule_cooldowns = rules.groupBy(F.col("name").alias("rule_name")).agg(
        F.min_by("cooldown_hours", "rule_id").alias("cooldown_hours")
    )
    return join_aggregate(alerts, rule_cooldowns, ["rule_name"], "left").fillna(
        DEFAULT_COOLDOWN_HOURS, ["cooldown_hours"]
    )


def get_last_emitted(alerts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest alert timestamp per group, from which a later `apply_cooldown` call can resume."""
    return alerts.groupBy(*keys).agg(F.max("timestamp").alias("last_emitted"))


def get_cooldown_date_range(alerts: DataFrame) -> tuple[date | None, date | None]:
    """Return the date range of alerts that could suppress any of `alerts`. The end date is None for empty input."""
    start_day_expr = "min(unix_date(date(timestamp)) - ceil(least(greatest(cooldown_hours, 0), 1e8) / 24))"
    start_date_expr = f"date_from_unix_date(int(greatest({start_day_expr}, unix_date(DATE '0001-01-01'))))"
    return tuple(alerts.selectExpr(start_date_expr, "max(date(timestamp))").first())


def drop_suppressed_alerts(
    alerts: DataFrame, stored_alerts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop alerts that fall within the cooldown of a stored alert in the same group.

    Both inputs must have `cooldown_hours`. Time is divided into buckets one cooldown long. Each cooldown then
    covers the end of one bucket and the start of the next, so two timestamps per bucket are enough, regardless
    of how many alerts are stored.
    """
    bucket_expr = f"(timestamp - TIMESTAMP_NTZ '0001-01-01 00:00:00') div nullif({_COOLDOWN_INTERVAL}, INTERVAL 0 SECOND)"
    bounds_expr = f"stack(2, {bucket_expr}, timestamp, NULL, {bucket_expr} + 1, NULL, timestamp + {_COOLDOWN_INTERVAL}) AS (slot, begins, ends)"
    cooldown_bounds = (
        stored_alerts.selectExpr(*keys, bounds_expr)
        .groupBy(*keys, "slot")
        .agg(F.min("begins").alias("begins"), F.max("ends").alias("ends"))
    )
    bucketed = join_aggregate(
        alerts.withColumn("slot", F.expr(bucket_expr)),
        cooldown_bounds,
        [*keys, "slot"],
        "left",
    )
    return bucketed.filter(
        "(timestamp >= begins OR timestamp < ends) IS NOT TRUE"
    ).select(alerts.columns)


def apply_cooldown(
    alerts: DataFrame,
    keys: Sequence[str],
    tiebreaker: str,
    last_emitted: DataFrame | None = None,
) -> DataFrame:
    """Return the alerts to emit, processing each group in order of `timestamp` and then `tiebreaker`.

    An alert is emitted if it occurs at least `cooldown_hours` after the group's last emitted alert.
    `last_emitted` is the output of `get_last_emitted` for previously emitted alerts.
    """
    alert_key = [*keys, "timestamp", tiebreaker]
    candidates = alerts.selectExpr(
        *alert_key, "cooldown_hours", f"timestamp + {_COOLDOWN_INTERVAL} AS quiet_until"
    )
    if last_emitted is not None:
        cooldown_expired = f"last_emitted IS NULL OR cooldown_hours <= 0 OR timestamp >= last_emitted + {_COOLDOWN_INTERVAL}"
        candidates = (
            join_aggregate(candidates, last_emitted, keys, "left")
            .filter(cooldown_expired)
            .drop("last_emitted")
        )
    groups = SkewedGroups(
        alerts, keys, min(MAX_FOLD_ROWS, group_limit(alerts.sparkSession))
    )
    normal_df, skewed_df = groups.split(candidates.drop("cooldown_hours"))
    emitted = _cooldown_by_fold(normal_df, keys, tiebreaker)
    if skewed_df is not None:
        emitted = emitted.unionByName(
            _cooldown_by_pointer_jumping(skewed_df, keys, tiebreaker)
        )
    return alerts.join(emitted, alert_key, "semi").select(alerts.columns)


def _cooldown_by_fold(
    candidates: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Collect each group into a sorted array and fold over it. The first alert of a group is always emitted."""
    chunk_fold_expr = f"""aggregate(slice(queue, done + 1, {FOLD_CHUNK_SIZE}), slice(emitted, -1, 1), (recent, alert) ->
        if(alert.timestamp < element_at(recent, -1).quiet_until, recent, concat(recent, array(alert))))"""
    emitted_expr = f"""aggregate(sequence(1, size(queue), {FOLD_CHUNK_SIZE}), slice(queue, 1, 1), (emitted, done) ->
        concat(emitted, slice({chunk_fold_expr}, 2, {FOLD_CHUNK_SIZE})))"""
    return (
        candidates.groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("timestamp", tiebreaker, "quiet_until"))
            ).alias("queue")
        )
        .selectExpr(*keys, f"inline({emitted_expr})")
    )


def _cooldown_by_pointer_jumping(
    candidates: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Link each alert to the first one after its cooldown, and keep those reachable from the group's first alert."""
    has_cooldown = F.col("quiet_until") > F.col("timestamp")
    ranked = sequence(
        candidates.filter(has_cooldown), keys, ["timestamp", tiebreaker], spread=True
    )
    nodes = materialize(ranked.withColumnRenamed("place", "at"))

    # Sort alerts and cooldown end times into one timeline. End times are in the same order as their alerts, so
    # if the cooldown of alert k ends at position p, then p - k alerts precede that end time.
    starts = nodes.selectExpr(*keys, "at", "timestamp AS time", "true AS is_alert")
    ends = nodes.selectExpr(*keys, "at", "quiet_until AS time", "false AS is_alert")
    timeline = sequence(
        starts.union(ends), keys, ["time", "is_alert", "at"], spread=True
    )
    pointers = materialize(
        timeline.filter("NOT is_alert").selectExpr(*keys, "at", "place - at + 1 AS to")
    )

    # Each iteration doubles both the number of emitted alerts a pointer spans and the size of the reachable set.
    reachable = nodes.filter("at = 1").select(*keys, "at")
    while not pointers.isEmpty():
        reachable = reachable.join(pointers, [*keys, "at"], "left").selectExpr(
            *keys, "explode(array_compact(array(at, to))) AS at"
        )
        # The groupBy tells Spark that each alert has one pointer. Otherwise its size estimate is squared per iteration.
        successors = pointers.groupBy(*keys, F.col("at").alias("via")).agg(
            F.max("to").alias("to")
        )
        pointers = materialize(
            join_aggregate(
                pointers.withColumnRenamed("to", "via"), successors, [*keys, "via"]
            ).drop("via")
        )
    return (
        nodes.join(reachable, [*keys, "at"], "semi")
        .drop("at")
        .unionByName(candidates.filter(~has_cooldown))
    )
