"""Analyze revisions using the fetch history, since the observations table overwrites earlier values.

An observation can be fetched any number of times. Its rows are either pre-aggregated before the shuffle
or, when there are too many for one task, sorted across multiple tasks.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import INCREMENTAL_DAYS, timestamp_ntz_literal
from tidegauge.operators.merge import split_valid_and_rejected
from tidegauge.schemas import OBSERVATION_KEY
from tidegauge.skew.groups import SkewedGroups, last_row_per_group, sequence

FETCH_ORDER = ["fetched_at", "row_id"]


def build_vintage_history(fetched: DataFrame) -> DataFrame:
    """Return every version of each observation, with its `valid_from` and `valid_to` timestamps.

    A new vintage starts whenever a fetched value differs from the previous one, including a withdrawn (null) value.
    """
    fetches = fetched.filter("observation_date IS NOT NULL").select(
        *OBSERVATION_KEY, *FETCH_ORDER, "value"
    )
    non_skewed, skewed = SkewedGroups(fetches, OBSERVATION_KEY).split(fetches)
    vintages = _build_vintages(non_skewed, spread=False)
    return (
        vintages
        if skewed is None
        else vintages.union(_build_vintages(skewed.distinct(), spread=True))
    )


def get_observations_as_of(fetched: DataFrame, as_of: datetime) -> DataFrame:
    """Return each observation's point-in-time value at `as_of`, alongside its current value."""
    fetch_struct = F.struct(*FETCH_ORDER, "value")
    as_of_fetch = F.when(
        F.col("fetched_at") <= timestamp_ntz_literal(as_of), fetch_struct
    )
    return (
        fetched.filter("observation_date IS NOT NULL")
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max(as_of_fetch).alias("earlier"), F.max(fetch_struct).alias("latest"))
        .filter("earlier IS NOT NULL")
        .selectExpr(
            *OBSERVATION_KEY,
            "earlier.value AS value_then",
            "earlier.fetched_at AS known_at",
            "latest.value AS value_now",
            "NOT earlier.value <=> latest.value AS revised",
        )
    )


def compute_revision_stats(fetched: DataFrame) -> DataFrame:
    """Compute the count and size of revisions per series, comparing each date's first and latest non-null values."""
    fetch_struct = F.struct(*FETCH_ORDER, "value")
    return (
        fetched.filter("observation_date IS NOT NULL AND value IS NOT NULL")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            (F.max(fetch_struct)["value"] - F.min(fetch_struct)["value"]).alias(
                "revision"
            )
        )
        .groupBy("series_id")
        .agg(
            F.count("*").alias("date_count"),
            F.expr("count_if(revision != 0) AS revised_count"),
            F.avg("revision").alias("mean_revision"),
            F.avg(F.abs("revision")).alias("mean_abs_revision"),
            F.max(F.abs("revision")).alias("max_abs_revision"),
        )
    )


def audit_lookback_window(
    fetched: DataFrame, window_days: int = INCREMENTAL_DAYS
) -> DataFrame:
    """Count each series' releases and revisions that arrived too late for the lookback, and report the days needed.

    A release is the first value for a date later than any in the series' initial fetch. A revision is a value that
    differs from the previously fetched one. Age is the number of days from the observation date to the fetch date.
    """
    fetches = fetched.dropna(subset=["observation_date", "value"]).select(
        *OBSERVATION_KEY, *FETCH_ORDER, "value"
    )
    non_skewed, skewed = SkewedGroups(fetches, OBSERVATION_KEY).split(fetches)
    arrivals = _summarize_arrivals(non_skewed, window_days, spread=False)
    if skewed is not None:
        arrivals = arrivals.union(
            _summarize_arrivals(skewed.distinct(), window_days, spread=True)
        )

    first_fetch_window = Window.partitionBy("series_id").orderBy(
        "first_fetch", F.desc("observation_date")
    )
    is_release = F.col("observation_date") > F.first("observation_date").over(
        first_fetch_window
    )
    return (
        arrivals.withColumn(
            "release_age",
            F.when(is_release, F.expr("datediff(date(first_fetch), observation_date)")),
        )
        .groupBy("series_id")
        .agg(
            F.count("release_age").alias("release_count"),
            F.count_if(F.col("release_age") > window_days).alias("releases_missed"),
            F.sum("revisions").alias("revision_count"),
            F.sum("late_revisions").alias("revisions_missed"),
            F.median("release_age").alias("median_release_age"),
            F.max(F.greatest("release_age", "last_revision_age")).alias("days_needed"),
        )
    )


def compute_upsert_batch_counts(
    fetched: DataFrame, observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count the rows each batch would reject, insert, update and actually change if the batches were upserted in order.

    This is a dry run: each batch's value is compared with the previous batch's value, or with the stored one.
    """
    valid, rejected = split_valid_and_rejected(fetched, catalog)
    # Stored rows have a null batch_id, so they sort before every batch.
    versions = valid.unionByName(
        observations.select(*OBSERVATION_KEY, "value"), allowMissingColumns=True
    )
    non_skewed, skewed = SkewedGroups(valid, OBSERVATION_KEY).split(versions)
    upserts = _simulate_sequential_upserts(non_skewed, spread=False)
    if skewed is not None:
        latest_per_batch = last_row_per_group(
            skewed, ["batch_id", *OBSERVATION_KEY], FETCH_ORDER
        )
        upserts = upserts.union(
            _simulate_sequential_upserts(latest_per_batch, spread=True)
        )

    # Row ids are dense within a batch, so count distinct ids with a bitmap of 64 ids per word.
    distinct_counts = valid.groupBy(
        "batch_id", F.expr("shiftright(row_id, 6) AS word")
    ).agg(F.expr("bit_count(bit_or(shiftleft(1L, int(row_id & 63)))) AS rows"))
    return (
        upserts.unionByName(distinct_counts, allowMissingColumns=True)
        .unionByName(
            rejected.selectExpr("batch_id", "1 AS rows", "reason"),
            allowMissingColumns=True,
        )
        .groupBy("batch_id")
        .agg(
            F.sum("rows").alias("rows_fetched"),
            F.count("reason").alias("rows_rejected"),
            F.expr("count_if(NOT updates) AS rows_inserted"),
            F.expr("count_if(updates) AS rows_updated"),
            F.expr("count_if(updates AND differs) AS rows_revised"),
        )
    )


def _summarize_arrivals(
    fetches: DataFrame, window_days: int, spread: bool
) -> DataFrame:
    """Summarize the first fetch and revisions per series and date, which limits a series to one row per day."""
    return (
        sequence(
            fetches, OBSERVATION_KEY, FETCH_ORDER, previous=["value"], spread=spread
        )
        .withColumn(
            "age",
            F.expr(
                "if(value != previous_value, datediff(date(fetched_at), observation_date), NULL)"
            ),
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.min("fetched_at").alias("first_fetch"),
            F.count("age").alias("revisions"),
            F.count_if(F.col("age") > window_days).alias("late_revisions"),
            F.max("age").alias("last_revision_age"),
        )
    )


def _build_vintages(fetches: DataFrame, spread: bool) -> DataFrame:
    changes = (
        sequence(
            fetches, OBSERVATION_KEY, FETCH_ORDER, previous=["value"], spread=spread
        )
        .filter("place = 1 OR NOT value <=> previous_value")
        .select(fetches.columns)
    )
    return sequence(
        changes, OBSERVATION_KEY, FETCH_ORDER, following=["fetched_at"], spread=spread
    ).selectExpr(
        *OBSERVATION_KEY,
        "int(place) AS vintage_no",
        "value",
        "fetched_at AS valid_from",
        "following_fetched_at AS valid_to",
    )


def _simulate_sequential_upserts(versions: DataFrame, spread: bool) -> DataFrame:
    """Flag whether each batch's latest version of a key `updates` an existing row and whether its value `differs`."""
    order_by = ["batch_id", *FETCH_ORDER]
    latest_per_batch = (
        sequence(
            versions, OBSERVATION_KEY, order_by, following=["batch_id"], spread=spread
        )
        .filter("NOT batch_id <=> following_batch_id")
        .select(versions.columns)
    )
    return (
        sequence(
            latest_per_batch,
            OBSERVATION_KEY,
            order_by,
            previous=["value"],
            spread=spread,
        )
        .filter("batch_id IS NOT NULL")
        .selectExpr(
            "batch_id",
            "place > 1 AS updates",
            "NOT value <=> previous_value AS differs",
        )
    )
