"""Queries on stored series: latest values, history, statistics and pivot tables.

The observations table has one row per series and date, so the size of a series is bounded by its date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.dates import years_before
from tidegauge.operators.catalog import filter_catalog
from tidegauge.schemas import OBSERVATION_KEY
from tidegauge.skew.groups import top_n_per_group


def filter_date_range(
    df: DataFrame, start: date | Column | None = None, end: date | Column | None = None
) -> DataFrame:
    """Filter rows by `observation_date`. Both bounds are optional and inclusive."""
    if start is not None:
        df = df.filter(F.col("observation_date") >= start)
    if end is not None:
        df = df.filter(F.col("observation_date") <= end)
    return df


def get_series_history(
    observations: DataFrame,
    series: DataFrame | Sequence[str],
    today: date,
    years: int = 5,
) -> DataFrame:
    """Return the last `years` years of `series`, given as a list of ids or a DataFrame with a `series_id` column."""
    recent = filter_date_range(observations, years_before(today, years)).select(
        *OBSERVATION_KEY, "value"
    )
    if isinstance(series, DataFrame):
        return recent.join(series.select("series_id").distinct(), "series_id", "semi")
    return recent.filter(F.col("series_id").isin(list(series)))


def pivot_series(
    observations: DataFrame, series_ids: Sequence[str], today: date, years: int = 10
) -> DataFrame:
    """Pivot to wide format: one row per date observed in any of the series, and one column per series id."""
    value = F.col("value")
    pivot_cols = [
        F.max(F.when(F.col("series_id") == series_id, value)).alias(series_id)
        for series_id in series_ids
    ]
    history = get_series_history(observations, series_ids, today, years)
    return (
        history.groupBy("observation_date").agg(*pivot_cols)
        if pivot_cols
        else history.select("observation_date")
    )


def compute_series_stats(
    observations: DataFrame, today: date, years: int = 10
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each series' recent values."""
    return (
        filter_date_range(observations, years_before(today, years))
        .groupBy("series_id")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.percentile("value", [0.25, 0.5, 0.75]).alias("quartiles"),
            F.max("value").alias("max_value"),
        )
        .selectExpr(
            "series_id",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            "quartiles[0] AS p25",
            "quartiles[1] AS p50",
            "quartiles[2] AS p75",
            "max_value",
        )
    )


def compute_series_coverage(observations: DataFrame) -> DataFrame:
    """Return each series' row count and first and last date, including rows with null values."""
    return observations.groupBy("series_id").agg(
        F.count("*").alias("row_count"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
    )


def get_latest_two_rows(observations: DataFrame) -> DataFrame:
    """Return each series' two latest rows, with `recency` 1 and 2. Null values are not skipped."""
    return top_n_per_group(
        observations, ["series_id"], [F.desc("observation_date")], 2, "recency"
    )


def get_latest_change(observations: DataFrame) -> DataFrame:
    """Return each series' latest date and value, with the previous row's value as `prev_value`."""
    return (
        get_latest_two_rows(observations)
        .groupBy("series_id")
        .agg(
            F.max("observation_date").alias("observation_date"),
            F.expr("max(value) FILTER (WHERE recency = 1) AS value"),
            F.expr("max(value) FILTER (WHERE recency = 2) AS prev_value"),
        )
    )


def get_latest_values(
    observations: DataFrame, catalog: DataFrame, tier: int | None = None
) -> DataFrame:
    """Return the latest value, delta and metadata of each catalog series with rows, optionally filtered by tier."""
    filtered_catalog = filter_catalog(catalog, tier=tier)
    if tier is not None:
        observations = observations.join(filtered_catalog, "series_id", "semi")
    return (
        get_latest_change(observations)
        .join(filtered_catalog, "series_id")
        .select(
            "series_id",
            "title",
            "observation_date",
            "value",
            "prev_value",
            "units",
            "frequency",
            "tier",
        )
        .withColumn("delta", F.col("value") - F.col("prev_value"))
    )


def get_latest_observation(
    observations: DataFrame, catalog: DataFrame, tier: int | None = None
) -> DataFrame:
    """Return each catalog series' latest row with title and units. Unlike `get_latest_values`, this avoids a sort."""
    latest = observations.groupBy("series_id").agg(
        F.max("observation_date").alias("observation_date"),
        F.max_by("value", "observation_date").alias("value"),
    )
    return latest.join(filter_catalog(catalog, tier=tier), "series_id").select(
        "series_id", "title", "observation_date", "value", "units"
    )


def get_period_end_values(observations: DataFrame, period: str) -> DataFrame:
    """Return each series' latest non-null value in every calendar 'month', 'quarter' or 'year' that has one."""
    return (
        observations.filter("value IS NOT NULL")
        .groupBy("series_id", F.trunc("observation_date", period).alias("period_start"))
        .agg(F.max_by("value", "observation_date").alias("figure"))
    )
