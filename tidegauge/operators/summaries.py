"""Per-series summaries holding the observation data needed by quality checks and alert rules.

Observations are revised but never deleted, so summaries can be updated incrementally from the rows of each write.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.arrays import evaluate_once
from tidegauge.schemas import OBSERVATION_KEY
from tidegauge.skew.groups import top_n_per_group, reduce_by_group

SUMMARY_SCHEMA = """
    series_id string NOT NULL,
    newest array<struct<observation_date: date, value: double>> NOT NULL,
    repeats array<struct<observation_date: date, duplicate_count: bigint>> NOT NULL,
    has_repeats boolean NOT NULL
"""


def update_summaries(
    earlier: DataFrame, written_rows: DataFrame, is_merge: bool
) -> DataFrame:
    """Return updated summaries for the series in `written_rows`. `earlier` must include their existing summaries.

    A load may contain duplicate keys. A merge has unique keys, and each row replaces all stored rows with its key.
    """
    observations = written_rows.filter("series_id IS NOT NULL")
    if is_merge:
        new_summaries = _summarize(
            observations.withColumn("duplicate_count", F.expr("1L"))
        )
        earlier = _drop_replaced_duplicates(earlier, written_rows)
    else:
        new_summaries = reduce_by_group(
            observations, "series_id", _summarize_sorted, if_oversized=_summarize_load
        )
    old_summaries = earlier.selectExpr(
        "series_id", "newest AS old_newest", "repeats AS old_repeats"
    )
    is_revised = "exists(newest, new -> new.observation_date <=> old.observation_date)"
    unrevised_expr = f"filter(coalesce(old_newest, array()), old -> NOT {is_revised})"
    return (
        new_summaries.join(old_summaries, "series_id", "left")
        .selectExpr(
            "series_id",
            f"slice(sort_array(concat(newest, {unrevised_expr}), false), 1, 2) AS newest",
            "sort_array(concat(repeats, coalesce(old_repeats, array()))) AS repeats",
        )
        .withColumn("has_repeats", F.size("repeats") > 0)
    )


def explode_latest_observations(summaries: DataFrame) -> DataFrame:
    """Return the observations for each series' two latest dates."""
    return summaries.select("series_id", F.inline("newest"))


def get_duplicate_keys(summaries: DataFrame) -> DataFrame:
    """Return each (series, date) key that is stored more than once, with its `duplicate_count`."""
    return summaries.filter("has_repeats").select("series_id", F.inline("repeats"))


def _summarize_sorted(figures: DataFrame) -> DataFrame:
    """Summarize each series in one row. Sorting makes a date's duplicates adjacent, with the largest value first."""
    is_group_start = "i = 0 OR NOT figures[i].observation_date <=> get(figures, i - 1).observation_date"
    has_duplicates = "size(array_distinct(figures.observation_date)) < size(figures)"
    starts_expr = f"if({has_duplicates}, filter(sequence(0, size(figures) - 1), i -> {is_group_start}), array())"
    count_expr = (
        "bigint(coalesce(get(starts, i + 1), size(figures)) - start) AS duplicate_count"
    )
    date_counts = f"transform(starts, (start, i) -> struct(figures[start].observation_date, {count_expr}))"
    return (
        figures.groupBy("series_id")
        .agg(F.collect_list(F.struct("observation_date", "value")).alias("figures"))
        .withColumn("figures", F.expr(evaluate_once("sort_array(figures, false)")))
        .withColumn("starts", F.expr(evaluate_once(starts_expr)))
        .selectExpr(
            "series_id",
            "slice(if(size(starts) = 0, figures, transform(starts, start -> figures[start])), 1, 2) AS newest",
            f"filter({date_counts}, key -> key.duplicate_count > 1 AND key.observation_date IS NOT NULL) AS repeats",
        )
    )


def _summarize_load(figures: DataFrame) -> DataFrame:
    by_key = figures.groupBy(*OBSERVATION_KEY)
    return _summarize(
        by_key.agg(F.max("value").alias("value"), F.count("*").alias("duplicate_count"))
    )


def _summarize(key_counts: DataFrame) -> DataFrame:
    """Aggregate one row per key into each series' `repeats` and at least its two `newest` observations.

    Each duplicate key forms its own group, so it survives the top-N filter that drops older rows before the shuffle.
    """
    flagged = key_counts.withColumn(
        "repeated", F.expr("if(duplicate_count > 1, observation_date, NULL)")
    )
    top_rows = top_n_per_group(
        flagged, ["series_id", "repeated"], [F.desc("observation_date")], 2, "recency"
    )
    dup_key = F.when(
        F.col("repeated").isNotNull(), F.struct("observation_date", "duplicate_count")
    )
    return top_rows.groupBy("series_id").agg(
        F.collect_list(F.struct("observation_date", "value")).alias("newest"),
        F.collect_list(dup_key).alias("repeats"),
    )


def _drop_replaced_duplicates(
    summaries: DataFrame, merged_rows: DataFrame
) -> DataFrame:
    if (duplicate_keys := get_duplicate_keys(summaries)).isEmpty():
        return summaries
    duplicates_agg = F.collect_list(
        F.struct("observation_date", "duplicate_count")
    ).alias("repeats")
    remaining = (
        duplicate_keys.join(merged_rows, OBSERVATION_KEY, "anti")
        .groupBy("series_id")
        .agg(duplicates_agg)
    )
    return summaries.drop("repeats").join(remaining, "series_id", "left")
