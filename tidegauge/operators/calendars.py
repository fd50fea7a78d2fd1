"""Resample series of any frequency to common monthly, quarterly and yearly calendars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.measures import percent_change
from tidegauge.skew.groups import estimate_num_tasks

PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}

# Means this close to zero are treated as rounding error from values that cancel out.
ZERO_TOLERANCE = 1e-9

# Large values are scaled down by this power of two before summing, so that a yearly sum cannot overflow.
_OVERFLOW_SCALE = 512.0


def build_calendar_panel(observations: DataFrame) -> DataFrame:
    """Compute each series' mean, growth, annualized rate and log value for every month, quarter and year with data.

    Growth is only computed against the immediately preceding period. Quarters and years are rolled up from monthly
    aggregates, so the observations are aggregated once. They are also counted, so that more data increases the
    number of tasks rather than their size.
    """
    stack_args = ", ".join(
        f"'{name}', {months}, trunc(month, '{name}')"
        for name, months in PERIOD_MONTHS.items()
    )
    count = F.sum("rows")
    mean = F.coalesce(
        _finite_or_null(F.sum("total")) / count,
        _finite_or_null(F.sum("large_total") / count * _OVERFLOW_SCALE),
    )
    period_means = (
        observations.filter("value IS NOT NULL")
        .groupBy("series_id", F.trunc("observation_date", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("value").alias("total"),
            F.sum(F.col("value") / _OVERFLOW_SCALE).alias("large_total"),
        )
        .repartition(
            estimate_num_tasks(observations.sparkSession, observations.count()),
            "series_id",
        )
        .selectExpr(
            "*",
            f"stack({len(PERIOD_MONTHS)}, {stack_args}) AS (period_type, months, period_start)",
        )
        .groupBy("series_id", "period_type", "period_start", "months")
        .agg(count.alias("value_count"), mean.alias("value"))
    )

    window = Window.partitionBy("series_id", "period_type").orderBy("period_start")
    value = F.when(F.abs("value") <= ZERO_TOLERANCE, 0.0).otherwise(F.col("value"))
    is_consecutive = F.add_months(
        F.lag("period_start").over(window), F.col("months")
    ) == F.col("period_start")
    prior = F.col("prior")
    annual_rate = (F.pow(F.try_divide(value, prior), 12 / F.col("months")) - 1) * 100
    return period_means.withColumn(
        "prior", F.when(is_consecutive, F.lag(value).over(window))
    ).select(
        *["series_id", "period_type", "period_start", "value_count", "value"],
        _finite_or_null(percent_change(value, prior)).alias("growth_pct"),
        F.when((value > 0) & (prior > 0), _finite_or_null(annual_rate)).alias(
            "annual_rate_pct"
        ),
        F.when(value > 0, F.ln(value)).alias("log_value"),
    )


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)
