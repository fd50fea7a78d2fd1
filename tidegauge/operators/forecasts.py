"""Baseline forecasts, fitted to all series at once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import frequency_code, month_number
from tidegauge.operators.series import filter_date_range, get_period_end_values

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))

# Weights whose errors are within this relative tolerance of the minimum are tied; the smallest weight is chosen.
TIE_BREAK_TOLERANCE = 1e-9


def forecast_linear_trend(
    observations: DataFrame,
    catalog: DataFrame,
    start_date: date,
    horizon: int = 3,
    min_months: int = 24,
) -> DataFrame:
    """Fit a least-squares line to each monthly series and extrapolate `horizon` months past its last value.

    The regressor is the calendar month, so gaps keep their true length. Residuals are computed in a second
    pass over the same partitions; deriving them from the variances would lose half of their significant digits.
    """
    monthly_series = catalog.filter(frequency_code("frequency") == "M")
    history = filter_date_range(observations, start_date).join(
        monthly_series, "series_id", "semi"
    )
    series_window = Window.partitionBy("series_id")
    trends = (
        get_period_end_values(history, "month")
        .withColumn(
            "month", month_number("period_start") - month_number(F.lit(start_date))
        )
        .withColumns(
            {
                "slope": F.regr_slope("figure", "month").over(series_window),
                "intercept": F.regr_intercept("figure", "month").over(series_window),
            }
        )
        .groupBy("series_id", "slope", "intercept")
        .agg(
            F.count("*").alias("train_months"),
            F.expr("max(struct(month, period_start)) AS last"),
            F.expr("sqrt(avg(pow(figure - intercept - slope * month, 2))) AS rmse"),
        )
        .filter(F.col("train_months") >= min_months)
    )
    return trends.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).selectExpr(
        "series_id",
        "horizon",
        "add_months(last.period_start, horizon) AS forecast_month",
        "intercept + slope * (last.month + horizon) AS forecast",
        "train_months",
        "slope",
        "rmse",
    )


def forecast_exponential_smoothing(
    observations: DataFrame,
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
    min_values: int = 12,
) -> DataFrame:
    """Forecast each series' next value by exponential smoothing, using the weight with the lowest in-sample error.

    Smoothing is a recurrence, so it folds over an array of the series' values, which has at most one per day.
    """
    histories = (
        observations.filter("value IS NOT NULL")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("value_count"),
            F.expr(
                "sort_array(collect_list(struct(observation_date, value))).value AS history"
            ),
        )
        .filter(F.col("value_count") >= min_values)
    )
    fits = F.transform(
        F.lit(sorted(weights)), lambda weight: _smooth(F.col("history"), weight)
    )
    error_threshold = F.array_min("fits.squared_error") * (1 + TIE_BREAK_TOLERANCE)
    best_fit = F.get(
        F.filter("fits", lambda fit: fit["squared_error"] <= error_threshold), 0
    )
    return (
        histories.withColumn("fits", fits)
        .withColumn("best", best_fit)
        .selectExpr(
            "series_id",
            "value_count",
            "best.weight AS alpha",
            "best.level AS forecast",
            "sqrt(try_divide(best.squared_error, value_count - 1)) AS rmse",
        )
    )


def _smooth(history: Column, weight: Column) -> Column:
    """Return the final level and the sum of squared one-step-ahead errors for one smoothing weight."""

    def build_state(level: Column, squared_error: Column) -> Column:
        return F.struct(level.alias("level"), squared_error.alias("squared_error"))

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return build_state(
            state["level"] + weight * error, state["squared_error"] + error * error
        )

    initial_state = build_state(F.get(history, 0), F.lit(0.0))
    return F.aggregate(
        history,
        initial_state,
        update_state,
        lambda state: state.withField("weight", weight),
    )
