"""Detect gaps, spikes and contraction spells within each series.

Each window partition is one series of the observations table, which has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import frequency_code, month_number, period_number
from tidegauge.operators.series import get_period_end_values
from tidegauge.schemas import OBSERVATION_KEY

# Scale factor and standard threshold for the modified z-score of Iglewicz and Hoaglin (1993).
MAD_TO_SIGMA = 0.6745
SPIKE_SCORE_THRESHOLD = 3.5
MIN_SPREAD = 1e-6


def find_series_gaps(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find consecutive observations with whole periods missing between them, based on the series' frequency.

    Null values count as missing. Series with an unknown frequency are excluded.
    """
    date_window = Window.partitionBy("series_id").orderBy("observation_date")
    frequency_codes = catalog.select(
        "series_id", frequency_code("frequency").alias("code")
    )
    return (
        observations.filter("value IS NOT NULL")
        .join(frequency_codes, "series_id")
        .withColumn("period", period_number(F.col("code"), F.col("observation_date")))
        .filter("period IS NOT NULL")
        .select(
            "series_id",
            F.lag("observation_date").over(date_window).alias("date_before"),
            F.col("observation_date").alias("date_after"),
            (F.col("period") - F.lag("period").over(date_window) - 1)
            .cast("int")
            .alias("missing_periods"),
        )
        .filter("missing_periods > 0")
    )


def detect_spikes(
    observations: DataFrame,
    min_changes: int = 12,
    min_score: float = SPIKE_SCORE_THRESHOLD,
) -> DataFrame:
    """Detect outlier changes in each series using a modified z-score based on the median absolute deviation.

    Medians keep a spike from inflating the scale estimate. Short or low-variation series are skipped.
    """
    series_window = Window.partitionBy("series_id")
    deviation = F.col("change") - F.col("usual_change")
    return (
        observations.filter("value IS NOT NULL")
        .withColumn(
            "change",
            F.col("value")
            - F.lag("value").over(series_window.orderBy("observation_date")),
        )
        .filter("change IS NOT NULL")
        .withColumns(
            {
                "usual_change": F.median("change").over(series_window),
                "changes": F.count("*").over(series_window),
            }
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(series_window))
        .withColumn("score", F.try_divide(MAD_TO_SIGMA * deviation, F.col("spread")))
        .filter((F.col("changes") >= min_changes) & (F.col("spread") >= MIN_SPREAD))
        .filter(F.abs("score") > min_score)
        .select(*OBSERVATION_KEY, "value", "change", "score")
    )


def find_contraction_spells(
    observations: DataFrame, catalog: DataFrame, min_quarters: int = 2
) -> DataFrame:
    """Find spells of consecutive declines in each quarterly series, with their peak and trough values."""
    quarterly_series = catalog.filter(frequency_code("frequency") == "Q")
    quarter_window = Window.partitionBy("series_id").orderBy("period_start")
    declines = (
        get_period_end_values(
            observations.join(quarterly_series, "series_id", "semi"), "quarter"
        )
        .withColumn(
            "before", F.lag(F.struct("period_start", "figure")).over(quarter_window)
        )
        .filter(
            "before.period_start = add_months(period_start, -3) AND figure < before.figure"
        )
    )
    # Gaps and islands: consecutive quarters and row numbers increase together, so the difference identifies the spell.
    spell_id = month_number("period_start") - 3 * F.row_number().over(quarter_window)
    return (
        declines.withColumn("spell", spell_id)
        .groupBy("series_id", "spell")
        .agg(
            F.min("period_start").alias("first_quarter"),
            F.max("period_start").alias("last_quarter"),
            F.count("*").cast("int").alias("quarters"),
            F.max("before.figure").alias("peak_value"),
            F.min("figure").alias("trough_value"),
        )
        .filter(F.col("quarters") >= min_quarters)
        .drop("spell")
    )
