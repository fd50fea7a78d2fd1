"""Time series change metrics: year-over-year changes, rolling averages and the executive summary."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import years_before
from tidegauge.functions.measures import percent_change
from tidegauge.operators.catalog import filter_catalog
from tidegauge.operators.series import (
    filter_date_range,
    get_latest_change,
    get_series_history,
)
from tidegauge.schemas import OBSERVATION_KEY
from tidegauge.session import materialize
from tidegauge.skew.joins import join_with_fanout, repartition_before_fanout

ROLLING_MONTHS = (3, 6, 12)

# The SQL expressions below also define the store's views. Only SQL supports window frames in calendar months.
# Rolling averages cost O(rows * frame width), so long series are partitioned by decade. The last year of each
# decade is replicated into the next partition, whose frames look back into it.
DECADE_BUCKETS_EXPR = "explode(sequence(year(observation_date) div 10, (year(observation_date) + 1) div 10)) AS decade"
IN_OWN_DECADE = "decade = year(observation_date) div 10"
ROLLING_AVERAGES = [
    f"""avg(value) OVER (PARTITION BY series_id, decade ORDER BY observation_date
        RANGE BETWEEN INTERVAL {months} MONTH PRECEDING AND CURRENT ROW) AS rolling_{months}m_avg"""
    for months in ROLLING_MONTHS
]

# A single-date window frame looks up the prior-year value in one shuffle, whereas a self-join needs two. That
# value falls in the same calendar month, so each series can be split into twelve window partitions.
YEAR_AGO_VALUE = """max(value) OVER (PARTITION BY series_id, month(observation_date) ORDER BY observation_date
    RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 12 MONTH PRECEDING)"""


def compute_rolling_avg(observations: DataFrame) -> DataFrame:
    """Return each observation with its trailing 3, 6 and 12 calendar month averages (both bounds inclusive)."""
    return (
        observations.selectExpr(*OBSERVATION_KEY, "value", DECADE_BUCKETS_EXPR)
        .selectExpr("*", *ROLLING_AVERAGES)
        .filter(IN_OWN_DECADE)
        .drop("decade")
    )


def compute_yoy_change(observations: DataFrame) -> DataFrame:
    """Compute the percent change from exactly one year earlier, dropping rows whose prior value is null or zero.

    29 February is compared with 28 February. There is no nearest-date fallback, so weekly series yield almost no rows.
    """
    change = percent_change(F.col("value"), F.col("prior"))
    return (
        observations.withColumn("prior", F.expr(YEAR_AGO_VALUE))
        .filter("prior != 0")
        .select(*OBSERVATION_KEY, "value", change.alias("yoy_change_pct"))
    )


def compute_yoy_trailing(observations: DataFrame, today: date) -> DataFrame:
    """Compare the trailing twelve months with the previous twelve, joining on the prior date plus one year."""
    year_ago = years_before(today, 1)
    current = filter_date_range(observations, year_ago).selectExpr(
        *OBSERVATION_KEY, "value AS current_value"
    )
    prior = filter_date_range(
        observations, years_before(today, 2), F.date_sub(year_ago, 1)
    ).selectExpr(
        "series_id",
        "observation_date AS prior_date",
        "value AS prior_value",
        "add_months(observation_date, 12) AS observation_date",
    )
    change = percent_change(F.col("current_value"), F.col("prior_value"))
    return current.join(prior, OBSERVATION_KEY).select(
        *OBSERVATION_KEY,
        "prior_date",
        "current_value",
        "prior_value",
        change.alias("yoy_change_pct"),
    )


def compute_yoy_quartiles(
    observations: DataFrame, catalog: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute quartiles of year-over-year change per category and month, with a rank error of 1 / `accuracy`.

    Categories can be heavily skewed, so mergeable quantile sketches are shuffled instead of the raw values.
    """
    return (
        compute_yoy_change(observations.filter("value IS NOT NULL"))
        .join(catalog, "series_id")
        .groupBy("category", F.trunc("observation_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("change_count"),
            F.percentile_approx("yoy_change_pct", [0.25, 0.5, 0.75], accuracy).alias(
                "quartiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quartiles)",
            "quartiles[0] AS p25",
            "quartiles[1] AS p50",
            "quartiles[2] AS p75",
        )
    )


def pct_change(
    observations: DataFrame,
    panels: DataFrame,
    today: date,
    years: int = 10,
    periods: int = 12,
    fill_forward: bool = True,
) -> DataFrame:
    """Compute the percent change over `periods` rows, with each panel's series aligned on a shared date grid.

    `panels` has one row per config_id and series_id. A panel's grid is the union of the observation dates of
    its series. Gaps are forward-filled unless `fill_forward` is False.
    """
    panels = materialize(panels.select("config_id", "series_id"))
    histories = (
        get_series_history(observations, panels, today, years)
        .groupBy("series_id")
        .agg(F.collect_list(F.struct("observation_date", "value")).alias("known"))
    )
    # Both keys can be skewed: one series can be in every panel, and one panel can hold most series. Histories and
    # grids go through salted joins as arrays (one element per date) and are exploded only in the window tasks.
    panel_histories = join_with_fanout(
        panels, histories, "series_id", spread_by="config_id"
    )
    grids = (
        panel_histories.select(
            "config_id", F.explode("known.observation_date").alias("day")
        )
        .groupBy("config_id")
        .agg(F.collect_set("day").alias("grid"))
    )
    gaps_expr = """transform(array_except(grid, known.observation_date),
        day -> struct(day AS observation_date, double(NULL) AS value))"""
    aligned = (
        repartition_before_fanout(
            join_with_fanout(panels, grids, "config_id", spread_by="series_id"),
            *panels.columns,
        )
        .join(
            repartition_before_fanout(panel_histories, *panels.columns), panels.columns
        )
        .selectExpr(*panels.columns, f"inline(concat(known, {gaps_expr}))")
    )
    window = Window.partitionBy("config_id", "series_id").orderBy("observation_date")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_value = (
        F.last("value", ignorenulls=True).over(cumulative_window)
        if fill_forward
        else F.col("value")
    )
    change = percent_change(
        F.col("filled_value"), F.lag("filled_value", periods).over(window)
    )
    return (
        aligned.withColumn("filled_value", filled_value)
        .withColumn("pct_change", change)
        .drop("value")
    )


def build_executive_summary(
    observations: DataFrame, catalog: DataFrame, tier: int = 1
) -> DataFrame:
    """Return the latest value, delta, year-over-year change and rolling averages for each series in a tier.

    Only the latest row needs averages, so they are plain aggregates over its trailing year, not window functions.
    """
    tier_series = filter_catalog(catalog, tier=tier).select(
        "series_id", "title", "units"
    )
    history = observations.join(tier_series, "series_id", "semi")
    latest = get_latest_change(history)
    lookback = history.selectExpr(
        "series_id", "observation_date AS day", "value AS figure"
    )
    avg_exprs = {
        f"rolling_{months}m_avg": f"avg(figure) FILTER (WHERE day >= add_months(observation_date, -{months}))"
        for months in ROLLING_MONTHS
    }
    return (
        latest.join(lookback, "series_id")
        .filter("day >= add_months(observation_date, -12)")
        .groupBy(*latest.columns)
        .agg(
            F.expr(
                "max(figure) FILTER (WHERE day = add_months(observation_date, -12)) AS prior"
            ),
            *[F.expr(f"{avg_expr} AS {name}") for name, avg_expr in avg_exprs.items()],
        )
        .join(tier_series, "series_id")
        .select(
            "series_id",
            "title",
            "units",
            "observation_date",
            "value",
            F.expr("value - prev_value AS delta"),
            percent_change(F.col("value"), F.col("prior")).alias("yoy_change_pct"),
            *avg_exprs,
        )
    )
