"""Dashboard queries: latest values, histories, changes and averages."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import changes, series
from tidegauge.operators.catalog import filter_catalog, get_tracked_series
from tidegauge.queries.catalog import TRACKED_SERIES
from tidegauge.queries.snapshot import TODAY
from tidegauge.sources.tables import Tables

CORE_TIER = 1
HEADLINE_SERIES = ("HEAD_OUTPUT", "HEAD_PRICES", "HEAD_JOBLESS", "HEAD_RATE")


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value, previous value and delta for each series."""
    tables = Tables(spark, data_dir)
    return series.get_latest_values(tables.observations, tables.series_catalog)


LATEST_VALUES_SQL = """
    SELECT series_id, title, observation_date, value, lead(value) OVER newest_first AS prev_value,
           units, frequency, tier, value - prev_value AS delta
    FROM observations JOIN series_catalog USING (series_id)
    WINDOW newest_first AS (PARTITION BY series_id ORDER BY observation_date DESC)
    QUALIFY row_number() OVER newest_first = 1
"""


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each series, with its title and units."""
    tables = Tables(spark, data_dir)
    return series.get_latest_observation(tables.observations, tables.series_catalog)


LATEST_OBSERVATION_SQL = f"SELECT series_id, title, observation_date, value, units FROM ({LATEST_VALUES_SQL})"


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year percent change for each observation with a value exactly one year earlier."""
    return changes.compute_yoy_change(Tables(spark, data_dir).observations)


YOY_CHANGE_SQL = """
    SELECT series_id, observation_date, value, (value - base) / base * 100 AS yoy_change_pct
    FROM (SELECT *, (observation_date - INTERVAL 12 MONTH)::DATE AS base_date FROM observations)
    JOIN (SELECT series_id, observation_date AS base_date, value AS base FROM observations WHERE value <> 0)
        USING (series_id, base_date)
"""


def yoy_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' trailing twelve months with the prior twelve months."""
    return changes.compute_yoy_trailing(Tables(spark, data_dir).observations, TODAY)


YOY_TRAILING_SQL = f"""
    SELECT series_id, observation_date, prior_date, value AS current_value, prior_value,
           (value - prior_value) / nullif(prior_value, 0) * 100 AS yoy_change_pct
    FROM observations
    JOIN (SELECT series_id, (observation_date + INTERVAL 12 MONTH)::DATE, observation_date, value
          FROM observations) earlier(series_id, observation_date, prior_date, prior_value)
        USING (series_id, observation_date)
    WHERE observation_date >= DATE '{TODAY}' - INTERVAL 1 YEAR
      AND prior_date >= DATE '{TODAY}' - INTERVAL 2 YEAR AND prior_date < DATE '{TODAY}' - INTERVAL 1 YEAR
"""


def yoy_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of year-over-year change per category and month."""
    tables = Tables(spark, data_dir)
    return changes.compute_yoy_quartiles(tables.observations, tables.series_catalog)


def rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-, six- and twelve-month rolling averages for each observation."""
    return changes.compute_rolling_avg(Tables(spark, data_dir).observations)


ROLLING_AVG_SQL = """
    SELECT o.series_id, o.observation_date, o.value,
           avg(e.value) FILTER (WHERE e.observation_date >= o.observation_date - INTERVAL 3 MONTH)
               AS rolling_3m_avg,
           avg(e.value) FILTER (WHERE e.observation_date >= o.observation_date - INTERVAL 6 MONTH)
               AS rolling_6m_avg,
           avg(e.value) AS rolling_12m_avg
    FROM observations o JOIN observations e ON e.series_id = o.series_id
     AND e.observation_date BETWEEN (o.observation_date - INTERVAL 12 MONTH)::DATE AND o.observation_date
    GROUP BY o.series_id, o.observation_date, o.value
"""


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each core indicator's latest value, delta, year-over-year change and rolling averages."""
    tables = Tables(spark, data_dir)
    return changes.build_executive_summary(
        tables.observations, tables.series_catalog, CORE_TIER
    )


EXECUTIVE_SUMMARY_SQL = f"""
    SELECT series_id, title, units, observation_date, latest.value, delta, yoy_change_pct,
           rolling_3m_avg, rolling_6m_avg, rolling_12m_avg
    FROM ({LATEST_VALUES_SQL}) latest
    JOIN ({ROLLING_AVG_SQL}) USING (series_id, observation_date)
    LEFT JOIN ({YOY_CHANGE_SQL}) USING (series_id, observation_date)
    WHERE tier = {CORE_TIER}
"""


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five years of observations for all core indicators."""
    tables = Tables(spark, data_dir)
    return series.get_series_history(
        tables.observations,
        filter_catalog(tables.series_catalog, tier=CORE_TIER),
        TODAY,
    )


SERIES_HISTORY_SQL = f"""
    SELECT series_id, observation_date, value FROM observations JOIN series_catalog USING (series_id)
    WHERE tier = {CORE_TIER} AND observation_date >= DATE '{TODAY}' - INTERVAL 5 YEAR
"""


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each series over the last ten years."""
    return series.compute_series_stats(Tables(spark, data_dir).observations, TODAY)


SERIES_STATS_SQL = f"""
    SELECT series_id, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
           min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM observations WHERE observation_date >= DATE '{TODAY}' - INTERVAL 10 YEAR GROUP BY series_id
"""


def series_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the last ten years of the four headline indicators into one column per series."""
    pivoted = series.pivot_series(
        Tables(spark, data_dir).observations, HEADLINE_SERIES, TODAY
    )
    return pivoted.toDF(*[name.lower() for name in pivoted.columns])


SERIES_PIVOT_SQL = f"""
    SELECT observation_date,
           max(value) FILTER (WHERE series_id = 'HEAD_OUTPUT') AS head_output,
           max(value) FILTER (WHERE series_id = 'HEAD_PRICES') AS head_prices,
           max(value) FILTER (WHERE series_id = 'HEAD_JOBLESS') AS head_jobless,
           max(value) FILTER (WHERE series_id = 'HEAD_RATE') AS head_rate
    FROM observations
    WHERE series_id IN {HEADLINE_SERIES} AND observation_date >= DATE '{TODAY}' - INTERVAL 10 YEAR
    GROUP BY observation_date
"""


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent change with a 12-row lag on the shared date spine of each config's core indicators."""
    tables = Tables(spark, data_dir)
    core_series = filter_catalog(tables.series_catalog, tier=CORE_TIER)
    tracked_core_series = get_tracked_series(tables.series_config).join(
        core_series, "series_id", "semi"
    )
    return changes.pct_change(tables.observations, tracked_core_series, TODAY)


PCT_CHANGE_SQL = f"""
    WITH panel_rows AS (
        SELECT config_id, series_id, observation_date, value
        FROM {TRACKED_SERIES} JOIN series_catalog USING (series_id) JOIN observations USING (series_id)
        WHERE tier = {CORE_TIER} AND observation_date >= DATE '{TODAY}' - INTERVAL 10 YEAR
    ),
    filled AS (
        SELECT config_id, series_id, observation_date,
               last_value(value IGNORE NULLS) OVER (PARTITION BY config_id, series_id ORDER BY observation_date)
                   AS filled_value
        FROM (SELECT DISTINCT config_id, series_id FROM panel_rows)
        JOIN (SELECT DISTINCT config_id, observation_date FROM panel_rows) USING (config_id)
        LEFT JOIN panel_rows USING (config_id, series_id, observation_date)
    )
    SELECT * EXCLUDE (base), (filled_value - base) / nullif(base, 0) * 100 AS pct_change
    FROM (SELECT *, lag(filled_value, 12) OVER (PARTITION BY config_id, series_id ORDER BY observation_date) AS base
          FROM filled)
"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and date range for each stored series."""
    return series.compute_series_coverage(Tables(spark, data_dir).observations)


SERIES_COVERAGE_SQL = """
    SELECT series_id, count(*) AS row_count, min(observation_date) AS first_date,
           max(observation_date) AS last_date
    FROM observations GROUP BY ALL
"""
