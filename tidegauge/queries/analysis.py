"""Analytical queries: time series pattern detection, cross-series comparisons and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import calendars, comparisons, forecasts, patterns
from tidegauge.queries.catalog import TRACKED_SERIES, VALID_ENTRIES
from tidegauge.sources.tables import Tables

# Start dates of the 120-month and 60-month lookback windows that end with the snapshot month.
CORRELATION_START = date(2015, 10, 1)
TREND_START = date(2020, 10, 1)


def calendar_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by month, quarter and year, with growth, compound annual rate and log value."""
    return calendars.build_calendar_panel(Tables(spark, data_dir).observations)


CALENDAR_PANEL_SQL = """
    WITH means AS (
        SELECT series_id, period_type, months, date_trunc(period_type, observation_date)::DATE AS period_start,
               count(*) AS value_count, avg(value) AS mean, if(abs(mean) <= 1e-9, 0, mean) AS level
        FROM observations, (VALUES ('month', 1), ('quarter', 3), ('year', 12)) AS periods(period_type, months)
        WHERE value IS NOT NULL GROUP BY series_id, period_type, months, period_start
    ),
    changes AS (
        SELECT own.*, (own.level - prior.level) / nullif(prior.level, 0) * 100 AS growth,
               if(own.level > 0 AND prior.level > 0, (pow(own.level / prior.level, 12 / own.months) - 1) * 100, NULL)
                   AS rate
        FROM means own LEFT JOIN means prior
            ON own.series_id = prior.series_id AND own.period_type = prior.period_type
            AND own.period_start = prior.period_start + to_months(prior.months)
    )
    SELECT series_id, period_type, period_start, value_count, mean AS value,
           if(isfinite(growth), growth, NULL) AS growth_pct, if(isfinite(rate), rate, NULL) AS annual_rate_pct,
           ln(if(level > 0, level, NULL)) AS log_value
    FROM changes
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing periods within each series, based on its frequency."""
    tables = Tables(spark, data_dir)
    return patterns.find_series_gaps(tables.observations, tables.series_catalog)


SERIES_GAPS_SQL = """
    WITH steps AS (
        SELECT series_id, lower(trim(frequency, ' '))[1] AS code, observation_date AS date_after,
               lag(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS date_before
        FROM observations JOIN series_catalog USING (series_id)
        WHERE value IS NOT NULL AND (code <> 'd' OR isodow(observation_date) <= 5)
    )
    SELECT series_id, date_before, date_after, (CASE code
        WHEN 'd' THEN len(list_filter(range(date_before, date_after, INTERVAL 1 DAY), lambda d: isodow(d) <= 5))
        WHEN 'w' THEN date_diff('day', date_trunc('week', date_before), date_trunc('week', date_after)) // 7
        WHEN 'm' THEN date_diff('month', date_before, date_after)
        WHEN 'q' THEN date_diff('quarter', date_before, date_after)
        WHEN 'a' THEN date_diff('year', date_before, date_after) END - 1)::INTEGER AS missing_periods
    FROM steps WHERE missing_periods > 0
"""


def spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes across each series' full history using the modified z-score of its consecutive changes."""
    return patterns.detect_spikes(Tables(spark, data_dir).observations)


SPIKE_DETECTION_SQL = """
    WITH moves AS (
        SELECT series_id, observation_date, value,
               value - lag(value) OVER (PARTITION BY series_id ORDER BY observation_date) AS change
        FROM observations WHERE value IS NOT NULL QUALIFY change IS NOT NULL
    ),
    centres AS (
        SELECT series_id, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS usual
        FROM (SELECT series_id, list(change ORDER BY change) AS sorted, count(*) AS n FROM moves GROUP BY ALL)
        WHERE n >= 12
    ),
    spreads AS (
        SELECT series_id, usual, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS spread
        FROM (SELECT series_id, usual, list_sort(list(abs(change - usual))) AS sorted, count(*) AS n
              FROM moves JOIN centres USING (series_id) GROUP BY series_id, usual)
    )
    SELECT series_id, observation_date, value, change, 0.6745::DOUBLE * (change - usual) / spread AS score
    FROM moves JOIN spreads USING (series_id) WHERE spread >= 1e-6 AND abs(score) > 3.5
"""


def contraction_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recession-like periods in which a quarterly indicator declined for two or more consecutive quarters."""
    tables = Tables(spark, data_dir)
    return patterns.find_contraction_spells(tables.observations, tables.series_catalog)


CONTRACTION_SPELLS_SQL = """
    WITH figures AS (
        SELECT series_id, date_trunc('quarter', observation_date)::DATE AS quarter,
               arg_max(value, observation_date) AS figure
        FROM observations JOIN series_catalog USING (series_id)
        WHERE value IS NOT NULL AND trim(frequency, ' ') ILIKE 'q%' GROUP BY ALL
    ),
    marked AS (
        SELECT f.*, p.figure AS earlier, coalesce(f.figure < p.figure, false) AS fell,
               count(*) FILTER (WHERE NOT fell) OVER (PARTITION BY f.series_id ORDER BY f.quarter) AS spell
        FROM figures f LEFT JOIN figures p
          ON p.series_id = f.series_id AND p.quarter = f.quarter - INTERVAL 3 MONTH
    )
    SELECT series_id, min(quarter) AS first_quarter, max(quarter) AS last_quarter, count(*)::INTEGER AS quarters,
           arg_min(earlier, quarter) AS peak_value, arg_max(figure, quarter) AS trough_value
    FROM marked WHERE fell GROUP BY series_id, spell HAVING count(*) >= 2
"""


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of monthly values over ten years for series tracked by the same config."""
    tables = Tables(spark, data_dir)
    return comparisons.compute_indicator_correlations(
        tables.observations, tables.series_config, CORRELATION_START
    )


INDICATOR_CORRELATIONS_SQL = f"""
    WITH tracked AS {TRACKED_SERIES},
    pairs AS (
        SELECT DISTINCT a.series_id AS series_a, b.series_id AS series_b
        FROM tracked a JOIN tracked b USING (config_id) WHERE a.series_id < b.series_id
    ),
    figures AS (
        SELECT series_id, date_trunc('month', observation_date) AS month, arg_max(value, observation_date) AS figure
        FROM observations WHERE value IS NOT NULL AND observation_date >= DATE '{CORRELATION_START}' GROUP BY ALL
    )
    SELECT series_a, series_b, count(*) AS months,
           CASE WHEN min(a.figure) < max(a.figure) AND min(b.figure) < max(b.figure)
                THEN corr(a.figure, b.figure) END AS correlation
    FROM pairs JOIN figures a ON a.series_id = series_a
    JOIN figures b ON b.series_id = series_b AND b.month = a.month
    GROUP BY series_a, series_b HAVING count(*) >= 24
"""


def alias_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies for indicators stored under both a provider ID and an alias."""
    tables = Tables(spark, data_dir)
    return comparisons.reconcile_aliases(
        tables.series_config, tables.series_catalog, tables.observations
    )


ALIAS_RECONCILIATION_SQL = f"""
    WITH pairs AS (
        SELECT DISTINCT series_id AS alias_id, source_series_id AS origin_id FROM {VALID_ENTRIES}
        WHERE series_id <> source_series_id AND source_series_id IN (SELECT series_id FROM series_catalog)
    ),
    dates AS (
        SELECT * FROM (SELECT pairs.*, observation_date, value AS a, true AS in_alias
                       FROM pairs JOIN observations ON series_id = alias_id)
        FULL JOIN (SELECT pairs.*, observation_date, value AS b, true AS in_origin
                   FROM pairs JOIN observations ON series_id = origin_id)
        USING (alias_id, origin_id, observation_date)
    )
    SELECT alias_id, origin_id, count(*) FILTER (WHERE in_alias AND in_origin) AS dates_both,
           count(*) FILTER (WHERE in_alias AND in_origin IS NULL) AS dates_alias_only,
           count(*) FILTER (WHERE in_origin AND in_alias IS NULL) AS dates_origin_only,
           count(*) FILTER (WHERE in_alias AND in_origin AND a IS DISTINCT FROM b) AS dates_differing,
           max(abs(a - b)) AS max_abs_diff
    FROM pairs LEFT JOIN dates USING (alias_id, origin_id) GROUP BY alias_id, origin_id
"""


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next three months of each monthly series by linear regression on the last five years."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_linear_trend(
        tables.observations, tables.series_catalog, TREND_START
    )


TREND_FORECAST_SQL = f"""
    WITH figures AS (
        SELECT series_id, date_diff('month', DATE '{TREND_START}', observation_date) AS x,
               arg_max(value, observation_date) AS y
        FROM observations JOIN series_catalog USING (series_id)
        WHERE value IS NOT NULL AND observation_date >= DATE '{TREND_START}' AND trim(frequency, ' ') ILIKE 'm%'
        GROUP BY ALL
    ),
    lines AS (
        SELECT series_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
        FROM figures GROUP BY series_id HAVING count(*) >= 24
    ),
    fits AS (
        SELECT series_id, slope, intercept, count(*) AS train_months, max(x) AS last_x,
               sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
        FROM figures JOIN lines USING (series_id) GROUP BY series_id, slope, intercept
    )
    SELECT series_id, horizon, (DATE '{TREND_START}' + to_months(last_x + horizon))::DATE AS forecast_month,
           intercept + slope * (last_x + horizon) AS forecast, train_months, slope, rmse
    FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM fits)
"""


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next value by exponential smoothing, using the alpha with the lowest in-sample error."""
    return forecasts.forecast_exponential_smoothing(
        Tables(spark, data_dir).observations
    )


SMOOTHING_FORECAST_SQL = """
    WITH histories AS (
        SELECT series_id, count(*) AS value_count, list([value, 0] ORDER BY observation_date) AS history
        FROM observations WHERE value IS NOT NULL GROUP BY series_id HAVING count(*) >= 12
    ),
    fits AS (
        SELECT series_id, value_count, alpha, list_reduce(history,
               lambda state, x: [state[1] + alpha * (x[1] - state[1]), state[2] + pow(x[1] - state[1], 2)]) AS fit
        FROM (SELECT *, unnest(range(1, 10)) / 10 AS alpha FROM histories)
    )
    SELECT series_id, value_count, alpha, fit[1] AS forecast, sqrt(fit[2] / (value_count - 1)) AS rmse
    FROM (SELECT * FROM fits QUALIFY fit[2] <= min(fit[2]) OVER (PARTITION BY series_id) * (1 + 1e-9))
    QUALIFY alpha = min(alpha) OVER (PARTITION BY series_id)
"""
