"""Queries that run one data-quality check each."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import constraints, quality
from tidegauge.operators.catalog import get_valid_entries
from tidegauge.operators.deliveries import build_deliveries
from tidegauge.queries.catalog import VALID_ENTRIES
from tidegauge.queries.deliveries import DELIVERY_CTES
from tidegauge.queries.snapshot import TODAY, load_landing
from tidegauge.sources.tables import Tables

THRESHOLD_DAYS = """CASE lower(trim(frequency, ' '))[1] WHEN 'd' THEN 10 WHEN 'w' THEN 28 WHEN 'm' THEN 90
    WHEN 'q' THEN 200 WHEN 'a' THEN 550 ELSE 180 END"""
FRESHNESS_FINDING = """'warning' AS severity,
    if(age_days IS NULL, 'series_has_no_observations', 'stale_series_data') AS code,
    if(age_days IS NULL, 'Series has no observations in the database.',
       'Latest observation is ' || age_days || ' days old (threshold ' || threshold_days || ').') AS message"""

# Requires a `figures` table containing the observations to check.
RAPID_CHANGES = """(
    SELECT series_id, 'warning' AS severity, 'rapid_change_detected' AS code,
           'Large latest-period change detected (' || pct_change::VARCHAR::DECIMAL(38, 2) || '%).' AS message,
           latest_value, previous_value, pct_change
    FROM (SELECT *, abs((latest_value - previous_value) / previous_value) * 100 AS pct_change
          FROM (SELECT series_id, value AS latest_value, lead(value) OVER newest_first AS previous_value
                FROM figures WINDOW newest_first AS (PARTITION BY series_id ORDER BY observation_date DESC)
                QUALIFY row_number() OVER newest_first = 1))
    WHERE abs(previous_value) >= 0.1 AND pct_change > 100
)"""

# Requires the CTEs in DELIVERY_CTES.
MISSING_DATA = """(
    SELECT run_id, series_id, 'critical' AS severity, 'missing_series_data' AS code,
           'No rows fetched during backfill for required series.' AS message, mode, entry_id
    FROM fetches JOIN run_requests USING (run_id) WHERE mode = 'backfill' AND rows_fetched = 0
    UNION ALL
    SELECT run_id, NULL, 'warning', 'incremental_no_new_rows',
           'Incremental run fetched no rows for all configured series.', mode, NULL
    FROM run_requests WHERE mode <> 'backfill' AND run_id NOT IN (SELECT run_id FROM run_rows)
)"""


def dq_missing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag series with no rows in a backfill, and incremental runs that fetched no rows."""
    landing = load_landing(spark, data_dir)
    return quality.missing_data(landing.runs, build_deliveries(landing)).drop(
        "entry_id", "metadata"
    )


DQ_MISSING_DATA_SQL = (
    f"WITH {DELIVERY_CTES} SELECT * EXCLUDE (entry_id) FROM {MISSING_DATA}"
)


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the first five duplicate (series_id, observation_date) keys in each staged batch."""
    return quality.check_duplicates(
        Tables(spark, data_dir).fetched_rows, within=["batch_id"]
    ).drop("metadata")


DQ_DUPLICATES_SQL = """
    SELECT batch_id, series_id, observation_date, 'critical' AS severity, 'duplicate_observations' AS code,
           'Found duplicate observations (count=' || count(*) || ').' AS message, count(*) AS duplicate_count
    FROM fetched_rows WHERE observation_date IS NOT NULL
    GROUP BY batch_id, series_id, observation_date HAVING count(*) > 1
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY series_id, observation_date) <= 5
"""


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag configured series that have no data or whose latest observation is stale for their frequency."""
    tables = Tables(spark, data_dir)
    configured_series = tables.series_catalog.join(
        _get_configured_series_ids(tables), "series_id", "semi"
    )
    return quality.check_freshness(configured_series, tables.observations, TODAY).drop(
        "metadata"
    )


DQ_FRESHNESS_SQL = f"""
    SELECT series_id, {FRESHNESS_FINDING}, frequency, age_days, threshold_days
    FROM (SELECT series_id, frequency, (DATE '{TODAY}' - max(observation_date))::INTEGER AS age_days,
                 {THRESHOLD_DAYS} AS threshold_days
          FROM series_catalog LEFT JOIN observations USING (series_id) GROUP BY series_id, frequency)
    WHERE series_id IN (SELECT series_id FROM {VALID_ENTRIES}) AND (age_days IS NULL OR age_days > threshold_days)
"""


def dq_rapid_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag configured series whose latest value changed by more than 100 percent from the previous one."""
    tables = Tables(spark, data_dir)
    findings = quality.check_rapid_changes(tables.observations)
    return findings.join(_get_configured_series_ids(tables), "series_id", "semi").drop(
        "metadata"
    )


DQ_RAPID_CHANGE_SQL = f"""
    WITH figures AS (SELECT * FROM observations WHERE series_id IN (SELECT series_id FROM {VALID_ENTRIES}))
    SELECT * FROM {RAPID_CHANGES}
"""


def dq_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored interest rates that are negative or at least 100 percent."""
    tables = Tables(spark, data_dir)
    return quality.check_rate_range(tables.observations, tables.series_catalog)


DQ_VALUE_RANGE_SQL = """
    SELECT series_id, observation_date, value, if(value < 0, 'negative', 'too_high') AS problem
    FROM observations JOIN series_catalog USING (series_id)
    WHERE source ILIKE 'treasury' AND units ILIKE 'percent%' AND (value < 0 OR value >= 100)
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan series and run IDs, null dates and duplicate keys per table and key."""
    tables = Tables(spark, data_dir)
    fetched = tables.fetched_rows
    catalog = tables.series_catalog
    violations = [
        constraints.find_orphan_keys(
            fetched, catalog, "series_id", "fetched_rows", "unknown_series"
        ),
        constraints.find_orphan_keys(
            tables.observations, catalog, "series_id", "observations", "unknown_series"
        ),
        constraints.find_orphan_keys(
            tables.dq_report, tables.ingestion_log, "run_id", "dq_report", "unknown_run"
        ),
        constraints.find_orphan_keys(
            tables.responses, tables.run_requests, "run_id", "responses", "unknown_run"
        ),
        constraints.find_null_dates(fetched, "fetched_rows"),
        constraints.find_batch_duplicates(fetched, "fetched_rows"),
    ]
    return reduce(DataFrame.unionByName, violations)


CONSTRAINT_VIOLATIONS_SQL = """
    SELECT table_name, violation, key_value, count(*) AS row_count FROM (
        SELECT 'fetched_rows' AS table_name, 'unknown_series' AS violation, series_id AS key_value
        FROM fetched_rows ANTI JOIN series_catalog USING (series_id)
        UNION ALL SELECT 'observations', 'unknown_series', series_id
        FROM observations ANTI JOIN series_catalog USING (series_id)
        UNION ALL SELECT 'fetched_rows', 'null_date', series_id FROM fetched_rows WHERE observation_date IS NULL
        UNION ALL SELECT 'fetched_rows', 'repeated_key', series_id FROM fetched_rows
        QUALIFY count(observation_date) OVER (PARTITION BY batch_id, series_id, observation_date) > 1
        UNION ALL SELECT 'dq_report', 'unknown_run', run_id FROM dq_report ANTI JOIN ingestion_log USING (run_id)
        UNION ALL SELECT 'responses', 'unknown_run', run_id FROM responses ANTI JOIN run_requests USING (run_id)
    ) GROUP BY ALL
"""


def _get_configured_series_ids(tables: Tables) -> DataFrame:
    return get_valid_entries(tables.series_config).select("series_id").distinct()
