"""Queries that merge staged fetch batches and analyze their revisions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import merge, revisions
from tidegauge.plans.upsert import rebuild_vintages, upsert_fetched
from tidegauge.queries.snapshot import NOW, create_scratch_store
from tidegauge.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY
from tidegauge.sources.tables import Tables, repartition_small_scan
from tidegauge.store.tables import OBSERVATIONS, SERIES_CATALOG, VINTAGES

START_OF_MONTH = datetime(NOW.year, NOW.month, 1)


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations after upserting all staged batches, keeping the latest fetched value per key."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables, SERIES_CATALOG, OBSERVATIONS)
    upsert_fetched(store, repartition_small_scan(tables.fetched_rows, *OBSERVATION_KEY))
    return store.read(OBSERVATIONS).select(OBSERVATION_COLUMNS)


UPSERT_OBSERVATIONS_SQL = """
    WITH winners AS (
        SELECT series_id, observation_date, value, fetched_at AS load_timestamp
        FROM fetched_rows SEMI JOIN series_catalog USING (series_id) WHERE observation_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
                                   ORDER BY fetched_at DESC, row_id DESC) = 1
    )
    SELECT * FROM winners
    UNION ALL SELECT * FROM observations ANTI JOIN winners USING (series_id, observation_date)
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail merge validation, with the rejection reason."""
    tables = Tables(spark, data_dir)
    _, rejected = merge.split_valid_and_rejected(
        tables.fetched_rows, tables.series_catalog
    )
    return rejected


REJECTED_ROWS_SQL = """
    SELECT DISTINCT *, if(observation_date IS NULL, 'null_date', 'unknown_series') AS reason FROM fetched_rows
    WHERE observation_date IS NULL OR series_id NOT IN (SELECT series_id FROM series_catalog)
"""


def upsert_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, inserted, updated and revised (value changed) rows in each staged batch."""
    tables = Tables(spark, data_dir)
    return revisions.compute_upsert_batch_counts(
        tables.fetched_rows, tables.observations, tables.series_catalog
    )


UPSERT_BATCH_COUNTS_SQL = """
    WITH staged AS (
        SELECT DISTINCT *,
               observation_date IS NULL OR series_id NOT IN (SELECT series_id FROM series_catalog) AS rejected
        FROM fetched_rows
    ),
    winners AS (
        SELECT * FROM staged WHERE NOT rejected
        QUALIFY row_number() OVER (PARTITION BY batch_id, series_id, observation_date
                                   ORDER BY fetched_at DESC, row_id DESC) = 1
    ),
    effects AS (
        SELECT row_id, row_number() OVER in_turn > 1 OR o.series_id IS NOT NULL AS updates,
               w.value IS DISTINCT FROM if(row_number() OVER in_turn > 1, lag(w.value) OVER in_turn, o.value)
                   AS differs
        FROM winners w LEFT JOIN observations o
          ON o.series_id = w.series_id AND o.observation_date = w.observation_date
        WINDOW in_turn AS (PARTITION BY w.series_id, w.observation_date ORDER BY batch_id)
    )
    SELECT batch_id, count(*) AS rows_fetched, count(*) FILTER (WHERE rejected) AS rows_rejected,
           count(*) FILTER (WHERE NOT updates) AS rows_inserted, count(*) FILTER (WHERE updates) AS rows_updated,
           count(*) FILTER (WHERE updates AND differs) AS rows_revised
    FROM staged LEFT JOIN effects USING (row_id) GROUP BY batch_id
"""


def vintage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each fetched observation with its validity interval (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    rebuild_vintages(store, tables.fetched_rows)
    return store.read(VINTAGES)


VINTAGE_HISTORY_SQL = """
    SELECT series_id, observation_date, row_number() OVER fetches::INTEGER AS vintage_no, value,
           fetched_at AS valid_from, lead(fetched_at) OVER fetches AS valid_to
    FROM (SELECT * FROM (SELECT DISTINCT * FROM fetched_rows) WHERE observation_date IS NOT NULL
          WINDOW all_fetches AS (PARTITION BY series_id, observation_date ORDER BY fetched_at, row_id)
          QUALIFY row_number() OVER all_fetches = 1 OR value IS DISTINCT FROM lag(value) OVER all_fetches)
    WINDOW fetches AS (PARTITION BY series_id, observation_date ORDER BY fetched_at, row_id)
"""


def observations_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's value as of the start of the month, along with its current value."""
    return revisions.get_observations_as_of(
        Tables(spark, data_dir).fetched_rows, START_OF_MONTH
    )


OBSERVATIONS_AS_OF_SQL = f"""
    SELECT series_id, observation_date, value AS value_then, fetched_at AS known_at, value_now,
           value IS DISTINCT FROM value_now AS revised
    FROM (SELECT *, first_value(value) OVER (PARTITION BY series_id, observation_date
                                             ORDER BY fetched_at DESC, row_id DESC) AS value_now
          FROM fetched_rows WHERE observation_date IS NOT NULL)
    WHERE fetched_at <= TIMESTAMP '{START_OF_MONTH}'
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY fetched_at DESC, row_id DESC) = 1
"""


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and magnitude of revisions to each series' first published values."""
    return revisions.compute_revision_stats(Tables(spark, data_dir).fetched_rows)


REVISION_STATS_SQL = """
    SELECT series_id, count(*) AS date_count, count(*) FILTER (WHERE revision <> 0) AS revised_count,
           avg(revision) AS mean_revision, avg(abs(revision)) AS mean_abs_revision,
           max(abs(revision)) AS max_abs_revision
    FROM (SELECT series_id,
                 last(value ORDER BY fetched_at, row_id) - first(value ORDER BY fetched_at, row_id) AS revision
          FROM fetched_rows WHERE observation_date IS NOT NULL AND value IS NOT NULL
          GROUP BY series_id, observation_date)
    GROUP BY series_id
"""


def lookback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' releases and revisions missed by the 60-day lookback, and report the lookback needed."""
    return revisions.audit_lookback_window(Tables(spark, data_dir).fetched_rows)


LOOKBACK_AUDIT_SQL = """
    SELECT series_id, count(*) FILTER (is_release) AS release_count,
           count(*) FILTER (is_release AND age > 60) AS releases_missed,
           count(*) FILTER (is_revision) AS revision_count,
           count(*) FILTER (is_revision AND age > 60) AS revisions_missed,
           median(age::DOUBLE) FILTER (is_release) AS median_release_age,
           (max(age) FILTER (is_release OR is_revision))::INTEGER AS days_needed
    FROM (SELECT series_id, fetched_at::DATE - observation_date AS age, value <> lag(value) OVER fetches AS is_revision,
                 row_number() OVER fetches = 1 AND observation_date > first(observation_date) OVER opening AS is_release
          FROM fetched_rows WHERE observation_date IS NOT NULL AND value IS NOT NULL
          WINDOW fetches AS (PARTITION BY series_id, observation_date ORDER BY fetched_at, row_id),
                 opening AS (PARTITION BY series_id ORDER BY fetched_at, observation_date DESC))
    GROUP BY series_id
"""
