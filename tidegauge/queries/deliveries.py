"""Queries on each pending run's requests and fetch results, before anything is written to the store."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import deliveries
from tidegauge.queries.catalog import VALID_ENTRIES
from tidegauge.queries.providers import PROVIDER_CTES
from tidegauge.queries.snapshot import load_landing
from tidegauge.sources.landing import Landing
from tidegauge.sources.tables import Tables


def ingest_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's series with their provider, request ID, start date and processing order."""
    worklist_df = deliveries.build_worklist(load_landing(spark, data_dir), ordered=True)
    return worklist_df.select(
        "run_id",
        "series_id",
        "entry_id",
        "source",
        "request_id",
        "start_date",
        "work_order",
    )


INGEST_WORKLIST_SQL = f"""
    SELECT run_id, series_id, entry_id, source, coalesce(nullif(source_series_id, ''), series_id) AS request_id,
           started_at::DATE - if(mode = 'backfill', 3650, 60) AS start_date,
           row_number() OVER (PARTITION BY run_id ORDER BY first_of_source, entry_id)::INTEGER AS work_order
    FROM run_requests JOIN (
        SELECT *, min(entry_id) OVER (PARTITION BY config_id, source) AS first_of_source
        FROM (SELECT * FROM {VALID_ENTRIES}
              QUALIFY entry_id = min(entry_id) OVER (PARTITION BY config_id, series_id))
    ) USING (config_id)
"""

DELIVERY_CTES = f"""
    {PROVIDER_CTES},
    worklist AS ({INGEST_WORKLIST_SQL}),
    switched AS (
        SELECT w.*, w.source = 'BLS'
               AND count(*) FILTER (WHERE outcome = 'quota') OVER (PARTITION BY run_id ORDER BY work_order) > 0
               AS fell_back
        FROM worklist w LEFT JOIN outcomes USING (run_id, source, request_id)
    ),
    routed AS (
        SELECT s.*, if(fell_back, 'RESERVE', s.source) AS used_source,
               CASE WHEN o.outcome IN ('ok', 'empty') THEN o.outcome WHEN fell_back THEN 'soft_failure'
                    ELSE 'error' END AS outcome
        FROM switched s LEFT JOIN outcomes o
          ON o.run_id = s.run_id AND o.request_id = s.request_id AND o.source = if(fell_back, 'RESERVE', s.source)
    ),
    run_rows AS (
        SELECT r.run_id, series_id, observation_date, value, used_source
        FROM routed r JOIN provider_rows p
          ON p.run_id = r.run_id AND p.request_id = r.request_id AND p.source = r.used_source
        WHERE observation_date >= start_date
        QUALIFY row_number() OVER (PARTITION BY r.run_id, series_id, observation_date
                                   ORDER BY page DESC, item_no DESC) = 1
    ),
    fetches AS (
        SELECT routed.*, coalesce(n, 0) AS rows_fetched
        FROM routed LEFT JOIN (SELECT run_id, series_id, count(*) AS n FROM run_rows GROUP BY ALL)
            USING (run_id, series_id)
    )
"""

# Requires DELIVERY_CTES and a `catalog` CTE listing the series that may be written.
STATS_CTE = """
    stats AS (
        SELECT *, if(known, rows_fetched, 0) AS rows_processed,
               NOT fell_back AND (outcome = 'error' OR rows_processed < rows_fetched) AS failed
        FROM (SELECT *, series_id IN (SELECT series_id FROM catalog) AS known FROM fetches)
    )
"""


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider and outcome for each run's series, applying fallback once the BLS quota is exhausted."""
    deliveries_df = deliveries.build_deliveries(load_landing(spark, data_dir))
    return deliveries_df.select(
        "run_id", "series_id", "request_id", "used_source", "fell_back", "outcome"
    )


SOURCE_FALLBACK_SQL = f"""
    WITH {DELIVERY_CTES} SELECT run_id, series_id, request_id, used_source, fell_back, outcome FROM routed
"""


def run_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's observations by catalog series ID, filtered to its date window and deduplicated by date."""
    return deliveries.explode_deliveries(
        deliveries.build_deliveries(load_landing(spark, data_dir))
    ).drop("started_at")


RUN_OBSERVATIONS_SQL = f"WITH {DELIVERY_CTES} SELECT * FROM run_rows"


def run_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetched and writable row counts and a failure flag for each run and series."""
    tables = Tables(spark, data_dir)
    deliveries_df = deliveries.build_deliveries(
        Landing.from_tables(tables), ordered=True
    )
    stats_df = deliveries.with_write_stats(deliveries_df, tables.series_catalog)
    return stats_df.select(
        "run_id", "series_id", "work_order", "rows_fetched", "rows_processed", "failed"
    )


RUN_SERIES_STATS_SQL = f"""
    WITH {DELIVERY_CTES}, catalog AS (SELECT * FROM series_catalog), {STATS_CTE}
    SELECT run_id, series_id, work_order, rows_fetched, rows_processed, failed FROM stats
"""
