"""Queries that set up a store, load, merge into and compact it, and move data between stores."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators.constraints import LOAD_VIOLATIONS
from tidegauge.plans import setup
from tidegauge.plans.compaction import compact
from tidegauge.plans.loading import import_table, load, load_tables
from tidegauge.plans.maintenance import export_table
from tidegauge.plans.upsert import upsert_fetched
from tidegauge.queries.revisions import UPSERT_OBSERVATIONS_SQL
from tidegauge.queries.runs import (
    DQ_SUMMARY_BY_RUN_SQL,
    DQ_TREND_BY_SERIES_SQL,
    RUNS_WITH_FINDINGS_SQL,
)
from tidegauge.queries.series import ROLLING_AVG_SQL, YOY_CHANGE_SQL
from tidegauge.queries.snapshot import TODAY, create_scratch_store
from tidegauge.schemas import OBSERVATION_COLUMNS
from tidegauge.session import materialize, run_concurrently, new_scratch_path
from tidegauge.sources.tables import Tables
from tidegauge.store import Store, Transaction
from tidegauge.store.tables import (
    ALERT_HISTORY,
    CORE_TABLES,
    DQ_REPORT,
    INGESTION_LOG,
    OBSERVATIONS,
    SERIES_CATALOG,
    Table,
)

# Number of batches that `store_compaction` writes to each table.
NUM_INCREMENTAL_LOADS = 4


def setup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and load a new store, then return the row count of each table and view, queried through SQL."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    objects = setup.setup_store(store, TODAY)
    load_tables(store, tables, *CORE_TABLES)
    count_sql = "SELECT :name AS object_name, :kind AS object_type, count(*) AS row_count FROM IDENTIFIER(:source)"
    count_dfs = [
        store.sql(
            count_sql,
            {"name": name, "kind": kind, "source": f"{store.database}.{name}"},
        )
        for name, kind in objects.items()
    ]
    return reduce(DataFrame.union, count_dfs)


SETUP_STORE_SQL = f"""
    SELECT 'series_catalog' AS object_name, 'table' AS object_type, count(*) AS row_count FROM series_catalog
    UNION ALL SELECT 'observations', 'table', count(*) FROM observations
    UNION ALL SELECT 'ingestion_log', 'table', count(*) FROM ingestion_log
    UNION ALL SELECT 'dq_report', 'table', count(*) FROM dq_report
    UNION ALL SELECT 'alert_history', 'table', count(*) FROM alert_history
    UNION ALL SELECT 'dq_report_latest_runs', 'view', count(*) FROM ({RUNS_WITH_FINDINGS_SQL})
    UNION ALL SELECT 'dq_report_summary_by_run', 'view', count(*) FROM ({DQ_SUMMARY_BY_RUN_SQL})
    UNION ALL SELECT 'dq_report_trend_by_series', 'view', count(*) FROM ({DQ_TREND_BY_SERIES_SQL})
    UNION ALL SELECT 'view_yoy_change', 'view', count(*) FROM ({YOY_CHANGE_SQL})
    UNION ALL SELECT 'view_rolling_avg', 'view', count(*) FROM ({ROLLING_AVG_SQL})
"""


def observations_csv_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export observations to CSV, import them into a new store and return the imported rows."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "observations")
    export_table(OBSERVATIONS, tables.observations, path)
    store = create_scratch_store(tables)
    import_table(store, OBSERVATIONS, path)
    return store.read(OBSERVATIONS).select(OBSERVATION_COLUMNS)


OBSERVATIONS_CSV_TRANSFER_SQL = "SELECT * FROM observations"


def checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tables, then staged rows, under key constraints; return row and violation counts per series and run."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    initial_report = load_tables(
        store,
        tables,
        SERIES_CATALOG,
        INGESTION_LOG,
        DQ_REPORT,
        OBSERVATIONS,
        refuse=True,
    )
    staged_df = tables.fetched_rows.withColumnRenamed("fetched_at", "load_timestamp")
    report = initial_report.union(
        load(store, OBSERVATIONS, staged_df, refuse=True, order=["row_id"])
    ).dropna(subset="parent_id")
    for table in (OBSERVATIONS, DQ_REPORT):
        key_exprs = (
            f"'{table.name}' AS table_name",
            f"{table.parent.key[0]} AS parent_id",
        )
        report = report.unionByName(
            store.read(table).selectExpr(*key_exprs, "1 AS rows_stored"),
            allowMissingColumns=True,
        )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("rows_offered", "rows_stored", *LOAD_VIOLATIONS)
    ]
    return report.groupBy("table_name", "parent_id").agg(*totals)


CHECKED_LOAD_SQL = """
    WITH offered AS (
        SELECT 'observations' AS table_name, series_id AS parent_id, observation_date::VARCHAR AS own_key,
               series_id IN (SELECT series_id FROM series_catalog) AS is_known
        FROM (FROM observations UNION ALL BY NAME FROM fetched_rows)
        UNION ALL SELECT 'dq_report', run_id, report_id, run_id IN (SELECT run_id FROM ingestion_log) FROM dq_report
    )
    SELECT table_name, parent_id, count(*) AS rows_offered, count(DISTINCT own_key) FILTER (is_known) AS rows_stored,
           count(*) - count(own_key) AS null_required, count(own_key) FILTER (NOT is_known) AS unknown_parent,
           count(own_key) FILTER (is_known) - rows_stored AS repeated_key
    FROM offered GROUP BY table_name, parent_id
"""


class SimulatedCommitFailure(Exception):
    """Commit failure injected by `atomic_merge`."""


class _FailingCommitStore(Store):
    def commit(self, transaction: Transaction) -> None:
        raise SimulatedCommitFailure(
            "All files are written, but the change has not taken effect."
        )


def atomic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a merge failing at commit; return per-series SQL statistics after the failure and after the retry."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables, SERIES_CATALOG, OBSERVATIONS)
    setup.setup_store(store, TODAY)
    stats_sql = """
        SELECT :stage AS stage, series_id, row_count, mean_value, last_loaded, zeroifnull(changes) AS yoy_rows
        FROM (SELECT series_id, count(*) AS row_count, avg(value) AS mean_value, max(load_timestamp) AS last_loaded
              FROM observations GROUP BY ALL)
        LEFT JOIN (SELECT series_id, count(*) AS changes FROM view_yoy_change GROUP BY ALL) USING (series_id)
    """
    with suppress(SimulatedCommitFailure):
        upsert_fetched(_FailingCommitStore(spark, store.location), tables.fetched_rows)
    after_failure_df = materialize(store.sql(stats_sql, {"stage": "failed"}))
    upsert_fetched(store, tables.fetched_rows)
    return after_failure_df.union(store.sql(stats_sql, {"stage": "merged"}))


_STATS_BY_SERIES_SQL = f"""
    SELECT series_id, count(*) AS row_count, avg(value) AS mean_value, max(load_timestamp) AS last_loaded,
           coalesce(any_value(changes), 0) AS yoy_rows
    FROM observations
    LEFT JOIN (SELECT series_id, count(*) AS changes FROM ({YOY_CHANGE_SQL}) GROUP BY ALL) USING (series_id)
    GROUP BY series_id
"""

ATOMIC_MERGE_SQL = f"""
    WITH merged AS ({UPSERT_OBSERVATIONS_SQL})
    SELECT 'failed' AS stage, * FROM ({_STATS_BY_SERIES_SQL})
    UNION ALL SELECT 'merged', * FROM (WITH observations AS (FROM merged) {_STATS_BY_SERIES_SQL})
"""


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four tables in batches and compact them; return yearly row counts and file counts before and after."""
    tables = Tables(spark, data_dir)
    target_tables = (OBSERVATIONS, INGESTION_LOG, DQ_REPORT, ALERT_HISTORY)
    store = create_scratch_store(tables, SERIES_CATALOG, OBSERVATIONS)

    def load_in_batches(table: Table) -> None:
        source_df = (
            tables.fetched_rows
            if table == OBSERVATIONS
            else getattr(tables, table.name)
        )
        for batch_index in range(NUM_INCREMENTAL_LOADS):
            batch_df = source_df.filter(
                F.pmod(F.xxhash64(source_df[0]), NUM_INCREMENTAL_LOADS) == batch_index
            )
            if table == OBSERVATIONS:
                upsert_fetched(store, batch_df, keep_newer=True)
            else:
                store.append_new(table, batch_df)

    run_concurrently(
        spark, *[partial(load_in_batches, table) for table in target_tables]
    )
    reports = compact(store)

    def summarize_by_year(table: Table) -> DataFrame:
        report = reports[table.name]
        timestamp_col = "load_timestamp" if table == OBSERVATIONS else table.dated_by
        by_year = store.read(table).groupBy(
            F.lit(table.name).alias("table_name"), F.year(table.dated_by).alias("year")
        )
        return by_year.agg(
            F.count("*").alias("row_count"), F.max(timestamp_col).alias("newest")
        ).selectExpr(
            "*",
            f"{report.files_before}L AS files_before",
            f"{report.files_after}L AS files_after",
        )

    return reduce(DataFrame.union, map(summarize_by_year, target_tables))


# This query omits the file counts.
STORE_COMPACTION_SQL = f"""
    SELECT table_name, year(dated)::INTEGER AS year, count(*) AS row_count, max(stamped) AS newest
    FROM (SELECT 'observations', observation_date, load_timestamp FROM ({UPSERT_OBSERVATIONS_SQL})
          UNION ALL SELECT 'ingestion_log', run_timestamp, run_timestamp FROM ingestion_log
          UNION ALL SELECT 'dq_report', finding_timestamp, finding_timestamp FROM dq_report
          UNION ALL SELECT 'alert_history', timestamp, timestamp FROM alert_history) stored(table_name, dated, stamped)
    GROUP BY ALL
"""
