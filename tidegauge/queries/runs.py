"""Operational queries for the ingestion pipeline: run history, findings and health."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import health, runs
from tidegauge.plans.health import report_health
from tidegauge.plans.maintenance import patch_runs
from tidegauge.queries.catalog import TRACKED_SERIES
from tidegauge.queries.snapshot import TODAY, create_scratch_store
from tidegauge.session import new_scratch_path
from tidegauge.sources.tables import Tables
from tidegauge.store.tables import INGESTION_LOG

SEVERITY_COUNTS = """count(*) FILTER (WHERE severity = 'critical') AS critical_count,
    count(*) FILTER (WHERE severity = 'warning') AS warning_count,
    count(*) FILTER (WHERE severity = 'info') AS info_count"""


def ingestion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly success rate, inserted row count and seconds per series for each config."""
    return runs.compute_ingestion_metrics(Tables(spark, data_dir).ingestion_log)


INGESTION_METRICS_SQL = """
    SELECT config_id, date_trunc('month', run_timestamp)::DATE AS month_start, count(*) AS run_count,
           100 * avg((status = 'success')::INTEGER) AS success_pct, sum(total_rows_inserted)::BIGINT AS rows_inserted,
           (sum(rows_inserted) OVER (PARTITION BY config_id ORDER BY month_start))::BIGINT AS rows_inserted_to_date,
           sum(duration_seconds) / nullif(sum(list_unique(series_ingested)), 0) AS seconds_per_series
    FROM ingestion_log GROUP BY config_id, month_start
"""


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent runs for each config."""
    return runs.get_recent_runs(Tables(spark, data_dir).ingestion_log).select(
        "run_id",
        "config_id",
        "recency",
        "run_timestamp",
        "mode",
        "status",
        "total_rows_fetched",
        "total_rows_inserted",
        "duration_seconds",
    )


RECENT_RUNS_SQL = """
    SELECT run_id, config_id,
           row_number() OVER (PARTITION BY config_id ORDER BY run_timestamp DESC, run_id)::INTEGER AS recency,
           run_timestamp, mode, status, total_rows_fetched, total_rows_inserted, duration_seconds
    FROM ingestion_log QUALIFY recency <= 10
"""


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit record of the last run to finish, which reports use when no run is specified."""
    return runs.get_latest_run(Tables(spark, data_dir).ingestion_log)


LATEST_RUN_SQL = "SELECT * FROM ingestion_log QUALIFY row_number() OVER (ORDER BY run_timestamp DESC, run_id) = 1"


def run_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the runs referenced by pending operator actions."""
    tables = Tables(spark, data_dir)
    return runs.look_up_runs(
        tables.ingestion_log,
        tables.operator_actions.selectExpr("target_id AS run_id").distinct(),
    )


RUN_BY_ID_SQL = """
    SELECT run_id, run_timestamp, mode, status, total_rows_fetched AS rows_fetched,
           total_rows_inserted AS rows_inserted, duration_seconds, error_message
    FROM ingestion_log WHERE run_id IN (SELECT target_id FROM operator_actions)
"""


def runs_with_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join runs to their findings."""
    tables = Tables(spark, data_dir)
    return runs.join_runs_with_findings(tables.ingestion_log, tables.dq_report)


RUNS_WITH_FINDINGS_SQL = """
    SELECT run_id, run_timestamp, mode, status AS run_status, total_rows_fetched, total_rows_inserted,
           duration_seconds, dq_report.* EXCLUDE (run_id)
    FROM ingestion_log LEFT JOIN dq_report USING (run_id)
"""


def dq_summary_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by severity for each run."""
    tables = Tables(spark, data_dir)
    return runs.summarize_runs(tables.ingestion_log, tables.dq_report)


DQ_SUMMARY_BY_RUN_SQL = f"""
    SELECT run_id, run_timestamp, mode, status, count(report_id) AS total_findings, {SEVERITY_COUNTS}
    FROM ingestion_log LEFT JOIN dq_report USING (run_id) GROUP BY ALL
"""


def dq_trend_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last 30 days of findings by series, check and severity to show recurring failures."""
    return runs.compute_finding_trends(Tables(spark, data_dir).dq_report, TODAY)


DQ_TREND_BY_SERIES_SQL = f"""
    SELECT series_id, code, severity, count(*) AS occurrence_count, max(finding_timestamp) AS last_seen,
           min(finding_timestamp) AS first_seen
    FROM dq_report WHERE finding_timestamp >= DATE '{TODAY}' - 30 GROUP BY ALL HAVING series_id IS NOT NULL
"""


def flagged_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series flagged by each check, per day and over the trailing 30 days."""
    return runs.estimate_flagged_series(Tables(spark, data_dir).dq_report)


def dq_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the triage report for each run: its status, finding counts and 50 most recent findings."""
    tables = Tables(spark, data_dir)
    return runs.build_triage_report(tables.ingestion_log, tables.dq_report)


DQ_RUN_REPORT_SQL = f"""
    SELECT run_id, coalesce(place, 0)::INTEGER AS finding_no, mode, status, critical_count, warning_count,
           info_count, report_id, severity, code, series_id, message, metadata
    FROM ({DQ_SUMMARY_BY_RUN_SQL}) LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY finding_timestamp DESC, report_id) AS place
        FROM dq_report QUALIFY place <= 50
    ) USING (run_id)
"""


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-line summary of each run's findings."""
    tables = Tables(spark, data_dir)
    return runs.build_findings_summary(tables.ingestion_log, tables.dq_report)


FINDINGS_SUMMARY_SQL = """
    SELECT run_id, finding_count,
           if(finding_count = 0, 'No findings.', array_to_string(labels[:5], ', '))
               || if(finding_count > 5, ', +' || finding_count - 5 || ' more', '') AS summary
    FROM (SELECT run_id, count(report_id) AS finding_count,
                 list(if(series_id <> '', code || '(' || series_id || ')', code)
                      ORDER BY finding_timestamp, report_id) AS labels
          FROM ingestion_log LEFT JOIN dq_report USING (run_id) GROUP BY run_id)
"""


def active_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent warning and critical findings across all runs."""
    return runs.get_active_warnings(Tables(spark, data_dir).dq_report).drop(
        "run_id", "metadata"
    )


ACTIVE_WARNINGS_SQL = """
    SELECT * EXCLUDE (run_id, metadata) FROM dq_report WHERE severity = 'warning' OR severity = 'critical'
    QUALIFY row_number() OVER (ORDER BY finding_timestamp DESC, report_id) <= 50
"""


def series_ingest_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that ingested each configured series and the runs missed since its last ingestion."""
    tables = Tables(spark, data_dir)
    return runs.compute_ingest_reliability(tables.ingestion_log, tables.series_config)


SERIES_INGEST_RELIABILITY_SQL = f"""
    SELECT config_id, series_id, count(run_id) AS runs_total, count(*) FILTER (WHERE ingested) AS runs_ingested,
           last_ingested_at,
           count(run_id) FILTER (WHERE last_ingested_at IS NULL OR run_timestamp > last_ingested_at)
               AS runs_missed_since
    FROM (SELECT config_id, series_id, run_id, run_timestamp, list_contains(series_ingested, series_id) AS ingested,
                 max(run_timestamp) FILTER (WHERE ingested) OVER (PARTITION BY config_id, series_id)
                     AS last_ingested_at
          FROM {TRACKED_SERIES} LEFT JOIN ingestion_log USING (config_id))
    GROUP BY config_id, series_id, last_ingested_at
"""


def health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each config's ingestion is online, based on its latest run."""
    tables = Tables(spark, data_dir)
    return health.health_monitor(tables.ingestion_log, tables.dq_report)


HEALTH_MONITOR_SQL = f"""
    SELECT config_id, run_id, run_timestamp, status, status = 'success' AS online,
           total_rows_inserted AS rows_ingested, critical_count + warning_count AS open_findings
    FROM ({RECENT_RUNS_SQL}) JOIN ({DQ_SUMMARY_BY_RUN_SQL}) USING (run_id, run_timestamp, status)
    WHERE recency = 1
"""


def run_health_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON health summary for each logged or pending run and report whether it passes the health gate."""
    tables = Tables(spark, data_dir)
    run_log = tables.ingestion_log
    run_ids = run_log.select("run_id").union(tables.run_requests.select("run_id"))
    return report_health(
        run_ids, run_log, tables.dq_report, new_scratch_path(spark, "health")
    ).drop("run_timestamp")


RUN_HEALTH_GATE_SQL = f"""
    SELECT run_id, mode, coalesce(l.status, 'unknown') AS status, total_rows_fetched AS rows_fetched,
           total_rows_inserted AS rows_inserted, duration_seconds,
           if(l.status IS NULL, 'Run not found', l.error_message) AS error_message,
           coalesce(critical_count, 0) AS dq_critical, coalesce(warning_count, 0) AS dq_warning,
           coalesce(info_count, 0) AS dq_info, dq_critical + dq_warning + dq_info AS dq_total,
           list_where(['status=' || coalesce(l.status, 'unknown'), 'critical_findings=' || dq_critical,
                       'warning_findings=' || dq_warning],
                      [l.status IS DISTINCT FROM 'success', dq_critical > 0, dq_warning > 0]) AS reasons,
           l.status IS NOT DISTINCT FROM 'success' AND dq_critical = 0 AS passed
    FROM (SELECT run_id FROM ingestion_log UNION SELECT run_id FROM run_requests)
    LEFT JOIN ingestion_log l USING (run_id)
    LEFT JOIN (SELECT run_id, {SEVERITY_COUNTS} FROM dq_report GROUP BY run_id) USING (run_id)
"""


def patch_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply operator corrections and return the status and error message of each logged run."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables, INGESTION_LOG)
    patch_runs(store, tables.operator_actions)
    run_log = store.read(INGESTION_LOG)
    return run_log.selectExpr(
        "run_id", "status", "error_message", "patched_by IS NOT NULL AS patched"
    )


PATCH_RUN_STATUS_SQL = """
    SELECT run_id,
           CASE kind WHEN 'set_status' THEN p.status
                     WHEN 'findings_lost' THEN if(l.status = 'failed', 'failed', 'partial')
                     ELSE l.status END AS status,
           CASE kind WHEN 'set_status' THEN p.error_message
                     WHEN 'findings_lost'
                     THEN if(l.error_message <> '', l.error_message || '; ', '') || 'dq_report_logging_failed'
                     ELSE l.error_message END AS error_message,
           kind IS NOT NULL AS patched
    FROM ingestion_log l LEFT JOIN (
        SELECT * FROM operator_actions WHERE kind = 'findings_lost' OR (kind = 'set_status' AND status IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY acted_at DESC, action_id DESC) = 1
    ) p ON target_id = run_id
"""
