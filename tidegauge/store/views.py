"""SQL views for querying a store directly. Each view has an equivalent DataFrame operator."""

from datetime import date

from tidegauge.operators.changes import (
    DECADE_BUCKETS_EXPR,
    IN_OWN_DECADE,
    ROLLING_AVERAGES,
    YEAR_AGO_VALUE,
)
from tidegauge.operators.runs import FINDING_COLUMNS, TREND_DAYS
from tidegauge.store.layout import PERIOD, month_period_expr


def build_view_queries(database: str, today: date | None = None) -> dict[str, str]:
    """Return the SQL for each view, keyed by view name. The trend view uses `current_date()` if `today` is omitted."""
    today_expr = f"DATE '{today}'" if today else "current_date()"
    trend_start = f"date_sub({today_expr}, {TREND_DAYS})"
    return {
        "dq_report_latest_runs": f"""
            WITH findings AS (
                SELECT run_id, {", ".join(FINDING_COLUMNS)} FROM {database}.dq_report
                UNION ALL
                SELECT run_id, {", ".join("NULL" for _ in FINDING_COLUMNS)} FROM {database}.ingestion_log
                ANTI JOIN (SELECT DISTINCT run_id FROM {database}.dq_report) USING (run_id)
            )
            SELECT run_id, run_timestamp, mode, status AS run_status, total_rows_fetched,
                   total_rows_inserted, duration_seconds, {", ".join(FINDING_COLUMNS)}
            FROM {database}.ingestion_log JOIN findings USING (run_id)
        """,
        "dq_report_summary_by_run": f"""
            WITH counts AS (
                SELECT run_id, count(*) AS total, count_if(severity = 'critical') AS critical,
                       count_if(severity = 'warning') AS warning, count_if(severity = 'info') AS info
                FROM {database}.dq_report GROUP BY run_id
            )
            SELECT run_id, run_timestamp, mode, status, zeroifnull(total) AS total_findings,
                   zeroifnull(critical) AS critical_count, zeroifnull(warning) AS warning_count,
                   zeroifnull(info) AS info_count
            FROM {database}.ingestion_log LEFT JOIN counts USING (run_id)
        """,
        "dq_report_trend_by_series": f"""
            SELECT series_id, code, severity, count(*) AS occurrence_count,
                   max(finding_timestamp) AS last_seen, min(finding_timestamp) AS first_seen
            FROM {database}.dq_report
            WHERE series_id IS NOT NULL AND finding_timestamp >= {trend_start}
              AND {PERIOD} >= {month_period_expr(trend_start)}
            GROUP BY ALL
        """,
        "view_yoy_change": f"""
            SELECT series_id, observation_date, value, try_divide(value - prior, prior) * 100 AS yoy_change_pct
            FROM (SELECT *, {YEAR_AGO_VALUE} AS prior FROM {database}.observations)
            WHERE prior != 0
        """,
        "view_rolling_avg": f"""
            WITH split AS (SELECT series_id, observation_date, value, {DECADE_BUCKETS_EXPR} FROM {database}.observations),
                 averaged AS (SELECT *, {", ".join(ROLLING_AVERAGES)} FROM split)
            SELECT * EXCEPT (decade) FROM averaged WHERE {IN_OWN_DECADE}
        """,
    }
