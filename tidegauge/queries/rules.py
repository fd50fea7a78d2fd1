"""Queries that evaluate the alert rules on every logged run."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import rules
from tidegauge.plans.alerting import evaluate_and_store_alerts
from tidegauge.queries.catalog import TRACKED_SERIES
from tidegauge.queries.snapshot import create_scratch_store
from tidegauge.sources.tables import Tables
from tidegauge.store.tables import ALERT_HISTORY

FIRING_COLUMNS = ("run_id", "rule_id", "rule_name", "severity", "timestamp", "details")


def rules_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened alert rules with all defaults applied."""
    return rules.flatten_rules(Tables(spark, data_dir).alert_rules)


RULES_SCAN_SQL = """
    SELECT rule_id, name, coalesce(enabled, true) AS enabled, coalesce(severity, 'info') AS severity,
           coalesce(description, '') AS description, condition.type AS rule_type,
           CASE rule_type WHEN 'ingestion_status' THEN coalesce(condition.statuses, []) END AS statuses,
           CASE rule_type WHEN 'dq_count' THEN coalesce(condition.severity, 'critical') END AS finding_severity,
           CASE WHEN rule_type IN ('dq_count', 'error_rate') THEN coalesce(condition.operator, '>=') END AS operator,
           CASE rule_type WHEN 'dq_count' THEN coalesce(condition.threshold, 1)
                          WHEN 'error_rate' THEN coalesce(condition.threshold, 0.2) END AS threshold,
           CASE rule_type WHEN 'data_freshness' THEN coalesce(condition.max_age_days, 60)
                          WHEN 'missing_data' THEN coalesce(condition.days, 30) END AS days,
           coalesce(cooldown_hours, 24) AS cooldown_hours
    FROM alert_rules WHERE name IS NOT NULL
"""

# Cross join of logged runs and enabled rules.
_RUN_RULE_PAIRS = f"""(
    SELECT * EXCLUDE (rule), rule.* FROM (
        SELECT *, unnest((SELECT list(r) FROM ({RULES_SCAN_SQL}) r WHERE enabled)) AS rule FROM ingestion_log)
)"""
_FIRING_SELECT_LIST = (
    "run_id, rule_id, name AS rule_name, severity, run_timestamp AS timestamp"
)


def alert_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each run whose final status matches one of a rule's statuses."""
    alerts = rules.evaluate_status_rules(
        rules_scan(spark, data_dir), Tables(spark, data_dir).ingestion_log
    )
    return alerts.select(*FIRING_COLUMNS, "status")


ALERT_RUN_STATUS_SQL = f"""
    SELECT {_FIRING_SELECT_LIST}, 'Ingestion run completed with status: ' || status AS details, status
    FROM {_RUN_RULE_PAIRS} WHERE rule_type = 'ingestion_status' AND list_contains(statuses, status)
"""


def alert_dq_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each run whose finding count for a given severity meets a rule's threshold."""
    tables = Tables(spark, data_dir)
    alerts = rules.evaluate_finding_count_rules(
        rules_scan(spark, data_dir), tables.ingestion_log, tables.dq_report
    )
    return alerts.select(*FIRING_COLUMNS, "finding_count")


ALERT_DQ_COUNT_SQL = f"""
    SELECT {_FIRING_SELECT_LIST},
           n || ' ' || finding_severity || ' DQ findings detected (threshold: '
             || regexp_replace(threshold::VARCHAR, '[.]0$', '') || ')' AS details,
           n AS finding_count
    FROM (SELECT *, (SELECT count(*) FROM dq_report f
                     WHERE f.run_id = t.run_id AND f.severity = t.finding_severity) AS n
          FROM {_RUN_RULE_PAIRS} t WHERE rule_type = 'dq_count')
    WHERE CASE operator WHEN '>=' THEN n >= threshold WHEN '>' THEN n > threshold WHEN '=' THEN n = threshold END
"""

_OVERDUE = f"""(
    SELECT {_FIRING_SELECT_LIST}, rule_type, days, count(*) AS n,
           array_to_string(list(series_id ORDER BY series_id)[:5], ', ')
               || if(count(*) > 5, ' and ' || count(*) - 5 || ' more', '') AS series_list
    FROM {_RUN_RULE_PAIRS} JOIN {TRACKED_SERIES} USING (config_id)
    LEFT JOIN (SELECT series_id, max(observation_date) AS newest FROM observations GROUP BY ALL) USING (series_id)
    WHERE newest < run_timestamp::DATE - days OR (newest IS NULL AND rule_type = 'missing_data')
    GROUP BY ALL
)"""


def alert_stale_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each run with series whose latest observation exceeds a rule's maximum age."""
    alerts = _evaluate_overdue_rule(spark, data_dir, rules.DATA_FRESHNESS)
    return alerts.selectExpr(
        *FIRING_COLUMNS, "series_count AS stale_count", "series_list"
    )


ALERT_STALE_DATA_SQL = f"""
    SELECT run_id, rule_id, rule_name, severity, timestamp,
           n || ' series haven''t been updated in ' || days || ' days' AS details, n AS stale_count, series_list
    FROM {_OVERDUE} WHERE rule_type = 'data_freshness'
"""


def alert_missing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each run with series that have no recent data or no data at all."""
    alerts = _evaluate_overdue_rule(spark, data_dir, rules.MISSING_DATA)
    return alerts.selectExpr(
        *FIRING_COLUMNS, "series_count AS missing_count", "series_list"
    )


ALERT_MISSING_DATA_SQL = f"""
    SELECT run_id, rule_id, rule_name, severity, timestamp,
           n || ' series have no data in the last ' || days || ' days' AS details, n AS missing_count, series_list
    FROM {_OVERDUE} WHERE rule_type = 'missing_data'
"""


def alert_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each run whose series failure rate meets a rule's threshold."""
    tables = Tables(spark, data_dir)
    alerts = rules.evaluate_error_rate_rules(
        rules_scan(spark, data_dir), tables.ingestion_log, tables.series_config
    )
    return alerts.select(*FIRING_COLUMNS, "failed_series", "total_series", "error_rate")


ALERT_ERROR_RATE_SQL = f"""
    SELECT * EXCLUDE (operator, threshold, failed, total),
           printf('High API error rate: %.1f%% (%d/%d series failed)', round(1000 * failed / total) / 10,
                  failed, total) AS details,
           failed AS failed_series, total AS total_series, failed / total AS error_rate
    FROM (SELECT {_FIRING_SELECT_LIST}, operator, threshold, count(*) AS total,
                 count(*) FILTER (WHERE NOT list_contains(series_ingested, series_id)) AS failed
          FROM {_RUN_RULE_PAIRS} JOIN {TRACKED_SERIES} USING (config_id) WHERE rule_type = 'error_rate' GROUP BY ALL)
    WHERE CASE operator WHEN '>=' THEN error_rate >= threshold WHEN '>' THEN error_rate > threshold END
"""


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all enabled rules on all runs and return the alerts without applying cooldowns."""
    tables = Tables(spark, data_dir)
    alerts = rules.evaluate_rules(
        rules_scan(spark, data_dir),
        tables.ingestion_log,
        tables.dq_report,
        tables.series_config,
        tables.observations,
    )
    return alerts.select(*FIRING_COLUMNS)


EVALUATE_RULES_SQL = " UNION ALL ".join(
    f"SELECT {', '.join(FIRING_COLUMNS)} FROM ({statement})"
    for statement in (
        ALERT_RUN_STATUS_SQL,
        ALERT_DQ_COUNT_SQL,
        ALERT_STALE_DATA_SQL,
        ALERT_MISSING_DATA_SQL,
        ALERT_ERROR_RATE_SQL,
    )
)


def alert_check_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new alert history from all rules and runs, excluding alerts suppressed by a cooldown."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    evaluate_and_store_alerts(
        store,
        tables.alert_rules,
        tables.ingestion_log,
        tables.dq_report,
        tables.series_config,
        tables.observations,
    )
    alert_history = store.read(ALERT_HISTORY).drop("metadata", "rule_occurrence")
    return alert_history.selectExpr("run_id", "rule_id", "* EXCEPT (run_id, rule_id)")


# Requires a `firings` table containing the alerts produced by the rules.
APPLY_COOLDOWNS_SQL = f"""
    WITH RECURSIVE queue AS (
        SELECT firings.*, config_id, description,
               timestamp + to_microseconds(round(cooldown_hours * 3.6e9)::BIGINT) AS quiet_until,
               row_number() OVER (PARTITION BY config_id, rule_id ORDER BY timestamp, run_id) AS place
        FROM firings JOIN ingestion_log USING (run_id) JOIN ({RULES_SCAN_SQL}) USING (rule_id)
    ),
    emitted AS (
        SELECT config_id, rule_id, place, quiet_until FROM queue WHERE place = 1
        UNION ALL
        SELECT config_id, rule_id, min(q.place), min(q.quiet_until)
        FROM emitted e JOIN queue q USING (config_id, rule_id)
        WHERE q.place > e.place AND q.timestamp >= e.quiet_until GROUP BY config_id, rule_id
    )
    SELECT run_id, rule_id, config_id, rule_name, severity, description, timestamp, details, false AS acknowledged
    FROM queue SEMI JOIN emitted USING (config_id, rule_id, place)
"""

# This statement omits `alert_id`, so it does not cover the ID format.
ALERT_CHECK_AND_STORE_SQL = (
    f"WITH firings AS ({EVALUATE_RULES_SQL}) FROM ({APPLY_COOLDOWNS_SQL})"
)


def _evaluate_overdue_rule(
    spark: SparkSession, data_dir: str, rule_type: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return rules.evaluate_overdue_rules(
        rules_scan(spark, data_dir),
        tables.ingestion_log,
        tables.series_config,
        tables.observations,
        (rule_type,),
    )
