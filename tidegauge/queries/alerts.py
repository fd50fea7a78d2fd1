"""Queries on the alert history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators import alerts
from tidegauge.operators.cooldown import apply_cooldown, with_cooldown_hours
from tidegauge.operators.rules import flatten_rules
from tidegauge.plans import alerting
from tidegauge.queries.runs import SEVERITY_COUNTS
from tidegauge.queries.snapshot import NOW, create_scratch_store
from tidegauge.schemas import CRITICAL, WARNING
from tidegauge.session import new_scratch_path
from tidegauge.sources.tables import Tables
from tidegauge.store.tables import ALERT_DIGESTS, ALERT_HISTORY, DIGEST_OUTBOX

BRIEF_COLUMNS = ["alert_id", "config_id", "rule_name", "severity", "timestamp"]


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from the last 30 days, newest first."""
    return alerts.get_recent_alerts(Tables(spark, data_dir).alert_history, NOW).orderBy(
        F.desc("timestamp"), "alert_id"
    )


RECENT_ALERTS_SQL = f"SELECT * FROM alert_history WHERE timestamp >= TIMESTAMP '{NOW}' - INTERVAL 30 DAY"


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts from the last seven days by severity and acknowledgement status."""
    return alerts.summarize_alerts(Tables(spark, data_dir).alert_history, NOW)


ALERT_SUMMARY_SQL = f"""
    SELECT count(*) AS total_count, {SEVERITY_COUNTS},
           count(*) FILTER (WHERE acknowledged) AS acknowledged_count,
           count(*) FILTER (WHERE NOT acknowledged) AS unacknowledged_count
    FROM alert_history WHERE timestamp >= TIMESTAMP '{NOW}' - INTERVAL 7 DAY
"""


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical alerts that would not have been suppressed by their rule's cooldown."""
    tables = Tables(spark, data_dir)
    candidates_df = with_cooldown_hours(
        tables.alert_history.select(BRIEF_COLUMNS), flatten_rules(tables.alert_rules)
    )
    return apply_cooldown(candidates_df, ["config_id", "rule_name"], "alert_id").select(
        BRIEF_COLUMNS
    )


ALERT_COOLDOWN_SQL = """
    WITH RECURSIVE queue AS (
        SELECT alert_history.*,
               timestamp + to_microseconds(round(coalesce(cooldown_hours, 24) * 3.6e9)::BIGINT) AS quiet_until,
               row_number() OVER (PARTITION BY config_id, rule_name ORDER BY timestamp, alert_id) AS place
        FROM alert_history
        LEFT JOIN (SELECT * FROM alert_rules QUALIFY rule_id = min(rule_id) OVER (PARTITION BY name))
            ON name = rule_name
    ),
    emitted AS (
        SELECT config_id, rule_name, place, quiet_until FROM queue WHERE place = 1
        UNION ALL
        SELECT config_id, rule_name, min(q.place), min(q.quiet_until)
        FROM emitted e JOIN queue q USING (config_id, rule_name)
        WHERE q.place > e.place AND q.timestamp >= e.quiet_until GROUP BY config_id, rule_name
    )
    SELECT alert_id, config_id, rule_name, severity, timestamp
    FROM queue SEMI JOIN emitted USING (config_id, rule_name, place)
"""


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each config's daily digests, with alert counts by severity."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    alerting.write_digests(store, tables.alert_history)
    return store.read(ALERT_DIGESTS)


ALERT_DIGEST_SQL = f"""
    SELECT config_id, timestamp::DATE AS digest_date, {SEVERITY_COUNTS}, count(*) AS total_count
    FROM alert_history GROUP BY ALL
"""


def digest_top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts shown in each daily digest, with a count of those omitted."""
    return alerts.get_digest_top_alerts(Tables(spark, data_dir).alert_history)


DIGEST_TOP_ALERTS_SQL = """
    SELECT alert_id, config_id, timestamp::DATE AS digest_date, severity,
           row_number() OVER (section ORDER BY timestamp, alert_id)::INTEGER AS place, rule_name, timestamp,
           details, greatest(count(*) OVER section - if(severity = 'info', 5, 10), 0) AS omitted_count
    FROM alert_history WHERE severity IN ('critical', 'warning', 'info')
    WINDOW section AS (PARTITION BY config_id, timestamp::DATE, severity)
    QUALIFY place <= if(severity = 'info', 5, 10)
"""


def digest_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the outbox for email delivery: one row per alert, with its daily digest's counts."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    alerting.write_digests(store, tables.alert_history)
    return store.read(DIGEST_OUTBOX)


DIGEST_OUTBOX_SQL = f"""
    SELECT alert_id, config_id, digest_date,
           row_number() OVER (PARTITION BY config_id, digest_date ORDER BY timestamp, alert_id)::INTEGER AS place,
           rule_name, severity, description, timestamp, details,
           row_number() OVER (PARTITION BY config_id, digest_date, severity ORDER BY timestamp, alert_id)
               <= CASE severity WHEN 'critical' THEN 10 WHEN 'warning' THEN 10 WHEN 'info' THEN 5 ELSE 0 END
               AS featured,
           critical_count, warning_count, info_count, total_count
    FROM (SELECT *, timestamp::DATE AS digest_date FROM alert_history)
    JOIN ({ALERT_DIGEST_SQL}) USING (config_id, digest_date)
"""


def alert_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unacknowledged critical and warning alerts from the last 30 days to CSV and read them back."""
    history_df = Tables(spark, data_dir).alert_history
    path = new_scratch_path(spark, "alerts")
    return alerting.export_alerts(
        history_df, path, NOW, severities=(CRITICAL, WARNING), acknowledged=False
    )


ALERT_HISTORY_EXPORT_SQL = f"""
    SELECT nullif(alert_id, '') AS alert_id, nullif(rule_name, '') AS rule_name, severity,
           nullif(description, '') AS description, timestamp, nullif(details, '') AS details,
           nullif(metadata, '') AS metadata, acknowledged
    FROM ({RECENT_ALERTS_SQL}) WHERE severity IN ('critical', 'warning') AND NOT acknowledged
"""


def acknowledge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply operators' acknowledgements and return the updated alert history."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables, ALERT_HISTORY)
    alerting.acknowledge(store, tables.operator_actions)
    return store.read(ALERT_HISTORY).select(tables.alert_history.columns)


ACKNOWLEDGE_ALERTS_SQL = """
    SELECT * REPLACE (if(alert_id IN (SELECT target_id FROM operator_actions WHERE kind = 'acknowledge'),
                         true, acknowledged) AS acknowledged)
    FROM alert_history
"""


def alert_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert history after pruning it to 90 days and 100 alerts per config and day."""
    store = create_scratch_store(Tables(spark, data_dir), ALERT_HISTORY)
    alerting.prune(store, NOW)
    return store.read(ALERT_HISTORY).select(*BRIEF_COLUMNS, "acknowledged")


ALERT_RETENTION_SQL = f"""
    SELECT alert_id, config_id, rule_name, severity, timestamp, acknowledged
    FROM alert_history WHERE timestamp >= TIMESTAMP '{NOW}' - INTERVAL 90 DAY
    QUALIFY row_number() OVER (PARTITION BY config_id, timestamp::DATE ORDER BY timestamp, alert_id) <= 100
"""
