"""Streaming job that maintains each run's health status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.measures import severity_counts
from tidegauge.operators.health import COUNT_PATTERN, DEFAULT_GATES, Gates
from tidegauge.store import Store
from tidegauge.store.tables import RUN_HEALTH
from tidegauge.streaming.runner import Progress


def stream_run_health(
    ingestion_log: DataFrame,
    findings: DataFrame,
    store: Store,
    progress: Progress,
    gates: Gates = DEFAULT_GATES,
) -> StreamingQuery:
    """Update the `run_health` table from audit rows and findings, which may arrive in any order.

    The two streams are unioned and aggregated by run. This keeps one small state row per run, whereas a
    stream-stream join would buffer every finding. A run appears in the table once its audit row has arrived.
    """
    run_columns = ["config_id", "run_timestamp", "status"]
    events_df = ingestion_log.select("run_id", *run_columns).unionByName(
        findings.select("run_id", "severity"), allowMissingColumns=True
    )
    runs_df = events_df.groupBy("run_id").agg(
        *[F.max(column).alias(column) for column in run_columns],
        *severity_counts(COUNT_PATTERN)
    )
    health_df = runs_df.filter("status IS NOT NULL").withColumn(
        "passed", gates.passed()
    )
    return progress.start(
        health_df, lambda updates_df: store.upsert(RUN_HEALTH, updates_df)
    )
