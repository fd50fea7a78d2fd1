"""Snapshot timestamp and storage helpers shared by the built-in queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tidegauge.session import run_concurrently, new_scratch_path
from tidegauge.sources.landing import Landing
from tidegauge.sources.tables import Tables
from tidegauge.store import Store
from tidegauge.store.tables import Table

# Queries treat a data directory as a snapshot taken at this time so that their results are reproducible.
NOW = datetime(2025, 9, 30)
TODAY = NOW.date()


def load_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Load the pending runs and their landing data from a data directory."""
    return Landing.from_tables(Tables(spark, data_dir))


def create_scratch_store(inputs: Tables, *tables: Table) -> Store:
    """Create a store in the checkpoint directory, seeded with copies of the given input tables."""
    store = Store(inputs.spark, new_scratch_path(inputs.spark, "store"))
    run_concurrently(
        inputs.spark,
        *[
            partial(store.append_new, table, getattr(inputs, table.name))
            for table in tables
        ]
    )
    return store
