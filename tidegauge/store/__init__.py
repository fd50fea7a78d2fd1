"""Storage layer for the jobs: Parquet tables in the Spark catalog, each with a view of its committed rows."""

from tidegauge.store.database import Store
from tidegauge.store.enforcement import BrokenConstraints
from tidegauge.store.retries import retried
from tidegauge.store.transaction import Transaction

__all__ = ["BrokenConstraints", "Store", "Transaction", "retried"]
