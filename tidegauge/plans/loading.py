"""Bulk loads that validate constraints Parquet does not enforce: not-null, foreign key and unique key."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.operators import constraints
from tidegauge.session import materialize, run_concurrently
from tidegauge.sources.files import read_csv
from tidegauge.sources.tables import Tables
from tidegauge.store import Store, retried
from tidegauge.store.layout import estimate_num_buckets
from tidegauge.store.tables import Table

logger = logging.getLogger(__name__)


@retried
def load(
    store: Store,
    table: Table,
    rows: DataFrame,
    refuse: bool = False,
    order: Sequence[str] = (),
) -> DataFrame:
    """Append rows to a table without overwriting existing ones, and return a constraint violation report.

    Each invalid row is counted under the first violation that applies: `null_required`, `unknown_parent`, or
    `repeated_key` (the key already exists in the table or another input row takes precedence). Among rows that
    share a new key, the first by the `order` columns takes precedence. With `refuse`, all invalid rows are
    skipped; otherwise only rows whose key already exists are skipped. Large loads are bucketed on write, so
    small jobs can skip most of the data without waiting for compaction.

    The report contains `table_name`, `parent_id`, `rows_offered` and a count per violation type. For a table
    without a parent, it has a single row with a null `parent_id`.
    """
    input_df = table.conform(rows, *order)
    with store.transaction() as txn:
        parent_keys_df = (
            store.read(table.parent).select(*table.parent.key) if table.parent else None
        )
        validator = constraints.LoadValidator(input_df, table.required, parent_keys_df)
        valid_df = materialize(
            store.unstored(
                table, materialize(validator.first_of_each(table.key, order))
            )
        )
        insert_df = valid_df if refuse else store.unstored(table, input_df)
        report_df, _ = run_concurrently(
            store.spark,
            lambda: materialize(
                validator.report(valid_df).select(
                    F.lit(table.name).alias("table_name"), "*"
                )
            ),
            lambda: txn.append(table, insert_df, estimate_num_buckets(table, valid_df)),
        )
    totals = report_df.agg(
        *[
            F.sum(violation).alias(violation)
            for violation in constraints.LOAD_VIOLATIONS
        ]
    ).first()
    if any(totals):
        logger.warning(
            "Rows for %s break its constraints: %s", table.name, totals.asDict()
        )
    return report_df


def load_tables(
    store: Store, inputs: Tables, *tables: Table, refuse: bool = False
) -> DataFrame:
    """Load input tables into the store tables of the same name, parents first, and return a combined report."""
    reports = []
    for has_parent in (False, True):
        batch_tables = [
            table for table in dict.fromkeys(tables) if bool(table.parent) == has_parent
        ]
        load_tasks = [
            partial(load, store, table, getattr(inputs, table.name), refuse)
            for table in batch_tables
        ]
        reports += run_concurrently(store.spark, *load_tasks)
    return reduce(DataFrame.union, reports)


def import_table(
    store: Store, table: Table, path: str, refuse: bool = False
) -> DataFrame:
    """Load the CSV files written by `maintenance.export_table` and return the constraint violation report."""
    return load(store, table, read_csv(store.spark, path, table.schema), refuse)
