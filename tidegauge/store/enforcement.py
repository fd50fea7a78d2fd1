"""Pre-commit validation of NOT NULL, foreign key and unique constraints.

The checks read the staged files, so they see exactly what would be committed. For existing rows, they scan
only the key columns in the affected periods and buckets.
"""

from collections.abc import Iterator
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.operators import constraints
from tidegauge.session import materialize
from tidegauge.skew.joins import KeySet, join_aggregate
from tidegauge.store.tables import ALL_TABLES, Table
from tidegauge.store.transaction import Transaction

if TYPE_CHECKING:
    from tidegauge.store.database import Store


class BrokenConstraints(ValueError):
    """Raised when a store rejects a transaction for violating constraints. Nothing is committed.

    `violations` has `table_name, violation, key_value, row_count` for every offending series, run, alert or config.
    """

    def __init__(self, violations: DataFrame):
        totals = (
            violations.groupBy("table_name", "violation")
            .agg(F.sum("row_count"), F.min("key_value"))
            .collect()
        )
        messages = [
            f"{count} row(s) of {table} with {kind}, such as {sample_key}"
            for table, kind, count, sample_key in sorted(totals)
        ]
        super().__init__(f"The change was refused: {'; '.join(messages)}.")
        self.violations = violations


def enforce_constraints(store: "Store", txn: Transaction) -> None:
    """Raise `BrokenConstraints` if the transaction would violate a constraint. Unrelated violations are ignored."""
    reports = [
        report for table in txn.added for report in _check_added_rows(store, txn, table)
    ]
    reports += [
        _find_orphaned_rows(store, txn, table)
        for table in ALL_TABLES
        if table.parent in txn.removed
    ]
    if (
        reports
        and not (violations := materialize(reduce(DataFrame.union, reports))).isEmpty()
    ):
        raise BrokenConstraints(violations)


def _check_added_rows(
    store: "Store", txn: Transaction, table: Table
) -> Iterator[DataFrame]:
    added_df = reduce(DataFrame.union, map(store.files(table).read, txn.added[table]))
    yield constraints.find_null_required_fields(
        added_df, table.required, table.bucketed_by, table.name
    )

    keys_df = added_df.select(*table.key)
    matched_df = join_aggregate(
        store.read_around(table, keys_df, after=txn),
        keys_df.distinct(),
        table.key,
        "semi",
    )
    yield constraints.find_unique_key_violations(
        matched_df, table.key, table.bucketed_by, table.name
    )
    if table.parent:
        foreign_keys_df = added_df.select(*table.parent.key).dropna()
        parents_df = store.read_around(table.parent, foreign_keys_df, after=txn)
        yield constraints.find_orphan_keys(
            foreign_keys_df, parents_df, *table.parent.key, table.name, "unknown_parent"
        )


def _find_orphaned_rows(store: "Store", txn: Transaction, table: Table) -> DataFrame:
    """Find rows orphaned by the transaction. The table is not scanned if every deleted parent is reinserted."""
    key = table.parent.key
    ids_df = reduce(
        DataFrame.union, [df.select(*key) for df in txn.removed[table.parent]]
    ).distinct()
    deleted_df = materialize(
        ids_df.join(
            store.read_around(table.parent, ids_df, after=txn), list(key), "anti"
        )
    )
    children_df = KeySet(deleted_df).matching(
        store.read_around(table, deleted_df, after=txn), F.col(*key)
    )
    return constraints.find_orphan_keys(
        children_df, deleted_df.limit(0), *key, table.name, "unknown_parent"
    )
