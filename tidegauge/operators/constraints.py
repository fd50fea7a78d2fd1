"""Checks for the unique key, foreign key and NOT NULL constraints that Parquet does not enforce.

Every table-level check returns `table_name, violation, key_value, row_count`, so results can be unioned.
Rows are aggregated before they are joined, so hot keys do not skew the join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.schemas import OBSERVATION_KEY
from tidegauge.session import materialize
from tidegauge.skew.groups import reduce_by_group
from tidegauge.skew.joins import KeySet

# Reasons a load rejects a row, in order of precedence. Only the first match is counted.
LOAD_VIOLATIONS = ("null_required", "unknown_parent", "repeated_key")


class LoadValidator:
    """Validates incoming rows against a table's `required` columns and a single-column foreign key to `parents`."""

    def __init__(
        self, rows: DataFrame, required: Sequence[str], parents: DataFrame | None
    ):
        self._rows = rows
        self._parent_id = F.lit(None) if parents is None else F.col(parents.columns[0])
        self._is_complete = F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in required)
        )
        complete_rows = rows.filter(self._is_complete)
        self._sound = complete_rows
        self._orphans = complete_rows.limit(0)
        if parents is not None:
            referenced_keys = complete_rows.select(self._parent_id).distinct()
            orphan_keys = KeySet(
                materialize(referenced_keys.join(parents, parents.columns, "anti"))
            )
            self._sound = orphan_keys.others(complete_rows, self._parent_id)
            self._orphans = orphan_keys.matching(complete_rows, self._parent_id)

    def first_of_each(
        self, key_cols: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Deduplicate the rows that pass the NOT NULL and foreign key checks, keeping the first per key.

        Rows are ordered by `order_by`, with ties broken by the remaining columns.
        """
        sort_cols = [
            name
            for name in dict.fromkeys([*order_by, *self._rows.columns])
            if name not in key_cols
        ]

        def deduplicate(rows: DataFrame) -> DataFrame:
            return (
                rows.groupBy(*key_cols)
                .agg(F.min(F.struct(*sort_cols)).alias("first"))
                .select(*key_cols, "first.*")
            )

        return reduce_by_group(self._sound, key_cols[0], deduplicate)

    def report(self, accepted: DataFrame) -> DataFrame:
        """Count the input rows (`rows_offered`) and the rejected rows by violation, per `parent_id`."""
        tagged_dfs = [
            (self._rows, F.when(self._is_complete, "complete").otherwise("incomplete")),
            (self._orphans, F.lit("orphans")),
            (accepted, F.lit("accepted")),
        ]
        parent_id = self._parent_id.cast("string").alias("parent_id")
        rows = reduce(
            DataFrame.union,
            [df.select(parent_id, tag.alias("tag")) for df, tag in tagged_dfs],
        )
        tags = ("complete", "incomplete", "orphans", "accepted")
        counts = rows.groupBy("parent_id").agg(
            *[F.count_if(F.col("tag") == tag).alias(tag) for tag in tags]
        )
        return counts.selectExpr(
            "parent_id",
            "complete + incomplete AS rows_offered",
            "incomplete AS null_required",
            "orphans AS unknown_parent",
            "complete - orphans - accepted AS repeated_key",
        )


def find_orphan_keys(
    rows: DataFrame, parents: DataFrame, key_col: str, table_name: str, violation: str
) -> DataFrame:
    """Report foreign key values that are missing from the parent table."""
    counts = rows.groupBy(key_col).agg(F.count("*").alias("row_count"))
    return _build_violation_report(
        counts.join(parents, key_col, "anti"), key_col, table_name, violation
    )


def find_null_required_fields(
    rows: DataFrame, required: Sequence[str], group_col: str, table_name: str
) -> DataFrame:
    """Count rows with a null in any required column, grouped by `group_col`."""
    incomplete = rows.filter(" OR ".join(f"{name} IS NULL" for name in required))
    return _build_violation_report(
        incomplete.groupBy(group_col).agg(F.count("*").alias("row_count")),
        group_col,
        table_name,
        "null_required",
    )


def find_unique_key_violations(
    rows: DataFrame, key_cols: Sequence[str], group_col: str, table_name: str
) -> DataFrame:
    """Count rows with a duplicate key, attributing them to the minimum `group_col` value for that key."""
    duplicates = (
        rows.groupBy(*key_cols)
        .agg(F.min(group_col).alias("owner"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return _build_violation_report(
        duplicates.groupBy("owner").agg(F.sum("copies").alias("row_count")),
        "owner",
        table_name,
        "repeated_key",
    )


def find_null_dates(fetched: DataFrame, table_name: str) -> DataFrame:
    """Count rows with a null observation date, per series."""
    counts = (
        fetched.filter("observation_date IS NULL")
        .groupBy("series_id")
        .agg(F.count("*").alias("row_count"))
    )
    return _build_violation_report(counts, "series_id", table_name, "null_date")


def find_batch_duplicates(fetched: DataFrame, table_name: str) -> DataFrame:
    """Report series with duplicate dates within a batch. All copies are counted, including the first."""
    counts = (
        fetched.filter("observation_date IS NOT NULL")
        .groupBy("batch_id", *OBSERVATION_KEY)
        .count()
        .filter("count > 1")
        .groupBy("series_id")
        .agg(F.sum("count").alias("row_count"))
    )
    return _build_violation_report(counts, "series_id", table_name, "repeated_key")


def _build_violation_report(
    counts: DataFrame, key_col: str, table_name: str, violation: str
) -> DataFrame:
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(violation).alias("violation"),
        F.col(key_col).cast("string").alias("key_value"),
        "row_count",
    )
