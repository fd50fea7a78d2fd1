"""A transactional database of Parquet tables under a single folder."""

import hashlib
import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import date
from threading import RLock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.paths import qualify_path, path_exists
from tidegauge.session import materialize
from tidegauge.skew.joins import LISTED_KEYS, join_aggregate
from tidegauge.store.commits import Commits
from tidegauge.store.enforcement import enforce_constraints
from tidegauge.store.files import TableFiles
from tidegauge.store.layout import PERIOD, bucket_expr, period_expr
from tidegauge.store.retries import retried
from tidegauge.store.tables import ALL_TABLES, Table
from tidegauge.store.transaction import Transaction
from tidegauge.store.writes import (
    Write,
    all_versions_sql,
    current_rows_sql,
    count_writes_by_period,
    filter_periods,
)


class Store:
    """Reads and writes the tables under one folder, creating each on first use.

    Parquet has no UPDATE, so every change adds files, and each table is exposed as a view of its current rows.
    Commits are atomic: wherever a job fails, readers see either all of a change or none of it. A DataFrame
    is a snapshot as of the time it was read, and stays valid until compaction deletes its files. If two
    concurrent transactions modify the same table, the later one fails, and the library's jobs retry it.
    Compaction can run concurrently with merges and appends.

    With `enforce`, any transaction that would violate a constraint is rejected entirely.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        enforce: bool = False,
    ):
        self.spark = spark
        self.enforce = enforce
        self.location = qualify_path(spark, location)
        self.database = (
            database
            or f"tidegauge_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        if path_exists(spark, f"{self.location}/_layout.json"):
            raise ValueError(
                "This store is of version 0.2. Read its folders as Parquet and load them into a new one."
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{path}}",
            path=self.location,
        )
        if database and unquote(
            spark.catalog.getDatabase(database).locationUri
        ) != unquote(self.location):
            raise ValueError(
                f"The database {database} already stands for another folder."
            )
        self._commits = Commits(spark, f"{self.location}/_commits")
        self._files: dict[Table, TableFiles] = {}
        self._lock = RLock()

    def files(self, table: Table) -> TableFiles:
        """Sync the catalog with the latest commit and return the table's `TableFiles`."""
        with self._lock:
            if table not in self._files:
                self._files[table] = TableFiles(
                    self.spark, self.database, self.location, table
                )
            files = self._files[table]
            while (writes := self._commits.latest().get(table.name, [])) != files.shown:
                files.show(writes)
            return files

    def ensure(self, table: Table) -> str:
        """Create the table, or register data from an earlier session, and return its qualified name."""
        return self.files(table).view

    def writes(self, table: Table) -> Sequence[Write]:
        """Return the writes in the table's current snapshot, oldest first."""
        return self.files(table).shown

    def read(
        self,
        table: Table,
        periods: Collection[int] | None = None,
        since: date | None = None,
        until: date | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot, optionally filtered by period or date range.

        Both dates are inclusive, and partitions outside the range are pruned.
        """
        df = self._rows(
            table,
            filter_periods(
                self.writes(table), lambda period: periods is None or period in periods
            ),
        )
        return _filter_time_range(df, table, since, until)

    def read_last_period(self, table: Table, since: date | None = None) -> DataFrame:
        """Read the latest non-empty period, optionally starting at `since`. Earlier periods are not scanned."""
        periods = sorted(count_writes_by_period(self.writes(table)), reverse=True)
        if periods and since is not None:
            (min_period,) = self.spark.sql(
                f"SELECT {period_expr(table, _date_literal(since))}"
            ).first()
            periods = [period for period in periods if period >= min_period]
        for period in periods:
            if not (df := self.read(table, [period], since)).isEmpty():
                return df
        return self.read(table, [])

    def read_around(
        self,
        table: Table,
        lookup_df: DataFrame,
        since: date | None = None,
        until: date | None = None,
        after: Transaction | None = None,
    ) -> DataFrame:
        """Read a superset of the rows matching `lookup_df` on whichever of `dated_by` and `bucketed_by` it contains.

        Only matching periods and buckets are scanned. If the table has Bloom filters, small ID lists are also pushed
        down to skip row groups. Pass an open transaction as `after` to include its uncommitted changes.
        """
        writes, hashes = _prune_writes(
            table, lookup_df, after.preview(table) if after else self.writes(table)
        )
        candidates_df = _filter_time_range(
            self._rows(table, writes, hashes), table, since, until
        )
        if writes and table.bucketed_by in lookup_df.columns and table.bloom_filter:
            ids = [
                row[0]
                for row in lookup_df.select(table.bucketed_by)
                .distinct()
                .take(LISTED_KEYS + 1)
            ]
            if len(ids) <= LISTED_KEYS and None not in ids:
                return candidates_df.filter(F.col(table.bucketed_by).isin(ids))
        return candidates_df

    def versions_around(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Read current and superseded rows from the partitions `read_around` scans. See `writes.all_versions_sql`.

        This avoids a shuffle, so it suits jobs that group the rows by key anyway.
        """
        writes, hashes = _prune_writes(table, lookup_df, self.writes(table))
        return self.spark.sql(
            all_versions_sql(table, self._files[table].name, writes, hashes)
        ).drop(PERIOD)

    def look_up(
        self, table: Table, lookup_df: DataFrame, since: date | None = None
    ) -> DataFrame:
        """Return the rows from `read_around` whose series, run, alert or config ID appears in `lookup_df`."""
        ids_df = lookup_df.select(table.bucketed_by).distinct()
        return join_aggregate(
            self.read_around(table, lookup_df, since), ids_df, ids_df.columns, "semi"
        ).select(table.schema.names)

    def sql(self, query: str, args: dict[str, Any] | list | None = None) -> DataFrame:
        """Run SQL using the store's unqualified table and view names, with `?` or `:name` bound to `args`."""
        with self._lock:
            snapshot = self._commits.latest()
            for table in {
                *self._files,
                *[table for table in ALL_TABLES if table.name in snapshot],
            }:
                self.ensure(table)
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query, args)
        finally:
            catalog.setCurrentDatabase(previous_database)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a multi-table transaction that commits on success. Read the data it depends on inside the block."""
        with self._lock:
            txn = Transaction(self, self._commits.latest())
        with closing(txn):
            yield txn
            if txn.changed:
                self.commit(txn)

    def commit(self, txn: Transaction) -> None:
        """Commit a transaction's files and refresh the affected views."""
        if self.enforce:
            enforce_constraints(self, txn)
        with self._lock:
            self._commits.add(
                {table.name: writes for table, writes in txn.changed.items()}, txn.seen
            )
            for table in txn.changed:
                self.ensure(table)

    def drop_unused(self, table: Table) -> list[str]:
        """Delete unreferenced folders written by this instance, and return the paths of other unreferenced ones."""
        with self._lock:
            return self.files(table).drop_unused()

    def unstored(
        self, table: Table, df: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the table. If only some stored rows can match, pass them as `among`."""
        if not self.writes(table):
            return df
        existing_df = (
            self.read_around(table, table.conform(df).select(*table.key))
            if among is None
            else among
        )
        keys_df = existing_df.select(
            *[F.col(name).alias(f"stored_{name}") for name in table.key]
        )
        return df.join(
            keys_df, [F.expr(f"{name} <=> stored_{name}") for name in table.key], "anti"
        )

    @retried
    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append only rows with new keys. Use `plans.loading.load` to also report and reject individual bad rows."""
        with self.transaction() as txn:
            txn.append(table, self.unstored(table, df))

    @retried
    def upsert(self, table: Table, df: DataFrame, by: Sequence[str] = ()) -> None:
        """Upsert rows, replacing existing ones that match on the key or on the `by` columns."""
        with self.transaction() as txn:
            if by and self.writes(table):
                df = materialize(table.conform(df))
                groups_df = df.select(*by).distinct()
                txn.upsert(
                    table,
                    df,
                    join_aggregate(
                        self.read_around(table, groups_df), groups_df, by, "semi"
                    ),
                )
            else:
                txn.upsert(table, df)

    def overwrite(
        self, table: Table, df: DataFrame, periods: Collection[int] = ()
    ) -> None:
        """Overwrite the period partitions present in `df`, and clear any others listed in `periods`."""
        with self.transaction() as txn:
            txn.overwrite(table, df, periods)

    def _rows(
        self,
        table: Table,
        writes: Sequence[Write],
        hashes: Collection[int] | None = None,
    ) -> DataFrame:
        return self.spark.sql(
            current_rows_sql(table, self._files[table].name, writes, hashes)
        )


def _prune_writes(
    table: Table, df: DataFrame, writes: Sequence[Write]
) -> tuple[Sequence[Write], set[int] | None]:
    """Return the writes pruned to the periods in `df`, and the bucket hashes of its rows if known."""
    has_ids = table.bucketed_by in df.columns
    num_buckets = math.lcm(*[write.buckets for write in writes]) if has_ids else 1
    period_sql = period_expr(table) if table.dated_by in df.columns else None
    if not writes or not (period_sql or num_buckets > 1):
        return writes, None
    partitions = (
        df.selectExpr(
            f"{period_sql or 'NULL'} AS period", bucket_expr(table, num_buckets)
        )
        .distinct()
        .collect()
    )
    periods = {row[0] for row in partitions}
    hashes = {row[1] for row in partitions} if has_ids else None
    return (
        filter_periods(writes, lambda period: None in periods or period in periods),
        hashes,
    )


def _filter_time_range(
    df: DataFrame, table: Table, since: date | None, until: date | None
) -> DataFrame:
    for bound, op in ((since, ">="), (until, "<=")):
        if bound is not None:
            df = df.filter(f"{PERIOD} {op} {period_expr(table, _date_literal(bound))}")
            df = df.filter(f"date({table.dated_by}) {op} {_date_literal(bound)}")
    return df.drop(PERIOD)


def _date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()[:10]}'"
