"""Atomic transactions across multiple tables."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.session import run_concurrently
from tidegauge.skew.groups import reduce_by_group
from tidegauge.store.commits import ConcurrentWrite, State
from tidegauge.store.files import TableFiles
from tidegauge.store.layout import (
    PERIOD,
    compute_num_buckets,
    period_expr,
    get_target_file_bytes,
)
from tidegauge.store.tables import Table
from tidegauge.store.writes import (
    TOMBSTONE_COLUMN,
    Write,
    all_versions_sql,
    merge_concurrent_writes,
    periods_requiring_merge,
    current_rows_sql,
    last_data_write_number,
    latest_versions_sql,
    count_writes_by_period,
    filter_periods,
)

if TYPE_CHECKING:
    from tidegauge.store.database import Store

# Minimum bucket count for a regular write. Compaction derives its bucket count from data size alone.
BUCKETS_SETTING = "spark.tidegauge.store.buckets"

# Once a table has this many uncompacted writes, the next write first merges the most recent ones.
MAX_WRITES_SETTING = "spark.tidegauge.store.maxWrites"
DEFAULT_MAX_WRITES = 16

# Compaction anti-joins base rows against delta keys only if the deltas are at most this fraction of the bytes.
_SMALL_DELTA_RATIO = 0.1


class Transaction:
    """Stages writes for `Store.transaction`. None are visible to readers until all are committed.

    Input DataFrames for a table with a summary are evaluated more than once, so materialize expensive ones.
    """

    def __init__(self, store: "Store", snapshot: State):
        self._store = store
        self.seen = snapshot
        self.changed: dict[Table, list[Write]] = {}
        self.added: dict[Table, list[Write]] = defaultdict(list)
        self.removed: dict[Table, list[DataFrame]] = defaultdict(list)
        self._made: list[tuple[TableFiles, int]] = []

    def append(self, table: Table, df: DataFrame, buckets: int = 1) -> DataFrame:
        """Append rows using at least `buckets` buckets and return the written rows. Keys must not already exist."""
        return self._add(
            table, _with_tombstone_flag(table, df), is_delta=False, buckets=buckets
        )

    def upsert(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows by key and period and return the written rows.

        Existing rows in `replacing` are also deleted, regardless of key and period. No existing files are read.
        """
        flagged_df = _with_tombstone_flag(table, df)
        if replacing is not None:
            flagged_df = flagged_df.unionByName(
                _build_tombstones(table, replacing, flagged_df),
                allowMissingColumns=True,
            )
            self.removed[table].append(replacing)
        return self._add(table, flagged_df, is_delta=True)

    def overwrite(
        self, table: Table, df: DataFrame, periods: Collection[int] = ()
    ) -> None:
        """Overwrite the period partitions present in `df` and clear any others listed in `periods`."""
        _check_deletes_allowed(table)
        write = self._write(
            table, flagged_df := _with_tombstone_flag(table, df), self._at_least(1)
        )
        self._take_over(table, write, periods := {*periods, *write.periods})
        self.added[table].append(write)
        self.removed[table].append(self._store.read(table, periods))
        if table.summary:
            self._note(
                table.summary.table, *self._summarize(table, flagged_df, is_delta=True)
            )

    def refit(
        self,
        table: Table,
        periods: Collection[int],
        buckets: int,
        target_file_bytes: int,
    ) -> None:
        """Compact `periods` into `buckets` buckets as of the transaction's snapshot, dropping superseded rows."""
        snapshot_writes = self.seen.get(table.name, [])
        write = self._write(
            table,
            self._standing_rows(
                table, filter_periods(snapshot_writes, periods.__contains__)
            ),
            buckets,
        )
        self._take_over(
            table,
            replace(
                write,
                fitted_to=target_file_bytes,
                as_of=last_data_write_number(snapshot_writes),
            ),
            periods,
        )

    def preview(self, table: Table) -> Sequence[Write]:
        """Return the writes the table would have if the transaction committed now, registered for reading."""
        files = self._store.files(table)
        if table not in self.changed:
            return files.shown
        if (
            writes := merge_concurrent_writes(
                self.seen.get(table.name, []), self.changed[table], files.shown
            )
        ) is None:
            raise ConcurrentWrite(table.name)
        files.register(writes)
        return writes

    def close(self) -> None:
        """Release the reserved write directories, whether or not they were committed."""
        for files, write_number in self._made:
            files.release(write_number)

    def _add(
        self, table: Table, flagged_df: DataFrame, is_delta: bool, buckets: int = 1
    ) -> DataFrame:
        if table in self.changed:
            raise ValueError(f"This transaction has already written to {table.name}.")
        write_tasks = {
            table: lambda: self._extended(table, flagged_df, is_delta, buckets)
        }
        if table.summary:
            write_tasks[table.summary.table] = lambda: self._summarize(
                table, flagged_df, is_delta
            )
        results = dict(
            zip(
                write_tasks,
                run_concurrently(self._store.spark, *write_tasks.values()),
                strict=True,
            )
        )
        for target, (prior_writes, write) in results.items():
            self._note(target, prior_writes, write)
        self.added[table].append(table_write := results[table][1])
        return self._store.files(table).read(table_write)

    def _extended(
        self, table: Table, flagged_df: DataFrame, is_delta: bool, buckets: int = 1
    ) -> tuple[list[Write], Write]:
        prior_writes = self._with_newest_joined(table)
        write = self._write(
            table, flagged_df, self._at_least(buckets), after=prior_writes
        )
        return prior_writes, replace(write, is_delta=is_delta and bool(prior_writes))

    def _summarize(
        self, table: Table, df: DataFrame, is_delta: bool
    ) -> tuple[list[Write], Write]:
        summary_table = table.summary.table
        df = df.filter(table.summary.covers)
        summary_df = table.summary.update(
            self._store.read_around(summary_table, df), df, is_delta
        )
        return self._extended(
            summary_table,
            _with_tombstone_flag(summary_table, summary_df),
            is_delta=True,
        )

    def _standing_rows(self, table: Table, writes: Sequence[Write]) -> DataFrame:
        """Return the current rows of `writes`, ready to write. Large deltas merge with base rows in a single shuffle."""
        spark = self._store.spark
        files = self._store.files(table)
        merge_periods = periods_requiring_merge(writes)
        writes_to_merge = filter_periods(writes, merge_periods.__contains__)
        sizes = [
            (files.size(write.number).bytes, write.is_delta)
            for write in writes_to_merge
        ]
        if sum(
            size for size, is_delta in sizes if is_delta
        ) <= _SMALL_DELTA_RATIO * sum(size for size, _ in sizes):
            return _with_tombstone_flag(
                table, spark.sql(current_rows_sql(table, files.name, writes))
            )
        scan_only_df = spark.sql(
            current_rows_sql(
                table,
                files.name,
                filter_periods(writes, lambda period: period not in merge_periods),
            )
        )
        versions_df = spark.sql(all_versions_sql(table, files.name, writes_to_merge))
        merged_df = reduce_by_group(
            versions_df, table.key[0], partial(_filter_current_versions, table)
        )
        return _with_tombstone_flag(table, scan_only_df).union(
            _with_tombstone_flag(table, merged_df)
        )

    def _with_newest_joined(self, table: Table) -> list[Write]:
        """Return the table's writes, first merging the most recent ones if the write limit has been reached.

        The merge is size-tiered: it extends to an older write only if that write is at most twice the combined size
        of the later ones. Each row is therefore rewritten O(log n) times, and small batches never rewrite the bulk
        of a table. The merged write's bucket count scales with its size, so streaming-only tables gain buckets too.
        """
        writes = self._writes(table)
        files = self._store.files(table)
        uncompacted = [write for write in writes if write.fitted_to is None]
        if len(uncompacted) < max(
            int(
                self._store.spark.conf.get(MAX_WRITES_SETTING, str(DEFAULT_MAX_WRITES))
            ),
            2,
        ):
            return writes
        sizes = [files.size(write.number).bytes for write in uncompacted]
        start = len(uncompacted) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        recent_writes = uncompacted[start:]
        merged_df = self._store.spark.sql(
            latest_versions_sql(table, files.name, recent_writes)
        ).drop(PERIOD)
        min_buckets = compute_num_buckets(
            sum(sizes[start:]) / len(count_writes_by_period(recent_writes)),
            get_target_file_bytes(self._store.spark),
        )
        merged_write = self._write(
            table,
            merged_df,
            max(min_buckets, *[write.buckets for write in recent_writes]),
        )
        older_writes = [write for write in writes if write not in recent_writes]
        return [
            *older_writes,
            replace(
                merged_write,
                is_delta=bool(older_writes)
                and any(write.is_delta for write in recent_writes),
            ),
        ]

    def _take_over(self, table: Table, write: Write, periods: Collection[int]) -> None:
        self._note(
            table,
            filter_periods(self._writes(table), lambda period: period not in periods),
            write,
        )

    def _note(self, table: Table, prior_writes: Sequence[Write], write: Write) -> None:
        if (
            writes := [*prior_writes, write] if write.periods else list(prior_writes)
        ) != self._writes(table):
            self.changed[table] = writes

    def _writes(self, table: Table) -> list[Write]:
        return self.changed.get(table, self.seen.get(table.name, []))

    def _at_least(self, buckets: int) -> int:
        return max(buckets, int(self._store.spark.conf.get(BUCKETS_SETTING, "1")))

    def _write(
        self,
        table: Table,
        flagged_df: DataFrame,
        buckets: int,
        after: Sequence[Write] = (),
    ) -> Write:
        files = self._store.files(table)
        write_number = files.reserve([*self._writes(table), *after])
        self._made.append((files, write_number))
        return files.write(write_number, flagged_df, buckets)


def _with_tombstone_flag(table: Table, df: DataFrame) -> DataFrame:
    return table.conform(df).withColumn(TOMBSTONE_COLUMN, F.lit(False))


def _filter_current_versions(table: Table, versions_df: DataFrame) -> DataFrame:
    """Keep the versions `current_rows_sql` selects. As in its anti join, base rows with a null in the key are always kept."""
    last_delta_expr = f"max(if(is_delta, write_order, 0)) OVER (PARTITION BY {', '.join([*table.key, PERIOD])})"
    has_null_key = " OR ".join(f"{name} IS NULL" for name in table.key)
    is_current = f"NOT {TOMBSTONE_COLUMN} AND (write_order >= last_delta OR (NOT is_delta AND ({has_null_key})))"
    return versions_df.withColumn("last_delta", F.expr(last_delta_expr)).filter(
        is_current
    )


def _build_tombstones(
    table: Table, replaced_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Build tombstones (key, bucketing and date columns only) for replaced rows with no key and period match in `new_df`."""
    _check_deletes_allowed(table)
    join_key = F.struct(F.expr(period_expr(table)), *table.key).alias("_place")
    keys_df = replaced_df.select(
        *filter(None, dict.fromkeys([*table.key, table.bucketed_by, table.dated_by])),
        join_key,
    )
    return (
        keys_df.join(new_df.select(join_key), "_place", "anti")
        .drop("_place")
        .withColumn(TOMBSTONE_COLUMN, F.lit(True))
    )


def _check_deletes_allowed(table: Table) -> None:
    if table.summary and not table.summary.outlives_rows:
        raise ValueError(f"Rows of {table.name} can be revised, but not taken away.")
