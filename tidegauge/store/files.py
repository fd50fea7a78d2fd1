"""The backing Parquet table that holds all of a stored table's writes, including uncommitted and obsolete ones."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegauge.paths import (
    FolderSize,
    get_folder_size,
    list_folder,
    make_folder,
    path_exists,
    remove_folder,
)
from tidegauge.store.layout import BUCKET, PERIOD, WRITE, bucket_expr, period_expr
from tidegauge.store.tables import Table
from tidegauge.store.writes import TOMBSTONE_COLUMN, Write, current_rows_sql

# Parquet options for a Bloom filter on one column, sized adaptively per row group between 1 KB and 1 MB.
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#{}": 11,
}


class TableFiles:
    """Manages a stored table's folder, its backing table `NAME_files`, and the view `NAME` of its current rows."""

    def __init__(self, spark: SparkSession, database: str, location: str, table: Table):
        self._spark = spark
        self._table = table
        self._folder = f"{location}/{table.name}"
        self.view = f"{database}.{table.name}"
        self.name = f"{database}.{table.name}_files"
        self.shown: Sequence[Write] | None = None
        self._registered: set[int] = set()
        self._made: set[int] = set()
        make_folder(spark, self._folder)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({table.ddl}, {TOMBSTONE_COLUMN} boolean) USING parquet
            PARTITIONED BY ({WRITE} bigint, {PERIOD} int, {BUCKET} int) LOCATION {{path}}""",
            path=self._folder,
        )

    def reserve(self, prior_writes: Sequence[Write]) -> int:
        """Return a write ID above those of `prior_writes`. IDs are time-based to avoid reusing a failed write's ID."""
        write_id = max(
            [time.time_ns() // 1000, *[write.number + 1 for write in prior_writes]]
        )
        while path_exists(self._spark, self._path(write_id)):
            write_id += 1
        return write_id

    def release(self, write_id: int) -> None:
        """Record that a write's transaction has ended, so its folder can be deleted once it is unreferenced."""
        self._made.add(write_id)

    def write(self, write_id: int, df: DataFrame, num_buckets: int) -> Write:
        """Write rows to a new folder as evenly sized files, sorted to enable data skipping by column statistics."""
        table, folder = self._table, self._path(write_id)
        output_df = df.selectExpr(
            "*",
            f"{period_expr(table)} AS {PERIOD}",
            f"{bucket_expr(table, num_buckets)} AS {BUCKET}",
        )
        sort_cols = dict.fromkeys([PERIOD, BUCKET, table.bucketed_by, *table.key])
        writer = (
            output_df.hint("rebalance", PERIOD, BUCKET)
            .sortWithinPartitions(*sort_cols)
            .write
        )
        if table.bloom_filter:
            writer = writer.options(
                **{
                    name.format(table.bucketed_by): value
                    for name, value in BLOOM_FILTER_OPTIONS.items()
                }
            )
        writer.parquet(folder, mode="errorifexists", partitionBy=[PERIOD, BUCKET])

        if not (periods := self._numbers_in(folder)):
            remove_folder(self._spark, folder)
        return Write(write_id, periods, num_buckets)

    def read(self, write: Write) -> DataFrame:
        """Read the rows of a single write, which may be uncommitted."""
        self.register([write])
        return self._spark.sql(
            current_rows_sql(self._table, self.name, [write] if write.periods else [])
        ).drop(PERIOD)

    def register(self, writes: Sequence[Write]) -> None:
        """Register the writes' partitions in the catalog. This does not expose their rows through the view."""
        unregistered = [
            write for write in writes if write.number not in self._registered
        ]
        if partitions := [
            partition for write in unregistered for partition in self._partitions(write)
        ]:
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        self._registered.update(write.number for write in writes)

    def show(self, writes: Sequence[Write]) -> None:
        """Point the view at the given writes in a single atomic catalog operation."""
        self.register(writes)
        is_new = self.shown is None and not self._spark.catalog.tableExists(self.view)
        command = "CREATE OR REPLACE VIEW" if is_new else "ALTER VIEW"
        self._spark.sql(
            f"{command} {self.view} AS {current_rows_sql(self._table, self.name, writes)}"
        )
        self.shown = writes

    def size(self, write_id: int, period: int | None = None) -> FolderSize:
        """Return the file count and size in bytes of a write, or of one of its periods."""
        return get_folder_size(self._spark, self._path(write_id, period))

    def folders(self) -> dict[int, list[int]]:
        """Return the periods on disk for each write ID, including unreferenced ones."""
        return {
            write_id: self._numbers_in(self._path(write_id))
            for write_id in self._numbers_in(self._folder)
        }

    def folders_in_use(self) -> dict[int, list[int]]:
        """Return the periods referenced by the view for each write ID."""
        return {write.number: write.periods for write in self.shown}

    def drop_unused(self) -> list[str]:
        """Delete unreferenced folders written by this instance, and return the paths of other unreferenced ones."""
        in_use, skipped_paths = self.folders_in_use(), []
        for write_id, periods in self.folders().items():
            unused = (
                [period for period in periods if period not in in_use[write_id]]
                if write_id in in_use
                else [None]
            )
            for period in unused:
                if write_id in self._made:
                    self._forget(write_id, period)
                    remove_folder(self._spark, self._path(write_id, period))
                else:
                    skipped_paths.append(self._path(write_id, period))
        return skipped_paths

    def _forget(self, write_id: int, period: int | None) -> None:
        partial_spec = (
            f"{WRITE} = {write_id}"
            if period is None
            else f"{WRITE} = {write_id}, {PERIOD} = {period}"
        )
        partitions = self._spark.sql(
            f"SHOW PARTITIONS {self.name} PARTITION ({partial_spec})"
        ).collect()
        if partition_specs := [
            f"PARTITION ({row.partition.replace('/', ', ')})" for row in partitions
        ]:
            self._spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(partition_specs)}"
            )

    def _partitions(self, write: Write) -> list[str]:
        return [
            f"PARTITION ({WRITE} = {write.number}, {PERIOD} = {period}, {BUCKET} = {bucket})"
            for period in write.periods
            for bucket in (
                self._numbers_in(self._path(write.number, period))
                if write.buckets > 1
                else [0]
            )
        ]

    def _path(self, write_id: int, period: int | None = None) -> str:
        return f"{self._folder}/{WRITE}={write_id}" + (
            "" if period is None else f"/{PERIOD}={period}"
        )

    def _numbers_in(self, folder: str) -> list[int]:
        names = [path.rpartition("/")[2] for path in list_folder(self._spark, folder)]
        return sorted(int(name.partition("=")[2]) for name in names if "=" in name)
