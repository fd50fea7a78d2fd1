"""Compact a store's tables to the target file size, regardless of how many writes produced them."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import functions as F

from tidegauge.session import run_concurrently
from tidegauge.store import Store
from tidegauge.store.files import TableFiles
from tidegauge.store.layout import PERIOD, compute_num_buckets, get_target_file_bytes
from tidegauge.store.tables import ALL_TABLES, Table
from tidegauge.store.writes import (
    TOMBSTONE_COLUMN,
    Write,
    all_versions_sql,
    periods_requiring_merge,
    count_writes_by_period,
    filter_periods,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Compacted:
    """Compaction result: data file count before, active file count after, and unused folders from other sessions."""

    files_before: int
    files_after: int
    leftovers: list[str]


def compact(
    store: Store, *tables: Table, file_bytes: int | None = None
) -> dict[str, Compacted]:
    """Compact the given tables (all tables by default) and return the results keyed by table name."""
    targets = tables or ALL_TABLES
    results = run_concurrently(
        store.spark,
        *[partial(compact_table, store, table, file_bytes) for table in targets],
    )
    return {table.name: result for table, result in zip(targets, results, strict=True)}


def compact_table(
    store: Store, table: Table, file_bytes: int | None = None
) -> Compacted:
    """Rewrite the period partitions that span multiple writes or have wrongly sized files. The data is unchanged.

    Each partition's bucket count is derived from the size of its live rows, so it scales as the table grows. All
    partitions are committed atomically, so an interrupted compaction has no effect. Concurrent merges and appends are
    safe and apply on top of the new files. A partition that another job rewrites is left for the next compaction.

    Afterwards, unreferenced folders created by this `Store` instance are deleted. Folders from other sessions may
    still be in use by a reader or writer, so they are only reported for manual cleanup.
    """
    files = store.files(table)
    file_bytes = (
        get_target_file_bytes(store.spark) if file_bytes is None else file_bytes
    )
    files_before = _count_files(files, files.folders())
    with store.transaction() as txn:
        for num_buckets, periods in _plan_compaction(store, table, file_bytes).items():
            txn.refit(table, periods, num_buckets, file_bytes)
    result = Compacted(
        files_before,
        _count_files(files, files.folders_in_use()),
        store.drop_unused(table),
    )
    logger.info(
        "Compacted %s from %d to %d files.",
        table.name,
        files_before,
        result.files_after,
    )
    return result


def _plan_compaction(
    store: Store, table: Table, file_bytes: int
) -> dict[int, list[int]]:
    """Return the periods to rewrite, grouped by target bucket count."""
    files, writes = store.files(table), store.writes(table)
    write_counts = count_writes_by_period(writes)
    compacted_periods = count_writes_by_period(
        [write for write in writes if write.fitted_to == file_bytes]
    )
    writes = filter_periods(
        writes,
        lambda period: write_counts[period] > 1 or period not in compacted_periods,
    )

    live_fractions = _live_row_fractions(store, table, writes)
    plan = defaultdict(list)
    for period, fraction in live_fractions.items():
        period_writes = [write for write in writes if period in write.periods]
        sizes = [files.size(write.number, period) for write in period_writes]
        buckets = compute_num_buckets(
            fraction * sum(size.bytes for size in sizes), file_bytes
        )
        if (
            len(period_writes) > 1
            or fraction < 1
            or period_writes[0].buckets != buckets
            or sizes[0].files > buckets
        ):
            plan[buckets].append(period)
    return plan


def _live_row_fractions(
    store: Store, table: Table, writes: Sequence[Write]
) -> dict[int, float]:
    """Return the fraction of rows that are neither superseded nor deleted, for each period in `writes`.

    A period where deltas replace rows is always rewritten, and its fraction only selects a power-of-two bucket count.
    An approximate distinct count of its keys is therefore enough, and avoids shuffling the rows.
    """
    if not writes:
        return {}
    key_hash = f"xxhash64({', '.join(table.key)})"
    merge_periods = periods_requiring_merge(writes)
    keys_sql = f"approx_count_distinct({key_hash}) - approx_count_distinct(if({TOMBSTONE_COLUMN}, {key_hash}, NULL))"
    versions = store.spark.sql(all_versions_sql(table, store.files(table).name, writes))
    counts = (
        versions.groupBy(PERIOD)
        .agg(F.count("*"), F.count_if(~F.col(TOMBSTONE_COLUMN)), F.expr(keys_sql))
        .collect()
    )
    return {
        period: (min(live_keys, data_rows) if period in merge_periods else data_rows)
        / total_rows
        for period, total_rows, data_rows, live_keys in counts
    }


def _count_files(files: TableFiles, folders: dict[int, list[int]]) -> int:
    return sum(
        files.size(write_id, period).files
        for write_id, periods in folders.items()
        for period in periods
    )
