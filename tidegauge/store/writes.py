"""Metadata for a table's writes, and the merge-on-read SQL that combines them.

Data files are immutable, and each write adds a directory. A *delta* is a write whose rows supersede earlier rows
with the same key and period. A delta row flagged `withdrawn` is a tombstone: it only deletes the earlier row.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from tidegauge.store.layout import BUCKET, PERIOD, WRITE
from tidegauge.store.tables import Table

TOMBSTONE_COLUMN = "withdrawn"


@dataclass(frozen=True)
class Write:
    """A directory of data files and its active `periods`. Later writes have a higher `number`.

    `fitted_to` is the target file size a compaction used to choose `buckets`. A compacted write holds complete periods
    `as_of` an earlier write, so it is ordered before all other writes to those periods regardless of its own number.
    """

    number: int
    periods: list[int]
    buckets: int
    is_delta: bool = False
    fitted_to: int | None = None
    as_of: int | None = None


def filter_periods(
    writes: Sequence[Write], predicate: Callable[[int], bool]
) -> list[Write]:
    """Restrict each write to the periods matching `predicate`, dropping writes with no match."""
    filtered = [
        replace(write, periods=list(filter(predicate, write.periods)))
        for write in writes
    ]
    return [write for write in filtered if write.periods]


def count_writes_by_period(writes: Sequence[Write]) -> Counter[int]:
    """Count the writes that contain each period."""
    return Counter(period for write in writes for period in write.periods)


def periods_requiring_merge(writes: Sequence[Write]) -> set[int]:
    """Return the periods in which a delta may supersede rows from another write."""
    write_counts = count_writes_by_period(writes)
    return {
        period
        for write in writes
        if write.is_delta
        for period in write.periods
        if write_counts[period] > 1
    }


def last_data_write_number(writes: Sequence[Write]) -> int:
    """Return the number of the last write that changed data."""
    return max((write.as_of or write.number for write in writes), default=0)


def is_compaction_only(before: Sequence[Write], after: Sequence[Write]) -> bool:
    """Return whether `before` and `after` differ only by compactions and therefore contain the same rows."""
    added = _added_writes(before, after)
    all_compactions = all(
        write.as_of and write.as_of <= last_data_write_number(before) for write in added
    )
    return (
        all_compactions
        and _removed_periods(before, after) <= count_writes_by_period(added).keys()
    )


def merge_concurrent_writes(
    snapshot: Sequence[Write], staged: Sequence[Write], committed: Sequence[Write]
) -> list[Write] | None:
    """Merge `staged` and `committed` changes that both started from `snapshot`. Return None if they conflict.

    Compaction changes no data, so it is compatible with any change that only adds writes to its periods. If the
    other change rewrote a period, a staged compaction skips that period. A committed compaction cannot, because
    the files it replaced may already have been deleted.
    """
    if is_compaction_only(snapshot, committed) and _removed_periods(
        snapshot, committed
    ).isdisjoint(_removed_periods(snapshot, staged)):
        compacted, changed = committed, staged
    elif is_compaction_only(snapshot, staged):
        compacted, changed = staged, committed
    else:
        return None
    rewritten_periods = _removed_periods(snapshot, changed)
    compaction_writes = filter_periods(
        _added_writes(snapshot, compacted),
        lambda period: period not in rewritten_periods,
    )
    replaced_partitions = {
        (number, period)
        for number, period in _places(snapshot) - _places(compacted)
        if period not in rewritten_periods
    }
    remaining_writes = [
        replace(
            write,
            periods=[
                period
                for period in write.periods
                if (write.number, period) not in replaced_partitions
            ],
        )
        for write in changed
    ]
    return [write for write in (*compaction_writes, *remaining_writes) if write.periods]


def latest_versions_sql(
    table: Table,
    source_table: str,
    writes: Sequence[Write],
    hashes: Collection[int] | None = None,
) -> str:
    """Build SQL for the rows not superseded by a delta in `writes`, including the tombstone and period columns.

    Periods without deltas need only a scan. In the others, base rows are anti-joined against the delta keys, which
    avoids a shuffle while those keys are few. Deltas are ranked only in periods with more than one delta. If `hashes`
    is given, the scan is pruned to the matching buckets.
    """
    columns = ", ".join([*table.schema.names, TOMBSTONE_COLUMN, PERIOD])
    merge_key = [PERIOD, *table.key]
    deltas = [write for write in writes if write.is_delta]
    merge_periods = periods_requiring_merge(writes)

    def scan(selected_writes: Sequence[Write]) -> str:
        return _scan_sql(source_table, selected_writes, hashes)

    from_clauses = [
        scan(filter_periods(writes, lambda period: period not in merge_periods))
    ]
    if deltas := filter_periods(deltas, merge_periods.__contains__):
        base_writes = filter_periods(
            [write for write in writes if not write.is_delta],
            merge_periods.__contains__,
        )
        compacted_predicates = [
            f"old.{WRITE} = {write.number}" for write in base_writes if write.fitted_to
        ]
        is_older = " OR ".join([f"old.{WRITE} < new.{WRITE}", *compacted_predicates])
        join_condition = " AND ".join(
            [*[f"old.{name} = new.{name}" for name in merge_key], f"({is_older})"]
        )
        from_clauses.append(
            f"{scan(base_writes)} old ANTI JOIN {scan(deltas)} new ON {join_condition}"
        )
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(merge_key)} ORDER BY {WRITE} DESC)"
        )
        delta_counts = count_writes_by_period(deltas)
        from_clauses.append(
            scan(filter_periods(deltas, lambda period: delta_counts[period] == 1))
        )
        if overlapping := filter_periods(
            deltas, lambda period: delta_counts[period] > 1
        ):
            from_clauses.append(
                f"(SELECT *, {rank_expr} AS age FROM {scan(overlapping)}) WHERE age = 1"
            )
    return " UNION ALL ".join(
        f"SELECT {columns} FROM {clause}" for clause in from_clauses
    )


def current_rows_sql(
    table: Table,
    source_table: str,
    writes: Sequence[Write],
    hashes: Collection[int] | None = None,
) -> str:
    """Build SQL for the table's current rows given `writes`, including the period column."""
    return f"SELECT * EXCEPT ({TOMBSTONE_COLUMN}) FROM ({latest_versions_sql(table, source_table, writes, hashes)}) WHERE NOT {TOMBSTONE_COLUMN}"


def all_versions_sql(
    table: Table,
    source_table: str,
    writes: Sequence[Write],
    hashes: Collection[int] | None = None,
) -> str:
    """Build scan-only SQL for all rows in `writes`, superseded or not, including the tombstone and period columns.

    A row with `is_delta` set supersedes rows with the same key and period and a lower `write_order`.
    """
    columns = ", ".join([*table.schema.names, TOMBSTONE_COLUMN, PERIOD])
    is_compacted = (
        " OR ".join(f"{WRITE} = {write.number}" for write in writes if write.fitted_to)
        or "false"
    )
    return " UNION ALL ".join(
        f"""SELECT {columns}, if({is_compacted}, 0, {WRITE}) AS write_order, {is_delta} AS is_delta
        FROM {_scan_sql(source_table, [write for write in writes if write.is_delta == is_delta], hashes)}"""
        for is_delta in (False, True)
    )


def _scan_sql(
    source_table: str, writes: Sequence[Write], hashes: Collection[int] | None
) -> str:
    partition_filter = " OR ".join(
        _partition_predicate(write, hashes) for write in writes
    )
    return f"(SELECT * FROM {source_table} WHERE {partition_filter or 'false'})"


def _added_writes(before: Sequence[Write], after: Sequence[Write]) -> list[Write]:
    existing_numbers = {write.number for write in before}
    return [write for write in after if write.number not in existing_numbers]


def _removed_periods(before: Sequence[Write], after: Sequence[Write]) -> set[int]:
    """Return the periods for which a write in `before` is no longer active in `after`."""
    return {period for _, period in _places(before) - _places(after)}


def _places(writes: Sequence[Write]) -> set[tuple[int, int]]:
    return {(write.number, period) for write in writes for period in write.periods}


def _partition_predicate(write: Write, hashes: Collection[int] | None) -> str:
    partition_values = {WRITE: [write.number], PERIOD: write.periods}
    if hashes is not None:
        partition_values[BUCKET] = sorted(
            {hash_value % write.buckets for hash_value in hashes}
        )
    return " AND ".join(
        f"{column} IN ({', '.join(map(str, values))})"
        for column, values in partition_values.items()
    )
