"""Tests for merging runs with each delivery packed into a single row."""

import pytest

from tests.building import (
    day,
    make_df,
    at_minute,
    observations,
    get_query_plan,
    collect_rows,
)
from tidegauge.operators import merge
from tidegauge.skew.groups import GROUP_LIMIT_SETTING
from tidegauge.store.tables import OBSERVATIONS

VERSION_COLUMNS_DDL = (
    "load_timestamp timestamp_ntz, written_by_run string, written_by_row bigint"
)


@pytest.mark.parametrize(("group_limit", "packed_rows"), [(1000, 3), (2, 5)])
def test_last_write_wins_and_first_run_counts_as_insert_for_any_series_size(
    configure, group_limit, packed_rows
):
    configure(GROUP_LIMIT_SETTING, group_limit)
    days = [day(f"2025-01-0{day_of_month}") for day_of_month in range(1, 8)]
    runs = [
        ("A", days[:6], [float(n)] * 6, at_minute(n // 2), f"r{n:02d}")
        for n in range(90)
    ]
    writes_df = make_df(
        f"series_id string, dates array<date>, values array<double>, {VERSION_COLUMNS_DDL}",
        [
            *runs,
            ("A", days[6:], [1.0], at_minute(1), "x"),
            ("A", days[6:], [None], at_minute(1), "y"),
        ],
    )
    existing_df = make_df(
        f"series_id string, observation_date date, write_order bigint, {VERSION_COLUMNS_DDL}",
        [
            ("A", days[0], 1, at_minute(99)),
            ("A", days[1], 2, at_minute(99), "newer"),
            ("A", days[2], 2, at_minute(44), "r89"),
            ("A", days[3], 2, at_minute(99), "replaced"),
            ("A", days[3], 3, at_minute(99)),
        ],
    )
    newer_writes_df = merge.filter_newer_packed_writes(writes_df, existing_df)
    assert newer_writes_df.count() == packed_rows
    assert collect_rows(
        merge.unpack_writes(newer_writes_df),
        "observation_date",
        "value",
        "written_by_run",
        "inserted_by_run",
    ) == [
        (days[0], 89, "r89", None),
        (days[3], 89, "r89", None),
        (days[4], 89, "r89", "r00"),
        (days[5], 89, "r89", "r00"),
        (days[6], None, "y", "x"),
    ]


def test_deltas_are_ranked_only_in_overlapping_years(store, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    store.append_new(OBSERVATIONS, observations(A={"2020-01-01": 0, "2025-01-01": 0}))
    store.upsert(OBSERVATIONS, observations(A={"2020-01-01": 1, "2025-01-01": 1}))
    store.upsert(OBSERVATIONS, observations(A={"2025-01-01": 2}))
    current_df = store.read(OBSERVATIONS)
    rank_subplan = get_query_plan(current_df).partition("Window [rank")[2]
    assert (
        "= 2025)" in rank_subplan
        and "(2020," not in rank_subplan
        and "= 2020)" not in rank_subplan
    )
    assert collect_rows(current_df, "observation_date", "value") == [
        (day("2020-01-01"), 1),
        (day("2025-01-01"), 2),
    ]
