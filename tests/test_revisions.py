"""Tests for upserting fetched rows and building their revision history."""

import random

from tests.building import (
    catalog,
    list_data_files,
    day,
    make_fetched_rows,
    at_minute,
    observations,
    collect_rows,
)
from tidegauge.operators import revisions
from tidegauge.plans.upsert import upsert_fetched
from tidegauge.store import Store
from tidegauge.store.tables import OBSERVATIONS, REJECTED_ROWS, SERIES_CATALOG


def make_fetched_row(value: float | None, at: float, **overrides) -> dict:
    return {"value": value, "fetched_at": at_minute(at), **overrides}


def read_stored_observations(store) -> list[tuple]:
    return collect_rows(
        store.read(OBSERVATIONS), "observation_date", "value", "load_timestamp"
    )


def test_upsert_keeps_latest_fetch_and_is_idempotent(store, tmp_path):
    store.append_new(SERIES_CATALOG, catalog("A"))
    store.append_new(
        OBSERVATIONS,
        observations(A={"2020-01-01": 1, "2025-01-01": 2, "2025-02-01": 3}),
    )
    original_files = list_data_files(tmp_path, "observations", 2020)
    batch_df = make_fetched_rows(
        make_fetched_row(7, 5),
        make_fetched_row(None, 5),
        make_fetched_row(9, 1),
        make_fetched_row(4, 2, observation_date=day("2024-02-29")),
        *[make_fetched_row(5, 3, observation_date=None, row_id=90)] * 2,
        make_fetched_row(6, 3, series_id="a", row_id=91),
    )
    expected = [
        (day("2020-01-01"), 1, None),
        (day("2024-02-29"), 4, at_minute(2)),
        (day("2025-01-01"), None, at_minute(5)),
        (day("2025-02-01"), 3, None),
    ]

    for fetched_df in (batch_df, batch_df, make_fetched_rows()):
        upsert_fetched(store, fetched_df)
        assert read_stored_observations(store) == expected

    assert collect_rows(store.read(REJECTED_ROWS), "row_id", "reason") == [
        (90, "null_date"),
        (91, "unknown_series"),
    ]
    assert original_files and original_files == list_data_files(
        tmp_path, "observations", 2020
    )


def test_late_arriving_batch_overwrites_unless_keep_newer_is_set(store):
    store.append_new(SERIES_CATALOG, catalog("A"))
    upsert_fetched(store, make_fetched_rows(make_fetched_row(2, 20)))
    upsert_fetched(store, make_fetched_rows(make_fetched_row(1, 10)), keep_newer=True)
    assert read_stored_observations(store) == [(day("2025-01-01"), 2, at_minute(20))]
    upsert_fetched(store, make_fetched_rows(make_fetched_row(1, 10)))
    assert read_stored_observations(store) == [(day("2025-01-01"), 1, at_minute(10))]


def test_upsert_with_keep_newer_is_order_independent(spark, store, tmp_path):
    rng = random.Random(11)
    rows = [
        make_fetched_row(
            rng.choice([None, 1, 2, 3]),
            rng.randrange(3),
            series_id=rng.choice("ABCD"),
            row_id=row_id,
        )
        for row_id in range(-20, 20)
    ]
    single_batch_store = Store(spark, str(tmp_path / "at once"))
    for target_store in (store, single_batch_store):
        target_store.append_new(SERIES_CATALOG, catalog(*"ABCD"))
        target_store.append_new(OBSERVATIONS, observations(A={"2025-01-01": 99}))
    upsert_fetched(single_batch_store, make_fetched_rows(*rows))

    rng.shuffle(rows)
    for batch in (rows[:15], rows[10:30], rows[30:], rows[:15]):
        upsert_fetched(store, make_fetched_rows(*batch), keep_newer=True)
    assert collect_rows(store.read(OBSERVATIONS)) == collect_rows(
        single_batch_store.read(OBSERVATIONS)
    )


def test_each_value_change_starts_new_vintage(any_group_size):
    fetched_df = make_fetched_rows(
        make_fetched_row(1, 0),
        make_fetched_row(1, 1),
        make_fetched_row(None, 2),
        *[make_fetched_row(2, 3, row_id=50)] * 2,
        make_fetched_row(1, 3, row_id=51),
        make_fetched_row(None, 9, series_id="B"),
        make_fetched_row(5, 0, observation_date=None),
    )
    assert collect_rows(
        revisions.build_vintage_history(fetched_df).drop("observation_date")
    ) == [
        ("A", 1, 1, at_minute(0), at_minute(2)),
        ("A", 2, None, at_minute(2), at_minute(3)),
        ("A", 3, 2, at_minute(3), at_minute(3)),
        ("A", 4, 1, at_minute(3), None),
        ("B", 1, None, at_minute(9), None),
    ]


def test_as_of_query_returns_point_in_time_values():
    fetched_df = make_fetched_rows(
        make_fetched_row(1, 0),
        make_fetched_row(None, 10),
        make_fetched_row(1, 11),
        make_fetched_row(2, 10, series_id="B"),
        make_fetched_row(3, 11, series_id="C"),
    )
    assert collect_rows(
        revisions.get_observations_as_of(fetched_df, at_minute(10)).drop(
            "observation_date"
        )
    ) == [
        ("A", None, at_minute(10), 1, True),
        ("B", 2, at_minute(10), 2, False),
    ]


def test_revision_stats_compare_first_and_last_non_null_values():
    unrevised_row = make_fetched_row(1, 0, observation_date=day("2025-02-01"))
    fetched_df = make_fetched_rows(
        make_fetched_row(10, 0),
        make_fetched_row(99, 1),
        make_fetched_row(4, 2),
        make_fetched_row(None, 3),
        unrevised_row,
    )
    assert collect_rows(revisions.compute_revision_stats(fetched_df)) == [
        ("A", 2, 1, -3, 3, 6)
    ]


def test_batch_counts_match_sequential_upserts(any_group_size):
    new_date = {"observation_date": day("2025-02-01")}
    fetched_df = make_fetched_rows(
        make_fetched_row(5, 0),
        make_fetched_row(1, 1),
        *[make_fetched_row(None, 1, row_id=70, **new_date)] * 2,
        make_fetched_row(2, 0, batch_id=2),
        make_fetched_row(None, 0, batch_id=2, **new_date),
        *[make_fetched_row(1, 0, batch_id=3, series_id="UNLISTED", row_id=71)] * 2,
    )
    counts_df = revisions.compute_upsert_batch_counts(
        fetched_df, observations(A={"2025-01-01": 1}), catalog("A")
    )
    assert collect_rows(counts_df) == [
        (1, 3, 0, 1, 1, 0),
        (2, 2, 0, 0, 2, 1),
        (3, 1, 1, 0, 0, 0),
    ]


def test_audit_counts_releases_and_revisions_outside_lookback_window_as_missed(
    any_group_size,
):
    def make_row_at_day_offsets(
        value: float | None, observation_day: int, fetch_day: int, **overrides
    ) -> dict:
        return make_fetched_row(
            value,
            24 * 60 * fetch_day + 5,
            observation_date=at_minute(24 * 60 * observation_day).date(),
            **overrides,
        )

    fetched_df = make_fetched_rows(
        make_row_at_day_offsets(1, -400, 0),
        make_row_at_day_offsets(1, -30, 0),
        make_row_at_day_offsets(1, -200, 10),
        *[make_row_at_day_offsets(2, -400, 10, row_id=50)] * 2,
        make_row_at_day_offsets(None, -400, 20),
        make_row_at_day_offsets(2, -400, 30),
        make_row_at_day_offsets(1, 0, 60),
        make_row_at_day_offsets(3, 0, 60),
        make_row_at_day_offsets(1, 30, 91),
        make_row_at_day_offsets(1, 0, 0, series_id="QUIET"),
        make_row_at_day_offsets(None, 0, 0, series_id="EMPTY"),
    )
    assert collect_rows(revisions.audit_lookback_window(fetched_df)) == [
        ("A", 2, 1, 2, 1, 60.5, 410),
        ("QUIET", 0, 0, 0, 0, None, None),
    ]
