"""Tests for latest values, history, percent changes and rolling averages, including date and null edge cases."""

import pytest

from tests.building import (
    TODAY,
    catalog,
    collect_column,
    day,
    make_df,
    make_monthly_values,
    observations,
    collect_rows,
)
from tidegauge.operators import changes, series


def collect_in_date_order(df, column: str) -> list:
    return [row[1] for row in collect_rows(df, "observation_date", column)]


def test_date_range_filter_is_inclusive():
    observations_df = observations(A=make_monthly_values([1, 2, 3, 4]))
    assert collect_column(
        series.filter_date_range(observations_df, day("2024-02-01"), day("2024-03-01")),
        "value",
    ) == [2, 3]
    assert series.filter_date_range(observations_df).count() == 4


def test_history_filters_by_series_ids_and_years():
    observations_df = observations(
        A={"2023-09-29": 1, "2023-09-30": None, "2030-01-01": 3}, B={"2025-01-01": 4}
    )
    assert collect_column(
        series.get_series_history(observations_df, ["A"], TODAY, years=2), "value"
    ) == [None, 3]
    assert series.get_series_history(observations_df, [], TODAY).isEmpty()


def test_pivot_has_one_column_per_series_and_does_not_fill_nulls():
    observations_df = observations(
        A=make_monthly_values([1, None]),
        B={"2024-01-15": 2},
        C=make_monthly_values([7, 8, 9]),
    )
    assert collect_rows(
        series.pivot_series(observations_df, ["A", "B", "NONE"], TODAY)
    ) == [
        (day("2024-01-01"), 1, None, None),
        (day("2024-01-15"), None, 2, None),
        (day("2024-02-01"), None, None, None),
    ]


def test_stats_interpolate_quartiles_and_skip_nulls():
    observations_df = observations(
        A=make_monthly_values([1, 2, 3, 4, None]),
        B=make_monthly_values([None]),
        C=make_monthly_values([5]),
    )
    assert collect_rows(series.compute_series_stats(observations_df, TODAY)) == [
        ("A", 4, 2.5, pytest.approx((5 / 3) ** 0.5), 1, 1.75, 2.5, 3.25, 4),
        ("B", 0, *[None] * 7),
        ("C", 1, 5, None, 5, 5, 5, 5, 5),
    ]


def test_latest_values_do_not_skip_nulls():
    observations_df = observations(
        A=make_monthly_values([1, 2, 5]),
        B=make_monthly_values([1, None]),
        C=make_monthly_values([4]),
        UNLISTED=make_monthly_values([1]),
    )
    catalog_df = catalog("A", "B", {"series_id": "C", "tier": 2}, "EMPTY")
    assert collect_rows(
        series.get_latest_values(observations_df, catalog_df),
        "series_id",
        "value",
        "prev_value",
        "delta",
    ) == [
        ("A", 5, 2, 3),
        ("B", None, 1, None),
        ("C", 4, None, None),
    ]
    assert collect_column(
        series.get_latest_values(observations_df, catalog_df, tier=2), "series_id"
    ) == ["C"]
    assert collect_rows(
        series.get_latest_observation(observations_df, catalog_df, tier=1),
        "series_id",
        "value",
    ) == [("A", 5), ("B", None)]


def test_three_month_window_includes_four_monthly_observations():
    averages_df = changes.compute_rolling_avg(
        observations(A=make_monthly_values([1, 2, 3, 4, 5]))
    )
    assert collect_in_date_order(averages_df, "rolling_3m_avg") == [1, 1.5, 2, 2.5, 3.5]


def test_rolling_window_start_is_clamped_to_month_end():
    observations_df = observations(
        A={"2024-02-28": 100, "2024-02-29": 1, "2024-05-31": 3, "2024-12-01": None}
    )
    assert collect_in_date_order(
        changes.compute_rolling_avg(observations_df), "rolling_3m_avg"
    ) == [100, 50.5, 2, None]


def test_rolling_window_crosses_decade_boundary():
    observations_df = observations(
        A={"2018-12-31": 100, "2019-01-01": 1, "2020-01-01": 3}
    )
    assert collect_in_date_order(
        changes.compute_rolling_avg(observations_df), "rolling_12m_avg"
    ) == [100, 50.5, 2]


def test_large_value_does_not_cause_precision_loss_in_later_windows():
    averages_df = changes.compute_rolling_avg(
        observations(A=make_monthly_values([1e18] + [0.25] * 14))
    )
    assert collect_in_date_order(averages_df, "rolling_12m_avg")[13:] == [0.25, 0.25]


def test_yoy_change_requires_exact_prior_date_and_non_null_non_zero_base():
    observations_df = observations(
        LEAP={
            "2023-02-28": 100,
            "2024-02-28": 110,
            "2024-02-29": 120,
            "2025-02-28": 55,
        },
        NEGATIVE=make_monthly_values([-10, -5, None], step=12),
        UNUSABLE=make_monthly_values([0, None, 1], step=12),
        WEEKLY={"2024-01-06": 1, "2025-01-04": 2},
    )
    assert collect_rows(
        changes.compute_yoy_change(observations_df),
        "series_id",
        "observation_date",
        "yoy_change_pct",
    ) == [
        ("LEAP", day("2024-02-28"), 10),
        ("LEAP", day("2024-02-29"), 20),
        ("LEAP", day("2025-02-28"), -50),
        ("NEGATIVE", day("2025-01-01"), -50),
        ("NEGATIVE", day("2026-01-01"), None),
    ]


def test_trailing_yoy_matches_leap_day_to_february_28():
    observations_df = observations(
        A={"2024-02-28": 0, "2024-02-29": 100, "2025-02-28": 150}
    )
    assert collect_rows(
        changes.compute_yoy_trailing(observations_df, TODAY),
        "prior_date",
        "yoy_change_pct",
    ) == [
        (day("2024-02-28"), None),
        (day("2024-02-29"), 50),
    ]


@pytest.mark.parametrize(
    ("fill_forward", "expected"), [(True, [None, None, 0, 50]), (False, [None] * 4)]
)
def test_pct_change_lags_by_rows_of_shared_date_index(fill_forward, expected):
    observations_df = observations(
        MONTHLY=make_monthly_values([1, 1, 1, 1]),
        QUARTERLY=make_monthly_values([10, 15], step=3),
    )
    panels_df = make_df(
        "config_id bigint, series_id string",
        [(1, "MONTHLY"), (1, "QUARTERLY"), (1, "EMPTY")],
    )
    result_df = changes.pct_change(
        observations_df, panels_df, TODAY, periods=2, fill_forward=fill_forward
    )
    assert (
        collect_in_date_order(result_df.filter("series_id != 'MONTHLY'"), "pct_change")
        == expected
    )


def test_executive_summary_uses_latest_observation():
    observations_df = observations(
        A=make_monthly_values(list(range(14))), B=make_monthly_values([None])
    )
    summary_df = changes.build_executive_summary(
        observations_df, catalog("A", "B")
    ).drop("title", "units")
    assert collect_rows(summary_df) == [
        ("A", day("2025-02-01"), 13, 1, 1200, 11.5, 10, 7),
        ("B", day("2024-01-01"), *[None] * 6),
    ]
