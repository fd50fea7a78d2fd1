"""Tests for time series pattern detection, comparisons and forecasts."""

from itertools import combinations

import numpy as np
import pytest

from tests.building import (
    catalog,
    config,
    day,
    make_monthly_values,
    observations,
    collect_rows,
)
from tidegauge.operators import comparisons, forecasts, patterns


def approx(value: float):
    return pytest.approx(value, abs=1e-6)


def test_gap_detection_uses_series_frequency():
    observations_df = observations(
        d={"2025-01-03": 1, "2025-01-06": 1, "2025-01-11": 1, "2025-01-13": 1},
        w={"1969-12-28": 1, "1969-12-29": 1, "1970-01-12": 1},
        m={"2024-01-31": 1, "2024-02-01": 1, "2024-03-01": None, "2024-04-30": 1},
        q={"2023-12-31": 1, "2024-07-01": 1},
        a={"2020-12-31": 1, "2021-01-01": 1, "2023-01-01": 1},
        irregular={"2000-01-01": 1, "2020-01-01": 1},
    )
    catalog_df = catalog(
        *[{"series_id": name, "frequency": name} for name in [*"dwmqa", "irregular"]]
    )
    assert collect_rows(
        patterns.find_series_gaps(observations_df, catalog_df),
        "series_id",
        "date_before",
        "missing_periods",
    ) == [
        ("a", day("2021-01-01"), 1),
        ("d", day("2025-01-06"), 4),
        ("m", day("2024-02-01"), 1),
        ("q", day("2023-12-31"), 2),
        ("w", day("1969-12-29"), 1),
    ]


def test_spike_detection_flags_both_rise_and_fall():
    values = [10, 11, 10, 12, 11, 12, 10, 90, 11, 10, 12, 11, 12, 11]
    observations_df = observations(
        A=make_monthly_values(values),
        SHORT=make_monthly_values(values[:12]),
        FLAT=make_monthly_values([1] * 12 + [50, 1]),
    )
    assert collect_rows(
        patterns.detect_spikes(observations_df), "series_id", "change"
    ) == [("A", -79), ("A", 80)]


def test_missing_or_unchanged_quarter_ends_contraction():
    observations_df = observations(
        A=make_monthly_values([9, 8, 7, 7, 6, None, 5, 4, 3, 2], year=2020, step=3)
    )
    contractions_df = patterns.find_contraction_spells(
        observations_df, catalog({"series_id": "A", "frequency": " quarterly"})
    )
    assert collect_rows(contractions_df) == [
        ("A", day("2020-04-01"), day("2020-07-01"), 2, 9, 7),
        ("A", day("2021-10-01"), day("2022-04-01"), 3, 5, 2),
    ]


@pytest.mark.parametrize("tile_side", [2, 64])
def test_correlations_match_numpy_for_any_tile_size(tile_side):
    rng = np.random.default_rng(3)
    values_by_series = {f"S{i}": 1e9 + rng.normal(size=30) for i in range(7)}
    for values in values_by_series.values():
        values[rng.choice(30, 4)] = np.nan
    observations_df = observations(
        **{
            name: make_monthly_values([None if np.isnan(x) else x for x in values])
            for name, values in values_by_series.items()
        }
    )
    config_df = config(
        *values_by_series,
        {"series_id": "S0", "config_id": 2},
        {"series_id": "S1", "config_id": 2},
    )

    result_df = comparisons.compute_indicator_correlations(
        observations_df, config_df, day("2023-06-01"), tile_side=tile_side
    )

    expected = []
    for (name_a, a), (name_b, b) in combinations(values_by_series.items(), 2):
        overlap_mask = ~np.isnan(a + b)
        if overlap_mask.sum() >= 24:
            correlation = np.corrcoef(a[overlap_mask], b[overlap_mask])[0, 1]
            expected.append((name_a, name_b, overlap_mask.sum(), approx(correlation)))
    assert 0 < len(expected) < 21
    assert collect_rows(result_df) == expected


def test_correlation_is_null_for_constant_series():
    observations_df = observations(
        A=make_monthly_values([0.1] * 24), B=make_monthly_values(list(range(24)))
    )
    result_df = comparisons.compute_indicator_correlations(
        observations_df, config("A", "B"), day("2024-01-01")
    )
    assert collect_rows(result_df) == [("A", "B", 24, None)]


def test_aliases_are_reconciled_by_date():
    observations_df = observations(
        ORIGIN=make_monthly_values([1, 2, None, None, 5]),
        ALIAS=make_monthly_values([1, 2.5, None, 4]) | {"2020-01-01": None},
    )
    config_df = config(
        *[
            {"series_id": name, "source_series_id": "ORIGIN"}
            for name in ("ALIAS", "ALIAS", "EMPTY", "ORIGIN")
        ],
        {"series_id": "FOREIGN", "source_series_id": "UNLISTED"},
    )
    assert collect_rows(
        comparisons.reconcile_aliases(config_df, catalog("ORIGIN"), observations_df)
    ) == [
        ("ALIAS", "ORIGIN", 4, 1, 1, 2, 0.5),
        ("EMPTY", "ORIGIN", 0, 0, 5, 0, None),
    ]


def test_linear_trend_accounts_for_missing_periods():
    values = [None if month in (3, 4, 17) else 5 + 2 * month for month in range(30)]
    observations_df = observations(
        A=make_monthly_values(values, year=2021),
        SHORT=make_monthly_values(values[:26], year=2021),
    )
    result_df = forecasts.forecast_linear_trend(
        observations_df, catalog("A", "SHORT"), day("2020-10-01"), horizon=2
    )
    assert collect_rows(result_df) == [
        ("A", 1, day("2023-07-01"), approx(65), 27, approx(2), approx(0)),
        ("A", 2, day("2023-08-01"), approx(67), 27, approx(2), approx(0)),
    ]


def test_smoothing_selects_high_alpha_for_trend_and_low_alpha_for_constant():
    observations_df = observations(
        FLAT=make_monthly_values([3] * 12),
        RISING=make_monthly_values(list(range(40))),
        SHORT=make_monthly_values([1] * 11 + [None]),
    )
    assert collect_rows(
        forecasts.forecast_exponential_smoothing(observations_df),
        "series_id",
        "alpha",
        "forecast",
    ) == [
        ("FLAT", 0.1, 3),
        ("RISING", 0.9, pytest.approx(39 - 1 / 9)),
    ]
