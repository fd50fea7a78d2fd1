"""Tests that sketch-based reports stay within their error bounds relative to exact results."""

import math
import random
from collections import defaultdict
from datetime import timedelta

from tests.building import NOW, catalog, make_dq_report, observations, collect_rows
from tidegauge.operators.changes import compute_yoy_quartiles
from tidegauge.operators.runs import estimate_flagged_series
from tidegauge.queries.runs import flagged_series_approx
from tidegauge.queries.series import yoy_quartiles_approx
from tidegauge.sources.tables import Tables


def assert_quartiles_within_one_percent(result_df, observations_df, catalog_df) -> None:
    categories = dict(collect_rows(catalog_df, "series_id", "category"))
    values = {
        (series_id, day): value
        for series_id, day, value in collect_rows(
            observations_df, "series_id", "observation_date", "value"
        )
    }
    yoy_changes = defaultdict(list)
    for (series_id, day), value in values.items():
        prior = values.get(
            (
                series_id,
                day.replace(
                    day.year - 1, day=min(day.day, 28) if day.month == 2 else day.day
                ),
            )
        )
        if series_id in categories and value is not None and prior:
            yoy_changes[categories[series_id], day.replace(day=1)].append(
                (value - prior) / prior * 100
            )

    rows = collect_rows(result_df)
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in yoy_changes.items()
    )
    for category, month, count, *quartiles in rows:
        sorted_changes = sorted(yoy_changes[category, month])
        assert quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count) + 1
            assert (
                sorted_changes[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_changes[min(max_rank, count) - 1]
            )


def assert_counts_within_five_percent(result_df, dq_report_df) -> None:
    flagged = defaultdict(list)
    for code, timestamp, series_id in collect_rows(
        dq_report_df, "code", "finding_timestamp", "series_id"
    ):
        if series_id is not None:
            flagged[code, timestamp.date()].append(series_id)

    rows = collect_rows(result_df)
    assert [row[:3] for row in rows] == sorted(
        (*key, len(ids)) for key, ids in flagged.items()
    )
    for code, day, _, *estimates in rows:
        for window_days, estimate in zip((1, 30), estimates, strict=True):
            exact = len(
                {
                    flagged_id
                    for days_ago in range(window_days)
                    for flagged_id in flagged.get((code, day - timedelta(days_ago)), [])
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quartiles_on_many_series_with_nulls_zeros_and_leap_day():
    rng = random.Random(5)
    series = {
        f"S{i}": {
            date_str: rng.choice([None, 0, *[rng.lognormvariate(0, 2) - 1] * 18])
            for date_str in ("2023-02-28", "2024-02-29")
        }
        for i in range(6000)
    }
    observations_df = observations(**series)
    catalog_df = catalog(*list(series)[10:], {"series_id": "S0", "category": ""})
    assert_quartiles_within_one_percent(
        compute_yoy_quartiles(observations_df, catalog_df), observations_df, catalog_df
    )


def test_quartiles_on_data_dir(spark, data_dir):
    tables = Tables(spark, data_dir)
    result_df = yoy_quartiles_approx(spark, data_dir)
    assert_quartiles_within_one_percent(
        result_df, tables.observations, tables.series_catalog
    )


def test_distinct_counts_on_many_series():
    rng = random.Random(7)
    dq_report_df = make_dq_report(
        *[
            {
                "series_id": f"S{rng.randrange(20000)}",
                "finding_timestamp": NOW - timedelta(rng.choice(day_offsets)),
            }
            for day_offsets in [(0, 1, 29, 30, 75)] * 30000
        ]
    )
    assert_counts_within_five_percent(
        estimate_flagged_series(dq_report_df), dq_report_df
    )


def test_distinct_counts_include_empty_series_id_and_exclude_null():
    dq_report_df = make_dq_report(
        *[{"series_id": series_id} for series_id in ("", "", "a", "A", None)]
    )
    assert collect_rows(estimate_flagged_series(dq_report_df)) == [
        ("c", NOW.date(), 4, 3, 3)
    ]


def test_distinct_counts_on_data_dir(spark, data_dir):
    assert_counts_within_five_percent(
        flagged_series_approx(spark, data_dir), Tables(spark, data_dir).dq_report
    )
