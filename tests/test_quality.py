"""Tests for each data quality check, with a case that triggers it and a boundary case that does not."""

import json

from tests.building import (
    TODAY,
    catalog,
    day,
    make_fetched_rows,
    make_df,
    make_monthly_values,
    observations,
    collect_rows,
    runs,
)
from tidegauge.operators import constraints, quality


def test_missing_data_check_depends_on_run_mode():
    runs_df = runs(
        *[{"run_id": run_id, "mode": "backfill"} for run_id in ("full", "bare")],
        "some",
        "none",
        "idle",
    )
    deliveries_df = make_df(
        "run_id string, mode string, series_id string, entry_id bigint, rows_fetched bigint",
        [
            ("full", "backfill", "A", 1, 10),
            ("full", "backfill", "B", 2, 0),
            ("some", "incremental", "A", 1, 1),
            ("some", "incremental", "B", 2, 0),
            ("none", "incremental", "A", 1, 0),
        ],
    )
    assert collect_rows(
        quality.missing_data(runs_df, deliveries_df),
        "run_id",
        "series_id",
        "severity",
        "code",
    ) == [
        ("full", "B", "critical", "missing_series_data"),
        ("idle", None, "warning", "incremental_no_new_rows"),
        ("none", None, "warning", "incremental_no_new_rows"),
    ]


def test_duplicate_check_reports_at_most_five_keys_per_batch():
    duplicate_rows = [{"series_id": series_id} for series_id in "GFEDCBA" * 2 + "A"]
    fetched_df = make_fetched_rows(
        *duplicate_rows,
        {"batch_id": 2},
        *[{"batch_id": 2, "observation_date": None}] * 2,
    )
    findings_df = quality.check_duplicates(fetched_df, within=["batch_id"])
    assert collect_rows(findings_df, "batch_id", "series_id", "message") == [
        (
            1,
            series_id,
            f"Found duplicate observations (count={3 if series_id == 'A' else 2}).",
        )
        for series_id in "ABCDE"
    ]


def test_series_is_stale_only_when_age_exceeds_threshold():
    observations_df = observations(EDGE={"2025-07-02": None}, STALE={"2025-07-01": 1})
    findings_df = quality.check_freshness(
        catalog("EDGE", "STALE", "EMPTY"), observations_df, TODAY
    )
    findings = collect_rows(findings_df, "series_id", "message", "metadata")
    assert [
        (series_id, message, json.loads(metadata))
        for series_id, message, metadata in findings
    ] == [
        (
            "EMPTY",
            "Series has no observations in the database.",
            {"frequency": "Monthly"},
        ),
        (
            "STALE",
            "Latest observation is 91 days old (threshold 90).",
            {"age_days": 91, "threshold_days": 90, "frequency": "Monthly"},
        ),
    ]


def test_rapid_change_check_compares_only_latest_two_rows():
    observations_df = observations(
        DOUBLED=make_monthly_values([1, 2]),
        EARLIER=make_monthly_values([1, 50, 51]),
        GAP=make_monthly_values([1, None, 50]),
        HUGE=make_monthly_values([32, 3233]),
    )
    assert collect_rows(
        quality.check_rapid_changes(observations_df), "series_id", "message", "metadata"
    ) == [
        (
            "HUGE",
            "Large latest-period change detected (10003.13%).",
            '{"pct_change":10003.125}',
        )
    ]


def test_range_check_applies_only_to_treasury_rates():
    values = make_monthly_values([-0.1, 0, None, 99.9, 100])
    catalog_df = catalog(
        {"series_id": "RATE", "source": "treasury", "units": "PERCENT a year"},
        {"series_id": "RATIO", "source": "TREASURY"},
        {"series_id": "OTHER", "source": None, "units": "Percent"},
    )
    findings_df = quality.check_rate_range(
        observations(RATE=values, RATIO=values, OTHER=values), catalog_df
    )
    assert collect_rows(findings_df, "series_id", "value", "problem") == [
        ("RATE", -0.1, "negative"),
        ("RATE", 100, "too_high"),
    ]


def test_row_can_violate_multiple_constraints():
    fetched_df = make_fetched_rows(
        {},
        {},
        {"batch_id": 2},
        {"observation_date": day("2020-01-01")},
        *[{"observation_date": None}] * 2,
    )
    assert collect_rows(constraints.find_batch_duplicates(fetched_df, "t")) == [
        ("t", "repeated_key", "A", 2)
    ]
    assert collect_rows(constraints.find_null_dates(fetched_df, "t")) == [
        ("t", "null_date", "A", 2)
    ]
    assert collect_rows(
        constraints.find_orphan_keys(fetched_df, catalog("a"), "series_id", "t", "v")
    ) == [("t", "v", "A", 6)]
    assert constraints.find_orphan_keys(
        fetched_df, catalog("A"), "series_id", "t", "v"
    ).isEmpty()
