"""Tests for reports against hand-computed values, with ties and boundary cases that catch inverted logic."""

import math

import pytest

from tests.building import (
    NOW,
    TODAY,
    catalog,
    collect_column,
    config,
    day,
    make_dq_report,
    make_df,
    history,
    make_ingestion_log,
    at_minute,
    observations,
    collect_rows,
    rules,
)
from tidegauge.operators import runs
from tidegauge.operators.calendars import build_calendar_panel
from tidegauge.operators.catalog import count_catalog_facets
from tidegauge.operators.rules import evaluate_rules, flatten_rules
from tidegauge.operators.series import compute_series_coverage
from tidegauge.plans.alerting import write_digests
from tidegauge.store.tables import DIGEST_OUTBOX


def test_facets_skip_null_source_and_are_case_sensitive():
    catalog_df = catalog(
        "A",
        "B",
        {"series_id": "C", "source": "reserve"},
        {"series_id": "D", "source": None, "tier": 10},
    )
    assert collect_rows(count_catalog_facets(catalog_df)) == [
        ("source", "RESERVE", 2),
        ("source", "reserve", 1),
        ("tier", "1", 3),
        ("tier", "10", 1),
    ]


def test_coverage_counts_rows_with_null_values():
    observations_df = observations(
        A={"2024-02-29": None, "2020-01-01": 1, "1959-12-31": None},
        B={"2025-01-01": None},
    )
    assert collect_rows(compute_series_coverage(observations_df)) == [
        ("A", 3, day("1959-12-31"), day("2024-02-29")),
        ("B", 1, day("2025-01-01"), day("2025-01-01")),
    ]


def test_active_warnings_break_ties_at_limit_by_smallest_report_id():
    newer_findings = [
        {"severity": severity, "finding_timestamp": at_minute(1)}
        for severity in ("critical", "info", "Warning")
    ]
    warnings_df = runs.get_active_warnings(
        make_dq_report(
            {"finding_timestamp": at_minute(-1)}, *["warning"] * 51, *newer_findings
        )
    )
    assert collect_column(warnings_df, "report_id") == [
        f"f{number:03d}" for number in (*range(2, 51), 53)
    ]


def test_recent_runs_break_ties_at_limit_by_smallest_run_id():
    newest_run = {"run_id": "z", "run_timestamp": at_minute(1)}
    oldest_run = {"run_id": "A", "run_timestamp": at_minute(-1)}
    recent_runs_df = runs.get_recent_runs(
        make_ingestion_log(
            *"kjihgfedcba", newest_run, oldest_run, {"run_id": "y", "config_id": 2}
        )
    )
    expected = [(1, rank, run_id) for rank, run_id in enumerate("zabcdefghi", 1)]
    assert collect_rows(recent_runs_df, "config_id", "recency", "run_id") == [
        *expected,
        (2, 1, "y"),
    ]


def test_run_reports_include_logged_runs_with_or_without_findings():
    log_df = make_ingestion_log({"run_id": "r", "status": "partial"}, "clean")
    findings_df = make_dq_report(
        "critical", "warning", "warning", "notice", {"run_id": "unlogged"}
    )
    assert collect_rows(runs.summarize_runs(log_df, findings_df)) == [
        ("clean", NOW, "incremental", "success", 0, 0, 0, 0),
        ("r", NOW, "incremental", "partial", 4, 1, 2, 0),
    ]
    assert collect_rows(
        runs.join_runs_with_findings(log_df, findings_df),
        "run_id",
        "run_status",
        "report_id",
    ) == [
        ("clean", "success", None),
        *[("r", "partial", f"f00{number}") for number in (1, 2, 3, 4)],
    ]


def test_trend_window_starts_at_midnight_and_includes_empty_series_id():
    window_start_minute = -30 * 24 * 60
    timestamps = [
        at_minute(window_start_minute - 1e-6),
        at_minute(window_start_minute),
        at_minute(5),
    ]
    findings_df = make_dq_report(
        *[
            {"series_id": "A", "finding_timestamp": timestamp}
            for timestamp in timestamps
        ],
        {"series_id": ""},
        {},
    )
    assert collect_rows(runs.compute_finding_trends(findings_df, TODAY)) == [
        ("", "c", "warning", 1, NOW, NOW),
        ("A", "c", "warning", 2, at_minute(5), at_minute(window_start_minute)),
    ]


def test_run_lookup_is_case_sensitive_and_deduplicates_ids():
    log_df = make_ingestion_log(
        {
            "run_id": "r",
            "total_rows_fetched": 7,
            "total_rows_inserted": 3,
            "error_message": "late",
        },
        "s",
    )
    run_ids_df = make_df("run_id string", [("r",), ("r",), ("S",), (None,)])
    assert collect_rows(runs.look_up_runs(log_df, run_ids_df)) == [
        ("r", NOW, "incremental", "success", 7, 3, 1.0, "late")
    ]


def test_each_enabled_rule_of_known_type_fires_once():
    rules_df = rules(
        {"condition": {"type": "ingestion_status", "statuses": ["partial", "partial"]}},
        *[
            {"condition": {"type": rule_type}}
            for rule_type in (
                "dq_count",
                "data_freshness",
                "missing_data",
                "error_rate",
            )
        ],
        {"condition": {"type": "other"}},
        {"condition": {"type": "dq_count"}, "enabled": False},
        {"condition": {"type": "dq_count"}, "name": None},
    )
    log_df = make_ingestion_log(
        {"run_id": "r", "status": "partial", "series_ingested": ["A", "B"]}
    )
    observations_df = observations(A={"2025-07-31": 1}, B={"2025-08-01": 1})
    alerts_df = evaluate_rules(
        flatten_rules(rules_df),
        log_df,
        make_dq_report("critical"),
        config("A", "B", "C"),
        observations_df,
    )
    assert collect_rows(alerts_df, "rule_id", "details") == [
        (1, "Ingestion run completed with status: partial"),
        (2, "1 critical DQ findings detected (threshold: 1)"),
        (3, "1 series haven't been updated in 60 days"),
        (4, "3 series have no data in the last 30 days"),
        (5, "High API error rate: 33.3% (1/3 series failed)"),
    ]


def test_metrics_count_distinct_series_and_cumulative_inserts():
    log_df = make_ingestion_log(
        {
            "run_id": "july",
            "run_timestamp": at_minute(-70 * 24 * 60),
            "total_rows_inserted": 5,
        },
        {
            "run_id": "a",
            "series_ingested": ["A", "A", "a", None],
            "total_rows_inserted": 2,
        },
        {"run_id": "b", "status": "Success", "duration_seconds": 4.0},
    )
    assert collect_rows(runs.compute_ingestion_metrics(log_df)) == [
        (1, day("2025-07-01"), 1, 100.0, 5, 5, None),
        (1, day("2025-09-01"), 2, 50.0, 2, 7, 2.5),
    ]


def test_calendar_panel_compares_only_consecutive_periods():
    observations_df = observations(
        A={
            "2024-01-01": 1,
            "2024-03-01": 2,
            "2024-03-31": 3,
            "2024-04-01": 4,
            "2024-07-01": None,
            "2024-10-01": 8,
        },
        B={
            "2024-01-01": -2,
            "2024-04-01": 1e-10,
            "2024-07-01": 1e308,
            "2024-07-02": 1e308,
        },
    )
    quarters_df = build_calendar_panel(observations_df).filter(
        "period_type = 'quarter'"
    )
    assert [row[3:] for row in collect_rows(quarters_df)] == [
        (3, 2, None, None, pytest.approx(math.log(2))),
        (1, 4, 100, 1500, pytest.approx(math.log(4))),
        (1, 8, None, None, pytest.approx(math.log(8))),
        (1, -2, None, None, None),
        (1, 1e-10, -100, None, None),
        (2, 1e308, None, None, pytest.approx(math.log(1e308))),
    ]


def test_outbox_stores_each_digest_in_full_without_duplicates(store, any_group_size):
    write_digests(store, history({"alert_id": "since pruned"}))
    write_digests(store, history({"severity": "notice"}, *[{"severity": "info"}] * 6))
    outbox_rows = collect_rows(
        store.read(DIGEST_OUTBOX),
        "place",
        "alert_id",
        "featured",
        "info_count",
        "total_count",
    )
    assert outbox_rows == [
        (position, f"a00{position}", 2 <= position <= 6, 6, 7)
        for position in range(1, 8)
    ]
