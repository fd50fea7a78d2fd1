"""Tests for reports, health checks and patches on the ingestion log."""

import json

import pytest

from tests.building import (
    make_operator_actions,
    collect_column,
    config,
    make_dq_report,
    make_ingestion_log,
    at_minute,
    collect_rows,
    runs,
)
from tidegauge.operators import runs as reports
from tidegauge.plans.maintenance import patch_runs
from tidegauge.store.tables import INGESTION_LOG


def test_latest_alias_resolves_to_most_recent_run():
    log_df = make_ingestion_log(
        "b", "a", {"run_id": "0", "run_timestamp": at_minute(-1)}
    )
    assert collect_column(reports.resolve_run_ids(log_df), "run_id") == ["a"]
    assert collect_column(
        reports.resolve_run_ids(log_df, ["LATEST", "x", "x"]), "run_id"
    ) == ["a", "x"]
    assert collect_column(
        reports.resolve_run_ids(make_ingestion_log(), ["x"]), "run_id"
    ) == ["x"]
    with pytest.raises(LookupError):
        reports.resolve_run_ids(make_ingestion_log())


def test_triage_report_counts_all_findings_but_lists_only_filtered_ones():
    findings_df = make_dq_report(
        "critical", "warning", "warning", {"finding_timestamp": at_minute(1)}, "Warning"
    )
    report_df = reports.build_triage_report(
        make_ingestion_log("r", "clean", "other"),
        findings_df,
        runs("r", "clean"),
        "warning",
        limit=2,
    )
    assert collect_rows(
        report_df,
        "run_id",
        "finding_no",
        "report_id",
        "critical_count",
        "warning_count",
    ) == [
        ("clean", 0, None, 0, 0),
        ("r", 1, "f004", 1, 3),
        ("r", 2, "f002", 1, 3),
    ]


@pytest.mark.parametrize(
    "options", [{"severity": "Warning"}, {"limit": 0}, {"limit": 501}]
)
def test_triage_report_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        reports.build_triage_report(make_ingestion_log(), make_dq_report(), **options)


def test_summary_lists_five_findings_and_counts_remainder():
    findings_df = make_dq_report(
        *[{"series_id": series_id} for series_id in ("A", None, "", "A", "B", "C", "D")]
    )
    assert collect_rows(
        reports.build_findings_summary(make_ingestion_log("r", "clean"), findings_df)
    ) == [
        ("clean", 0, "No findings."),
        ("r", 7, "c(A), c, c, c(A), c(B), +2 more"),
    ]


def test_reliability_counts_only_strictly_later_runs_as_missed(any_group_size):
    log_df = make_ingestion_log(
        {"run_id": "1", "series_ingested": ["A", "A", "B"]},
        {"run_id": "2"},
        {"run_id": "3", "series_ingested": ["B"], "run_timestamp": at_minute(1)},
    )
    config_df = config("A", "B", "C", {"series_id": "A", "config_id": 2})
    assert collect_rows(reports.compute_ingest_reliability(log_df, config_df)) == [
        (1, "A", 3, 1, at_minute(0), 1),
        (1, "B", 3, 2, at_minute(1), 0),
        (1, "C", 3, 0, None, 3),
        (2, "A", 0, 0, None, 0),
    ]


def test_patch_runs_applies_only_latest_patch_and_is_idempotent(store):
    failed_runs = [
        {"run_id": run_id, "status": "failed", "error_message": "old"}
        for run_id in ("broken", "set")
    ]
    store.append_new(
        INGESTION_LOG, make_ingestion_log("lost", "untouched", *failed_runs)
    )
    patches_df = make_operator_actions(
        *[
            {"kind": "findings_lost", "target_id": run_id}
            for run_id in ("lost", "lost", "broken", "set", "UNTOUCHED")
        ],
        {"kind": "set_status", "target_id": "set", "status": "success"},
        {
            "kind": "set_status",
            "target_id": "set",
            "status": "partial",
            "acted_at": at_minute(-1),
        },
        {"kind": "set_status", "target_id": "untouched"},
    )
    for _ in range(2):
        patch_runs(store, patches_df)
        assert collect_rows(
            store.read(INGESTION_LOG), "run_id", "status", "error_message"
        ) == [
            ("broken", "failed", "old; dq_report_logging_failed"),
            ("lost", "partial", "dq_report_logging_failed"),
            ("set", "success", None),
            ("untouched", "success", None),
        ]
