"""End-to-end tests for ingestion and the daily job: loads, revisions, failures and restarts."""

import json
from dataclasses import replace

import pytest

from tests.building import (
    make_bls_response,
    catalog,
    collect_column,
    config,
    day,
    make_fetched_rows,
    make_dq_report,
    history,
    make_landing,
    make_ingestion_log,
    at_minute,
    observations,
    make_reserve_response,
    rules,
    runs,
    corrupt_files,
)
from tidegauge.plans.alerting import alert_on_runs
from tidegauge.plans.compaction import compact
from tidegauge.store.tables import (
    ALERT_HISTORY,
    DQ_REPORT,
    INGESTION_LOG,
    OBSERVATIONS,
    SERIES_CATALOG,
)

RUN_SUMMARY_COLUMNS = ("run_id", "total_rows_inserted", "total_rows_updated", "status")


def lines(directory, pattern: str) -> list[str]:
    return sorted(
        line
        for path in directory.glob(pattern)
        for line in path.read_text().splitlines()
    )


@pytest.fixture
def one_good_run(store):
    store.append_new(SERIES_CATALOG, catalog("A"))
    return make_landing(
        runs("r"), config("A"), make_reserve_response("A", ("2025-09-01", "1"))
    ).of_source("RESERVE")


def raise_disk_full(*_):
    raise OSError("disk full")


INGESTION_FAILURE_RULE = {
    "name": "down",
    "condition": {"type": "ingestion_status", "statuses": ["failed"]},
}


def test_loaded_run_alerts_on_findings_from_day_before_run_end(store, one_good_run):
    store.append_new(
        INGESTION_LOG,
        make_ingestion_log({"run_id": "r", "run_timestamp": at_minute(24 * 60 + 1)}),
    )
    store.append_new(
        DQ_REPORT,
        make_dq_report(
            {"severity": "critical", "finding_timestamp": at_minute(24 * 60 - 1)}
        ),
    )
    critical_condition = {
        "type": "dq_count",
        "severity": "critical",
        "threshold": 1.0,
        "operator": ">=",
    }
    alert_on_runs(store, rules({"condition": critical_condition}), one_good_run)
    assert collect_column(store.read(ALERT_HISTORY), "run_id") == ["r"]
