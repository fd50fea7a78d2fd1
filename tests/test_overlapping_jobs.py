"""Tests that concurrent jobs writing to one store produce the same result as serial execution."""

from collections.abc import Callable

import pytest

from tests.building import (
    make_bls_response,
    catalog,
    collect_column,
    config,
    make_fetched_rows,
    make_dq_report,
    make_landing,
    make_ingestion_log,
    at_minute,
    observations,
    make_reserve_response,
    collect_rows,
    rules,
    runs,
)
from tidegauge.plans.alerting import evaluate_and_store_alerts
from tidegauge.plans.upsert import upsert_fetched
from tidegauge.store import Store, Transaction, retried
from tidegauge.store.retries import MAX_ATTEMPTS_SETTING
from tidegauge.store.tables import (
    ALERT_HISTORY,
    DQ_REPORT,
    INGESTION_LOG,
    OBSERVATIONS,
    SERIES_CATALOG,
)


class RacingStore(Store):
    """A second store handle that simulates a race by running another job just before or after its first commit."""

    def __init__(self, store: Store, when: str, concurrent_job: Callable[[], object]):
        super().__init__(store.spark, store.location)
        self._waiting = {when: concurrent_job}

    def commit(self, txn: Transaction) -> None:
        self._waiting.pop("before", lambda: None)()
        super().commit(txn)
        self._waiting.pop("after", lambda: None)()


@pytest.fixture
def two_providers():
    return make_landing(
        runs("r"),
        config("A", {"series_id": "B", "source": "BLS"}),
        make_reserve_response("A", ("2025-09-01", "7")),
        make_bls_response("B", ("2025", "M08", "1"), ("2025", "M09", "3")),
    )


def assert_both_jobs_committed_once(store: Store) -> None:
    log_df = store.read(INGESTION_LOG).selectExpr(
        "status",
        "series_ingested",
        "total_rows_inserted",
        "total_rows_updated",
        "sort_array(finished_sources) AS done",
    )
    assert collect_rows(log_df) == [("success", ["A", "B"], 3, 0, ["BLS", "RESERVE"])]
    assert collect_column(store.read(OBSERVATIONS), "value") == [1, 3, 7]
    assert collect_rows(store.read(DQ_REPORT), "series_id", "code") == [
        ("B", "rapid_change_detected")
    ]


def test_upsert_preserves_newer_value_from_concurrent_job(store):
    store.append_new(SERIES_CATALOG, catalog("A", "B"))
    racing_store = RacingStore(
        store,
        "before",
        lambda: upsert_fetched(
            store, make_fetched_rows({"value": 2, "fetched_at": at_minute(1)})
        ),
    )
    upsert_fetched(
        racing_store,
        make_fetched_rows({"value": 1}, {"series_id": "B", "value": 5}),
        keep_newer=True,
    )
    assert collect_rows(store.read(OBSERVATIONS), "series_id", "value") == [
        ("A", 2),
        ("B", 5),
    ]


def test_cooldown_respects_alert_stored_by_concurrent_job(store):
    def evaluate_failed_run(target_store: Store, run_id: str, end_minute: int) -> None:
        rules_df = rules(
            {"condition": {"type": "ingestion_status", "statuses": ["failed"]}}
        )
        failed_run_df = make_ingestion_log(
            {
                "run_id": run_id,
                "status": "failed",
                "run_timestamp": at_minute(end_minute),
            }
        )
        evaluate_and_store_alerts(
            target_store,
            rules_df,
            failed_run_df,
            make_dq_report(),
            config(),
            observations(),
        )

    evaluate_failed_run(
        RacingStore(store, "before", lambda: evaluate_failed_run(store, "first", 0)),
        "second",
        5,
    )
    assert collect_column(store.read(ALERT_HISTORY), "run_id") == ["first"]


@pytest.mark.parametrize(("error", "tries"), [(OSError, 1)])
def test_retries_only_conflicts_up_to_max_attempts(store, configure, error, tries):
    @retried
    def failing_step(_: Store, calls: list) -> None:
        calls.append(error)
        raise error("observations")

    configure(MAX_ATTEMPTS_SETTING, 3)
    with pytest.raises(error):
        failing_step(store, calls := [])
    assert len(calls) == tries
