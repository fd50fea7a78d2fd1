"""Tests for alert history summaries, digests, acknowledgements and retention."""

from datetime import timedelta

from tests.building import (
    NOW,
    TODAY,
    make_operator_actions,
    collect_column,
    list_data_files,
    history,
    at_minute,
    collect_rows,
)
from tidegauge.operators import alerts
from tidegauge.plans import alerting
from tidegauge.store.tables import ALERT_DIGESTS, ALERT_HISTORY, DIGEST_OUTBOX


def make_row_days_ago(days: float, **fields) -> dict:
    return {"timestamp": NOW - timedelta(days), **fields}


def test_recent_alerts_can_be_filtered():
    history_df = history(
        make_row_days_ago(30),
        make_row_days_ago(30.01),
        make_row_days_ago(-5, severity="info"),
        {"acknowledged": None},
    )
    assert collect_column(alerts.get_recent_alerts(history_df, NOW), "alert_id") == [
        "a001",
        "a003",
        "a004",
    ]
    filtered_df = alerts.get_recent_alerts(
        history_df, NOW, severities=["warning"], acknowledged=False
    )
    assert collect_column(filtered_df, "alert_id") == ["a001"]


def test_summary_has_one_row_even_without_alerts():
    history_df = history(
        {"severity": "Warning", "acknowledged": None},
        {"acknowledged": True},
        make_row_days_ago(8),
    )
    assert collect_rows(alerts.summarize_alerts(history_df, NOW)) == [
        (2, 0, 1, 0, 1, 0)
    ]
    assert collect_rows(alerts.summarize_alerts(history(), NOW)) == [(0,) * 6]


def test_digest_limits_alerts_per_severity():
    history_df = history(
        *[
            {"severity": severity}
            for severity in ["info"] * 7 + ["critical"] * 11 + ["warning", "notice"]
        ]
    )
    counts_df = (
        alerts.get_digest_top_alerts(history_df)
        .groupBy("severity", "omitted_count")
        .max("place")
    )
    assert collect_rows(counts_df) == [
        ("critical", 1, 10),
        ("info", 2, 5),
        ("warning", 0, 1),
    ]


def test_rebuilding_digest_overwrites_only_that_day(store):
    alerting.write_digests(store, history(make_row_days_ago(1), {}))
    alerting.write_digests(store, history({}, {"severity": "notice"}))
    assert collect_rows(store.read(ALERT_DIGESTS)) == [
        (1, TODAY - timedelta(1), 0, 1, 0, 1),
        (1, TODAY, 0, 1, 0, 2),
    ]


def test_acknowledge_updates_only_targeted_alerts(store, tmp_path):
    store.append_new(
        ALERT_HISTORY,
        history(
            {"acknowledged": None}, {"acknowledged": None}, {}, make_row_days_ago(90)
        ),
    )
    old_files = list_data_files(tmp_path, "alert_history", 202507)
    actions = [
        {"kind": "acknowledge", "target_id": alert_id}
        for alert_id in ("a001", "a001", "A002", "unknown")
    ]

    alerting.acknowledge(
        store,
        make_operator_actions(*actions, {"kind": "set_status", "target_id": "a003"}),
    )

    history_df = store.read(ALERT_HISTORY)
    assert [
        flag for _, flag in collect_rows(history_df, "alert_id", "acknowledged")
    ] == [True, None, False, False]
    assert old_files and old_files == list_data_files(tmp_path, "alert_history", 202507)


def test_prune_removes_expired_alerts_and_enforces_daily_limit(store):
    same_day_alerts = [
        {"timestamp": at_minute(minute), "details": "kept"} for minute in (3, 2, 1)
    ]
    store.append_new(
        ALERT_HISTORY,
        history(
            *same_day_alerts,
            {"config_id": 2},
            make_row_days_ago(90),
            make_row_days_ago(90.01),
            make_row_days_ago(400)
        ),
    )
    for _ in range(2):
        alerting.prune(store, NOW, per_day=2)
        assert collect_rows(store.read(ALERT_HISTORY), "alert_id", "details") == [
            ("a002", "kept"),
            ("a003", "kept"),
            ("a004", None),
            ("a005", None),
        ]


def test_rebuilding_digest_removes_stale_outbox_rows(store):
    alerting.write_digests(store, history({}, {}, {}, make_row_days_ago(1)))
    alerting.write_digests(store, history({"alert_id": "only"}))
    assert collect_rows(store.read(DIGEST_OUTBOX), "alert_id", "place") == [
        ("a004", 1),
        ("only", 1),
    ]
