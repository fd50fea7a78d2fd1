"""Tests for alert rules at their threshold boundaries."""

import json

from tests.building import (
    collect_column,
    config,
    make_dq_report,
    history,
    make_ingestion_log,
    at_minute,
    observations,
    collect_rows,
    rules,
)
from tidegauge.operators import rules as operators
from tidegauge.plans.alerting import evaluate_and_store_alerts
from tidegauge.store.tables import ALERT_HISTORY


def make_rules_of_type(rule_type: str, *conditions: dict):
    return operators.flatten_rules(
        rules(
            *[
                {"condition": {"type": rule_type, **condition}}
                for condition in conditions
            ]
        )
    )


def test_defaults_apply_only_to_settings_used_by_rule_type():
    flat_rules_df = operators.flatten_rules(
        rules(
            {"condition": {"type": "data_freshness", "days": 5, "threshold": 2}},
            {},
            {"name": None},
        )
    )
    assert collect_rows(flat_rules_df) == [
        (1, "rule", True, "info", "", "data_freshness", None, None, None, None, 60, 24),
        (2, "rule", True, "info", "", None, None, None, None, None, None, 24),
    ]


def test_status_rule_fires_once_and_only_when_enabled():
    status_rule = {
        "condition": {
            "type": "ingestion_status",
            "statuses": ["failed", None, "failed"],
        }
    }
    flat_rules_df = operators.flatten_rules(
        rules(
            status_rule,
            {**status_rule, "enabled": False},
            {"condition": {"type": "ingestion_status"}},
        )
    )
    alerts_df = operators.evaluate_status_rules(
        flat_rules_df, make_ingestion_log("fine", {"run_id": "bad", "status": "failed"})
    )
    assert collect_rows(alerts_df, "run_id", "rule_id", "details") == [
        ("bad", 1, "Ingestion run completed with status: failed")
    ]


def test_finding_count_rules_compare_thresholds_using_supported_operators():
    flat_rules_df = make_rules_of_type(
        "dq_count",
        {"threshold": 3},
        {"threshold": 3, "operator": ">"},
        {"threshold": 2.5, "operator": ">"},
        {"threshold": 0, "operator": "=", "severity": "notice"},
        {"threshold": 9, "operator": "<"},
    )
    alerts_df = operators.evaluate_finding_count_rules(
        flat_rules_df,
        make_ingestion_log("r"),
        make_dq_report("critical", "critical", "critical", "warning"),
    )
    assert collect_rows(alerts_df, "rule_id", "details") == [
        (1, "3 critical DQ findings detected (threshold: 3)"),
        (3, "3 critical DQ findings detected (threshold: 2.5)"),
        (4, "0 notice DQ findings detected (threshold: 0)"),
    ]


def test_error_rate_counts_configured_series_not_ingested():
    series_ids = [f"S{number}" for number in range(80)]
    log_df = make_ingestion_log(
        {"run_id": "a fifth", "series_ingested": [*series_ids[16:], "S79", "RETIRED"]},
        {"run_id": "more", "series_ingested": series_ids[23:]},
        {"run_id": "no series", "config_id": 2},
    )
    flat_rules_df = make_rules_of_type(
        "error_rate", {}, {"operator": ">"}, {"operator": "="}
    )
    assert collect_rows(
        operators.evaluate_error_rate_rules(flat_rules_df, log_df, config(*series_ids)),
        "run_id",
        "rule_id",
        "details",
    ) == [
        ("a fifth", 1, "High API error rate: 20.0% (16/80 series failed)"),
        ("more", 1, "High API error rate: 28.8% (23/80 series failed)"),
        ("more", 2, "High API error rate: 28.8% (23/80 series failed)"),
    ]


def test_series_without_rows_are_missing_but_not_stale():
    stale_series = {
        series_id: {"2025-09-19" if series_id in "ACE" else "2020-01-01": None}
        for series_id in "ABCDEFGHI"
    }
    observations_df = observations(**stale_series, EDGE={"2025-09-20": 1})
    flat_rules_df = operators.flatten_rules(
        rules(
            {"condition": {"type": "data_freshness", "max_age_days": 10}},
            {"condition": {"type": "missing_data", "days": 10}},
            {"condition": {"type": "data_freshness", "max_age_days": 2_000_000_000}},
        )
    )
    alerts_df = operators.evaluate_overdue_rules(
        flat_rules_df,
        make_ingestion_log("r"),
        config(*stale_series, "EDGE", "AA"),
        observations_df,
    )
    assert [
        (details, json.loads(metadata))
        for _, details, metadata in collect_rows(
            alerts_df, "rule_id", "details", "metadata"
        )
    ] == [
        (
            "9 series haven't been updated in 10 days",
            {
                "stale_count": 9,
                "max_age_days": 10,
                "series": "A, B, C, D, E and 4 more",
            },
        ),
        (
            "10 series have no data in the last 10 days",
            {"missing_count": 10, "days": 10, "series": "A, AA, B, C, D and 5 more"},
        ),
    ]


def test_alert_cooldown_persists_across_jobs(store):
    rules_df = rules(
        {
            "condition": {"type": "ingestion_status", "statuses": ["success"]},
            "cooldown_hours": 1,
        }
    )

    def run_alert_job(*minutes: int) -> list[str]:
        log_df = make_ingestion_log(
            *[
                {"run_id": f"at {minute:03d}", "run_timestamp": at_minute(minute)}
                for minute in minutes
            ]
        )
        evaluate_and_store_alerts(
            store, rules_df, log_df, make_dq_report(), config(), observations()
        )
        return collect_column(store.read(ALERT_HISTORY), "run_id")

    assert run_alert_job(0, 30) == ["at 000"]
    assert run_alert_job(59, 60) == ["at 000", "at 060"]
    assert run_alert_job(0, 30, 59, 60) == ["at 000", "at 060"]
    assert (
        len(
            set(
                collect_column(
                    store.read(ALERT_HISTORY).filter("NOT acknowledged"), "alert_id"
                )
            )
        )
        == 2
    )


def test_rule_cooldown_is_preserved_when_rule_file_is_edited(store):
    status_rule = {"condition": {"type": "ingestion_status", "statuses": ["success"]}}
    evaluate_and_store_alerts(
        store,
        rules(status_rule),
        make_ingestion_log("r"),
        make_dq_report(),
        config(),
        observations(),
    )
    edited_rules_df = rules(status_rule | {"name": "new"}, status_rule, status_rule)
    later_log_df = make_ingestion_log({"run_id": "s", "run_timestamp": at_minute(10)})
    evaluate_and_store_alerts(
        store, edited_rules_df, later_log_df, make_dq_report(), config(), observations()
    )
    stored_alerts = collect_rows(
        store.read(ALERT_HISTORY), "run_id", "rule_name", "rule_occurrence"
    )
    assert stored_alerts == [("r", "rule", 1), ("s", "new", 1), ("s", "rule", 2)]


def test_stored_alert_does_not_suppress_earlier_alerts(store):
    store.append_new(
        ALERT_HISTORY,
        history({"timestamp": at_minute(-50)}, {"timestamp": at_minute(200)}),
    )
    rules_df = rules(
        {
            "condition": {"type": "ingestion_status", "statuses": ["success"]},
            "cooldown_hours": 1,
        }
    )
    minutes = (9, 10, 199, 200, 259, 260)
    log_df = make_ingestion_log(
        *[
            {"run_id": f"{minute:03d}", "run_timestamp": at_minute(minute)}
            for minute in minutes
        ]
    )
    evaluate_and_store_alerts(
        store, rules_df, log_df, make_dq_report(), config(), observations()
    )
    assert collect_column(store.read(ALERT_HISTORY), "run_id") == [
        None,
        None,
        "010",
        "199",
        "260",
    ]
