"""Tests for the fold and pointer-doubling cooldown implementations, using a sequential loop as the reference."""

import random
from datetime import datetime, timedelta

from tests.building import (
    collect_column,
    make_df,
    history,
    at_minute,
    collect_rows,
    rules,
)
from tidegauge.operators.cooldown import apply_cooldown, with_cooldown_hours
from tidegauge.operators.rules import flatten_rules

COOLDOWN_KEYS = ["config_id", "rule_name"]


def get_emitted_alerts(alerts_df, rules_df, last_emitted_df=None):
    return apply_cooldown(
        with_cooldown_hours(alerts_df, flatten_rules(rules_df)),
        COOLDOWN_KEYS,
        "alert_id",
        last_emitted_df,
    )


def test_suppressed_alerts_do_not_extend_cooldown():
    alerts_df = history(
        *[{"timestamp": at_minute(minute)} for minute in (0, 30, 60, 100, 119, 120)]
    )
    assert collect_column(
        get_emitted_alerts(alerts_df, rules({"cooldown_hours": 1})), "timestamp"
    ) == [at_minute(0), at_minute(60), at_minute(120)]


def test_duplicate_rule_names_use_first_cooldown():
    rules_df = rules(
        {"enabled": False, "cooldown_hours": 2}, {"cooldown_hours": 9}, {"name": "open"}
    )
    alerts_df = with_cooldown_hours(
        history({}, {"rule_name": "open"}, {"rule_name": "retired"}),
        flatten_rules(rules_df),
    )
    assert collect_rows(alerts_df, "rule_name", "cooldown_hours") == [
        ("open", 24),
        ("retired", 24),
        ("rule", 2),
    ]


def test_previously_emitted_alert_suppresses_alerts_within_cooldown():
    last_emitted_df = make_df(
        "config_id bigint, rule_name string, last_emitted timestamp_ntz",
        [(1, "rule", at_minute(-30))],
    )
    alerts_df = history(
        {"timestamp": at_minute(29)}, {"timestamp": at_minute(30)}, {"config_id": 2}
    )
    assert collect_column(
        get_emitted_alerts(alerts_df, rules({"cooldown_hours": 1}), last_emitted_df),
        "alert_id",
    ) == ["a002", "a003"]


def test_cooldown_matches_sequential_reference_for_alert_storms(any_group_size):
    rng = random.Random(13)
    hours_by_rule = {
        "none": 0,
        "negative": -1,
        "short": 0.3,
        "long": 2.5,
        "forever": 1e30,
    }
    # Cover the daylight saving time transition, when the session time zone skips an hour.
    start = datetime(2025, 3, 9)
    alerts = [
        {
            "alert_id": f"{rng.random():.9f}",
            "config_id": rng.choice([1, 1, 1, 2]),
            "rule_name": rng.choice(list(hours_by_rule)),
            "timestamp": start + timedelta(minutes=6 * rng.randrange(50)),
        }
        for _ in range(2000)
    ]

    expected, last_emitted = [], {}
    for alert in sorted(
        alerts, key=lambda alert: (alert["timestamp"], alert["alert_id"])
    ):
        key = (alert["config_id"], alert["rule_name"])
        timestamp = alert["timestamp"]
        if (
            key not in last_emitted
            or (timestamp - last_emitted[key]) / timedelta(hours=1)
            >= hours_by_rule[alert["rule_name"]]
        ):
            last_emitted[key] = timestamp
            expected.append(alert["alert_id"])

    rules_df = rules(
        *[
            {"name": name, "cooldown_hours": float(hours)}
            for name, hours in hours_by_rule.items()
        ]
    )
    assert collect_column(
        get_emitted_alerts(history(*alerts), rules_df), "alert_id"
    ) == sorted(expected)
