"""Tests for reading data directories and YAML files, and for lossless CSV round trips."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.building import (
    NOW,
    collect_column,
    day,
    make_df,
    history,
    collect_rows,
    runs,
)
from tidegauge.operators.catalog import find_catalog_violations, get_valid_entries
from tidegauge.operators.rules import flatten_rules
from tidegauge.plans.alerting import export_alerts
from tidegauge.plans.maintenance import export_table
from tidegauge.sources.tables import Tables
from tidegauge.sources.yaml_files import read_alert_rules, read_series_config
from tidegauge.store.tables import OBSERVATIONS

# Synthetic strings that CSV writers and readers often corrupt.
QUOTING_CASES = ["a,b", 'say "hi"', '"', '""', "\\", 'x\\"']
WHITESPACE_CASES = [" padded ", "\t", "a\nb", "a\r\nb", "a\rb"]
EDGE_CASE_TEXTS = [*QUOTING_CASES, *WHITESPACE_CASES, "#1", "null", "Ж😀"]

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 1)

figures = st.tuples(
    st.text(),
    st.dates(),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
)


def test_exported_alerts_are_standard_csv(tmp_path):
    texts = sorted(EDGE_CASE_TEXTS)
    exported_df = export_alerts(
        history(*[{"details": text} for text in ["", *texts]]),
        str(tmp_path / "out"),
        NOW,
    )
    assert collect_column(exported_df, "details") == [None, *texts]

    details = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            details += [record["details"] for record in csv.DictReader(file)]
    assert sorted(details) == ["", *texts]


def test_export_does_not_overwrite_existing_files(tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException):
        export_alerts(history({}), str(tmp_path), NOW)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_missing_rules_and_history_are_read_as_empty(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    assert flatten_rules(tables.alert_rules).isEmpty()
    assert flatten_rules(
        read_alert_rules(spark, str(tmp_path / "rules.yaml"))
    ).isEmpty()
    assert export_alerts(tables.alert_history, str(tmp_path / "out"), NOW).isEmpty()


def test_yaml_configs_preserve_entry_order(spark, tmp_path):
    common_fields = "title: T, units: U, frequency: M, seasonal_adjustment: SA"
    (tmp_path / "7-prices.yaml").write_text(
        f"series:\n  - {{series_id: Z, tier: 2, {common_fields}}}\n  - {{series_id: A, tier: high, {common_fields}}}\n"
    )
    (tmp_path / "8.yml").write_text(
        f"series:\n  - {{series_id: B, tier: 1, source: bls, {common_fields}}}\n"
    )
    (tmp_path / "9.yaml").write_text("# Nothing yet.\n")

    config_df = read_series_config(spark, str(tmp_path))

    assert collect_rows(config_df, "entry_id", "config_id", "series_id") == [
        (1, 7, "Z"),
        (2, 7, "A"),
        (3, 8, "B"),
    ]
    assert collect_rows(
        get_valid_entries(config_df), "series_id", "tier", "source"
    ) == [("B", 1, "BLS"), ("Z", 2, "RESERVE")]


def test_yaml_rules_preserve_nested_conditions(spark, tmp_path):
    (tmp_path / "rules.yaml").write_text(
        "rules:\n"
        "  - {name: broke, condition: {type: ingestion_status, statuses: [failed]}, cooldown_hours: 1}\n"
        "  - {name: noisy, enabled: false, condition: {type: dq_count, threshold: 3}}\n"
    )
    rules_df = flatten_rules(read_alert_rules(spark, str(tmp_path / "rules.yaml")))
    assert collect_rows(
        rules_df,
        "rule_id",
        "name",
        "enabled",
        "statuses",
        "threshold",
        "cooldown_hours",
    ) == [
        (1, "broke", True, ["failed"], None, 1),
        (2, "noisy", False, None, 3, 24),
    ]


def test_example_files_are_valid(spark):
    examples_dir = Path(__file__).parents[1] / "examples"
    config_df = read_series_config(spark, str(examples_dir / "1-headlines.yaml"))
    assert (config_df.count(), find_catalog_violations(config_df).count()) == (2, 0)
    assert (
        len(
            set(
                collect_column(
                    flatten_rules(
                        read_alert_rules(spark, str(examples_dir / "rules.yaml"))
                    ),
                    "rule_type",
                )
            )
        )
        == 5
    )
