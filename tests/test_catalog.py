"""Tests for config entry validation, catalog filtering and catalog drift detection."""

from tests.building import catalog, collect_column, config, collect_rows
from tidegauge.operators import catalog as operators
from tidegauge.store.tables import SERIES_CATALOG


def test_valid_entries_are_cast_and_filled_with_defaults():
    config_df = config(
        {"series_id": "A", "tier": "007", "source": "bls"},
        {"series_id": "", "title": ""},
    )
    valid_df = operators.get_valid_entries(config_df)
    assert collect_rows(valid_df, "series_id", "tier", "source", "description") == [
        ("", 1, "RESERVE", ""),
        ("A", 7, "BLS", ""),
    ]


def test_reports_all_validation_violations():
    config_df = config(
        {"series_id": None, "tier": None},
        {"series_id": "A", "tier": "1\n", "source": " BLS"},
        {"series_id": "A"},
        {"series_id": "A", "config_id": 2},
        {"series_id": "X_BLS", "source": "Bls", "source_series_id": ""},
        {"series_id": None, "tier": "1234567890"},
    )
    assert collect_rows(
        operators.find_catalog_violations(config_df), "entry_id", "violation"
    ) == [
        (1, "missing_series_id"),
        (1, "missing_tier"),
        (2, "bad_tier"),
        (2, "duplicate_series_id"),
        (2, "unknown_source"),
        (3, "duplicate_series_id"),
        (5, "alias_without_source_id"),
        (6, "bad_tier"),
        (6, "missing_series_id"),
    ]
    assert collect_column(operators.get_invalid_entries(config_df), "entry_id") == [
        1,
        2,
        6,
    ]
    assert collect_column(operators.get_valid_entries(config_df), "entry_id") == [
        3,
        4,
        5,
    ]


def test_filters_are_optional_and_can_be_combined():
    catalog_df = catalog(
        {"series_id": "A", "source": "bls"},
        {"series_id": "B", "source": "BLS", "tier": 2},
        {"series_id": "C", "source": None},
    )
    assert collect_column(operators.filter_catalog(catalog_df), "series_id") == [
        "A",
        "B",
        "C",
    ]
    assert collect_column(
        operators.filter_catalog(catalog_df, source="Bls"), "series_id"
    ) == ["A", "B"]
    assert collect_column(
        operators.filter_catalog(catalog_df, source="bls", tier=2), "series_id"
    ) == ["B"]
    assert collect_column(
        operators.filter_catalog(catalog_df, series_id="C"), "label"
    ) == ["C - Title"]


def test_drift_detection_reports_changed_fields():
    catalog_df = catalog(
        {"series_id": "SAME", "source": "reserve"},
        {"series_id": "CHANGED", "tier": 2, "source": None},
        "RETIRED",
    )
    assert collect_rows(
        operators.detect_catalog_drift(config("SAME", "CHANGED", "NEW"), catalog_df)
    ) == [
        ("CHANGED", "changed", ["tier", "source"]),
        ("NEW", "not_seeded", []),
        ("RETIRED", "not_configured", []),
    ]
