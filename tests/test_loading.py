"""Tests for bulk loads and their not-null, foreign key and uniqueness checks."""

import pytest

from tests.building import (
    catalog,
    collect_column,
    day,
    make_fetched_rows,
    make_dq_report,
    make_ingestion_log,
    make_monthly_values,
    observations,
    collect_rows,
)
from tidegauge.operators.constraints import LoadValidator
from tidegauge.plans.loading import import_table, load
from tidegauge.plans.maintenance import export_table
from tidegauge.skew.groups import TASK_ROWS_SETTING
from tidegauge.skew.joins import BROADCAST_LIMIT_SETTING
from tidegauge.store.tables import (
    DQ_REPORT,
    INGESTION_LOG,
    OBSERVATIONS,
    SERIES_CATALOG,
)


@pytest.mark.parametrize(
    ("refuse", "stored"), [(True, [0, 3]), (False, [0, 2, 3, 3, 4, 5, 6])]
)
def test_load_reports_first_violation_per_row_without_blocking_other_rows(
    store, caplog, refuse, stored
):
    store.append_new(SERIES_CATALOG, catalog("A"))
    store.append_new(OBSERVATIONS, observations(A={"2020-01-01": 0}))
    incoming_df = make_fetched_rows(
        {"value": 1, "observation_date": day("2020-01-01")},
        {"value": 2, "row_id": 51},
        *[{"value": 3, "row_id": 50}] * 2,
        {"value": 4, "observation_date": None},
        {"value": 5, "series_id": "a", "observation_date": None},
        {"value": 6, "series_id": "a"},
    )
    report_df = load(store, OBSERVATIONS, incoming_df, refuse, order=["row_id"])
    assert collect_rows(report_df) == [
        ("observations", "A", 5, 1, 0, 3),
        ("observations", "a", 2, 1, 1, 0),
    ]
    assert (
        collect_column(store.read(OBSERVATIONS), "value") == stored
        and "'unknown_parent': 1" in caplog.text
    )

    assert collect_column(
        load(store, OBSERVATIONS, incoming_df, refuse), "repeated_key"
    ) == [0, 4]
    assert collect_column(store.read(OBSERVATIONS), "value") == stored


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deduplication_keeps_row_with_valid_foreign_key(
    store, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    report_df = load(
        store,
        INGESTION_LOG,
        make_ingestion_log("r", "r", {"run_id": "half", "status": None}),
        refuse=True,
    )
    assert collect_rows(report_df) == [("ingestion_log", None, 3, 1, 0, 1)]
    incoming_df = make_dq_report(
        *[{"report_id": "f", "run_id": run_id} for run_id in ("half", "r", None)]
    )
    assert collect_rows(
        load(store, DQ_REPORT, incoming_df, refuse=True).drop("table_name")
    ) == [
        (None, 1, 1, 0, 0),
        ("half", 1, 0, 1, 0),
        ("r", 1, 0, 0, 0),
    ]
    assert collect_column(store.read(DQ_REPORT), "run_id") == ["r"]


def test_import_applies_same_validation_as_load(store, tmp_path):
    store.append_new(SERIES_CATALOG, catalog("A"))
    df = observations(A={"2025-01-01": 1}, B={"2025-01-01": 2})
    export_table(OBSERVATIONS, df.union(df), str(tmp_path / "export"))
    report_df = import_table(store, OBSERVATIONS, str(tmp_path / "export"), refuse=True)
    assert collect_rows(report_df, "parent_id", "unknown_parent", "repeated_key") == [
        ("A", 0, 1),
        ("B", 2, 0),
    ]
    assert collect_column(store.read(OBSERVATIONS), "value") == [1]


def test_deduplication_partition_count_scales_with_row_count(configure):
    configure(TASK_ROWS_SETTING, 12)
    for num_series in (3, 20):
        df = observations(
            **{f"S{n}": make_monthly_values([1] * 12) for n in range(num_series)}
        )
        deduplicated_df = LoadValidator(df, OBSERVATIONS.required, None).first_of_each(
            OBSERVATIONS.key, []
        )
        assert (deduplicated_df.rdd.getNumPartitions(), deduplicated_df.count()) == (
            num_series,
            num_series * 12,
        )
