"""Tests for constraint enforcement, where any violation rejects the entire transaction."""

import pytest

from tests.building import (
    make_bls_response,
    catalog,
    collect_column,
    config,
    list_data_files,
    make_fetched_rows,
    make_dq_report,
    make_landing,
    make_ingestion_log,
    at_minute,
    observations,
    make_reserve_response,
    collect_rows,
    runs,
    corrupt_files,
)
from tidegauge.cli import main
from tidegauge.store import BrokenConstraints, Store
from tidegauge.store.tables import (
    DQ_REPORT,
    INGESTION_LOG,
    OBSERVATIONS,
    SERIES_CATALOG,
)


@pytest.fixture
def strict(spark, store) -> Store:
    return Store(spark, store.location, enforce=True)


def test_rejected_transaction_reports_all_violations_and_changes_no_table(
    store, strict
):
    store.append_new(SERIES_CATALOG, catalog("STORED"))
    store.append_new(OBSERVATIONS, observations(STORED={"2025-01-01": 1}))
    series_ids = ["NEW", "STORED", "TWICE", "TWICE", "UNLISTED", None]
    incoming_df = make_fetched_rows(
        *[{"series_id": series_id} for series_id in series_ids],
        {"series_id": "NEW", "observation_date": None}
    )
    with pytest.raises(
        BrokenConstraints, match="unknown_parent, such as UNLISTED"
    ) as exc_info:
        with strict.transaction() as txn:
            txn.append(SERIES_CATALOG, catalog("NEW", "TWICE"))
            txn.append(OBSERVATIONS, incoming_df)
    assert collect_rows(exc_info.value.violations.drop("table_name")) == [
        ("null_required", None, 1),
        ("null_required", "NEW", 1),
        ("repeated_key", "STORED", 2),
        ("repeated_key", "TWICE", 2),
        ("unknown_parent", "UNLISTED", 1),
    ]
    assert [
        collect_column(store.read(table), "series_id")
        for table in (SERIES_CATALOG, OBSERVATIONS)
    ] == [["STORED"]] * 2


def test_upsert_ignores_existing_violations_and_prunes_other_partitions(
    store, strict, tmp_path
):
    invalid_df = observations(
        A={"2001-01-01": 1, "2025-01-01": 2, "2025-02-01": 3},
        UNLISTED={"2025-01-01": 4},
    )
    store.append_new(SERIES_CATALOG, catalog("A"))
    store.append_new(OBSERVATIONS, invalid_df.union(invalid_df))
    corrupt_files(list_data_files(tmp_path, "observations", 2000))
    updates_df = observations(A={"2025-01-01": 9})
    with pytest.raises(BrokenConstraints, match="repeated_key"):
        strict.upsert(OBSERVATIONS, updates_df.union(updates_df))
    strict.upsert(OBSERVATIONS, updates_df)
    assert collect_column(store.read(OBSERVATIONS, [2025]), "value") == [3, 3, 4, 4, 9]


def test_run_can_change_partition_but_not_duplicate_key_or_orphan_findings(
    store, strict
):
    store.append_new(INGESTION_LOG, make_ingestion_log("r"))
    store.append_new(DQ_REPORT, make_dq_report({}, {}))
    moved_run_df = make_ingestion_log(
        {"run_id": "r", "run_timestamp": at_minute(60 * 24 * 2)}
    )
    with pytest.raises(BrokenConstraints, match="ingestion_log with repeated_key"):
        strict.upsert(INGESTION_LOG, moved_run_df)
    with pytest.raises(BrokenConstraints) as exc_info:
        strict.overwrite(INGESTION_LOG, make_ingestion_log("other"))
    assert collect_rows(exc_info.value.violations) == [
        ("dq_report", "unknown_parent", "r", 2)
    ]
    with strict.transaction() as txn:
        txn.upsert(INGESTION_LOG, moved_run_df, replacing=make_ingestion_log("r"))
    assert collect_rows(
        store.read(INGESTION_LOG), "run_id", "run_timestamp"
    ) == collect_rows(moved_run_df, "run_id", "run_timestamp")


def test_rejected_load_returns_nonzero_exit_code(store, tmp_path, capsys):
    make_dq_report({"run_id": "unlogged"}).write.parquet(
        str(tmp_path / "dq_report.parquet")
    )
    assert (
        main(
            [
                "--store",
                store.location,
                "--enforce",
                "load",
                "dq_report",
                "--data",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert (
        "such as unlogged" in capsys.readouterr().err
        and store.read(DQ_REPORT).isEmpty()
    )
