"""Tests for store setup, SQL queries, rollback of failed writes and file pruning."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    make_operator_actions,
    catalog,
    collect_column,
    list_data_files,
    day,
    make_fetched_rows,
    make_dq_report,
    history,
    make_ingestion_log,
    at_minute,
    make_monthly_values,
    observations,
    get_query_plan,
    collect_rows,
    corrupt_files,
)
from tidegauge.operators import runs, summaries
from tidegauge.plans.alerting import acknowledge
from tidegauge.plans.compaction import compact
from tidegauge.plans.maintenance import patch_runs
from tidegauge.plans.upsert import upsert_fetched
from tidegauge.store import Store
from tidegauge.store.tables import (
    ALERT_HISTORY,
    DQ_REPORT,
    INGESTION_LOG,
    OBSERVATIONS,
    REJECTED_ROWS,
    SERIES_CATALOG,
    SERIES_SUMMARY,
)
from tidegauge.store.transaction import BUCKETS_SETTING, MAX_WRITES_SETTING


def test_new_database_registers_existing_files(spark, tmp_path):
    store_dir = str(tmp_path / "the team's store")
    Store(spark, store_dir).append_new(
        OBSERVATIONS, observations(A={"1999-01-01": 1, "2025-01-01": 2})
    )
    assert collect_column(
        Store(spark, store_dir, database="reopened").read(OBSERVATIONS), "value"
    ) == [1, 2]
    with pytest.raises(ValueError, match="another folder"):
        Store(spark, str(tmp_path / "elsewhere"), database="reopened")


def test_failed_write_rolls_back_all_tables_in_transaction(store):
    store.append_new(OBSERVATIONS, observations(A=make_monthly_values([1, 2])))
    failing_df = store.read(OBSERVATIONS).withColumn(
        "value", F.expr("if(value = 2, raise_error('task lost'), 7)")
    )
    with pytest.raises(Exception, match="task lost"), store.transaction() as txn:
        txn.append(INGESTION_LOG, make_ingestion_log("r"))
        txn.upsert(OBSERVATIONS, failing_df)
    assert (
        collect_column(store.read(OBSERVATIONS), "value") == [1, 2]
        and store.read(INGESTION_LOG).isEmpty()
    )


def test_single_row_upsert_does_not_read_or_rewrite_existing_files(store, tmp_path):
    store.append_new(SERIES_CATALOG, catalog("A"))
    store.append_new(OBSERVATIONS, observations(A=make_monthly_values(list(range(20)))))
    snapshot_df = store.read(OBSERVATIONS)
    original_files = {
        path: path.read_bytes() for path in list_data_files(tmp_path, "observations")
    }
    corrupt_files(original_files)
    upsert_fetched(store, make_fetched_rows({"value": 99}))

    (new_file,) = list_data_files(tmp_path, "observations") - original_files.keys()
    assert pq.read_metadata(new_file).num_rows == 1
    for path, content in original_files.items():
        path.write_bytes(content)
    assert collect_column(store.read(OBSERVATIONS), "value") == [
        *range(12),
        *range(13, 20),
        99,
    ]
    assert collect_column(snapshot_df, "value") == list(range(20))
    assert "hashpartitioning" not in get_query_plan(store.read(OBSERVATIONS))


def test_random_changes_match_dict_model_and_respect_max_writes(store, configure):
    configure(MAX_WRITES_SETTING, 4)
    rng = random.Random(5)
    expected = {
        f"bulk{n}": (at_minute(-60 * 24 * (n % 3) * 31), rng.randbytes(10_000).hex())
        for n in range(30)
    }

    def to_log_df(rows: dict):
        return make_ingestion_log(
            *[
                {"run_id": run_id, "run_timestamp": timestamp, "status": status}
                for run_id, (timestamp, status) in rows.items()
            ]
        )

    store.append_new(INGESTION_LOG, to_log_df(expected))
    (bulk_write,) = store.writes(INGESTION_LOG)
    for step in range(10):
        run_ids = rng.sample(
            [f"{prefix}{n}" for prefix in ("bulk", "new") for n in range(3)], 3
        )
        rows = {
            run_id: (at_minute(-60 * 24 * rng.randrange(3) * 31), f"step {step}")
            for run_id in run_ids[:2]
        }
        if step % 3 == 2:
            store.append_new(INGESTION_LOG, to_log_df(rows))
            expected = rows | expected
        else:
            replaced_rows = {
                run_id: expected.pop(run_id) for run_id in run_ids if run_id in expected
            }
            with store.transaction() as txn:
                txn.upsert(
                    INGESTION_LOG, to_log_df(rows), replacing=to_log_df(replaced_rows)
                )
            expected |= rows
        stored_rows = collect_rows(
            store.read(INGESTION_LOG), "run_id", "run_timestamp", "status"
        )
        assert stored_rows == sorted(
            (run_id, *fields) for run_id, fields in expected.items()
        )
    assert (
        len(store.writes(INGESTION_LOG)) <= 4
        and store.writes(INGESTION_LOG)[0] == bulk_write
    )
    compact(store, INGESTION_LOG)
    assert (
        collect_rows(store.read(INGESTION_LOG), "run_id", "run_timestamp", "status")
        == stored_rows
    )


def test_summary_reflects_appends_and_upserts_with_one_row_per_series(store):
    def collect_summary() -> tuple[list, list]:
        summary_df = store.read(SERIES_SUMMARY)
        assert collect_column(summary_df, "series_id") == ["A", "B"]
        return collect_rows(
            summaries.explode_latest_observations(summary_df), "series_id", "value"
        ), collect_rows(summaries.get_duplicate_keys(summary_df))

    base_df = observations(A={"1999-01-01": 1, "2001-01-01": 2})
    store.append_new(
        OBSERVATIONS,
        base_df.union(base_df).union(
            observations(A={"2024-01-01": 3}, B={"2025-01-01": 7})
        ),
    )
    duplicate_keys = [("A", day("1999-01-01"), 2), ("A", day("2001-01-01"), 2)]
    assert collect_summary() == ([("A", 2), ("A", 3), ("B", 7)], duplicate_keys)
    store.append_new(OBSERVATIONS, observations(A={"2010-01-01": 4, "2024-01-01": 99}))
    assert collect_summary() == ([("A", 3), ("A", 4), ("B", 7)], duplicate_keys)
    store.upsert(OBSERVATIONS, observations(A={"1999-01-01": 5, "2024-01-01": None}))
    assert collect_summary() == ([("A", None), ("A", 4), ("B", 7)], duplicate_keys[1:])
    assert collect_column(store.read(OBSERVATIONS), "value") == [None, 2, 2, 4, 5, 7]
    with pytest.raises(ValueError, match="not taken away"):
        store.overwrite(OBSERVATIONS, base_df)


def test_read_last_period_returns_latest_non_empty_period(store):
    store.append_new(INGESTION_LOG, make_ingestion_log("moved"))
    with store.transaction() as txn:
        txn.upsert(
            INGESTION_LOG,
            make_ingestion_log(
                {"run_id": "moved", "run_timestamp": at_minute(-60 * 24 * 70)}
            ),
            make_ingestion_log("moved"),
        )
    assert collect_column(store.read_last_period(INGESTION_LOG), "run_id") == ["moved"]
    assert store.read_last_period(INGESTION_LOG, since=day("2025-08-01")).isEmpty()


def test_lookup_by_period_or_id_across_writes_with_different_bucket_counts(
    store, configure
):
    for num_buckets, series_ids in [(3, "ABCD"), (4, "CDEF")]:
        configure(BUCKETS_SETTING, num_buckets)
        store.upsert(
            OBSERVATIONS,
            observations(
                **dict.fromkeys(
                    series_ids, {"2024-01-01": num_buckets, "2025-01-01": 0}
                )
            ),
        )
    lookup_keys_df = observations(B={"2024-06-01": None}, C={"2024-06-01": None})
    assert collect_rows(
        store.look_up(OBSERVATIONS, lookup_keys_df), "series_id", "value"
    ) == [("B", 3), ("C", 4)]
    assert collect_column(
        store.read_around(OBSERVATIONS, lookup_keys_df.drop("series_id")), "value"
    ) == [3, 3, 4, 4, 4, 4]


def corrupt_row_groups(path: Path) -> None:
    """Overwrite a test Parquet file's row data with junk bytes, leaving its footer and Bloom filters intact."""
    row_group = pq.read_metadata(path).row_group(0)
    size = sum(
        row_group.column(n).total_compressed_size for n in range(row_group.num_columns)
    )
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"?" * size + content[4 + size :])
    path.with_name(f".{path.name}.crc").write_bytes(b"")


def test_single_acknowledgement_or_patch_reads_only_matching_row_group(store, tmp_path):
    timestamps_by_id = {
        f"id{n:03d}": at_minute(-60 * 24 * 31 * (n % 3)) for n in range(300)
    }
    store.append_new(
        ALERT_HISTORY,
        history(
            *[
                {"alert_id": alert_id, "timestamp": timestamp}
                for alert_id, timestamp in timestamps_by_id.items()
            ]
        ),
    )
    store.append_new(
        INGESTION_LOG,
        make_ingestion_log(
            *[
                {"run_id": run_id, "run_timestamp": timestamp}
                for run_id, timestamp in timestamps_by_id.items()
            ]
        ),
    )
    for path in list_data_files(tmp_path, "*") - list_data_files(tmp_path, "*", 202509):
        corrupt_row_groups(path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read(ALERT_HISTORY).collect()

    acknowledge(
        store, make_operator_actions({"kind": "acknowledge", "target_id": "id150"})
    )
    patch_runs(
        store,
        make_operator_actions(
            {"kind": "set_status", "target_id": "id150", "status": "failed"}
        ),
    )
    assert collect_column(
        store.read(ALERT_HISTORY, [202509]).filter("acknowledged"), "alert_id"
    ) == ["id150"]
    assert collect_column(
        store.read(INGESTION_LOG, [202509]).filter("status = 'failed'"), "run_id"
    ) == ["id150"]


def test_append_rejects_missing_required_column(store):
    with pytest.raises(ValueError, match="observation_date"):
        store.append_new(
            OBSERVATIONS,
            observations(A=make_monthly_values([1])).drop("observation_date"),
        )


def test_store_rejects_legacy_layout(spark, tmp_path):
    (tmp_path / "_layout.json").write_text("{}")
    with pytest.raises(ValueError, match="version 0.2"):
        Store(spark, str(tmp_path))
