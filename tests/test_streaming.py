"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    TODAY,
    catalog,
    collect_column,
    config,
    list_data_files,
    day,
    make_fetched_rows,
    make_dq_report,
    history,
    make_landing,
    make_ingestion_log,
    at_minute,
    observations,
    make_reserve_response,
    collect_rows,
    rules,
    runs,
)
from tidegauge import schemas
from tidegauge.store import tables
from tidegauge.streaming.alerts import stream_cooldown, stream_digest
from tidegauge.streaming.health import stream_run_health
from tidegauge.streaming.observations import (
    stream_latest_values,
    stream_runs,
    stream_upsert,
)
from tidegauge.streaming.runner import Progress, read_file_stream


class CrashBeforeCommit(Progress):
    """Stream options that raise after applying a micro-batch, so the batch is replayed on restart."""

    def start(self, stream, apply_batch):
        def apply_and_crash(batch_df):
            apply_batch(batch_df)
            raise RuntimeError("simulated crash")

        return super().start(stream, apply_and_crash)


@pytest.fixture
def landed(spark, tmp_path):
    """Return a function that writes a batch to its schema's landing directory and returns that directory's stream."""
    batch_ids, dirs_by_schema = itertools.count(), {}

    def land_batch(df, schema):
        landing_dir = dirs_by_schema.setdefault(
            schema, str(tmp_path / f"landing-{len(dirs_by_schema)}")
        )
        df.coalesce(1).write.parquet(f"{landing_dir}/{next(batch_ids)}")
        return read_file_stream(spark, landing_dir, schema, files_per_batch=1)

    return land_batch


@pytest.fixture
def catch_up(store, tmp_path):
    """Return a function that runs a job on all available input, optionally crashing first to force a replay."""
    checkpoint_dir = str(tmp_path / "progress")

    def run_job(job, *inputs, crash_first=False):
        if crash_first:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                job(
                    *inputs, store, CrashBeforeCommit(checkpoint_dir)
                ).awaitTermination()
        job(*inputs, store, Progress(checkpoint_dir)).awaitTermination()

    return run_job


def test_late_rows_do_not_overwrite_newer_rows_or_rewrite_files(
    store, landed, catch_up, tmp_path
):
    store.append_new(tables.SERIES_CATALOG, catalog("A"))
    store.append_new(tables.OBSERVATIONS, observations(A={"2025-01-01": 0}))
    first_batch_df = make_fetched_rows(
        {"row_id": 5, "value": None}, {"row_id": 6, "observation_date": None}
    )
    late_batch_df = make_fetched_rows(
        {"row_id": 4, "value": 1},
        {"row_id": 3, "value": 2, "observation_date": day("1960-01-01")},
    )

    catch_up(
        stream_upsert, landed(first_batch_df, schemas.FETCHED_ROWS), crash_first=True
    )
    files_before = list_data_files(tmp_path, "observations")
    catch_up(stream_upsert, landed(late_batch_df, schemas.FETCHED_ROWS))
    assert (
        len(files_before) == 2
        and list_data_files(tmp_path, "observations", 2025) == files_before
    )

    stored_rows = collect_rows(
        store.read(tables.OBSERVATIONS), "observation_date", "value"
    )
    assert stored_rows == [(day("1960-01-01"), 2), (day("2025-01-01"), None)]
    assert collect_column(store.read(tables.REJECTED_ROWS), "row_id") == [6]


def test_late_run_inserts_missing_rows_without_overwriting_newer_values(
    store, landed, catch_up
):
    store.append_new(tables.SERIES_CATALOG, catalog("A"))
    landing = make_landing(
        runs(),
        config("A"),
        make_reserve_response("A", ("2025-09-01", "2"), run_id="b"),
        make_reserve_response(
            "A", ("2025-08-01", "1.5"), ("2025-09-01", "1"), run_id="a"
        ),
    ).of_source("RESERVE")

    for run_id in ("b", "a"):
        catch_up(
            stream_runs, landed(runs(run_id), schemas.RUN_REQUESTS), lambda: landing
        )

    assert collect_column(store.read(tables.OBSERVATIONS), "value") == [1.5, 2]
    log_rows = collect_rows(
        store.read(tables.INGESTION_LOG), "run_id", "total_rows_inserted", "status"
    )
    assert log_rows == [("a", 1, "success"), ("b", 1, "success")]


def test_latest_values_reflect_new_dates_and_revisions(store, landed, catch_up):
    def make_row(month: int, value: float, row_id: int) -> dict:
        return {
            "observation_date": day(f"2025-{month:02d}-01"),
            "value": value,
            "row_id": row_id,
        }

    def collect_latest_values() -> list[tuple]:
        return collect_rows(
            store.read(tables.LATEST_VALUES),
            "series_id",
            "value",
            "prev_value",
            "rapid_change",
        )

    first_batch_df = make_fetched_rows(
        make_row(1, 9, 10), make_row(3, 10, 11), {"series_id": "B", "value": 4}
    )
    catch_up(stream_latest_values, landed(first_batch_df, schemas.FETCHED_ROWS))
    assert collect_latest_values() == [("A", 10, 9, False), ("B", 4, None, False)]

    second_batch_df = make_fetched_rows(
        make_row(2, 1, 12), make_row(3, 99, 2), {"observation_date": None}
    )
    catch_up(
        stream_latest_values,
        landed(second_batch_df, schemas.FETCHED_ROWS),
        crash_first=True,
    )
    assert collect_latest_values() == [("A", 10, 1, True), ("B", 4, None, False)]


def test_cooldowns_survive_restarts_and_replays(store, landed, catch_up):
    rules_df = rules({"cooldown_hours": 1}, {"name": "always", "cooldown_hours": 0})
    for minutes in [(30, 0), (59, 119, 60), (119.5, 120)]:
        batch_df = history(
            *[
                {
                    "alert_id": f"{rule_name} {minute}",
                    "rule_name": rule_name,
                    "timestamp": at_minute(minute),
                }
                for rule_name, minute in itertools.product(("rule", "always"), minutes)
            ]
        )
        catch_up(
            stream_cooldown,
            landed(batch_df, schemas.ALERT_HISTORY),
            rules_df,
            crash_first=60 in minutes,
        )

    history_df = store.read(tables.ALERT_HISTORY)
    assert collect_column(history_df.filter("rule_name = 'rule'"), "timestamp") == [
        at_minute(0),
        at_minute(60),
        at_minute(120),
    ]
    assert history_df.filter("rule_name = 'always'").count() == 7


def test_late_alert_is_counted_once_on_its_event_date(store, landed, catch_up):
    old_alert = {"timestamp": at_minute(-60 * 24 * 400)}
    catch_up(stream_digest, landed(history({}, old_alert), schemas.ALERT_HISTORY))
    catch_up(
        stream_digest,
        landed(history({**old_alert, "severity": "info"}), schemas.ALERT_HISTORY),
        crash_first=True,
    )
    assert collect_rows(store.read(tables.ALERT_DIGESTS)) == [
        (1, day("2024-08-26"), 0, 1, 1, 2),
        (1, TODAY, 0, 1, 0, 1),
    ]


def test_state_store_uses_rocksdb(store, landed, tmp_path):
    query = stream_digest(
        landed(history({}), schemas.ALERT_HISTORY),
        store,
        Progress(str(tmp_path / "progress")),
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics


def test_run_health_counts_findings_arriving_before_or_after_their_run(
    store, landed, catch_up
):
    def process_batch(run_id: str, findings_df, **options) -> list[tuple]:
        streams = landed(make_ingestion_log(run_id), schemas.INGESTION_LOG), landed(
            findings_df, schemas.DQ_REPORT
        )
        catch_up(stream_run_health, *streams, **options)
        return collect_rows(
            store.read(tables.RUN_HEALTH),
            "run_id",
            "dq_critical",
            "dq_warning",
            "passed",
        )

    assert process_batch(
        "r", make_dq_report({"run_id": "later"}, {"run_id": "never"})
    ) == [("r", 0, 0, True)]
    assert process_batch("later", make_dq_report("critical"), crash_first=True) == [
        ("later", 0, 1, True),
        ("r", 1, 0, False),
    ]
