"""Tests for the shuffle and partition counts of the store's jobs."""

import pytest

from tests import building
from tests.building import (
    catalog,
    day,
    make_fetched_rows,
    at_minute,
    observations,
    collect_rows,
)
from tidegauge.operators.calendars import build_calendar_panel
from tidegauge.operators.deliveries import build_deliveries
from tidegauge.operators.merge import prune_stored_rows
from tidegauge.operators.summaries import SUMMARY_SCHEMA, update_summaries
from tidegauge.plans.compaction import compact_table
from tidegauge.plans.upsert import upsert_fetched
from tidegauge.schemas import FETCHED_ROWS
from tidegauge.skew.groups import TASK_ROWS_SETTING, reduce_by_group
from tidegauge.skew.joins import BROADCAST_LIMIT_SETTING
from tidegauge.sources.providers import reserve
from tidegauge.sources.tables import create_empty_df
from tidegauge.store import Transaction
from tidegauge.store.files import TableFiles
from tidegauge.store.tables import OBSERVATIONS, SERIES_CATALOG
from tidegauge.streaming.observations import stream_upsert
from tidegauge.streaming.runner import Progress, read_file_stream


@pytest.fixture(autouse=True)
def nothing_small_enough_to_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_reduce_by_group_aggregates_whole_groups_and_scales_partitions(
    configure, any_group_size
):
    configure(TASK_ROWS_SETTING, 2)
    df = building.make_df(
        "k string, n int",
        [(key, 1) for key in ("a", "a", "a", "b", None, None, None, "c")],
    )
    sums_df = reduce_by_group(
        df, "k", lambda subset_df: subset_df.groupBy("k").sum("n")
    )
    assert (
        collect_rows(sums_df) == [(None, 3), ("a", 3), ("b", 1), ("c", 1)]
        and sums_df.rdd.getNumPartitions() >= 4
    )


def test_upsert_merges_with_all_prior_upserts_in_one_shuffle(store, materialized_plans):
    store.append_new(SERIES_CATALOG, catalog("A"))
    january = {"observation_date": day("2024-01-01")}
    february = {"observation_date": day("2024-02-01")}
    upsert_fetched(
        store,
        make_fetched_rows(
            *[
                {**month, "value": 9, "fetched_at": at_minute(9)}
                for month in (january, february)
            ]
        ),
    )
    store.upsert(OBSERVATIONS, observations(A={"2024-02-01": 0}))
    materialized_plans.clear()
    upsert_fetched(
        store,
        make_fetched_rows({**january, "value": 5}, {**february, "value": 5}),
        keep_newer=True,
    )
    (plan,) = [plan for plan in materialized_plans if "observations_files" in plan]
    assert plan.count("Exchange hashpartitioning") == 1
    assert [
        value
        for _, value in collect_rows(
            store.read(OBSERVATIONS), "observation_date", "value"
        )
    ] == [9, 5]


def test_compaction_shuffles_large_deltas_once_and_preserves_duplicate_and_null_keys(
    store, monkeypatch
):
    def make_catalog_with_title(title: str, *series_ids: str | None):
        return catalog(
            *[{"series_id": series_id, "title": title} for series_id in series_ids]
        )

    def spy_write(files, number, rows, buckets):
        plans.append(building.get_query_plan(rows))
        return original_write(files, number, rows, buckets)

    store.append_new(
        SERIES_CATALOG, make_catalog_with_title("0", "A", "A", "B", "B", "C", None)
    )
    store.upsert(SERIES_CATALOG, make_catalog_with_title("1", "A", "D", None))
    with store.transaction() as txn:
        txn.upsert(
            SERIES_CATALOG,
            make_catalog_with_title("2", "A", None),
            replacing=catalog("C"),
        )
    expected = [
        (None, "0"),
        (None, "2"),
        ("A", "2"),
        ("B", "0"),
        ("B", "0"),
        ("D", "1"),
    ]
    assert collect_rows(store.read(SERIES_CATALOG), "series_id", "title") == expected

    plans, original_write = [], TableFiles.write
    monkeypatch.setattr(TableFiles, "write", spy_write)
    compact_table(store, SERIES_CATALOG)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    assert collect_rows(store.read(SERIES_CATALOG), "series_id", "title") == expected


def test_fallback_is_parsed_only_for_runs_with_exhausted_quota(monkeypatch):
    def spy_read(responses):
        parsed_run_ids.extend(
            building.collect_column(responses.filter("source = 'RESERVE'"), "run_id")
        )
        return original_read(responses)

    parsed_run_ids, original_read = [], reserve.read
    monkeypatch.setattr(reserve, "read", spy_read)
    landing = building.make_landing(
        building.runs("served", "spent"),
        building.config({"series_id": "A", "source": "BLS"}),
        building.make_bls_response("A", ("2025", "M09", "1"), run_id="served"),
        building.make_quota_response("A", run_id="spent"),
        *[
            building.make_reserve_response("A", ("2025-09-01", "2"), run_id=run_id)
            for run_id in ("served", "spent")
        ],
    )
    actual = collect_rows(
        build_deliveries(landing.of_source("BLS")),
        "run_id",
        "used_source",
        "rows_fetched",
    )
    assert actual == [
        ("served", "BLS", 1),
        ("spent", "RESERVE", 1),
    ] and parsed_run_ids == ["spent"]


def test_backfill_merge_prunes_history_of_other_series(configure):
    stored_df = observations(
        **{series_id: building.make_monthly_values([1, 2, 3]) for series_id in "ABC"}
    )
    deliveries_df = observations(
        A={"2024-01-01": 0, "2024-03-01": 0}, B={"2024-03-01": 0}
    ).selectExpr("series_id", "array(struct(observation_date, value)) AS figures")
    assert collect_rows(
        prune_stored_rows(stored_df, deliveries_df), "series_id", "value"
    ) == [("A", 1), ("A", 2), ("A", 3), ("B", 3)]
    configure(BROADCAST_LIMIT_SETTING, 1)
    assert prune_stored_rows(stored_df, deliveries_df).count() == 9


def test_calendar_panel_partitions_scale_with_row_count(configure):
    configure(TASK_ROWS_SETTING, 24)
    for num_series, num_partitions in ((4, 2), (20, 10)):
        panel_df = build_calendar_panel(
            observations(
                **{
                    f"S{n}": building.make_monthly_values([1] * 12)
                    for n in range(num_series)
                }
            )
        )
        assert (
            building.get_query_plan(panel_df).count(
                f", {num_partitions}), REPARTITION_BY_NUM"
            )
            == 1
        )
        assert (panel_df.rdd.getNumPartitions(), panel_df.count()) == (
            num_partitions,
            num_series * 17,
        )


def test_streaming_upsert_does_not_cap_shuffle_partitions_at_core_count(
    spark, store, tmp_path, monkeypatch
):
    def fake_upsert(_, batch, keep_newer):
        batch_conf_values.append(batch.sparkSession.conf.get(conf_key))

    conf_key = "spark.sql.shuffle.partitions"
    batch_conf_values = []
    monkeypatch.setattr("tidegauge.streaming.observations.upsert_fetched", fake_upsert)
    make_fetched_rows({}).write.parquet(landing_dir := str(tmp_path / "landing"))
    original_value = spark.conf.get(conf_key)
    spark.conf.unset(conf_key)
    try:
        stream_upsert(
            read_file_stream(spark, landing_dir, FETCHED_ROWS),
            store,
            Progress(f"{landing_dir}-saved"),
        ).awaitTermination()
        assert batch_conf_values == [spark.conf.get(conf_key)]
    finally:
        spark.conf.set(conf_key, original_value)


def test_upserted_rows_of_a_series_stay_in_one_partition(store, monkeypatch, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    store.append_new(SERIES_CATALOG, catalog("A"))
    upserted_dfs = []
    monkeypatch.setattr(
        Transaction, "upsert", lambda _, table, rows: upserted_dfs.append(rows)
    )
    upsert_fetched(
        store,
        make_fetched_rows(
            *[
                {"observation_date": day(date_str)}
                for date_str in building.make_monthly_values([0] * 24)
            ]
        ),
    )
    partition_ids = building.collect_column(
        upserted_dfs[0].selectExpr("spark_partition_id() AS task"), "task"
    )
    assert (len(partition_ids), len(set(partition_ids))) == (24, 1)


def test_load_summary_partitions_scale_with_row_count(spark, configure):
    configure(TASK_ROWS_SETTING, 10)
    loaded_df = observations(A=building.make_monthly_values(list(range(49)))).union(
        observations(A={"2024-01-01": 7})
    )
    summary_df = update_summaries(
        create_empty_df(spark, SUMMARY_SCHEMA), loaded_df, is_merge=False
    )
    (exchange,) = [
        line
        for line in building.get_query_plan(summary_df).splitlines()
        if "Exchange" in line
    ]
    assert ", 5), REPARTITION_BY_NUM" in exchange
    expected_latest = [(day("2028-01-01"), 48), (day("2027-12-01"), 47)]
    assert collect_rows(summary_df) == [
        ("A", expected_latest, [(day("2024-01-01"), 2)], True)
    ]


def test_load_summary_plan_has_no_hash_aggregate_or_window(spark):
    rows = [
        ("A", "2024-03-01", 1),
        ("A", "2024-03-01", None),
        ("A", "2024-03-01", 3),
        ("A", "2024-02-01", None),
    ]
    rows += [("A", "2024-01-01", 5)] * 2 + [
        ("B", None, 1),
        ("B", None, 2),
        ("B", "2024-01-01", 0),
    ]
    loaded_df = building.make_df(
        OBSERVATIONS.ddl,
        [
            (series_id, date_str and day(date_str), value)
            for series_id, date_str, value in rows
        ],
    )
    summary_df = update_summaries(
        create_empty_df(spark, SUMMARY_SCHEMA), loaded_df, is_merge=False
    )
    plan = building.get_query_plan(summary_df)
    assert "Window" not in plan and " HashAggregate" not in plan
    january, february, march = (day(f"2024-0{month}-01") for month in (1, 2, 3))
    assert collect_rows(summary_df) == [
        ("A", [(march, 3), (february, None)], [(january, 2), (march, 3)], True),
        ("B", [(january, 0), (None, 2)], [], False),
    ]
