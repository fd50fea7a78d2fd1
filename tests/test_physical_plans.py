"""Physical plan checks for the properties that let queries scale to much larger data volumes."""

import re

import pytest
from pyspark.sql import functions as F

from tests import building
from tests.building import get_query_plan
from tidegauge.operators import deliveries as operators
from tidegauge.queries import (
    alerts,
    analysis,
    deliveries,
    providers,
    quality,
    rules,
    runs,
    series,
)
from tidegauge.queries.snapshot import load_landing
from tidegauge.sources.landing import Landing
from tidegauge.sources.tables import Tables


@pytest.mark.parametrize(
    "query",
    [
        deliveries.run_observations,
        rules.evaluate_rules,
        alerts.alert_cooldown,
        series.executive_summary,
        series.pct_change,
        analysis.indicator_correlations,
        analysis.smoothing_forecast,
        runs.series_ingest_reliability,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, data_dir, query, materialized_plans
):
    plans = get_query_plan(query(spark, data_dir)) + "".join(materialized_plans)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plans)


@pytest.mark.parametrize(
    "query", [series.rolling_avg, series.yoy_change, analysis.spike_detection]
)
def test_series_windows_share_one_shuffle_and_one_sort(spark, data_dir, query):
    plan = get_query_plan(query(spark, data_dir))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        series.latest_values,
        runs.recent_runs,
        runs.dq_run_report,
        quality.dq_duplicates,
        alerts.digest_top_alerts,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query", [providers.response_outcomes, deliveries.run_observations]
)
def test_response_body_is_parsed_once(spark, data_dir, query, materialized_plans):
    plans = get_query_plan(query(spark, data_dir)) + "".join(materialized_plans)
    conditional_parse_count = plans.count("AND exists(array(from_json")
    assert plans.count("from_json") - conditional_parse_count == 4


def test_small_run_id_filter_is_pushed_down_to_responses_scan(
    spark, data_dir, materialized_plans
):
    landing = load_landing(spark, data_dir)
    operators.build_deliveries(landing.of_runs(landing.runs.limit(2)))
    scans = re.findall(
        r"responses\.parquet.*PushedFilters: .*", "".join(materialized_plans)
    )
    assert len(scans) == 4 and all("In(run_id" in scan for scan in scans)


def test_run_filter_prunes_landing_partitions(spark, tmp_path):
    responses_df = building.responses(
        *[
            building.make_reserve_response("A", run_id=run_id)
            for run_id in ("007", "008")
        ]
    )
    responses_df.write.partitionBy("run_id").parquet(
        str(tmp_path / "responses.parquet")
    )
    building.corrupt_files(tmp_path.glob("*/run_id=008/*.parquet"))
    landing = Landing(
        building.runs(),
        building.config(),
        Tables(spark, tmp_path).responses,
        building.mapping(),
    )
    assert building.collect_column(
        landing.of_runs(building.runs("007")).readings("RESERVE"), "run_id"
    ) == ["007"]


def test_worklist_for_large_config_has_no_partition_skew(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    landing = building.make_landing(
        building.runs(*map(str, range(20))), building.config(*map(str, range(200)))
    )
    partition_sizes = building.collect_column(
        operators.build_worklist(landing).groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1200


def test_scan_uses_date_predicate_pushdown_and_column_pruning(
    spark, data_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_query_plan(series.series_stats(spark, data_dir))
    assert "GreaterThanOrEqual(observation_date,2015-09-30)" in plan
    assert "load_timestamp" not in plan
