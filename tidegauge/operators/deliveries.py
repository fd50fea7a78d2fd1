"""Build the observations delivered for each run and configured series from pending runs and provider readings."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.arrays import OBSERVATION_ARRAYS, ZIPPED_OBSERVATIONS
from tidegauge.functions.dates import window_start
from tidegauge.operators.catalog import deduplicate_entries, get_valid_entries
from tidegauge.session import materialize, run_concurrently
from tidegauge.skew.groups import SkewedGroups
from tidegauge.skew.joins import join_with_fanout, join_aggregate
from tidegauge.sources.landing import Landing
from tidegauge.sources.providers.replies import ERROR, NO_RESPONSE_REASON, QUOTA
from tidegauge.sources.registry import provider

SOFT_FAILURE = "soft_failure"


def get_planned_series(landing: Landing) -> DataFrame:
    """Return the series requested by each config, keeping the first valid entry of any duplicates."""
    entries = get_valid_entries(landing.config).selectExpr(
        "config_id",
        "series_id",
        "entry_id",
        "source",
        "coalesce(nullif(source_series_id, ''), series_id) AS request_id",
    )
    planned = deduplicate_entries(entries, "config_id", "series_id")
    return (
        planned
        if landing.source is None
        else planned.filter(F.col("source") == landing.source)
    )


def build_worklist(landing: Landing, ordered: bool = False) -> DataFrame:
    """Return one row per run and configured series, with its provider, request id and start date.

    If `ordered` is set, also add `work_order`, which is computed once per config.
    """
    planned = get_planned_series(landing)
    if ordered:
        planned = with_work_order(planned, SkewedGroups(landing.config, ["config_id"]))
    runs = landing.runs.withColumn("start_date", window_start(landing.incremental_days))
    return join_with_fanout(planned, runs, "config_id", spread_by="series_id")


def with_work_order(worklist: DataFrame, groups: SkewedGroups) -> DataFrame:
    """Add a 1-based `work_order` per run or config, ordered by each provider's first appearance, then by entry."""
    source_keys = [*groups.keys, "source"]
    first_entries = worklist.groupBy(source_keys).agg(
        F.min("entry_id").alias("first_of_source")
    )
    numbered = groups.number(
        join_aggregate(worklist, first_entries, source_keys),
        ["first_of_source", "entry_id"],
    )
    return numbered.withColumn("work_order", F.col("place").cast("int")).drop(
        "place", "first_of_source"
    )


def build_deliveries(
    landing: Landing, ordered: bool = False, covered_series: DataFrame | None = None
) -> DataFrame:
    """Return the worklist with each series' result: `used_source`, `outcome`, `reason`, `figures`, `rows_fetched`.

    Once a provider's quota is exhausted in a run, that series and the provider's later ones use its fallback with the
    same request id (e.g. BLS falls back to RESERVE). An error after the switch is only a soft failure.

    Observations are filtered to the run's window and deduplicated by date, keeping the last value the provider sent,
    so row size is bounded by the number of calendar days. They are also returned as parallel `dates` (ascending) and
    `values` arrays, which are cheaper to store or shuffle.

    Run and series pairs in `covered_series` are excluded, and providers that no remaining series needs are not parsed.
    A provider needed only as a fallback is parsed only for the runs that exhausted a quota.
    """
    if covered_series is None:
        jobs = lambda: materialize(
            build_worklist(landing, ordered)
        ), lambda: _read_providers(landing, landing.sources)
        worklist, readings = run_concurrently(landing.runs.sparkSession, *jobs)
    else:
        worklist = materialize(
            build_worklist(landing, ordered).join(
                covered_series, ["run_id", "series_id"], "anti"
            )
        )
        readings = _read_providers(
            landing,
            [row.source for row in worklist.select("source").distinct().collect()],
        )
    source_readings = readings.withColumnRenamed("source", "used_source")
    routed = _with_fallback(worklist, readings, _get_fallback_sources(landing.sources))
    outcome_expr = f"coalesce(nullif(outcome, '{QUOTA}'), '{ERROR}')"
    slice_exprs = [
        f"slice({name}, array_size(dates) - in_window + 1, in_window) AS {name}"
        for name in ("dates", "values")
    ]
    return (
        join_aggregate(
            routed, source_readings, ["run_id", "used_source", "request_id"], "left"
        )
        .withColumn(
            "in_window", F.expr("array_size(filter(dates, day -> day >= start_date))")
        )
        .selectExpr(
            *worklist.columns,
            "used_source",
            "fell_back",
            f"if(fell_back AND {outcome_expr} = '{ERROR}', '{SOFT_FAILURE}', {outcome_expr}) AS outcome",
            f"if(outcome IS NULL, '{NO_RESPONSE_REASON}', reason) AS reason",
            *slice_exprs,
        )
        .withColumns(
            {
                "figures": F.expr(ZIPPED_OBSERVATIONS),
                "rows_fetched": F.expr("coalesce(array_size(dates), 0L)"),
            }
        )
    )


def _read_providers(landing: Landing, sources: Sequence[str]) -> DataFrame:
    """Read each provider in a separate job, then read the fallback providers for the runs that need them."""

    def read_provider(name: str) -> DataFrame:
        return materialize(_sort_and_deduplicate_readings(landing.readings(name)))

    primary_readings = run_concurrently(
        landing.runs.sparkSession, *[partial(read_provider, name) for name in sources]
    )
    readings = [
        reduce(
            DataFrame.unionByName,
            primary_readings or [_sort_and_deduplicate_readings(landing.readings())],
        )
    ]
    fallbacks = _get_fallback_sources(sources)
    for fallback_source in sorted(set(fallbacks.values()) - set(sources)):
        uses_fallback = F.col("source").isin(
            [name for name, target in fallbacks.items() if target == fallback_source]
        )
        over_quota_runs = (
            readings[0]
            .filter(uses_fallback & (F.col("outcome") == QUOTA))
            .select("run_id")
            .distinct()
        )
        fallback_landing = landing.of_runs(
            materialize(landing.runs.join(over_quota_runs, "run_id", "semi"))
        )
        readings.append(
            materialize(
                _sort_and_deduplicate_readings(
                    fallback_landing.readings(fallback_source)
                )
            )
        )
    return reduce(DataFrame.unionByName, readings)


def _sort_and_deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Replace `figures` with ascending `dates` and their `values`, keeping the last value sent for each date.

    Observations are sorted only if their dates are neither strictly ascending nor strictly descending.
    """
    sorted_expr = "sort_array(transform(figures, f -> struct(f.observation_date, f.item_no, f.value)))"
    is_last = "NOT f.observation_date <=> get(dated, i + 1).observation_date"
    deduplicated_expr = f"transform(array({sorted_expr}), dated -> filter(dated, (f, i) -> {is_last}))[0]"
    direction_expr = "CASE sort_array(array_distinct(dates)) WHEN dates THEN 1 WHEN reverse(dates) THEN -1 END"
    sort_template = "CASE direction WHEN 1 THEN {0} WHEN -1 THEN reverse({0}) ELSE sorted.{1} END AS {0}"
    base_cols = ["run_id", "source", "request_id", "outcome", "reason"]
    return (
        readings.selectExpr(*base_cols, "figures", *OBSERVATION_ARRAYS)
        .withColumn("direction", F.expr(direction_expr))
        .withColumn(
            "sorted", F.expr(f"if(direction IS NULL, {deduplicated_expr}, NULL)")
        )
        .selectExpr(
            *base_cols,
            sort_template.format("dates", "observation_date"),
            sort_template.format("values", "value"),
        )
    )


def _get_fallback_sources(sources: Sequence[str]) -> dict[str, str]:
    return {
        name: provider(name).fallback for name in sources if provider(name).fallback
    }


def _with_fallback(
    worklist: DataFrame, readings: DataFrame, fallbacks: dict[str, str]
) -> DataFrame:
    source = F.col("source")
    fallback_source = F.coalesce(
        *[F.when(source == name, target) for name, target in fallbacks.items()], source
    )
    quota_errors = readings.filter(
        source.isin(*fallbacks) & (F.col("outcome") == QUOTA)
    )
    switch_points = (
        join_aggregate(
            worklist, quota_errors, ["run_id", "source", "request_id"], "semi"
        )
        .groupBy("run_id", "source")
        .agg(F.min("entry_id").alias("switch_at"))
    )
    return (
        join_aggregate(worklist, switch_points, ["run_id", "source"], "left")
        .withColumn("fell_back", F.expr("coalesce(entry_id >= switch_at, false)"))
        .withColumn(
            "used_source", F.when(F.col("fell_back"), fallback_source).otherwise(source)
        )
    )


def explode_deliveries(deliveries: DataFrame) -> DataFrame:
    """Explode deliveries to one row per run, configured series and date. One request can feed several series."""
    return deliveries.select(
        "run_id", "started_at", "series_id", F.inline("figures"), "used_source"
    )


def with_write_stats(deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add write statistics to each delivery: `in_catalog`, `frequency`, `rows_processed` and `failed`.

    Observations of a series that is not in the catalog are rejected. A series that fell back is never marked failed.
    """
    is_rejected = "NOT in_catalog AND rows_fetched > 0"
    return (
        deliveries.join(
            catalog.selectExpr("series_id", "frequency", "true AS in_catalog"),
            "series_id",
            "left",
        )
        .fillna(False, ["in_catalog"])
        .withColumns(
            {
                "rows_processed": F.expr("if(in_catalog, rows_fetched, 0)"),
                "failed": F.expr(
                    f"NOT fell_back AND (outcome = '{ERROR}' OR ({is_rejected}))"
                ),
                "reason": F.expr(
                    f"if({is_rejected}, 'series is not in the catalog', reason)"
                ),
            }
        )
    )
