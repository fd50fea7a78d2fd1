"""Cross-series comparisons: pairwise correlations within a config, and reconciliation of aliases with their origins."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.arrays import evaluate_once
from tidegauge.functions.dates import month_number
from tidegauge.operators.catalog import get_tracked_series, get_valid_entries
from tidegauge.operators.series import filter_date_range, get_period_end_values
from tidegauge.session import materialize
from tidegauge.skew.joins import join_aggregate, repartition_before_fanout

# Approximate number of series along each side of a tile in a config's correlation matrix.
TILE_SIZE = 64


def compute_indicator_correlations(
    observations: DataFrame,
    config: DataFrame,
    since: date,
    min_months: int = 24,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of monthly values for every pair of series tracked by the same config.

    The result is each config's correlation matrix, so it grows quadratically with config size. Series with too
    few months are filtered out before pairing. The correlation is null if either series is constant.
    """
    tracked = get_tracked_series(config)
    history = filter_date_range(observations, since).join(
        tracked.select("series_id").distinct(), "series_id", "semi"
    )
    vectors = materialize(_build_monthly_vectors(history, since, min_months))
    pairs = _build_tiled_pairs(
        tracked.join(vectors, "series_id", "semi"), tile_side
    ).distinct()
    paired_vectors = (
        repartition_before_fanout(pairs)
        .join(vectors.toDF("series_a", "a"), "series_a")
        .join(vectors.toDF("series_b", "b"), "series_b")
    )
    overlap_expr = (
        "filter(arrays_zip(a, b), month -> month.a IS NOT NULL AND month.b IS NOT NULL)"
    )
    # Subtract the values of the first overlapping month to avoid losing precision on large values.
    x = "(month.a - shared[0].a)"
    y = "(month.b - shared[0].b)"
    terms = {"x": x, "y": y, "xx": f"{x} * {x}", "yy": f"{y} * {y}", "xy": f"{x} * {y}"}
    initial_sums = ", ".join(f"0D AS {name}" for name in terms)
    updated_sums = ", ".join(
        f"so_far.{name} + {term} AS {name}" for name, term in terms.items()
    )
    sums_expr = f"aggregate(shared, struct({initial_sums}), (so_far, month) -> struct({updated_sums}))"
    correlation_expr = "try_divide(xy - x * y / months, sqrt(xx - x * x / months) * sqrt(yy - y * y / months))"
    return (
        paired_vectors.selectExpr(
            "series_a", "series_b", f"{evaluate_once(overlap_expr)} AS shared"
        )
        .filter(F.size("shared") >= max(min_months, 1))
        .selectExpr(
            "series_a",
            "series_b",
            "bigint(size(shared)) AS months",
            f"inline(array({sums_expr}))",
        )
        .selectExpr(
            "series_a", "series_b", "months", f"{correlation_expr} AS correlation"
        )
    )


def _build_monthly_vectors(
    history: DataFrame, since: date, min_months: int
) -> DataFrame:
    """Build one array per series, indexed by month offset from `since`, with nulls for missing months."""
    window = Window.partitionBy("series_id").orderBy("month")
    gap_months = F.col("month") - F.lag("month", default=-1).over(window) - 1
    padded_value = F.array_append(
        F.array_repeat(F.lit(None).cast("double"), gap_months), F.col("figure")
    )
    return (
        get_period_end_values(history, "month")
        .withColumn("month", month_number("period_start") - month_number(F.lit(since)))
        .withColumn("stretch", padded_value)
        .groupBy("series_id")
        .agg(F.sort_array(F.collect_list(F.struct("month", "stretch"))).alias("months"))
        .filter(F.size("months") >= min_months)
        .select("series_id", F.flatten("months.stretch").alias("figures"))
    )


def _build_tiled_pairs(config_series: DataFrame, tile_side: int) -> DataFrame:
    """Generate each config's series pairs with a tiled self-join, which spreads a large config across many tasks."""
    bucket_counts = config_series.groupBy("config_id").agg(
        F.ceil(F.count("*") / tile_side).alias("bands")
    )
    bucketed = join_aggregate(config_series, bucket_counts, ["config_id"]).selectExpr(
        "config_id",
        "series_id",
        "pmod(xxhash64(series_id), bands)",
        "explode(sequence(0, bands - 1))",
    )
    left = bucketed.toDF("config_id", "series_a", "tile_row", "tile_column")
    right = bucketed.toDF("config_id", "series_b", "tile_column", "tile_row")
    return (
        left.join(right, ["config_id", "tile_row", "tile_column"])
        .filter("series_a < series_b")
        .select("series_a", "series_b")
    )


def reconcile_aliases(
    config: DataFrame, catalog: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compare each alias, date by date, with the catalog series referenced by its `source_series_id`."""
    pairs = (
        get_valid_entries(config)
        .selectExpr("series_id AS alias_id", "source_series_id AS origin_id")
        .filter("alias_id != origin_id")
        .distinct()
        .join(catalog.selectExpr("series_id AS origin_id"), "origin_id", "semi")
    )
    aliases = observations.selectExpr(
        "series_id AS alias_id", "observation_date", "value AS alias_value"
    )
    origins = observations.selectExpr(
        "series_id AS origin_id",
        "observation_date",
        "value AS origin_value",
        "true AS shared",
    ).join(pairs.select("origin_id").distinct(), "origin_id", "semi")
    # Count each origin's rows once instead of replicating them for every alias.
    origin_counts = origins.groupBy("origin_id").agg(F.count("*").alias("origin_dates"))
    pair_stats = (
        pairs.join(aliases, "alias_id")
        .join(origins, ["origin_id", "observation_date"], "left")
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy("alias_id", "origin_id")
        .agg(
            F.count("observation_date").alias("alias_dates"),
            F.count("shared").alias("dates_both"),
            F.expr(
                "count_if(shared AND NOT alias_value <=> origin_value) AS dates_differing"
            ),
            F.expr("max(abs(alias_value - origin_value)) AS max_abs_diff"),
        )
    )
    return join_aggregate(pair_stats, origin_counts, ["origin_id"], "left").selectExpr(
        "alias_id",
        "origin_id",
        "dates_both",
        "alias_dates - dates_both AS dates_alias_only",
        "coalesce(origin_dates, 0) - dates_both AS dates_origin_only",
        "dates_differing",
        "max_abs_diff",
    )
