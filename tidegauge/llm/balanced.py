"""Skew-resistant lookup join and prefix scan, for data where one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.session import materialize, get_checkpoint_dir

BROADCAST_BYTES_SETTING = "spark.tidegauge.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Like `materialize`, but clean up upstream shuffle files immediately instead of at a later garbage collection."""
    get_checkpoint_dir(df.sparkSession)
    copy_df = df.toDF(*df.columns)
    checkpointed_df = copy_df.checkpoint()
    copy_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join `df` to a materialized lookup table with one row per key. The join is null-safe.

    The lookup table's size is measured first. A small table is broadcast, which avoids shuffling `df`. Otherwise
    `df` is salted by `salt_by`, and each lookup row is replicated only to the salts that occur with its key.
    """
    conf = df.sparkSession.conf
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    df = df.withColumn("_key", F.struct(key))
    lookup_df = lookup_df.withColumn("_key", F.struct(key)).drop(key)
    if size_bytes <= broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup_df), "_key", "left").drop("_key")
    salted_df = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_by), int(conf.get("spark.sql.shuffle.partitions"))),
    )
    replicated_df = salted_df.select("_key", "_salt").distinct().join(lookup_df, "_key")
    return salted_df.join(replicated_df, ["_key", "_salt"], "left").drop(
        "_key", "_salt"
    )


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **scans: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. They are null for a group's first row.

    Each scan pairs an aggregate that can merge its own partial results, such as `sum` or `max`, with the value to
    aggregate. A range sort splits the groups into evenly sized partitions. Only the partition totals are scanned
    across a group, and each partition then starts from a seed row holding the total of the preceding partitions.
    """
    helper_cols = {
        "_group": F.struct(F.lit(0), *keys),
        "_slice": F.spark_partition_id(),
        "_at": F.monotonically_increasing_id(),
    }
    value_cols = {name: value for name, (_, value) in scans.items()}
    # Range partition boundaries vary between evaluations, so materialize the sort before relying on them.
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(helper_cols | value_cols)
    )

    def build_running_aggs(
        partition_cols: list[str], order_col: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window) for name, (agg_func, _) in scans.items()
        }

    totals = [agg_func(name).alias(name) for name, (agg_func, _) in scans.items()]
    seeds_df = (
        sorted_df.groupBy("_group", "_slice")
        .agg(*totals)
        .withColumns(build_running_aggs(["_group"], "_slice"))
    )
    seeded_df = sorted_df.unionByName(
        seeds_df.withColumn("_at", F.lit(-1)), allowMissingColumns=True
    )
    return (
        seeded_df.withColumns(build_running_aggs(["_group", "_slice"], "_at"))
        .filter("_at >= 0")
        .drop(*helper_cols)
    )
