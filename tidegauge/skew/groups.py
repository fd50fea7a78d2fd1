"""Skew-aware ordering and aggregation within groups.

A window function processes each group in a single task. That is fine for a series in the observations table,
which has at most one row per calendar day. Duplicates of a fetched observation, findings per run and alerts
per config are unbounded, so order-dependent operations on those use this module.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.session import materialize
from tidegauge.skew.joins import KeySet

GROUP_LIMIT_SETTING = "spark.tidegauge.maxGroupRows"
DEFAULT_GROUP_LIMIT = 1_000_000

TASK_ROWS_SETTING = "spark.tidegauge.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Tasks with fewer rows are not worth the overhead, even when cores are idle.
_MIN_TASK_ROWS = 20_000

SortOrder = Sequence[Column | str]
ReduceFn = Callable[[DataFrame], DataFrame]


def group_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Estimate the task count from a row count. Spark uses compressed size, a poor proxy for memory usage."""
    required_tasks = math.ceil(
        rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(
        required_tasks,
        min(spark.sparkContext.defaultParallelism, rows // _MIN_TASK_ROWS),
        2,
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies row number limits of up to 1,000 before the shuffle, so each input partition
    emits at most `n` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by `order_by`, using partial aggregation before the shuffle."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *value_cols)).alias("last"))
        .select(*keys, "last.*")
    )


def reduce_by_group(
    rows: DataFrame,
    key: str,
    reduce_fn: ReduceFn,
    size_expr: str = "1",
    if_oversized: ReduceFn | None = None,
) -> DataFrame:
    """Repartition once by `key` and apply `reduce_fn`, whose aggregates and windows must not span groups.

    The partition count is derived from the row count, weighted by the SQL expression `size_expr`. Each group is
    colocated, so this and later shuffles compress well. Oversized groups skip the repartition and rely on the
    shuffles in `reduce_fn`. Pass `if_oversized` to handle them if `reduce_fn` would send a whole group to one task.
    """
    spark, key_col = rows.sparkSession, F.col(key)
    group_sizes = rows.groupBy(key).agg(F.sum(F.expr(size_expr)).alias("size"))
    total_size, max_size = group_sizes.selectExpr(
        "zeroifnull(sum(size))", "zeroifnull(max(size))"
    ).first()
    num_partitions = estimate_num_tasks(spark, total_size)
    if max_size <= group_limit(spark):
        return reduce_fn(rows.repartition(num_partitions, key))
    oversized_keys = KeySet(
        materialize(group_sizes.filter(f"size > {group_limit(spark)}").select(key))
    )
    regular_df = oversized_keys.others(rows, key_col).repartition(num_partitions, key)
    return reduce_fn(regular_df).unionByName(
        (if_oversized or reduce_fn)(oversized_keys.matching(rows, key_col))
    )


def sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group as `place`, plus optional lag and lead columns.

    Columns in `previous` are added as previous_<name> (lag), and those in `following` as following_<name> (lead).
    With `spread`, groups are split across tasks at the cost of a checkpoint and a second shuffle.
    """
    lag_specs = {f"previous_{name}": (name, 1) for name in previous}
    lag_specs |= {f"following_{name}": (name, -1) for name in following}
    if spread:
        return _sequence_by_range_partition(df, keys, order_by, lag_specs)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    lag_cols = {
        alias: F.lag(name, offset).over(window)
        for alias, (name, offset) in lag_specs.items()
    }
    return df.withColumns(
        {"place": F.row_number().over(window).cast("bigint"), **lag_cols}
    )


class SkewedGroups:
    """Identifies groups that are too large for one task so they can be processed separately.

    Group sizes are computed once, at construction. The instance can be reused for any DataFrame derived
    from the same table, provided its groups are not much larger.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], limit: int | None = None):
        self.keys = list(keys)
        # Grouping by hash keeps shuffle rows small. A collision only causes a small group to be treated as oversized.
        self._hash = F.xxhash64(*keys)
        group_sizes = rows.groupBy(self._hash.alias("group_hash")).count()
        oversized_hashes = group_sizes.filter(
            f"count > {limit or group_limit(rows.sparkSession)}"
        ).select("group_hash")
        self._oversized = KeySet(materialize(oversized_hashes))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """The rows of ordinary groups, and those of oversized groups, or None if no group is oversized."""
        if not self._oversized.size:
            return df, None
        return self._oversized.others(df, self._hash), self._oversized.matching(
            df, self._hash
        )

    def number(self, df: DataFrame, order_by: SortOrder) -> DataFrame:
        """Add a 1-based row number within each group as `place`, splitting only oversized groups across tasks."""
        regular_df, oversized_df = self.split(df)
        numbered_df = sequence(regular_df, self.keys, order_by)
        if oversized_df is None:
            return numbered_df
        return numbered_df.unionByName(
            sequence(oversized_df, self.keys, order_by, spread=True)
        )


def _sequence_by_range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    lag_specs: dict[str, tuple[str, int]],
) -> DataFrame:
    """Range-partition with a global sort, then carry row numbers and lag/lead values across partition boundaries."""
    # Range boundaries can change between evaluations, so checkpoint before relying on them.
    helper_cols = {
        "_group": F.struct(*keys),
        "_slice": F.spark_partition_id(),
        "_at": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(helper_cols))

    cross_partition_window = Window.partitionBy("_group").orderBy("_slice")
    local_window = Window.partitionBy("_group", "_slice").orderBy("_at")
    local_row_number = F.row_number().over(local_window)
    partition_aggs = [F.count("*").alias("_size")]
    boundary_cols = {
        "_rows_before": F.sum("_size").over(cross_partition_window) - F.col("_size")
    }
    output_cols = {"place": F.col("_rows_before") + local_row_number}
    for alias, (name, offset) in lag_specs.items():
        partition_aggs.append(
            (F.max_by if offset > 0 else F.min_by)(name, "_at").alias(alias)
        )
        boundary_cols[alias] = F.lag(alias, offset).over(cross_partition_window)
        is_boundary_row = local_row_number == (1 if offset > 0 else F.col("_size"))
        output_cols[alias] = F.when(is_boundary_row, F.col(alias)).otherwise(
            F.lag(name, offset).over(local_window)
        )

    boundaries_df = (
        sorted_df.groupBy("_group", "_slice")
        .agg(*partition_aggs)
        .withColumns(boundary_cols)
    )
    return (
        sorted_df.join(boundaries_df, ["_group", "_slice"])
        .withColumns(output_cols)
        .select(*df.columns, *output_cols)
    )
