"""Join utilities that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_SETTING = "spark.tidegauge.maxBroadcastKeys"
DEFAULT_BROADCAST_LIMIT = 1_000_000

# Maximum number of string keys inlined in an IN filter, which enables partition pruning and row group skipping.
LISTED_KEYS = 200

# Number of salt buckets across which the rows of one key are distributed.
NUM_SALTS = 64

_NOOP_COALESCE_PARTITIONS = 2**24


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of keys to broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def hash_salt(columns: Sequence[str]) -> Column:
    """Derive a deterministic salt from `columns`, so task retries produce the same value."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS))


def explode_salts() -> Column:
    """Return an expression that replicates each row once per salt value."""
    return F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")


class KeySet:
    """A single-column DataFrame of distinct keys, used to filter a large table.

    Keys are counted at construction. Small sets are broadcast to avoid shuffling the table, and larger sets
    use a salted join. Very small sets of strings are matched with an IN filter instead of a join.
    """

    def __init__(self, values: DataFrame):
        self.size = values.count()
        self._values = values.toDF("_key")
        self._limit = broadcast_limit(values.sparkSession)

    def matching(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._listed:
            return df.filter(key.isin(self._listed))
        return self._filter(df, key, "semi") if self.size else df.limit(0)

    def others(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._filter(df, key, "anti") if self.size else df

    @cached_property
    def _listed(self) -> list[str]:
        can_inline = 0 < self.size <= min(
            LISTED_KEYS, self._limit
        ) and self._values.dtypes == [("_key", "string")]
        return [value for (value,) in self._values.collect()] if can_inline else []

    def _filter(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        join_condition = key == F.col("_key")
        if self.size <= self._limit:
            return df.join(F.broadcast(self._values), join_condition, how)
        salted_keys = self._values.withColumn("_salt", explode_salts())
        return df.join(
            salted_keys, join_condition & (hash_salt(df.columns) == F.col("_salt")), how
        )


def clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op coalesce, leaving the partitions unchanged.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and no
    downstream operator depends on the join's partitioning.
    """
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping keys while allowing AQE to split skewed partitions.

    The aggregate is shuffled separately. This also gives Spark its actual size, so a small aggregate is broadcast.
    """
    return df.join(clear_output_partitioning(agg_df), list(keys), how)


def join_with_fanout(
    df: DataFrame, fanout_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join `df` to a table that has one large row, or many rows, per key.

    AQE detects skew from a join's input size, but here the skew is in the output. `df` is therefore
    salted, and each row of `fanout_df` is replicated only for the salts that occur with its key.
    """
    salted_df = df.withColumn("_salt", hash_salt([spread_by]))
    replicated_df = salted_df.select(key, "_salt").distinct().join(fanout_df, key)
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def repartition_before_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out. Spark would otherwise coalesce the small input into too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
