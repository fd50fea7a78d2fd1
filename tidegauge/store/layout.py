"""Partition layout of stored tables: by write ID, period and hash bucket."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.store.tables import Table

WRITE = "write_id"
PERIOD = "part"
BUCKET = "bucket"

# Mistyped dates and projections outside this range are clamped to the first or last period.
FIRST_YEAR, LAST_YEAR = 1900, 2100

# Earlier years have few observations and are rarely revised, so they are partitioned by decade.
FIRST_YEARLY_PARTITION = 2015

FILE_BYTES_SETTING = "spark.tidegauge.store.fileBytes"
DEFAULT_FILE_BYTES = 128 * 2**20

# Approximate compressed cell size, used to size a load before it is written. Compaction uses actual file sizes.
BYTES_PER_CELL = 4


def period_expr(table: Table, time_expr: str | None = None) -> str:
    """Build the SQL expression for the period of a row, or of `time_expr`. Periods never decrease over time."""
    if not table.dated_by:
        return "int(0)"
    if not table.yearly:
        return month_period_expr(time_expr or table.dated_by)
    year = f"least(greatest(year({time_expr or table.dated_by}), {FIRST_YEAR}), {LAST_YEAR})"
    return f"if({year} < {FIRST_YEARLY_PARTITION}, {year} - {year} % 10, {year})"


def count_rows_by_period(table: Table, df: DataFrame) -> dict[int, int]:
    """Count rows per period. The result is safe to collect because the number of calendar periods is bounded."""
    return dict(df.groupBy(F.expr(period_expr(table))).count().collect())


def month_period_expr(time_expr: str) -> str:
    """Build the SQL expression for a monthly period (yyyyMM)."""
    return f"coalesce(year({time_expr}) * 100 + month({time_expr}), 0)"


def bucket_expr(table: Table, num_buckets: int) -> str:
    """Build the SQL expression that hashes a row into one of `num_buckets` buckets."""
    return (
        f"int(pmod(xxhash64({table.bucketed_by}), {num_buckets}))"
        if num_buckets > 1
        else "int(0)"
    )


def get_target_file_bytes(spark: SparkSession) -> int:
    """Return the target maximum size, in bytes, of one bucket within a period."""
    return int(spark.conf.get(FILE_BYTES_SETTING, str(DEFAULT_FILE_BYTES)))


def compute_num_buckets(period_bytes: float, file_bytes: int) -> int:
    """Compute a period's bucket count, rounded up to a power of two so it only changes as the data doubles."""
    if file_bytes < 1:
        raise ValueError("A file needs a positive size.")
    return 2 ** math.ceil(math.log2(max(period_bytes / file_bytes, 1)))


def estimate_num_buckets(table: Table, df: DataFrame) -> int:
    """Estimate the bucket count from the average period size in `df`."""
    row_counts = count_rows_by_period(table, df)
    cells_per_period = (
        len(table.schema) * sum(row_counts.values()) / max(len(row_counts), 1)
    )
    return compute_num_buckets(
        BYTES_PER_CELL * cells_per_period, get_target_file_bytes(df.sparkSession)
    )
