"""Document schema shared by all operators: `doc_id`, `text` and, for some operators, `source`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the tokens separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def wrap_rows(docs: DataFrame, **derived: Column) -> DataFrame:
    """Nest the input columns in a `row` struct alongside the derived columns, to avoid name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in derived.items()]
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 2 MB, unless the session already configures a limit.

    Processing a batch needs tens of times its size in memory. A document over the limit gets its own batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
