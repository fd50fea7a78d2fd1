"""Read hand-written YAML files as the `series_config` and `alert_rules` tables. Requires PyYAML on executors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import schemas
from tidegauge.paths import path_exists
from tidegauge.session import materialize
from tidegauge.skew.groups import sequence
from tidegauge.sources.tables import create_empty_df

SERIES_SETTINGS_SCHEMA = """
    series_id string, source_series_id string, title string, units string, frequency string,
    seasonal_adjustment string, tier string, source string, description string, category string
"""


def read_series_config(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries under `series:` from a file or folder, numbered by file name and position.

    A file's config_id is the numeric prefix of its name, as in `12-prices.yaml`, falling back to a hash of
    the name.
    """
    numeric_prefix = F.expr("try_cast(regexp_substr(file_name, '^[0-9]+') AS bigint)")
    config_id = F.coalesce(numeric_prefix, F.xxhash64("file_name"))
    return _read_items(spark, path, "series", SERIES_SETTINGS_SCHEMA).select(
        F.col("place").alias("entry_id"), config_id.alias("config_id"), "item.*"
    )


def read_alert_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries under `rules:`, numbered by position. Return an empty DataFrame if the file is missing."""
    if not path_exists(spark, path):
        return create_empty_df(spark, schemas.ALERT_RULES)
    return _read_items(spark, path, "rules", schemas.RULE_SETTINGS).selectExpr(
        "place AS rule_id", "item.*"
    )


def _read_items(spark: SparkSession, path: str, section: str, schema: str) -> DataFrame:
    """Read the list under a top-level key from every file. Each file is parsed by the task that reads it."""

    @F.udf("string", useArrow=True)
    def section_as_json(text: str) -> str:
        import json

        import yaml

        return json.dumps((yaml.safe_load(text) or {}).get(section) or [], default=str)

    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.{yaml,yml}")
    items = F.from_json(
        section_as_json("value"), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    items_df = materialize(
        files_df.select(
            F.lit(section).alias("section"),
            "_metadata.file_name",
            F.posexplode(items).alias("position", "item"),
        )
    )
    return sequence(items_df, ["section"], ["file_name", "position"], spread=True)
