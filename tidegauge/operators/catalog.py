"""Config entry and catalog operations: validation, seeding, filtering and drift detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.dates import timestamp_ntz_literal
from tidegauge.functions.parsing import to_upper_code
from tidegauge.schemas import BLS, RESERVE
from tidegauge.skew.joins import join_aggregate
from tidegauge.sources.registry import get_source_names

REQUIRED_FIELDS = (
    "series_id",
    "title",
    "units",
    "frequency",
    "seasonal_adjustment",
    "tier",
)
COMPARED_FIELDS = (
    "title",
    "units",
    "frequency",
    "seasonal_adjustment",
    "tier",
    "source",
)

_SOURCE_EXPR = to_upper_code(f"coalesce(source, '{RESERVE}')")

# Conditions that are reported for review but do not block ingestion of an entry.
WARNING_CONDITIONS = {
    "duplicate_series_id": "is_repeated",
    "alias_without_source_id": (
        f"{_SOURCE_EXPR} = '{BLS}' AND endswith(series_id, '_{BLS}') AND coalesce(source_series_id, '') = ''"
    ),
}


def get_invalid_conditions() -> dict[str, str]:
    """Return the SQL predicates that mark a config entry as invalid, based on the currently registered providers.

    The predicates never evaluate to null.
    """
    return {
        **{f"missing_{field}": f"{field} IS NULL" for field in REQUIRED_FIELDS},
        "bad_tier": r"tier IS NOT NULL AND tier NOT RLIKE r'^[0-9]{1,9}\z'",
        "unknown_source": f"{_SOURCE_EXPR} NOT IN {get_source_names()}",
    }


def get_valid_entries(config: DataFrame) -> DataFrame:
    """Return valid config entries with the tier cast to int, the source upper-cased and defaults applied."""
    return config.filter(f"NOT ({_invalid_predicate()})").withColumns(
        {
            "tier": F.expr("try_cast(tier AS int)"),
            "source": F.expr(_SOURCE_EXPR),
            "description": F.expr("coalesce(description, '')"),
        }
    )


def get_invalid_entries(config: DataFrame) -> DataFrame:
    """Return the raw entries rejected by `get_valid_entries`, with their failed checks listed in `problems`."""
    return config.filter(_invalid_predicate()).withColumn(
        "problems", _matching_condition_names(get_invalid_conditions())
    )


def count_entries(config: DataFrame) -> DataFrame:
    """Return one row with the counts of `valid` and `invalid` entries."""
    return config.selectExpr(
        f"count_if(NOT ({_invalid_predicate()})) AS valid",
        f"count_if({_invalid_predicate()}) AS invalid",
    )


def find_catalog_violations(config: DataFrame) -> DataFrame:
    """Return one row per entry and violated rule, covering both errors and warnings."""
    duplicates = (
        config.groupBy("config_id", "series_id")
        .agg(F.expr("count(*) > 1 AS is_repeated"))
        .filter("is_repeated")
    )
    violation = F.explode(
        _matching_condition_names(get_invalid_conditions() | WARNING_CONDITIONS)
    )
    return join_aggregate(
        config, duplicates, ["config_id", "series_id"], "left"
    ).select("entry_id", violation.alias("violation"), "config_id", "series_id")


def deduplicate_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate entries on `keys`, keeping the first in file order (lowest `entry_id`)."""
    non_key_struct = F.struct(*[name for name in entries.columns if name not in keys])
    return (
        entries.groupBy(*keys)
        .agg(F.min_by(non_key_struct, "entry_id").alias("first"))
        .select(*keys, "first.*")
    )


def get_tracked_series(config: DataFrame) -> DataFrame:
    """Return the distinct (config_id, series_id) pairs that have a valid entry."""
    return get_valid_entries(config).select("config_id", "series_id").distinct()


def default_category(tier: Column) -> Column:
    """Derive the fallback category from the tier, for entries that do not specify one."""
    return (
        F.when(tier == 1, "core")
        .when(tier == 2, "extended")
        .otherwise(F.format_string("tier_%d", tier))
    )


def get_unseeded_series(
    config: DataFrame, catalog: DataFrame, created_at: datetime
) -> DataFrame:
    """Build catalog rows for configured series missing from the catalog, using each one's first valid entry."""
    missing_entries = deduplicate_entries(get_valid_entries(config), "series_id").join(
        catalog, "series_id", "anti"
    )
    return missing_entries.select(
        "series_id",
        "title",
        F.coalesce("category", default_category(F.col("tier"))).alias("category"),
        "frequency",
        "units",
        "seasonal_adjustment",
        "tier",
        "source",
        F.col("description").alias("notes"),
        timestamp_ntz_literal(created_at).alias("created_at"),
    )


def filter_catalog(
    catalog: DataFrame,
    source: str | None = None,
    tier: int | None = None,
    series_id: str | None = None,
) -> DataFrame:
    """Return the series matching all given filters, with a display `label`. `source` is case-insensitive."""
    if source is not None:
        catalog = catalog.filter(F.expr(to_upper_code("source")) == source.upper())
    if tier is not None:
        catalog = catalog.filter(F.col("tier") == tier)
    if series_id is not None:
        catalog = catalog.filter(F.col("series_id") == series_id)
    return catalog.withColumn("label", F.concat_ws(" - ", "series_id", "title"))


def count_catalog_facets(catalog: DataFrame) -> DataFrame:
    """Count series per stored source value and per tier."""
    return (
        catalog.selectExpr("source", "cast(tier AS string) AS tier")
        .unpivot([], ["source", "tier"], "facet", "facet_value")
        .filter("facet_value IS NOT NULL")
        .groupBy("facet", "facet_value")
        .agg(F.count("*").alias("series_count"))
    )


def detect_catalog_drift(config: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return series that exist only in the config, only in the catalog, or in both with different metadata.

    Seeding is insert-only, so changed or retired series must be fixed manually.
    """
    fields = F.struct(*COMPARED_FIELDS)
    entries = get_valid_entries(config).select(
        "series_id", "entry_id", fields.alias("configured")
    )
    stored = catalog.withColumn("source", F.expr(to_upper_code("source"))).select(
        "series_id", fields.alias("stored")
    )
    drift_expr = "CASE WHEN stored IS NULL THEN 'not_seeded' WHEN configured IS NULL THEN 'not_configured' END"
    diff_conditions = {
        name: f"drift IS NULL AND NOT configured.{name} <=> stored.{name}"
        for name in COMPARED_FIELDS
    }
    return (
        deduplicate_entries(entries, "series_id")
        .join(stored, "series_id", "full")
        .withColumn("drift", F.expr(drift_expr))
        .select(
            "series_id",
            "drift",
            _matching_condition_names(diff_conditions).alias("changed_fields"),
        )
        .filter("drift IS NOT NULL OR size(changed_fields) > 0")
        .fillna("changed", ["drift"])
    )


def _invalid_predicate() -> str:
    return " OR ".join(
        f"({condition})" for condition in get_invalid_conditions().values()
    )


def _matching_condition_names(conditions: dict[str, str]) -> Column:
    return F.array_compact(
        F.array(
            *[F.when(F.expr(condition), name) for name, condition in conditions.items()]
        )
    )
