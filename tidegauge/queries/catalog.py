"""Queries on the config files and the stored catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import catalog
from tidegauge.plans import setup
from tidegauge.queries.snapshot import NOW, create_scratch_store
from tidegauge.schemas import BLS
from tidegauge.sources.tables import Tables
from tidegauge.store.tables import SERIES_CATALOG

logger = logging.getLogger(__name__)

VALID_ENTRIES = """(
    SELECT * REPLACE (TRY_CAST(tier AS INTEGER) AS tier, upper(coalesce(source, 'RESERVE')) AS source,
                      coalesce(description, '') AS description)
    FROM series_config
    WHERE series_id IS NOT NULL AND title IS NOT NULL AND units IS NOT NULL AND frequency IS NOT NULL
      AND seasonal_adjustment IS NOT NULL AND regexp_full_match(tier, '[0-9]{1,9}')
      AND upper(coalesce(source, 'RESERVE')) IN ('RESERVE', 'BLS', 'TREASURY', 'CENSUS')
)"""
TRACKED_SERIES = f"(SELECT DISTINCT config_id, series_id FROM {VALID_ENTRIES})"
FIRST_ENTRIES = f"(SELECT * FROM {VALID_ENTRIES} QUALIFY entry_id = min(entry_id) OVER (PARTITION BY series_id))"


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid config entries with types cast and defaults applied. Log a warning if any are invalid."""
    config_df = Tables(spark, data_dir).series_config
    if invalid_count := catalog.count_entries(config_df).first().invalid:
        logger.warning(
            "%d config entries are invalid and left out; invalid_entries lists them.",
            invalid_count,
        )
    return catalog.get_valid_entries(config_df).drop("category")


CATALOG_SCAN_SQL = f"SELECT * EXCLUDE (category) FROM {VALID_ENTRIES}"


def catalog_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per config entry and violated validation rule."""
    return catalog.find_catalog_violations(Tables(spark, data_dir).series_config)


CATALOG_VIOLATIONS_SQL = """
    WITH counted AS (SELECT *, count(series_id) OVER (PARTITION BY config_id, series_id) AS uses FROM series_config)
    SELECT * FROM (
        SELECT entry_id, unnest([
            CASE WHEN series_id IS NULL THEN 'missing_series_id' END,
            CASE WHEN title IS NULL THEN 'missing_title' END,
            CASE WHEN units IS NULL THEN 'missing_units' END,
            CASE WHEN frequency IS NULL THEN 'missing_frequency' END,
            CASE WHEN seasonal_adjustment IS NULL THEN 'missing_seasonal_adjustment' END,
            CASE WHEN tier IS NULL THEN 'missing_tier' END,
            CASE WHEN NOT regexp_full_match(tier, '[0-9]{1,9}') THEN 'bad_tier' END,
            CASE WHEN upper(source) NOT IN ('RESERVE', 'BLS', 'TREASURY', 'CENSUS') THEN 'unknown_source' END,
            CASE WHEN uses > 1 THEN 'duplicate_series_id' END,
            CASE WHEN upper(source) = 'BLS' AND ends_with(series_id, '_BLS')
                  AND coalesce(source_series_id, '') = '' THEN 'alias_without_source_id' END
        ]) AS violation, config_id, series_id FROM counted
    ) WHERE violation IS NOT NULL
"""


def invalid_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the config entries excluded from ingestion, each with all of its validation errors."""
    invalid_df = catalog.get_invalid_entries(Tables(spark, data_dir).series_config)
    return invalid_df.selectExpr(
        "entry_id", "config_id", "series_id", "sort_array(problems) AS problems"
    )


INVALID_ENTRIES_SQL = f"""
    SELECT entry_id, config_id, series_id, list(violation ORDER BY violation) AS problems
    FROM ({CATALOG_VIOLATIONS_SQL})
    WHERE violation NOT IN ('duplicate_series_id', 'alias_without_source_id')
    GROUP BY ALL
"""


def catalog_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's tier 2 BLS series with display labels."""
    filtered_df = catalog.filter_catalog(
        Tables(spark, data_dir).series_catalog, source=BLS, tier=2
    )
    return filtered_df.select(
        "series_id", "label", "title", "frequency", "source", "tier"
    )


CATALOG_FILTER_SQL = """
    SELECT series_id, series_id || ' - ' || title AS label, title, frequency, source, tier
    FROM series_catalog WHERE lower(source) = 'bls' AND tier = 2
"""


def catalog_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog series by source and by tier."""
    return catalog.count_catalog_facets(Tables(spark, data_dir).series_catalog)


CATALOG_FACETS_SQL = """
    SELECT 'source' AS facet, source AS facet_value, count(*) AS series_count
    FROM series_catalog WHERE source IS NOT NULL GROUP BY source
    UNION ALL
    SELECT 'tier', CAST(tier AS VARCHAR), count(*) FROM series_catalog GROUP BY tier
"""


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that differ between the config files and the stored catalog."""
    tables = Tables(spark, data_dir)
    return catalog.detect_catalog_drift(tables.series_config, tables.series_catalog)


CATALOG_DRIFT_SQL = f"""
    WITH compared AS (
        SELECT coalesce(e.series_id, c.series_id) AS series_id,
               CASE WHEN c.series_id IS NULL THEN 'not_seeded' WHEN e.series_id IS NULL THEN 'not_configured'
                    ELSE 'changed' END AS drift,
               list_where(['title', 'units', 'frequency', 'seasonal_adjustment', 'tier', 'source'], [
                   e.title IS DISTINCT FROM c.title, e.units IS DISTINCT FROM c.units,
                   e.frequency IS DISTINCT FROM c.frequency,
                   e.seasonal_adjustment IS DISTINCT FROM c.seasonal_adjustment,
                   e.tier IS DISTINCT FROM c.tier, e.source IS DISTINCT FROM upper(c.source)
               ]) AS fields
        FROM {FIRST_ENTRIES} e FULL JOIN series_catalog c ON e.series_id = c.series_id
    )
    SELECT series_id, drift, CASE WHEN drift = 'changed' THEN fields ELSE [] END AS changed_fields
    FROM compared WHERE len(fields) > 0
"""


def seed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly configured series and return the catalog, with `inserted` flagging the new rows."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables, SERIES_CATALOG)
    setup.seed_catalog(store, tables.series_config, NOW)
    existing_df = tables.series_catalog.selectExpr("series_id", "false AS inserted")
    return (
        store.read(SERIES_CATALOG)
        .join(existing_df, "series_id", "left")
        .fillna(True, ["inserted"])
    )


SEED_CATALOG_SQL = f"""
    SELECT *, false AS inserted FROM series_catalog
    UNION ALL
    SELECT series_id, title,
           coalesce(category, CASE tier WHEN 1 THEN 'core' WHEN 2 THEN 'extended' ELSE 'tier_' || tier END),
           frequency, units, seasonal_adjustment, tier, source, description, TIMESTAMP '{NOW}', true
    FROM {FIRST_ENTRIES} WHERE series_id NOT IN (SELECT series_id FROM series_catalog)
"""
