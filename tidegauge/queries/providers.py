"""Queries that parse each provider's raw responses into observations and request outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.queries.snapshot import load_landing
from tidegauge.sources.providers import bls, census, reserve, treasury
from tidegauge.sources.providers.replies import explode_observations
from tidegauge.sources.tables import Tables

_PARSE_VALUE_EXPR = r"""CASE WHEN regexp_full_match(value_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(TRY_CAST(value_text AS DOUBLE)) THEN TRY_CAST(value_text AS DOUBLE) END"""
_PARSE_DATE_EXPR = "CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END"

# For each provider, `<name>_good` holds the successful requests and `<name>_rows` holds their observations.
PROVIDER_CTES = f"""
    final AS (
        SELECT * EXCLUDE (body), coalesce(http_status BETWEEN 200 AND 299, false) AS served,
               CASE WHEN served THEN TRY_CAST(body AS JSON) END AS doc
        FROM responses
        QUALIFY row_number() OVER (PARTITION BY run_id, source, request_id, role, page ORDER BY response_id DESC) = 1
    ),
    reserve_bodies AS (
        SELECT run_id, request_id, json_extract(doc, '$.observations[*]') AS items FROM final
        WHERE source = 'RESERVE' AND role = 'data' AND page = 1 AND json_type(doc) = 'OBJECT'
    ),
    reserve_items AS (
        SELECT *, item ->> 'date' AS date_text, item ->> 'value' AS value_text,
               {_PARSE_DATE_EXPR} AS observation_date, {_PARSE_VALUE_EXPR} AS value
        FROM (SELECT run_id, request_id, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS item_no
              FROM reserve_bodies)
    ),
    reserve_good AS (
        SELECT run_id, request_id FROM reserve_bodies
        EXCEPT SELECT run_id, request_id FROM reserve_items WHERE observation_date IS NULL
    ),
    reserve_rows AS (
        SELECT run_id, request_id, item_no, observation_date, value
        FROM reserve_items JOIN reserve_good USING (run_id, request_id)
    ),
    bls_bodies AS (
        SELECT run_id, request_id, json_extract(doc, '$.Results.series[0].data[*]') AS items,
               (doc ->> 'status') IS NOT DISTINCT FROM 'REQUEST_SUCCEEDED' AS succeeded,
               lower(doc ->> '$.message[0]') AS message
        FROM final WHERE source = 'BLS' AND role = 'data' AND page = 1 AND json_type(doc) = 'OBJECT'
    ),
    bls_periods AS (
        SELECT 'M' || n AS period, n AS month FROM range(1, 13) t(n)
        UNION SELECT 'M0' || n, n FROM range(1, 10) t(n)
        UNION SELECT 'Q' || n, 3 * n - 2 FROM range(1, 5) t(n)
        UNION SELECT 'Q0' || n, 3 * n - 2 FROM range(1, 5) t(n)
        UNION SELECT 'A01', 1
    ),
    bls_items AS (
        SELECT *, (item ->> 'year') || printf('-%02d-01', month) AS date_text, item ->> 'value' AS value_text,
               {_PARSE_DATE_EXPR} AS observation_date, {_PARSE_VALUE_EXPR} AS value
        FROM (SELECT run_id, request_id, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS item_no
              FROM bls_bodies)
        JOIN bls_periods ON period = (item ->> 'period')
    ),
    bls_good AS (
        SELECT run_id, request_id FROM bls_bodies
        LEFT JOIN (SELECT run_id, request_id, bool_and(observation_date IS NOT NULL) AS dated
                   FROM bls_items GROUP BY ALL) USING (run_id, request_id)
        WHERE succeeded AND (dated OR len(items) = 0)
    ),
    bls_rows AS (
        SELECT run_id, request_id, item_no, observation_date, value
        FROM bls_items JOIN bls_good USING (run_id, request_id)
    ),
    treasury_pages AS (
        SELECT run_id, request_id, page, date_field, value_field, json_extract(doc, '$.data[*]') AS items,
               len(items) = 0 OR page >= coalesce(TRY_CAST(doc ->> '$.meta."total-pages"' AS DOUBLE), 1) AS ends
        FROM final JOIN source_mapping USING (source, request_id)
        WHERE source = 'TREASURY' AND role = 'data' AND page >= 1 AND json_type(doc) = 'OBJECT'
    ),
    treasury_needed AS (
        SELECT * FROM treasury_pages
        QUALIFY page <= min(page) FILTER (WHERE ends) OVER (PARTITION BY run_id, request_id)
    ),
    treasury_items AS (
        SELECT *, item ->> date_field AS date_text, item ->> value_field AS value_text,
               {_PARSE_DATE_EXPR} AS observation_date, {_PARSE_VALUE_EXPR} AS value
        FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS item_no
              FROM treasury_needed)
        WHERE date_text <> '' AND value_text <> ''
    ),
    treasury_good AS (
        SELECT run_id, request_id
        FROM (SELECT run_id, request_id, sum(len(items)) AS records FROM treasury_needed
              GROUP BY ALL HAVING count(*) = max(page))
        LEFT JOIN (SELECT run_id, request_id, bool_and(observation_date IS NOT NULL) AS dated
                   FROM treasury_items GROUP BY ALL) USING (run_id, request_id)
        WHERE dated OR records = 0
    ),
    treasury_rows AS (
        SELECT run_id, request_id, page, item_no, observation_date, value
        FROM treasury_items JOIN treasury_good USING (run_id, request_id)
    ),
    census_tables AS (
        SELECT run_id, request_id, role, is_eits, date_field, value_field,
               CASE WHEN http_status <> 204 THEN TRY_CAST(doc AS VARCHAR[][]) END AS grid, grid[1] AS header
        FROM final JOIN source_mapping USING (source, request_id)
        WHERE source = 'CENSUS' AND page = 1 AND served
    ),
    census_lines AS (
        SELECT * EXCLUDE (grid), unnest(grid[2:]) AS line, generate_subscripts(grid[2:], 1)::INTEGER AS item_no
        FROM census_tables
    ),
    slot_counts AS (
        SELECT run_id, request_id, time_slot_id, count(*) AS valid_rows
        FROM (SELECT *, line[list_position(header, 'time_slot_id')] AS time_slot_id,
                     line[list_position(header, 'time_slot_date')] AS date_text,
                     line[list_position(header, 'cell_value')] AS value_text
              FROM census_lines WHERE role = 'discovery' AND is_eits)
        LEFT JOIN run_requests USING (run_id)
        WHERE time_slot_id IS NOT NULL AND {_PARSE_VALUE_EXPR} IS NOT NULL
          AND date_text[:7] >= coalesce(strftime(started_at::DATE - if(mode = 'backfill', 3650, 60), '%Y-%m'), '')
        GROUP BY ALL
    ),
    best_slots AS (
        SELECT * FROM slot_counts
        QUALIFY row_number() OVER (PARTITION BY run_id, request_id ORDER BY valid_rows DESC, time_slot_id) = 1
    ),
    census_items AS (
        SELECT *, line[list_position(header, date_field)] || if(is_eits, '', '-01') AS date_text,
               line[list_position(header, value_field)] AS value_text,
               {_PARSE_DATE_EXPR} AS observation_date, {_PARSE_VALUE_EXPR} AS value
        FROM census_lines LEFT JOIN best_slots USING (run_id, request_id)
        WHERE role = 'data' AND value IS NOT NULL AND len(line) >= list_position(header, date_field)
          AND (NOT is_eits OR time_slot_id = if(list_contains(header, 'time_slot_id'),
                                                line[list_position(header, 'time_slot_id')], time_slot_id))
    ),
    census_good AS (
        (SELECT run_id, request_id FROM census_tables LEFT JOIN best_slots USING (run_id, request_id)
         WHERE role = 'data' AND (NOT is_eits OR time_slot_id IS NOT NULL)
           AND (coalesce(len(grid), 0) < 2 OR list_has_all(header, [date_field, value_field]))
         EXCEPT SELECT run_id, request_id FROM census_items WHERE observation_date IS NULL)
        UNION
        (SELECT run_id, request_id FROM census_tables WHERE role = 'discovery' AND is_eits
         EXCEPT SELECT run_id, request_id FROM best_slots)
    ),
    census_rows AS (
        SELECT run_id, request_id, item_no, time_slot_id, observation_date, value
        FROM census_items JOIN census_good USING (run_id, request_id)
    ),
    provider_rows AS (
        SELECT run_id, 'TREASURY' AS source, request_id, page, item_no, observation_date, value FROM treasury_rows
        UNION ALL SELECT run_id, 'RESERVE', request_id, 1, item_no, observation_date, value FROM reserve_rows
        UNION ALL SELECT run_id, 'BLS', request_id, 1, item_no, observation_date, value FROM bls_rows
        UNION ALL SELECT run_id, 'CENSUS', request_id, 1, item_no, observation_date, value FROM census_rows
    ),
    verdicts AS (
        SELECT *, 'RESERVE' AS source, 'empty' AS verdict FROM reserve_good
        UNION ALL SELECT *, 'BLS', 'empty' FROM bls_good
        UNION ALL SELECT *, 'TREASURY', 'empty' FROM treasury_good
        UNION ALL SELECT *, 'CENSUS', 'empty' FROM census_good
        UNION ALL SELECT run_id, request_id, 'BLS', 'quota' FROM bls_bodies
        WHERE NOT succeeded AND message LIKE '%request could not be serviced%' AND message LIKE '%daily threshold%'
    ),
    outcomes AS (
        SELECT run_id, source, request_id, if(n > 0, 'ok', coalesce(verdict, 'error')) AS outcome,
               coalesce(n, 0) AS row_count
        FROM (SELECT DISTINCT run_id, source, request_id FROM responses)
        LEFT JOIN verdicts USING (run_id, source, request_id)
        LEFT JOIN (SELECT run_id, source, request_id, count(*) AS n FROM provider_rows GROUP BY ALL)
            USING (run_id, source, request_id)
    )
"""


def reserve_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from Reserve (default provider) responses, keeping missing values as nulls."""
    return explode_observations(reserve.read(Tables(spark, data_dir).responses))


RESERVE_OBSERVATIONS_SQL = f"WITH {PROVIDER_CTES} SELECT * FROM reserve_rows"


def bls_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from BLS responses, deriving dates from the year and period code."""
    return explode_observations(bls.read(Tables(spark, data_dir).responses))


BLS_OBSERVATIONS_SQL = f"WITH {PROVIDER_CTES} SELECT * FROM bls_rows"


def treasury_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from paginated Treasury responses, ignoring pages past the end of the results."""
    tables = Tables(spark, data_dir)
    return explode_observations(
        treasury.pages(tables.responses, tables.source_mapping), "page"
    )


TREASURY_OBSERVATIONS_SQL = f"WITH {PROVIDER_CTES} SELECT * FROM treasury_rows"


def census_trade_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse monthly observations from Census trade responses, dropping rows without a numeric value."""
    return explode_observations(_read_census(spark, data_dir).filter("NOT is_eits"))


CENSUS_TRADE_OBSERVATIONS_SQL = f"""
    WITH {PROVIDER_CTES} SELECT * EXCLUDE (time_slot_id) FROM census_rows WHERE time_slot_id IS NULL
"""


def best_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each Census EITS request, return the time slot with the most valid rows in its run's date window."""
    tables = Tables(spark, data_dir)
    discovery_df = census.read(
        tables.responses.filter("role = 'discovery'"),
        tables.source_mapping,
        tables.run_requests,
    )
    best_slots_df = discovery_df.filter("is_eits AND time_slot_id IS NOT NULL")
    return best_slots_df.select("run_id", "request_id", "time_slot_id", "valid_rows")


BEST_TIME_SLOT_SQL = f"WITH {PROVIDER_CTES} SELECT * FROM best_slots"


def census_eits_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations for the selected time slot from Census EITS responses."""
    observations_df = explode_observations(
        _read_census(spark, data_dir).filter("is_eits"), "time_slot_id"
    )
    return observations_df.select(
        "run_id", "request_id", "item_no", "time_slot_id", "observation_date", "value"
    )


CENSUS_EITS_OBSERVATIONS_SQL = (
    f"WITH {PROVIDER_CTES} SELECT * FROM census_rows WHERE time_slot_id IS NOT NULL"
)


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request in the landing zone as `ok`, `empty`, `error` or `quota`."""
    return load_landing(spark, data_dir).outcomes()


# The reference SQL omits the free-text `reason` column.
RESPONSE_OUTCOMES_SQL = f"WITH {PROVIDER_CTES} SELECT * FROM outcomes"


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the observations from all four providers, as received, into one long-format table."""
    observations_df = load_landing(spark, data_dir).figures()
    return observations_df.select(
        "run_id", "source", "request_id", "page", "item_no", "observation_date", "value"
    )


UNION_SOURCES_SQL = f"WITH {PROVIDER_CTES} SELECT * FROM provider_rows"


def _read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return census.read(tables.responses, tables.source_mapping, tables.run_requests)
