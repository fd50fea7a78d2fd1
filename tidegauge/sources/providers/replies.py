"""Shared helpers for provider readers: strict JSON parsing, latest-attempt selection and outcome classification.

A reader converts `responses` into results: one row per request, with the columns in `RESULT_COLUMNS`.
Bodies are parsed in the scan stage, so only typed observations are shuffled. Retries and duplicate rows are
deduplicated by aggregation. A bad response is reported in its request's outcome and never raises an exception.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK = "ok"
EMPTY = "empty"
ERROR = "error"
QUOTA = "quota"

REQUEST_KEY = ["run_id", "request_id"]
RESULT_COLUMNS = [
    "run_id",
    "source",
    "request_id",
    "outcome",
    "row_count",
    "reason",
    "figures",
]
RESULT_SCHEMA = """
    run_id string, source string, request_id string, outcome string, row_count bigint, reason string,
    figures array<struct<item_no: int, observation_date: date, value: double>>
"""

IS_FIRST_DATA_PAGE = "role = 'data' AND page = 1"
IS_HTTP_SUCCESS = "http_status BETWEEN 200 AND 299"

NO_RESPONSE_REASON = "no response landed"
UNMAPPED_REASON = "request id has no source mapping"
NO_USABLE_ITEM_REASON = "response holds no usable item"

# Each expression evaluates to a failure reason, or null if the response passes the check.
TRANSPORT_FAILURE_EXPR = f"if({IS_HTTP_SUCCESS}, NULL, coalesce(concat('HTTP status ', http_status), 'no reply'))"
BODY_FAILURE_EXPR = f"coalesce({TRANSPORT_FAILURE_EXPR}, if(payload IS NULL, 'unreadable response body', NULL))"
DATE_FAILURE_EXPR = "if(exists(figures, f -> f.observation_date IS NULL), 'invalid observation date', NULL)"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'damage')"""

# Match, respectively, a JSON string with no literal or escaped `[` or `{`, and any JSON string (capturing its quotes).
_PLAIN_STRING_PATTERN = r'("(?:[^"\\\[{]++|\\(?!u00[57][bB]).)*+")'
_ANY_STRING_PATTERN = r'(")(?:[^"\\]++|\\.)*+(")'


def parse_payload(responses: DataFrame, schema: str, cells_expr: str) -> DataFrame:
    """Add `payload`: the parsed body, or null if the body is not complete JSON matching `schema`.

    `cells_expr` is a SQL expression listing the payload's leaf values, none of which may be an array or object.
    """
    # Spark stops parsing after the first JSON value, so wrap the body to detect trailing content. That content could
    # be valid inside an object wrapper or an array wrapper, but never both.
    wrapped_body_expr = f"""if({IS_HTTP_SUCCESS}, concat('{{"body":', body, ',"complete":true}}'), NULL)"""
    envelope_schema = f"body {schema}, complete boolean, damage string"
    envelope_expr = (
        f"from_json({wrapped_body_expr}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})"
    )
    is_well_formed = "envelope.complete AND envelope.damage IS NULL AND json_array_length(concat('[', body, ']')) = 1"
    # Spark silently returns an array or object in a string field as raw JSON. In the rare case that a value contains
    # a bracket, reparse the body with bracket-containing strings emptied to detect actual nesting.
    reparsed_expr = f"from_json(regexp_replace(body, r'{_PLAIN_STRING_PATTERN}|{_ANY_STRING_PATTERN}', '$1$2$3'), '{schema}')"
    has_bracket = f"concat_ws('', {cells_expr}) RLIKE r'[\\[{{]'"
    has_nested_cell = (
        f"{has_bracket} AND exists(array({reparsed_expr}), payload -> {has_bracket})"
    )
    return (
        responses.withColumn("envelope", F.expr(envelope_expr))
        .withColumn("payload", F.expr(f"if({is_well_formed}, envelope.body, NULL)"))
        .withColumn("payload", F.expr(f"if({has_nested_cell}, NULL, payload)"))
    )


def figure(index: str, observation_date: str, value: str) -> str:
    """Build SQL for an observation struct, including the item's 1-based position in the response body."""
    return f"struct({index} + 1 AS item_no, {observation_date} AS observation_date, {value} AS value)"


def final_attempts(
    responses: DataFrame, keys: Sequence[str], **attempts: tuple[str, Sequence[str]]
) -> DataFrame:
    """For each group and named (condition, fields) pair, return the latest matching response's fields, or null.

    The fields are projected first so the sort-based aggregation does not have to sort the parsed bodies.
    """
    struct_exprs = [
        f"struct({', '.join(fields)}) AS {name}"
        for name, (_, fields) in attempts.items()
    ]
    id_exprs = [
        f"if({condition}, response_id, NULL) AS {name}_id"
        for name, (condition, _) in attempts.items()
    ]
    latest_aggs = [F.max_by(name, f"{name}_id").alias(name) for name in attempts]
    return (
        responses.selectExpr(
            *keys, *id_exprs, f"inline(array(struct({', '.join(struct_exprs)})))"
        )
        .groupBy(*keys)
        .agg(*latest_aggs)
    )


def build_results(
    requests: DataFrame,
    source: str,
    *extra_cols: str,
    row_count: str = "array_size(figures)",
    over_quota: str = "false",
) -> DataFrame:
    """Build one source's results from each request's failure `reason` and `figures` columns."""
    outcome_expr = f"""CASE WHEN {over_quota} THEN '{QUOTA}' WHEN reason IS NOT NULL THEN '{ERROR}'
        WHEN {row_count} > 0 THEN '{OK}' ELSE '{EMPTY}' END"""
    return requests.selectExpr(
        "run_id",
        f"'{source}' AS source",
        "request_id",
        f"{outcome_expr} AS outcome",
        f"if(reason IS NULL, coalesce({row_count}, 0L), 0L) AS row_count",
        "reason",
        "if(reason IS NULL, figures, NULL) AS figures",
        *extra_cols,
    )


def build_single_page_results(
    parsed_df: DataFrame, source: str, failure_expr: str
) -> DataFrame:
    """Build results for an unpaginated source from parsed responses with a `figures` column.

    `failure_expr` is SQL that yields a failure reason or null. An observation with no date also fails the response.
    """
    # Three primitive arrays take less than half the space of one array of structs.
    observation_fields = ["item_no", "observation_date", "value"]
    fields = [
        f"coalesce({failure_expr}, {DATE_FAILURE_EXPR}) AS reason",
        *[f"figures.{name} AS {name}" for name in observation_fields],
    ]
    requests = (
        final_attempts(parsed_df, REQUEST_KEY, final=(IS_FIRST_DATA_PAGE, fields))
        .select("*", "final.*")
        .withColumn(
            "reason", F.expr(f"if(final IS NULL, '{NO_RESPONSE_REASON}', reason)")
        )
        .withColumn("figures", F.arrays_zip(*observation_fields))
    )
    return build_results(requests, source)


def explode_observations(results: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode results into one row per observation, keeping the request key and any extra columns."""
    return results.selectExpr(*REQUEST_KEY, *extra_cols, "inline(figures)")
