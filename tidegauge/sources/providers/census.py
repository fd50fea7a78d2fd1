"""Reader for CENSUS responses, which are tables of strings with a header row.

Trade data needs a single response. Economic indicators (`is_eits`) are published in multiple time slots, so a
preceding discovery response determines which slot of the data response to use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.arrays import evaluate_once
from tidegauge.functions.dates import INCREMENTAL_DAYS, window_start
from tidegauge.functions.parsing import to_day, to_month, to_number
from tidegauge.schemas import CENSUS
from tidegauge.sources.providers import replies

BODY_SCHEMA = "array<array<string>>"
CELLS_EXPR = "flatten(array_compact(payload))"

# Column names in a discovery response.
SLOT_FIELD = "time_slot_id"
SLOT_DATE_FIELD = "time_slot_date"
SLOT_VALUE_FIELD = "cell_value"

HTTP_NO_CONTENT = 204
MISSING_COLUMN_REASON = "the date or value column is missing"


def read(
    responses: DataFrame,
    mapping: DataFrame,
    runs: DataFrame,
    incremental_days: int = INCREMENTAL_DAYS,
) -> DataFrame:
    """Return one result per CENSUS request, with `is_eits` and, for indicators, `time_slot_id` and `valid_rows`.

    Rows without a numeric value are dropped. When there is no data, the provider returns HTTP 204
    or a non-tabular body, so both are treated as empty results rather than failures.
    """
    run_windows = runs.select(
        "run_id", window_start(incremental_days).alias("start_date")
    )
    reason_expr = f"""CASE
        WHEN is_eits IS NULL THEN '{replies.UNMAPPED_REASON}'
        WHEN is_eits AND discovery IS NULL THEN 'discovery: {replies.NO_RESPONSE_REASON}'
        WHEN is_eits AND best.time_slot_id IS NULL THEN concat('discovery: ', discovery.reason)
        WHEN data IS NULL THEN '{replies.NO_RESPONSE_REASON}'
        ELSE coalesce(data.reason, {replies.DATE_FAILURE_EXPR}) END"""
    is_in_best_slot = (
        "best.time_slot_id = if(data.has_slots, line.slot, best.time_slot_id)"
    )
    observations_expr = (
        f"filter(data.lines, line -> NOT is_eits OR {is_in_best_slot}).figure"
    )
    requests = (
        _with_best_slot(
            _parse_final_responses(responses, mapping).join(
                run_windows, "run_id", "left"
            )
        )
        .withColumn("figures", F.expr(evaluate_once(observations_expr)))
        .withColumn("reason", F.expr(reason_expr))
    )
    return replies.build_results(requests, CENSUS, "is_eits", "best.*")


def _parse_final_responses(responses: DataFrame, mapping: DataFrame) -> DataFrame:
    """Parse each request's latest `data` and `discovery` responses, keeping only `lines` with a numeric value."""
    mapped_df = responses.filter(f"source = '{CENSUS}'").join(
        mapping, ["source", "request_id"], "left"
    )

    raw_date_expr = "get(row, date_at)"
    date_expr = f"if(is_eits, {to_day(raw_date_expr)}, {to_month(raw_date_expr)})"
    observation_expr = replies.figure("i", date_expr, to_number("get(row, value_at)"))
    line_expr = f"struct({observation_expr} AS figure, get(row, slot_at) AS slot, left({raw_date_expr}, 7) AS month)"
    lines_expr = (
        f"transform(rows, (row, i) -> if(array_size(row) > date_at, {line_expr}, NULL))"
    )

    missing_column_expr = f"if(array_size(rows) > 0 AND least(date_at, value_at) < 0, '{MISSING_COLUMN_REASON}', NULL)"
    data_fields = [
        f"coalesce({replies.TRANSPORT_FAILURE_EXPR}, {missing_column_expr}) AS reason",
        "slot_at >= 0 AS has_slots",
        "lines",
    ]
    discovery_fields = [f"{replies.TRANSPORT_FAILURE_EXPR} AS reason", "lines"]
    parsed_df = (
        replies.parse_payload(mapped_df, BODY_SCHEMA, CELLS_EXPR)
        .selectExpr(
            "*",
            f"if(http_status != {HTTP_NO_CONTENT}, slice(payload, 2, array_size(payload)), NULL) AS rows",
            _column_index_expr(f"if(role = 'data', date_field, '{SLOT_DATE_FIELD}')")
            + " AS date_at",
            _column_index_expr(f"if(role = 'data', value_field, '{SLOT_VALUE_FIELD}')")
            + " AS value_at",
            _column_index_expr(f"'{SLOT_FIELD}'") + " AS slot_at",
        )
        .withColumn(
            "lines",
            F.expr(f"filter({lines_expr}, line -> line.figure.value IS NOT NULL)"),
        )
    )
    return replies.final_attempts(
        parsed_df,
        [*replies.REQUEST_KEY, "is_eits"],
        data=(replies.IS_FIRST_DATA_PAGE, data_fields),
        discovery=("role = 'discovery' AND page = 1 AND is_eits", discovery_fields),
    )


def _column_index_expr(name_expr: str) -> str:
    """Build SQL for the 0-based index of a column name's first occurrence in the header, or -1 if absent."""
    return f"int(coalesce(array_position(get(payload, 0), {name_expr}), 0)) - 1"


def _with_best_slot(requests: DataFrame) -> DataFrame:
    """Add `best`, the slot with the most discovery values from the start month onward; ties go to the lowest ID.

    Each response is a single row, so slots are counted within its array by sorting and computing run lengths.
    """
    is_eligible = "line.slot IS NOT NULL AND line.month >= coalesce(left(string(start_date), 7), '')"
    end_offsets_expr = (
        "transform(slots, (slot, i) -> if(slot <=> get(slots, i + 1), NULL, i + 1))"
    )
    sort_key_expr = "struct(coalesce(get(ends, i - 1), 0L) - end AS minus_length, slots[end - 1] AS slot)"
    return (
        requests.withColumn(
            "slots",
            F.expr(f"sort_array(filter(discovery.lines, line -> {is_eligible}).slot)"),
        )
        .withColumn("ends", F.expr(f"array_compact({end_offsets_expr})"))
        .withColumn(
            "longest",
            F.expr(
                evaluate_once(
                    f"array_min(transform(ends, (end, i) -> {sort_key_expr}))"
                )
            ),
        )
        .withColumn(
            "best",
            F.expr(
                "struct(longest.slot AS time_slot_id, -longest.minus_length AS valid_rows)"
            ),
        )
    )
