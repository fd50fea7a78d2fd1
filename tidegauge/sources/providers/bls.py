"""Reader for BLS labour statistics, which are keyed by year and period code and have a daily request quota."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.parsing import is_period, period_to_date, to_number
from tidegauge.schemas import BLS
from tidegauge.sources.providers import replies

BODY_SCHEMA = """struct<status: string, message: array<string>, Results: struct<series: array<struct<
    seriesID: string, data: array<struct<year: string, period: string, value: string>>>>>>"""
ITEMS_EXPR = "get(payload.Results.series, 0).data"
CELLS_EXPR = """flatten(array_compact(array(array(payload.status), payload.message, payload.Results.series.seriesID,
    flatten(array_compact(transform(payload.Results.series, series ->
        concat(series.data.year, series.data.period, series.data.value)))))))"""

# The provider's success status, and the message phrases that indicate an exceeded quota.
SUCCESS_STATUS = "REQUEST_SUCCEEDED"
QUOTA_ERROR_PHRASES = ("request could not be serviced", "daily threshold")


def read(responses: DataFrame) -> DataFrame:
    """Return one result per BLS request, parsed from the first series in the response body.

    Items whose period code is not monthly, quarterly or annual are skipped. Non-numeric values
    are kept as observations with a null value.
    """
    observation_expr = replies.figure(
        "i", period_to_date("item.year", "item.period"), to_number("item.value")
    )
    observations_expr = f"array_compact(transform({ITEMS_EXPR}, (item, i) -> if({is_period('item.period')}, {observation_expr}, NULL)))"
    message_expr = "get(payload.message, 0)"
    is_rejected = f"payload IS NOT NULL AND NOT payload.status <=> '{SUCCESS_STATUS}'"
    is_over_quota = " AND ".join(
        [
            is_rejected,
            *[f"{message_expr} RLIKE '(?i){phrase}'" for phrase in QUOTA_ERROR_PHRASES],
        ]
    )
    reason_expr = f"""coalesce(
        {replies.BODY_FAILURE_EXPR},
        if({is_rejected}, concat_ws(': ', 'request refused', {message_expr}), NULL),
        {replies.DATE_FAILURE_EXPR},
        if(array_size({ITEMS_EXPR}) > 0 AND array_size(figures) = 0, '{replies.NO_USABLE_ITEM_REASON}', NULL))"""
    fields = [f"{reason_expr} AS reason", f"{is_over_quota} AS over_quota", "figures"]
    parsed_df = replies.parse_payload(
        responses.filter(f"source = '{BLS}'"), BODY_SCHEMA, CELLS_EXPR
    )
    requests = replies.final_attempts(
        parsed_df.withColumn("figures", F.expr(observations_expr)),
        replies.REQUEST_KEY,
        final=(replies.IS_FIRST_DATA_PAGE, fields),
    ).selectExpr(
        "*",
        f"if(final IS NULL, '{replies.NO_RESPONSE_REASON}', final.reason) AS reason",
        "final.figures",
    )
    return replies.build_results(requests, BLS, over_quota="final.over_quota")
