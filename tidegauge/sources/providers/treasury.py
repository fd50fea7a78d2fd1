"""TREASURY provider: parses paginated records whose date and value fields vary by series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.parsing import to_day, to_number
from tidegauge.schemas import TREASURY
from tidegauge.session import materialize
from tidegauge.sources.providers import replies

BODY_SCHEMA = (
    "struct<data: array<map<string, string>>, meta: struct<`total-pages`: string>>"
)
DATE_CELL = "record[date_field]"
VALUE_CELL = "record[value_field]"
CELLS_EXPR = f"""flatten(array_compact(array(array(payload.meta.`total-pages`),
    flatten(transform(payload.data, record -> array({DATE_CELL}, {VALUE_CELL}))))))"""

MISSING_PAGE_REASON = "a page of the response is missing"

_REQUEST_WINDOW = f"OVER (PARTITION BY {', '.join(replies.REQUEST_KEY)})"


def pages(responses: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return one row per request and landed page, with the request's failure `reason` and the page's `figures`.

    A request requires every page from 1 through the first that is empty or reaches its reported page total.
    `figures` is set only for the required pages of successful requests. Validation shuffles only page metadata.
    """
    last_required_page = f"min(if(final.is_last OR final.reason IS NOT NULL, page, NULL)) {_REQUEST_WINDOW}"
    is_complete = f"count(needed.records) {_REQUEST_WINDOW} = last_needed"
    all_dropped = f"max(needed.records) {_REQUEST_WINDOW} > 0 AND max(needed.kept) {_REQUEST_WINDOW} = 0"
    reason_expr = f"""coalesce(
        max(needed.reason) {_REQUEST_WINDOW},
        if({is_complete}, NULL, '{MISSING_PAGE_REASON}'),
        if({all_dropped}, '{replies.NO_USABLE_ITEM_REASON}', NULL))"""
    pages_df = materialize(_parse_final_pages(responses, mapping))
    page_key = [*replies.REQUEST_KEY, "page"]
    metadata_expr = "struct(final.reason, final.records, final.is_last, array_size(final.figures) AS kept)"
    status_df = (
        pages_df.selectExpr(*page_key, f"{metadata_expr} AS final")
        .withColumn("last_needed", F.expr(last_required_page))
        .withColumn("needed", F.expr("if(page <= last_needed, final, NULL)"))
        .selectExpr(*page_key, "last_needed", f"{reason_expr} AS reason")
    )
    figures_expr = (
        "if(reason IS NULL AND page <= last_needed, final.figures, NULL) AS figures"
    )
    return pages_df.join(status_df, page_key).selectExpr(
        *page_key, "reason", figures_expr
    )


def read(responses: DataFrame, mapping: DataFrame) -> DataFrame:
    """Parse TREASURY responses into one result per request.

    A request's pages hold the history of one series. The result keeps only the last observation per date, which
    bounds its size. `row_count` still includes the duplicates, and `pages` returns them all.
    """
    group_cols = [*replies.REQUEST_KEY, "reason"]
    requests_df = (
        pages(responses, mapping)
        .selectExpr(*group_cols, "page", "explode_outer(figures) AS figure")
        .groupBy(*group_cols, "figure.observation_date")
        .agg(
            F.expr("count(figure) AS rows"),
            F.expr("max(struct(page, figure)).figure AS figure"),
        )
        .groupBy(*group_cols)
        .agg(F.expr("sum(rows) AS rows"), F.expr("collect_list(figure) AS figures"))
    )
    return replies.build_results(requests_df, TREASURY, row_count="rows")


def _parse_final_pages(responses: DataFrame, mapping: DataFrame) -> DataFrame:
    """Parse each page's `final` attempt. Drop records missing a date or value; non-numeric values become null."""
    mapped_df = responses.filter(f"source = '{TREASURY}'").join(
        mapping, ["source", "request_id"], "left"
    )
    figure_expr = replies.figure("i", to_day(DATE_CELL), to_number(VALUE_CELL))
    figure_or_null = (
        f"if({DATE_CELL} != '' AND {VALUE_CELL} != '', {figure_expr}, NULL)"
    )
    unmapped_expr = f"if(date_field IS NULL, '{replies.UNMAPPED_REASON}', NULL)"
    fields = [
        f"coalesce({unmapped_expr}, {replies.BODY_FAILURE_EXPR}, {replies.DATE_FAILURE_EXPR}) AS reason",
        "records",
        f"records = 0 OR page >= coalesce({to_number('payload.meta.`total-pages`')}, 1) AS is_last",
        "figures",
    ]
    parsed_df = replies.parse_payload(mapped_df, BODY_SCHEMA, CELLS_EXPR).selectExpr(
        "*",
        "coalesce(array_size(payload.data), 0) AS records",
        f"array_compact(transform(payload.data, (record, i) -> {figure_or_null})) AS figures",
    )
    return replies.final_attempts(
        parsed_df,
        [*replies.REQUEST_KEY, "page"],
        final=("role = 'data' AND page >= 1", fields),
    )
