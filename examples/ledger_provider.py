"""Example third-party provider. Response bodies are plain text with one `yyyy-MM-dd;value` line per observation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.parsing import to_day, to_number
from tidegauge.sources.providers import replies
from tidegauge.sources.registry import LandedData, Provider

LEDGER = "LEDGER"


def read(landed_data: LandedData) -> DataFrame:
    """Parse LEDGER responses. An empty value becomes null, and a line without a date fails its request."""
    fields_expr = r"transform(array_remove(split(body, r'\r?\n'), ''), line -> split(line, ';', 2))"
    observation_expr = replies.figure(
        "i", to_day("cells[0]"), to_number("get(cells, 1)")
    )
    responses_df = landed_data.responses.filter(F.col("source") == LEDGER)
    parsed_df = responses_df.withColumn(
        "figures", F.expr(f"transform({fields_expr}, (cells, i) -> {observation_expr})")
    )
    return replies.build_single_page_results(
        parsed_df, LEDGER, replies.TRANSPORT_FAILURE_EXPR
    )


PROVIDER = Provider(LEDGER, read)
