"""Reader for RESERVE, the default provider, which returns one list of observations per request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.parsing import to_days, to_numbers
from tidegauge.schemas import RESERVE
from tidegauge.sources.providers import replies

BODY_SCHEMA = "struct<observations: array<struct<date: string, value: string>>>"
CELLS_EXPR = "concat(payload.observations.date, payload.observations.value)"


def read(responses: DataFrame) -> DataFrame:
    """Return one result per RESERVE request. Non-numeric values, such as '.', are kept as nulls."""
    parsed_df = replies.parse_payload(
        responses.filter(f"source = '{RESERVE}'"), BODY_SCHEMA, CELLS_EXPR
    )
    observations = F.arrays_zip(
        F.expr("array_remove(sequence(0, array_size(payload.observations)), 0)").alias(
            "item_no"
        ),
        F.expr(to_days("payload.observations.date")).alias("observation_date"),
        F.expr(to_numbers("payload.observations.value")).alias("value"),
    )
    return replies.build_single_page_results(
        parsed_df.withColumn("figures", observations),
        RESERVE,
        replies.BODY_FAILURE_EXPR,
    )
