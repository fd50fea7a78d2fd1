"""Tests for registering third-party providers."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from examples.ledger_provider import PROVIDER
from tests.building import (
    NOW,
    collect_column,
    config,
    day,
    make_landing,
    make_response,
    make_reserve_response,
    collect_rows,
    runs,
)
from tidegauge.operators.catalog import get_invalid_entries
from tidegauge.operators.deliveries import build_deliveries
from tidegauge.sources.registry import register, registered
from tidegauge.store.tables import (
    DQ_REPORT,
    INGESTION_LOG,
    OBSERVATIONS,
    SERIES_CATALOG,
)


def test_custom_provider_can_declare_fallback():
    def read_with_quota_exceeded(landing):
        return PROVIDER.read(landing).withColumn("outcome", F.lit("quota"))

    response_rows = make_response("LEDGER", "A", ""), make_reserve_response(
        "A", ("2025-09-01", "7")
    )
    landing = make_landing(
        runs("r"), config({"series_id": "A", "source": "LEDGER"}), *response_rows
    )
    for fallback, expected in [
        ("reserve", ("RESERVE", "ok", 1)),
        (None, ("LEDGER", "error", 0)),
    ]:
        with registered(
            replace(PROVIDER, read=read_with_quota_exceeded, fallback=fallback)
        ):
            deliveries_df = build_deliveries(landing.of_source("LEDGER"))
        assert collect_rows(
            deliveries_df, "used_source", "outcome", "rows_fetched"
        ) == [expected]


def test_unknown_source_raises_error_listing_available_sources():
    with registered(PROVIDER), pytest.raises(
        ValueError, match="RESERVE, BLS, TREASURY, CENSUS, LEDGER"
    ):
        make_landing(runs(), config()).of_source("abacus")


@pytest.mark.parametrize("name", ["bls", "All", "two words", "it's", ""])
def test_register_rejects_duplicate_reserved_or_invalid_names(name):
    with pytest.raises(ValueError, match="taken"):
        register(replace(PROVIDER, name=name))
