"""Tests for run planning, fallback on quota exhaustion, and per-series deliveries."""

from dataclasses import replace

import pytest

from tests.building import (
    make_bls_response,
    catalog,
    collect_column,
    config,
    day,
    make_landing,
    make_quota_response,
    make_reserve_response,
    collect_rows,
    runs,
)
from tidegauge.operators.deliveries import (
    explode_deliveries,
    build_deliveries,
    with_write_stats,
    build_worklist,
)


def of_bls(series_id: str, **fields) -> dict:
    return {"series_id": series_id, "source": "BLS", **fields}


def test_worklist_is_ordered_by_provider_then_entry(any_group_size):
    config_df = config(
        of_bls("Z_BLS", source_series_id="Z"),
        {"series_id": "B", "source_series_id": ""},
        of_bls("B"),
        of_bls("A"),
        {"series_id": "OTHER", "config_id": 2},
    )
    worklist_df = build_worklist(
        make_landing(runs("r", {"run_id": "idle", "config_id": 3}), config_df),
        ordered=True,
    )
    assert collect_rows(
        worklist_df, "work_order", "series_id", "source", "request_id"
    ) == [
        (1, "Z_BLS", "BLS", "Z"),
        (2, "A", "BLS", "A"),
        (3, "B", "RESERVE", "B"),
    ]


def test_start_date_depends_on_mode():
    landing = make_landing(
        runs(
            "a",
            {"run_id": "b", "mode": "backfill"},
            {"run_id": "c", "mode": "Backfill"},
        ),
        config("A"),
    )
    assert (
        collect_column(build_worklist(landing.of_mode("incremental")), "start_date")
        == [day("2025-08-01")] * 2
    )
    assert collect_column(
        build_worklist(landing.of_mode("backfill")), "start_date"
    ) == [day("2015-10-03")]
    assert day("2025-09-20") in collect_column(
        build_worklist(replace(landing, incremental_days=10)), "start_date"
    )


def test_unknown_modes_and_sources_are_rejected():
    landing = make_landing(runs("r"), config("A"))
    with pytest.raises(ValueError, match="Unknown mode"):
        landing.of_mode("weekly")
    with pytest.raises(ValueError, match="Unknown source"):
        landing.of_source("elsewhere")
    assert (landing.of_source("bls").source, landing.of_source("all").source) == (
        "BLS",
        None,
    )


def test_quota_exhaustion_triggers_fallback_for_current_and_later_series_in_run():
    observation = ("2025", "M08", "1")
    landing = make_landing(
        runs("r", {"run_id": "other", "config_id": 2}),
        config(
            *map(of_bls, ["BROKEN", "BEFORE", "SPENT", "AFTER"]),
            "PLAIN",
            of_bls("AFTER", config_id=2)
        ),
        make_bls_response("BROKEN", http_status=500),
        make_bls_response("BEFORE", observation),
        make_quota_response("SPENT"),
        make_reserve_response("SPENT", ("2025-08-01", "2")),
        make_bls_response("AFTER", observation),
        make_bls_response("AFTER", observation, run_id="other"),
        make_quota_response("NOT CONFIGURED", run_id="other"),
    )
    stats_df = with_write_stats(build_deliveries(landing), catalog("AFTER"))
    assert collect_rows(
        stats_df,
        "run_id",
        "series_id",
        "used_source",
        "outcome",
        "rows_processed",
        "failed",
    ) == [
        ("other", "AFTER", "BLS", "ok", 1, False),
        ("r", "AFTER", "RESERVE", "soft_failure", 0, False),
        ("r", "BEFORE", "BLS", "ok", 0, True),
        ("r", "BROKEN", "BLS", "error", 0, True),
        ("r", "PLAIN", "RESERVE", "error", 0, True),
        ("r", "SPENT", "RESERVE", "ok", 0, False),
    ]
    bls_fallback_df = build_deliveries(landing.of_source("BLS")).filter(
        "rows_fetched > 0 AND fell_back"
    )
    assert collect_column(bls_fallback_df, "series_id") == ["SPENT"]


def test_observations_are_rekeyed_filtered_by_start_date_and_deduplicated():
    raw_observations = [
        ("2025-08-01", "1"),
        ("2099-01-01", "2"),
        ("2025-07-31", "3"),
        ("2025-08-01", "."),
    ]
    config_df = config("A", {"series_id": "ALIAS", "source_series_id": "A"})
    exploded_df = explode_deliveries(
        build_deliveries(
            make_landing(
                runs("r"), config_df, make_reserve_response("A", *raw_observations)
            )
        )
    )
    assert collect_rows(exploded_df, "series_id", "observation_date", "value") == [
        (series_id, day(date_str), value)
        for series_id in ("A", "ALIAS")
        for date_str, value in [("2025-08-01", None), ("2099-01-01", 2.0)]
    ]
