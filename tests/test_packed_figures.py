"""Tests for the packed array format that observations use between response parsing and the merge."""

from tests import building
from tests.building import day, collect_rows
from tidegauge.operators.deliveries import build_deliveries
from tidegauge.sources.providers import replies


def test_observations_are_sorted_by_date_and_deduplicated_keeping_last_value():
    old = ("2020-01-01", "0")
    first = ("2025-09-01", "1")
    second = ("2025-09-02", ".")
    observations_by_series = {
        "falling": [second, first, old],
        "mixed": [first, old, second],
        "repeated": [old, ("2025-09-01", "9"), first, ("2025-09-02", "9"), second],
        "repeated_falling": [("2025-09-02", "9"), second, first],
        "rising": [old, first, second],
        "too_old": [old],
    }
    responses = [
        building.make_reserve_response(series_id, *observations)
        for series_id, observations in observations_by_series.items()
    ]
    deliveries_df = build_deliveries(
        building.make_landing(
            building.runs("r"), building.config(*observations_by_series), *responses
        )
    )
    expected_arrays = [day("2025-09-01"), day("2025-09-02")], [1, None]
    expected = [
        (series_id, [], []) if series_id == "too_old" else (series_id, *expected_arrays)
        for series_id in observations_by_series
    ]
    assert collect_rows(deliveries_df, "series_id", "dates", "values") == expected


def test_request_attempts_are_shuffled_as_primitive_arrays(monkeypatch):
    def spy_final_attempts(*args, **kwargs):
        shuffled_dfs.append(original_final_attempts(*args, **kwargs))
        return shuffled_dfs[-1]

    shuffled_dfs = []
    original_final_attempts = replies.final_attempts
    monkeypatch.setattr(replies, "final_attempts", spy_final_attempts)
    observation_expr = replies.figure("6", "DATE '2025-09-01'", "double(response_id)")
    parsed_df = building.responses(*[{"request_id": "A"}] * 2).selectExpr(
        "*", f"array({observation_expr}) AS figures"
    )
    results_df = replies.build_single_page_results(
        parsed_df, "ANY", replies.TRANSPORT_FAILURE_EXPR
    )
    assert collect_rows(results_df, "outcome", "figures") == [
        ("ok", [(7, day("2025-09-01"), 2)])
    ]
    assert "array<struct" not in shuffled_dfs[0].schema.simpleString()
