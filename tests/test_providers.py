"""Tests for parsing each provider's responses. All response bodies, including malformed ones, are synthetic."""

from itertools import product

from tests.building import (
    make_bls_response,
    day,
    make_landing,
    mapping,
    make_quota_response,
    make_response,
    make_reserve_response,
    responses,
    collect_rows,
    runs,
)
from tests.building import config as entries
from tidegauge.sources.landing import Landing
from tidegauge.sources.providers import bls, census, reserve, treasury
from tidegauge.sources.providers.replies import explode_observations

OBSERVATION_COLUMNS = ("request_id", "item_no", "observation_date", "value")


def outcomes(readings_df) -> dict[str, str]:
    rows = collect_rows(readings_df, "request_id", "outcome", "reason")
    assert all(
        (reason is None) == (outcome in ("ok", "empty")) for _, outcome, reason in rows
    )
    return {request_id: outcome for request_id, outcome, _ in rows}


def test_reserve_keeps_missing_values_and_duplicate_dates():
    readings_df = reserve.read(
        responses(
            make_reserve_response("A", ("2024-01-01", "1.5"), ("2024-01-01", "."))
        )
    )
    assert collect_rows(explode_observations(readings_df), *OBSERVATION_COLUMNS) == [
        ("A", 1, day("2024-01-01"), 1.5),
        ("A", 2, day("2024-01-01"), None),
    ]


def test_responses_are_deduplicated_to_latest_attempt():
    valid_observation = ("2024-01-01", "1")
    readings_df = reserve.read(
        responses(
            make_reserve_response("recovered", http_status=500),
            make_reserve_response("recovered", valid_observation, response_id=50),
            make_reserve_response("recovered", valid_observation, response_id=50),
            make_reserve_response(
                "recovered",
                valid_observation,
                valid_observation,
                page=2,
                response_id=60,
            ),
            make_reserve_response("relapsed", valid_observation),
            make_reserve_response("relapsed", valid_observation, http_status=None),
            make_reserve_response("only page 2", valid_observation, page=2),
        )
    )
    assert collect_rows(
        readings_df, "request_id", "outcome", "row_count", "reason"
    ) == [
        ("only page 2", "error", 0, "no response landed"),
        ("recovered", "ok", 1, None),
        ("relapsed", "error", 0, "no reply"),
    ]


def test_body_must_be_valid_json_matching_schema():
    item = '{"date": "2024-01-01", "value": "1"}'
    invalid_bodies = [
        None,
        "",
        "null",
        "<html>",
        f'{{"observations": [{item}',
        f'{{"observations": [{item}]}} and more',
        f'{{"observations": [{item}]}}}}',
        f'[{{"observations": [{item}]}}]',
        f'{{"observations": {item}}}',
        f'{{"observations": [[{item}]]}}',
        '{"observations": [{"date": "2024-01-01", "value": [1]}]}',
        '{"observations": [{"date": "2024-01-01", "value": {"a": "1"}}]}',
        "{'observations': []}",
        f'{{"observations": [{item}, {{"date": "2024-02-30", "value": "1"}}]}}',
        f'{{"observations": [{item}, null]}}',
    ]
    empty_bodies = ["{}", '{"observations": []}', '{"observations": null}']
    valid_bodies = [
        f' {{"extra": [{{}}],\n"observations": [{item}]}}\n',
        '{"observations": [{"date": "2024-01-01", "value": "[1]"}]}',
        '{"observations": [{"date": "2024-01-01", "value": "1", "value": "2"}]}',
        '{"observations": [{"date": "2024-01-01", "value": "[p]", "note": "", "note": ""}]}',
        '{"observations": [{"date": "2024-01-01"}]}',
    ]
    expected = (
        dict.fromkeys(invalid_bodies, "error")
        | dict.fromkeys(empty_bodies, "empty")
        | dict.fromkeys(valid_bodies, "ok")
    )
    readings_df = reserve.read(
        responses(*[make_response("RESERVE", repr(body), body) for body in expected])
    )
    assert outcomes(readings_df) == {
        repr(body): outcome for body, outcome in expected.items()
    }


def test_all_providers_reject_trailing_content_and_nested_values():
    body_templates = {
        "RESERVE": '{"observations": [{"date": "2024-01-01", "value": CELL}], "note": "[1]"}',
        "BLS": """{"status": "REQUEST_SUCCEEDED", "Results": {"series": [
            {"seriesID": CELL, "data": [{"year": "2024", "period": "M01"}]}]}}""",
        "TREASURY": '{"data": [{"when": "2024-01-01", "amount": "1"}], "meta": {"total-pages": CELL}}',
        "CENSUS": '[["when", "amount", "note"], ["2024-01", "1", CELL]]',
    }
    cases = {
        "plain": ('"1"', ""),
        "bracket": ('"[1]"', ""),
        "escaped bracket": (r'"\u005b1]"', ""),
        "quoted bracket": (r'"\\\"{"', ""),
        "bad list": ("[1]", ""),
        "bad list of brackets": ('["[p]"]', ""),
        "bad object": ("{}", ""),
        "bad field": ('"1"', ',"x":1'),
        "bad item": ('"1"', ",1"),
        "bad object end": ('"1"', ',"complete":true} <html>'),
        "bad list end": ('"1"', "] <html>"),
    }
    response_rows, expected = [], {}
    for (source, template), (case, (cell, suffix)) in product(
        body_templates.items(), cases.items()
    ):
        response_rows.append(
            make_response(
                source, f"{source} {case}", template.replace("CELL", cell) + suffix
            )
        )
        expected[f"{source} {case}"] = (
            "ok" if "bad" not in case else "empty" if source == "CENSUS" else "error"
        )
    mapping_df = mapping("TREASURY", *expected).union(mapping("CENSUS", *expected))
    assert (
        outcomes(
            Landing(
                runs("r"), entries(), responses(*response_rows), mapping_df
            ).outcomes()
        )
        == expected
    )


def test_bls_skips_unsupported_periods_and_reads_only_first_series():
    first_series = [
        {"year": "2024", "period": period, "value": value}
        for period, value in [("M13", "9"), ("Q2", "-")]
    ]
    second_series = [{"year": "2024", "period": "M01", "value": "7"}]
    body = {
        "status": "REQUEST_SUCCEEDED",
        "Results": {"series": [{"data": first_series}, {"data": second_series}]},
    }
    readings_df = bls.read(responses(make_response("BLS", "A", body)))
    assert collect_rows(explode_observations(readings_df), *OBSERVATION_COLUMNS) == [
        ("A", 2, day("2024-04-01"), None)
    ]


def test_bls_classifies_outcomes():
    readings_df = bls.read(
        responses(
            make_bls_response(
                "bad year of a skipped item", ("2024", "M01", "1"), ("24", "M13", "1")
            ),
            make_bls_response("bad year", ("2024", "M01", "1"), ("24", "M02", "1")),
            make_bls_response("all skipped", ("2024", "M13", "1")),
            make_bls_response("no items"),
            make_response(
                "BLS",
                "no series",
                {"status": "REQUEST_SUCCEEDED", "Results": {"series": []}},
            ),
            make_response("BLS", "no status", {}),
            make_response(
                "BLS",
                "one phrase",
                {"status": "REQUEST_FAILED", "message": ["daily threshold"]},
            ),
            make_quota_response("spent"),
            make_quota_response("spent, but not served", http_status=429),
        )
    )
    assert outcomes(readings_df) == {
        "bad year of a skipped item": "ok",
        "bad year": "error",
        "all skipped": "error",
        "no items": "empty",
        "no series": "empty",
        "no status": "error",
        "one phrase": "error",
        "spent": "quota",
        "spent, but not served": "error",
    }


def make_treasury_page(
    request_id: str, page: int, total_pages: int | None, *records: tuple, **overrides
) -> dict:
    data = [{"when": record_date, "amount": amount} for record_date, amount in records]
    return make_response(
        "TREASURY",
        request_id,
        {"data": data, "meta": {"total-pages": total_pages}},
        page=page,
        **overrides,
    )


def test_treasury_reads_required_pages_and_drops_incomplete_records():
    responses_df = responses(
        make_treasury_page(
            "A", 1, 2, ("2024-01-31", ""), (None, "2"), ("2024-02-29", "n/a")
        ),
        make_treasury_page("A", 2, 2, ("2024-02-29", "4")),
        make_treasury_page("A", 3, 3, ("not a date", "5")),
    )
    mapping_df = mapping("TREASURY", "A")
    assert collect_rows(
        explode_observations(treasury.pages(responses_df, mapping_df), "page"),
        "page",
        *OBSERVATION_COLUMNS[1:],
    ) == [
        (1, 3, day("2024-02-29"), None),
        (2, 1, day("2024-02-29"), 4.0),
    ]
    assert collect_rows(
        explode_observations(treasury.read(responses_df, mapping_df), "row_count"),
        "row_count",
        "value",
    ) == [(2, 4.0)]


def test_treasury_classifies_outcomes():
    record = ("2024-01-31", "1")
    expected = {
        "no total": "ok",
        "ends early": "ok",
        "no records": "empty",
        "gap": "error",
        "no first page": "error",
        "no last page": "error",
        "failed page": "error",
        "bad date": "error",
        "all dropped": "error",
    }
    responses_df = responses(
        make_treasury_page("no total", 1, None, record),
        make_treasury_page("no total", 2, None, record, http_status=500),
        make_treasury_page("ends early", 1, 5, record),
        make_treasury_page("ends early", 2, 5),
        make_treasury_page("no records", 1, 0),
        make_treasury_page("gap", 1, 3, record),
        make_treasury_page("gap", 3, 3, record),
        make_treasury_page("no first page", 2, 2, record),
        make_treasury_page("no last page", 1, 2, record),
        make_treasury_page("failed page", 1, 2, record),
        make_treasury_page("failed page", 2, 2, record, http_status=502),
        make_treasury_page("bad date", 1, 1, record, ("31.01.2024", "1")),
        make_treasury_page("all dropped", 1, 1, ("2024-01-31", None)),
        make_treasury_page("unmapped", 1, 1, record),
    )
    assert outcomes(
        treasury.read(responses_df, mapping("TREASURY", *expected))
    ) == expected | {"unmapped": "error"}


def test_census_resolves_columns_by_name_and_drops_non_numeric_rows():
    table = [
        ["x", "amount", "when", "amount"],
        ["", "(S)", "junk"],
        ["", "1"],
        [],
        ["", " 36 ", "2024-02", "9"],
    ]
    readings_df = census.read(
        responses(make_response("CENSUS", "A", table)), mapping("CENSUS", "A"), runs()
    )
    assert collect_rows(explode_observations(readings_df), *OBSERVATION_COLUMNS) == [
        ("A", 4, day("2024-02-01"), 36.0)
    ]


def test_census_classifies_trade_outcomes():
    header = ["when", "amount"]
    cases = {
        "no content": ("empty", [header, ["2024-01", "1"]], 204),
        "no table": ("empty", "<html>", 200),
        "only a header": ("empty", [["other"]], 200),
        "nothing": ("empty", [], 200),
        "no column": ("error", [["when"], ["2024-01"]], 200),
        "bad date": ("error", [header, ["2024-01", "1"], [None, "2"]], 200),
        "refused": ("error", [header], 400),
    }
    response_rows = [
        make_response("CENSUS", request_id, body, http_status=status)
        for request_id, (_, body, status) in cases.items()
    ]
    readings_df = census.read(
        responses(*response_rows, make_response("CENSUS", "unmapped", [])),
        mapping("CENSUS", *cases),
        runs(),
    )
    assert outcomes(readings_df) == {
        request_id: case[0] for request_id, case in cases.items()
    } | {"unmapped": "error"}


def make_discovery_response(request_id: str, *rows: list, **overrides) -> dict:
    table = [["time_slot_id", "time_slot_date", "cell_value"], *rows]
    return make_response("CENSUS", request_id, table, role="discovery", **overrides)


def test_census_selects_time_slot_with_most_valid_rows_in_window():
    old_row = ["b", "2025-07-31", "1"]
    recent_row = ["a", "2025-08-01", "1"]
    responses_df = responses(
        make_discovery_response(
            "window",
            old_row,
            old_row,
            recent_row,
            ["b", "2025-09-01", "(NA)"],
            [None, "2025-09-01", "1"],
        ),
        make_discovery_response(
            "unknown run", old_row, old_row, recent_row, run_id="other"
        ),
        make_discovery_response("tie", ["9", "2025-09", "1"], ["10", "2025-09", "1"]),
        make_discovery_response("none", old_row),
    )
    mapping_df = mapping("CENSUS", "window", "unknown run", "tie", "none", is_eits=True)
    assert collect_rows(
        census.read(responses_df, mapping_df, runs("r")),
        "request_id",
        "time_slot_id",
        "valid_rows",
    ) == [
        ("none", None, None),
        ("tie", "10", 1),
        ("unknown run", "b", 2),
        ("window", "a", 1),
    ]


def test_census_filters_indicators_to_selected_time_slot():
    discovery_row = ["a", "2025-09-01", "1"]
    table_with_slots = [
        ["when", "amount", "time_slot_id"],
        ["junk", "1", "b"],
        ["junk", "1"],
        ["2025-08-15", "2", "a"],
    ]
    table_without_slots = [["when", "amount"], ["2025-08-15", "3"]]
    expected = {
        "slotted": "ok",
        "plain": "ok",
        "no slot": "empty",
        "no data": "error",
        "no discovery": "error",
        "failed discovery": "error",
    }
    responses_df = responses(
        *[
            make_discovery_response(request_id, discovery_row)
            for request_id in ("slotted", "plain", "no data")
        ],
        make_discovery_response("no slot"),
        make_discovery_response("failed discovery", discovery_row, http_status=503),
        make_response("CENSUS", "slotted", table_with_slots),
        make_response("CENSUS", "no slot", None, http_status=500),
        *[
            make_response("CENSUS", request_id, table_without_slots)
            for request_id in ("plain", "no discovery", "failed discovery")
        ],
    )
    readings_df = census.read(
        responses_df, mapping("CENSUS", *expected, is_eits=True), runs("r")
    )
    assert outcomes(readings_df) == expected
    assert collect_rows(explode_observations(readings_df), *OBSERVATION_COLUMNS) == [
        ("plain", 1, day("2025-08-15"), 3.0),
        ("slotted", 3, day("2025-08-15"), 2.0),
    ]


def test_request_with_unknown_source_has_error_outcome():
    landing = make_landing(
        runs("r"),
        entries(),
        make_reserve_response("A"),
        make_response("reserve", "B", {}),
        make_response("reserve", "B", {}),
    )
    assert collect_rows(landing.outcomes(), "source", "request_id", "outcome") == [
        ("RESERVE", "A", "empty"),
        ("reserve", "B", "error"),
    ]
