"""Fuzz test comparing all readers with a pure Python reference on thousands of randomly corrupted responses."""

import json
import math
import random
import re
from datetime import date

from tests.building import config, mapping, make_response, responses, collect_rows, runs
from tidegauge.sources.landing import Landing

START_MONTH = "2025-08"
VALUES = ["1", "2.5", " 3 ", "-4e2", "5", "6", ".", "", "(NA)", "[x]", "1e999", None]
DAYS = ["2025-07-31", "2025-08-01", "2025-09-15"] * 8 + [
    "2025-02-30",
    "2025-08",
    "",
    None,
]
MONTHS = ["2025-07", "2025-08"] * 10 + ["2025-13", "2025-08-01", None]
PERIOD_START_MONTHS = {"M01": 1, "M2": 2, "M12": 12, "Q2": 4, "Q04": 10, "A01": 1}
SPENT = "REQUEST COULD NOT BE SERVICED, daily threshold"


class RequestFailedError(Exception):
    """Raised when a request fails and yields no observations. The argument is the request outcome."""


def require(condition: object, outcome: str = "error") -> None:
    if not condition:
        raise RequestFailedError(outcome)


def number(text: str | None) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def parse_date_or_fail(text: str | None) -> date:
    require(re.fullmatch(r"\d{4}-\d\d-\d\d", text or ""))
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise RequestFailedError("error") from None


def parse_last_attempt_body(
    attempts: list[dict], role: str = "data", page: int = 1
) -> object:
    """Return the parsed JSON body of the last attempt, or None if it is missing or malformed."""
    matching = [
        attempt
        for attempt in attempts
        if (attempt["role"], attempt["page"]) == (role, page)
    ]
    require(matching and matching[-1]["http_status"] in range(200, 300))
    if (matching[-1]["source"], matching[-1]["http_status"]) == ("CENSUS", 204):
        return None
    try:
        return json.loads(matching[-1]["body"])
    except (TypeError, ValueError):
        return None


def read_reserve(attempts: list[dict]) -> list[tuple]:
    body = parse_last_attempt_body(attempts)
    require(isinstance(body, dict))
    items = enumerate(body.get("observations", []), 1)
    return [
        (1, item_no, parse_date_or_fail(item["date"]), number(item["value"]))
        for item_no, item in items
    ]


def read_bls(attempts: list[dict]) -> list[tuple]:
    body = parse_last_attempt_body(attempts)
    require(isinstance(body, dict))
    require(
        body.get("status") == "REQUEST_SUCCEEDED",
        "quota" if body.get("message", [])[:1] == [SPENT] else "error",
    )
    items = body["Results"]["series"][0]["data"] if body["Results"]["series"] else []
    rows = [
        (
            1,
            item_no,
            parse_date_or_fail(
                f"{item['year']}-{PERIOD_START_MONTHS[item['period']]:02d}-01"
            ),
            number(item["value"]),
        )
        for item_no, item in enumerate(items, 1)
        if item["period"] in PERIOD_START_MONTHS
    ]
    require(rows or not items)
    return rows


def read_treasury(attempts: list[dict]) -> list[tuple]:
    records = []
    for page in range(1, 99):
        body = parse_last_attempt_body(attempts, page=page)
        require(isinstance(body, dict))
        records += [
            (page, item_no, record)
            for item_no, record in enumerate(body.get("data", []), 1)
        ]
        if not body.get("data") or page >= int(body["meta"].get("total-pages", 1)):
            break
    valid_records = [
        (page, item_no, record)
        for page, item_no, record in records
        if record["when"] and record["amount"]
    ]
    require(valid_records or not records)
    return [
        (page, item_no, parse_date_or_fail(record["when"]), number(record["amount"]))
        for page, item_no, record in valid_records
    ]


def table_to_records(body: object) -> list[dict]:
    return (
        [dict(zip(body[0], row, strict=False)) for row in body[1:]]
        if isinstance(body, list)
        else []
    )


def read_trade(attempts: list[dict], slot: str | None = None) -> list[tuple]:
    body = parse_last_attempt_body(attempts)
    records = table_to_records(body)
    require(not records or {"when", "amount"} <= set(body[0]))
    return [
        (
            1,
            item_no,
            parse_date_or_fail(record["when"] if slot else f"{record['when']}-01"),
            number(record["amount"]),
        )
        for item_no, record in enumerate(records, 1)
        if "when" in record and number(record.get("amount")) is not None
        if slot is None
        or "time_slot_id" not in body[0]
        or record.get("time_slot_id") == slot
    ]


def read_indicator(attempts: list[dict]) -> list[tuple]:
    slots = [
        record["time_slot_id"]
        for record in table_to_records(parse_last_attempt_body(attempts, "discovery"))
        if record.get("time_slot_id") and number(record.get("cell_value")) is not None
        if (record.get("time_slot_date") or "")[:7] >= START_MONTH
    ]
    return read_trade(attempts, max(sorted(slots), key=slots.count)) if slots else []


READERS = {
    "reserve": ("RESERVE", read_reserve, [("data", 1)]),
    "bls": ("BLS", read_bls, [("data", 1)]),
    "treasury": ("TREASURY", read_treasury, [("data", 1), ("data", 2), ("data", 3)]),
    "trade": ("CENSUS", read_trade, [("data", 1)]),
    "indicator": ("CENSUS", read_indicator, [("discovery", 1), ("data", 1)]),
}


def random_body(rng: random.Random, kind: str, role: str) -> object:
    def random_records(**choices: list) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(rng.randrange(5))
        ]

    def random_table(**choices: list) -> list[list]:
        header = [
            name
            for name in rng.sample(list(choices), len(choices))
            if rng.random() > 0.07
        ]
        rows = [
            [record[name] for name in header]
            for record in random_records(**choices) + random_records(**choices)
        ]
        return [header, *[row[: rng.choice([9] * 8 + [0, 1, 2])] for row in rows]]

    slots = ["9", "9", "10", "10", None]
    if kind == "reserve":
        return {"observations": random_records(date=DAYS, value=VALUES)}
    if kind == "bls":
        field_choices = {
            "year": ["2025"] * 20 + ["25", None],
            "period": [*PERIOD_START_MONTHS, "M13", "q1", None],
            "value": VALUES,
        }
        return {
            "status": rng.choice(
                ["REQUEST_SUCCEEDED"] * 4 + ["REQUEST_NOT_PROCESSED", None]
            ),
            "message": rng.sample([SPENT, "other"], rng.randrange(3)),
            "Results": {
                "series": [
                    {"data": random_records(**field_choices)}
                    for _ in range(rng.choice([0, 1, 1, 1, 2]))
                ]
            },
        }
    if kind == "treasury":
        meta = rng.choice(
            [{}, *[{"total-pages": total} for total in (0, 2, "2", 3, 4)]]
        )
        return {"data": random_records(when=DAYS, amount=VALUES), "meta": meta}
    if role == "discovery":
        return random_table(time_slot_id=slots, time_slot_date=DAYS, cell_value=VALUES)
    return random_table(
        when=MONTHS if kind == "trade" else DAYS, amount=VALUES, time_slot_id=slots
    )


def random_attempts(rng: random.Random, kind: str, request_id: str) -> list[dict]:
    """Generate at least one random attempt, because a request with no landed responses produces no result."""
    source, _, expected_pages = READERS[kind]
    attempts = []
    for role, page in [
        *expected_pages,
        rng.choice([("data", 0), ("data", 5), ("discovery", 2), ("other", 1)]),
    ]:
        for _ in range(rng.choice([0, 2, 2] + [1] * 12)):
            text = json.dumps(random_body(rng, kind, role))
            body = rng.choice(
                [text[: rng.randrange(len(text))], text + "]", "{}", "[]", None]
                + [text] * 45
            )
            status = rng.choice([None, 204, 299, 300, 500] + [200] * 45)
            attempts.append(
                make_response(
                    source, request_id, body, role=role, page=page, http_status=status
                )
            )
    return attempts or random_attempts(rng, kind, request_id)


def test_readers_match_reference_implementation():
    rng = random.Random(17)
    request_ids = {kind: [f"{kind} {i}" for i in range(400)] for kind in READERS}
    all_attempts = []
    expected_outcomes = []
    expected_observations = []
    for kind, (_, reference_reader, _) in READERS.items():
        for request_id in request_ids[kind]:
            attempts = random_attempts(rng, kind, request_id)
            all_attempts += attempts
            try:
                rows = reference_reader(attempts)
            except RequestFailedError as exc:
                expected_outcomes.append((request_id, exc.args[0], 0))
            else:
                expected_outcomes.append(
                    (request_id, "ok" if rows else "empty", len(rows))
                )
                expected_observations += [(request_id, *row) for row in rows]
    mappings_df = (
        mapping("TREASURY", *request_ids["treasury"])
        .union(mapping("CENSUS", *request_ids["trade"]))
        .union(mapping("CENSUS", *request_ids["indicator"], is_eits=True))
    )

    landing = Landing(runs("r"), config(), responses(*all_attempts), mappings_df)

    assert (
        len(
            {
                (request_id.split()[0], outcome)
                for request_id, outcome, _ in expected_outcomes
            }
        )
        == 16
    )
    assert collect_rows(
        landing.outcomes(), "request_id", "outcome", "row_count"
    ) == sorted(expected_outcomes)
    assert collect_rows(
        landing.figures(), "request_id", "page", "item_no", "observation_date", "value"
    ) == sorted(expected_observations)
