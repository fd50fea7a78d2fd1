"""Edge case tests for the shared column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.building import day, make_df
from tidegauge.functions import dates, measures, parsing, text


def evaluate(expression: Column | str, ddl: str, cases: dict) -> dict:
    """Evaluate the expression with each key of `cases` as an input row and return the results by key."""
    df = make_df(ddl, [case if isinstance(case, tuple) else (case,) for case in cases])
    results = df.select(
        F.expr(expression) if isinstance(expression, str) else expression
    ).collect()
    return {case: row[0] for case, row in zip(cases, results, strict=True)}


def test_to_number_parses_only_finite_decimals():
    valid = {
        "3.6": 3.6,
        " -2 ": -2.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e3": 1000.0,
        "1E-2": 0.01,
    }
    invalid = [
        ".",
        "1,000",
        "1d",
        "1f",
        "4%",
        "NaN",
        "inf",
        "0x1p3",
        "(NA)",
        "",
        "1e999",
        "5\n",
        "\t5",
        "٣",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.to_number("t"), "t string", cases) == cases


def test_to_day_parses_only_valid_full_iso_dates():
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "2024-02-09T10",
        " 2024-02-09",
        "2024-02-09\n",
        "0000-01-01",
    ]
    cases = {"2024-02-29": day("2024-02-29")} | dict.fromkeys(invalid)
    assert evaluate(parsing.to_day("t"), "t string", cases) == cases


def test_to_month_returns_first_day_of_month():
    cases = {"2024-02": day("2024-02-01"), "2024-13": None, "2024-02-01": None}
    assert evaluate(parsing.to_month("t"), "t string", cases) == cases


def test_period_to_date_returns_first_day_of_period():
    start_months = {"M06": 6, "M6": 6, "M12": 12, "Q04": 10, "Q2": 4, "A01": 1}
    cases = {
        ("2024", code): day(f"2024-{month:02d}-01")
        for code, month in start_months.items()
    }
    cases |= {
        ("2024", code): None
        for code in ["M13", "M00", "M001", "Q05", "A1", "m06", "X99", "", None]
    }
    cases[("24", "M01")] = None
    assert (
        evaluate(parsing.period_to_date("y", "p"), "y string, p string", cases) == cases
    )


def test_freshness_days_depends_on_first_letter_of_frequency():
    cases = {
        "Daily, Close": 10,
        "w": 28,
        " Monthly ": 90,
        "Q": 200,
        "annual": 550,
        "Yearly": 180,
        "": 180,
        None: 180,
    }
    assert evaluate(dates.freshness_days("f"), "f string", cases) == cases


def test_rapid_change_requires_over_100_percent_change_and_minimum_base():
    rapid = [(2.01, 1.0), (-0.5, 1.0), (5.0, 0.1), (1.0, -1.0)]
    not_rapid = [
        (2.0, 1.0),
        (0.0, 1.0),
        (5.0, 0.09),
        (5.0, 0.0),
        (None, 1.0),
        (1.0, None),
    ]
    cases = dict.fromkeys(rapid, True) | dict.fromkeys(not_rapid, False)
    assert (
        evaluate(
            measures.is_rapid_change(F.col("v"), F.col("b")),
            "v double, b double",
            cases,
        )
        == cases
    )


def test_whole_numbers_are_formatted_without_decimals():
    cases = {3.0: "3", 2.5: "2.5", 2e7: "20000000", -1.0: "-1"}
    assert evaluate(text.format_compact_number(F.col("n")), "n double", cases) == cases


def test_append_error_handles_null_empty_and_existing_messages():
    cases = {None: "new", "": "new", "old": "old; new"}
    assert (
        evaluate(text.append_error(F.col("e"), F.lit("new")), "e string", cases)
        == cases
    )


def test_stable_id_avoids_concatenation_collisions():
    ids = evaluate(
        text.stable_id("a", "b"),
        "a string, b int",
        dict.fromkeys([("r1", 11), ("r11", 1)]),
    )
    assert len(set(ids.values())) == 2


def test_array_parsers_match_scalar_parsers():
    number_strings = [
        "3.6",
        "7.",
        "-.5",
        ".",
        "-",
        "1.2.3",
        "1-2",
        "1;2",
        " -2 ",
        "1e3",
        "1d",
        "NaN",
        "9" * 400,
        "5\n",
    ]
    date_strings = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-09T10",
        "0000-01-01",
        "2024-02-09;2024-02-10",
        "",
        None,
    ]
    input_df = make_df(
        "t string",
        [(value,) for value in (*number_strings, *date_strings, "2024-02-29")],
    )
    parser_cases = [
        (parsing.to_numbers, parsing.to_number, "'1.5'"),
        (parsing.to_days, parsing.to_day, "'2025-01-01'"),
    ]
    for parse_array, parse_scalar, valid_literal in parser_cases:
        for elements in (["t"], [valid_literal, "t", valid_literal]):
            comparison_df = input_df.selectExpr(
                parse_array(f"array({', '.join(elements)})"),
                f"array({', '.join(map(parse_scalar, elements))})",
            )
            assert [row for row in comparison_df.collect() if row[0] != row[1]] == []
