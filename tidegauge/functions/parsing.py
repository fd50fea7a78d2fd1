"""Parse user-entered and provider strings into numbers, dates and codes. Invalid input yields null, never an error.

These functions take and return SQL expression strings, because they are mostly used inside SQL lambdas over arrays.
"""

from string import ascii_lowercase

# Spark's casts also accept strings like '1d', 'NaN' or '2025-1-1 noon', so the format is validated first.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Fast path for the common case: a plain decimal that is too short to overflow.
SHORT_DECIMAL_PATTERN = r"^-?[0-9]{1,30}+\.?[0-9]{0,30}+\z"

# Monthly, quarterly and annual period codes in labour statistics. M13 is an annual average, so it is excluded.
PERIOD_PATTERN = r"^(M(0?[1-9]|1[0-2])|Q0?[1-4]|A01)\z"

# Letters whose uppercase form is a single ASCII letter: a to z, the dotless i and the long s.
LOWERCASE_LETTERS = ascii_lowercase + "ıſ"


def to_number(text: str) -> str:
    """Parse a finite decimal with optional sign, decimal point, exponent and surrounding spaces."""
    number = f"try_cast({text} AS double)"
    is_finite = (
        f"{text} RLIKE r'{DECIMAL_PATTERN}' AND abs({number}) < double('infinity')"
    )
    return (
        f"if({text} RLIKE r'{SHORT_DECIMAL_PATTERN}' OR ({is_finite}), {number}, NULL)"
    )


def to_day(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return f"if({text} RLIKE r'{DATE_PATTERN}', try_cast({text} AS date), NULL)"


def to_numbers(texts: str) -> str:
    """Apply `to_number` to each element of a string array."""
    return _cast_array_with_fast_path(
        texts, "[-0-9.]{0,30}+", "double", to_number("text")
    )


def to_days(texts: str) -> str:
    """Apply `to_day` to each element of a string array."""
    return _cast_array_with_fast_path(
        texts, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date", to_day("text")
    )


def to_month(text: str) -> str:
    """Parse a yyyy-MM string into the first day of that month."""
    return to_day(f"concat({text}, '-01')")


def is_period(code: str) -> str:
    """Check whether a code is a valid monthly, quarterly or annual period code."""
    return f"{code} RLIKE r'{PERIOD_PATTERN}'"


def period_to_date(year: str, code: str) -> str:
    """Convert a four-digit year and a period code, such as M06 or Q4, to the period's start date."""
    month_offset = f"(try_cast(substring({code}, 2) AS int) - 1) * if(startswith({code}, 'Q'), 3, 1)"
    year_start = to_day(f"concat({year}, '-01-01')")
    return f"if({is_period(code)}, add_months({year_start}, {month_offset}), NULL)"


def to_upper_code(text: str) -> str:
    """Uppercase only the letters that affect comparison with an ASCII code, such as a provider name.

    Spark's `upper` would also work, but its first call spends seconds loading Unicode tables on every executor.
    """
    return f"translate({text}, '{LOWERCASE_LETTERS}', '{LOWERCASE_LETTERS.upper()}')"


def _cast_array_with_fast_path(
    texts: str, safe_pattern: str, element_type: str, fallback_expr: str
) -> str:
    """Cast the whole array at once if one regex match shows all elements are safe to cast, else parse each element."""
    all_safe = rf"concat_ws(';', {texts}, '') RLIKE r'^(?:{safe_pattern};)*+\z'"
    return f"if({all_safe}, try_cast({texts} AS array<{element_type}>), transform({texts}, text -> {fallback_expr}))"
