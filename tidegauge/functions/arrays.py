"""SQL helpers for the arrays that hold a response's observations."""

# An observation takes 12 bytes in two primitive arrays, `dates` and `values`, and at least 32 in an array of structs.
OBSERVATION_ARRAYS = ("figures.observation_date AS dates", "figures.value AS values")
ZIPPED_OBSERVATIONS = "cast(arrays_zip(dates, values) AS array<struct<observation_date: date, value: double>>)"


def evaluate_once(expression: str) -> str:
    """Return select-list SQL that evaluates an expensive expression exactly once per row.

    Spark inlines a plain projection into any downstream filter on it, even inside a lambda, where an array would
    then be re-sorted for each of its elements. Wrapping the expression in a generator prevents this inlining.
    """
    return f"explode(array({expression}))"
