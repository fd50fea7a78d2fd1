"""Column expressions for changes between observations and counts by severity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.schemas import SEVERITIES

# Changes from a base of smaller magnitude than this are too noisy to flag as rapid.
MIN_RAPID_CHANGE_BASE = 0.1


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change relative to the signed base, or null if the base is null or zero."""
    return F.try_divide(value - base, base) * 100


def is_rapid_change(value: Column, base: Column) -> Column:
    """Check whether a value changed by more than 100 percent. Exactly doubling or falling to zero does not count."""
    is_rapid = (F.abs(base) >= MIN_RAPID_CHANGE_BASE) & (
        F.abs(value - base) > F.abs(base)
    )
    return F.coalesce(is_rapid, F.lit(False))


def severity_column_names(pattern: str = "{}_count") -> list[str]:
    """Return the column names produced by `severity_counts`, most severe first."""
    return [pattern.format(severity) for severity in SEVERITIES]


def severity_counts(pattern: str = "{}_count") -> list[Column]:
    """Return aggregates that count a group's critical, warning and info rows. Severities must match exactly."""
    return [
        F.expr(f"count_if(severity = '{name}') AS {pattern.format(name)}")
        for name in SEVERITIES
    ]
