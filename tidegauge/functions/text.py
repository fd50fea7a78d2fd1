"""Column expressions for building messages, IDs and metadata."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of items listed in a message. The rest are reported as a count.
MAX_LISTED_ITEMS = 5


def format_truncated_list(items: Column, total: Column, suffix_format: str) -> Column:
    """Join `items` with commas and append the number of omitted items, if any, using `suffix_format`."""
    omitted_count = total - F.size(items)
    suffix = F.when(
        omitted_count > 0, F.format_string(suffix_format, omitted_count)
    ).otherwise("")
    return F.concat(F.array_join(items, ", "), suffix)


def append_error(existing: Column, new_error: Column) -> Column:
    """Append an error to an existing message, which may be null or empty."""
    return F.concat_ws("; ", F.nullif(existing, F.lit("")), new_error)


def format_compact_number(number: Column) -> Column:
    """Format a number as a string, omitting the decimals for whole numbers."""
    return F.when(number % 1 == 0, F.format_string("%.0f", number)).otherwise(
        number.cast("string")
    )


def metadata_json(**figures: Column | str) -> Column:
    """Serialize the given columns to a JSON object, preserving types and nulls."""
    fields = [
        part for name, column in figures.items() for part in (F.lit(name), column)
    ]
    return F.to_json(F.named_struct(*fields), {"ignoreNullFields": "false"})


def stable_id(*columns: str) -> Column:
    """Hash the columns into a deterministic ID, so a retried job assigns each row the same ID."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)
