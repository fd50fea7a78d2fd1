"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = """
    row key size source_size target taken position place fingerprint document leader component_id host host_rejected
    kept failed_rules n_words words lines removed text_hash ids decoded spans found score held_out block _key _salt
    a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï CÖDE stays joined \U0001f30a é İ ß \x00 \x1f",
    "\n\ntrailing line feeds\n\n",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: object, n_words: int = 40) -> str:
    """Generate a line of random words that is unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    return spark.createDataFrame(
        [(*row, "web")[:3] for row in rows], "doc_id long, text string, source string"
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[F.lit("extra").alias(name) for name in CLASHING_NAMES])


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows, and an id with two texts."""
    duplicate_row = (100, random_text("repeated"), "web")
    return [
        *[(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        duplicate_row,
        duplicate_row,
        (101, random_text("first version"), "web"),
        (101, random_text("second version"), "web"),
        (None, random_text("no id"), "web"),
        (102, random_text("no source"), None),
        (None, None, None),
        (
            103,
            "\n".join(random_text(line_number, 50) for line_number in range(1500)),
            "long",
        ),
    ]


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
