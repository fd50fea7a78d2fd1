"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tidegauge.llm.balanced import BROADCAST_BYTES_SETTING


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(params=["broadcast", "salted"])
def any_table_size(request, configure) -> None:
    """Run a test twice, the second time treating every lookup table as too large to broadcast."""
    if request.param == "salted":
        configure(BROADCAST_BYTES_SETTING, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
