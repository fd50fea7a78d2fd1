"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.building import get_query_plan
from tidegauge.session import CHECKPOINT_DIR_SETTING, build_session
from tidegauge.skew.groups import GROUP_LIMIT_SETTING
from tidegauge.store import Store


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with one that has daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            # Many tiny queries run fastest with low parallelism, small memory pages, C1-only JIT and the serial GC.
            "spark.default.parallelism": "2",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC -XX:+UseTransparentHugePages"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    modified_keys = []

    def set_conf(key: str, value: object) -> None:
        modified_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.fixture
def materialized_plans(spark, monkeypatch, configure) -> list[str]:
    """Capture the query plan of every DataFrame checkpointed during the test."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture(params=["ordinary groups", "oversized groups"])
def any_group_size(request, configure) -> None:
    """Run a test twice, the second time treating every group of more than two rows as oversized."""
    if request.param == "oversized groups":
        configure(GROUP_LIMIT_SETTING, 2)
