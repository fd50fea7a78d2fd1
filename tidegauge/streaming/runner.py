"""Helpers for reading file streams and running a job on each micro-batch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# State is never evicted, so keep it on disk in RocksDB with changelog checkpointing unless the session overrides this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_STREAM_START_LOCK = Lock()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files recursively from `path`, oldest first, using an explicit schema."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, file_format, schema)


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as '1 minute', the query runs until stopped. Without one, it processes all available
    data and stops. Restarting with the same `checkpoint` directory resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Run `process_batch` on each micro-batch of new or updated rows. A batch may be replayed after a crash."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )
        with _stream_defaults(stream_df.sparkSession):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


def with_batch_shuffle_partitions(
    spark: SparkSession, job: Callable[[DataFrame], object]
) -> Callable[[DataFrame], None]:
    """Wrap a micro-batch job to use the session's shuffle partition count instead of the stream's state partition count."""
    with _STREAM_START_LOCK:
        session_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)

    def process_batch(batch_df: DataFrame) -> None:
        conf = batch_df.sparkSession.conf
        state_partitions = conf.get(_SHUFFLE_PARTITIONS_SETTING)
        conf.set(_SHUFFLE_PARTITIONS_SETTING, session_partitions)
        try:
            job(batch_df)
        finally:
            conf.set(_SHUFFLE_PARTITIONS_SETTING, state_partitions)

    return process_batch


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a query can copy them at startup.

    Each shuffle partition has its own RocksDB instance, so the default is one partition per core.
    """
    defaults = STATE_STORE_SETTINGS | {
        _SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
