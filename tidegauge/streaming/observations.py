"""Streaming jobs that update observations. Results do not depend on batch boundaries or arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.measures import is_rapid_change
from tidegauge.operators.revisions import FETCH_ORDER
from tidegauge.operators.series import get_latest_two_rows
from tidegauge.plans.ingest import ingest, merge_runs
from tidegauge.plans.upsert import upsert_fetched
from tidegauge.schemas import OBSERVATION_KEY
from tidegauge.skew.groups import last_row_per_group
from tidegauge.sources.landing import Landing
from tidegauge.store import Store
from tidegauge.store.tables import LATEST_VALUES
from tidegauge.streaming.runner import Progress, with_batch_shuffle_partitions


def stream_upsert(
    fetched: DataFrame, store: Store, progress: Progress
) -> StreamingQuery:
    """Upsert a stream of fetched rows into the observations table. A late row never overwrites a newer one."""
    upsert_batch = with_batch_shuffle_partitions(
        store.spark, lambda batch_df: upsert_fetched(store, batch_df, keep_newer=True)
    )
    return progress.start(fetched, upsert_batch)


def stream_runs(
    runs: DataFrame,
    load_landing: Callable[[], Landing],
    store: Store,
    progress: Progress,
    audit: bool = True,
) -> StreamingQuery:
    """Ingest each run as it arrives; its responses must land first. A late run never overwrites a newer one.

    `load_landing` is called for every micro-batch to pick up the latest responses and config. If `audit` is
    False, observations are only merged, and the quality checks and ingestion log are left to a batch job.
    """
    job = ingest if audit else merge_runs
    return progress.start(
        runs,
        with_batch_shuffle_partitions(
            store.spark, lambda batch_df: job(store, load_landing().of_runs(batch_df))
        ),
    )


def stream_latest_values(
    fetched: DataFrame, store: Store, progress: Progress
) -> StreamingQuery:
    """Maintain each series' latest value, latest change and rapid-change flag in the `latest_values` table.

    The table doubles as the stream's state: each row stores the latest fetch for each of the series' two most
    recent dates. This is sufficient because an older date can never re-enter the top two.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        existing_df = store.look_up(LATEST_VALUES, batch_df).select(
            "series_id", F.inline("fetches")
        )
        store.upsert(
            LATEST_VALUES, _compute_latest_values(existing_df.unionByName(batch_df))
        )

    valid_df = fetched.filter("observation_date IS NOT NULL").select(
        *OBSERVATION_KEY, *FETCH_ORDER, "value"
    )
    return progress.start(valid_df, upsert_batch)


def _compute_latest_values(fetches_df: DataFrame) -> DataFrame:
    value = F.col("value")
    prev_value = F.col("prev_value")
    fetch_struct = F.struct("observation_date", *FETCH_ORDER, "value")
    return (
        get_latest_two_rows(
            last_row_per_group(fetches_df, OBSERVATION_KEY, FETCH_ORDER)
        )
        .groupBy("series_id")
        .agg(F.sort_array(F.collect_list(fetch_struct), asc=False).alias("fetches"))
        .selectExpr(
            "*",
            "fetches[0].observation_date AS observation_date",
            "fetches[0].value AS value",
            "get(fetches, 1).value AS prev_value",
        )
        .withColumns(
            {
                "delta": value - prev_value,
                "rapid_change": is_rapid_change(value, prev_value),
            }
        )
    )
