"""Upsert staged fetch batches into a store's observations table."""

from pyspark.sql import DataFrame

from tidegauge.operators import merge, revisions
from tidegauge.schemas import OBSERVATION_KEY
from tidegauge.session import materialize, run_concurrently
from tidegauge.skew.groups import last_row_per_group, reduce_by_group
from tidegauge.store import Store, retried
from tidegauge.store.tables import OBSERVATIONS, REJECTED_ROWS, SERIES_CATALOG, VINTAGES


@retried
def upsert_fetched(store: Store, fetched: DataFrame, keep_newer: bool = False) -> None:
    """Atomically upsert staged fetch batches, keeping the latest fetched value for each series and date.

    Rows with a null date or a series missing from the catalog go to the `rejected_rows` table instead. Only the
    latest row per key is written. Existing observations are read only with `keep_newer`, which preserves those
    that are newer than the incoming rows.
    """
    with store.transaction() as txn:
        valid_df, rejected_df = merge.split_valid_and_rejected(
            fetched, store.read(SERIES_CATALOG)
        )
        if keep_newer:
            existing_df = store.versions_around(OBSERVATIONS, valid_df)
            latest_df = merge.filter_newer_writes(
                merge.build_fetch_writes(valid_df), existing_df
            )
        else:
            latest_df = merge.build_fetch_writes(
                reduce_by_group(
                    valid_df.drop("batch_id"), "series_id", _get_latest_fetches
                )
            )
        upsert_df = materialize(OBSERVATIONS.conform(latest_df))
        run_concurrently(
            store.spark,
            lambda: txn.upsert(OBSERVATIONS, upsert_df),
            lambda: txn.append(
                REJECTED_ROWS, store.unstored(REJECTED_ROWS, rejected_df)
            ),
        )


def rebuild_vintages(store: Store, fetched: DataFrame) -> None:
    """Overwrite the `vintages` table from `fetched`, which must hold the full fetch history of its periods."""
    store.overwrite(VINTAGES, revisions.build_vintage_history(fetched))


def _get_latest_fetches(fetched: DataFrame) -> DataFrame:
    return last_row_per_group(fetched, OBSERVATION_KEY, revisions.FETCH_ORDER)
