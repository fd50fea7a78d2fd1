"""Ad hoc maintenance jobs: patching the run log and exporting a table to another store."""

from pyspark.sql import DataFrame

from tidegauge.operators.audit import last_patches, patched_runs
from tidegauge.session import materialize
from tidegauge.sources.files import write_csv
from tidegauge.store import Store, retried
from tidegauge.store.tables import INGESTION_LOG, Table


@retried
def patch_runs(store: Store, actions_df: DataFrame) -> None:
    """Apply operators' status and error corrections to the run log, upserting only the changed rows."""
    patches_df = materialize(last_patches(actions_df))
    with store.transaction() as txn:
        txn.upsert(
            INGESTION_LOG,
            patched_runs(store.read_around(INGESTION_LOG, patches_df), patches_df),
        )


def export_table(table: Table, df: DataFrame, path: str) -> None:
    """Write a table's rows as CSV files that `loading.import_table` can load into another store."""
    write_csv(table.conform(df), path)
