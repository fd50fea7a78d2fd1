"""Definitions of the stored tables: schemas, keys and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidegauge import schemas
from tidegauge.operators import summaries


@dataclass(frozen=True)
class Table:
    """A table definition.

    The table is partitioned by the month of `dated_by` (or its year if `yearly`) and by a hash of `bucketed_by`,
    its lookup column. With `bloom_filter`, each row group has a Bloom filter on that column.
    If `parent` is set, every row has a foreign key referencing that table's key.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    bucketed_by: str
    dated_by: str | None = None
    yearly: bool = False
    bloom_filter: bool = False
    parent: "Table | None" = None
    summary: "Summary | None" = None

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, excluding the partition column."""
        return StructType.fromDDL(self.ddl)

    @property
    def required(self) -> list[str]:
        """The names of the NOT NULL columns."""
        return [field.name for field in self.schema if not field.nullable]

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Project and cast `df` to the table schema, keeping `extra_cols`. Missing nullable columns become null."""
        input_cols, schema = set(df.columns), self.schema
        if missing := [name for name in self.required if name not in input_cols]:
            raise ValueError(
                f"Rows for {self.name} lack the required columns {', '.join(missing)}."
            )
        cast_exprs = [
            f"cast({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ]
        return df.selectExpr(
            *cast_exprs, *[name for name in extra_cols if name not in schema.names]
        )


@dataclass(frozen=True)
class Summary:
    """A summary table that is incrementally updated with every write to its base table.

    `update` builds new summary rows from the previous ones, the written rows matching `covers`, and whether those
    replace existing rows. Deleting base rows is allowed only if the summary can safely retain them (`outlives_rows`).
    """

    table: Table
    update: Callable[[DataFrame, DataFrame, bool], DataFrame]
    covers: str = "true"
    outlives_rows: bool = False


_YEAR_AND_SERIES_LAYOUT = {
    "dated_by": "observation_date",
    "yearly": True,
    "bucketed_by": "series_id",
}
_RUN_LAYOUT = {"bucketed_by": "run_id", "bloom_filter": True}

SERIES_CATALOG = Table(
    "series_catalog", schemas.SERIES_CATALOG, ("series_id",), bucketed_by="series_id"
)

SERIES_SUMMARY = Table(
    "series_summary", summaries.SUMMARY_SCHEMA, ("series_id",), bucketed_by="series_id"
)

# For lineage, each merged observation records the run or fetched row that wrote it.
OBSERVATIONS = Table(
    "observations",
    f"{schemas.OBSERVATIONS}, written_by_run string, written_by_row bigint",
    tuple(schemas.OBSERVATION_KEY),
    **_YEAR_AND_SERIES_LAYOUT,
    parent=SERIES_CATALOG,
    summary=Summary(SERIES_SUMMARY, summaries.update_summaries),
)

# Runs logged by this store end after they start, so lookups scan from the start. Loaded rows can have any timestamp.
LOADED_RUNS = Table(
    "loaded_runs",
    "run_id string NOT NULL, run_timestamp timestamp_ntz",
    ("run_id", "run_timestamp"),
    **_RUN_LAYOUT,
)

# `provisional` is true for an aborted run, false for a run logged by this store, and null for a loaded row.
INGESTION_LOG = Table(
    "ingestion_log",
    f"""{schemas.INGESTION_LOG}, patched_by bigint, started_at timestamp_ntz, provisional boolean,
    finished_sources array<string>, series_covered bigint""",
    ("run_id",),
    **_RUN_LAYOUT,
    dated_by="run_timestamp",
    summary=Summary(
        LOADED_RUNS,
        lambda previous_df, written_df, is_merge: written_df.select(
            *LOADED_RUNS.key
        ).distinct(),
        covers="provisional IS NULL",
        outlives_rows=True,
    ),
)

DQ_REPORT = Table(
    "dq_report",
    f"{schemas.DQ_REPORT}, finding_no int",
    ("report_id",),
    **_RUN_LAYOUT,
    dated_by="finding_timestamp",
    parent=INGESTION_LOG,
)

ALERT_HISTORY = Table(
    "alert_history",
    f"{schemas.ALERT_HISTORY}, run_id string, rule_id bigint, rule_occurrence int",
    ("alert_id",),
    bucketed_by="alert_id",
    bloom_filter=True,
    dated_by="timestamp",
)

# Every store has these five tables. The ones below are created on first use.
CORE_TABLES = (SERIES_CATALOG, OBSERVATIONS, INGESTION_LOG, DQ_REPORT, ALERT_HISTORY)

# The series processed by each run, including failures. Each row is committed atomically with its observations.
RUN_SERIES = Table(
    "run_series",
    """run_id string NOT NULL, series_id string NOT NULL, mode string NOT NULL, started_at timestamp_ntz NOT NULL,
    entry_id bigint NOT NULL, source string NOT NULL, used_source string NOT NULL, outcome string NOT NULL,
    failed boolean NOT NULL, reason string, in_catalog boolean NOT NULL, frequency string,
    rows_fetched bigint NOT NULL, rows_processed bigint NOT NULL, rows_inserted bigint NOT NULL""",
    ("run_id", "series_id"),
    **_RUN_LAYOUT,
    dated_by="started_at",
)

REJECTED_ROWS = Table(
    "rejected_rows",
    f"{schemas.FETCHED_ROWS}, reason string NOT NULL",
    ("row_id",),
    bucketed_by="row_id",
)

VINTAGES = Table(
    "vintages",
    """series_id string NOT NULL, observation_date date NOT NULL, vintage_no int NOT NULL, value double,
    valid_from timestamp_ntz NOT NULL, valid_to timestamp_ntz""",
    (*schemas.OBSERVATION_KEY, "vintage_no"),
    **_YEAR_AND_SERIES_LAYOUT,
)

ALERT_DIGESTS = Table(
    "alert_digests",
    """config_id bigint NOT NULL, digest_date date NOT NULL, critical_count bigint NOT NULL,
    warning_count bigint NOT NULL, info_count bigint NOT NULL, total_count bigint NOT NULL""",
    ("config_id", "digest_date"),
    bucketed_by="config_id",
    dated_by="digest_date",
)

DIGEST_OUTBOX = Table(
    "digest_outbox",
    """alert_id string NOT NULL, config_id bigint NOT NULL, digest_date date NOT NULL, place int NOT NULL,
    rule_name string NOT NULL, severity string NOT NULL, description string, timestamp timestamp_ntz NOT NULL,
    details string, featured boolean NOT NULL, critical_count bigint NOT NULL, warning_count bigint NOT NULL,
    info_count bigint NOT NULL, total_count bigint NOT NULL""",
    ("config_id", "digest_date", "place"),
    bucketed_by="config_id",
    dated_by="digest_date",
)

ALERT_COOLDOWNS = Table(
    "alert_cooldowns",
    "config_id bigint NOT NULL, rule_name string NOT NULL, last_emitted timestamp_ntz NOT NULL",
    ("config_id", "rule_name"),
    bucketed_by="config_id",
)

LATEST_VALUES = Table(
    "latest_values",
    """series_id string NOT NULL, observation_date date NOT NULL, value double, prev_value double, delta double,
    rapid_change boolean NOT NULL,
    fetches array<struct<observation_date: date, fetched_at: timestamp_ntz, row_id: bigint, value: double>>""",
    ("series_id",),
    bucketed_by="series_id",
)

RUN_HEALTH = Table(
    "run_health",
    """run_id string NOT NULL, config_id bigint NOT NULL, run_timestamp timestamp_ntz NOT NULL,
    status string NOT NULL, dq_critical bigint NOT NULL, dq_warning bigint NOT NULL, dq_info bigint NOT NULL,
    passed boolean NOT NULL""",
    ("run_id",),
    bucketed_by="run_id",
    dated_by="run_timestamp",
)

ALL_TABLES = (
    *CORE_TABLES,
    SERIES_SUMMARY,
    LOADED_RUNS,
    RUN_SERIES,
    REJECTED_ROWS,
    VINTAGES,
    ALERT_DIGESTS,
    DIGEST_OUTBOX,
    ALERT_COOLDOWNS,
    LATEST_VALUES,
    RUN_HEALTH,
)
