"""Access to the raw data that a fetcher landed for a set of runs, across all providers."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.dates import INCREMENTAL_DAYS
from tidegauge.schemas import BACKFILL, MODES
from tidegauge.skew.joins import KeySet
from tidegauge.sources.providers import replies
from tidegauge.sources.registry import ALL_SOURCES, Provider, provider, get_source_names
from tidegauge.sources.tables import Tables, create_empty_df


@dataclass(frozen=True)
class Landing:
    """Pending runs with their config entries, raw responses and field mapping.

    `source` restricts processing to the series configured for one provider. `incremental_days` is the lookback
    window for incremental runs; increase it for series with a long publication lag.
    """

    runs: DataFrame
    config: DataFrame
    responses: DataFrame
    mapping: DataFrame
    source: str | None = None
    incremental_days: int = INCREMENTAL_DAYS

    @classmethod
    def from_tables(cls, tables: Tables) -> "Landing":
        """Create a Landing from the input tables in a data directory."""
        return cls(
            tables.run_requests,
            tables.series_config,
            tables.responses,
            tables.source_mapping,
        )

    @property
    def sources(self) -> tuple[str, ...]:
        """Names of the selected providers."""
        return get_source_names() if self.source is None else (self.source,)

    def of_runs(self, runs: DataFrame) -> "Landing":
        """Filter to the given runs. Other responses are never parsed, and are pruned at scan if `runs` is small."""
        responses = KeySet(runs.select("run_id")).matching(
            self.responses, F.col("run_id")
        )
        return replace(self, runs=runs, responses=responses)

    def of_mode(self, mode: str) -> "Landing":
        """Filter to backfill or incremental runs. Any run that is not a backfill counts as incremental."""
        if mode not in MODES:
            raise ValueError(f"Unknown mode {mode!r}; use one of {', '.join(MODES)}.")
        is_backfill = F.col("mode") == BACKFILL
        return self.of_runs(
            self.runs.filter(is_backfill if mode == BACKFILL else ~is_backfill)
        )

    def of_source(self, source: str) -> "Landing":
        """Select one provider's series, or all series with 'ALL'. The name is case-insensitive."""
        return replace(
            self,
            source=(
                None if source.strip().upper() == ALL_SOURCES else provider(source).name
            ),
        )

    def readings(self, *sources: str) -> DataFrame:
        """Return one row per landed request for the given providers, with its outcome and observations."""
        result_dfs = [
            provider(name).read(self).selectExpr(replies.RESULT_COLUMNS)
            for name in sources
        ]
        return reduce(
            DataFrame.unionByName,
            result_dfs
            or [create_empty_df(self.runs.sparkSession, replies.RESULT_SCHEMA)],
        )

    def outcomes(self) -> DataFrame:
        """Return each landed request's outcome (ok, empty, error or quota), row count and failure reason."""
        unknown_source_df = self.responses.filter(
            ~F.col("source").isin(*get_source_names())
        ).select("run_id", "source", "request_id")
        errors_df = unknown_source_df.distinct().selectExpr(
            "*",
            f"'{replies.ERROR}' AS outcome",
            "0L AS row_count",
            "'unknown source' AS reason",
        )
        return self.readings(*get_source_names()).drop("figures").unionByName(errors_df)

    def figures(self) -> DataFrame:
        """Return all observations in long format under provider IDs, without deduplication or date filtering."""

        def read_observations(source: Provider) -> DataFrame:
            pages = (
                source.read_pages(self)
                if source.read_pages
                else source.read(self).withColumn("page", F.lit(1))
            )
            return replies.explode_observations(
                pages, f"'{source.name}' AS source", "page"
            )

        return reduce(
            DataFrame.unionByName,
            [read_observations(provider(name)) for name in get_source_names()],
        )
