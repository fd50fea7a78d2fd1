"""Readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge import schemas
from tidegauge.paths import path_exists


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan to the default parallelism, optionally by `keys`, only if it has fewer partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *keys)
    )


class Tables:
    """A folder with one Parquet or JSON Lines dataset per table, named like `observations.parquet`."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format

    @property
    def series_config(self) -> DataFrame:
        """Raw entries from all config files."""
        return self._read("series_config", schemas.SERIES_CONFIG)

    @property
    def series_catalog(self) -> DataFrame:
        """The series for which observations may be stored."""
        return self._read("series_catalog", schemas.SERIES_CATALOG)

    @property
    def observations(self) -> DataFrame:
        """Observations, one row per series and date."""
        return self._read("observations", schemas.OBSERVATIONS)

    @property
    def fetched_rows(self) -> DataFrame:
        """Parsed fetch batches waiting to be merged."""
        return self._read("fetched_rows", schemas.FETCHED_ROWS)

    @property
    def run_requests(self) -> DataFrame:
        """Runs whose responses have landed and are pending ingestion."""
        return self._read("run_requests", schemas.RUN_REQUESTS)

    @property
    def responses(self) -> DataFrame:
        """Raw provider responses. Small scans are repartitioned, as a few compressed files can hold a lot of JSON."""
        return repartition_small_scan(self._read("responses", schemas.RESPONSES))

    @property
    def source_mapping(self) -> DataFrame:
        """The response fields that hold the dates and values for each TREASURY or CENSUS request."""
        return self._read("source_mapping", schemas.SOURCE_MAPPING)

    @property
    def ingestion_log(self) -> DataFrame:
        """One audit row per finished run."""
        return self._read("ingestion_log", schemas.INGESTION_LOG)

    @property
    def dq_report(self) -> DataFrame:
        """Data quality findings from finished runs."""
        return self._read("dq_report", schemas.DQ_REPORT)

    @property
    def alert_rules(self) -> DataFrame:
        """Raw alert rules. Empty if the file is missing."""
        return self._read("alert_rules", schemas.ALERT_RULES, optional=True)

    @property
    def alert_history(self) -> DataFrame:
        """Previously raised alerts. Empty if the file is missing."""
        return self._read("alert_history", schemas.ALERT_HISTORY, optional=True)

    @property
    def operator_actions(self) -> DataFrame:
        """Pending acknowledgements and status corrections."""
        return self._read("operator_actions", schemas.OPERATOR_ACTIONS)

    def path(self, name: str) -> str:
        """Return the path of a table's file or folder."""
        return f"{self.folder}/{name}.{self.file_format}"

    def _read(self, name: str, schema: str, optional: bool = False) -> DataFrame:
        path = self.path(name)
        if optional and not path_exists(self.spark, path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(path, self.file_format, schema, mode="FAILFAST")
