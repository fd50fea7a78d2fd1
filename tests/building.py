"""Builders for small test DataFrames. All series, observations and provider responses in the tests are synthetic."""

import contextlib
import io
import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from threading import Lock

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge import schemas
from tidegauge.sources.landing import Landing

NOW = datetime(2025, 9, 30)
TODAY = NOW.date()

day = date.fromisoformat

# Query plans are printed to stdout, which is shared by all threads.
_STDOUT_LOCK = Lock()


def at_minute(minutes: float) -> datetime:
    return NOW + timedelta(minutes=minutes)


def make_df(ddl: str, rows: list[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(ddl.replace(" NOT NULL", ""))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    return [row[0] for row in collect_rows(df, column)]


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as captured_stdout:
        df.explain()
    return captured_stdout.getvalue()


def list_data_files(
    base_dir: Path, table: str, partition: int | str = "*"
) -> set[Path]:
    """Return the Parquet files of a table, or of one of its partitions, in the test store under `base_dir`."""
    return set(base_dir.glob(f"store/{table}/*/part={partition}/*/*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite a test's own files with invalid bytes so that any attempt to read them fails."""
    assert [path.write_bytes(b"?" * path.stat().st_size) for path in files]


def _make_df_with_ids(
    ddl: str, id_column: str, defaults: dict, rows: tuple[dict, ...], make_id=int
) -> DataFrame:
    return make_df(
        ddl,
        [
            {id_column: make_id(row_number), **defaults, **row}
            for row_number, row in enumerate(rows, 1)
        ],
    )


def _normalize_rows(rows: tuple[str | dict, ...], column: str) -> tuple[dict, ...]:
    return tuple({column: row} if isinstance(row, str) else row for row in rows)


_DEFAULT_SERIES_METADATA = {
    "title": "Title",
    "units": "Index",
    "frequency": "Monthly",
    "seasonal_adjustment": "SA",
}


def config(*entries: str | dict) -> DataFrame:
    defaults = {**_DEFAULT_SERIES_METADATA, "config_id": 1, "tier": "1"}
    return _make_df_with_ids(
        schemas.SERIES_CONFIG,
        "entry_id",
        defaults,
        _normalize_rows(entries, "series_id"),
    )


def catalog(*series: str | dict) -> DataFrame:
    defaults = {
        **_DEFAULT_SERIES_METADATA,
        "category": "core",
        "tier": 1,
        "source": "RESERVE",
    }
    return make_df(
        schemas.SERIES_CATALOG,
        [defaults | row for row in _normalize_rows(series, "series_id")],
    )


def observations(**series: dict[str, float | None]) -> DataFrame:
    rows = [
        (series_id, day(date_str), value)
        for series_id, values in series.items()
        for date_str, value in values.items()
    ]
    return make_df(schemas.OBSERVATIONS, rows)


def make_monthly_values(
    values: list[float | None], year: int = 2024, step: int = 1
) -> dict[str, float | None]:
    """Key the values by the first day of every `step`th month, starting in January of `year`."""
    return {
        f"{year + n * step // 12}-{n * step % 12 + 1:02d}-01": value
        for n, value in enumerate(values)
    }


def make_fetched_rows(*rows: dict) -> DataFrame:
    defaults = {
        "batch_id": 1,
        "series_id": "A",
        "observation_date": day("2025-01-01"),
        "fetched_at": NOW,
    }
    return _make_df_with_ids(schemas.FETCHED_ROWS, "row_id", defaults, rows)


def runs(*requests: str | dict) -> DataFrame:
    defaults = {"config_id": 1, "mode": "incremental", "started_at": NOW}
    return make_df(
        schemas.RUN_REQUESTS,
        [defaults | row for row in _normalize_rows(requests, "run_id")],
    )


def responses(*response_rows: dict) -> DataFrame:
    defaults = {
        "run_id": "r",
        "role": "data",
        "page": 1,
        "http_status": 200,
        "fetched_at": NOW,
    }
    return _make_df_with_ids(schemas.RESPONSES, "response_id", defaults, response_rows)


def make_response(source: str, request_id: str, body: object, **fields: object) -> dict:
    """Build a response row, serializing the body as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"source": source, "request_id": request_id, "body": body_text, **fields}


def make_reserve_response(
    request_id: str, *data_points: tuple[str, str], **fields: object
) -> dict:
    items = [{"date": date_str, "value": value} for date_str, value in data_points]
    return make_response("RESERVE", request_id, {"observations": items}, **fields)


def make_bls_response(
    request_id: str, *data_points: tuple[str, str, str], **fields: object
) -> dict:
    items = [
        {"year": year, "period": period, "value": value}
        for year, period, value in data_points
    ]
    return make_response(
        "BLS",
        request_id,
        {"status": "REQUEST_SUCCEEDED", "Results": {"series": [{"data": items}]}},
        **fields,
    )


def make_quota_response(request_id: str, **fields: object) -> dict:
    message = "Request could not be serviced: the Daily Threshold is used up."
    return make_response(
        "BLS",
        request_id,
        {"status": "REQUEST_NOT_PROCESSED", "message": [message]},
        **fields,
    )


def mapping(
    source: str = "TREASURY", *request_ids: str, is_eits: bool = False
) -> DataFrame:
    rows = [
        (request_id, source, "dataset", "when", "amount", None, is_eits)
        for request_id in request_ids
    ]
    return make_df(schemas.SOURCE_MAPPING, rows)


def make_landing(
    run_requests_df: DataFrame, config_df: DataFrame, *response_rows: dict
) -> Landing:
    return Landing(run_requests_df, config_df, responses(*response_rows), mapping())


def make_ingestion_log(*audit_rows: str | dict) -> DataFrame:
    defaults = {
        "config_id": 1,
        "run_timestamp": NOW,
        "mode": "incremental",
        "series_ingested": [],
        "total_rows_fetched": 0,
        "total_rows_inserted": 0,
        "total_rows_updated": 0,
        "duration_seconds": 1.0,
        "status": "success",
    }
    return make_df(
        schemas.INGESTION_LOG,
        [defaults | row for row in _normalize_rows(audit_rows, "run_id")],
    )


def make_dq_report(*rows: str | dict) -> DataFrame:
    defaults = {
        "run_id": "r",
        "finding_timestamp": NOW,
        "severity": "warning",
        "code": "c",
        "message": "m",
    }
    return _make_df_with_ids(
        schemas.DQ_REPORT,
        "report_id",
        defaults,
        _normalize_rows(rows, "severity"),
        "f{:03d}".format,
    )


def rules(*rows: dict) -> DataFrame:
    return _make_df_with_ids(schemas.ALERT_RULES, "rule_id", {"name": "rule"}, rows)


def history(*alerts: dict) -> DataFrame:
    defaults = {
        "config_id": 1,
        "rule_name": "rule",
        "severity": "warning",
        "timestamp": NOW,
        "acknowledged": False,
    }
    return _make_df_with_ids(
        schemas.ALERT_HISTORY, "alert_id", defaults, alerts, "a{:03d}".format
    )


def make_operator_actions(*rows: dict) -> DataFrame:
    return _make_df_with_ids(
        schemas.OPERATOR_ACTIONS, "action_id", {"acted_at": NOW}, rows
    )
