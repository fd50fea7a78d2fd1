"""Explicit schemas for the input tables and the allowed values of their enum columns.

Schemas are never inferred from files. Timestamps are timezone-naive UTC.
"""

RESERVE = "RESERVE"
BLS = "BLS"
TREASURY = "TREASURY"
CENSUS = "CENSUS"
INCREMENTAL, BACKFILL = MODES = ("incremental", "backfill")
CRITICAL, WARNING, INFO = SEVERITIES = ("critical", "warning", "info")
SUCCESS = "success"
PARTIAL = "partial"
FAILED = "failed"

OBSERVATION_KEY = ["series_id", "observation_date"]
OBSERVATION_COLUMNS = [*OBSERVATION_KEY, "value", "load_timestamp"]

SERIES_CONFIG = """
    entry_id bigint NOT NULL, config_id bigint NOT NULL, series_id string, source_series_id string,
    title string, units string, frequency string, seasonal_adjustment string, tier string, source string,
    description string, category string
"""

SERIES_CATALOG = """
    series_id string NOT NULL, title string NOT NULL, category string NOT NULL, frequency string NOT NULL,
    units string NOT NULL, seasonal_adjustment string, tier int NOT NULL, source string, notes string,
    created_at timestamp_ntz
"""

OBSERVATIONS = """
    series_id string NOT NULL, observation_date date NOT NULL, value double, load_timestamp timestamp_ntz
"""

FETCHED_ROWS = """
    row_id bigint NOT NULL, batch_id bigint NOT NULL, series_id string NOT NULL, observation_date date,
    value double, fetched_at timestamp_ntz NOT NULL
"""

RUN_REQUESTS = """
    run_id string NOT NULL, config_id bigint NOT NULL, mode string NOT NULL, started_at timestamp_ntz NOT NULL
"""

RESPONSES = """
    response_id bigint NOT NULL, run_id string NOT NULL, source string NOT NULL, request_id string NOT NULL,
    role string NOT NULL, page int NOT NULL, http_status int, body string, error string,
    fetched_at timestamp_ntz NOT NULL
"""

SOURCE_MAPPING = """
    request_id string NOT NULL, source string NOT NULL, dataset string NOT NULL, date_field string NOT NULL,
    value_field string NOT NULL, filters string, is_eits boolean NOT NULL
"""

INGESTION_LOG = """
    run_id string NOT NULL, config_id bigint NOT NULL, run_timestamp timestamp_ntz NOT NULL,
    mode string NOT NULL, series_ingested array<string> NOT NULL, total_rows_fetched bigint NOT NULL,
    total_rows_inserted bigint NOT NULL, total_rows_updated bigint NOT NULL, duration_seconds double NOT NULL,
    status string NOT NULL, error_message string
"""

DQ_REPORT = """
    report_id string NOT NULL, run_id string NOT NULL, finding_timestamp timestamp_ntz NOT NULL,
    severity string NOT NULL, code string NOT NULL, series_id string, message string NOT NULL, metadata string
"""

RULE_SETTINGS = """
    name string, enabled boolean, severity string, description string,
    condition struct<type: string, statuses: array<string>, severity: string, threshold: double,
                     operator: string, max_age_days: int, days: int>,
    cooldown_hours double
"""

ALERT_RULES = f"rule_id bigint NOT NULL, {RULE_SETTINGS}"

ALERT_HISTORY = """
    alert_id string NOT NULL, config_id bigint NOT NULL, rule_name string NOT NULL, severity string NOT NULL,
    description string, timestamp timestamp_ntz NOT NULL, details string, metadata string,
    acknowledged boolean
"""

OPERATOR_ACTIONS = """
    action_id bigint NOT NULL, kind string NOT NULL, target_id string NOT NULL, status string,
    error_message string, acted_at timestamp_ntz NOT NULL
"""
