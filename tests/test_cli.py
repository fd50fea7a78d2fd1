"""Tests for the CLI commands and their exit codes."""

import pytest

from tests import building
from tests.building import NOW, collect_column
from tidegauge.cli import main
from tidegauge.store import Store, tables


@pytest.fixture
def run(store, capsys):
    """Return a function that runs a CLI command against the test store and returns its exit code and output."""

    def run_command(*args: object) -> tuple[int, str]:
        exit_code = main(
            ["--store", store.location, "--now", NOW.isoformat(), *map(str, args)]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def write_tables(directory, **dataframes) -> None:
    for name, df in dataframes.items():
        df.coalesce(1).write.parquet(str(directory / f"{name}.parquet"))


def test_end_to_end_from_yaml_config_to_summary(run, tmp_path):
    config_path = tmp_path / "1.yaml"
    config_path.write_text(
        "series: [{series_id: A, title: Apples, units: t, frequency: M, seasonal_adjustment: SA, tier: 1}]"
    )
    write_tables(
        tmp_path,
        run_requests=building.runs("r"),
        responses=building.responses(
            building.make_reserve_response("A", ("2025-09-01", "12.5"))
        ),
        source_mapping=building.mapping(),
    )

    assert "inserted=1" in run("seed", "--data", tmp_path, "--config", config_path)[1]
    assert (
        run(
            "daily",
            "--data",
            tmp_path,
            "--config",
            config_path,
            "--reports",
            tmp_path / "reports",
        )[0]
        == 0
    )
    assert "Apples" in run("summary")[1]
    assert (
        "12.5"
        in run(
            "sql",
            "SELECT rolling_3m_avg FROM view_rolling_avg WHERE series_id = ?",
            "A",
        )[1]
    )


def test_reports_and_health_checks_set_exit_code(run, tmp_path):
    assert run("run-health") == (1, "The log holds no run yet.\n")
    write_tables(
        tmp_path,
        ingestion_log=building.make_ingestion_log("r"),
        dq_report=building.make_dq_report({"code": "too_quiet"}),
    )
    run("load", "ingestion_log", "dq_report", "--data", tmp_path)

    assert "too_quiet" in run("dq-report")[1]
    assert run("dq-report", "--run-id", "other") == (1, "Run not found: other\n")
    assert run("dq-report", "--severity", "loud")[0] == 1
    assert run("run-health", "--fail-on-status", "--fail-on-critical")[0] == 0
    assert run("run-health", "--run-id", "latest", "--fail-on-warning")[0] == 1


def test_alert_acknowledge_digest_prune_export_and_import(spark, run, tmp_path):
    write_tables(
        tmp_path,
        alert_history=building.history({}, {"details": "still open"}),
        operator_actions=building.make_operator_actions(
            {"kind": "acknowledge", "target_id": "a001"}
        ),
    )
    run("load", "alert_history", "--data", tmp_path)
    run("apply-actions", "--data", tmp_path)
    assert "still open" in run("digest")[1]

    run("export-alerts", tmp_path / "open", "--open-only")
    assert collect_column(
        spark.read.csv(str(tmp_path / "open"), header=True), "alert_id"
    ) == ["a002"]

    run("prune-alerts", "--per-day", 1)
    run("export-table", "alert_history", tmp_path / "all")
    main(
        [
            "--store",
            str(tmp_path / "second"),
            "import-table",
            "alert_history",
            str(tmp_path / "all"),
        ]
    )
    assert collect_column(
        Store(spark, str(tmp_path / "second")).read(tables.ALERT_HISTORY), "alert_id"
    ) == ["a001"]


def test_stream_processes_available_data_and_exits(run, store, tmp_path):
    write_tables(tmp_path, fetched_rows=building.make_fetched_rows({"value": 3}))
    assert (
        run(
            "stream",
            "latest-values",
            "--data",
            tmp_path,
            "--checkpoint",
            tmp_path / "progress",
        )[0]
        == 0
    )
    assert collect_column(store.read(tables.LATEST_VALUES), "value") == [3]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_output_option_writes_full_result_and_prints_preview(
    spark, run, tmp_path, file_format
):
    output_args = "--output", tmp_path / "all", "--output-format", file_format
    _, output = run("--rows", 2, *output_args, "sql", "FROM range(900)")
    assert "only showing top 2 rows" in output
    assert spark.read.load(str(tmp_path / "all"), file_format).count() == 900


def test_history_and_metrics_commands(run, store):
    store.append_new(
        tables.OBSERVATIONS,
        building.observations(A={"2020-01-01": 1.25, "2025-01-01": 2.5}),
    )
    store.append_new(tables.INGESTION_LOG, building.make_ingestion_log("r"))
    _, output = run("history", "A", "--since", "2021-01-01")
    assert "2.5" in output and "1.25" not in output
    assert "100.0" in run("metrics")[1]


def test_unknown_mode_raises_usage_error(run):
    with pytest.raises(SystemExit):
        run("ingest", "--data", "anywhere", "--mode", "weekly")


def test_load_reports_rejected_rows_and_compact_reports_unused_files(
    run, store, tmp_path
):
    store.append_new(tables.INGESTION_LOG, building.make_ingestion_log("earlier"))
    write_tables(
        tmp_path,
        ingestion_log=building.make_ingestion_log("r"),
        dq_report=building.make_dq_report({}, {"run_id": "unlogged"}),
    )
    assert (
        "unlogged"
        in run("load", "dq_report", "ingestion_log", "--data", tmp_path, "--refuse")[1]
    )
    assert collect_column(store.read(tables.DQ_REPORT), "run_id") == ["r"]
    _, output = run("compact", "--tables", "ingestion_log")
    assert (
        "ingestion_log: 2 files before, 1 in use now" in output
        and output.count("unused ") == 2
    )


def test_daily_supports_custom_provider_and_lookback_window(run, store, tmp_path):
    revisions = [
        {"value": days, "fetched_at": building.at_minute(24 * 60 * days)}
        for days in (0, 1)
    ]
    write_tables(
        tmp_path,
        series_config=building.config({"series_id": "A", "source": "ledger"}),
        run_requests=building.runs("r"),
        responses=building.responses(
            building.make_response("LEDGER", "A", "2025-01-01;12.5")
        ),
        source_mapping=building.mapping(),
        fetched_rows=building.make_fetched_rows(*revisions),
    )
    assert "273" in run("lookback", "--data", tmp_path)[1]
    daily_args = (
        "daily",
        "--data",
        tmp_path,
        "--reports",
        tmp_path / "reports",
        "--source",
        "ledger",
        "--window-days",
        273,
    )
    assert "the available ones are" in run(*daily_args)[1]
    assert run("--provider", "examples.ledger_provider:PROVIDER", *daily_args)[0] == 0
    assert collect_column(store.read(tables.OBSERVATIONS), "value") == [12.5]
