"""The command line. The exit code is 1 if a run fails its health gate or an argument or change is refused."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import schemas
from tidegauge.functions.dates import INCREMENTAL_DAYS
from tidegauge.operators import (
    alerts,
    audit,
    catalog,
    changes,
    revisions,
    runs,
    summaries,
)
from tidegauge.operators.constraints import LOAD_VIOLATIONS
from tidegauge.operators.health import Gates
from tidegauge.plans import alerting, compaction, loading, maintenance, setup
from tidegauge.plans.daily import daily_refresh
from tidegauge.plans.health import (
    UnhealthyRuns,
    enforce_gate,
    named_trail,
    report_health,
)
from tidegauge.plans.ingest import ingest
from tidegauge.plans.upsert import upsert_fetched
from tidegauge.session import build_session, materialize, utc_now
from tidegauge.sources import files, yaml_files
from tidegauge.sources.landing import Landing
from tidegauge.sources.registry import ALL_SOURCES, registered
from tidegauge.sources.tables import Tables, repartition_small_scan
from tidegauge.store import ConcurrentWrite, Store
from tidegauge.store.tables import (
    ALERT_HISTORY,
    ALL_TABLES,
    CORE_TABLES,
    DIGEST_OUTBOX,
    DQ_REPORT,
    INGESTION_LOG,
    OBSERVATIONS,
    REJECTED_ROWS,
    SERIES_CATALOG,
    SERIES_SUMMARY,
)
from tidegauge.streaming.alerts import stream_cooldown, stream_digest
from tidegauge.streaming.health import stream_run_health
from tidegauge.streaming.observations import (
    stream_latest_values,
    stream_runs,
    stream_upsert,
)
from tidegauge.streaming.runner import Progress, read_file_stream

TABLES_BY_NAME = {table.name: table for table in CORE_TABLES}
WRITERS = {"parquet": files.write_parquet, "json": files.write_json}


class Commands:
    """One method per command. Its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.store = Store(spark, options.store, options.database, options.enforce)
        self.now = options.now or utc_now()

    def setup(self) -> None:
        """Create the store's tables and views where they are absent."""
        for name, kind in setup.setup_store(
            self.store, self.options.now and self.now.date()
        ).items():
            print(f"{kind} {self.store.database}.{name}")

    def load(self) -> None:
        """Copy tables of a data folder into the store, and report the rows that break a constraint."""
        tables = [TABLES_BY_NAME[name] for name in self.options.tables]
        self._show_violations(
            loading.load_tables(
                self.store, self._inputs(), *tables, refuse=self.options.refuse
            )
        )

    def compact(self) -> None:
        """Fit the files of some or all tables to their size, and list the folders that are no longer used."""
        tables = [table for table in ALL_TABLES if table.name in self.options.tables]
        for name, report in compaction.compact(
            self.store, *tables, file_bytes=self.options.file_bytes
        ).items():
            if report.files_before:
                print(
                    f"{name}: {report.files_before} files before, {report.files_after} in use now"
                )
            for folder in report.leftovers:
                print(f"unused {folder}")

    def seed(self) -> None:
        """Add newly configured series to the catalog, and list the rules that config entries break."""
        config = self._config()
        print(setup.seed_catalog(self.store, config, self.now))
        self._show(
            catalog.find_catalog_violations(config).orderBy("entry_id", "violation")
        )

    def ingest(self) -> None:
        """Ingest the waiting runs of one mode, and raise their alerts."""
        ingest(self.store, self._landing(), self.options.mode, rules=self._rules())

    def daily(self) -> None:
        """Seed, ingest all waiting runs, write health reports, raise alerts and apply the health gate."""
        options, landing = self.options, self._landing()
        if options.mode:
            landing = landing.of_mode(options.mode)
        daily_refresh(
            self.store,
            landing,
            options.reports,
            self.now,
            options.source,
            self._rules(),
        )
        print("All runs passed.")

    def upsert(self) -> None:
        """Merge staged fetch batches into the observations, and count all rows rejected so far."""
        upsert_fetched(
            self.store,
            repartition_small_scan(
                self._inputs().fetched_rows, *schemas.OBSERVATION_KEY
            ),
        )
        self._show(self.store.read(REJECTED_ROWS).groupBy("reason").count())

    def summary(self) -> None:
        """Show the latest value, last move, change on the year and averages of one tier's series."""
        observations = self.store.read(OBSERVATIONS)
        series = self.store.read(SERIES_CATALOG)
        self._show(
            changes.build_executive_summary(
                observations, series, self.options.tier
            ).orderBy("series_id")
        )

    def history(self) -> None:
        """Show the figures of some series between two days."""
        options = self.options
        named = self.spark.range(1).select(
            F.explode(F.lit(options.series)).alias("series_id")
        )
        stored = self.store.read_around(
            OBSERVATIONS, named, options.since, options.until
        )
        chosen = stored.filter(stored.series_id.isin(options.series))
        self._show(
            chosen.select(schemas.OBSERVATION_COLUMNS).orderBy(schemas.OBSERVATION_KEY)
        )

    def metrics(self) -> None:
        """Show each config's success rate, growth and time per series, month by month."""
        self._show(
            runs.compute_ingestion_metrics(self.store.read(INGESTION_LOG)).orderBy(
                "config_id", "month_start"
            )
        )

    def lookback(self) -> None:
        """Show the series whose staged releases or revisions came too late for the incremental window."""
        audited = revisions.audit_lookback_window(
            self._inputs().fetched_rows, self.options.window_days
        )
        self._show(
            audited.filter("releases_missed + revisions_missed > 0").orderBy(
                "days_needed", ascending=False
            )
        )

    def dq_report(self) -> None:
        """Show the status, finding counts and newest findings of some runs."""
        run_ids, log, findings = named_trail(self.store, self.options.run_id)
        report = runs.build_triage_report(
            log, findings, run_ids, self.options.severity, self.options.limit
        )
        if unknown := run_ids.join(log, "run_id", "anti").first():
            raise LookupError(f"Run not found: {unknown.run_id}")
        self._show(report.orderBy("run_id", "finding_no"))

    def run_health(self) -> None:
        """Show the health of some runs, optionally write it as JSON, and apply the chosen gates."""
        options = self.options
        gates = Gates(
            options.fail_on_status, options.fail_on_critical, options.fail_on_warning
        )
        health = report_health(
            *named_trail(self.store, options.run_id), options.output_json, gates
        )
        self._show(health)
        enforce_gate(health)

    def check_alerts(self) -> None:
        """Evaluate the alert rules on all logged runs and store the alerts that get through."""
        log, findings, series = map(
            self.store.read, (INGESTION_LOG, DQ_REPORT, SERIES_SUMMARY)
        )
        newest = summaries.explode_latest_observations(series)
        alerting.evaluate_and_store_alerts(
            self.store,
            self._rules(),
            audit.timed_by_start(log),
            findings,
            self._config(),
            newest,
        )

    def digest(self) -> None:
        """Store the whole daily digests of today and some days before, and show them."""
        since = self.now - timedelta(self.options.days)
        alerting.write_digests(self.store, self.store.read(ALERT_HISTORY, since=since))
        self._show(
            self.store.read(DIGEST_OUTBOX, since=since).orderBy(*DIGEST_OUTBOX.key)
        )

    def export_alerts(self) -> None:
        """Write recent alerts as CSV."""
        options = self.options
        history = self.store.read(
            ALERT_HISTORY, since=self.now - timedelta(options.days)
        )
        acknowledged = False if options.open_only else None
        alerting.export_alerts(
            history,
            options.path,
            self.now,
            options.days,
            options.severity,
            acknowledged,
        )

    def prune_alerts(self) -> None:
        """Cut the alert history down to its retention limits."""
        alerting.prune(self.store, self.now, self.options.days, self.options.per_day)

    def apply_actions(self) -> None:
        """Apply operators' acknowledgements of alerts and corrections of runs."""
        actions = self._inputs().operator_actions
        alerting.acknowledge(self.store, actions)
        maintenance.patch_runs(self.store, actions)

    def export_table(self) -> None:
        """Write a stored table as CSV files."""
        table = TABLES_BY_NAME[self.options.table]
        maintenance.export_table(table, self.store.read(table), self.options.path)

    def import_table(self) -> None:
        """Load the CSV files of export-table, and report the rows that break a constraint."""
        table = TABLES_BY_NAME[self.options.table]
        self._show_violations(
            loading.import_table(
                self.store, table, self.options.path, self.options.refuse
            )
        )

    def sql(self) -> None:
        """Run SQL on the store's tables and views."""
        setup.setup_store(self.store, self.options.now and self.now.date())
        self._show(self.store.sql(self.options.query, self.options.args))

    def stream(self) -> None:
        """Follow the files that land in the folders of input tables, and keep a stored table current."""
        options, inputs = self.options, self._inputs()

        def follow(name: str, schema: str) -> DataFrame:
            return read_file_stream(
                self.spark,
                inputs.path(name),
                schema,
                options.files_per_batch,
                options.format,
            )

        target = (self.store, Progress(options.checkpoint, options.interval))
        match options.job:
            case "runs":
                query = stream_runs(
                    follow("run_requests", schemas.RUN_REQUESTS), self._landing, *target
                )
            case "upsert":
                query = stream_upsert(
                    follow("fetched_rows", schemas.FETCHED_ROWS), *target
                )
            case "latest-values":
                query = stream_latest_values(
                    follow("fetched_rows", schemas.FETCHED_ROWS), *target
                )
            case "cooldown":
                query = stream_cooldown(
                    follow("alert_history", schemas.ALERT_HISTORY),
                    self._rules(),
                    *target,
                )
            case "digest":
                query = stream_digest(
                    follow("alert_history", schemas.ALERT_HISTORY), *target
                )
            case "run-health":
                log = follow("ingestion_log", schemas.INGESTION_LOG)
                findings = follow("dq_report", schemas.DQ_REPORT)
                query = stream_run_health(log, findings, *target)
        query.awaitTermination()

    def _inputs(self) -> Tables:
        return Tables(self.spark, self.options.data, self.options.format)

    def _config(self) -> DataFrame:
        path = self.options.config
        return (
            yaml_files.read_series_config(self.spark, path)
            if path
            else self._inputs().series_config
        )

    def _rules(self) -> DataFrame:
        path = self.options.rules
        return (
            yaml_files.read_alert_rules(self.spark, path)
            if path
            else self._inputs().alert_rules
        )

    def _landing(self) -> Landing:
        inputs = self._inputs()
        landed = (
            inputs.run_requests,
            self._config(),
            inputs.responses,
            inputs.source_mapping,
        )
        return Landing(*landed, incremental_days=self.options.window_days)

    def _show_violations(self, report: DataFrame) -> None:
        self._show(
            report.filter(f"{' + '.join(LOAD_VIOLATIONS)} > 0").orderBy(
                "table_name", "parent_id"
            )
        )

    def _show(self, frame: DataFrame) -> None:
        """Print the first rows of a result, after writing all of them if there is a place for that."""
        if self.options.output:
            frame = materialize(frame)
            WRITERS[self.options.output_format](frame, self.options.output)
        frame.show(self.options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands and their options."""
    parser = argparse.ArgumentParser(
        prog="tidegauge", description="Jobs on a store of economic time series."
    )
    parser.add_argument("--store", required=True, help="folder of the store")
    parser.add_argument("--database", help="name of the store in Spark's catalog")
    parser.add_argument(
        "--enforce",
        action="store_true",
        help="refuse every change that would break a constraint",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="UTC time to use in place of the clock",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=runs.MAX_REPORT_LIMIT,
        help="rows to print as a preview",
    )
    parser.add_argument(
        "--output", help="new folder for the whole of the result that a command prints"
    )
    parser.add_argument("--output-format", choices=WRITERS, default="parquet")
    parser.add_argument(
        "--provider",
        action="append",
        default=[],
        help="a further provider, as MODULE:NAME",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    data, checked, config, rules, chosen_runs = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    data.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="their file format",
    )
    data.add_argument(
        "--window-days",
        type=int,
        default=INCREMENTAL_DAYS,
        help="how far an incremental run goes back",
    )
    checked.add_argument(
        "--refuse",
        action="store_true",
        help="leave out the rows that break a constraint",
    )
    config.add_argument(
        "--config",
        help="YAML file or folder to use in place of the series_config table",
    )
    rules.add_argument(
        "--rules", help="YAML file to use in place of the alert_rules table"
    )
    chosen_runs.add_argument(
        "--run-id", nargs="+", default=[], help="run ids or 'latest' (the default)"
    )

    def command(
        method: Callable[[Commands], None], *shared: argparse.ArgumentParser
    ) -> Callable[..., object]:
        name = method.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=method.__doc__, description=method.__doc__, parents=list(shared)
        )
        added.set_defaults(method=method)
        return added.add_argument

    command(Commands.setup)
    option = command(Commands.load, data, checked)
    option("tables", nargs="+", choices=TABLES_BY_NAME)
    option = command(Commands.compact)
    option(
        "--tables", nargs="+", default=[], choices=[table.name for table in ALL_TABLES]
    )
    option("--file-bytes", type=int, help="the size that no file should exceed")
    command(Commands.seed, data, config)
    option = command(Commands.ingest, data, config)
    option("--mode", choices=schemas.MODES, default=schemas.INCREMENTAL)
    option = command(Commands.daily, data, config, rules)
    option("--reports", required=True, help="folder for the run ids and health records")
    option("--mode", choices=schemas.MODES, help="refresh only the runs of this mode")
    option("--source", default=ALL_SOURCES, help="refresh only this provider's series")
    command(Commands.upsert, data)
    option = command(Commands.summary)
    option("--tier", type=int, default=1)
    option = command(Commands.history)
    option("series", nargs="+")
    option("--since", type=datetime.fromisoformat)
    option("--until", type=datetime.fromisoformat)
    command(Commands.metrics)
    command(Commands.lookback, data)
    option = command(Commands.dq_report, chosen_runs)
    option("--severity", default=runs.ALL_SEVERITIES)
    option("--limit", type=int, default=50)
    option = command(Commands.run_health, chosen_runs)
    option("--output-json", help="new folder for the health records")
    for gate in ("status", "critical", "warning"):
        option(f"--fail-on-{gate}", action="store_true")
    command(Commands.check_alerts, data, config, rules)
    option = command(Commands.digest)
    option("--days", type=int, default=1)
    option = command(Commands.export_alerts)
    option("path", help="new folder for the CSV files")
    option("--days", type=int, default=30)
    option("--severity", nargs="+", default=[])
    option("--open-only", action="store_true", help="only unacknowledged alerts")
    option = command(Commands.prune_alerts)
    option("--days", type=int, default=alerts.RETENTION_DAYS)
    option("--per-day", type=int, default=alerts.MAX_ALERTS_PER_DAY)
    command(Commands.apply_actions, data)
    for option in (
        command(Commands.export_table),
        command(Commands.import_table, checked),
    ):
        option("table", choices=TABLES_BY_NAME)
        option("path", help="folder of the CSV files")
    option = command(Commands.sql)
    option("query")
    option("args", nargs="*", help="values for the query's ? markers")
    option = command(Commands.stream, data, config, rules)
    option(
        "job",
        choices=["runs", "upsert", "latest-values", "cooldown", "digest", "run-health"],
    )
    option(
        "--checkpoint",
        required=True,
        help="folder in which this stream saves its progress",
    )
    option(
        "--interval",
        help="keep running with batches this far apart, e.g. '1 minute'; else catch up and stop",
    )
    option("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidegauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        with ExitStack() as providers:
            for name in options.provider:
                providers.enter_context(registered(pkgutil.resolve_name(name)))
            options.method(Commands(spark, options))
    except (UnhealthyRuns, ConcurrentWrite, LookupError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
