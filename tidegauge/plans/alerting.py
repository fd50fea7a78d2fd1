"""Jobs that write, maintain and export the alert history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions.text import stable_id
from tidegauge.operators import alerts
from tidegauge.operators.audit import timed_by_start
from tidegauge.operators.cooldown import (
    apply_cooldown,
    get_cooldown_date_range,
    drop_suppressed_alerts,
)
from tidegauge.operators.deliveries import get_planned_series
from tidegauge.operators.rules import evaluate_rules, flatten_rules, get_rule_identities
from tidegauge.operators.summaries import explode_latest_observations
from tidegauge.plans.health import audit_trail
from tidegauge.session import materialize, run_concurrently
from tidegauge.sources.files import read_csv, write_csv
from tidegauge.sources.landing import Landing
from tidegauge.store import Store, retried
from tidegauge.store.layout import count_rows_by_period
from tidegauge.store.tables import (
    ALERT_DIGESTS,
    ALERT_HISTORY,
    DIGEST_OUTBOX,
    SERIES_SUMMARY,
)

EXPORT_SCHEMA = """
    alert_id string, rule_name string, severity string, description string, timestamp timestamp_ntz,
    details string, metadata string, acknowledged boolean
"""


def evaluate_and_store_alerts(
    store: Store,
    rules: DataFrame,
    log: DataFrame,
    findings: DataFrame,
    config: DataFrame,
    observations: DataFrame,
) -> None:
    """Evaluate the rules on the given runs and store the alerts that are not suppressed by a cooldown.

    Cooldowns apply per config and rule, and previously stored alerts also start one. A rule is identified by its
    name and its occurrence within that name, so moving it within the rule file has no effect. A stored alert
    with no `rule_occurrence` is attributed to the first rule with that name.
    """
    flat_rules = flatten_rules(rules)
    identities, candidates = run_concurrently(
        store.spark,
        lambda: materialize(get_rule_identities(flat_rules)),
        lambda: materialize(
            evaluate_rules(flat_rules, log, findings, config, observations)
        ),
    )
    _store_after_cooldowns(store, candidates, identities)


@retried
def _store_after_cooldowns(
    store: Store, candidates: DataFrame, identities: DataFrame
) -> None:
    cooldown_keys = ["config_id", "rule_id"]
    identity_cols = ["rule_name", "rule_occurrence"]
    since, until = get_cooldown_date_range(candidates)
    if until is None:
        store.ensure(ALERT_HISTORY)
        return
    with store.transaction() as txn:
        history = store.read(ALERT_HISTORY, since=since, until=until)
        if not history.isEmpty():
            stored_alerts = (
                history.drop("rule_id")
                .fillna(1, "rule_occurrence")
                .join(identities, identity_cols)
            )
            candidates = materialize(
                drop_suppressed_alerts(candidates, stored_alerts, cooldown_keys)
            )
        occurrences = identities.select("rule_id", "rule_occurrence")
        emitted = apply_cooldown(candidates, cooldown_keys, "run_id").join(
            occurrences, "rule_id"
        )
        records = emitted.withColumns(
            {
                "alert_id": stable_id("run_id", *identity_cols),
                "acknowledged": F.lit(False),
            }
        )
        txn.append(ALERT_HISTORY, store.unstored(ALERT_HISTORY, records, among=history))


def alert_on_runs(store: Store, rules: DataFrame, landing: Landing) -> None:
    """Evaluate and store alerts for a landing's logged runs. Series that were not requested do not count as failed."""
    requested = get_planned_series(landing).join(
        landing.runs.select("config_id").distinct(), "config_id", "semi"
    )
    config = materialize(landing.config.join(requested, "entry_id", "semi"))
    log, findings = audit_trail(store, landing.runs)
    latest_observations = explode_latest_observations(
        store.read_around(SERIES_SUMMARY, config)
    )
    evaluate_and_store_alerts(
        store, rules, timed_by_start(log), findings, config, latest_observations
    )


def write_digests(store: Store, history: DataFrame) -> None:
    """Upsert the digest for each config and day in `history`, which must cover complete days.

    `alert_digests` stores the counts. `digest_outbox` stores every alert with those counts, for an email tool to read.
    """
    run_concurrently(
        store.spark,
        lambda: store.upsert(ALERT_DIGESTS, alerts.count_digest_alerts(history)),
        lambda: store.upsert(
            DIGEST_OUTBOX, alerts.build_full_digests(history), by=alerts.DIGEST_KEY
        ),
    )


@retried
def acknowledge(store: Store, actions: DataFrame) -> None:
    """Apply user acknowledgements to the alert history. Unknown alert ids are ignored.

    For a small set of ids, only the row groups that may contain them are scanned. Only changed rows are written.
    """
    ack_ids = materialize(alerts.get_acknowledged_ids(actions))
    with store.transaction() as txn:
        txn.upsert(
            ALERT_HISTORY,
            alerts.get_newly_acknowledged(
                store.read_around(ALERT_HISTORY, ack_ids), ack_ids
            ),
        )


@retried
def prune(
    store: Store,
    now: datetime,
    days: int = alerts.RETENTION_DAYS,
    per_day: int = alerts.MAX_ALERTS_PER_DAY,
) -> None:
    """Apply the retention limits to the alert history. Only monthly partitions that lose alerts are rewritten."""
    with store.transaction() as txn:
        history = store.read(ALERT_HISTORY)
        counts_before = count_rows_by_period(ALERT_HISTORY, history)
        counts_after = count_rows_by_period(
            ALERT_HISTORY, alerts.apply_retention(history, now, days, per_day)
        )
        if affected := [
            month
            for month, count in counts_before.items()
            if counts_after.get(month, 0) < count
        ]:
            kept = alerts.apply_retention(
                store.read(ALERT_HISTORY, counts_after.keys() & affected),
                now,
                days,
                per_day,
            )
            txn.overwrite(ALERT_HISTORY, kept, affected)


def export_alerts(
    history: DataFrame,
    path: str,
    now: datetime,
    days: int = 30,
    severities: Sequence[str] = (),
    acknowledged: bool | None = None,
) -> DataFrame:
    """Write recent alerts matching the filters to CSV, newest first, and return the data read back from the files."""
    schema = StructType.fromDDL(EXPORT_SCHEMA)
    recent_alerts = alerts.get_recent_alerts(
        history, now, days, severities, acknowledged
    )
    write_csv(
        recent_alerts.orderBy(F.desc("timestamp"), "alert_id").select(schema.names),
        path,
    )
    return read_csv(history.sparkSession, path, schema)
