"""Streaming jobs for alert cooldowns and daily digests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidegauge.operators.alerts import count_digest_alerts
from tidegauge.operators.cooldown import (
    apply_cooldown,
    get_last_emitted,
    with_cooldown_hours,
)
from tidegauge.operators.rules import flatten_rules
from tidegauge.session import materialize
from tidegauge.store import Store, retried
from tidegauge.store.tables import ALERT_COOLDOWNS, ALERT_DIGESTS, ALERT_HISTORY
from tidegauge.streaming.runner import Progress


def stream_cooldown(
    candidates: DataFrame, rules: DataFrame, store: Store, progress: Progress
) -> StreamingQuery:
    """Apply cooldowns to a stream of alerts and append the unsuppressed ones to the alert history.

    The last emit time per config and rule is stored in the `alert_cooldowns` table so that a hot key can be
    spread across many tasks; Spark's keyed state would route it to a single task. An out-of-order alert is
    suppressed if a later alert for its rule was already emitted, unless the rule has no cooldown.
    """
    return progress.start(candidates, lambda batch_df: _emit(store, batch_df, rules))


def stream_digest(
    alerts: DataFrame, store: Store, progress: Progress
) -> StreamingQuery:
    """Upsert daily alert counts into `alert_digests`. State holds four counters per config and day and never expires."""
    return progress.start(
        count_digest_alerts(alerts),
        lambda updates_df: store.upsert(ALERT_DIGESTS, updates_df),
    )


@retried
def _emit(store: Store, batch_df: DataFrame, rules: DataFrame) -> None:
    alerts_df = with_cooldown_hours(batch_df, flatten_rules(rules))
    keys = ALERT_COOLDOWNS.key
    with store.transaction() as txn:
        emitted_df = materialize(
            apply_cooldown(
                alerts_df, keys, "alert_id", store.look_up(ALERT_COOLDOWNS, batch_df)
            )
        )
        history_df = store.read_around(ALERT_HISTORY, emitted_df)
        txn.append(
            ALERT_HISTORY, store.unstored(ALERT_HISTORY, emitted_df, among=history_df)
        )
        txn.upsert(ALERT_COOLDOWNS, get_last_emitted(emitted_df, keys))
