"""Monitor the metrics stream for sustained high error rates and inactive services."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.functions.times import timestamp_literal, utc_now
from pulsekeep.operators.monitoring import (
    INACTIVITY_THRESHOLD,
    alert_changes,
    current_streaks,
    select_samples_to_replay,
    silent_services,
    prune_sample_times,
    with_error_streaks,
)
from pulsekeep.runtime import cached
from pulsekeep.sources.store import Store
from pulsekeep.streaming.schedule import Schedule, tick_stream


def stream_error_alerts(
    store: Store, metrics: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Log sustained high error rates and recoveries for each service, processing samples in ``id`` order.

    Active streaks are stored in a table. Per-key streaming state would send all samples for a hot
    key through one task, whereas this approach lets them be split across tasks.

    The error rate history is also stored. If a micro-batch contains an out-of-order ID, the alert
    log is recomputed from that ID onward, so the result does not depend on batch boundaries.
    """
    history = store.followed_samples
    streak_state = store.error_streaks
    alert_log = store.error_alerts

    def update_alerts(batch_df: DataFrame, batch_id: str) -> None:
        # Streak state is committed last, so a replayed batch either starts from the same state or is a no-op.
        if streak_state.has_batch(batch_id):
            return
        history.append(
            batch_df.select("service_name", "id", "event_time", "error_rate"), batch_id
        )
        samples = history.read(batch_id)
        streaks = streak_state.read()
        last_id = streak_state.note().get("highest_id")
        min_id, max_id = samples.agg(
            F.min("id"), greatest(F.max("id"), lit(last_id))
        ).first()
        is_late = None not in (min_id, last_id) and min_id <= last_id
        if is_late:
            samples = select_samples_to_replay(history.read(), min_id)
            streaks = streaks.limit(0)
        with cached(with_error_streaks(samples, streaks)) as annotated:
            if is_late:
                is_prior = col("metric_id") < min_id
                alert_log.rewrite(
                    alert_log.read()
                    .filter(is_prior)
                    .unionByName(alert_changes(annotated).filter(~is_prior))
                )
            else:
                alert_log.append(alert_changes(annotated), batch_id, rebalance=True)
            streak_state.replace(
                current_streaks(annotated), batch_id, note={"highest_id": max_id}
            )

    return schedule.start(metrics, update_alerts)


def stream_silent_services(
    store: Store,
    metrics: DataFrame,
    schedule: Schedule,
    now: datetime | None = None,
    allowed_silence: timedelta = INACTIVITY_THRESHOLD,
) -> StreamingQuery:
    """Publish the registered services that have not reported a sample within ``allowed_silence``.

    The reference time is ``now`` if given, otherwise the wall clock. Future-dated samples are held in
    state and ignored until their event time is reached. The list is refreshed even when no samples arrive.
    """
    state = store.sample_times

    def publish(batch_df: DataFrame, _batch_id: str) -> None:
        as_of = now or utc_now()
        state.replace(
            prune_sample_times(state.read().unionByName(batch_df.dropna()), as_of)
        )
        last_seen = (
            state.read()
            .filter(col("event_time") <= timestamp_literal(as_of))
            .toDF("service_name", "last_seen_at")
        )
        store.silent_services.replace(
            silent_services(store.services.read(), last_seen, as_of, allowed_silence)
        )

    times = metrics.select(*state.schema.names).unionByName(
        tick_stream(metrics.sparkSession), allowMissingColumns=True
    )
    return schedule.start(times.drop("tick"), publish)
