"""Hourly event counts that are written once, when the watermark finalizes their window.

The watermark advances per poll rather than per batch, so results do not depend on batching. Each
distinct event is counted in a finalized window, in an open window, or as a late event.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lit,
    when,
    zeroifnull,
)

from spanwise.functions.clock import time_bucket
from spanwise.functions.columns import drop_null_rows
from spanwise.jobs.event_log import JSON_KEY, append_new_events
from spanwise.operators.lookups import broadcast_if_small
from spanwise.sources.scratch import materialize
from spanwise.sources.store import Store

FINAL_HOURS = "final_hours"
OPEN_HOURS = "open_hours"
LATE_EVENTS = "late_events"
WATERMARK = "watermark"

_HOUR = timedelta(hours=1)
_GROUP = ["hour_start", "event_type"]


def update_hourly_counts(store: Store, polls: DataFrame, lateness: timedelta) -> None:
    """Update the hourly count tables from a batch of polls, without committing.

    Polls must be complete and newer than all previously processed polls. The watermark is the
    latest event time minus ``lateness``, excluding events timestamped after their own poll.
    Rows containing nulls are ignored.
    """
    store.pin(lateness=lateness)
    events = append_new_events(store, drop_null_rows(polls), JSON_KEY)
    watermarks = _watermarks(store, events, lateness)
    windowed_df = events.withColumn(
        "hour_start", time_bucket("occurred_at", _HOUR)
    ).join(
        broadcast_if_small(watermarks.select("first_seen_at", "before")),
        "first_seen_at",
    )
    is_late = _is_final(col("before"))
    store.append(LATE_EVENTS, windowed_df.where(is_late).drop("before"))

    counts = windowed_df.where(~is_late).select(
        *_GROUP, "user_id", lit(1).alias("event_count")
    )
    if OPEN_HOURS in store:
        counts = counts.unionByName(store.read(OPEN_HOURS))
    user_counts = counts.groupBy(*_GROUP, "user_id").agg(
        F.sum("event_count").alias("event_count")
    )
    store.replace(WATERMARK, watermarks.agg(F.max("watermark").alias("watermark")))
    user_counts = materialize(user_counts)
    is_final = _is_final(store.read(WATERMARK).scalar())
    store.append(FINAL_HOURS, _counts(user_counts.where(is_final)))
    store.replace(OPEN_HOURS, user_counts.where(~is_final))


def hourly_counts(store: Store) -> DataFrame:
    """Return counts by event type for finalized and open hours, including ``late_events``."""
    late_counts = (
        store.read(LATE_EVENTS).groupBy(*_GROUP).agg(count("*").alias("late_events"))
    )
    open_counts = _counts(store.read(OPEN_HOURS)).withColumn("open", lit(True))
    count_cols = ("event_count", "users", "late_events")
    sums = [zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    return (
        store.read(FINAL_HOURS)
        .unionByName(open_counts, allowMissingColumns=True)
        .unionByName(late_counts, allowMissingColumns=True)
        .groupBy(*_GROUP)
        .agg(*sums, (count("open") == 0).alias("is_final"))
    )


def _watermarks(store: Store, events: DataFrame, lateness: timedelta) -> DataFrame:
    """Return each poll's candidate ``watermark`` and the watermark in effect ``before`` it."""
    valid_event_time = when(
        col("occurred_at") <= col("first_seen_at"), col("occurred_at")
    )
    poll_watermark = (F.max(valid_event_time) - lit(lateness)).alias("watermark")
    watermarks = events.groupBy("first_seen_at").agg(poll_watermark)
    if WATERMARK in store:
        watermarks = watermarks.unionByName(
            store.read(WATERMARK), allowMissingColumns=True
        )
    window = Window.orderBy(asc_nulls_first("first_seen_at"))
    prev_watermark = F.max("watermark").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(watermarks.withColumn("before", prev_watermark))


def _is_final(watermark: Column) -> Column:
    return coalesce(col("hour_start") + lit(_HOUR) <= watermark, lit(False))


def _counts(user_counts: DataFrame) -> DataFrame:
    return user_counts.groupBy(*_GROUP).agg(
        F.sum("event_count").alias("event_count"), count("*").alias("users")
    )
