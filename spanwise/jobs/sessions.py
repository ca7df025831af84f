"""Jobs that build session tables, merge in late-arriving events, and maintain login sketches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from spanwise.functions.columns import drop_null_rows
from spanwise.functions.dates import yearmonth
from spanwise.jobs.event_log import JSON_KEY, append_new_events
from spanwise.jobs.incremental import recompute_table
from spanwise.operators.islands import (
    SESSION_GAP,
    merge_partial_sessions,
    build_partial_sessions,
    summarize_sessions,
)
from spanwise.operators.ordered import Measures
from spanwise.operators.sketches import daily_sketches, merge_sketches
from spanwise.sources import schemas
from spanwise.sources.names import LOGIN_TIME, USER
from spanwise.sources.store import Store, publish
from spanwise.sources.tables import Source, read_input

SESSIONS = "sessions"
SKETCHES = "daily_sketches"


def sessionize(
    spark: SparkSession, logins: Source, output: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Overwrite ``sessions`` with per-user login sessions, split on inactivity over ``gap``."""
    events = read_input(spark, logins, schemas.LOGIN_EVENTS)
    return publish(summarize_sessions(events, USER, LOGIN_TIME, gap), output, SESSIONS)


def fold_events(
    store: Store,
    events: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    gap: timedelta,
    measures: Measures | None = None,
) -> None:
    """Merge new events, however late, into the stored ``sessions`` without committing.

    Stored sessions are treated as partial sessions, so old events are never reread. Sessions that
    are extended or bridged by new events are replaced by the merged session.
    """
    store.pin(gap=gap)
    partial_sessions = build_partial_sessions(
        events, keys, timestamp_col, gap, measures
    )

    def merge_sessions(existing: DataFrame) -> DataFrame:
        merged = merge_partial_sessions(
            existing.unionByName(partial_sessions), keys, gap, measures
        )
        return merged.drop("session_num")

    # A global lower bound lets the scan skip old files; per-key bounds filter the remaining rows.
    earliest_end = (F.min(timestamp_col) - lit(gap)).alias("earliest_end")
    session_end = col("session_end")
    recompute_table(
        store,
        SESSIONS,
        keys,
        touched=events.groupBy(*keys).agg(earliest_end),
        recompute=merge_sessions,
        period=yearmonth("session_end"),
        initial=partial_sessions.limit(0),
        reach=(session_end >= events.agg(earliest_end).scalar())
        & (session_end >= col("earliest_end")),
    )


def update_sessions(
    spark: SparkSession, polls: Source, output: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Append new events to the event log and merge them into ``sessions`` in a single commit.

    Each session includes its first and last event type and the latest arrival time of its events.
    Rows containing nulls are dropped.
    """
    store = Store(spark, output)
    batch = drop_null_rows(read_input(spark, polls, schemas.STAGING_EVENTS))
    new_events = append_new_events(store, batch, JSON_KEY)
    event_struct = struct("occurred_at", "event_type")
    measures = {
        "entry": (F.min, event_struct),
        "exit": (F.max, event_struct),
        "updated_at": (F.max, "first_seen_at"),
    }
    fold_events(store, new_events, USER, "occurred_at", gap, measures)
    store.commit()
    return store.read(SESSIONS).select(
        *USER,
        "session_start",
        "session_end",
        "event_count",
        col("entry.event_type").alias("entry_type"),
        col("exit.event_type").alias("exit_type"),
        "updated_at",
    )


def sketch_logins(spark: SparkSession, logins: Source, output: str) -> DataFrame:
    """Merge logins into ``daily_sketches``, used to estimate active users over any date range.

    Sketches have set semantics, so late-arriving and duplicate logins are safe.
    """
    store = Store(spark, output)
    events = read_input(spark, logins, schemas.LOGIN_EVENTS)
    sketches = daily_sketches(events, "user_id", LOGIN_TIME)
    if SKETCHES in store:
        sketches = merge_sketches(sketches.unionByName(store.read(SKETCHES)))
    store.replace(SKETCHES, sketches)
    store.commit()
    return store.read(SKETCHES)
