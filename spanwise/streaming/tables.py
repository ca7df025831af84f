"""Streaming queries that incrementally update stored tables.

State is kept in the tables themselves, so no rows are dropped, replays of any age are handled, and
the result matches a batch job run over all rows received so far.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spanwise.jobs.event_log import (
    DELIMITED_KEY,
    LogKey,
    quarantine_unhashable_rows,
    append_new_events,
)
from spanwise.jobs.hourly_counts import update_hourly_counts
from spanwise.jobs.plan_history import apply_new_changes, plan_timeline
from spanwise.jobs.profiles import fold_profile_polls
from spanwise.jobs.revenue import update_revenue_totals
from spanwise.jobs.roster_files import fold_roster_lines
from spanwise.jobs.sessions import fold_events
from spanwise.operators.islands import SESSION_GAP
from spanwise.sources import schemas
from spanwise.sources.names import CUSTOMER, LOGIN_TIME, PLAN, POLL, USER
from spanwise.sources.roster_lines import (
    RAW_LINE_SCHEMA,
    number_lines,
    with_file_metadata,
)
from spanwise.sources.scratch import materialize
from spanwise.sources.store import Store
from spanwise.sources.tables import Source, read_input
from spanwise.streaming.drops import (
    AVAILABLE_NOW,
    Pace,
    start_foreach_batch_query,
    read_file_stream,
)


def ingest_stream(
    stream_df: DataFrame,
    output: str,
    key: LogKey,
    seen_at_col: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest a stream of any schema into ``event_log``, deduplicating by content hash."""

    def ingest_batch(store: Store, batch_df: DataFrame) -> None:
        append_new_events(
            store, quarantine_unhashable_rows(store, batch_df, key), key, seen_at_col
        )

    return start_foreach_batch_query(stream_df, output, ingest_batch, pace)


def stream_events(
    spark: SparkSession, drops: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest polled events into ``event_log``. Polls must arrive complete and in order."""
    stream_df = read_file_stream(spark, drops, schemas.STAGING_EVENTS, pace)
    return ingest_stream(stream_df, output, DELIMITED_KEY, POLL, pace)


def stream_hourly_counts(
    spark: SparkSession,
    drops: str,
    output: str,
    lateness: timedelta = timedelta(hours=24),
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count polled events by hour, updating ``final_hours``, ``open_hours`` and ``late_events``."""
    stream_df = read_file_stream(spark, drops, schemas.STAGING_EVENTS, pace)
    return start_foreach_batch_query(
        stream_df,
        output,
        lambda store, batch_df: update_hourly_counts(store, batch_df, lateness),
        pace,
    )


def stream_sessions(
    spark: SparkSession,
    drops: str,
    output: str,
    gap: timedelta = SESSION_GAP,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update ``sessions`` from incoming logins. The table also includes open sessions."""
    stream_df = read_file_stream(spark, drops, schemas.LOGIN_EVENTS, pace)
    return start_foreach_batch_query(
        stream_df,
        output,
        lambda store, batch_df: fold_events(store, batch_df, USER, LOGIN_TIME, gap),
        pace,
    )


def stream_roster_lines(
    spark: SparkSession, drops: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Update ``resolved_spans`` from incoming roster lines."""
    stream_df = read_file_stream(spark, drops, schemas.ENROLLMENT_FILE_LINES, pace)
    return start_foreach_batch_query(stream_df, output, fold_roster_lines, pace)


def stream_roster_files(
    spark: SparkSession, drops: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep ``resolved_spans`` current from CSV files under ``file_received_date=<day>/``."""
    stream_df = with_file_metadata(
        read_file_stream(spark, drops, RAW_LINE_SCHEMA, pace, as_text=True)
    )
    return start_foreach_batch_query(
        stream_df,
        output,
        lambda store, batch_df: fold_roster_lines(store, number_lines(batch_df)),
        pace,
    )


def stream_changes(
    spark: SparkSession,
    drops: str,
    history: Source,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Apply plan changes to the stored ``history``. Changes must arrive in ``change_id`` order."""
    initial_history_df = read_input(spark, history, schemas.CUSTOMER_PLAN_HISTORY)
    return start_foreach_batch_query(
        read_file_stream(spark, drops, schemas.PLAN_CHANGES, pace),
        output,
        lambda store, batch_df: apply_new_changes(
            store, initial_history_df, batch_df, in_issue_order=True
        ),
        pace,
    )


def stream_profiles(
    spark: SparkSession, drops: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Update the profile ``history`` from incoming polls, using half-open validity intervals."""
    stream_df = read_file_stream(spark, drops, schemas.PROFILE_POLLS, pace)
    return start_foreach_batch_query(stream_df, output, fold_profile_polls, pace)


def stream_revenue(
    spark: SparkSession,
    drops: str,
    history: Source,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update daily and running ``plan_totals`` using a plan history snapshot taken at startup."""
    timeline_df = plan_timeline(
        read_input(spark, history, schemas.CUSTOMER_PLAN_HISTORY)
    )
    plans_df = materialize(timeline_df.select(*CUSTOMER, "since", *PLAN))
    stream_df = read_file_stream(spark, drops, schemas.REVENUE_EVENTS, pace)
    return start_foreach_batch_query(
        stream_df,
        output,
        lambda store, batch_df: update_revenue_totals(store, batch_df, plans_df),
        pace,
    )
