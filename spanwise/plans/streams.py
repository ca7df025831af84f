"""Queries that run a streaming job over a table's files until all available input is processed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanwise.jobs.event_log import LOG
from spanwise.jobs.hourly_counts import hourly_counts
from spanwise.jobs.plan_history import HISTORY
from spanwise.jobs.revenue import TOTALS
from spanwise.jobs.sessions import SESSIONS
from spanwise.jobs.snapshots import RESOLVED
from spanwise.operators.islands import with_duration
from spanwise.plans.backlog import BATCH_SIZE, process_backlog
from spanwise.sources.names import DELIVERY, POLL, SPAN_KEY, SPAN_VALUES
from spanwise.sources.scratch import scratch_location
from spanwise.sources.store import Store
from spanwise.sources.tables import load, table_path
from spanwise.streaming import tables
from spanwise.streaming.session_windows import stream_session_log


def stream_ingest_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all event polls and return the event log, deduplicated by content hash."""
    output = scratch_location(spark, "streamed-log")
    tables.stream_events(
        spark, table_path(sf_dir, "staging_events"), output
    ).awaitTermination()
    return Store(spark, output).read(LOG)


def stream_login_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all logins and return every session, including those still open."""
    output = scratch_location(spark, "streamed-sessions")
    tables.stream_sessions(
        spark, table_path(sf_dir, "login_events"), output
    ).awaitTermination()
    return with_duration(Store(spark, output).read(SESSIONS))


def stream_resolve_enrollment_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all roster files and return the latest valid record for each span."""
    output = scratch_location(spark, "streamed-spans")
    lines_path = table_path(sf_dir, "enrollment_file_lines")
    tables.stream_roster_lines(spark, lines_path, output).awaitTermination()
    resolved = Store(spark, output).read(RESOLVED)
    return resolved.select(
        *SPAN_KEY, *SPAN_VALUES, col(DELIVERY).alias("resolved_from_file")
    )


def stream_plan_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the change feed in the order it was issued and return the updated plan history."""
    output = scratch_location(spark, "streamed-plans")
    feed_path = table_path(sf_dir, "plan_changes")
    history_path = table_path(sf_dir, "customer_plan_history")
    tables.stream_changes(spark, feed_path, history_path, output).awaitTermination()
    return Store(spark, output).read(HISTORY)


def stream_profile_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all profile polls and return the history with half-open validity intervals."""
    output = scratch_location(spark, "streamed-profiles")
    tables.stream_profiles(
        spark, table_path(sf_dir, "profile_polls"), output
    ).awaitTermination()
    return Store(spark, output).read(HISTORY)


def stream_revenue_by_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream and deduplicate all revenue events, then return daily and running totals per plan."""
    output = scratch_location(spark, "streamed-revenue")
    events_path = table_path(sf_dir, "revenue_events")
    history_path = table_path(sf_dir, "customer_plan_history")
    tables.stream_revenue(spark, events_path, history_path, output).awaitTermination()
    return Store(spark, output).read(TOTALS)


def stream_finished_sessions(
    spark: SparkSession, sf_dir: str, lateness: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Stream all logins and return the sessions finalized by the watermark, each emitted once."""
    output = scratch_location(spark, "finished-sessions")
    logins_path = table_path(sf_dir, "login_events")
    stream_session_log(spark, logins_path, output, lateness=lateness).awaitTermination()
    return Store(spark, output).read(SESSIONS)


def stream_hourly_event_counts(
    spark: SparkSession,
    sf_dir: str,
    lateness: timedelta = timedelta(hours=24),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Count events, users and late events per hour and event type, for final and open windows.

    Polls are written to a landing directory in order, ``batch_size`` at a time, and the stream
    resumes for each batch.
    """

    def process_batch(spark: SparkSession, polls: DataFrame, output: str) -> DataFrame:
        polls.write.mode("append").parquet(f"{output}-drops")
        tables.stream_hourly_counts(
            spark, f"{output}-drops", output, lateness
        ).awaitTermination()
        return hourly_counts(Store(spark, output))

    return process_backlog(
        process_batch, load(spark, sf_dir, "staging_events"), POLL, batch_size
    )
