"""Queries that ingest and validate polls from an event source that redelivers events."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode_outer,
    inline,
    lit,
    struct,
)

from spanwise.functions.columns import drop_null_rows
from spanwise.functions.hashing import fingerprint
from spanwise.functions.money import ratio
from spanwise.jobs.event_log import LOG, load_polls
from spanwise.jobs.incremental import split_into_batches
from spanwise.jobs.latest_events import keep_latest_properties, merge_latest_events
from spanwise.jobs.publishing import UNIT_SEPARATOR, publish_for_sql
from spanwise.jobs.whole_polls import load_whole_polls
from spanwise.operators import replays
from spanwise.operators.replays import HASH
from spanwise.plans.backlog import BATCH_SIZE, process_backlog
from spanwise.sources import schemas
from spanwise.sources.csv_files import read_csv, write_csv
from spanwise.sources.names import EVENT_FIELDS, POLL
from spanwise.sources.scratch import scratch_location
from spanwise.sources.store import Store
from spanwise.sources.tables import load, table_path


def ingest_event_polls(
    spark: SparkSession, sf_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Load all polls into the event log, deduplicating by content and keeping first-seen times."""
    return process_backlog(
        load_polls, load(spark, sf_dir, "staging_events"), POLL, batch_size
    )


def ingest_with_json_hash(
    spark: SparkSession, sf_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Load the event log, hashing events as JSON so nulls and separators are unambiguous."""
    job = partial(load_polls, algo="sha256", encoding="json")
    return process_backlog(job, load(spark, sf_dir, "staging_events"), POLL, batch_size)


def ingest_polls_all_or_nothing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each poll atomically under a key constraint; return its outcome and the new log size."""
    polls_path = table_path(sf_dir, "staging_events")
    return load_whole_polls(
        spark, polls_path, scratch_location(spark, "strict-log")
    ).drop("reason")


def ingest_concurrent_loaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two concurrent loaders in opposite poll orders and return the log, one row per hash."""
    output = scratch_location(spark, "shared-log")
    polls = list(split_into_batches(load(spark, sf_dir, "staging_events"), POLL, 1))

    def load_batches(batches: list[DataFrame]) -> None:
        for poll in batches:
            load_polls(spark, poll, output)

    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(load_batches), batches)
            for batches in (polls, polls[::-1])
        ]
    for future in futures:
        future.result()
    return Store(spark, output).read(LOG)


def upsert_latest_events(
    spark: SparkSession, sf_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Upsert all polls and return the latest version of each source event."""
    return process_backlog(
        merge_latest_events, load(spark, sf_dir, "staging_events"), POLL, batch_size
    )


def hash_events_sha256(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each staged row's SHA-256 content hash, for sources that might craft collisions."""
    staged = load(spark, sf_dir, "staging_events")
    hashed = replays.with_content_hash(staged, EVENT_FIELDS, algo="sha256")
    return hashed.select("event_id", POLL, HASH)


def staged_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null and duplicate content hashes within each poll."""
    hashed = replays.with_content_hash(
        load(spark, sf_dir, "staging_events"), EVENT_FIELDS
    )
    return replays.key_violations(hashed, [HASH], within=[POLL])


def hash_separator_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find events containing the pipe separator and count the distinct events sharing each hash."""
    return replays.find_separator_collisions(
        load(spark, sf_dir, "staging_events"), EVENT_FIELDS
    )


def poll_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each poll's invalid, new and replayed rows, along with edits and late arrivals."""
    staged = load(spark, sf_dir, "staging_events")
    return replays.audit_polls(staged, EVENT_FIELDS, POLL, "event_id", "occurred_at")


def event_lateness_sweep(
    spark: SparkSession,
    sf_dir: str,
    threshold_hours: Sequence[int] = (1, 6, 24, 72, 168),
) -> DataFrame:
    """Count distinct events whose delay from event time to first arrival exceeds each threshold.

    These events could be dropped by a watermark of that duration, or missed by a poller with a
    lookback window of that length.
    """
    delays = (
        drop_null_rows(load(spark, sf_dir, "staging_events"))
        .groupBy("occurred_at", fingerprint(EVENT_FIELDS))
        .agg((F.min(POLL) - col("occurred_at")).alias("delay"))
    )
    summaries = [
        struct(
            lit(threshold).alias("lateness_hours"),
            count("*").alias("events"),
            count_if(col("delay") > lit(timedelta(hours=threshold))).alias(
                "late_events"
            ),
        )
        for threshold in threshold_hours
    ]
    return (
        delays.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .withColumn("late_share", ratio("late_events", "events"))
    )


def staged_events_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the staged events to CSV and read them back. The round trip must be lossless."""
    csv_dir = scratch_location(spark, "event-drop")
    write_csv(load(spark, sf_dir, "staging_events"), csv_dir)
    return read_csv(spark, csv_dir, schemas.STAGING_EVENTS)


def latest_event_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the properties of the latest event per user and event type.

    An event without properties yields one row with a null property name and value.
    """
    polls_path = table_path(sf_dir, "staging_events")
    latest = keep_latest_properties(
        spark, polls_path, scratch_location(spark, "properties")
    )
    properties = explode_outer("properties").alias("property_name", "property_value")
    return latest.select("user_id", "event_type", "event_id", "occurred_at", properties)


def publish_tables_for_sql(
    spark: SparkSession, sf_dir: str, sep: str = UNIT_SEPARATOR
) -> DataFrame:
    """Join each logged event to its user's coverage that day, using SQL on two published views."""
    return publish_for_sql(
        spark,
        table_path(sf_dir, "staging_events"),
        table_path(sf_dir, "enrollment_snapshots"),
        scratch_location(spark, "published"),
        sep=sep,
        temporary=True,
    )
