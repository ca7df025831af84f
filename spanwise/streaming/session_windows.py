"""Stateful sessionization with Spark session windows, emitting each session once when it closes."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    session_window,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from spanwise.functions.clock import (
    MICROSECOND,
    timestamp_ntz_lit,
    format_interval,
    micros_between,
)
from spanwise.jobs.sessions import SESSIONS
from spanwise.operators.islands import SESSION_GAP, with_duration
from spanwise.settings import SORT_TASK_BYTES
from spanwise.sources import schemas
from spanwise.sources.names import LOGIN_TIME, USER
from spanwise.sources.scratch import materialize
from spanwise.sources.store import Store
from spanwise.streaming.drops import (
    AVAILABLE_NOW,
    Pace,
    start_foreach_batch_query,
    is_last_batch_committed,
    largest_batch_bytes,
    read_file_stream,
)

LATE_LOGINS_TABLE = "late_logins"
PROGRESS_TABLE = "progress"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_CONF = {
    # Merge events into sessions before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Filter late events with the watermark that closes sessions, not the previous batch's.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # A backlog's sessions all stay in state until the watermark advances and won't fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def session_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return a stream of closed sessions, to be written in append mode.

    A session is emitted once events more than ``gap + lateness`` after its end have been seen.
    The watermark keeps state small, but events later than ``lateness`` may be dropped. Use
    ``stream_sessions`` if every event must be counted.
    """
    sessions_df = (
        stream_df.where(col(timestamp_col).isNotNull())
        .withColumn("_event_time", timestamp_micros(_to_micros(timestamp_col)))
        .withWatermark("_event_time", format_interval(lateness))
        .groupBy(*keys, session_window("_event_time", format_interval(gap)))
        .agg(
            F.min(timestamp_col).alias("session_start"),
            F.max(timestamp_col).alias("session_end"),
            count("*").alias("event_count"),
        )
    )
    return with_duration(sessions_df.drop("session_window"))


def stream_session_log(
    spark: SparkSession,
    drops: str,
    output: str,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = timedelta(hours=1),
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Sessionize incoming logins and append each session to ``sessions`` once it closes.

    A login whose own session window is already behind the watermark goes to ``late_logins``.
    ``progress`` counts all other logins with a non-null timestamp in its ``logins`` column; those
    not yet counted in ``sessions`` belong to open sessions.

    The partition count is derived from the size of the files present at startup; see
    ``SORT_TASK_BYTES``. The state store keeps the partition count from the first run.
    """
    logins_df = read_file_stream(spark, drops, schemas.LOGIN_EVENTS, pace).where(
        isnotnull(LOGIN_TIME)
    )
    min_partitions = ceil(
        largest_batch_bytes(spark, drops, pace) / SORT_TASK_BYTES.of(spark)
    )
    num_partitions = max(min_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    # Each task sorts all its logins to merge them, and a file split may hold tens of millions.
    # Repartition by user and day to bound the sort regardless of file layout, even for hot keys.
    repartitioned_df = logins_df.repartition(
        num_partitions, *USER, col(LOGIN_TIME).cast("date")
    )
    initial_store = Store(spark, output)
    if PROGRESS_TABLE in initial_store and is_last_batch_committed(initial_store):
        # Filter late logins first: once merged with a later login, they would bypass the watermark.
        repartitioned_df = repartitioned_df.where(
            ~_is_late(
                initial_store.read(PROGRESS_TABLE).first().newest_micros, gap, lateness
            )
        )
    sessions_df = session_stream(repartitioned_df, USER, LOGIN_TIME, gap, lateness)

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        new_logins_df = batch_df.where(isnotnull(LOGIN_TIME)).select(*logins_df.columns)
        max_event_micros, login_count = (
            store.read(PROGRESS_TABLE).first() if PROGRESS_TABLE in store else (None, 0)
        )
        is_late = _is_late(max_event_micros, gap, lateness)
        progress_df = new_logins_df.agg(
            greatest(F.max(_to_micros(LOGIN_TIME)), lit(max_event_micros)).alias(
                "newest_micros"
            ),
            (count_if(~is_late) + login_count).alias("logins"),
        )
        store.append(
            SESSIONS, batch_df.where(isnull(LOGIN_TIME)).select(*sessions_df.columns)
        )
        store.append(LATE_LOGINS_TABLE, new_logins_df.where(is_late))
        store.replace(PROGRESS_TABLE, progress_df)

    # A query captures its configuration at startup, so the original values can then be restored.
    query_conf = _STREAMING_CONF | {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    original_conf = {key: spark.conf.get(key) for key in query_conf}
    _set_spark_conf(spark, query_conf)
    try:
        combined_df = sessions_df.unionByName(logins_df, allowMissingColumns=True)
        return start_foreach_batch_query(combined_df, output, process_batch, pace)
    finally:
        _set_spark_conf(spark, original_conf)


def _is_late(
    max_event_micros: int | None, gap: timedelta, lateness: timedelta
) -> Column:
    # Spark tracks watermarks at millisecond precision.
    watermark = (
        (max_event_micros or 0) // 1000 - lateness // MICROSECOND // 1000
    ) * 1000
    return _to_micros(LOGIN_TIME) + gap // MICROSECOND <= watermark


def _to_micros(timestamp_col: str) -> Column:
    """Return the microseconds elapsed since year 1.

    Watermarks require event times after 1970, which this offset ensures in any time zone.
    """
    return micros_between(timestamp_ntz_lit(datetime.min), timestamp_col)


def _set_spark_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    for key, value in conf.items():
        spark.conf.set(key, value)
