"""Sessionization with both an inactivity gap and a maximum session duration.

Each expiry depends on when the previous session started, so it can't be expressed as a window
function. Inactivity gaps have no such dependency, so events are first grouped into uncapped
sessions that can be processed independently.

- An uncapped session within the maximum duration is kept as is.
- A longer one that fits in a single task is split in one sequential pass.
- A longer one that is too large for a single task is split in parallel; see ``expiries``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spanwise.functions.clock import MICROSECOND, micros_between, time_bucket
from spanwise.functions.columns import integer_divide, drop_null_rows
from spanwise.operators.expiries import session_starts
from spanwise.operators.islands import SESSION_GAP, summarize_sessions, with_duration
from spanwise.operators.lookups import broadcast_if_small
from spanwise.settings import MAX_KEY_ROWS
from spanwise.sources.scratch import materialize

_SESSION_COLUMNS = ("session_start", "session_end", "event_count")


def capped_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    cap: timedelta,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize events like ``summarize_sessions``, limiting session duration to ``cap``.

    An event more than ``cap`` after the session start begins a new session. Rows with a null key
    or timestamp are ignored.
    """
    if not timedelta(0) < gap <= cap:
        raise ValueError("the gap must be positive and no longer than the cap")
    events = drop_null_rows(df.select(*keys, col(ts_col).alias("_time")))
    uncapped = materialize(
        summarize_sessions(events, keys, "_time", gap).select(*keys, *_SESSION_COLUMNS)
    )
    duration = col("session_end") - col("session_start")
    over_cap = materialize(uncapped.where(duration > lit(cap)))
    exceeds_row_limit = col("event_count") > MAX_KEY_ROWS.of(df.sparkSession)

    sequential_splits = _split_sequentially(
        _events_in_sessions(over_cap.where(~exceeds_row_limit), events, keys, gap),
        keys,
        cap,
    )
    sessions = uncapped.where(duration <= lit(cap)).unionByName(sequential_splits)
    if not over_cap.where(exceeds_row_limit).isEmpty():
        parallel_splits = _split_in_parallel(
            over_cap.where(exceeds_row_limit), events, keys, cap, gap
        )
        sessions = sessions.unionByName(parallel_splits)

    session_num = (
        row_number()
        .over(Window.partitionBy(*keys).orderBy("session_start"))
        .cast("long")
    )
    return with_duration(
        sessions.select(*keys, session_num.alias("session_num"), *_SESSION_COLUMNS)
    )


def _events_in_sessions(
    sessions: DataFrame, events: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Match events to the sessions that contain them, joining on key and time bucket."""
    last_bucket_index = integer_divide(
        micros_between("_cell", "session_end"), gap // MICROSECOND
    )
    session_buckets = (
        sessions.select(*keys, "session_start", "session_end")
        .withColumn("_cell", time_bucket("session_start", gap))
        .withColumn("_step", explode(sequence(lit(0), last_bucket_index)))
        .withColumn("_cell", col("_cell") + col("_step") * lit(gap))
        .drop("_step")
    )
    return (
        events.withColumn("_cell", time_bucket("_time", gap))
        .join(broadcast_if_small(session_buckets), [*keys, "_cell"])
        .where(col("_time").between(col("session_start"), col("session_end")))
    )


def _split_sequentially(
    events: DataFrame, keys: Sequence[str], cap: timedelta
) -> DataFrame:
    """Split each uncapped session as one sorted array. The caller must check it fits in a task."""
    times = col("_times")
    start_indexes = col("_starts")

    def append_start_if_expired(acc: Column, index: Column) -> Column:
        is_expired = times[index] - times[element_at(acc, -1)] > lit(cap)
        return when(is_expired, array_append(acc, index)).otherwise(acc)

    def build_session(start: Column, position: Column) -> Column:
        stop = coalesce(get(start_indexes, position + 1), size(times))
        values = (times[start], times[stop - 1], (stop - start).cast("long"))
        return struct(
            *[
                value.alias(name)
                for value, name in zip(values, _SESSION_COLUMNS, strict=True)
            ]
        )

    indexes = sequence(lit(0), size(times) - 1)
    return (
        events.groupBy(*keys, "session_start")
        .agg(sort_array(collect_list("_time")).alias("_times"))
        .withColumn(
            "_starts", aggregate(indexes, array(lit(0)), append_start_if_expired)
        )
        .select(*keys, inline(transform(start_indexes, build_session)))
    )


def _split_in_parallel(
    uncapped: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    cap: timedelta,
    gap: timedelta,
) -> DataFrame:
    """Split uncapped sessions of any size: find the session starts, then aggregate their events."""
    session_keys = [*[f"_key_{key}" for key in keys], "session_start", "session_end"]
    event_offsets = materialize(
        _events_in_sessions(uncapped, events, keys, gap)
        .select(
            *keys,
            "session_start",
            "session_end",
            micros_between("session_start", "_time"),
        )
        .toDF(*session_keys, "at")
        .distinct()
    )
    start_time = col("session_start") + col("at") * lit(MICROSECOND)
    session_bounds = (
        session_starts(
            event_offsets, session_keys, cap // MICROSECOND, gap // MICROSECOND
        )
        .select(
            *session_keys[:-2], start_time, least("session_end", start_time + lit(cap))
        )
        .toDF(*keys, "session_start", "session_end")
    )
    return (
        _events_in_sessions(materialize(session_bounds), events, keys, gap)
        .groupBy(*keys, "session_start")
        .agg(F.max("_time").alias("session_end"), count("*").alias("event_count"))
    )
