"""Exact activity metrics across all keys: active counts, streak ranks, concurrency, thresholds.

Unpartitioned windows are only used on data with one row per calendar day or per streak length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spanwise.functions.clock import (
    MICROS_PER_MINUTE,
    MICROSECOND,
    MINUTE,
    micros_between,
    time_bucket,
)
from spanwise.functions.columns import explode_rows
from spanwise.functions.dates import Horizon
from spanwise.operators.islands import build_partial_sessions
from spanwise.operators.spans import clip_spans, day_spine
from spanwise.sources.scratch import materialize


def rolling_active_keys(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    horizon: Horizon,
    lengths: Sequence[int],
) -> DataFrame:
    """For each ``day``, count distinct keys with an event in the last n days as ``active_<n>``.

    Each active day counts its key for n days or until the key's next active day, whichever comes
    first. Each count is then a running sum of deltas, which avoids exploding every row n times.
    """
    max_length = max(lengths)
    next_day = lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    interval_counts = (
        events.select(*keys, col(ts_col).cast("date").alias("day"))
        .where(horizon.widened(days_before=max_length - 1).holds("day"))
        .distinct()
        .withColumn("_stay", least(datediff(next_day, "day"), lit(max_length)))
        .groupBy("day", "_stay")
        .count()
    )
    deltas = [
        {"day": day, "_length": length, "_step": delta}
        for length in lengths
        for day, delta in (
            (col("day"), col("count")),
            (date_add("day", least("_stay", lit(length))), -col("count")),
        )
    ]
    output_cols = {length: f"active_{length}" for length in lengths}
    net_deltas = [
        F.sum(when(col("_length") == length, col("_step")).otherwise(0)).alias(name)
        for length, name in output_cols.items()
    ]
    return (
        interval_counts.select(explode_rows(*deltas))
        .unionByName(day_spine(events.sparkSession, horizon), allowMissingColumns=True)
        .groupBy("day")
        .agg(*net_deltas)
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("day"))
                for name in output_cols.values()
            }
        )
        .where(horizon.holds("day"))
    )


def rank_streaks(streaks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each key's ``daily_streaks`` and rank all keys by their longest streak.

    ``current_days`` is the length of the streak ending on the latest day across all keys, or 0.
    Ranks are derived from the key count at each length, which avoids a global sort of the keys.
    """
    length = col("streak_days")
    per_key = streaks.groupBy(*keys).agg(
        F.sum(length).cast("int").alias("active_days"),
        count("*").cast("int").alias("streak_count"),
        F.max(length).alias("longest_days"),
        F.min(struct((-length).alias("_rank"), "streak_start")).alias("_longest"),
        F.max(struct("streak_end", "streak_days")).alias("_last"),
    )
    per_key = materialize(per_key)
    rank_window = Window.orderBy(desc("longest_days"))
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_length = (
        per_key.groupBy("longest_days")
        .agg(count("*").alias("_keys"), F.max("_last.streak_end").alias("_today"))
        .select(
            "longest_days",
            (F.sum("_keys").over(rank_window) - col("_keys") + 1).alias("rnk"),
            F.max("_today").over(global_window).alias("_today"),
        )
    )
    is_current = col("_last.streak_end") == col("_today")
    return per_key.join(broadcast(per_length), "longest_days").select(
        *keys,
        "active_days",
        "streak_count",
        "longest_days",
        col("_longest.streak_start").alias("longest_start"),
        when(is_current, col("_last.streak_days")).otherwise(0).alias("current_days"),
        "rnk",
    )


def daily_peak_concurrency(sessions: DataFrame, horizon: Horizon) -> DataFrame:
    """Return the peak concurrent session count for each ``day`` and when it was first reached.

    Session start and end deltas are pre-aggregated per minute, in parallel. The daily aggregation
    then only combines the net change and local peak of each of its 1,440 minutes.
    """
    session_spans = sessions.select(
        "session_start",
        "session_end",
        col("session_start").cast("date").alias("_first"),
        col("session_end").cast("date").alias("_last"),
    )
    midnight = col("day").cast("timestamp_ntz")
    # Split sessions at midnight. The end is inclusive, so decrement one microsecond after it.
    deltas = (
        clip_spans(session_spans, "_first", "_last", horizon)
        .withColumn("_ahead", explode(sequence(lit(0), datediff("_last", "_first"))))
        .withColumn("day", date_add("_first", col("_ahead")))
        .select(
            "day",
            explode_rows(
                {"_at": greatest("session_start", midnight), "_step": 1},
                {"_at": col("session_end") + lit(MICROSECOND), "_step": -1},
            ),
        )
        .where(col("_at").cast("date") == col("day"))
        .groupBy("_at")
        .agg(F.sum("_step").alias("_step"))
        .withColumn("_minute", time_bucket("_at", MINUTE))
    )
    per_minute = (
        deltas.withColumn(
            "_open", F.sum("_step").over(Window.partitionBy("_minute").orderBy("_at"))
        )
        .groupBy("_minute")
        .agg(F.sum("_step").alias("_step"), *_first_peak())
        .withColumn("day", col("_at").cast("date"))
    )
    already_open = F.sum("_step").over(
        Window.partitionBy("day").orderBy("_minute")
    ) - col("_step")
    return (
        per_minute.unionByName(
            day_spine(sessions.sparkSession, horizon), allowMissingColumns=True
        )
        .withColumn("_open", col("_open") + already_open)
        .groupBy("day")
        .agg(*_first_peak())
        .select(
            "day",
            coalesce("_open", lit(0)).alias("peak_sessions"),
            col("_at").alias("peak_at"),
        )
    )


def threshold_sweep(
    events: DataFrame, keys: Sequence[str], ts_col: str, gap_minutes: Sequence[int]
) -> DataFrame:
    """Compute session counts and durations for each inactivity threshold, using a single sort."""
    key_window = Window.partitionBy(*keys).orderBy("session_start")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = col("session_start")
    end = col("session_end")
    partial_sessions = build_partial_sessions(
        events, keys, ts_col, min(gap_minutes) * MINUTE
    ).withColumns(
        {
            "_pause_before": start - lag(end).over(key_window),
            "_pause_after": lead(start).over(key_window) - end,
        }
    )
    durations, summaries = {}, []
    for threshold in gap_minutes:
        starts_session, ends_session = (
            coalesce(col(gap_col) > lit(threshold * MINUTE), lit(True))
            for gap_col in ("_pause_before", "_pause_after")
        )
        # Record each session's duration on its last partial session only.
        duration_col = f"_micros_{threshold}"
        started_at = F.max(when(starts_session, start)).over(running_window)
        durations[duration_col] = when(ends_session, micros_between(started_at, end))
        summaries.append(
            struct(
                lit(threshold).alias("threshold_minutes"),
                count(duration_col).alias("sessions"),
                count_if(
                    starts_session & ends_session & (col("event_count") == 1)
                ).alias("single_event_sessions"),
                (avg(duration_col) / MICROS_PER_MINUTE).alias("mean_duration_minutes"),
                (F.max(duration_col) / MICROS_PER_MINUTE).alias("max_duration_minutes"),
            )
        )
    totals = partial_sessions.withColumns(durations).agg(
        array(*summaries).alias("_summaries")
    )
    return totals.select(inline("_summaries"))


def _first_peak() -> list[Column]:
    """Return aggregates for a group's maximum ``_open`` and the earliest ``_at`` with that value."""
    sort_key = when(isnotnull("_open"), struct((-col("_open")).alias("_rank"), "_at"))
    return [F.max("_open").alias("_open"), F.min(sort_key)["_at"].alias("_at")]
