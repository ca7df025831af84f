"""Gaps and islands: sessionization, daily streaks, state runs and span merging.

Operators that return one row per island pre-aggregate rows into time buckets too narrow to contain
a gap. This happens before the shuffle, so even a hot key has only one row per bucket in the window
that merges buckets into islands. Operators that need every row use ``OrderedRows``.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    zeroifnull,
)

from spanwise.functions.clock import minutes_between, time_bucket
from spanwise.functions.columns import ColumnLike
from spanwise.operators.joins import Span
from spanwise.operators.ordered import Measures, OrderedRows
from spanwise.operators.spans import filter_valid_spans

SESSION_GAP = timedelta(minutes=30)

# Takes (max previous end, start) and returns whether the gap between them starts a new island.
GapPredicate = Callable[[Column, Column], Column]


def event_gaps(
    df: DataFrame, keys: Sequence[str], ts: str, tie_break: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Add ``minutes_since_prev`` (null for a key's first event). Drop rows with a null ``ts``."""
    return _with_previous_timestamp(df, keys, ts, tie_break).rows().drop("_previous")


def assign_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: timedelta = SESSION_GAP,
    tie_break: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Add ``minutes_since_prev``, ``is_new_session`` and a 1-based ``session_num`` to each event.

    A session starts at a key's first event and after any inactivity strictly longer than ``gap``.
    """
    is_new_session = coalesce(col(ts) - col("_previous") > lit(gap), lit(True))
    return (
        _with_previous_timestamp(df, keys, ts, tie_break)
        .with_columns({"is_new_session": is_new_session.cast("int")})
        .running({"session_num": (F.sum, "is_new_session")})
        .rows()
        .drop("_previous")
    )


def summarize_sessions(
    df: DataFrame, keys: Sequence[str], ts: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per session with its number, start, end, event count and duration."""
    return with_duration(
        merge_partial_sessions(build_partial_sessions(df, keys, ts, gap), keys, gap)
    )


def build_partial_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: timedelta,
    measures: Measures | None = None,
) -> DataFrame:
    """Pre-aggregate events into partial sessions by key and time bucket.

    Buckets are no wider than ``gap``, so a bucket's events all belong to one session.
    ``measures`` defines additional ``F.sum``, ``F.min`` or ``F.max`` aggregations.
    """
    if gap < timedelta(0):
        raise ValueError("the session gap can't be negative")
    return (
        df.where(col(ts).isNotNull())
        .withColumn("_cell", time_bucket(ts, gap))
        .groupBy(*keys, "_cell")
        .agg(
            F.min(ts).alias("session_start"),
            F.max(ts).alias("session_end"),
            count("*").alias("event_count"),
            *[
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in (measures or {}).items()
            ],
        )
        .drop("_cell")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap`` apart."""
    bounds = ("session_start", "session_end")

    def exceeds_gap(max_prev_end: Column, start: Column) -> Column:
        return start - max_prev_end > lit(gap)

    if measures:
        merged = _aggregate_islands(
            partial_sessions,
            keys,
            bounds,
            exceeds_gap,
            {"event_count": (F.sum, "event_count"), **measures},
        )
    else:
        merged = _count_islands(
            partial_sessions, keys, bounds, exceeds_gap, "event_count"
        )
    return merged.withColumnRenamed("_island", "session_num")


def with_duration(sessions: DataFrame) -> DataFrame:
    """Add ``duration_minutes``, which is 0 for a single-event session."""
    return sessions.withColumn(
        "duration_minutes", minutes_between("session_start", "session_end")
    )


def daily_streaks(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Return the bounds, length and ``event_count`` of each run of consecutive active days."""
    daily_counts = (
        df.where(col(ts).isNotNull())
        .groupBy(*keys, col(ts).cast("date").alias("_day"))
        .agg(count("*").alias("_events"))
    )
    # The date minus the row number is constant within a streak.
    streak_id = unix_date("_day") - row_number().over(
        Window.partitionBy(*keys).orderBy("_day")
    )
    return (
        daily_counts.withColumn("_anchor", streak_id)
        .groupBy(*keys, "_anchor")
        .agg(
            F.min("_day").alias("streak_start"),
            F.max("_day").alias("streak_end"),
            count("*").cast("int").alias("streak_days"),
            F.sum("_events").alias("event_count"),
        )
        .drop("_anchor")
    )


def state_runs(
    df: DataFrame, keys: Sequence[str], order_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive observations with the same state (null-safe).

    Outputs ``run_num``, the state, ``run_start``, ``run_end`` and the number of ``observations``.
    Duplicate rows with the same key, order value and state count as one observation.
    """
    return (
        _with_state_flags(df, keys, order_col, state_cols)
        .running({"run_num": (F.sum, col("_changed").cast("int"))})
        .rows()
        .groupBy(*keys, "run_num", *state_cols)
        .agg(
            F.min(order_col).alias("run_start"),
            F.max(order_col).alias("run_end"),
            count_if(col("_changed") | col("_later")).alias("observations"),
        )
    )


def state_changes(
    df: DataFrame, keys: Sequence[str], order_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return the first observation of each run, as defined by ``state_runs``."""
    flagged = _with_state_flags(df, keys, order_col, state_cols).rows()
    return flagged.where("_changed").select(*keys, order_col, *state_cols)


def merge_spans(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Merge each key's overlapping or adjacent date spans.

    Outputs ``window_start``, ``window_end`` and ``span_count``. Spans that contain a null or end
    before they start are ignored.
    """
    longest_spans = (
        filter_valid_spans(df, keys, start, end)
        .groupBy(*keys, col(start).alias("window_start"))
        .agg(F.max(end).alias("window_end"), count("*").alias("span_count"))
    )
    return _count_islands(
        longest_spans,
        keys,
        ("window_start", "window_end"),
        lambda max_prev_end, start_date: datediff(start_date, max_prev_end) > 1,
        "span_count",
    ).drop("_island")


def _count_islands(
    spans: DataFrame,
    keys: Sequence[str],
    bounds: Span,
    is_gap: GapPredicate,
    count_col: str,
) -> DataFrame:
    """Merge spans into numbered islands and sum ``count_col`` for each.

    An island starts at each span where ``is_gap`` holds against the max previous end. That row
    carries the max end and running count of all preceding rows, which determine the previous
    island's end and count, so no aggregation is needed after the sort.
    """
    start, end = bounds
    window = Window.partitionBy(*keys).orderBy(start)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    island_starts = spans.select(
        *keys,
        start,
        F.max(end).over(preceding_window).alias("_reach"),
        F.sum(count_col).over(preceding_window).alias("_count"),
        F.max(end).over(full_window).alias("_last_reach"),
        F.sum(count_col).over(full_window).alias("_last_count"),
    ).where(isnull("_reach") | is_gap(col("_reach"), col(start)))
    cumulative_count = coalesce(lead("_count").over(window), "_last_count")
    return island_starts.select(
        *keys,
        row_number().over(window).cast("long").alias("_island"),
        start,
        coalesce(lead("_reach").over(window), "_last_reach").alias(end),
        (cumulative_count - zeroifnull("_count")).alias(count_col),
    )


def _aggregate_islands(
    spans: DataFrame,
    keys: Sequence[str],
    bounds: Span,
    is_gap: GapPredicate,
    measures: Measures,
) -> DataFrame:
    """Like ``_count_islands``, for measures that can't be derived by subtracting running totals."""
    start, end = bounds
    window = Window.partitionBy(*keys).orderBy(start)
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "_opens", coalesce(is_gap(max_prev_end, col(start)), lit(True))
        )
        .withColumn("_island", count_if("_opens").over(window))
        .groupBy(*keys, "_island")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()],
        )
    )


def _with_previous_timestamp(
    df: DataFrame, keys: Sequence[str], ts: str, tie_break: Sequence[ColumnLike]
) -> OrderedRows:
    return (
        OrderedRows.of(df.where(col(ts).isNotNull()), keys, [ts, *tie_break])
        .nearby(lambda window: {"_previous": lag(ts).over(window)}, preceding=1)
        .with_columns({"minutes_since_prev": minutes_between("_previous", ts)})
    )


def _with_state_flags(
    df: DataFrame, keys: Sequence[str], order_col: str, state_cols: Sequence[str]
) -> OrderedRows:
    flag_inputs = {"_changed": struct(*state_cols), "_later": col(order_col)}
    return OrderedRows.of(
        df.select(*keys, order_col, *state_cols), keys, [order_col, *state_cols]
    ).nearby(
        lambda window: {
            name: ~value.eqNullSafe(lag(value).over(window))
            for name, value in flag_inputs.items()
        },
        preceding=1,
    )
