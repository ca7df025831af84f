"""Funnel analysis: session conversion through an ordered series of steps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, when

from spanwise.functions.clock import minutes_between
from spanwise.functions.columns import explode_rows
from spanwise.functions.money import ratio
from spanwise.operators.islands import SESSION_GAP, assign_sessions
from spanwise.operators.lookups import join_on_keys
from spanwise.sources.scratch import materialize


def session_progress(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    event_type_col: str,
    steps: Sequence[str],
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return one row per session and step reached, with its ``reached_at`` timestamp.

    Step 0 is the session start. A step is reached at the earliest event of its type strictly after
    the previous funnel step. Each step joins only its own events to the sessions still in the
    funnel, so a full session is never collected in memory.
    """
    session_keys = [*keys, "session_num"]
    sessionized = assign_sessions(
        events.select(*keys, ts, event_type_col), keys, ts, gap
    )
    sessionized = materialize(sessionized.select(*session_keys, ts, event_type_col))
    progress = reached = sessionized.groupBy(*session_keys).agg(
        F.min(ts).alias("session_start"),
        lit(0).alias("step_num"),
        F.min(ts).alias("reached_at"),
    )
    for step_num, step in enumerate(steps, start=1):
        after_prev_step = col(ts) > col("reached_at") if step_num > 1 else None
        reached = (
            join_on_keys(
                sessionized.where(col(event_type_col) == step),
                reached,
                session_keys,
                "inner",
                after_prev_step,
            )
            .groupBy(*session_keys, "session_start")
            .agg(lit(step_num).alias("step_num"), F.min(ts).alias("reached_at"))
        )
        progress = progress.unionByName(reached)
    return progress


def daily_funnel(progress: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Aggregate ``session_progress`` by ``session_date`` and step, including unreached steps."""
    elapsed_minutes = minutes_between("session_start", "reached_at")
    minutes_by_step = [
        when(col("step_num") == step_num, elapsed_minutes)
        for step_num in range(len(steps) + 1)
    ]
    daily_stats = progress.groupBy(
        col("session_start").cast("date").alias("session_date")
    ).agg(
        array(*map(count, minutes_by_step)).alias("_counts"),
        array(*map(avg, minutes_by_step)).alias("_means"),
    )
    counts = col("_counts")
    step_metrics = [
        {
            "step_num": step_num,
            "step": step,
            "sessions": counts[0],
            "reached": counts[step_num],
            "conversion": ratio(counts[step_num], counts[step_num - 1]),
            "mean_minutes": col("_means")[step_num],
        }
        for step_num, step in enumerate(steps, start=1)
    ]
    return daily_stats.select("session_date", explode_rows(*step_metrics))
