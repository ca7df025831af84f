"""Markov chain projection of key counts per state, based on observed monthly transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    element_at,
    first,
    isnotnull,
    lead,
    lit,
    posexplode,
    try_divide,
    when,
)

from spanwise.functions.columns import explode_rows
from spanwise.functions.dates import Horizon, month_number
from spanwise.operators.dimensions import month_end_versions
from spanwise.operators.lookups import fits_broadcast
from spanwise.sources.scratch import materialize


def monthly_transition_rates(
    history: DataFrame, keys: Sequence[str], state_col: str, horizon: Horizon
) -> DataFrame:
    """Compute the transition ``rate`` from ``origin`` to ``target`` between month ends.

    Keys with no state at the next month end count only in the denominator. Every state has a
    self-transition row, whose ``holders`` is the number of keys in that state at the last month
    end. Its rate is 1 if no key was in the state at an earlier month end.
    """
    month_window = Window.partitionBy(*keys).orderBy("month")
    month = col("month")
    origin = col("origin")
    target = col("target")
    has_next_month = lead(month).over(month_window) == month + 1
    transitions = (
        month_end_versions(
            history.where(isnotnull(state_col)), keys, [state_col], horizon
        )
        .withColumn("month", month_number("month_end"))
        .select(
            col(state_col).alias("origin"),
            when(has_next_month, lead(state_col).over(month_window)).alias("next"),
            (month < horizon.months[-1]).cast("int").alias("paired"),
        )
    )
    paired = col("paired")
    counts = (
        transitions.select(
            origin,
            explode_rows(
                {"target": col("next"), "moves": paired, "holders": 0},
                {"target": origin, "moves": 0, "holders": 1 - paired},
            ),
        )
        .groupBy(origin, target)
        .agg(F.sum("moves").alias("moves"), F.sum("holders").alias("holders"))
    )
    rate = try_divide("moves", F.sum("moves").over(Window.partitionBy(origin)))
    rates = counts.select(
        origin, target, coalesce(rate, lit(1.0)).alias("rate"), "holders"
    )
    return rates.where(target.isNotNull())


def project_state_mix(
    history: DataFrame,
    keys: Sequence[str],
    state_col: str,
    horizon: Horizon,
    months: int,
) -> DataFrame:
    """Project ``expected`` keys per state, 0 to ``months`` months past the last observed month end."""
    rates = materialize(monthly_transition_rates(history, keys, state_col, horizon))
    is_self_transition = col("origin") == col("target")
    # Accumulate each state's projections in an array, so every step runs once in a linear plan.
    initial_path = array(col("holders").cast("double"))
    paths = rates.where(is_self_transition).select("origin", initial_path.alias("path"))
    if fits_broadcast(rates):
        # Broadcast the small transition table and use one partition to avoid a shuffle per step.
        rates = broadcast(rates)
        paths = paths.coalesce(1)
    previous_path = first(when(is_self_transition, col("path")), ignorenulls=True)
    inflow = F.sum(element_at("path", -1) * col("rate"))
    for _ in range(months):
        paths = (
            paths.join(rates, "origin")
            .groupBy("target")
            .agg(array_append(previous_path, inflow))
            .toDF("origin", "path")
        )
    return paths.select(
        posexplode("path").alias("months_ahead", "expected"), "origin"
    ).select("months_ahead", col("origin").alias(state_col), "expected")
