"""Distinct counts, quantiles and heavy hitters computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from spanwise.functions.columns import all_not_null, explode_rows
from spanwise.functions.dates import Horizon, yearmonth
from spanwise.operators.spans import day_spine

# 2^14 registers: a sketch of about 8 KB with a standard error of 0.8%.
_SKETCH_PRECISION = 14

_KEY_BUCKETS = 4096


def daily_sketches(events: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the keys seen on each ``day``."""
    return (
        events.where(all_not_null([key, timestamp_col]))
        .groupBy(col(timestamp_col).cast("date").alias("day"))
        .agg(hll_sketch_agg(key, _SKETCH_PRECISION).alias("sketch"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches for each day. Keys present in multiple sketches are counted once."""
    return sketches.groupBy("day").agg(hll_union_agg("sketch").alias("sketch"))


def estimate_active_keys(sketches: DataFrame, horizon: Horizon, days: int) -> DataFrame:
    """Estimate distinct keys per ``day`` over the ``trailing`` days and the horizon ``to_date``."""
    extended_horizon = horizon.widened(days_before=days - 1)
    by_day = Window.orderBy(unix_date("day"))
    horizon_sketch = when(horizon.holds("day"), col("sketch"))
    trailing_sketch = hll_union_agg("sketch").over(by_day.rangeBetween(1 - days, 0))
    return (
        day_spine(sketches.sparkSession, extended_horizon)
        .join(sketches.where(extended_horizon.holds("day")), "day", "left")
        .select(
            "day",
            hll_sketch_estimate(trailing_sketch).alias("trailing"),
            hll_sketch_estimate(hll_union_agg(horizon_sketch).over(by_day)).alias(
                "to_date"
            ),
        )
        .where(horizon.holds("day"))
    )


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles per key to a rank error of 1/accuracy, with an exact ``row_count``."""
    fractions = [pct / 100 for pct in percentiles]
    estimates = col("_estimates")
    return (
        df.groupBy(*keys)
        .agg(
            count(value_col).alias("row_count"),
            percentile_approx(value_col, fractions, accuracy).alias("_estimates"),
        )
        .select(
            *keys,
            "row_count",
            explode_rows(
                *[
                    {"pct": pct, value_col: estimates[i]}
                    for i, pct in enumerate(percentiles)
                ]
            ),
        )
    )


def find_heavy_hitters(
    events: DataFrame, key: str, timestamp_col: str, one_in: int
) -> DataFrame:
    """Return the keys with at least ``1 / one_in`` of each month's events, with exact counts.

    The first pass counts events in a fixed number of hash buckets. A heavy hitter's bucket must
    also meet the threshold, and at most ``one_in`` buckets per month can do so. The second pass
    counts only the keys in those buckets, which avoids shuffling the long tail.
    """
    bucketed = events.where(all_not_null([key, timestamp_col])).select(
        yearmonth(timestamp_col).alias("yearmonth"),
        key,
        pmod(xxhash64(key), _KEY_BUCKETS).alias("_bucket"),
    )
    meets_threshold = col("count") * one_in >= col("month_events")
    candidate_buckets = (
        bucketed.groupBy("yearmonth", "_bucket")
        .count()
        .withColumn(
            "month_events", F.sum("count").over(Window.partitionBy("yearmonth"))
        )
        .where(meets_threshold)
        .drop("count")
    )
    return (
        bucketed.join(broadcast(candidate_buckets), ["yearmonth", "_bucket"])
        .groupBy("yearmonth", key, "month_events")
        .count()
        .where(meets_threshold)
        .select("yearmonth", key, col("count").alias("events"), "month_events")
    )
