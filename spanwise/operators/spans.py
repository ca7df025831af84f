"""Date span operations: date spines, monthly expansion, proration and overlap detection.

Spans are exploded into months directly, without a calendar join, so the cost is proportional to
the output size.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    date_add,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spanwise.functions.columns import all_not_null, integer_divide
from spanwise.functions.dates import (
    Horizon,
    bit_range,
    day_count,
    month_number,
    month_start,
    yearmonth,
)
from spanwise.operators.joins import overlap_join

BillingRule = Literal["full", "half", "daily"]

_MONTHS_PER_MASK = 60


def month_spine(spark: SparkSession, horizon: Horizon) -> DataFrame:
    """Return ``yearmonth``, ``month_start`` and ``month_end`` for each month in the horizon."""
    month_numbers = spark.range(
        horizon.months.start, horizon.months.stop, numPartitions=1
    )
    return _with_month_columns(
        month_numbers.select(col("id").cast("int").alias("_month"))
    )


def day_spine(
    spark: SparkSession, horizon: Horizon, date_col: str = "day"
) -> DataFrame:
    """Return one row per day in the horizon."""
    offsets = spark.range(0, (horizon.last - horizon.first).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(horizon.first), col("id").cast("int")).alias(date_col)
    )


def filter_valid_spans(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Keep rows that have non-null keys and cover at least one day."""
    return df.where(all_not_null(keys) & (col(start) <= col(end)))


def clip_spans(df: DataFrame, start: str, end: str, horizon: Horizon) -> DataFrame:
    """Clip spans to the horizon, dropping those that do not overlap it."""
    first, last = col(start), col(end)
    overlaps_horizon = (
        (first <= last) & (first <= horizon.last) & (last >= horizon.first)
    )
    return df.where(overlaps_horizon).withColumns(
        {
            start: greatest(first, lit(horizon.first)),
            end: least(last, lit(horizon.last)),
        }
    )


def expand_months(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    horizon: Horizon,
    distinct: bool = False,
) -> DataFrame:
    """Explode spans into rows of ``keys``, ``yearmonth``, ``month_start`` and ``month_end``.

    A span overlaps a month if it starts on or before the last day and ends on or after the first.
    One day of overlap is enough, and uncovered months produce no rows. Returns one row per span
    and month, or one row per key and month if ``distinct`` is set.
    """
    months = horizon.months
    ranges = (
        df.where(all_not_null([start, end]))
        .select(
            *keys,
            greatest(month_number(start), lit(months[0])).alias("_first"),
            least(month_number(end), lit(months[-1])).alias("_last"),
        )
        .where(col("_first") <= col("_last"))
    )
    if distinct:
        return _with_month_columns(_distinct_months(ranges, keys, months))
    return _with_month_columns(
        ranges.select(*keys, explode(sequence("_first", "_last")).alias("_month"))
    )


def prorate_months(
    df: DataFrame,
    start: str,
    end: str,
    horizon: Horizon,
    rules: Sequence[BillingRule] = ("full", "half", "daily"),
) -> DataFrame:
    """Explode spans into months with ``covered_days`` and a ``<rule>_weight`` per billing rule.

    The ``full`` weight is always 1, ``half`` is 0.5 if the span starts after the first of the month
    and 1 otherwise, and ``daily`` is the fraction of the month's days covered.
    """
    weights = {
        "full": lit(1.0),
        "half": when(col(start) > col("month_start"), 0.5).otherwise(1.0),
        "daily": col("covered_days") / dayofmonth("month_end"),
    }
    if unknown := set(rules) - set(weights):
        raise ValueError(
            f"unknown billing rules {sorted(unknown)}; use {', '.join(weights)}"
        )
    return (
        expand_months(
            filter_valid_spans(df, (), start, end), df.columns, start, end, horizon
        )
        .withColumn("covered_days", day_count(*_clip_to_month(start, end)))
        .withColumns({f"{rule}_weight": weights[rule] for rule in rules})
    )


def monthly_coverage(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    horizon: Horizon,
    attrs: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and covered month, with ``first_day`` and distinct ``covered_days``.

    ``attrs`` are taken from the latest-starting span that overlaps the month.
    """
    # Deduplicate to one span per key and start date, then shuffle before exploding into months.
    # This bounds the number of rows that any key can send to a single task.
    spans = (
        filter_valid_spans(df, keys, start, end)
        .groupBy(*keys, start)
        .agg(F.max(struct(end, *attrs)).alias("_longest"))
        .select(*keys, start, "_longest.*")
        .repartition(*keys)
    )
    first_day, last_day = _clip_to_month(start, end)
    day_mask = bit_range(dayofmonth(first_day), dayofmonth(last_day))
    latest_attrs = [f"_latest.{name}" for name in attrs]
    return (
        expand_months(spans, spans.columns, start, end, horizon)
        .groupBy(*keys, "yearmonth")
        .agg(
            F.min(first_day).alias("first_day"),
            bit_count(bit_or(day_mask)).alias("covered_days"),
            F.max(struct(start, *attrs)).alias("_latest"),
        )
        .select(*keys, "yearmonth", *latest_attrs, "first_day", "covered_days")
    )


def overlapping_pairs(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return pairs of distinct overlapping spans per key, with the lower (start, end) first."""
    spans = (
        filter_valid_spans(df, keys, start, end).select(*keys, start, end).distinct()
    )
    first = ("first_start", "first_end")
    second = ("second_start", "second_end")
    return (
        overlap_join(
            spans.toDF(*keys, *first), spans.toDF(*keys, *second), first, second, keys
        )
        .where(struct(*first) < struct(*second))
        .withColumn("overlap_end", least("first_end", "second_end"))
    )


def _clip_to_month(start: str, end: str) -> tuple[Column, Column]:
    return greatest(start, "month_start"), least(end, "month_end")


def _with_month_columns(df: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in df.columns if name != "_month"]
    return df.withColumn("month_start", month_start("_month")).select(
        *passthrough_cols,
        yearmonth("month_start").alias("yearmonth"),
        "month_start",
        F.last_day("month_start").alias("month_end"),
    )


def _distinct_months(
    ranges: DataFrame, keys: Sequence[str], months: range
) -> DataFrame:
    """Merge each key's month ranges as bitmasks to avoid shuffling one row per month."""
    first = col("_first") - months.start
    last = col("_last") - months.start
    blocks = sequence(
        integer_divide(first, _MONTHS_PER_MASK), integer_divide(last, _MONTHS_PER_MASK)
    )
    base = (col("_block") * _MONTHS_PER_MASK).cast("int")
    top_bit = min(len(months), _MONTHS_PER_MASK) - 1
    mask = bit_range(greatest(first - base, lit(0)), least(last - base, lit(top_bit)))
    return (
        ranges.withColumn("_block", explode(blocks))
        .groupBy(*keys, "_block")
        .agg(bit_or(mask).alias("_mask"))
        .withColumn("_bit", explode(sequence(lit(0), lit(top_bit))))
        .where(bit_get("_mask", "_bit") == 1)
        .select(*keys, (base + col("_bit") + months.start).alias("_month"))
    )
