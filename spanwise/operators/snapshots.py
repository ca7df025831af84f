"""Latest-record resolution and change detection across snapshot deliveries.

Later deliveries supersede earlier ones only for the keys they contain. If a supplier stops sending
a key, its last record is retained; reading only the latest file would lose it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from spanwise.functions.columns import min_or_max_struct, explode_rows
from spanwise.functions.dates import Horizon, month_number, month_start, yearmonth


def resolve_snapshots(
    df: DataFrame, keys: Sequence[str], version_col: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key.

    Ties are broken by ``tie_break`` and then by the remaining columns, descending with nulls last,
    so the result is independent of row order. Partial aggregation before the shuffle prevents
    heavily duplicated keys from causing skew.
    """
    ordered_cols = dict.fromkeys([version_col, *tie_break, *df.columns])
    sort_cols = [
        name for name in ordered_cols if name not in keys or name == version_col
    ]
    latest_df = df.groupBy(*keys).agg(min_or_max_struct(df, sort_cols).alias("_winner"))
    return latest_df.select(
        *[name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def deduplicate_deliveries(
    df: DataFrame, keys: Sequence[str], delivery_col: str
) -> DataFrame:
    """Keep one row per key and delivery, choosing the greatest in column order on conflict."""
    return resolve_snapshots(df, [*keys, delivery_col], delivery_col)


def delivery_calendar(df: DataFrame, delivery_col: str) -> DataFrame:
    """Return one row per delivery date, with the ``_previous`` and ``_next`` delivery dates."""
    if dict(df.dtypes)[delivery_col] != "date":
        raise TypeError(f"{delivery_col} must be a date")
    window = Window.orderBy(delivery_col)
    return (
        df.select(delivery_col)
        .distinct()
        .withColumns(
            {
                "_previous": lag(delivery_col).over(window),
                "_next": lead(delivery_col).over(window),
            }
        )
    )


def compare_deliveries(
    df: DataFrame, keys: Sequence[str], delivery_col: str
) -> DataFrame:
    """Return the records ``added``, ``changed`` or ``dropped`` between consecutive deliveries.

    Rows contain ``change_kind`` and the value columns as ``old`` and ``new`` structs, which are
    null where the record is absent.
    """
    values = struct(*df.drop(*keys, delivery_col).columns)
    window = Window.partitionBy(*keys).orderBy(delivery_col)
    records = (
        deduplicate_deliveries(df, keys, delivery_col)
        .select(
            *keys,
            delivery_col,
            values.alias("_values"),
            lag(values).over(window).alias("_before"),
            lag(delivery_col).over(window).alias("_listed_before"),
            lead(delivery_col).over(window).alias("_listed_next"),
        )
        .join(broadcast(delivery_calendar(df, delivery_col)), delivery_col)
    )
    current = col("_values")
    previous = col("_before")
    in_previous_delivery = col("_listed_before").eqNullSafe(col("_previous"))
    in_next_delivery = col("_listed_next").eqNullSafe(col("_next"))
    upsert_row = {
        delivery_col: col(delivery_col),
        "change_kind": when(~in_previous_delivery, "added").when(
            previous != current, "changed"
        ),
        "old": when(in_previous_delivery, previous),
        "new": current,
    }
    delete_row = {
        delivery_col: col("_next"),
        "change_kind": when(~in_next_delivery, "dropped"),
        "old": current,
        "new": None,
    }
    return records.select(*keys, explode_rows(upsert_row, delete_row)).where(
        isnotnull("change_kind")
    )


def missing_from_latest(
    df: DataFrame, keys: Sequence[str], delivery_col: str
) -> DataFrame:
    """Return the last record and ``missing_since`` for each key absent from the latest delivery."""
    return (
        resolve_snapshots(df, keys, delivery_col)
        .join(broadcast(delivery_calendar(df, delivery_col)), delivery_col)
        .where(isnotnull("_next"))
        .select(*df.columns, col("_next").alias("missing_since"))
    )


def coverage_counts_by_delivery(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    delivery_col: str,
    horizon: Horizon,
) -> DataFrame:
    """Count ``covered`` keys per month as of each delivery, and the ``change`` from the prior one.

    Counts are computed incrementally from the months that each record adds to or removes from its
    span, which avoids resolving all spans again for every delivery.
    """
    first_month = horizon.months[0]
    last_month = horizon.months[-1]
    clipped_start = greatest(month_number(start), lit(first_month))
    clipped_stop = when(
        col(end) >= col(start), least(month_number(end), lit(last_month)) + 1
    )
    stop = col("_stop")
    old_stop = col("_old_stop")
    by_span = Window.partitionBy(*keys, start).orderBy(delivery_col)
    span_deltas = (
        df.groupBy(*keys, start, delivery_col)
        .agg(F.max(end).alias(end))
        .withColumn("_stop", greatest(clipped_stop, clipped_start))
        .withColumn("_old_stop", coalesce(lag(stop).over(by_span), clipped_start))
        .where(stop != old_stop)
        .withColumn(
            "_month",
            explode(sequence(least(stop, old_stop), greatest(stop, old_stop) - 1)),
        )
        .groupBy(*keys, "_month", delivery_col)
        .agg(F.sum(when(stop > old_stop, 1).otherwise(-1)).alias("_step"))
    )
    span_count = F.sum("_step").over(
        Window.partitionBy(*keys, "_month").orderBy(delivery_col)
    )
    key_delta = (span_count > 0).cast("int") - (span_count - col("_step") > 0).cast(
        "int"
    )
    all_months = explode(sequence(lit(first_month), lit(last_month)))
    spine = (
        df.select(delivery_col)
        .distinct()
        .withColumns({"_month": all_months, "_step": lit(0)})
    )
    by_month = Window.partitionBy("_month").orderBy(delivery_col)
    return (
        span_deltas.select(delivery_col, "_month", key_delta.alias("_step"))
        .unionByName(spine)
        .groupBy(delivery_col, "_month")
        .agg(F.sum("_step").alias("_step"))
        .select(
            delivery_col,
            yearmonth(month_start("_month")).alias("yearmonth"),
            F.sum("_step").over(by_month).alias("covered"),
            when(row_number().over(by_month) > 1, col("_step")).alias("change"),
        )
    )
