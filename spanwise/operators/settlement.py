"""FIFO allocation of payments to bills."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)


def allocate_payments_fifo(
    bills: DataFrame,
    payments: DataFrame,
    keys: Sequence[str],
    date_col: str,
    amount_col: str,
) -> DataFrame:
    """Return the bill for each key and date with its ``paid`` amount and ``settled_on`` date.

    Both inputs must contain ``keys``, ``date_col`` and ``amount_col``; refunds are negative
    payments. A bill is settled on the first date, on or after its own, from which cumulative
    payments always cover it and all earlier bills. Both inputs are aggregated by day first, which
    limits each key to one row per date.
    """
    daily_totals = (
        bills.select(*keys, date_col, col(amount_col).alias("_billed"))
        .unionByName(
            payments.select(*keys, date_col, amount_col), allowMissingColumns=True
        )
        .groupBy(*keys, date_col)
        .agg(
            F.sum("_billed").alias("_billed"),
            zeroifnull(F.sum(amount_col)).alias("_received"),
        )
    )
    key_window = Window.partitionBy(*keys)
    asc_window = key_window.orderBy(date_col)
    desc_window = key_window.orderBy(desc(date_col))
    bill = when(col("_billed").isNotNull(), struct(date_col, "_billed", "_owed"))
    accounts = (
        daily_totals.withColumn("_owed", F.sum("_billed").over(asc_window))
        .withColumn("_funds", F.sum("_received").over(asc_window))
        .withColumn("_assured", F.min("_funds").over(desc_window))
        .groupBy(*keys)
        .agg(
            collect_list(bill).alias("_bills"),
            collect_list(struct(date_col, "_assured")).alias("_days"),
            F.sum("_received").alias("_final"),
        )
    )
    billed = col("_billed")
    owed = col("_owed")
    amount_type = bills.schema[amount_col].dataType
    covered_days = F.filter(
        "_days", lambda d: (d[date_col] >= col(date_col)) & (d["_assured"] >= owed)
    )
    paid = greatest(least(col("_final") - (owed - billed), billed), lit(0))
    return accounts.select("*", inline("_bills")).select(
        *keys,
        date_col,
        billed.cast(amount_type).alias(amount_col),
        paid.cast(amount_type).alias("paid"),
        array_min(covered_days[date_col]).alias("settled_on"),
    )
