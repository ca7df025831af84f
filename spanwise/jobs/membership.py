"""Jobs that build member-months and billing lines from enrollment spans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    max_by,
    sequence,
)

from spanwise.functions.dates import Horizon
from spanwise.jobs.plan_history import with_plan
from spanwise.operators.dimensions import VALIDITY
from spanwise.operators.lookups import broadcast_if_small
from spanwise.operators.spans import clip_spans, expand_months, monthly_coverage
from spanwise.sources import schemas
from spanwise.sources.names import MEMBER, SPAN
from spanwise.sources.store import Store, publish
from spanwise.sources.tables import Source, read_input

MEMBER_MONTHS = "member_months"
BILLING = "billing_lines"


def expand_enrollments(
    spark: SparkSession, enrollments: Source, output: str, horizon: Horizon
) -> DataFrame:
    """Overwrite ``member_months`` with one row per span and overlapping month in the horizon."""
    spans = read_input(spark, enrollments, schemas.ENROLLMENTS)
    return publish(expand_months(spans, MEMBER, *SPAN, horizon), output, MEMBER_MONTHS)


def with_monthly_rate(
    df: DataFrame, rates: DataFrame, date_col: str, horizon: Horizon
) -> DataFrame:
    """Add the plan's ``monthly_rate_usd`` as of ``date_col``, or null if no rate is in effect.

    Rates are exploded to one row per plan and day in the horizon. This allows an equi-join, and
    having the date in the join key limits skew when most rows share a plan.
    """
    clipped_rates = clip_spans(
        rates.withColumn("set_on", col("valid_from")), *VALIDITY, horizon
    )
    offsets = explode(sequence(lit(0), datediff("valid_to", "valid_from")))
    daily_rates = (
        clipped_rates.withColumn("offset", offsets)
        .groupBy("plan_code", date_add("valid_from", col("offset")).alias(date_col))
        .agg(max_by("monthly_rate_usd", "set_on").alias("monthly_rate_usd"))
    )
    joined = df.join(broadcast_if_small(daily_rates), ["plan_code", date_col], "left")
    return joined.select(*df.columns, "monthly_rate_usd")


def bill_months(
    spark: SparkSession,
    enrollments: Source,
    history: Source,
    rates: Source,
    output: str,
    horizon: Horizon,
) -> DataFrame:
    """Overwrite the ``billing_lines`` partitions in the horizon, leaving other months unchanged.

    Each member-month is billed in full, using the plan and rate on its first covered day.
    """
    spans = read_input(spark, enrollments, schemas.ENROLLMENTS)
    member_months = monthly_coverage(spans, MEMBER, *SPAN, horizon)
    billable = member_months.select(
        col("member_id").alias("customer_id"),
        "yearmonth",
        col("first_day").alias("billing_date"),
    )
    plans = read_input(spark, history, schemas.CUSTOMER_PLAN_HISTORY)
    billing_lines = with_monthly_rate(
        with_plan(billable, plans, "billing_date"),
        read_input(spark, rates, schemas.PLAN_RATES),
        "billing_date",
        horizon.whole_months(),
    ).withColumnsRenamed({"customer_id": "member_id", "monthly_rate_usd": "amount_usd"})
    partitions = [
        f"{month_index // 12 * 100 + month_index % 12 + 1}"
        for month_index in horizon.months
    ]
    store = Store(spark, output)
    store.replace_parts(BILLING, billing_lines, col("yearmonth"), partitions)
    store.commit()
    return store.read(BILLING)
