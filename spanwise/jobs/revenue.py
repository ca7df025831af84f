"""Jobs that report revenue by region and maintain totals by plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit

from spanwise.functions.columns import drop_null_rows
from spanwise.functions.money import total
from spanwise.jobs.incremental import read_candidate_rows
from spanwise.operators.joins import as_of_join
from spanwise.operators.lookups import join_on_keys
from spanwise.operators.windows import Series
from spanwise.sources import schemas
from spanwise.sources.names import CUSTOMER, DATE_ORDER, PLAN, REGION
from spanwise.sources.store import Store, publish
from spanwise.sources.tables import Source, read_input

REPORT = "revenue_report"
COUNTED = "counted_events"
TOTALS = "plan_totals"


def report_revenue(spark: SparkSession, revenue: Source, output: str) -> DataFrame:
    """Overwrite ``revenue_report`` with daily running totals, moving averages, ranks and deltas."""
    daily_revenue = read_input(spark, revenue, schemas.DAILY_REVENUE)
    report = (
        Series.of(daily_revenue, REGION, DATE_ORDER)
        .rolling_average("revenue_usd", preceding=2, name="rolling_3day_avg")
        .period_delta("revenue_usd", names=("prev_day", "day_over_day_change"))
        .running({"running_total": (F.sum, "revenue_usd"), "place": (F.sum, lit(1))})
        .reordered([desc_nulls_last("revenue_usd"), "place"])
        .ranks(["revenue_usd"])
        .rows()
        .select(
            *daily_revenue.columns,
            "running_total",
            "rolling_3day_avg",
            "row_num",
            "rnk",
            "dense_rnk",
            "prev_day",
            "day_over_day_change",
        )
    )
    return publish(report, output, REPORT)


def aggregate_daily_revenue(events: DataFrame) -> DataFrame:
    """Aggregate ``event_count`` and ``revenue_usd`` by customer and ``revenue_date``.

    Lookups that depend only on customer and date can then join to this smaller result.
    """
    return (
        drop_null_rows(events, "occurred_at", "amount_usd")
        .groupBy(*CUSTOMER, col("occurred_at").alias("revenue_date"))
        .agg(count("*").alias("event_count"), F.sum("amount_usd").alias("revenue_usd"))
    )


def update_revenue_totals(store: Store, events: DataFrame, plans: DataFrame) -> None:
    """Add unprocessed events to ``plan_totals`` without committing.

    ``plans`` is a timeline of plan codes. The table has only one row per day and plan, so it is
    rewritten in full and a late-arriving event corrects all subsequent running totals.
    """
    new_events = drop_null_rows(events, "occurred_at", "amount_usd").distinct()
    if COUNTED in store:
        event_dates = events.select("occurred_at").distinct()
        processed_events = read_candidate_rows(
            store, COUNTED, ["occurred_at"], event_dates
        )
        new_events = join_on_keys(
            new_events, processed_events, events.columns, "left_anti"
        )
    daily_revenue = aggregate_daily_revenue(store.append(COUNTED, new_events))
    attributed = as_of_join(
        daily_revenue, plans, CUSTOMER, "revenue_date", few_facts_per_key=True
    )
    if TOTALS in store:
        attributed = attributed.unionByName(
            store.read(TOTALS), allowMissingColumns=True
        )
    daily_totals = attributed.groupBy("revenue_date", *PLAN).agg(
        F.sum("event_count").alias("event_count"),
        total(F.sum("revenue_usd")).alias("revenue_usd"),
    )
    running_totals = (
        Series.bounded(daily_totals, PLAN, ["revenue_date"])
        .running_total("revenue_usd")
        .rows()
    )
    store.replace(
        TOTALS, running_totals.withColumn("running_total", total("running_total"))
    )
