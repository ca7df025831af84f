"""Window queries over regional daily revenue and customer revenue events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, isnotnull, lag, lit, rank, when

from spanwise.functions.columns import drop_null_rows
from spanwise.functions.dates import month_number, month_start, yearmonth
from spanwise.functions.money import total
from spanwise.jobs.revenue import report_revenue
from spanwise.operators import windows
from spanwise.operators.coverage import coverage_gaps
from spanwise.operators.ordered import find_large_keys
from spanwise.operators.windows import Series
from spanwise.sources.names import CUSTOMER, DATE_ORDER, REGION
from spanwise.sources.scratch import scratch_location
from spanwise.sources.tables import load, table_path


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "daily_revenue")


def region_days(df: DataFrame) -> DataFrame:
    """Sum revenue by region and day, excluding rows that contain nulls."""
    return (
        drop_null_rows(df)
        .groupBy(*REGION, "revenue_date")
        .agg(total(F.sum("revenue_usd")).alias("revenue_usd"))
    )


def revenue_window_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the running total, three-row moving average, ranks and row-over-row change by region."""
    revenue_path = table_path(sf_dir, "daily_revenue")
    return report_revenue(
        spark, revenue_path, scratch_location(spark, "revenue-report")
    )


def revenue_centered_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a centered three-row moving average, which smooths the series without lag."""
    return windows.rolling_average(
        _rows(spark, sf_dir),
        REGION,
        DATE_ORDER,
        "revenue_usd",
        1,
        1,
        name="centered_avg",
    )


def revenue_next_day_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the next row's revenue and its difference from the current row."""
    output_cols = ("next_day", "change_to_next")
    return windows.period_delta(
        _rows(spark, sf_dir),
        REGION,
        DATE_ORDER,
        "revenue_usd",
        direction="lead",
        names=output_cols,
    )


def revenue_change_zero_filled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the previous row's revenue and the change from it, filling nulls in both with 0."""
    output_cols = ("prev_day", "day_over_day_change")
    return windows.period_delta(
        _rows(spark, sf_dir),
        REGION,
        DATE_ORDER,
        "revenue_usd",
        fill=0,
        names=output_cols,
    )


def revenue_calendar_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the region's trailing three-calendar-day sum, count and mean to each row with a date."""
    dated_revenue = _rows(spark, sf_dir).where(isnotnull("revenue_date"))
    totals = windows.range_totals(
        dated_revenue, REGION, "revenue_date", "revenue_usd", lo=-2, hi=0
    )
    return totals.withColumnsRenamed(
        {"frame_sum": "sum_3day", "frame_count": "count_3day", "frame_avg": "avg_3day"}
    )


def revenue_share_of_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the region's total revenue and each row's share of it."""
    output_cols = ("region_total", "revenue_share")
    return windows.share_of_total(
        _rows(spark, sf_dir), REGION, "revenue_usd", output_cols
    )


def top_revenue_days(spark: SparkSession, sf_dir: str, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` days by revenue per region and month, including ties."""
    rank_window = Window.partitionBy(*REGION, "yearmonth").orderBy(desc("revenue_usd"))
    return (
        region_days(_rows(spark, sf_dir))
        .withColumn("yearmonth", yearmonth("revenue_date"))
        .select(*REGION, "yearmonth", "revenue_date", "revenue_usd")
        .withColumn("rnk", rank().over(rank_window))
        .where(col("rnk") <= top_n)
        .withColumn("rnk", col("rnk").cast("long"))
    )


def fill_missing_revenue_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zero-fill each region's missing days and add day-over-day and week-over-week changes."""
    filled = windows.fill_missing_days(
        region_days(_rows(spark, sf_dir)), REGION, "revenue_date", "revenue_usd"
    )
    revenue = col("revenue_usd")
    region_window = Window.partitionBy(*REGION).orderBy("revenue_date")
    return filled.withColumns(
        {
            "day_over_day_change": revenue - lag(revenue, 1).over(region_window),
            "week_over_week_change": revenue - lag(revenue, 7).over(region_window),
        }
    )


def revenue_reporting_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in each region's daily reporting between its first and last reported dates."""
    reported = drop_null_rows(_rows(spark, sf_dir))
    return (
        coverage_gaps(reported, REGION, "revenue_date", "revenue_date")
        .drop("whole_months")
        .toDF(*REGION, "outage_start", "outage_end", "outage_days")
    )


def customer_running_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number each customer's events and add the running total and days since the previous event."""
    events = drop_null_rows(
        load(spark, sf_dir, "revenue_events"), "customer_id", "occurred_at"
    )
    return (
        Series.of(events, CUSTOMER, ["occurred_at", "event_id", "amount_usd"])
        .nearby(
            lambda window: {"previous_day": lag("occurred_at").over(window)},
            preceding=1,
        )
        .running({"event_num": (F.sum, lit(1)), "running_total": (F.sum, "amount_usd")})
        .rows()
        .withColumn("days_since_prev", datediff("occurred_at", "previous_day"))
        .drop("previous_day")
    )


def customer_revenue_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank customers by monthly revenue and add their rank in the previous calendar month."""
    valid_events = drop_null_rows(
        load(spark, sf_dir, "revenue_events").drop("event_id")
    )
    events = valid_events.withColumn("month", month_number("occurred_at"))
    monthly_totals = events.groupBy("month", *CUSTOMER).agg(
        F.sum("amount_usd").alias("revenue_usd")
    )
    large_month_keys = find_large_keys(events, ["month"])
    series = Series.of(
        monthly_totals, ["month"], [desc("revenue_usd")], large_month_keys
    )
    customer_window = Window.partitionBy(*CUSTOMER).orderBy("month")
    has_prev_month = lag("month").over(customer_window) == col("month") - 1
    return (
        series.ranks(["revenue_usd"])
        .rows()
        .select(
            yearmonth(month_start("month")).alias("yearmonth"),
            *CUSTOMER,
            "revenue_usd",
            "rnk",
            "dense_rnk",
            when(has_prev_month, lag("rnk").over(customer_window)).alias(
                "prev_month_rnk"
            ),
        )
    )
