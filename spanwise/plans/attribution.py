"""Queries for point-in-time attribution of revenue to a customer's plan or test arm."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from spanwise.functions.columns import explode_rows, drop_null_rows
from spanwise.functions.dates import Horizon, month_number, month_start, yearmonth
from spanwise.functions.money import ratio, total
from spanwise.jobs.membership import with_monthly_rate
from spanwise.jobs.plan_history import plan_timeline, update_and_attribute, with_plan
from spanwise.jobs.revenue import aggregate_daily_revenue
from spanwise.operators.dimensions import look_up_versions, month_end_versions
from spanwise.operators.joins import as_of_join
from spanwise.operators.timelines import combine_timelines, timeline_from_observations
from spanwise.plans.calendar import PLAN_LOOKUP_DATE, REPORTING_YEAR
from spanwise.sources.names import CUSTOMER, PLAN
from spanwise.sources.scratch import scratch_location
from spanwise.sources.tables import load, table_path


def update_history_and_attribute_revenue(
    spark: SparkSession, sf_dir: str, as_of: date = PLAN_LOOKUP_DATE
) -> DataFrame:
    """Apply pending changes, then join revenue events to the plan versions valid on their dates."""
    return update_and_attribute(
        spark,
        table_path(sf_dir, "customer_plan_history"),
        table_path(sf_dir, "plan_changes"),
        table_path(sf_dir, "revenue_events"),
        scratch_location(spark, "attribution"),
        as_of,
    )


def attribute_revenue_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each revenue event to the highest-priority plan version valid on its date.

    Returns one row per event, so overlapping versions do not double-count revenue.
    """
    events = load(spark, sf_dir, "revenue_events")
    history = load(spark, sf_dir, "customer_plan_history")
    return look_up_versions(events, history, CUSTOMER, PLAN, "occurred_at").select(
        *events.columns,
        col("plan_code").alias("plan_at_event_time"),
        col("valid_from").alias("plan_valid_from"),
        "matching_versions",
    )


def monthly_revenue_by_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly revenue per plan with its running total, share and month-over-month change.

    Revenue without a matching plan is grouped under a null plan.
    """
    daily_revenue = aggregate_daily_revenue(load(spark, sf_dir, "revenue_events"))
    history = load(spark, sf_dir, "customer_plan_history")
    monthly_revenue = (
        with_plan(daily_revenue, history, "revenue_date")
        .groupBy(month_number("revenue_date").alias("month"), *PLAN)
        .agg(
            F.sum("event_count").alias("event_count"),
            total(F.sum("revenue_usd")).alias("revenue_usd"),
        )
    )
    revenue = col("revenue_usd")
    plan_window = Window.partitionBy(*PLAN).orderBy("month")
    prev_month_revenue = F.max(revenue).over(plan_window.rangeBetween(-1, -1))
    return monthly_revenue.select(
        yearmonth(month_start("month")).alias("yearmonth"),
        *PLAN,
        "event_count",
        revenue,
        total(F.sum(revenue).over(plan_window)).alias("running_total"),
        ratio(revenue, F.sum(revenue).over(Window.partitionBy("month"))).alias(
            "share_of_month"
        ),
        (revenue - prev_month_revenue).alias("month_over_month_change"),
    )


def month_end_recurring_revenue(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Compute each plan's month-end customer count and recurring revenue at that day's rate."""
    history = load(spark, sf_dir, "customer_plan_history").where(isnotnull("plan_code"))
    customer_counts = (
        month_end_versions(history, CUSTOMER, PLAN, horizon)
        .groupBy("month_end", *PLAN)
        .agg(count("*").alias("customers"))
    )
    rates = load(spark, sf_dir, "plan_rates")
    with_rates = with_monthly_rate(
        customer_counts, rates, "month_end", horizon.whole_months()
    )
    return with_rates.withColumn(
        "recurring_revenue_usd", total(col("customers") * col("monthly_rate_usd"))
    )


def recurring_revenue_movements(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Compute customer counts and amounts for recurring revenue movements between month ends.

    A ``movement`` is ``joined``, ``left``, ``changed_plan`` or ``changed_price``. A missing plan
    rate is treated as 0, so a month's movements sum to the change in its recurring revenue.
    """
    extended = horizon.whole_months().widened(days_before=1)
    history = load(spark, sf_dir, "customer_plan_history").where(isnotnull("plan_code"))
    snapshots = month_end_versions(history, CUSTOMER, PLAN, extended)
    month = col("month")
    plan = col("plan_code")
    rate = col("rate")
    customer_window = Window.partitionBy(*CUSTOMER).orderBy(month)
    has_prev_month = lag(month).over(customer_window) == month - 1
    customer_months = (
        with_monthly_rate(
            snapshots, load(spark, sf_dir, "plan_rates"), "month_end", extended
        )
        .withColumns(
            {"month": month_number("month_end"), "rate": zeroifnull("monthly_rate_usd")}
        )
        .withColumns(
            {
                "before": when(
                    has_prev_month, lag(struct(plan, rate)).over(customer_window)
                ),
                "stays": lead(month).over(customer_window).eqNullSafe(month + 1),
            }
        )
    )
    current_movement = {
        "moved_in": month,
        "movement": when(isnull("before"), "joined")
        .when(col("before.plan_code") != plan, "changed_plan")
        .when(col("before.rate") != rate, "changed_price"),
        "change": total(rate - zeroifnull("before.rate")),
    }
    churn_movement = {
        "moved_in": month + 1,
        "movement": when(~col("stays"), "left"),
        "change": total(-rate),
    }
    return (
        customer_months.select(explode_rows(current_movement, churn_movement))
        .where(isnotnull("movement") & horizon.holds_month("moved_in"))
        .groupBy(yearmonth(month_start("moved_in")).alias("yearmonth"), "movement")
        .agg(count("*").alias("customers"), total(F.sum("change")).alias("change_usd"))
    )


def restated_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue events whose booked plan was superseded by a late-arriving plan change."""
    changes = drop_null_rows(
        load(spark, sf_dir, "plan_changes"), "plan_code", "effective_date"
    )
    stored_timeline = plan_timeline(
        load(spark, sf_dir, "customer_plan_history")
    ).select(
        *CUSTOMER,
        "since",
        _claim(col("valid_from"), lit(None).cast("long")).alias("stored"),
    )
    known_from = greatest("effective_date", col("recorded_at").cast("date"))
    candidate_timelines = [
        stored_timeline,
        _effective_change_timeline(changes, known_from, "known"),
        _effective_change_timeline(changes, col("effective_date"), "effective"),
    ]
    plans = combine_timelines(candidate_timelines, CUSTOMER).select(
        *CUSTOMER,
        "since",
        greatest("stored", "known")["plan_code"].alias("booked_plan"),
        greatest("stored", "effective")["plan_code"].alias("final_plan"),
    )
    events = load(spark, sf_dir, "revenue_events")
    return as_of_join(events, plans, CUSTOMER, "occurred_at").where(
        ~col("booked_plan").eqNullSafe(col("final_plan"))
    )


def _claim(start_date: Column, change_id: Column) -> Column:
    """Build a sortable plan candidate; the latest start date, then change ID, takes precedence."""
    return struct(start_date.alias("start"), change_id.alias("change_id"), "plan_code")


def _effective_change_timeline(
    changes: DataFrame, applies_from: Column, name: str
) -> DataFrame:
    """Build each customer's timeline of the highest-priority change as of ``applies_from``."""
    return (
        changes.groupBy(*CUSTOMER, applies_from.alias("since"))
        .agg(F.max(_claim(col("effective_date"), col("change_id"))).alias(name))
        .withColumn(
            name, F.max(name).over(Window.partitionBy(*CUSTOMER).orderBy("since"))
        )
    )


def revenue_by_test_arm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue by test arm as of the event date, in total and per exposed customer."""
    polls = load(spark, sf_dir, "profile_polls")
    daily_revenue = aggregate_daily_revenue(load(spark, sf_dir, "revenue_events"))
    arm_timeline = timeline_from_observations(
        polls, CUSTOMER, ["test_arm"], "polled_at"
    )
    customer_revenue = (
        as_of_join(
            daily_revenue,
            arm_timeline,
            CUSTOMER,
            "revenue_date",
            few_facts_per_key=True,
        )
        .unionByName(polls.select(*CUSTOMER, "test_arm"), allowMissingColumns=True)
        .where(isnotnull("test_arm"))
        .groupBy("test_arm", *CUSTOMER)
        .agg(F.sum("event_count").alias("events"), F.sum("revenue_usd").alias("paid"))
    )
    return (
        customer_revenue.groupBy("test_arm")
        .agg(
            count("*").alias("exposed_customers"),
            count_if(col("events") > 0).alias("paying_customers"),
            zeroifnull(F.sum("events")).alias("event_count"),
            total(zeroifnull(F.sum("paid"))).alias("revenue_usd"),
        )
        .withColumn("revenue_per_exposed", ratio("revenue_usd", "exposed_customers"))
    )
