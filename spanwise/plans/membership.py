"""Queries over enrollment spans: rosters, member counts, gaps, overlaps and billing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dayofmonth, greatest, least, lit

from spanwise.functions.columns import drop_null_rows
from spanwise.functions.dates import Horizon, yearmonth
from spanwise.functions.money import ratio, total
from spanwise.jobs.membership import bill_months, expand_enrollments
from spanwise.jobs.plan_history import plan_timeline
from spanwise.operators import coverage, spans
from spanwise.operators.dimensions import VALIDITY
from spanwise.operators.islands import merge_spans
from spanwise.operators.joins import overlap_join
from spanwise.operators.settlement import allocate_payments_fifo
from spanwise.operators.timelines import (
    combine_timelines,
    to_versions,
    resolve_overlapping_versions,
)
from spanwise.plans.calendar import REPORTING_YEAR
from spanwise.sources.names import MEMBER, PLAN, SPAN
from spanwise.sources.scratch import materialize, scratch_location
from spanwise.sources.tables import load, table_path


def _load_enrollments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spans.filter_valid_spans(load(spark, sf_dir, "enrollments"), MEMBER, *SPAN)


def expand_member_months(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Expand each enrollment span into one row per month it overlaps."""
    output = scratch_location(spark, "member-months")
    return expand_enrollments(spark, table_path(sf_dir, "enrollments"), output, horizon)


def member_month_roster(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Return exactly one row per member and month that overlaps any of their spans."""
    enrollments = drop_null_rows(load(spark, sf_dir, "enrollments"))
    return spans.expand_months(enrollments, MEMBER, *SPAN, horizon, distinct=True)


def prorate_member_months(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Each span's months, weighted under the full-month, half-month and daily billing rules."""
    weighted = spans.prorate_months(_load_enrollments(spark, sf_dir), *SPAN, horizon)
    return weighted.drop("month_start", "month_end")


def monthly_membership(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Count members per month, and those who joined or lapsed since the previous month."""
    counts = coverage.monthly_coverage_counts(
        _load_enrollments(spark, sf_dir), MEMBER, *SPAN, horizon
    )
    return counts.withColumnRenamed("covered", "members")


def daily_enrolled_members(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Count members per day, and those whose coverage starts or ends that day."""
    counts = coverage.daily_census(
        _load_enrollments(spark, sf_dir), MEMBER, *SPAN, horizon
    )
    return counts.withColumnsRenamed({"day": "census_date", "covered": "members"})


def members_per_reporting_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count spans, members and member-days for each reporting period."""
    period_cols = ("period_start", "period_end")
    periods = load(spark, sf_dir, "reporting_periods")
    exposure = coverage.period_exposure(
        _load_enrollments(spark, sf_dir), MEMBER, *SPAN, periods, period_cols
    )
    return exposure.drop(*period_cols).withColumnsRenamed(
        {
            "spans": "span_count",
            "covered_keys": "members",
            "covered_days": "member_days",
        }
    )


def merge_enrollment_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each member's overlapping or adjacent spans into continuous coverage periods."""
    return merge_spans(_load_enrollments(spark, sf_dir), MEMBER, *SPAN)


def coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each member's coverage gaps and count the full calendar months in each."""
    return coverage.coverage_gaps(_load_enrollments(spark, sf_dir), MEMBER, *SPAN)


def continuous_enrollment(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Compute continuous enrollment metrics per member: covered days, longest run and gaps."""
    return coverage.coverage_continuity(
        _load_enrollments(spark, sf_dir), MEMBER, *SPAN, horizon
    )


def enrollment_cohort_retention(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Compute monthly retention for cohorts defined by month of first enrollment."""
    cohorts = coverage.cohort_retention(
        _load_enrollments(spark, sf_dir), MEMBER, *SPAN, horizon
    )
    return cohorts.withColumnRenamed("covered", "enrolled")


def overlapping_enrollments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each member's pairs of overlapping spans, which risk double billing."""
    return spans.overlapping_pairs(_load_enrollments(spark, sf_dir), MEMBER, *SPAN)


def enrollment_plan_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join enrollment spans to overlapping plan versions and add the overlap's date range."""
    history = load(spark, sf_dir, "customer_plan_history")
    versions = history.select(
        col("customer_id").alias("member_id"), "plan_code", *VALIDITY
    )
    return overlap_join(
        _load_enrollments(spark, sf_dir), versions, SPAN, VALIDITY, MEMBER
    ).withColumns(
        {
            "overlap_start": greatest("enrollment_start", "valid_from"),
            "overlap_end": least("enrollment_end", "valid_to"),
        }
    )


def monthly_subscription_billing(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Bill each member-month once, using the plan and price as of its first covered day."""
    return bill_months(
        spark,
        table_path(sf_dir, "enrollments"),
        table_path(sf_dir, "customer_plan_history"),
        table_path(sf_dir, "plan_rates"),
        scratch_location(spark, "billing"),
        horizon,
    )


def prorated_plan_billing(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Return one billing line per member, month and plan, prorated by covered day.

    Each day is charged its share of the monthly rate in effect that day, and each line is rounded
    to cents once. Days without a plan or a price aren't billed.
    """
    history = load(spark, sf_dir, "customer_plan_history")
    plans = plan_timeline(history).select(
        col("customer_id").alias("member_id"), "since", *PLAN
    )
    enrollment_timeline = coverage.coverage_timeline(
        _load_enrollments(spark, sf_dir), MEMBER, *SPAN
    )
    versions = to_versions(
        combine_timelines([enrollment_timeline, plans], MEMBER),
        MEMBER,
        ["covered", *PLAN],
    )
    billable = spans.clip_spans(
        versions.where("covered"), *VALIDITY, horizon.whole_months()
    )

    rate_col = "monthly_rate_usd"
    price_validity_cols = ("priced_from", "priced_to")
    price_timeline = resolve_overlapping_versions(
        load(spark, sf_dir, "plan_rates"), PLAN, [rate_col]
    )
    prices = drop_null_rows(
        to_versions(price_timeline, PLAN, [rate_col]).drop("is_current")
    )
    billable = materialize(billable)
    prices = materialize(prices.toDF(*PLAN, rate_col, *price_validity_cols))
    priced_spans = overlap_join(
        billable, prices, VALIDITY, price_validity_cols, PLAN
    ).select(
        *MEMBER,
        *PLAN,
        rate_col,
        greatest("valid_from", "priced_from").alias("first"),
        least("valid_to", "priced_to").alias("last"),
    )
    amount = F.sum(col("covered_days") * col(rate_col)) / dayofmonth(F.max("month_end"))
    return (
        spans.prorate_months(priced_spans, "first", "last", horizon, rules=())
        .groupBy(*MEMBER, "yearmonth", *PLAN)
        .agg(
            F.sum("covered_days").cast("int").alias("billed_days"),
            amount.cast("decimal(10,2)").alias("amount_usd"),
        )
    )


def revenue_outside_enrollment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find revenue booked while the customer wasn't enrolled, with the nearest covered days."""
    enrollments = _load_enrollments(spark, sf_dir).withColumnRenamed(
        "member_id", "customer_id"
    )
    events = load(spark, sf_dir, "revenue_events")
    return coverage.uncovered_facts(
        events, enrollments, ["customer_id"], "occurred_at", *SPAN
    )


def revenue_per_member_month(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Compute enrolled members' revenue per member per month (PMPM), monthly and to date."""
    roster = spans.expand_months(
        _load_enrollments(spark, sf_dir), MEMBER, *SPAN, horizon, distinct=True
    )
    member_revenue = (
        load(spark, sf_dir, "revenue_events")
        .where(horizon.whole_months().holds("occurred_at"))
        .withColumns(
            {"member_id": col("customer_id"), "yearmonth": yearmonth("occurred_at")}
        )
        .groupBy(*MEMBER, "yearmonth")
        .agg(F.sum("amount_usd").alias("paid"))
    )
    monthly_totals = (
        roster.join(member_revenue, [*MEMBER, "yearmonth"], "left")
        .unionByName(spans.month_spine(spark, horizon), allowMissingColumns=True)
        .groupBy("yearmonth")
        .agg(
            count("member_id").alias("member_months"),
            total(coalesce(F.sum("paid"), lit(0))).alias("revenue_usd"),
        )
    )
    cumulative_window = Window.orderBy("yearmonth")
    return monthly_totals.withColumns(
        {
            "per_member_usd": ratio("revenue_usd", "member_months"),
            "ytd_per_member_usd": ratio(
                F.sum("revenue_usd").over(cumulative_window),
                F.sum("member_months").over(cumulative_window),
            ),
        }
    )


def settle_bills_oldest_first(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Allocate payments FIFO and return each monthly bill's amount paid and date paid in full."""
    bills = monthly_subscription_billing(spark, sf_dir, horizon).where(
        col("amount_usd") > 0
    )
    payments = (
        load(spark, sf_dir, "revenue_events")
        .where(horizon.holds("occurred_at"))
        .withColumnsRenamed({"customer_id": "member_id", "occurred_at": "billing_date"})
    )
    return allocate_payments_fifo(
        bills, payments, MEMBER, "billing_date", "amount_usd"
    ).select(
        *MEMBER,
        yearmonth("billing_date").alias("yearmonth"),
        "billing_date",
        col("amount_usd").alias("billed_usd"),
        col("paid").alias("paid_usd"),
        "settled_on",
    )
