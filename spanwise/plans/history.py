"""Queries that look up, update, build and audit the plan and profile histories."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, datediff, lag

from spanwise.functions.clock import format_timestamp_micros
from spanwise.functions.dates import Horizon, yearmonth
from spanwise.jobs import plan_history, profiles
from spanwise.jobs.customer_dimension import update_customer_dimension
from spanwise.operators import dimensions, timelines
from spanwise.operators.dimensions import VALIDITY
from spanwise.operators.islands import state_changes, state_runs
from spanwise.operators.joins import as_of_join
from spanwise.operators.ordered import OrderedRows
from spanwise.operators.spans import clip_spans, filter_valid_spans
from spanwise.plans.calendar import HISTORY_STORED_ON, PLAN_LOOKUP_DATE, REPORTING_YEAR
from spanwise.sources.names import CUSTOMER, PLAN
from spanwise.sources.scratch import scratch_location
from spanwise.sources.tables import load, table_path


def _load_plan_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "customer_plan_history")


def _history_job_locations(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    return {
        "history": table_path(sf_dir, "customer_plan_history"),
        "changes": table_path(sf_dir, "plan_changes"),
        "output": scratch_location(spark, "plan-history"),
    }


def current_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer and plan for each history row flagged as current."""
    return dimensions.current_versions(_load_plan_history(spark, sf_dir)).select(
        *CUSTOMER, *PLAN
    )


def plans_as_of_date(
    spark: SparkSession, sf_dir: str, as_of: date = PLAN_LOOKUP_DATE
) -> DataFrame:
    """Return the customer and plan for each history row valid on ``as_of``."""
    return dimensions.versions_as_of(_load_plan_history(spark, sf_dir), as_of).select(
        *CUSTOMER, *PLAN
    )


def apply_plan_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply pending changes to the plan history, rejecting backdated and incomplete ones."""
    return plan_history.apply_plan_changes(
        spark, **_history_job_locations(spark, sf_dir)
    )


def apply_changes_half_open(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply pending changes to the plan history using half-open intervals, skipping no-ops."""
    return plan_history.apply_plan_changes(
        spark,
        **_history_job_locations(spark, sf_dir),
        bounds="half_open",
        skip_unchanged=True,
    )


def rebuild_history_with_backdated_changes(
    spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Rebuild the plan history with backdated changes, removing overlaps and redundant versions."""
    return plan_history.rebuild_plan_history(
        spark, **_history_job_locations(spark, sf_dir)
    )


def audit_plan_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data quality issues in each customer's plan history, with affected row counts."""
    return dimensions.audit_history(_load_plan_history(spark, sf_dir), CUSTOMER)


def plan_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count monthly plan transitions, with the mean days since the previous version started."""
    versions = filter_valid_spans(
        _load_plan_history(spark, sf_dir), [*CUSTOMER, *PLAN], *VALIDITY
    )
    with_prev_plan = OrderedRows.of(versions, CUSTOMER, [*VALIDITY, *PLAN]).nearby(
        lambda window: {
            "from_plan": lag("plan_code").over(window),
            "days_before": datediff("valid_from", lag("valid_from").over(window)),
        },
        preceding=1,
    )
    return (
        with_prev_plan.rows()
        .withColumns(
            {"yearmonth": yearmonth("valid_from"), "to_plan": col("plan_code")}
        )
        .where(col("from_plan") != col("to_plan"))
        .groupBy("yearmonth", "from_plan", "to_plan")
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            avg("days_before").alias("mean_days_before"),
        )
    )


def build_profile_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of status, region and test arm from the profile polls."""
    source = table_path(sf_dir, "profile_polls")
    return profiles.build_profile_history(
        spark, source, scratch_location(spark, "profile-history")
    )


def profile_status_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each customer's consecutive polls with the same status into runs."""
    runs = state_runs(
        load(spark, sf_dir, "profile_polls"), CUSTOMER, "polled_at", ["status"]
    )
    return runs.withColumnsRenamed(
        {
            "run_start": "first_polled_at",
            "run_end": "last_polled_at",
            "observations": "poll_count",
        }
    )


def attribute_logins_half_open(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each login to the profile status as of the login time and that status's start time."""
    changes = state_changes(
        load(spark, sf_dir, "profile_polls"), CUSTOMER, "polled_at", ["status"]
    )
    statuses = changes.select(
        col("customer_id").alias("user_id"),
        col("polled_at").alias("since"),
        col("status").alias("status_at_login"),
        col("polled_at").alias("status_since"),
    )
    return as_of_join(
        load(spark, sf_dir, "login_events"), statuses, ["user_id"], "logged_in_at"
    )


def plan_status_timeline(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Build a combined history per customer, with a new version whenever plan or status changes."""
    plans = plan_history.plan_timeline(_load_plan_history(spark, sf_dir)).select(
        *CUSTOMER, "since", *PLAN
    )
    polls = load(spark, sf_dir, "profile_polls")
    statuses = timelines.timeline_from_observations(
        polls, CUSTOMER, ["status"], "polled_at"
    )
    combined = timelines.combine_timelines([plans, statuses], CUSTOMER)
    versions = timelines.to_versions(combined, CUSTOMER, ["plan_code", "status"])
    populated_versions = versions.dropna(
        how="all", subset=["plan_code", "status"]
    ).drop("is_current")
    return clip_spans(populated_versions, *VALIDITY, horizon)


def profile_history_by_instant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a half-open profile history with microsecond precision, allowing intraday versions."""
    source = table_path(sf_dir, "profile_polls")
    output = scratch_location(spark, "profile-instants")
    history = profiles.build_profile_instants(spark, source, output)
    return history.withColumn("valid_to", format_timestamp_micros("valid_to"))


def bitemporal_plan_history(
    spark: SparkSession, sf_dir: str, snapshot_date: date = HISTORY_STORED_ON
) -> DataFrame:
    """Return every recorded plan version with its valid-time and system-time intervals."""
    locations = _history_job_locations(spark, sf_dir)
    history = plan_history.build_plan_beliefs(
        spark, **locations, stored_on=snapshot_date
    )
    return history.withColumn("known_to", format_timestamp_micros("known_to"))


def maintain_dimension_from_two_feeds(
    spark: SparkSession, sf_dir: str, snapshot_date: date = HISTORY_STORED_ON
) -> DataFrame:
    """Merge plan changes and post-snapshot profile polls into one customer dimension history."""
    return update_customer_dimension(
        spark,
        **_history_job_locations(spark, sf_dir),
        polls=table_path(sf_dir, "profile_polls"),
        since=snapshot_date + timedelta(1),
    )
