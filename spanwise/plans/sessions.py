"""Login analytics queries: sessions, streaks, concurrency and active users."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from spanwise.functions.clock import MICROS_PER_MINUTE, micros_between
from spanwise.functions.columns import drop_null_rows
from spanwise.functions.dates import Horizon, yearmonth
from spanwise.jobs.plan_history import with_plan
from spanwise.jobs.sessions import sessionize, sketch_logins, update_sessions
from spanwise.operators import activity, funnels, islands, sketches
from spanwise.operators.capped_sessions import capped_sessions
from spanwise.plans.backlog import BATCH_SIZE, process_backlog
from spanwise.plans.calendar import REPORTING_YEAR
from spanwise.sources.names import LOGIN_TIME, POLL, USER
from spanwise.sources.scratch import scratch_location
from spanwise.sources.tables import load, table_path

# Event types of the purchase funnel, in step order.
PURCHASE_STEPS = ("screen_open", "lookup", "basket_add", "form_sent")


def _load_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    return drop_null_rows(load(spark, sf_dir, "login_events"))


def _build_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return islands.summarize_sessions(_load_logins(spark, sf_dir), USER, LOGIN_TIME)


def sessionize_logins(
    spark: SparkSession, sf_dir: str, gap: timedelta = islands.SESSION_GAP
) -> DataFrame:
    """Group logins into numbered sessions per user. Null user IDs are treated as one user."""
    logins_path = table_path(sf_dir, "login_events")
    return sessionize(spark, logins_path, scratch_location(spark, "sessions"), gap)


def label_login_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each login with its inactivity gap, new-session flag and session number."""
    return islands.assign_sessions(
        load(spark, sf_dir, "login_events"), USER, LOGIN_TIME
    )


def capped_login_sessions(
    spark: SparkSession, sf_dir: str, max_duration: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Sessionize logins with a maximum duration, so always-on accounts have bounded sessions."""
    return capped_sessions(_load_logins(spark, sf_dir), USER, LOGIN_TIME, max_duration)


def update_sessions_from_polls(
    spark: SparkSession, sf_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build sessions incrementally from all event polls, handling replays and late events."""
    return process_backlog(
        update_sessions, load(spark, sf_dir, "staging_events"), POLL, batch_size
    )


def login_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive login days."""
    streaks = islands.daily_streaks(_load_logins(spark, sf_dir), USER, LOGIN_TIME)
    return streaks.withColumnRenamed("event_count", "login_count")


def streak_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all users by their longest streak and include their current streak length."""
    return activity.rank_streaks(login_streaks(spark, sf_dir), USER)


def peak_concurrent_sessions(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Return each day's peak session concurrency and its timestamp, for capacity planning."""
    peaks = activity.daily_peak_concurrency(_build_sessions(spark, sf_dir), horizon)
    return peaks.withColumnRenamed("day", "activity_date")


def session_threshold_sweep(
    spark: SparkSession, sf_dir: str, gap_minutes: Sequence[int] = (5, 15, 30, 60, 120)
) -> DataFrame:
    """Compare session counts and durations across inactivity thresholds."""
    return activity.threshold_sweep(
        _load_logins(spark, sf_dir), USER, LOGIN_TIME, gap_minutes
    )


def sessions_by_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly usage by the user's plan as of the session start date."""
    daily_usage = (
        _build_sessions(spark, sf_dir)
        .withColumns(
            {"customer_id": col("user_id"), "day": col("session_start").cast("date")}
        )
        .groupBy("customer_id", "day")
        .agg(
            count("*").alias("sessions"),
            F.sum("event_count").alias("event_count"),
            F.sum(micros_between("session_start", "session_end"))
            .cast("double")
            .alias("micros"),
        )
    )
    history = load(spark, sf_dir, "customer_plan_history")
    mean_micros = F.sum("micros") / F.sum("sessions")
    return (
        with_plan(daily_usage, history, "day")
        .groupBy(yearmonth("day").alias("yearmonth"), "plan_code")
        .agg(
            F.sum("sessions").alias("sessions"),
            count_distinct("customer_id").alias("users"),
            F.sum("event_count").alias("event_count"),
            (mean_micros / MICROS_PER_MINUTE).alias("mean_duration_minutes"),
        )
    )


def rolling_active_users(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Return exact active user counts over trailing 1-, 7- and 30-day windows for each day."""
    logins = _load_logins(spark, sf_dir)
    counts = activity.rolling_active_keys(
        logins, USER, LOGIN_TIME, horizon, lengths=(1, 7, 30)
    )
    return counts.toDF("activity_date", "users_1day", "users_7day", "users_30day")


def approx_active_users(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Estimate trailing 30-day and year-to-date active users from stored daily sketches."""
    logins_path = table_path(sf_dir, "login_events")
    daily_sketches = sketch_logins(
        spark, logins_path, scratch_location(spark, "sketches")
    )
    return sketches.estimate_active_keys(
        daily_sketches, horizon, days=30
    ).withColumnsRenamed(
        {"day": "activity_date", "trailing": "users_30day", "to_date": "users_ytd"}
    )


def approx_session_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration for each month."""
    sessions = _build_sessions(spark, sf_dir).withColumn(
        "yearmonth", yearmonth("session_start")
    )
    percents = (50, 90, 99)
    estimates = sketches.estimate_percentiles(
        sessions, ["yearmonth"], "duration_minutes", percents
    )
    return estimates.select(
        "yearmonth", "pct", col("row_count").alias("sessions"), "duration_minutes"
    )


def approx_heavy_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts with at least 0.5% of a month's logins; they are likely shared or automated."""
    heavy_hitters = sketches.find_heavy_hitters(
        _load_logins(spark, sf_dir), "user_id", LOGIN_TIME, one_in=200
    )
    return heavy_hitters.withColumnsRenamed(
        {"events": "estimated_logins", "month_events": "month_logins"}
    )


def session_funnel(
    spark: SparkSession,
    sf_dir: str,
    steps: Sequence[str] = PURCHASE_STEPS,
    gap: timedelta = islands.SESSION_GAP,
) -> DataFrame:
    """Return daily session counts and mean minutes to reach each step of an ordered funnel."""
    events = drop_null_rows(load(spark, sf_dir, "staging_events"))
    progress = funnels.session_progress(
        events, USER, "occurred_at", "event_type", steps, gap
    )
    return funnels.daily_funnel(progress, steps).withColumnRenamed("step", "event_type")
