"""Queries that fit models to historical data: plan mix, session threshold, revenue and churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanwise.functions.columns import drop_null_rows
from spanwise.functions.dates import Horizon
from spanwise.models.forecast import forecast_daily
from spanwise.models.gap_mixture import fit_gap_mixture
from spanwise.models.lapse import TRAINING_CUTOFFS, predict_lapse
from spanwise.models.state_mix import project_state_mix
from spanwise.plans.calendar import HOLDOUT_PERIOD, LAPSE_CUTOFF, OBSERVED_MONTH_ENDS
from spanwise.plans.revenue import region_days
from spanwise.sources.names import CUSTOMER, LOGIN_TIME, REGION, USER
from spanwise.sources.tables import load


def project_plan_mix(
    spark: SparkSession,
    sf_dir: str,
    observation_period: Horizon = OBSERVED_MONTH_ENDS,
    months: int = 12,
) -> DataFrame:
    """Project the monthly plan mix of current customers from historical transition rates."""
    history = load(spark, sf_dir, "customer_plan_history")
    projected = project_state_mix(
        history, CUSTOMER, "plan_code", observation_period, months
    )
    return projected.withColumnRenamed("expected", "expected_customers")


def fit_login_gap_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a mixture of short and long login gaps and derive the session threshold between them."""
    return fit_gap_mixture(
        drop_null_rows(load(spark, sf_dir, "login_events")), USER, LOGIN_TIME
    )


def forecast_region_revenue(
    spark: SparkSession, sf_dir: str, horizon: Horizon = HOLDOUT_PERIOD
) -> DataFrame:
    """Forecast daily revenue per region over the holdout period, with a baseline and actuals."""
    daily_revenue = region_days(load(spark, sf_dir, "daily_revenue"))
    return (
        forecast_daily(daily_revenue, REGION, "revenue_date", "revenue_usd", horizon)
        .join(
            daily_revenue.where(horizon.holds("revenue_date")),
            [*REGION, "revenue_date"],
            "left",
        )
        .select(
            *REGION,
            "revenue_date",
            col("revenue_usd").alias("actual_usd"),
            col("baseline").alias("baseline_usd"),
            col("forecast").alias("forecast_usd"),
        )
    )


def predict_login_lapse(
    spark: SparkSession,
    sf_dir: str,
    cutoff: date = LAPSE_CUTOFF,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict each recently active user's lapse (churn) probability, with the actual outcome.

    The model is trained on all users at ``training_cutoffs`` earlier cutoff dates.
    """
    logins = load(spark, sf_dir, "login_events")
    polls = load(spark, sf_dir, "profile_polls")
    return predict_lapse(logins, polls, cutoff, training_cutoffs)
