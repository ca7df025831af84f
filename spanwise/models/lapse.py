"""Churn prediction: estimate which active users will stop logging in.

The same features are computed at the prediction cutoff and at earlier cutoffs whose labels were
already known by then. A logistic regression is trained on the earlier cutoffs only, so no data
after the prediction cutoff can leak into the predictions.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    lower,
    max_by,
    trim,
)

from spanwise.functions.columns import drop_null_rows
from spanwise.functions.dates import day_count
from spanwise.operators.islands import merge_spans, summarize_sessions
from spanwise.sources.scratch import materialize

LOOKBACK_DAYS = 90
RECENT_DAYS = 30
OUTCOME_DAYS = 60
TRAINING_CUTOFFS = 2

_STATUSES = ("trial", "past_due", "paused", "closed")
_EXAMPLE_KEY = ["user_id", "cutoff"]


def predict_lapse(
    logins: DataFrame,
    polls: DataFrame,
    cutoff: date,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Return ``lapse_probability`` and the ``lapsed`` label for each user active in the lookback.

    A user has lapsed if they have no login in the ``OUTCOME_DAYS`` starting at the cutoff. The
    model is trained on all users at ``training_cutoffs`` earlier dates, ``OUTCOME_DAYS`` apart.
    This limits the training set size; increase ``training_cutoffs`` if the login history extends
    further back than those dates and their lookback periods.
    """
    if training_cutoffs < 1:
        raise ValueError("training_cutoffs must be at least 1")
    cutoffs = [
        cutoff - timedelta(OUTCOME_DAYS * i) for i in range(training_cutoffs + 1)
    ]
    logins = drop_null_rows(logins)
    examples = materialize(
        _activity_features(logins, cutoffs)
        .join(_latest_statuses(polls, cutoffs), _EXAMPLE_KEY, "left")
        .join(_returning_users(logins, cutoffs), _EXAMPLE_KEY, "left")
        .withColumn("lapsed", isnull("returned"))
    )
    probability = _fit(examples.where(col("cutoff") < cutoff))
    return examples.where(col("cutoff") == cutoff).select(
        "user_id", "active_days", "lapsed", probability.alias("lapse_probability")
    )


def _explode_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    return df.withColumn("cutoff", explode(array(*map(lit, cutoffs))))


def _activity_features(logins: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute per-user session, streak and active-day features over each cutoff's lookback."""
    day = col("logged_in_at").cast("date")
    past_logins = logins.where(
        (day >= min(cutoffs) - timedelta(LOOKBACK_DAYS)) & (day < max(cutoffs))
    )
    lookback_start = date_sub("cutoff", LOOKBACK_DAYS)
    session_days = _explode_cutoffs(
        summarize_sessions(past_logins, ["user_id"], "logged_in_at"), cutoffs
    ).select(
        *_EXAMPLE_KEY,
        greatest(col("session_start").cast("date"), lookback_start).alias("first"),
        least(col("session_end").cast("date"), date_sub("cutoff", 1)).alias("last"),
    )
    streak_days = day_count("window_start", "window_end")
    recent_days = day_count(
        greatest("window_start", date_sub("cutoff", RECENT_DAYS)), "window_end"
    )
    return (
        merge_spans(session_days, _EXAMPLE_KEY, "first", "last")
        .groupBy(*_EXAMPLE_KEY)
        .agg(
            F.sum(streak_days).cast("int").alias("active_days"),
            F.sum(greatest(recent_days, lit(0))).alias("recent_days"),
            F.min(datediff("cutoff", "window_end")).alias("idle_days"),
            F.max(streak_days).alias("longest_streak"),
            F.sum("span_count").alias("sessions"),
        )
    )


def _latest_statuses(polls: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return each user's latest polled status before each cutoff."""
    return (
        _explode_cutoffs(polls.where(isnotnull("status")), cutoffs)
        .where(col("polled_at").cast("date") < col("cutoff"))
        .groupBy(col("customer_id").alias("user_id"), "cutoff")
        .agg(max_by(_status_number(), "polled_at").alias("status"))
    )


def _status_number() -> Column:
    return array_position(lit(list(_STATUSES)), lower(trim("status")))


def _returning_users(logins: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return the users who logged in during the outcome period of each cutoff."""
    days_since_cutoff = datediff(col("logged_in_at").cast("date"), "cutoff")
    return (
        _explode_cutoffs(logins, cutoffs)
        .where(days_since_cutoff.between(0, OUTCOME_DAYS - 1))
        .select(*_EXAMPLE_KEY, lit(True).alias("returned"))
        .distinct()
    )


def _features() -> dict[str, Column]:
    """Build the feature expressions: log-binned counts and one-hot encoded statuses.

    Bins are 0.5 wide on a log2 scale, so the number of distinct feature vectors is bounded.
    """
    count_cols = (
        "idle_days",
        "active_days",
        "recent_days",
        "longest_streak",
        "sessions",
    )
    return {f"log_{name}": floor(2 * log2(col(name) + 1)) for name in count_cols} | {
        f"is_{status}": col("status").eqNullSafe(status_number).cast("int")
        for status_number, status in enumerate(_STATUSES, start=1)
    }


def _fit(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Examples with identical features and label are aggregated into one weighted row, so the cost
    of each training iteration is independent of the number of users.
    """
    features = _features()
    label = col("lapsed").cast("double").alias("label")
    weighted_df = training_df.withColumns(features).groupBy(*features, label).count()
    weighted_df = materialize(weighted_df.sortWithinPartitions(*weighted_df.columns))
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted_df
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, maxIter=30).fit(
        vectors
    )
    terms = zip(model.coefficients.toArray().tolist(), features.values(), strict=True)
    logit = sum((weight * feature for weight, feature in terms), lit(model.intercept))
    # Round off floating-point noise, which depends on the order in which task results are summed.
    return F.round(1 / (1 + exp(-logit)), 6)
