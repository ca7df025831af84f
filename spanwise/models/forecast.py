"""Forecasting for daily time series with weekly seasonality.

A forecast is the key's recent level multiplied by its day-of-week factor. The factors are estimated
from all prior days, each normalized by its own week's median to remove the trend. Both the level
and the factors use medians, which makes them robust to data entry errors and outages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    greatest,
    lit,
    median,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from spanwise.functions.dates import Horizon

# Number of most recent observed days used for the level: whole weeks, few enough to track a trend.
LEVEL_DAYS = 28

# Shrink each day-of-week factor toward 1 with this many pseudo-observations.
_PRIOR_DAYS = 1


def forecast_daily(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    horizon: Horizon,
) -> DataFrame:
    """Return a ``forecast`` for each key and day of the horizon, trained on the days before it.

    ``daily`` has one row per key and day. Keys with fewer than ``LEVEL_DAYS`` days of history are
    excluded. ``baseline`` is the unadjusted median of the last ``LEVEL_DAYS`` observed days, for
    evaluating the forecast.
    """
    amount = col("_amount")
    recency_rank = col("_age")
    factor = col("_factor")
    recency_window = Window.partitionBy(*keys).orderBy(desc(date_col))
    training = (
        daily.where(col(date_col) < horizon.first)
        .select(
            *keys,
            F.weekday(date_col).alias("_weekday"),
            trunc(date_col, "week").alias("_monday"),
            col(value_col).cast("double").alias("_amount"),
            row_number().over(recency_window).alias("_age"),
        )
        .withColumn(
            "_typical", median(amount).over(Window.partitionBy(*keys, "_monday"))
        )
    )
    weekday_window = Window.partitionBy(*keys, "_weekday")
    n_days = count("*").over(weekday_window)
    raw_factor = median(try_divide(amount, col("_typical"))).over(weekday_window)
    smoothed_factor = (
        n_days * greatest(coalesce(raw_factor, lit(1.0)), lit(0.0)) + _PRIOR_DAYS
    ) / (n_days + _PRIOR_DAYS)
    weekday_factors = [
        F.max(when(col("_weekday") == weekday, factor)) for weekday in range(7)
    ]
    models = (
        training.withColumn("_factor", smoothed_factor)
        .groupBy(*keys)
        .agg(
            count("*").alias("_days"),
            median(when(recency_rank <= LEVEL_DAYS, amount)).alias("baseline"),
            median(when(recency_rank <= LEVEL_DAYS, amount / factor)).alias("_level"),
            array(*weekday_factors).alias("_week"),
        )
        .where(col("_days") >= LEVEL_DAYS)
    )
    day_offsets = sequence(lit(0), lit((horizon.last - horizon.first).days))
    forecast = col("_level") * coalesce(col("_week")[F.weekday(date_col)], lit(1.0))
    return (
        models.withColumn("_ahead", explode(day_offsets))
        .withColumn(date_col, date_add(lit(horizon.first), col("_ahead")))
        .select(*keys, date_col, "baseline", forecast.alias("forecast"))
    )
