"""Query, build and validate SCD Type 2 history tables.

A history has one row per version, with ``valid_from``, ``valid_to`` and ``is_current``. The open
version ends on 9999-12-31. With ``closed`` bounds ``valid_to`` is a version's last day; with
``half_open`` bounds it is the start of the next one.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lag,
    lead,
    struct,
    when,
)

from spanwise.functions.clock import OPEN_END_TIMESTAMP, timestamp_ntz_lit
from spanwise.functions.columns import ColumnLike, all_not_null, explode_rows
from spanwise.functions.dates import OPEN_END, Horizon
from spanwise.operators.joins import as_of_join, point_in_interval_join
from spanwise.operators.ordered import OrderedRows
from spanwise.operators.spans import expand_months, filter_valid_spans
from spanwise.operators.timelines import (
    Bounds,
    end_included,
    timeline_from_observations,
    to_versions,
    resolve_overlapping_versions,
)

VALIDITY = ("valid_from", "valid_to")


def current_versions(history: DataFrame) -> DataFrame:
    """Return the rows flagged ``is_current``, regardless of today's date."""
    return history.where(col("is_current"))


def versions_as_of(
    history: DataFrame, as_of: date, bounds: Bounds = "closed"
) -> DataFrame:
    """Return the versions valid as of a date or a timezone-naive timestamp."""
    as_of = timestamp_ntz_lit(as_of) if isinstance(as_of, datetime) else as_of
    not_expired = (
        col("valid_to") >= as_of if end_included(bounds) else col("valid_to") > as_of
    )
    return history.where((col("valid_from") <= as_of) & not_expired)


def to_half_open(history: DataFrame) -> DataFrame:
    """Convert closed bounds to half-open bounds, leaving the ``OPEN_END`` sentinel unchanged."""
    end = col("valid_to")
    return history.withColumn(
        "valid_to", when(end < OPEN_END, date_add(end, 1)).otherwise(end)
    )


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    event_time: ColumnLike,
    how: str = "inner",
    bounds: Bounds = "closed",
) -> DataFrame:
    """Join each fact to every version valid at its event time. Overlaps cause fan-out."""
    return point_in_interval_join(
        facts, history, keys, event_time, VALIDITY, how, end_included(bounds)
    )


def look_up_versions(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    event_date: ColumnLike,
) -> DataFrame:
    """Enrich each fact with the version in effect on its date, preserving the fact row count.

    Adds ``attrs``, ``valid_from`` and ``matching_versions``; see ``resolve_overlapping_versions``.
    """
    enriched = as_of_join(
        facts, resolve_overlapping_versions(history, keys, attrs), keys, event_date
    )
    return enriched.fillna({"matching_versions": 0})


def month_end_versions(
    history: DataFrame, keys: Sequence[str], attrs: Sequence[str], horizon: Horizon
) -> DataFrame:
    """Snapshot each key's ``attrs`` at every ``month_end`` in the horizon where it has a version.

    Overlapping versions are resolved by latest ``valid_from``, then by greatest ``attrs``.
    """
    versions = filter_valid_spans(history, keys, *VALIDITY)
    return (
        expand_months(versions, [*keys, *attrs, *VALIDITY], *VALIDITY, horizon)
        .where(col("month_end") <= col("valid_to"))
        .groupBy(*keys, "month_end")
        .agg(F.max(struct("valid_from", *attrs)).alias("_winner"))
        .select(
            *keys, "month_end", *[col("_winner")[name].alias(name) for name in attrs]
        )
    )


def build_history(
    observations: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    effective_col: str,
    tie_break: Sequence[str] = (),
    bounds: Bounds = "closed",
) -> DataFrame:
    """Build a history from the last polled observation per key and day, skipping unchanged ones."""
    timeline = timeline_from_observations(
        observations, keys, attrs, effective_col, tie_break
    )
    return to_versions(timeline, keys, attrs, bounds)


def build_instant_history(
    observations: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    ts: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Like ``build_history``, but keep intraday changes, with half-open microsecond bounds.

    Timestamp ties are resolved by greatest ``tie_break``, then by greatest ``attrs``.
    """
    state, next_ts = struct(*attrs), col("_next")

    def lead_timestamp(window: WindowSpec) -> dict[str, Column]:
        return {"_next": lead(ts).over(window)}

    return (
        OrderedRows.of(observations.where(isnotnull(ts)), keys, [ts, *tie_break, state])
        .nearby(lead_timestamp, following=1)
        .where(~next_ts.eqNullSafe(col(ts)))
        .nearby(lambda window: {"_before": lag(state).over(window)}, preceding=1)
        .where(~state.eqNullSafe(col("_before")))
        .nearby(lead_timestamp, following=1)
        .rows()
        .select(
            *keys,
            *attrs,
            col(ts).alias("valid_from"),
            coalesce(next_ts, timestamp_ntz_lit(OPEN_END_TIMESTAMP)).alias("valid_to"),
            next_ts.isNull().alias("is_current"),
        )
    )


def audit_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows that would break point-in-time queries, per key and ``problem``.

    The checks are ``null_field``, ``empty`` (ends before it starts), ``wrong_flag`` (``is_current``
    is inconsistent with ``valid_to``), ``several_current``, ``overlap`` and ``gap`` (no version
    covers the previous day).
    """
    start = col("valid_from")
    end = col("valid_to")
    is_current = col("is_current")
    # Rows with the same start date overlap each other and share any gap, so check them as a group.
    # Rows with an empty or null validity range are grouped under a null start.
    per_start_date = history.groupBy(
        *keys, when(start <= end, start).alias("_start")
    ).agg(
        F.max(end).alias("_end"),
        count_if(start <= end).alias("_rows"),
        count_if(is_current).alias("_current"),
        count_if(~all_not_null(history.columns)).alias("null_field"),
        count_if(end < start).alias("empty"),
        count_if(is_current != (end == OPEN_END)).alias("wrong_flag"),
    )
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last("_start"))
    with_neighbors = per_start_date.withColumns(
        {
            "_reach": F.max("_end").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_next": lead("_start").over(window),
        }
    )
    row_count = col("_rows")
    overlaps = (
        (row_count > 1)
        | (col("_reach") >= col("_start"))
        | (col("_next") <= col("_end"))
    )
    checks = {
        "null_field": F.sum("null_field"),
        "empty": F.sum("empty"),
        "wrong_flag": F.sum("wrong_flag"),
        "several_current": when(F.sum("_current") > 1, F.sum("_current")),
        "overlap": F.sum(when(overlaps, row_count)),
        "gap": F.sum(when(datediff("_start", "_reach") > 1, row_count)),
    }
    return (
        with_neighbors.groupBy(*keys)
        .agg(*[count.alias(name) for name, count in checks.items()])
        .select(
            *keys,
            explode_rows(
                *[{"problem": name, "row_count": col(name)} for name in checks]
            ),
        )
        .where(col("row_count") > 0)
    )
