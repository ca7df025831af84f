"""Update an SCD Type 2 history from a change feed.

``screen_changes`` validates which changes can be appended to a history, and ``apply_changes``
appends them. Use ``rebuild_history`` to incorporate back-dated changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    raise_error,
    struct,
    when,
)

from spanwise.functions.columns import all_not_null
from spanwise.functions.dates import OPEN_END
from spanwise.operators.lookups import join_on_keys
from spanwise.operators.ordered import OrderedRows, find_large_keys
from spanwise.operators.timelines import Bounds, end_before


def screen_changes(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    effective_col: str,
    issued_col: str | None = None,
) -> DataFrame:
    """Add a rejection ``reason`` to each change: ``null_field``, ``back_dated`` or null if valid.

    A change is back-dated if it takes effect before its key's latest stored version. If
    ``issued_col`` is given, changes are processed in that order, and a change is also back-dated
    if it takes effect before a previously issued one.
    """
    is_complete = all_not_null([*keys, *attrs, effective_col])
    latest_starts = history.groupBy(*keys).agg(F.max("valid_from").alias("_latest"))
    candidates, watermark = changes, col("_latest")
    if issued_col is not None:
        # Back-dated changes precede the watermark, so including them can't advance it.
        candidates = (
            OrderedRows.of(changes, keys, [issued_col])
            .running({"_issued": (F.max, when(is_complete, col(effective_col)))})
            .rows()
        )
        watermark = greatest(watermark, "_issued")
    reason = when(~is_complete, "null_field").when(
        col(effective_col) < watermark, "back_dated"
    )
    return join_on_keys(candidates, latest_starts, keys).select(
        *changes.columns, reason.alias("reason")
    )


def apply_changes(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    effective_col: str,
    tie_break: Sequence[str] = (),
    skip_unchanged: bool = False,
    bounds: Bounds = "closed",
) -> DataFrame:
    """Apply a batch of changes to the history, as if one at a time in effective date order.

    Each change closes all current rows of its key and inserts a new one. A row superseded on its
    first day is kept with an empty validity interval. ``skip_unchanged`` drops changes that match
    the current values. A change that ``screen_changes`` would reject for its date fails the job.
    Other history columns are preserved in existing rows and are null in new rows; use
    ``apply_feeds`` to carry them forward instead.
    """
    null_date_check = when(
        isnull(effective_col), raise_error(f"a change has no {effective_col}")
    )
    checked_changes = changes.withColumn(
        effective_col, null_date_check.otherwise(col(effective_col))
    )
    order_cols = [effective_col, *tie_break, *attrs]
    if skip_unchanged:
        ordered_changes = _drop_noop_changes(
            history, checked_changes, keys, attrs, order_cols
        )
    else:
        ordered_changes = OrderedRows.of(checked_changes, keys, order_cols)
    return append_versions(history, ordered_changes, keys, attrs, effective_col, bounds)


def append_versions(
    history: DataFrame,
    ordered_changes: OrderedRows,
    keys: Sequence[str],
    attrs: Sequence[str],
    effective_col: str,
    bounds: Bounds,
) -> DataFrame:
    """Close the current rows of the changed keys, and add a version for each change in order."""
    changes_with_next = ordered_changes.nearby(
        lambda window: {"_next": lead(effective_col).over(window)}, following=1
    ).rows()
    new_versions = changes_with_next.select(
        *keys,
        *attrs,
        col(effective_col).alias("valid_from"),
        coalesce(end_before(col("_next"), bounds), lit(OPEN_END)).alias("valid_to"),
        isnull("_next").alias("is_current"),
    )
    first_changes = (
        ordered_changes.rows()
        .groupBy(*keys)
        .agg(F.min(effective_col).alias("_first_change"))
    )
    updated_history = _close_current(history, first_changes, keys, bounds)
    return updated_history.unionByName(new_versions, allowMissingColumns=True)


def history_entries(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    effective_col: str,
    issued_col: str,
) -> DataFrame:
    """Union stored versions with open-ended changes, flagging invalid rows with a ``reason``."""
    version_cols = [*keys, *attrs, "valid_from", "valid_to"]
    change_entries = changes.withColumns(
        {"valid_from": col(effective_col), "valid_to": lit(OPEN_END)}
    ).select(*version_cols, issued_col)
    reason = when(~all_not_null(version_cols), "null_field").when(
        col("valid_to") < col("valid_from"), "ends_before_start"
    )
    return (
        history.select(*version_cols)
        .unionByName(change_entries, allowMissingColumns=True)
        .withColumn("reason", reason)
    )


def rebuild_history(
    entries: DataFrame, keys: Sequence[str], attrs: Sequence[str], issued_col: str
) -> DataFrame:
    """Build a compact, non-overlapping history from the valid ``history_entries``.

    Entries are deduplicated by key and start date, keeping the last issued change or, if there is
    none, the longest version. Each is truncated where the next begins, and adjacent entries with
    equal ``attrs`` are merged into one version.
    """
    deduplicated = (
        entries.where(isnull("reason"))
        .groupBy(*keys, "valid_from")
        .agg(F.max(struct(issued_col, "valid_to", *attrs)).alias("_winner"))
        .select(*keys, "valid_from", "_winner.*")
    )
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    state = struct(*attrs)
    extends_previous = (state == lag(state).over(key_window)) & (
        datediff("valid_from", lag("valid_to").over(key_window)) <= 1
    )
    truncated = deduplicated.withColumns(
        {
            "_opens": when(extends_previous, 0).otherwise(1),
            "_end": least("valid_to", date_sub(lead("valid_from").over(key_window), 1)),
        }
    )
    return (
        truncated.withColumn("_version", F.sum("_opens").over(key_window))
        .groupBy(*keys, *attrs, "_version")
        .agg(F.min("valid_from").alias("valid_from"), F.max("_end").alias("valid_to"))
        .drop("_version")
        .withColumn("is_current", col("valid_to") == OPEN_END)
    )


def _drop_noop_changes(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    order_cols: Sequence[str],
) -> OrderedRows:
    """Drop changes that match the previous change or, for a key's first, all its current rows.

    A dropped change equals the state at that point, so comparing the next change to it is safe.
    """
    state = struct(*attrs)
    current_states = (
        history.where("is_current")
        .groupBy(*keys)
        .agg(when(F.min(state) == F.max(state), F.min(state)).alias("_stored"))
    )
    large_keys = find_large_keys(changes, keys)
    return (
        OrderedRows.of(
            join_on_keys(changes, current_states, keys), keys, order_cols, large_keys
        )
        .nearby(lambda window: {"_before": lag(state).over(window)}, preceding=1)
        .where(~state.eqNullSafe(coalesce("_before", "_stored")))
    )


def _close_current(
    history: DataFrame, first_changes: DataFrame, keys: Sequence[str], bounds: Bounds
) -> DataFrame:
    first_change = col("_first_change")
    should_close = col("is_current") & first_change.isNotNull()

    def update_if_closing(new_value: Column, col_name: str) -> Column:
        return (
            when(
                first_change < col("valid_from"), raise_error("a change is back-dated")
            )
            .when(should_close, new_value)
            .otherwise(col(col_name))
        )

    return (
        join_on_keys(history, first_changes, keys)
        .withColumns(
            {
                "valid_to": update_if_closing(
                    end_before(first_change, bounds), "valid_to"
                ),
                "is_current": update_if_closing(lit(False), "is_current"),
            }
        )
        .select(*history.columns)
    )
