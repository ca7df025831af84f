"""Maintain a wide SCD Type 2 dimension from several feeds, each updating only its own columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from spanwise.operators.changes import append_versions
from spanwise.operators.lookups import join_on_keys
from spanwise.operators.ordered import OrderedRows, find_large_keys
from spanwise.operators.timelines import Bounds


@dataclass(frozen=True)
class Feed:
    """A change feed that updates ``attrs`` as of the ``effective`` date.

    Same-day changes are sorted by ``order``. A change may set a column to null unless that column
    is ``required``.
    """

    name: str
    changes: DataFrame
    attrs: Sequence[str]
    effective: str
    order: Sequence[str] = ()
    required: Sequence[str] = ()


def apply_feeds(
    history: DataFrame,
    feeds: Sequence[Feed],
    keys: Sequence[str],
    bounds: Bounds = "closed",
) -> DataFrame:
    """Apply all feeds' changes to the history, ordered by date and then by position in ``feeds``.

    A change expires its key's current rows, and the new version inherits all other columns from the
    latest of them. No-op changes are skipped. A back-dated change fails the job; see
    ``screen_changes``.
    """
    attrs = history.drop(*keys, "valid_from", "valid_to", "is_current").columns
    feed_dfs = [
        feed.changes.select(
            *keys,
            col(feed.effective).cast("date").alias("_day"),
            lit(index).alias("_feed"),
            struct(*dict.fromkeys([*feed.order, *feed.attrs])).alias(
                f"_change_{index}"
            ),
        )
        for index, feed in enumerate(feeds)
    ]
    changes = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )
    order_cols = changes.drop(*keys).columns
    base_state = F.max(struct("valid_from", struct(*attrs).alias("state")))[
        "state"
    ].alias("_base")
    changes_with_base = join_on_keys(
        changes, history.where("is_current").groupBy(*keys).agg(base_state), keys
    )

    def get_feed_indices(attr: str) -> list[int]:
        return [index for index, feed in enumerate(feeds) if attr in feed.attrs]

    def resolve_value(attr: str) -> Column:
        last_change = col(f"_last_{attr}")
        new_value = coalesce(
            *[last_change[f"_change_{i}"][attr] for i in get_feed_indices(attr)],
            lit(None),
        )
        return when(last_change.isNull(), col("_base")[attr]).otherwise(new_value)

    # Forward-fill: among the changes that set a column, the running max sort key is the latest one.
    last_change_aggs = {
        f"_last_{attr}": (
            F.max,
            when(col("_feed").isin(get_feed_indices(attr)), struct(*order_cols)),
        )
        for attr in attrs
    }
    state = struct(*attrs)
    changed_rows = (
        OrderedRows.of(
            changes_with_base, keys, order_cols, find_large_keys(changes, keys)
        )
        .running(last_change_aggs)
        .with_columns({attr: resolve_value(attr) for attr in attrs})
        .drop(*last_change_aggs)
        .nearby(lambda window: {"_before": lag(state).over(window)}, preceding=1)
        .where(~state.eqNullSafe(coalesce("_before", "_base")))
    )
    return append_versions(history, changed_rows, keys, attrs, "_day", bounds)
