"""Skew-resistant, row-based window functions.

Spark runs a window partition in a single task and never splits it, so one huge account stalls a
job. ``OrderedRows`` first detects such skewed keys. All other keys use a standard window, in one
shuffle. Rows with skewed keys are range-partitioned, indexed and split into equal-sized slices,
regardless of how they cluster in time and even if they are all duplicates. Each slice then
evaluates the same window with context from other slices: a few overlapping rows for ``nearby``,
and one carry-over value for ``running``. Both paths produce the same result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spanwise.functions.columns import ColumnLike, integer_divide, sort_order
from spanwise.operators.lookups import join_on_keys
from spanwise.settings import MAX_KEY_ROWS
from spanwise.sources.scratch import materialize

Aggregate = Callable[[ColumnLike], Column]
Measures = Mapping[str, tuple[Aggregate, ColumnLike]]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]

# These two limits bound all data collected or broadcast in this module. If the number of skewed
# keys exceeds the limit, the whole table is sliced.
_MAX_LARGE_KEYS = 4096
_MAX_SLICES = 32_768

# Sentinel that matches all keys; it is outside the range of real hash values.
_EVERY_KEY = 1 << 63

_PROBES_PER_LARGE_KEY = 64
_SLICES_PER_LARGE_KEY = 4

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_BITS = 33

_PLACE = "_place"
_SLICE = "_slice"

_logger = logging.getLogger(__name__)

# Functions that merge a slice's running aggregate with the carry-over from preceding slices.
_COMBINE: Mapping[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda local, carry: coalesce(local + carry, local, carry),
    F.max: greatest,
    F.min: least,
}


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame whose rows are ordered within each partition key.

    Tied rows get consecutive positions, which stay stable across chained operations.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    whole: DataFrame
    sliced: DataFrame | None = None
    slice_count: int = 0
    slice_rows: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnLike],
        large_keys: Mapping[int, int] | None = None,
    ) -> Self:
        """Order ``df``, running a Spark job over its key columns to detect skewed keys.

        If ``df`` is expensive to compute, set ``large_keys`` to the result of ``find_large_keys``
        on a cheaper table with a similar or greater number of rows per key.
        """
        unsliced = cls.bounded(df, keys, order)
        large_keys = find_large_keys(df, keys) if large_keys is None else large_keys
        if not large_keys:
            return unsliced
        num_rows = sum(large_keys.values())
        max_key_rows = MAX_KEY_ROWS.of(df.sparkSession)
        num_slices = min(
            math.ceil(num_rows * _SLICES_PER_LARGE_KEY / max_key_rows), _MAX_SLICES
        )
        _logger.info(
            "%d large key(s) of about %d rows go into %d slices",
            len(large_keys),
            num_rows,
            num_slices,
        )
        is_large = has_large_key(keys, large_keys)
        split = replace(
            unsliced,
            whole=df.where(~is_large),
            sliced=df.where(is_large),
            slice_count=num_slices,
            slice_rows=math.ceil(num_rows / num_slices),
        )
        return split._renumbered()

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
    ) -> Self:
        """Order a table known to have few rows per key, such as one row per key and day."""
        return cls(keys, sort_order(order), df)

    def nearby(
        self, columns_fn: WindowColumns, preceding: int = 0, following: int = 0
    ) -> Self:
        """Add window columns that read at most ``preceding`` rows back and ``following`` ahead."""
        whole_df = self.whole.withColumns(columns_fn(self._whole_window()))
        if self.sliced is None:
            return replace(self, whole=whole_df)
        sliced_df = self._sliced_nearby(self.sliced, columns_fn, preceding, following)
        return replace(self, whole=whole_df, sliced=sliced_df)

    def running(self, measures: Measures) -> Self:
        """Add cumulative ``F.sum``, ``F.max`` or ``F.min`` per key, including the current row."""
        if any(fn not in _COMBINE for fn, _ in measures.values()):
            raise ValueError("a running measure must be F.sum, F.max or F.min")
        whole_df = self.whole.withColumns(
            _running_aggregates(measures, self._whole_window())
        )
        sliced_df = (
            None if self.sliced is None else self._sliced_running(self.sliced, measures)
        )
        return replace(self, whole=whole_df, sliced=sliced_df)

    def ranks(self, rank_cols: Sequence[str]) -> Self:
        """Add ``row_num``, ``rnk`` and ``dense_rnk``.

        The sort order must start with ``rank_cols``; rows tied on those columns share their ranks.
        """
        rank_window = Window.partitionBy(*self.keys).orderBy(
            *self.order[: len(rank_cols)]
        )
        whole_df = self.whole.withColumns(
            {
                "row_num": row_number().over(self._whole_window()).cast("long"),
                "rnk": rank().over(rank_window).cast("long"),
                "dense_rnk": dense_rank().over(rank_window).cast("long"),
            }
        )
        if self.sliced is None:
            return replace(self, whole=whole_df)
        rank_key = struct(*rank_cols)
        is_new_rank = col("_leads")
        row_index = col(_PLACE)
        flagged_df = self._sliced_nearby(
            self.sliced,
            lambda window: {"_leads": ~rank_key.eqNullSafe(lag(rank_key).over(window))},
            preceding=1,
            following=0,
        )
        measures = {
            "_first": (F.min, row_index),
            "rnk": (F.max, when(is_new_rank, row_index)),
            "dense_rnk": (F.sum, is_new_rank.cast("int")),
        }
        sliced_df = self._sliced_running(flagged_df, measures).withColumns(
            {
                "row_num": row_index - col("_first") + 1,
                "rnk": col("rnk") - col("_first") + 1,
            }
        )
        return replace(self, whole=whole_df, sliced=sliced_df.drop("_leads", "_first"))

    def with_columns(self, columns: dict[str, Column]) -> Self:
        """Add or replace columns that depend only on the current row."""
        return self._each(lambda df: df.withColumns(columns))

    def drop(self, *names: str) -> Self:
        """Drop the given columns."""
        return self._each(lambda df: df.drop(*names))

    def where(self, condition: Column) -> Self:
        """Filter rows; subsequent windows treat the remaining rows as adjacent."""
        return self._each(lambda df: df.where(condition))._renumbered()

    def reordered(self, order: Sequence[ColumnLike]) -> Self:
        """Apply a new sort order. Non-skewed keys are re-sorted without a shuffle."""
        return replace(self, order=sort_order(order))._renumbered()

    def rows(self) -> DataFrame:
        """Return all rows with the added columns, in no particular order."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_PLACE, _SLICE))

    def _each(self, change: Callable[[DataFrame], DataFrame]) -> Self:
        sliced_df = None if self.sliced is None else change(self.sliced)
        return replace(self, whole=change(self.whole), sliced=sliced_df)

    def _whole_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.keys).orderBy(_PLACE)

    def _slice_of(self, place: Column) -> Column:
        return integer_divide(place, self.slice_rows)

    def _sliced_nearby(
        self, df: DataFrame, columns_fn: WindowColumns, preceding: int, following: int
    ) -> DataFrame:
        """Replicate rows to the slices that need them, apply the window, then drop the copies."""
        row_index = col(_PLACE)
        target_slices = sequence(
            self._slice_of(greatest(row_index - following, lit(0))),
            self._slice_of(row_index + preceding),
        )
        return (
            df.withColumn(_SLICE, explode(target_slices))
            .withColumns(columns_fn(self._slice_window()))
            .where(col(_SLICE) == self._slice_of(row_index))
        )

    def _sliced_running(self, df: DataFrame, measures: Measures) -> DataFrame:
        """Merge each slice's running aggregates with those of the same key's preceding slices."""
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        prior_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_aggs = {f"_carried_{name}": measure for name, measure in measures.items()}
        carry_df = (
            df.groupBy(_SLICE, *self.keys)
            .agg(*[fn(value).alias(name) for name, (fn, value) in carry_aggs.items()])
            .withColumns(
                {
                    name: fn(name).over(prior_slices)
                    for name, (fn, _) in carry_aggs.items()
                }
            )
            # Only a slice's first key can start earlier, so at most one row per slice remains.
            .withColumn("_continued", row_number().over(key_window) > 1)
            .where("_continued")
            .drop("_continued")
        )
        partial_df = df.withColumns(_running_aggregates(measures, self._slice_window()))
        dtypes = dict(partial_df.dtypes)
        merged_cols = {
            name: _COMBINE[fn](col(name), col(f"_carried_{name}")).cast(dtypes[name])
            for name, (fn, _) in measures.items()
        }
        joined_df = join_on_keys(partial_df, broadcast(carry_df), [*self.keys, _SLICE])
        return joined_df.withColumns(merged_cols).drop(*carry_aggs)

    def _renumbered(self) -> Self:
        if self.sliced is None:
            return self
        df = self.sliced.drop(_PLACE, _SLICE)
        indexed_df = _with_places(df, [*self.keys, *self.order], self.slice_count)
        return replace(
            self, sliced=indexed_df.withColumn(_SLICE, self._slice_of(col(_PLACE)))
        )


def find_large_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Estimate row counts by key hash for keys with more than about ``MAX_KEY_ROWS`` rows.

    The estimate only selects a key's execution path, so sampling error does not affect results.
    """
    max_key_rows = MAX_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _PROBES_PER_LARGE_KEY / max_key_rows)
    top_key_counts = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(_key_hash(keys).cast("long").alias("key_hash"))
        .count()
        .where(col("count") > max_key_rows * fraction)
        .orderBy(desc("count"))
        .take(_MAX_LARGE_KEYS + 1)
    )
    if len(top_key_counts) > _MAX_LARGE_KEYS:
        return {_EVERY_KEY: df.count()}
    return {key_hash: round(count / fraction) for key_hash, count in top_key_counts}


def has_large_key(keys: Sequence[str], large_keys: Mapping[int, int]) -> Column:
    """Return a non-null predicate matching the keys detected by ``find_large_keys``."""
    return (
        lit(True)
        if _EVERY_KEY in large_keys
        else _key_hash(keys).isin(list(large_keys))
    )


def _running_aggregates(measures: Measures, window: WindowSpec) -> dict[str, Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {name: fn(value).over(frame) for name, (fn, value) in measures.items()}


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _with_places(df: DataFrame, order: Sequence[ColumnLike], tasks: int) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order, using a distributed sort."""
    # Break ties by input partition ID so that duplicate rows can span range partitions. Unlike a
    # random salt, it sends a row to the same partition when a lost task is retried.
    sorted_df = materialize(
        df.withColumn("_tag", spark_partition_id())
        .repartitionByRange(tasks, *order, "_tag")
        .sortWithinPartitions(*order)
        .withColumn("_tag", monotonically_increasing_id())
    ).withColumn("_range", shiftright("_tag", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets_df = (
        sorted_df.groupBy("_range").count().select("_range", offset.alias("_offset"))
    )
    row_index = col("_offset") + col("_tag").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, row_index.alias(_PLACE)
    )
