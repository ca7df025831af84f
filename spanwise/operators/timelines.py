"""Timelines: one row per key and effective date on which its values may change.

A row is effective from ``since`` until the key's next row. Without end dates, rows cannot overlap,
which makes timelines suitable for as-of joins and for combining histories. Each key has at most
one row per day, so a standard window needs no skew handling.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from spanwise.functions.columns import all_not_null, integer_divide, explode_rows
from spanwise.functions.dates import OPEN_END
from spanwise.operators.ordered import OrderedRows, find_large_keys

Bounds = Literal["closed", "half_open"]


def end_included(bounds: Bounds) -> bool:
    """Return whether ``valid_to`` is inclusive under the given bounds."""
    if bounds not in ("closed", "half_open"):
        raise ValueError(f"unknown bounds {bounds!r}; use 'closed' or 'half_open'")
    return bounds == "closed"


def end_before(next_start: Column, bounds: Bounds) -> Column:
    """Return ``valid_to`` for a version whose successor starts on ``next_start``."""
    return date_sub(next_start, 1) if end_included(bounds) else next_start


def timeline_from_observations(
    observations: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    timestamp_col: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return the latest observation per key and day, breaking ties by the highest ``tie_break``."""
    sort_cols = dict.fromkeys([timestamp_col, *tie_break, *attrs])
    return (
        observations.where(col(timestamp_col).isNotNull())
        .groupBy(*keys, col(timestamp_col).cast("date").alias("since"))
        .agg(F.max(struct(*sort_cols)).alias("_last"))
        .select(*keys, "since", *[col("_last")[name].alias(name) for name in attrs])
    )


def resolve_overlapping_versions(
    history: DataFrame, keys: Sequence[str], attrs: Sequence[str]
) -> DataFrame:
    """Resolve a history with closed bounds and possibly overlapping versions into a timeline.

    Each day uses the active version with the latest ``valid_from``, breaking ties by the greatest
    ``attrs``; an older version resumes when a newer one ends. Rows contain the selected version's
    ``valid_from`` and ``attrs`` (null in gaps) and the number of ``matching_versions``.

    Version boundaries split each key's timeline into segments. Joining every version to every
    segment it covers would be quadratic. Instead, as in a segment tree, each version is assigned to
    a few aligned blocks of 1, 2, 4, ... segments, and only each block's top-ranked version is
    propagated to its segments. In a history without overlaps, every version is a single segment.
    """
    entries = _split_into_aligned_blocks(
        _with_candidate_ranges(_version_edges(history, keys, attrs), keys)
    )
    # Propagate each edge's date and version count through the size-1 block for its own segment.
    is_edge_block = (col("_size") == 1) & (col("_block") == col("_from"))
    edge = struct("row_num", "since", "matching_versions")
    blocks = entries.groupBy(*keys, "_size", "_block").agg(
        F.max(when(col("_step") > 0, col("_version"))).alias("_version"),
        F.max(when(is_edge_block, edge)).alias("_edge"),
    )
    segments = explode(sequence("_block", col("_block") + col("_size") - 1))
    return (
        blocks.withColumn("_stretch", segments)
        .groupBy(*keys, "_stretch")
        .agg(F.max("_version").alias("_version"), F.max("_edge").alias("_edge"))
        .select(*keys, "_edge.since", "_version.*", "_edge.matching_versions")
        .where(col("since") <= OPEN_END)
    )


def combine_timelines(timelines: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge timelines, forward-filling value columns. Each is null before its timeline starts."""
    state_cols = [f"_state_{index}" for index in range(len(timelines))]
    packed = [
        timeline.select(*keys, "since", _values(timeline, keys).alias(name))
        for timeline, name in zip(timelines, state_cols, strict=True)
    ]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), packed)
    running_frame = _timeline_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = {
        name: F.last(name, ignorenulls=True).over(running_frame) for name in state_cols
    }
    return (
        unioned.withColumns(
            filled | {"_next": lead("since").over(_timeline_window(keys))}
        )
        .where(~col("_next").eqNullSafe(col("since")))
        .select(*keys, "since", *[f"{name}.*" for name in state_cols])
    )


def to_versions(
    timeline: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    bounds: Bounds = "closed",
) -> DataFrame:
    """Build an SCD Type 2 history with a version per change in ``attrs`` (null-safe comparison)."""
    state = struct(*attrs)
    next_start = col("_next")
    return (
        timeline.withColumn(
            "_changed", ~state.eqNullSafe(lag(state).over(_timeline_window(keys)))
        )
        .where("_changed")
        .withColumn("_next", lead("since").over(_timeline_window(keys)))
        .select(
            *keys,
            *attrs,
            col("since").alias("valid_from"),
            coalesce(end_before(next_start, bounds), lit(OPEN_END)).alias("valid_to"),
            next_start.isNull().alias("is_current"),
        )
    )


def _timeline_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("since")


def _values(timeline: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in timeline.columns if name not in (*keys, "since")])


def _version_edges(
    history: DataFrame, keys: Sequence[str], attrs: Sequence[str]
) -> DataFrame:
    """Emit two edges per distinct validity interval: its first day and the day after its last.

    ``_from`` is the index of the segment starting on that day, and the day's last row holds its
    ``matching_versions``. Skewed keys are sliced; every later step partitions by key and start
    date, block or segment, so partition sizes are bounded by the number of calendar days.
    """
    versions = (
        history.where(all_not_null(keys) & (col("valid_from") <= col("valid_to")))
        .groupBy(*keys, "valid_from", "valid_to")
        .agg(
            F.max(struct("valid_from", *attrs)).alias("_version"),
            count("*").alias("_copies"),
        )
    )
    edges = explode_rows(
        {"since": col("valid_from"), "_step": col("_copies")},
        {"since": date_add("valid_to", 1), "_step": -col("_copies")},
    )
    return (
        OrderedRows.of(
            versions.select("*", edges), keys, ["since"], find_large_keys(history, keys)
        )
        .running({"matching_versions": (F.sum, "_step")})
        .ranks(["since"])
        .rows()
        .withColumnRenamed("dense_rnk", "_from")
    )


def _with_candidate_ranges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_until`` so that ``[_from, _until)`` spans the segments where a version is a candidate.

    The range is empty for closing edges and for versions superseded by a longer version with the
    same start date.
    """
    # Sort the longest versions first, with each closing edge immediately before its opening edge.
    longest_first = Window.partitionBy(*keys, "valid_from").orderBy(
        desc("valid_to"), "_step"
    )
    best_longer_version = F.max("_version").over(
        longest_first.rowsBetween(Window.unboundedPreceding, -2)
    )
    is_excluded = (col("_step") < 0) | (best_longer_version >= col("_version"))
    end_segment = lag("_from").over(longest_first)
    return edges.withColumn(
        "_until", when(is_excluded, col("_from")).otherwise(end_segment)
    )


def _split_into_aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Cover each range ``[_from, _until)`` with aligned blocks of ``_size`` starting at ``_block``.

    Only the first and last complete block of each size are needed. An empty range produces a
    single block at ``_from``.
    """
    max_level = floor(log2(greatest(col("_until") - col("_from"), lit(1)))).cast("int")
    size = col("_size")
    first = integer_divide(col("_from") + size - 1, size) * size
    last = (integer_divide("_until", size) - 1) * size
    blocks = when(first < last, array(first, last)).otherwise(array(first))
    return (
        ranges.withColumn("_level", explode(sequence(lit(0), max_level)))
        .withColumn("_size", call_function("shiftleft", lit(1), col("_level")))
        .where((first <= last) | (size == 1))
        .withColumn("_block", explode(blocks))
    )
