"""Find the starts of duration-capped sessions in event bursts too large for a single task.

A session start determines all later starts, so the actual starts form a path from the burst's
first timestamp. Time is split into buckets, and a *jump pointer* maps a timestamp to the point
where its path enters a later bucket. Pointers are computed for all buckets in parallel, without
knowing which lie on the actual path, and then chained with a few joins (pointer jumping).

All times are microsecond offsets from the start of the burst.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from spanwise.functions.columns import integer_divide
from spanwise.operators.joins import as_of_join
from spanwise.operators.lookups import broadcast_if_small
from spanwise.settings import MAX_KEY_ROWS
from spanwise.sources.scratch import materialize

# A path enters a bucket within cap + gap of the bucket's start, which spans at most this many caps.
_ENTRY_RANGE_CAPS = 3
_MAX_CAPS_PER_BUCKET = 1024


def session_starts(
    offsets: DataFrame, burst_keys: Sequence[str], cap: int, gap: int
) -> DataFrame:
    """Filter each burst's distinct time offsets (column ``at``) to those that start a session.

    The bucket width is the largest multiple of ``cap`` that fits in one task. If too few caps fit,
    fall back to one cap per bucket and compute the jump pointers with an as-of join, which avoids
    collecting a bucket in memory.
    """
    offset = col("at")
    max_rows_per_cap, max_offset = (
        offsets.groupBy(*burst_keys, integer_divide(offset, cap))
        .agg(count("*").alias("count"), F.max(offset).alias("at"))
        .agg(F.max("count"), F.max(offset))
        .first()
    )
    row_limit = MAX_KEY_ROWS.of(offsets.sparkSession)
    caps_per_bucket = min(
        row_limit // max_rows_per_cap - _ENTRY_RANGE_CAPS, _MAX_CAPS_PER_BUCKET
    )
    burst_starts = offsets.where(offset == 0)
    entry_range = cap + gap
    if caps_per_bucket < _ENTRY_RANGE_CAPS:
        reversed_timeline = offsets.select(
            *burst_keys, (-offset).alias("since"), offset.alias("to")
        )
        jumps = as_of_join(offsets, reversed_timeline, burst_keys, -(offset + cap + 1))
        return _find_bucket_entries(
            burst_starts, jumps, burst_keys, cap, entry_range, max_offset
        )

    width = caps_per_bucket * cap
    bucket_ids = sequence(
        integer_divide(offset - entry_range - 1, width), integer_divide(offset, width)
    )
    buckets = materialize(
        offsets.withColumn("stretch", explode(bucket_ids))
        .groupBy(*burst_keys, "stretch")
        .agg(sort_array(collect_list(offset)).alias("times"))
    )
    bucket_start = col("stretch") * width
    steps = sequence(lit(1), lit(caps_per_bucket))

    def advance_start(start: Column) -> Column:
        return when(
            start < bucket_start + width, _first_after(start + cap, row_limit)
        ).otherwise(start)

    def build_jump(start: Column) -> Column:
        target = aggregate(steps, start, lambda acc, _: advance_start(acc))
        return struct(start.alias("at"), target.alias("to"))

    entry_candidates = F.filter(
        "times", lambda time: time <= bucket_start + entry_range
    )
    jumps = buckets.select(*burst_keys, inline(transform(entry_candidates, build_jump)))
    entries = _find_bucket_entries(
        burst_starts, jumps, burst_keys, width, entry_range, max_offset
    )
    path = aggregate(
        steps,
        array(offset),
        lambda acc, _: array_append(acc, advance_start(element_at(acc, -1))),
    )
    return (
        buckets.join(
            entries.withColumn("stretch", integer_divide(offset, width)),
            [*burst_keys, "stretch"],
        )
        .select(*burst_keys, explode(array_compact(path)).alias("at"))
        .distinct()
    )


def _first_after(threshold: Column, max_length: int) -> Column:
    """Binary search the sorted ``times`` array for the first value greater than ``threshold``."""
    strides = lit([1 << bit for bit in reversed(range(max_length.bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        within_threshold = get("times", index + stride - 1) <= threshold
        return when(within_threshold, index + stride).otherwise(index)

    return get("times", aggregate(strides, lit(0), advance_index))


def _find_bucket_entries(
    burst_starts: DataFrame,
    jumps: DataFrame,
    burst_keys: Sequence[str],
    width: int,
    entry_range: int,
    max_offset: int,
) -> DataFrame:
    """Find where the paths from ``burst_starts`` enter each bucket of the given width.

    The up-sweep composes pairs of jump pointers for buckets of twice the width. Only pointers in a
    bucket's entry range are needed, so each level is half the size of the one below. The down-sweep
    then adds the paths' entry points into each level's narrower buckets.
    """
    source, target = col("at"), col("to")
    levels = [materialize(jumps.where(target.isNotNull()))]
    while (width := 2 * width) <= max_offset:
        next_jumps = levels[-1].select(
            *burst_keys, source.alias("to"), target.alias("beyond")
        )
        same_bucket = integer_divide(source, width) == integer_divide(target, width)
        jumps = (
            levels[-1]
            .where(source % width <= entry_range)
            .join(next_jumps, ["to", *burst_keys], "left")
            .select(
                *burst_keys,
                source,
                when(same_bucket, col("beyond")).otherwise(target).alias("to"),
            )
        )
        levels.append(materialize(jumps.where(target.isNotNull())))

    entries = materialize(burst_starts)
    for jumps in reversed(levels):
        path_jumps = jumps.join(
            broadcast_if_small(entries), ["at", *burst_keys], "left_semi"
        )
        entries = materialize(
            entries.unionByName(
                path_jumps.select(*burst_keys, target.alias("at"))
            ).distinct()
        )
    return entries
