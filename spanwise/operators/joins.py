"""Temporal joins: as-of, interval overlap and point-in-interval.

A plain key join with a range condition compares every pair of rows within a key. To avoid that,
the as-of join unions and sorts both sides, and the range joins add a date bin (a grid cell) to the
join key for hot keys with many spans.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType

from spanwise.functions.columns import ColumnLike, all_of, all_not_null, to_column
from spanwise.functions.dates import OPEN_END
from spanwise.operators.lookups import broadcast_if_small, join_on_keys
from spanwise.operators.ordered import OrderedRows, find_large_keys
from spanwise.settings import MAX_KEY_SPANS
from spanwise.sources.scratch import materialize

Span = tuple[str, str]

_GRID_COLUMNS = ("_origin", "_edge", "_width")
_SAMPLES_PER_HOT_KEY = 8


def as_of_join(
    facts: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    event_time: ColumnLike,
    effective_col: str = "since",
    few_facts_per_key: bool = False,
) -> DataFrame:
    """Enrich each fact from its key's latest timeline row with ``effective_col <= event_time``.

    ``timeline`` must be unique on the keys and ``effective_col``. Every fact is returned exactly
    once; a fact with a null key, a null time or no earlier timeline row gets nulls. Set
    ``few_facts_per_key`` to skip hot key detection on the facts when their count is known to be
    bounded, e.g. one per key and day.
    """
    value_cols = [
        name for name in timeline.columns if name not in (*keys, effective_col)
    ]
    # The effective time is the struct's first field, so a running max gives the latest state.
    states = timeline.where(all_not_null([*keys, effective_col])).select(
        *keys,
        col(effective_col).alias("_at"),
        lit(False).alias("_is_fact"),
        struct(effective_col, *value_cols).alias("_state"),
    )
    # Equal int and bigint values hash differently, so cast to a common type to detect hot keys.
    key_schema = facts.select(*keys).union(states.select(*keys)).schema
    key_casts = {
        field.name: col(field.name).cast(field.dataType) for field in key_schema
    }
    hot_keys = Counter(
        {} if few_facts_per_key else find_large_keys(facts.withColumns(key_casts), keys)
    )
    if not isinstance(timeline.schema[effective_col].dataType, DateType):
        # Without the one-row-per-day bound of a date column, the timeline alone can make a key hot.
        states = materialize(states)
        hot_keys.update(find_large_keys(states.withColumns(key_casts), keys))
    elif hot_keys:
        states = materialize(states)
    combined = facts.withColumns(
        {"_at": to_column(event_time), "_is_fact": lit(True)}
    ).unionByName(states, allowMissingColumns=True)
    return (
        OrderedRows.of(
            combined, keys, [asc_nulls_first("_at"), asc("_is_fact")], hot_keys
        )
        .running({"_state": (F.max, "_state")})
        .rows()
        .where("_is_fact")
        .select(
            *facts.columns, *[col("_state")[name].alias(name) for name in value_cols]
        )
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_span: Span,
    right_span: Span,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows with equal keys and overlapping date spans, returning each pair once.

    Span bounds are inclusive. A span that contains a null or ends before it starts matches nothing.
    Apart from the join keys, the two sides must not share column names.
    """
    left = _filter_valid_spans(left, keys, left_span)
    right = _filter_valid_spans(right, keys, right_span)
    overlaps = (col(left_span[0]) <= col(right_span[1])) & (
        col(right_span[0]) <= col(left_span[1])
    )
    with_grid = _build_hot_key_grid([(left, left_span), (right, right_span)], keys)
    if with_grid is None:
        return _equi_join(left, right, keys, overlaps, "inner")
    # A pair matches in every cell both spans cover, so deduplicate by keeping only the first.
    is_first_shared_cell = col("_cell") == greatest("_left_cell", "_right_cell")
    return _equi_join(
        _explode_to_cells(with_grid(left), left_span, "_left_cell"),
        _explode_to_cells(with_grid(right), right_span, "_right_cell"),
        [*keys, "_cell"],
        overlaps & is_first_shared_cell,
        "inner",
    ).drop("_cell", "_left_cell", "_right_cell")


def point_in_interval_join(
    facts: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    event_time: ColumnLike,
    span: Span,
    how: str = "inner",
    end_included: bool = True,
) -> DataFrame:
    """Join each fact to every span with the same key that contains its date or timestamp.

    ``how`` must be a join type that drops unmatched spans: inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    start, end = map(col, span)
    # Compare date spans at day granularity, so any time on a span's last day still matches.
    is_date_span = isinstance(spans.schema[span[0]].dataType, DateType)
    event_time = (
        to_column(event_time).cast("date") if is_date_span else to_column(event_time)
    )
    in_range = (start <= event_time) & (
        (event_time <= end) if end_included else (event_time < end)
    )
    spans = _filter_valid_spans(spans, keys, span)
    with_grid = _build_hot_key_grid([(spans, span)], keys)
    if with_grid is None:
        return _equi_join(facts, spans, keys, in_range, how)
    return _equi_join(
        with_grid(facts).withColumn("_cell", _cell(event_time)).drop(*_GRID_COLUMNS),
        _explode_to_cells(with_grid(spans), span, "_first_cell"),
        [*keys, "_cell"],
        in_range,
        how,
    ).drop("_cell", "_first_cell")


def _filter_valid_spans(df: DataFrame, keys: Sequence[str], span: Span) -> DataFrame:
    return df.where(all_not_null(keys) & (col(span[0]) <= col(span[1])))


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column, how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = all_of(col(key) == col(alias) for key, alias in key_aliases.items())
    joined = left.join(
        right.withColumnsRenamed(key_aliases), keys_match & condition, how
    )
    return joined.drop(*key_aliases.values())


def _day_number(date_col: ColumnLike) -> Column:
    return unix_date(to_column(date_col).cast("date"))


def _build_hot_key_grid(
    sides: Sequence[tuple[DataFrame, Span]], keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that adds grid columns for each hot key, or None if there are no hot keys.

    A key is hot if it has many spans on every join side. Without keys, one global grid is used.
    The choice of grid doesn't affect the join result, so it can be estimated from a sample.
    """
    if not keys:
        grid = _grid_per_key(sides, keys, fraction=1.0).first()
        literals = {name: lit(grid[name] or 1) for name in _GRID_COLUMNS}
        return lambda df: df.withColumns(literals)
    max_spans = MAX_KEY_SPANS.of(sides[0][0].sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max_spans)
    grids = _grid_per_key(sides, keys, fraction)
    hot_key_grids = materialize(grids.where(col("_fewest") > max_spans).drop("_fewest"))
    if hot_key_grids.isEmpty():
        return None
    hot_key_grids = broadcast_if_small(hot_key_grids)
    return lambda df: join_on_keys(df, hot_key_grids, keys)


def _grid_per_key(
    sides: Sequence[tuple[DataFrame, Span]], keys: Sequence[str], fraction: float
) -> DataFrame:
    """Compute each key's grid, using its average span length as the cell width.

    On average a span covers at most three cells, and a key has no more cells than spans. The grid
    runs from ``_origin`` to ``_edge``, the day after the key's last date other than ``OPEN_END``.
    """
    day_ranges = [
        df.select(
            *keys,
            lit(side).alias("_side"),
            _day_number(start).alias("_first"),
            when(col(end).cast("date") < OPEN_END, _day_number(end)).alias("_last"),
        )
        for side, (df, (start, end)) in enumerate(sides)
    ]
    grid_start = F.min("_first")
    grid_end = F.max(coalesce("_last", "_first")) + 1
    end_day_sum = zeroifnull(F.sum("_last")) + count_if(isnull("_last")) * grid_end
    total_days = greatest(
        end_day_sum - F.sum("_first"), (grid_end - grid_start) * fraction
    )
    side_counts = [count_if(col("_side") == side) for side in range(len(sides))]
    return (
        reduce(DataFrame.unionByName, day_ranges)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(
            grid_start.alias("_origin"),
            grid_end.alias("_edge"),
            (ceil(try_divide(total_days, count("*"))) + 1).alias("_width"),
            (array_min(array(*side_counts)) / fraction).alias("_fewest"),
        )
    )


def _cell(date_col: ColumnLike) -> Column:
    """Return a date's cell index, clamped to the outermost cells, or 0 if the key has no grid."""
    clamped_day = greatest(
        least(_day_number(date_col), col("_edge")), col("_origin") - 1
    )
    return zeroifnull(floor((clamped_day - col("_origin")) / col("_width")))


def _explode_to_cells(df: DataFrame, span: Span, first_cell_col: str) -> DataFrame:
    """Explode each span into one row per grid cell it covers."""
    return (
        df.withColumn(first_cell_col, _cell(span[0]))
        .withColumn("_cell", explode(sequence(first_cell_col, _cell(span[1]))))
        .drop(*_GRID_COLUMNS)
    )
