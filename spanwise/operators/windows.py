"""Running, rolling, ranking and period-over-period window metrics that preserve all input rows.

``order`` lists column names, which sort ascending with nulls last, or sort expressions such as
``F.desc_nulls_last("amount")``. To compute several metrics in one pass, chain them on a ``Series``.
"""

from collections.abc import Sequence
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    last,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from spanwise.functions.columns import ColumnLike
from spanwise.functions.money import mean, ratio
from spanwise.operators.lookups import join_on_keys
from spanwise.operators.ordered import OrderedRows, find_large_keys, has_large_key

Direction = Literal["lag", "lead"]
Frame = Literal["rows", "range"]

_FRAME_COLUMNS = {"sum": "frame_sum", "count": "frame_count", "avg": "frame_avg"}


class Series(OrderedRows):
    """Chainable window metrics over ordered rows that share a single shuffle and sort."""

    def row_number(self, name: str = "row_num") -> Self:
        """Add a 1-based row number within each key."""
        return self.running({name: (F.sum, lit(1))})

    def running_total(self, value_col: str, name: str = "running_total") -> Self:
        """Add a cumulative sum per key, which is null until the first non-null value."""
        return self.running({name: (F.sum, value_col)})

    def frame_totals(self, value_col: str, lo: int | None, hi: int) -> Self:
        """Add ``frame_sum``, ``frame_count`` and ``frame_avg`` over the rows ``lo`` to ``hi``.

        The bounds are offsets from the current row; ``lo=None`` means unbounded preceding.
        """

        def aggregate_frame(window: WindowSpec) -> dict[str, Column]:
            w = window.rowsBetween(lo, hi)
            return {
                "frame_sum": F.sum(value_col).over(w),
                "frame_count": count(value_col).over(w),
            }

        def get_totals_at_frame_end(window: WindowSpec) -> dict[str, Column]:
            w = window.rowsBetween(min(hi, 0), hi)
            return {
                "frame_sum": last("frame_sum").over(w),
                "frame_count": coalesce(last("frame_count").over(w), lit(0)),
            }

        if lo is not None:
            totals = self.nearby(aggregate_frame, max(-lo, 0), max(hi, 0))
        else:
            flag = col(value_col).isNotNull().cast("int")
            totals = self.running(
                {"frame_sum": (F.sum, value_col), "frame_count": (F.sum, flag)}
            )
            if hi != 0:
                totals = totals.nearby(get_totals_at_frame_end, max(-hi, 0), max(hi, 0))
        value_type = self.whole.schema[value_col].dataType
        return totals.with_columns(
            {"frame_avg": mean("frame_sum", "frame_count", value_type)}
        )

    def rolling_average(
        self,
        value_col: str,
        preceding: int = 2,
        following: int = 0,
        name: str = "rolling_avg",
    ) -> Self:
        """Add the mean of non-null values from ``preceding`` rows before to ``following`` after."""
        return (
            self.frame_totals(value_col, -preceding, following)
            .with_columns({name: col("frame_avg")})
            .drop(*_FRAME_COLUMNS.values())
        )

    def period_delta(
        self,
        value_col: str,
        offset: int = 1,
        direction: Direction = "lag",
        fill: int | None = None,
        names: tuple[str, str] = ("other_value", "delta"),
    ) -> Self:
        """Add the lag or lead value at ``offset`` rows and the delta (later minus earlier).

        ``fill`` replaces nulls after the subtraction, so the first row's delta is ``fill`` rather
        than being computed from its own value.
        """
        if direction not in ("lag", "lead"):
            raise ValueError(f"unknown direction {direction!r}; use 'lag' or 'lead'")
        other_col, delta_col = names
        lag = offset if direction == "lag" else -offset
        earlier, later = (
            (other_col, value_col) if direction == "lag" else (value_col, other_col)
        )
        result = self.nearby(
            lambda w: {other_col: F.lag(value_col, lag).over(w)},
            max(lag, 0),
            max(-lag, 0),
        ).with_columns({delta_col: col(later) - col(earlier)})
        if fill is None:
            return result
        schema = result.whole.schema
        return result.with_columns(
            {
                name: coalesce(name, lit(fill).cast(schema[name].dataType))
                for name in names
            }
        )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    value_col: str,
    name: str = "running_total",
) -> DataFrame:
    """Add a cumulative sum that restarts for each key."""
    return Series.of(df, keys, order).running_total(value_col, name).rows()


def rolling_average(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    value_col: str,
    preceding: int = 2,
    following: int = 0,
    name: str = "rolling_avg",
) -> DataFrame:
    """Add a trailing or centered mean over rows. Decimals keep their type, rounding half up."""
    return (
        Series.of(df, keys, order)
        .rolling_average(value_col, preceding, following, name)
        .rows()
    )


def period_delta(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    value_col: str,
    offset: int = 1,
    direction: Direction = "lag",
    fill: int | None = None,
    names: tuple[str, str] = ("other_value", "delta"),
) -> DataFrame:
    """Add the lag or lead value and the delta; see ``Series.period_delta``."""
    return (
        Series.of(df, keys, order)
        .period_delta(value_col, offset, direction, fill, names)
        .rows()
    )


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    rank_cols: Sequence[str],
    descending: bool = True,
    tie_break: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Add ``row_num`` (unique), ``rnk`` (gaps after ties) and ``dense_rnk`` (no gaps).

    Nulls rank last. ``tie_break`` only affects ``row_num``.
    """
    sort_fn = desc_nulls_last if descending else asc_nulls_last
    return (
        Series.of(df, keys, [*map(sort_fn, rank_cols), *tie_break])
        .ranks(rank_cols)
        .rows()
    )


def range_totals(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value_col: str,
    lo: int | None,
    hi: int | None,
) -> DataFrame:
    """Add ``frame_sum``, ``frame_count`` and ``frame_avg`` over the days ``lo`` to ``hi``.

    The bounds are calendar-day offsets from the row's date; None means unbounded. For large
    (skewed) keys, the window runs over pre-aggregated daily totals, which are then joined back to
    the input rows.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(asc_nulls_last("_day"))
        .rangeBetween(
            Window.unboundedPreceding if lo is None else lo,
            Window.unboundedFollowing if hi is None else hi,
        )
    )
    agg_exprs = {"frame_sum": F.sum(value_col), "frame_count": count(value_col)}
    dated_df = df.withColumn("_day", unix_date(day_col))
    totals = dated_df.withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )
    if large_keys := find_large_keys(df, keys):
        is_large_key = has_large_key(keys, large_keys)
        window_exprs = {
            "frame_sum": F.sum("frame_sum")
            .over(window)
            .cast(totals.schema["frame_sum"].dataType),
            "frame_count": coalesce(F.sum("frame_count").over(window), lit(0)),
        }
        daily_totals = (
            dated_df.where(is_large_key)
            .groupBy(*keys, "_day")
            .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
            .withColumns(window_exprs)
        )
        large_key_totals = join_on_keys(
            dated_df.where(is_large_key), daily_totals, [*keys, "_day"]
        )
        totals = totals.where(~is_large_key).unionByName(large_key_totals)
    value_type = df.schema[value_col].dataType
    return totals.drop("_day").withColumn(
        "frame_avg", mean("frame_sum", "frame_count", value_type)
    )


def frame_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    value_col: str,
    fn: Literal["sum", "count", "avg"],
    frame_type: Frame,
    lo: int | None,
    hi: int | None,
) -> DataFrame:
    """Add ``frame_<fn>`` over an explicit frame of rows, or of days around one date column.

    ``lo`` and ``hi`` are offsets from the row, and None is no bound.
    """
    if fn not in _FRAME_COLUMNS:
        raise ValueError(
            f"unknown aggregate {fn!r}; use one of {', '.join(_FRAME_COLUMNS)}"
        )
    if frame_type != "rows" and (frame_type != "range" or len(order) != 1):
        raise ValueError(
            "the frame must be 'rows', or 'range' ordered by one date column"
        )
    if lo is None and hi is None:
        totals = _key_totals(df, keys, value_col)
    elif frame_type == "range":
        totals = range_totals(df, keys, order[0], value_col, lo, hi)
    elif hi is None:
        # Spark recomputes unbounded-following frames per row, so use a reversed running sum.
        desc_series = (
            Series.of(df, keys, order).row_number("_row").reordered([desc("_row")])
        )
        totals = desc_series.frame_totals(value_col, None, -lo).rows().drop("_row")
    else:
        totals = Series.of(df, keys, order).frame_totals(value_col, lo, hi).rows()
    return totals.select(*df.columns, _FRAME_COLUMNS[fn])


def share_of_total(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    names: tuple[str, str] = ("total", "share"),
) -> DataFrame:
    """Add the total per key and each row's share of it. The share is null if the total is 0."""
    total, share = names
    return _key_totals(df, keys, value_col).select(
        *df.columns,
        col("frame_sum").alias(total),
        ratio(value_col, "frame_sum").alias(share),
    )


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], day_col: str, value_col: str
) -> DataFrame:
    """Fill date gaps with zero-valued rows flagged ``is_filled``.

    Expects one row per key and day. Gaps are filled between each key's first and last date.
    """
    next_day = lead(day_col).over(Window.partitionBy(*keys).orderBy(day_col))
    gap_days = coalesce(datediff(next_day, day_col) - 1, lit(0))
    is_filled = col("_ahead") > 0
    zero = lit(0).cast(df.schema[value_col].dataType)
    return (
        df.withColumn("_missing", gap_days)
        .withColumn("_ahead", explode(sequence(lit(0), "_missing")))
        .select(
            *keys,
            date_add(day_col, col("_ahead")).alias(day_col),
            when(is_filled, zero).otherwise(col(value_col)).alias(value_col),
            is_filled.alias("is_filled"),
        )
    )


def _key_totals(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the frame columns over all rows of each key, using a join so Spark can split the work."""
    agg_exprs = {"frame_sum": F.sum(value_col), "frame_count": count(value_col)}
    totals = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    if keys:
        with_totals = join_on_keys(df, totals, keys)
    else:
        with_totals = df.withColumns(
            {name: totals.select(name).scalar() for name in agg_exprs}
        )
    value_type = df.schema[value_col].dataType
    return with_totals.withColumn(
        "frame_avg", mean("frame_sum", "frame_count", value_type)
    )
