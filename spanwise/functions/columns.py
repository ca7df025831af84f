"""Column helpers for predicates, sort orders and row generation."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

ColumnLike = str | Column


def to_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return expressions unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sort_order(order_by: Iterable[ColumnLike]) -> list[Column]:
    """Build a sort order: names sort ascending with nulls last, and expressions are unchanged."""
    return [
        asc_nulls_last(item) if isinstance(item, str) else item for item in order_by
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(cols: Iterable[ColumnLike]) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(to_column(col).isNotNull() for col in cols)


def drop_null_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (all columns by default).

    Unlike ``dropna``, this filter can be pushed down to the scan.
    """
    return df.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in cols or df.columns)
    )


def min_or_max_struct(
    df: DataFrame, cols: Sequence[str], greatest: bool = True
) -> Column:
    """Aggregate to the maximum or minimum struct of ``cols``, compared column by column.

    Maps and variants are not orderable, so they are compared last, as JSON.
    """
    row, schema = struct(*cols), df.schema
    unorderable_cols = [
        name for name in cols if not _is_orderable(schema[name].dataType)
    ]
    if not unorderable_cols:
        return F.max(row) if greatest else F.min(row)
    orderable_cols = [name for name in cols if name not in unorderable_cols]
    sort_key = struct(*orderable_cols, to_json(struct(*unorderable_cols)))
    return max_by(row, sort_key) if greatest else min_by(row, sort_key)


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def integer_divide(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", to_column(dividend), lit(divisor))


def explode_rows(*rows: dict[str, object]) -> Column:
    """Explode each input row into the given rows of ``name: value`` pairs."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))
