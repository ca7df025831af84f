"""Sums, means and ratios of decimal amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide
from pyspark.sql.types import DataType, DecimalType

from spanwise.functions.columns import ColumnLike, to_column

TOTAL_TYPE = DecimalType(20, 2)


def total(amount: ColumnLike) -> Column:
    """Cast a sum to ``TOTAL_TYPE``, so reports use the same type at every aggregation level."""
    return to_column(amount).cast(TOTAL_TYPE)


def mean(amount: ColumnLike, count: ColumnLike, data_type: DataType) -> Column:
    """Return ``amount / count``, rounded half away from zero to ``data_type`` if it is decimal."""
    quotient = try_divide(amount, count)
    return quotient.cast(data_type) if isinstance(data_type, DecimalType) else quotient


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the unrounded ratio, or null where ``denominator`` is null or 0."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
