"""Calendar arithmetic. Date spans are inclusive, and open-ended spans end on ``OPEN_END``."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, datediff, lit, make_date, month

from spanwise.functions.columns import ColumnLike, to_column, integer_divide

OPEN_END = date(9999, 12, 31)


@dataclass(frozen=True)
class Horizon:
    """An inclusive reporting date range that bounds the expansion of open-ended spans."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the horizon ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}/{self.last}"

    @classmethod
    def year(cls, year: int) -> Horizon:
        """Create a horizon covering a full calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def parse(cls, text: str) -> Horizon:
        """Parse an ISO 8601 interval such as ``2024-01-01/2024-06-30``."""
        first, last = text.split("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    def widened(self, days_before: int = 0, days_after: int = 0) -> Horizon:
        """Return the horizon extended by the given number of days on each side."""
        return Horizon(
            self.first - timedelta(days_before), self.last + timedelta(days_after)
        )

    def whole_months(self) -> Horizon:
        """Return the horizon extended to full calendar months."""
        _, days_in_month = monthrange(self.last.year, self.last.month)
        return Horizon(self.first.replace(day=1), self.last.replace(day=days_in_month))

    def holds(self, date_col: ColumnLike) -> Column:
        """Return true for dates within the horizon."""
        return to_column(date_col).between(self.first, self.last)

    def holds_month(self, month_index: ColumnLike) -> Column:
        """Return true where the month with this ``month_number`` overlaps the horizon."""
        return to_column(month_index).between(self.months[0], self.months[-1])

    @property
    def months(self) -> range:
        """The ``month_number`` of every month that overlaps the horizon."""
        return range(
            self.first.year * 12 + self.first.month - 1,
            self.last.year * 12 + self.last.month,
        )


def yearmonth(date_col: ColumnLike) -> Column:
    """Return the month of a date or ``timestamp_ntz`` as a YYYYMM integer."""
    return F.year(date_col) * 100 + month(date_col)


def month_number(date_col: ColumnLike) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + month(date_col) - 1


def month_start(month_index: ColumnLike) -> Column:
    """Return the first day of the month with this ``month_number``."""
    return make_date(
        integer_divide(month_index, 12), to_column(month_index) % 12 + 1, lit(1)
    )


def day_count(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return datediff(end, start) + 1


def bit_range(low_bit: Column, high_bit: Column) -> Column:
    """Build a 64-bit day or month mask with bits ``low_bit`` through ``high_bit`` set."""
    one = lit(1).cast("long")
    return call_function("shiftleft", one, high_bit + 1) - call_function(
        "shiftleft", one, low_bit
    )
