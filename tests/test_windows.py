"""Compare window functions with a plain Python reference, with and without slicing skewed keys."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import avg, col, create_map, desc, lit, spark_partition_id

from spanwise.operators import windows
from spanwise.operators.ordered import OrderedRows
from spanwise.sources.tables import create_local_dataframe
from tests.support import assert_rows, day, last_if_null, rows

ORDER = ["day", "amount"]


@pytest.fixture(scope="module")
def series():
    """Return sorted rows per key. Both skewed keys have ties and nulls; one is mostly duplicates."""
    rng = random.Random(5)
    days = [None, *[day("2024-02-20") + timedelta(n) for n in range(25)]]
    records = [("big", days[9], 4)] * 70 + [("blank", days[1], None)]
    amounts = [None, -3, 0, 4, 9]
    for key, count in (("big", 60), (None, 90), ("small", 7), ("lone", 1)):
        records += [(key, rng.choice(days), rng.choice(amounts)) for _ in range(count)]
    rows_by_key = defaultdict(list)
    for row in sorted(
        records, key=lambda row: (last_if_null(row[1]), last_if_null(row[2]))
    ):
        rows_by_key[row[0]].append(row)
    return list(rows_by_key.values())


@pytest.fixture(scope="module")
def table(spark, series):
    records = [row for group in series for row in group]
    random.Random(6).shuffle(records)
    return create_local_dataframe(spark, records, "key string, day date, amount int")


def aggregate(fn, frame_rows):
    values = [row[2] for row in frame_rows if row[2] is not None]
    if fn == "count":
        return len(values)
    return sum(values) / (len(values) if fn == "avg" else 1) if values else None


def is_within_bounds(offset, lo, hi):
    return (lo is None or lo <= offset) and (hi is None or offset <= hi)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    ("fn", "lo", "hi"),
    [
        ("sum", -35, 24),
        ("avg", 2, 3),
        ("count", None, -2),
        ("sum", None, 13),
        ("sum", 1, None),
        ("avg", None, None),
    ],
)
def test_aggregates_over_row_frames(table, series, fn, lo, hi):
    expected = [
        (
            *row,
            aggregate(
                fn,
                [
                    other
                    for j, other in enumerate(group)
                    if is_within_bounds(j - i, lo, hi)
                ],
            ),
        )
        for group in series
        for i, row in enumerate(group)
    ]
    result_df = windows.frame_aggregate(
        table, ["key"], ORDER, "amount", fn, "rows", lo, hi
    )
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    ("fn", "lo", "hi"), [("avg", -2, 1), ("count", 3, 3), ("sum", None, 0)]
)
def test_aggregates_over_date_range_frames(table, series, fn, lo, hi):
    dated_groups = [[row for row in group if row[1]] for group in series]
    expected = [
        (
            *row,
            aggregate(
                fn,
                [
                    other
                    for other in group
                    if is_within_bounds((other[1] - row[1]).days, lo, hi)
                ],
            ),
        )
        for group in dated_groups
        for row in group
    ]
    dated_df = table.dropna(subset="day")
    result_df = windows.frame_aggregate(
        dated_df, ["key"], ["day"], "amount", fn, "range", lo, hi
    )
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("either_size")
def test_tied_rows_have_equal_ranks_and_distinct_row_numbers(table, series):
    expected = []
    for group in series:
        sorted_rows = sorted(group, key=lambda row: (row[2] is None, -(row[2] or 0)))
        values = [row[2] for row in sorted_rows]
        distinct_values = list(dict.fromkeys(values))
        expected += [
            (*row, i + 1, values.index(row[2]) + 1, distinct_values.index(row[2]) + 1)
            for i, row in enumerate(sorted_rows)
        ]
    assert_rows(
        windows.rank_rows(table, ["key"], ["amount"], tie_break=["day"]), expected
    )


@pytest.mark.usefixtures("either_size")
def test_period_delta_with_large_lead_offset(table, series):
    expected = []
    for group in series:
        lead_values = [row[2] for row in group[23:]] + [None] * 23
        expected += [
            (
                *row,
                lead_value,
                None if None in (lead_value, row[2]) else lead_value - row[2],
            )
            for row, lead_value in zip(group, lead_values, strict=False)
        ]
    assert_rows(
        windows.period_delta(table, ["key"], ORDER, "amount", 23, "lead"), expected
    )


@pytest.mark.usefixtures("either_size")
def test_empty_partition_keys_use_global_window(spark):
    df = spark.range(1, 101).withColumn("tags", create_map(lit("n"), "id"))
    assert_rows(
        windows.running_total(df, [], [desc("id")], "id").drop("tags"),
        [(n, sum(range(n, 101))) for n in range(1, 101)],
    )
    shares_df = windows.share_of_total(df, [], "id").drop("tags")
    assert_rows(shares_df, [(n, 5050, n / 5050) for n in range(1, 101)])


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_are_distributed_evenly_across_slices(spark):
    duplicates_df = spark.range(0, 400, 1, 20).select(
        lit("same").alias("key"), lit(1).alias("amount")
    )
    ordered = OrderedRows.of(duplicates_df, ["key"], ["amount"])
    assert ordered.whole.isEmpty()
    for partition_col in (col("_slice"), spark_partition_id()):
        row_counts = rows(
            ordered.sliced.withColumn("task", partition_col).groupBy("task").count()
        )
        assert max(count for _, count in row_counts) <= 40


def test_decimal_averages_round_half_away_from_zero(spark):
    amounts = [
        (sign, sign * Decimal(text)) for sign in (1, -1) for text in ("1.00", "1.01")
    ]
    df = create_local_dataframe(spark, amounts, "key int, amount decimal(10,2)")
    averages_df = windows.rolling_average(df, ["key"], ["amount"], "amount", 1, 1)
    assert_rows(
        averages_df.select("rolling_avg").distinct(),
        [(Decimal("1.01"),), (Decimal("-1.01"),)],
    )


def test_period_delta_fills_nulls_after_subtraction(spark):
    filled_df = windows.period_delta(spark.range(5, 8, 2), [], ["id"], "id", fill=0)
    assert_rows(filled_df, [(5, 0, 0), (7, 5, 2)])


def test_rejects_unsupported_options(table):
    with pytest.raises(ValueError, match="aggregate"):
        windows.frame_aggregate(table, ["key"], ORDER, "amount", "median", "rows", 0, 0)
    with pytest.raises(ValueError, match="one date column"):
        windows.frame_aggregate(table, ["key"], ORDER, "amount", "sum", "range", 0, 0)
    with pytest.raises(ValueError, match="running measure"):
        OrderedRows.bounded(table, ["key"], ORDER).running({"mean": (avg, "amount")})
