"""Tests for month expansion, billing weights and coverage counts, including custom horizons."""

import pytest

from spanwise.functions.dates import OPEN_END, Horizon
from spanwise.operators import coverage, spans
from spanwise.operators.joins import overlap_join
from spanwise.sources.tables import create_local_dataframe
from tests.support import assert_rows, day, rows

SPANS_SCHEMA = "key int, start date, end date"
YEAR_HORIZON = Horizon.year(2024)


def create_spans_df(spark, *bounds):
    span_rows = [
        (1, *[date_str and day(date_str) for date_str in span]) for span in bounds
    ]
    return create_local_dataframe(spark, span_rows, SPANS_SCHEMA)


def collect_expanded_months(df, horizon=YEAR_HORIZON, distinct=False):
    expanded_df = spans.expand_months(df, ["key"], "start", "end", horizon, distinct)
    return sorted(month for (month,) in rows(expanded_df.select("yearmonth")))


def test_expand_months_deduplicates_only_when_distinct(spark):
    df = create_spans_df(
        spark, ("2024-03-01", "2024-03-05"), ("2024-03-20", "2024-03-25")
    )
    assert collect_expanded_months(df) == [202403, 202403]
    assert collect_expanded_months(df, distinct=True) == [202403]


def test_reversed_span_expands_only_if_bounds_are_in_same_month(spark):
    df = create_spans_df(
        spark,
        ("2024-03-20", "2024-03-10"),
        ("2024-03-20", "2024-02-10"),
        (None, "2024-05-01"),
        ("2024-05-01", None),
        ("2025-01-01", "9999-12-31"),
    )
    assert collect_expanded_months(df) == [202403]


def test_distinct_months_over_multi_year_horizon(spark):
    df = create_spans_df(
        spark,
        ("1900-01-01", "2005-02-01"),
        ("2004-12-31", "2010-01-01"),
        ("2015-01-01", "9999-12-31"),
    )
    horizon = Horizon.parse("2000-01-01/2020-03-31")
    assert collect_expanded_months(df, horizon, distinct=True) == sorted(
        set(collect_expanded_months(df, horizon))
    )


def test_expand_months_matches_overlap_join_with_month_spine(spark):
    df = create_spans_df(
        spark, ("2023-05-01", "2024-02-01"), ("2024-10-31", "9999-12-31")
    )
    spine_df = spans.month_spine(spark, YEAR_HORIZON)
    joined_df = overlap_join(
        df, spine_df, ("start", "end"), ("month_start", "month_end")
    )
    assert_rows(
        joined_df.select("yearmonth"),
        [(month,) for month in collect_expanded_months(df)],
    )


def test_prorate_months_computes_billing_weights(spark):
    df = create_spans_df(spark, ("2024-02-02", "2024-03-10"))
    prorated_df = spans.prorate_months(df, "start", "end", YEAR_HORIZON)
    assert_rows(
        prorated_df.select(
            "yearmonth", "covered_days", "full_weight", "half_weight", "daily_weight"
        ),
        [(202402, 28, 1, 0.5, 28 / 29), (202403, 10, 1, 1, 10 / 31)],
    )


def test_monthly_coverage_counts_extend_horizon_to_whole_months(spark):
    members = [
        (1, day("2024-07-01"), day("2024-07-01")),
        (2, day("2024-08-01"), day("2024-08-01")),
        (3, day("2024-10-31"), OPEN_END),
    ]
    horizon = Horizon.parse("2024-08-31/2024-10-01")
    df = create_local_dataframe(spark, members, SPANS_SCHEMA)
    counts_df = coverage.monthly_coverage_counts(
        df, ["key"], "start", "end", horizon
    ).drop("month_start")
    assert_rows(counts_df, [(202408, 1, 1, 1), (202409, 0, 0, 1), (202410, 1, 1, 0)])


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="before it starts"):
        Horizon.parse("2024-02-01/2024-01-01")
    with pytest.raises(ValueError, match="billing rules"):
        spans.prorate_months(
            create_spans_df(spark), "start", "end", YEAR_HORIZON, ["weekly"]
        )
