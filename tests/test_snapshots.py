"""Tests for resolving the latest record per key and detecting changes between deliveries."""

import pytest

from spanwise.operators.snapshots import (
    compare_deliveries,
    missing_from_latest,
    resolve_snapshots,
)
from spanwise.sources.tables import create_local_dataframe
from tests.support import assert_rows, day

REPORTS_SCHEMA = "key int, delivery date, value string, priority int"
MARCH = day("2024-03-01")
APRIL = day("2024-04-01")
MAY = day("2024-05-01")


def test_keeps_entire_latest_record_and_ranks_null_dates_last(spark):
    records = [
        (1, MARCH, "b", 1),
        (1, APRIL, None, None),
        (1, None, "z", 9),
        (None, None, "a", 1),
    ]
    resolved = resolve_snapshots(
        create_local_dataframe(spark, records, REPORTS_SCHEMA), ["key"], "delivery"
    )
    assert_rows(resolved, [records[1], records[3]])


@pytest.mark.parametrize(("tie_break", "winner"), [(["priority"], "a"), ([], "b")])
def test_tie_breaking_is_independent_of_row_order(spark, tie_break, winner):
    tied_records = [(1, MAY, "a", 2), (1, MAY, "b", 1)]
    for records in (tied_records, tied_records[::-1]):
        df = create_local_dataframe(spark, records, REPORTS_SCHEMA)
        resolved = resolve_snapshots(df, ["key"], "delivery", tie_break)
        assert_rows(resolved.select("value"), [(winner,)])


def test_key_absent_from_one_delivery_is_dropped_then_added_but_not_missing(spark):
    records = [(1, MARCH, "a"), (1, MAY, "a"), (2, MARCH, "a"), (2, APRIL, None)]
    df = create_local_dataframe(spark, records, "key int, delivery date, value string")
    changes = compare_deliveries(df, ["key"], "delivery")
    assert_rows(
        changes.select("key", "delivery", "change_kind", "old.value", "new.value"),
        [
            (1, APRIL, "dropped", "a", None),
            (1, MAY, "added", None, "a"),
            (2, APRIL, "changed", "a", None),
            (2, MAY, "dropped", None, None),
        ],
    )
    assert_rows(missing_from_latest(df, ["key"], "delivery"), [(2, APRIL, None, MAY)])


def test_map_column_is_preserved_and_used_as_final_tiebreaker(spark):
    records = [
        (1, MARCH, {"n": 9}),
        (1, MAY, {"n": 2}),
        (1, MAY, {"n": 1}),
        (2, None, None),
    ]
    df = create_local_dataframe(
        spark, records, "key int, delivery date, tags map<string, int>"
    )
    resolved = resolve_snapshots(df, ["key"], "delivery")
    assert_rows(
        resolved.select("key", "delivery", "tags.n"), [(1, MAY, 2), (2, None, None)]
    )
