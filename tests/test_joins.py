"""Tests for temporal joins against brute-force reference implementations."""

import random
from datetime import datetime, time, timedelta

import pytest

from spanwise.functions.dates import OPEN_END
from spanwise.operators import ordered
from spanwise.operators.joins import as_of_join, overlap_join, point_in_interval_join
from spanwise.settings import MAX_BROADCAST_BYTES
from spanwise.sources.tables import create_local_dataframe
from tests.support import assert_rows, at, configured, day

JOIN_KEYS = [1, 1, 1, 1, 2, 3, None]


def generate_random_date(rng):
    return day("2024-01-01") + timedelta(rng.randrange(-5, 60))


def generate_random_spans(seed, count):
    rng = random.Random(seed)
    starts = [(rng.choice(JOIN_KEYS), generate_random_date(rng)) for _ in range(count)]
    spans = [
        (key, start, start + timedelta(rng.randint(-1, 6))) for key, start in starts
    ]
    edge_cases = [
        (1, generate_random_date(rng), OPEN_END),
        (1, None, OPEN_END),
        (9, *spans[0][1:]),
    ]
    return [*spans, *spans[:3], *edge_cases]


def filter_valid_spans(spans):
    return [span for span in spans if None not in span[1:] and span[1] <= span[2]]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("keyed", [True, False])
def test_overlap_join_returns_each_pair_once(spark, keyed):
    left_spans = generate_random_spans(1, 400)
    right_spans = generate_random_spans(2, 300)
    left = create_local_dataframe(spark, left_spans, "key int, a date, b date")
    right = create_local_dataframe(spark, right_spans, "key int, c date, d date")
    join_keys = ["key"] if keyed else []
    assert_rows(
        overlap_join(
            left, right.select(*join_keys, "c", "d"), ("a", "b"), ("c", "d"), join_keys
        ),
        [
            (left_key, a, b, c, d)
            for left_key, a, b in filter_valid_spans(left_spans)
            for right_key, c, d in filter_valid_spans(right_spans)
            if a <= d
            and c <= b
            and (not keyed or (left_key is not None and left_key == right_key))
        ],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("how", "end_included", "broadcast_bytes"),
    [("left", True, 0), ("inner", False, 10**6), ("left_anti", True, 10**6)],
)
def test_point_in_interval_join_matches_facts_by_date(
    spark, how, end_included, broadcast_bytes
):
    rng = random.Random(3)
    spans = generate_random_spans(4, 40)
    facts = [
        (rng.choice(JOIN_KEYS), datetime.combine(generate_random_date(rng), time(12)))
        for _ in range(90)
    ]
    facts += [(1, None), (1, at("1900-01-01")), (1, at("9000-01-01"))]
    expected = []
    for key, ts in facts:
        matches = [
            (key, ts, start, end)
            for span_key, start, end in filter_valid_spans(spans)
            if key is not None and key == span_key and ts and start <= ts.date() <= end
            if end_included or ts.date() < end
        ]
        unmatched = {
            "left": [(key, ts, None, None)],
            "inner": [],
            "left_anti": [(key, ts)],
        }
        expected += (
            (matches if how != "left_anti" else []) if matches else unmatched[how]
        )
    with configured(spark, {MAX_BROADCAST_BYTES.name: broadcast_bytes}):
        joined = point_in_interval_join(
            create_local_dataframe(spark, facts, "key int, moment timestamp_ntz"),
            create_local_dataframe(spark, spans, "key int, start date, end date"),
            ["key"],
            "moment",
            ("start", "end"),
            how,
            end_included,
        )
    assert_rows(joined, expected)


def test_timestamp_spans_are_compared_at_timestamp_precision(spark):
    nine_am, noon, five_pm = (
        at(f"2024-05-01 {time_of_day}") for time_of_day in ("09:00", "12:00", "17:00")
    )
    shifts = [(1, nine_am, noon), (1, noon, five_pm)]
    spans = create_local_dataframe(
        spark, shifts, "key int, start timestamp_ntz, end timestamp_ntz"
    )
    facts = create_local_dataframe(
        spark, [(1, noon), (1, five_pm)], "key int, moment timestamp_ntz"
    )
    joined = point_in_interval_join(
        facts, spans, ["key"], "moment", ("start", "end"), end_included=False
    )
    assert_rows(joined, [(1, noon, noon, five_pm)])


@pytest.mark.usefixtures("either_size")
def test_as_of_join_returns_latest_state_at_or_before_each_fact(spark):
    rng = random.Random(8)
    states = {
        (rng.choice(JOIN_KEYS), rng.randrange(10, 200)): rng.choice(["a", "b", None])
        for _ in range(30)
    }
    facts = [(rng.choice(JOIN_KEYS), rng.randrange(220)) for _ in range(200)]
    facts += [*states, *[(1, None)] * 50]

    def get_state_as_of(key, ts):
        if key is None or ts is None:
            return None
        change_times = [
            valid_from
            for state_key, valid_from in states
            if state_key == key and valid_from <= ts
        ]
        return states[key, max(change_times)] if change_times else None

    changes = [(*key, state) for key, state in states.items()]
    timeline = create_local_dataframe(
        spark, changes, "key int, since int, state string"
    )
    joined = as_of_join(
        create_local_dataframe(spark, facts, "key int, at int"), timeline, ["key"], "at"
    )
    assert_rows(joined, [(*fact, get_state_as_of(*fact)) for fact in facts])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("listable_keys", "sliced_rows"), [(4096, 3 * 101), (2, 3 * 101 + 2)]
)
def test_as_of_join_splits_skewed_int_keys_against_bigint_timeline(
    spark, monkeypatch, listable_keys, sliced_rows
):
    def spy(df, *args, original=ordered._with_places):
        sliced_row_counts.append(df.count())
        return original(df, *args)

    sliced_row_counts, start = [], day("2024-01-01")
    monkeypatch.setattr(ordered, "_with_places", spy)
    monkeypatch.setattr(ordered, "_MAX_LARGE_KEYS", listable_keys)
    facts = [(key, start + timedelta(n)) for key in (1, 2, 3) for n in range(100)] + [
        (4, start)
    ]
    states = [(key, start, key * 10) for key in (1, 2, 3, 4)]
    joined = as_of_join(
        create_local_dataframe(spark, facts, "key int, at date"),
        create_local_dataframe(spark, states, "key bigint, since date, value int"),
        ["key"],
        "at",
    )
    assert_rows(joined, [(key, fact_date, key * 10) for key, fact_date in facts])
    assert sliced_row_counts == [sliced_rows]
