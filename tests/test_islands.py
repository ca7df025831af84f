"""Boundary tests for sessionization, streaks, state runs and span merging."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest

from spanwise.functions.clock import MICROSECOND, MINUTE
from spanwise.functions.dates import OPEN_END
from spanwise.operators import islands
from spanwise.operators.capped_sessions import capped_sessions
from spanwise.operators.expiries import session_starts
from spanwise.settings import MAX_KEY_ROWS
from spanwise.sources.tables import create_local_dataframe
from tests.support import assert_rows, at, configured, day

EVENTS_SCHEMA = "key int, at timestamp_ntz"


def sessionize_sequentially(timestamps, gap, max_duration=timedelta.max):
    """Sessionize events one at a time and return (number, start, end, event count) tuples."""
    sessions = []
    for ts in sorted(timestamps):
        if (
            not sessions
            or ts - sessions[-1][-1] > gap
            or ts - sessions[-1][0] > max_duration
        ):
            sessions.append([])
        sessions[-1].append(ts)
    return [
        (n, session[0], session[-1], len(session))
        for n, session in enumerate(sessions, start=1)
    ]


def create_events_df(spark, timestamps_by_key):
    events = [
        (key, ts) for key, timestamps in timestamps_by_key.items() for ts in timestamps
    ]
    random.Random(0).shuffle(events)
    return create_local_dataframe(spark, events, EVENTS_SCHEMA)


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    # Daylight saving time starts in New York on this day, skipping from 02:00 to 03:00.
    first = at("2024-03-10 01:50")
    second = at("2024-03-10 02:20")
    third = at("2024-03-10 02:50:00.000001")
    events = create_events_df(spark, {1: [first, second, third, third, None]})
    assert_rows(
        islands.assign_sessions(events, ["key"], "at").drop("key"),
        [
            (first, None, 1, 1),
            (second, 30, 0, 1),
            (third, 1_800_000_001 / 6e7, 1, 2),
            (third, 0, 0, 2),
        ],
    )


@pytest.mark.parametrize(
    "gap", [timedelta(0), 250 * MICROSECOND, timedelta(seconds=90.5)], ids=str
)
def test_sessions_match_sequential_reference_for_any_gap(spark, gap):
    deltas = random.Random(1).choices(
        [timedelta(0), gap / 2, gap, gap + MICROSECOND], k=300
    )
    timestamps = list(accumulate(deltas, initial=at("1969-12-31 23:59:59.99")))
    sessions = islands.summarize_sessions(
        create_events_df(spark, {None: timestamps}), ["key"], "at", gap
    )
    assert_rows(
        sessions.drop("key", "duration_minutes"),
        sessionize_sequentially(timestamps, gap),
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("cap", [30 * MINUTE, 240 * MINUTE], ids=str)
def test_capped_sessions_match_sequential_reference(spark, cap):
    rng, gap = random.Random(2), 30 * MINUTE
    deltas_within_gap = [timedelta(0), MICROSECOND, 7 * MINUTE, gap, gap]
    deltas = {
        1: rng.choices(deltas_within_gap, k=250),
        2: [
            *rng.choices(deltas_within_gap, k=170),
            gap + MICROSECOND,
            *rng.choices(deltas_within_gap, k=170),
        ],
        3: [gap] * 256,
        4: [gap] * 8 + [MICROSECOND],
        5: [MICROSECOND] * 200,
    }
    timestamps = {
        key: list(accumulate(deltas[key], initial=at("2024-11-02 20:00")))
        for key in deltas
    }
    sessions = capped_sessions(
        create_events_df(spark, timestamps), ["key"], "at", cap, gap
    )
    assert_rows(
        sessions.drop("duration_minutes"),
        [
            (key, *session)
            for key in timestamps
            for session in sessionize_sequentially(timestamps[key], gap, cap)
        ],
    )


@pytest.mark.parametrize("max_key_rows", [10, 90, 100_000])
def test_session_starts_are_independent_of_max_key_rows(spark, max_key_rows):
    max_duration, gap, rng = 8, 5, random.Random(7)
    bursts = [
        list(accumulate(rng.choices([1, 2, gap], k=9 * n), initial=0))
        for n in range(12)
    ]
    bursts += [list(range(0, 300, step)) for step in range(1, gap + 1)]
    expected = []
    for burst_id, timestamps in enumerate(bursts):
        starts = accumulate(
            timestamps, lambda start, ts: ts if ts - start > max_duration else start
        )
        expected += [(burst_id, start) for start in set(starts)]
    events = [
        (burst_id, ts)
        for burst_id, timestamps in enumerate(bursts)
        for ts in timestamps
    ]
    df = create_local_dataframe(spark, events, "burst int, at bigint")
    with configured(spark, {MAX_KEY_ROWS.name: max_key_rows}):
        assert_rows(session_starts(df, ["burst"], max_duration, gap), expected)


def test_streaks_count_calendar_days_across_year_boundary(spark):
    timestamps = [
        "2023-12-31 00:00",
        "2024-01-01 23:59",
        "2024-01-01 23:59",
        "2024-01-03 00:00",
    ]
    assert_rows(
        islands.daily_streaks(
            create_events_df(spark, {1: map(at, timestamps)}), ["key"], "at"
        ).drop("key"),
        [
            (day("2023-12-31"), day("2024-01-01"), 2, 3),
            (day("2024-01-03"), day("2024-01-03"), 1, 1),
        ],
    )


def test_state_runs_treat_null_as_a_state_and_ignore_duplicates(spark):
    records = [(1, 1, None), (1, 2, None), (1, 2, None), (1, 3, "on"), (1, 4, None)]
    polls = create_local_dataframe(spark, records, "key int, step int, state string")
    assert_rows(
        islands.state_runs(polls, ["key"], "step", ["state"]).drop("key"),
        [(1, None, 1, 2, 2), (2, "on", 3, 3, 1), (3, None, 4, 4, 1)],
    )


def test_merges_nested_and_adjacent_spans_but_not_across_one_day_gap(spark):
    def may(day_of_month):
        return day(f"2024-05-{day_of_month:02d}")

    spans = [
        (may(1), may(10)),
        (may(2), may(3)),
        (may(11), may(12)),
        (may(13), may(12)),
    ]
    spans += [(may(14), OPEN_END), (OPEN_END, OPEN_END)]
    df = create_local_dataframe(
        spark, [(1, *span) for span in spans], "key int, start date, end date"
    )
    assert_rows(
        islands.merge_spans(df, ["key"], "start", "end"),
        [(1, may(1), may(12), 3), (1, may(14), OPEN_END, 2)],
    )
