"""Compare SCD Type 2 operators with per-change and per-day reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from spanwise.functions.dates import OPEN_END
from spanwise.operators import dimensions
from spanwise.operators.changes import apply_changes, screen_changes
from spanwise.sources.tables import create_local_dataframe
from tests.support import assert_rows, day

HISTORY_SCHEMA = (
    "key int, plan string, valid_from date, valid_to date, is_current boolean"
)
CHANGES_SCHEMA = "effective date, issue int, key int, plan string"


def march_date(day_number):
    return day("2024-03-01") + timedelta(day_number - 1)


def apply_changes_sequentially(history, changes, skip_unchanged, end_offset_days):
    for effective, _, key, plan in sorted(changes):
        current_rows = [row for row in history if row[0] == key and row[4]]
        if (
            skip_unchanged
            and current_rows
            and all(row[1] == plan for row in current_rows)
        ):
            continue
        expired_rows = [
            (*row[:3], effective - timedelta(end_offset_days), False)
            for row in current_rows
        ]
        history = [row for row in history if row not in current_rows]
        history += [*expired_rows, (key, plan, effective, OPEN_END, True)]
    return history


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    ("bounds", "skip_unchanged"), [("closed", False), ("half_open", True)]
)
def test_batch_apply_matches_sequential_apply(spark, bounds, skip_unchanged):
    choice = random.Random(4).choice
    keys = [0] * 30 + list(range(1, 60))
    flags = [True, False, None]
    history = [
        (
            choice(keys),
            choice(["A", "B", None]),
            march_date(choice([1, 5])),
            OPEN_END,
            choice(flags),
        )
        for _ in range(100)
    ]
    changes = [
        (march_date(choice([5, 6, 9])), seq, choice(keys), choice("AB"))
        for seq in range(220)
    ]
    result_df = apply_changes(
        create_local_dataframe(spark, history, HISTORY_SCHEMA),
        create_local_dataframe(spark, changes, CHANGES_SCHEMA),
        ["key"],
        ["plan"],
        "effective",
        ["issue"],
        skip_unchanged,
        bounds,
    )
    assert_rows(
        result_df,
        apply_changes_sequentially(
            history, changes, skip_unchanged, bounds == "closed"
        ),
    )


def test_screen_changes_reports_rejection_reason(spark):
    history_df = create_local_dataframe(
        spark, [(1, "A", march_date(5), OPEN_END, True)], HISTORY_SCHEMA
    )
    changes = [
        (march_date(4), 1, 1, "B"),
        (march_date(20), 2, 1, None),
        (march_date(9), 3, 1, "B"),
        (march_date(5), 4, 1, "C"),
    ]
    changes_df = create_local_dataframe(spark, changes, CHANGES_SCHEMA)
    for sequence_col, last_reason in ((None, None), ("issue", "back_dated")):
        screened_df = screen_changes(
            history_df, changes_df, ["key"], ["plan"], "effective", sequence_col
        )
        expected = [(1, "back_dated"), (2, "null_field"), (3, None), (4, last_reason)]
        assert_rows(screened_df.select("issue", "reason"), expected)


@pytest.mark.parametrize(
    ("effective", "message"), [(march_date(4), "back-dated"), (None, "has no")]
)
def test_invalid_change_raises_instead_of_corrupting_history(spark, effective, message):
    history_df = create_local_dataframe(
        spark, [(1, "A", march_date(5), OPEN_END, True)], HISTORY_SCHEMA
    )
    changes_df = create_local_dataframe(spark, [(effective, 1, 1, "B")], CHANGES_SCHEMA)
    with pytest.raises(PySparkException, match=message):
        apply_changes(history_df, changes_df, ["key"], ["plan"], "effective").collect()


def test_closed_and_half_open_bounds_agree_at_version_boundary(spark):
    versions = [
        (1, "A", march_date(1), march_date(9), False),
        (1, "B", march_date(10), OPEN_END, True),
    ]
    closed_df = create_local_dataframe(spark, versions, HISTORY_SCHEMA)
    for history_df, bounds in (
        (closed_df, "closed"),
        (dimensions.to_half_open(closed_df), "half_open"),
    ):
        for as_of, plan in ((march_date(9), "A"), (march_date(10), "B")):
            assert_rows(
                dimensions.versions_as_of(history_df, as_of, bounds).select("plan"),
                [(plan,)],
            )


def test_lookup_selects_latest_overlapping_version(spark):
    rng = random.Random(9)
    versions = [
        (0, "nested", march_date(n), march_date(140 - n), False) for n in range(1, 70)
    ]
    for key in range(1, 30):
        for start in rng.choices(range(100), k=3 * key):
            end = march_date(start + rng.choice([-1, 0, 1, 5, 40]))
            versions.append((key, rng.choice("ABC"), march_date(start), end, False))
    facts = [(key, march_date(n)) for key in range(31) for n in range(-1, 145)]
    expected = []
    for key, as_of in facts:
        matches = [
            (row[2], row[1])
            for row in versions
            if row[0] == key and row[2] <= as_of <= row[3]
        ]
        expected.append((key, as_of, *max(matches, default=(None, None)), len(matches)))
    result_df = dimensions.look_up_versions(
        create_local_dataframe(spark, facts, "key int, day date"),
        create_local_dataframe(spark, versions, HISTORY_SCHEMA),
        ["key"],
        ["plan"],
        "day",
    )
    assert_rows(result_df, expected)


def test_build_history_keeps_last_daily_observation_only_if_changed(spark):
    observations = [
        (1, 1, "A"),
        (2, 2, "B"),
        (2, 3, "A"),
        (4, 4, None),
        (6, 5, None),
        (8, 6, "A"),
    ]
    polls_df = create_local_dataframe(
        spark,
        [(march_date(n), seq, 1, plan) for n, seq, plan in observations],
        CHANGES_SCHEMA,
    )
    assert_rows(
        dimensions.build_history(
            polls_df, ["key"], ["plan"], "effective", tie_break=["issue"]
        ),
        [
            (1, "A", march_date(1), march_date(3), False),
            (1, None, march_date(4), march_date(7), False),
            (1, "A", march_date(8), OPEN_END, True),
        ],
    )


def test_untracked_columns_are_preserved_on_existing_versions(spark):
    start_date = day("2024-01-01")
    change_date = day("2024-03-01")
    schema = "key int, plan string, note string, valid_from date, valid_to date, is_current boolean"
    history_df = create_local_dataframe(
        spark, [(1, "OAK", "by phone", start_date, OPEN_END, True)], schema
    )
    changes_df = create_local_dataframe(
        spark, [(1, "ELM", change_date)], "key int, plan string, effective date"
    )
    assert_rows(
        apply_changes(history_df, changes_df, ["key"], ["plan"], "effective"),
        [
            (1, "OAK", "by phone", start_date, day("2024-02-29"), False),
            (1, "ELM", None, change_date, OPEN_END, True),
        ],
    )
