"""Test queries on small synthetic inputs against hand-computed results.

Tables are written as text, with rows separated by semicolons or newlines. ``-`` is null, ``MM-DD``
is a date in 2024, ``MM-DD/HH:MM`` is a timestamp in 2024, and ``open`` is 9999-12-31.
"""

import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from spanwise.functions.dates import Horizon
from spanwise.plans import (
    attribution,
    history,
    ingest,
    membership,
    predictions,
    revenue,
    sessions,
    snapshots,
)
from spanwise.sources import schemas
from tests.awkward_tables import to_arrow_table
from tests.support import assert_rows


def expand_date_shorthand(text):
    return "9999-12-31" if text == "open" else re.sub(r"^(?=\d\d-)", "2024-", text)


PARSERS_BY_TYPE = {
    "date": lambda text: date.fromisoformat(expand_date_shorthand(text)),
    "timestamp_ntz": lambda text: datetime.fromisoformat(expand_date_shorthand(text)),
    "decimal": Decimal,
    "double": lambda text: float(Fraction(text)),
    "boolean": lambda text: text == "yes",
    "string": str,
    "int": int,
    "bigint": int,
}


def parse(text, dtypes):
    return [
        tuple(
            None if cell == "-" else PARSERS_BY_TYPE[dtype.partition("(")[0]](cell)
            for cell, dtype in zip(line.split(), dtypes, strict=True)
        )
        for line in re.split(r"[;\n]", text)
        if line.strip()
    ]


def days(start, end):
    return Horizon.parse(f"{expand_date_shorthand(start)}/{expand_date_shorthand(end)}")


def assert_rows_match_text(df, expected_text):
    assert_rows(df, parse(expected_text, [dtype for _, dtype in df.dtypes]))


@pytest.fixture
def given(spark, tmp_path):
    """Provide a helper that writes source tables and returns ``(spark, path)`` query arguments."""

    def write_tables(**tables):
        for name, text in tables.items():
            dtypes = [field.split()[1] for field in schemas.BY_TABLE[name].split(", ")]
            pq.write_table(
                to_arrow_table(name, parse(text, dtypes)), tmp_path / f"{name}.parquet"
            )
        return spark, str(tmp_path)

    return write_tables


# Member 1 renews the next day and later lapses; member 2 has a one-day gap. Other rows are invalid.
ENROLLMENTS = """
    1 01-01 01-10; 1 01-01 01-10; 1 01-05 01-06; 1 01-11 01-31; 1 03-01 open
    2 2023-12-20 01-09; 2 01-11 01-11
    3 01-09 01-08; 3 01-09 -; - 01-01 open"""


def test_coverage_gaps_and_continuous_enrollment(given):
    source = given(enrollments=ENROLLMENTS)
    assert_rows_match_text(
        membership.coverage_gaps(*source), "1 02-01 02-29 29 1; 2 01-10 01-10 1 0"
    )
    assert_rows_match_text(
        membership.continuous_enrollment(*source), "1 337 306 1 29; 2 10 9 2 355"
    )


def test_renewal_is_not_counted_as_enrollment_start_or_end(given):
    source = given(enrollments=ENROLLMENTS)
    result_df = membership.daily_enrolled_members(*source, days("01-09", "01-12"))
    assert_rows_match_text(
        result_df, "01-09 2 0 1; 01-10 1 0 0; 01-11 2 1 1; 01-12 1 0 0"
    )


def test_cohort_retention_includes_returning_members(given):
    source = given(enrollments=f"{ENROLLMENTS}; 4 01-31 02-01; 5 02-29 02-29")
    assert_rows_match_text(
        membership.enrollment_cohort_retention(*source, days("01-01", "03-31")),
        "202401 0 2 2 1; 202401 1 2 1 1/2; 202401 2 2 1 1/2; 202402 0 1 1 1; 202402 1 1 0 0",
    )


def test_reporting_periods_count_duplicate_spans_but_distinct_member_days(given):
    periods = "a pay 01-06 01-11; b pay 02-01 02-29; c pay 01-06 01-05"
    source = given(enrollments=ENROLLMENTS, reporting_periods=periods)
    result_df = membership.members_per_reporting_period(*source)
    assert_rows_match_text(result_df, "a pay 6 2 11; b pay 0 0 0; c pay 0 0 0")


def test_overlaps_exclude_duplicate_and_adjacent_spans(given):
    result_df = membership.overlapping_enrollments(
        *given(enrollments=f"{ENROLLMENTS}; 1 04-01 open")
    )
    assert_rows_match_text(
        result_df, "1 01-01 01-10 01-05 01-06 01-06; 1 03-01 open 04-01 open open"
    )


def test_reconciliation_uses_latest_reported_span(given):
    snapshot_rows = "02-01 1 01-01 01-05 -; 03-01 1 01-01 open -; 03-01 1 01-01 - -; 02-01 7 12-31 open -"
    source = given(enrollments=ENROLLMENTS, enrollment_snapshots=snapshot_rows)
    assert_rows_match_text(
        snapshots.reconcile_enrollments_with_snapshots(*source),
        "1 02-01 02-29 supplier 29; 2 01-01 01-09 own 9; 2 01-11 01-11 own 1; "
        "7 12-31 12-31 supplier 1",
    )


def test_revenue_outside_enrollment_at_coverage_boundaries(given):
    events = "1 1 01-31 5; 2 1 02-01 5; 2 1 02-01 5; 3 2 01-12 -; 4 9 01-01 5; 5 - 01-01 5; 6 1 - 5"
    source = given(enrollments=ENROLLMENTS, revenue_events=events)
    assert_rows_match_text(
        membership.revenue_outside_enrollment(*source),
        "2 1 02-01 5 01-31 03-01; 2 1 02-01 5 01-31 03-01; 3 2 01-12 - 01-11 -; 4 9 01-01 5 - -",
    )


def test_rolling_active_users_use_exact_7_and_30_day_windows(given):
    logins = "1 2023-12-03/23:59; 2 2023-12-26/00:00; 3 01-02/08:00; 3 01-02/09:00; - 01-01/08:00"
    result_df = sessions.rolling_active_users(
        *given(login_events=logins), days("01-01", "01-02")
    )
    assert_rows_match_text(result_df, "01-01 0 1 2; 01-02 1 1 2")


def test_leaderboard_ranks_ties_equally_and_reports_earliest_streak(given):
    logins = "1 01-01; 1 01-02; 1 01-04; 1 01-05; 2 01-02; 2 01-03; 2 01-03; 3 01-05; - 01-09"
    assert_rows_match_text(
        sessions.streak_leaderboard(*given(login_events=logins)),
        "1 4 2 2 01-01 2 1; 2 2 1 2 01-02 0 1; 3 1 1 1 01-05 1 3",
    )


def test_concurrent_sessions_are_end_inclusive_and_span_midnight(given):
    logins = "1 01-01/23:50; 1 01-02/00:20; 2 01-01/23:20; 2 01-01/23:50; 3 01-02/09:00"
    result_df = sessions.peak_concurrent_sessions(
        *given(login_events=logins), days("01-01", "01-03")
    )
    assert_rows_match_text(
        result_df, "01-01 2 01-01/23:50; 01-02 1 01-02/00:00; 01-03 0 -"
    )


def test_gap_equal_to_threshold_does_not_split_session(given):
    logins = (
        "1 01-01/08:00; 1 01-01/08:15; 1 01-01/09:15; 2 01-01/08:00; 2 01-01/08:00; 3 -"
    )
    assert_rows_match_text(
        sessions.session_threshold_sweep(*given(login_events=logins)),
        "5 4 3 0 0; 15 3 1 5 15; 30 3 1 5 15; 60 2 0 75/2 75; 120 2 0 75/2 75",
    )


def test_funnel_steps_require_strictly_increasing_timestamps(given):
    steps = [
        "1 other 01-01/23:50",
        "1 screen_open 01-02/00:00",
        "1 lookup 01-02/00:00",
        "1 basket_add 01-02/00:05",
        "1 lookup 01-02/00:10",
        "1 basket_add 01-02/00:40:01",
        "2 screen_open 01-01/08:00",
    ]
    source = given(staging_events=";".join(f"e {step} p 01-03" for step in steps))
    assert_rows_match_text(
        sessions.session_funnel(*source),
        """01-01 1 screen_open 2 2 1 5; 01-01 2 lookup 2 1 1/2 20
           01-01 3 basket_add 2 0 0 -;  01-01 4 form_sent 2 0 - -
           01-02 1 screen_open 1 0 0 -; 01-02 2 lookup 1 0 - -
           01-02 3 basket_add 1 0 - -;  01-02 4 form_sent 1 0 - -""",
    )


# The second delivery truncates member 1's span to January and omits member 2's open-ended span.
DELIVERIES = """
    02-01 1 01-01 open OAK; 02-01 2 02-29 open ELM
    03-01 1 01-01 01-31 OAK; 03-01 1 01-01 - ZED; 03-01 1 01-20 01-20 ELM; - 3 01-01 open OAK"""
RATES = "OAK 01-01 open 31; OAK 02-11 open 58; ELM 01-01 02-29 62"


def test_member_counts_apply_corrections_and_retain_omitted_spans(given):
    source = given(enrollment_snapshots=DELIVERIES)
    assert_rows_match_text(
        snapshots.membership_as_known_by_delivery(*source, days("01-01", "02-29")),
        "02-01 202401 1 -; 02-01 202402 2 -; 03-01 202401 1 0; 03-01 202402 1 -1",
    )
    assert_rows_match_text(
        snapshots.delivery_completeness(*source), "02-01 2 2 - -; 03-01 2 0 1 1/2"
    )


def test_billing_corrections_post_only_the_delta(given):
    source = given(enrollment_snapshots=DELIVERIES, plan_rates=RATES)
    assert_rows_match_text(
        snapshots.bill_deliveries_with_corrections(*source),
        """02-01 1 202401 OAK 31 31; 02-01 1 202402 OAK 31 31; 02-01 2 202402 ELM 62 62
           03-01 1 202401 ELM 62 31; 03-01 1 202402 - 0 -31""",
    )


def test_poll_audit_counts_new_replayed_edited_and_late_rows(given):
    source = given(staging_events="""
        a 1 tap 01-01/07:00 x 01-01/08:00; a 1 tap 01-01/07:00 x 01-01/08:00
        b - tap 01-01/07:00 x 01-01/08:00; a 1 tap 01-01/07:00 x 01-02/08:00
        a 1 tap 01-01/07:00 y 01-02/08:00; b 1 tap 01-01/08:00 x 01-02/08:00""")
    assert_rows_match_text(
        ingest.poll_load_audit(*source),
        "01-01/08:00 3 1 1 1 0 0; 01-02/08:00 3 0 2 1 1 1",
    )
    assert_rows_match_text(
        ingest.event_lateness_sweep(*source, [1, 24, 25]),
        "1 3 2 2/3; 24 3 1 1/3; 25 3 0 0",
    )


def test_separator_audit_detects_hash_collisions(spark, tmp_path):
    first_ts = datetime(2024, 1, 1)
    second_ts = datetime(2024, 1, 2)
    events = [
        ("a", 1, "tap", first_ts, f"{second_ts}|p"),
        ("a", 1, f"tap|{first_ts}", second_ts, "p"),
        ("a|b", 1, "tap", first_ts, "p"),
        ("a", 1, "tap", first_ts, "p"),
        ("a|b", None, "tap", first_ts, "p"),
    ]
    staged_rows = [
        (*event, polled_at) for event in events for polled_at in (first_ts, second_ts)
    ]
    pq.write_table(
        to_arrow_table("staging_events", staged_rows),
        tmp_path / "staging_events.parquet",
    )
    result_df = ingest.hash_separator_audit(spark, str(tmp_path)).drop("event_hash")
    assert_rows(result_df, [(*events[0], 2), (*events[1], 2), (*events[2], 1)])


def test_history_audit_counts_each_violation_type(given):
    versions = """
        1 OAK 01-01 01-31 no; 1 ELM 02-01 open yes
        2 OAK 01-01 02-01 no; 2 ELM 02-01 02-10 no; 2 OAK 02-12 open no
        3 OAK 01-01 open yes; 3 OAK 01-01 open yes; 3 - 03-01 02-29 no; - OAK 01-01 01-02 no"""
    assert_rows_match_text(
        history.audit_plan_history(*given(customer_plan_history=versions)),
        """2 overlap 2; 2 gap 1; 2 wrong_flag 1
           3 overlap 2; 3 several_current 2; 3 empty 1; 3 null_field 1; - null_field 1""",
    )


def test_missing_days_are_zero_filled_and_reported_as_outages(given):
    source = given(
        daily_revenue="N 01-01 2; N 01-01 2; N 01-02 -; N 01-03 0; n 01-09 1"
    )
    assert_rows_match_text(
        revenue.fill_missing_revenue_days(*source),
        "N 01-01 4 no - -; N 01-02 0 yes -4 -; N 01-03 0 no 0 -; n 01-09 1 no - -",
    )
    assert_rows_match_text(
        revenue.revenue_reporting_outages(*source), "N 01-02 01-02 1"
    )


# Customer 1 switches to ELM, 2 stays on OAK, 3 churns, and 4 never has a plan.
PLANS = """
    1 OAK 01-01 02-09 no; 1 ELM 02-10 open yes; 2 OAK 01-21 open yes; 2 OAK 01-21 open yes
    3 OAK 01-01 01-31 no; 4 - 01-01 open yes"""


def test_plan_mix_counts_churned_customers_only_in_denominator(given):
    source = given(customer_plan_history=f"{PLANS}; 5 OAK 01-31 open yes")
    assert_rows_match_text(
        predictions.project_plan_mix(*source, days("01-31", "02-29"), 2),
        "0 OAK 2; 0 ELM 1; 1 OAK 1; 1 ELM 3/2; 2 OAK 1/2; 2 ELM 7/4",
    )


def test_plan_transitions_are_counted_across_gaps(given):
    source = given(
        customer_plan_history=f"{PLANS}; 3 ELM 02-20 open yes; 3 FIR 02-05 02-04 no"
    )
    assert_rows_match_text(history.plan_transitions(*source), "202402 OAK ELM 2 2 45")


def test_recurring_revenue_reports_all_four_movement_types(given):
    source = given(customer_plan_history=PLANS, plan_rates=RATES)
    assert_rows_match_text(
        attribution.recurring_revenue_movements(*source, days("01-01", "02-29")),
        "202401 joined 3 93; 202402 left 1 -31; 202402 changed_plan 1 31; "
        "202402 changed_price 1 27",
    )


def test_prorated_billing_uses_effective_plan_and_rate_per_day(given):
    enrollments = "1 01-30 01-31; 1 01-31 01-31; 2 02-10 02-12; 3 02-01 02-05"
    source = given(
        enrollments=enrollments, customer_plan_history=PLANS, plan_rates=RATES
    )
    assert_rows_match_text(
        membership.prorated_plan_billing(*source),
        "1 202401 OAK 2 2; 2 202402 OAK 3 5.07",
    )


def test_refund_reopens_bill_until_repaid(given):
    source = given(
        enrollments="1 01-15 02-05; 2 01-25 01-25; 4 01-01 01-31",
        customer_plan_history=PLANS,
        plan_rates=RATES,
        revenue_events="1 1 2023-12-31 99; 2 1 01-20 31; 3 1 02-02 -1; 4 1 03-01 11; 5 2 01-02 50",
    )
    assert_rows_match_text(
        membership.settle_bills_oldest_first(*source),
        "1 202401 01-15 31 31 03-01; 1 202402 02-01 31 10 -; 2 202401 01-25 31 31 01-25",
    )


def test_late_arriving_change_restates_revenue_before_recorded_date(given):
    source = given(
        customer_plan_history=PLANS,
        plan_changes="1 2 ASH 01-21 01-25/23:59; 2 3 FIR 02-01 02-09; 3 1 - 01-01 12-01",
        revenue_events="1 2 01-24 5; 2 2 01-25 5; 3 3 02-01 5; 4 1 01-05 5; 5 - 01-24 5",
    )
    assert_rows_match_text(
        attribution.restated_revenue(*source), "1 2 01-24 5 OAK ASH; 3 3 02-01 5 - FIR"
    )


def test_reverted_change_creates_new_bitemporal_row(given):
    source = given(
        customer_plan_history="1 OAK 01-01 open yes",
        plan_changes="1 1 ELM 10-01 09-20/08:00; 2 1 OAK 10-01 09-21/08:00; 3 1 OAK 11-01 09-22",
    )
    bitemporal_df = history.bitemporal_plan_history(*source)
    assert_rows_match_text(
        bitemporal_df.withColumn(
            "known_to", bitemporal_df["known_to"].cast("timestamp_ntz")
        ),
        """1 OAK 01-01 open 09-14 09-20/08:00;        1 OAK 01-01 open 09-21/08:00 open
           1 OAK 01-01 09-30 09-20/08:00 09-21/08:00; 1 ELM 10-01 open 09-20/08:00 09-21/08:00""",
    )


POLLS = """
    1 02-09/08:00 trial N a; 1 02-09/12:00 active N b; 1 03-01/08:00 active N b
    1 03-02/08:00 - N -; 9 12-31/23:00 trial N a"""


def test_revenue_is_attributed_to_test_arm_as_of_end_of_day(given):
    events = "1 1 02-08 5; 2 1 02-09 7; 3 1 03-01 -2; 4 1 03-02 5; 5 1 02-10 -"
    result_df = attribution.revenue_by_test_arm(
        *given(profile_polls=POLLS, revenue_events=events)
    )
    assert_rows_match_text(result_df, "a 2 0 0 0 0; b 1 1 2 5 5")


def test_plan_and_status_change_independently(given):
    assert_rows_match_text(
        history.plan_status_timeline(
            *given(customer_plan_history=PLANS, profile_polls=POLLS)
        ),
        """1 OAK - 01-01 02-08; 1 OAK active 02-09 02-09; 1 ELM active 02-10 03-01
           1 ELM - 03-02 12-31; 2 OAK - 01-21 12-31; 3 OAK - 01-01 01-31; 9 - trial 12-31 12-31""",
    )


def test_same_day_changes_create_separate_versions(given):
    versions_df = history.profile_history_by_instant(*given(profile_polls=POLLS))
    assert_rows_match_text(
        versions_df.withColumn(
            "valid_to", versions_df["valid_to"].cast("timestamp_ntz")
        ),
        """1 trial N a 02-09/08:00 02-09/12:00 no; 1 active N b 02-09/12:00 03-02/08:00 no
           1 - N - 03-02/08:00 open yes; 9 trial N a 12-31/23:00 open yes""",
    )


def test_each_feed_updates_only_its_own_columns(given):
    source = given(
        customer_plan_history="1 OAK 01-01 open yes",
        plan_changes="1 1 OAK 09-16 09-16; 2 1 ELM 10-01 10-01; 3 1 FIR 2023-01-01 10-02",
        profile_polls="1 09-14/23:59 old N -; 1 09-20 trial N a; 1 10-01 active N -; 2 10-01 - - -",
    )
    assert_rows_match_text(
        history.maintain_dimension_from_two_feeds(*source),
        """1 OAK - - - 01-01 09-19 no; 1 OAK trial N a 09-20 09-30 no
           1 ELM trial N a 10-01 09-30 no; 1 ELM active N - 10-01 open yes
           2 - - - - 10-01 open yes""",
    )
