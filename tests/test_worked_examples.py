"""Small worked examples of each use case, with results that can be verified by hand."""

from decimal import Decimal

from spanwise.functions.dates import OPEN_END, Horizon
from spanwise.jobs.event_log import LOG, ingest
from spanwise.jobs.revenue import report_revenue
from spanwise.jobs.snapshots import resolved_spans
from spanwise.operators.changes import apply_changes
from spanwise.operators.dimensions import (
    current_versions,
    point_in_time_join,
    versions_as_of,
)
from spanwise.operators.islands import summarize_sessions
from spanwise.operators.spans import expand_months
from spanwise.sources import schemas
from spanwise.sources.names import EVENT_FIELDS
from spanwise.sources.store import Store
from spanwise.sources.tables import create_local_dataframe
from tests.support import assert_rows, at, day


def test_resolves_corrected_dropped_and_new_spans(spark):
    snapshots = [
        (day("2024-02-01"), 1, day("2024-01-01"), OPEN_END, "GOLD"),
        (day("2024-05-01"), 1, day("2024-01-01"), OPEN_END, "GOLD"),
        (day("2024-08-01"), 1, day("2024-01-01"), day("2024-07-31"), "GOLD"),
        (day("2024-02-01"), 2, day("2023-06-01"), OPEN_END, "SILVER"),
        (day("2024-05-01"), 2, day("2023-06-01"), day("2024-04-15"), "SILVER"),
        (day("2024-08-01"), 3, day("2024-07-15"), OPEN_END, "BRONZE"),
    ]
    assert_rows(
        resolved_spans(
            create_local_dataframe(spark, snapshots, schemas.ENROLLMENT_SNAPSHOTS)
        ),
        [
            (*span, received_date)
            for received_date, *span in (snapshots[2], snapshots[4], snapshots[5])
        ],
    )


def test_expand_months_excludes_coverage_gaps(spark):
    spans = [
        (1, day("2024-01-15"), day("2024-04-15")),
        (1, day("2024-08-01"), day("2024-12-31")),
        (2, day("2024-03-01"), OPEN_END),
        (3, day("2024-06-15"), day("2024-06-20")),
    ]
    spans_df = create_local_dataframe(spark, spans, "member int, start date, end date")
    expected_months = {1: [1, 2, 3, 4, 8, 9, 10, 11, 12], 2: range(3, 13), 3: [6]}
    expanded_df = expand_months(
        spans_df, ["member"], "start", "end", Horizon.year(2024)
    )
    assert_rows(
        expanded_df.select("member", "yearmonth"),
        [
            (member, 202400 + month)
            for member in expected_months
            for month in expected_months[member]
        ],
    )
    assert_rows(
        expanded_df.where("member = 3"),
        [(3, 202406, day("2024-06-01"), day("2024-06-30"))],
    )


def test_ingest_deduplicates_events_across_polls(spark, output):
    events = [
        (
            "evt_001",
            42,
            "page_view",
            at("2024-09-01 10:00:00"),
            '{"path":"/home"}',
            None,
        ),
        (
            "evt_002",
            42,
            "click",
            at("2024-09-01 10:00:30"),
            '{"button":"signup"}',
            None,
        ),
        (
            "evt_003",
            17,
            "page_view",
            at("2024-09-01 10:01:00"),
            '{"path":"/pricing"}',
            None,
        ),
        ("evt_004", 17, "click", at("2024-09-01 10:01:20"), '{"button":"buy"}', None),
    ]
    poll_dfs = [
        create_local_dataframe(spark, rows, schemas.STAGING_EVENTS)
        for rows in (events[:3], events)
    ]
    assert [ingest(poll_df, output, EVENT_FIELDS) for poll_df in poll_dfs] == [3, 1]
    log_df = (
        Store(spark, output).read(LOG).dropna(subset=["event_hash", "first_seen_at"])
    )
    assert_rows(log_df.select(*poll_dfs[0].columns), events)


def test_inactivity_gap_starts_new_session(spark):
    def parse_time(time):
        return at(f"2024-09-01 {time}")

    login_times = {1: "09:00 09:15 09:35 11:50 12:05", 2: "10:00 10:08 10:22 10:45"}
    logins = [
        (user_id, parse_time(time))
        for user_id in login_times
        for time in login_times[user_id].split()
    ]
    events_df = create_local_dataframe(spark, logins, "user int, at timestamp_ntz")
    assert_rows(
        summarize_sessions(events_df, ["user"], "at"),
        [
            (1, 1, parse_time("09:00"), parse_time("09:35"), 3, 35.0),
            (1, 2, parse_time("11:50"), parse_time("12:05"), 2, 15.0),
            (2, 1, parse_time("10:00"), parse_time("10:45"), 4, 45.0),
        ],
    )


def test_scd2_lookup_update_and_point_in_time_join(spark):
    versions = [
        (1, "STARTER", day("2023-01-15"), day("2023-09-30"), False),
        (1, "PRO", day("2023-10-01"), day("2024-05-15"), False),
        (1, "ENTERPRISE", day("2024-05-16"), OPEN_END, True),
        (2, "PRO", day("2024-02-01"), OPEN_END, True),
    ]
    history_df = create_local_dataframe(spark, versions, schemas.CUSTOMER_PLAN_HISTORY)
    assert_rows(current_versions(history_df), versions[2:])
    assert_rows(
        versions_as_of(history_df, day("2024-03-15")), [versions[1], versions[3]]
    )

    upgrade = (2, "ENTERPRISE", day("2024-09-15"))
    changes_df = create_local_dataframe(
        spark, [upgrade], "customer_id bigint, plan_code string, effective date"
    )
    updated_df = apply_changes(
        history_df, changes_df, ["customer_id"], ["plan_code"], "effective"
    )
    closed_version = (*versions[3][:3], day("2024-09-14"), False)
    assert_rows(updated_df, [*versions[:3], closed_version, (*upgrade, OPEN_END, True)])

    expected = [
        (1, day("2023-06-01"), "STARTER"),
        (1, day("2024-01-15"), "PRO"),
        (1, day("2024-08-01"), "ENTERPRISE"),
        (2, day("2024-09-20"), "ENTERPRISE"),
    ]
    facts_df = create_local_dataframe(
        spark, [row[:2] for row in expected], "customer_id bigint, paid date"
    )
    joined_df = point_in_time_join(facts_df, updated_df, ["customer_id"], "paid")
    assert_rows(joined_df.select(*facts_df.columns, "plan_code"), expected)


def test_report_revenue_computes_window_metrics(spark, output):
    amounts = [900, 950, 1050, 1100, 1150, 1300, 1250]
    running_totals = [900, 1850, 2900, 4000, 5150, 6450, 7700]
    rolling_avgs = map(
        Decimal, ["900", "925", "966.67", "1033.33", "1100", "1183.33", "1233.33"]
    )
    ranks = [7, 6, 5, 4, 3, 1, 2]
    deltas = [None, 50, 100, 50, 50, 150, -50]
    daily_revenue = [
        ("EU", day(f"2024-09-0{n}"), Decimal(usd))
        for n, usd in enumerate(amounts, start=1)
    ]
    expected_metrics = zip(
        running_totals,
        rolling_avgs,
        ranks,
        ranks,
        ranks,
        [None, *amounts[:-1]],
        deltas,
        strict=True,
    )
    assert_rows(
        report_revenue(
            spark,
            create_local_dataframe(spark, daily_revenue, schemas.DAILY_REVENUE),
            output,
        ),
        [
            row + metrics
            for row, metrics in zip(daily_revenue, expected_metrics, strict=True)
        ],
    )
