"""Tests for incremental jobs with late-arriving batches, replays and failures."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanwise.functions.dates import OPEN_END, Horizon
from spanwise.jobs import plan_history, snapshots
from spanwise.jobs.customer_dimension import update_customer_dimension
from spanwise.jobs.event_log import load_polls
from spanwise.jobs.incremental import QUARANTINE, split_into_batches
from spanwise.jobs.latest_events import merge_latest_events
from spanwise.jobs.ledger import bill_deliveries
from spanwise.jobs.membership import bill_months
from spanwise.jobs.profiles import fold_profile_polls
from spanwise.jobs.roster_files import load_roster_lines
from spanwise.jobs.sessions import SESSIONS, fold_events, update_sessions
from spanwise.operators.islands import SESSION_GAP
from spanwise.plans import (
    attribution_sql,
    history_sql,
    ingest_sql,
    sessions_sql,
    snapshots_sql,
)
from spanwise.plans.calendar import BILLED_HALF_YEAR, PLAN_LOOKUP_DATE
from spanwise.sources import schemas
from spanwise.sources.store import Store
from spanwise.sources.tables import load, create_local_dataframe, table_path
from tests.support import assert_rows, assert_same_table, at, day, rows


def run_and_fail_before_commit(job, *args):
    """Run a job and simulate a failure after all its writes but before the commit."""

    def failing_commit(store):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "commit", failing_commit)
        job(*args)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(load_polls, ingest_sql.INGEST_EVENT_POLLS, id="log"),
        pytest.param(merge_latest_events, ingest_sql.UPSERT_LATEST_EVENTS, id="latest"),
        pytest.param(
            update_sessions, sessions_sql.UPDATE_SESSIONS_FROM_POLLS, id="sessions"
        ),
    ],
)
def test_polls_are_applied_once_after_failure_and_replay(
    spark, awkward, output, job, statement
):
    staged = load(spark, awkward.path, "staging_events")
    first, second, third = split_into_batches(staged, "polled_at", 7)
    job(spark, first, output)
    job(spark, second, output)
    run_and_fail_before_commit(job, spark, third, output)
    assert Store(spark, output).version == 2
    job(spark, third, output)
    assert_same_table(job(spark, first, output), awkward.sql(statement))
    assert Store(spark, output).version == 3


@pytest.mark.usefixtures("as_if_large")
def test_merge_handles_out_of_order_replayed_and_partial_deliveries(
    spark, awkward, output
):
    deliveries = load(spark, awkward.path, "enrollment_snapshots")
    older, newer = split_into_batches(deliveries, "file_received_date", 3)
    is_oak = col("plan_code").eqNullSafe("OAK")
    for batch in (newer, older.where(is_oak), older.where(~is_oak), newer):
        merged = snapshots.merge_deliveries(spark, batch, output)
    assert_same_table(merged, awkward.sql(snapshots_sql.UPSERT_SNAPSHOT_DELIVERIES))
    missing_key_count = (
        deliveries.count() - snapshots.filter_keyed_reports(deliveries).count()
    )
    assert_rows(
        Store(spark, output).read(QUARANTINE).agg(F.sum("copies")),
        [(missing_key_count,)],
    )


def test_reloading_roster_lines_is_idempotent(spark, awkward, output):
    lines = load(spark, awkward.path, "enrollment_file_lines")
    load_roster_lines(spark, lines.where("line_no < 40"), output)
    loaded = load_roster_lines(spark, lines, output)
    assert_same_table(loaded, awkward.sql(snapshots_sql.LOAD_ENROLLMENT_FILES))


@pytest.mark.usefixtures("as_if_large")
def test_late_event_merges_sessions_and_rewrites_only_affected_month(spark, output):
    store = Store(spark, output)

    def merge_events(*timestamps):
        events = create_local_dataframe(
            spark, [(1, at(ts)) for ts in timestamps], "key int, at timestamp_ntz"
        )
        fold_events(store, events, ["key"], "at", SESSION_GAP)

    merge_events("2024-01-05 08:00", "2024-02-05 08:00")
    merge_events("2024-02-05 09:00", "2024-03-05 08:00")
    feb_partitions = {
        partition
        for partition in store.parts(SESSIONS)
        if partition.startswith("202402")
    }
    other_month_files = set(
        store.read(SESSIONS, store.parts(SESSIONS) - feb_partitions).inputFiles()
    )
    merge_events("2024-02-05 08:30")
    assert len(other_month_files) == 2 and other_month_files < set(
        store.read(SESSIONS).inputFiles()
    )
    merged_session = (1, at("2024-02-05 08:00"), at("2024-02-05 09:00"), 3)
    assert_rows(store.read(SESSIONS, feb_partitions), [merged_session])


def test_attribution_is_idempotent_across_restarts(spark, awkward, output):
    tables = ("customer_plan_history", "plan_changes", "revenue_events")
    input_paths = [table_path(awkward.path, name) for name in tables]
    args = (spark, *input_paths, output, PLAN_LOOKUP_DATE)
    run_and_fail_before_commit(plan_history.update_and_attribute, *args)
    for _ in range(2):
        plan_history.update_and_attribute(*args)
    store = Store(spark, output)
    for table, statement in {
        plan_history.CURRENT_PLANS: history_sql.CURRENT_PLANS,
        plan_history.PLANS_AS_OF: history_sql.PLANS_AS_OF_DATE,
        plan_history.HISTORY: history_sql.APPLY_PLAN_CHANGES,
        plan_history.ATTRIBUTED: attribution_sql.UPDATE_HISTORY_AND_ATTRIBUTE_REVENUE,
    }.items():
        assert_same_table(store.read(table), awkward.sql(statement))
    rejected = rows(store.read(QUARANTINE).select("change_id", "reason"))
    assert len(rejected) == len(dict(rejected))
    assert set(dict(rejected).values()) == {"null_field", "back_dated"}


def test_in_place_rebuild_permanently_applies_rejected_change(spark, output):
    january, march, may, july = (day(f"2024-0{month}-01") for month in (1, 3, 5, 7))
    versions = [
        (1, "OAK", january, day("2024-04-30"), False),
        (1, "ELM", may, OPEN_END, True),
    ]
    null_plan_row = (2, None, may, OPEN_END, True)
    history = create_local_dataframe(
        spark, [*versions, null_plan_row], schemas.CUSTOMER_PLAN_HISTORY
    )
    changes = [
        (1, 1, "ELM", march, at("2024-06-01")),
        (2, 1, "FIR", july, at("2024-07-01")),
    ]
    late_change, all_changes = (
        create_local_dataframe(spark, batch, schemas.PLAN_CHANGES)
        for batch in (changes[:1], changes)
    )

    assert_rows(
        plan_history.apply_plan_changes(spark, history, late_change, output),
        [*versions, null_plan_row],
    )
    plan_history.rebuild_plan_history(spark, f"{output}/history", all_changes, output)
    assert_rows(
        plan_history.apply_plan_changes(spark, history, all_changes, output),
        [
            (1, "OAK", january, day("2024-02-29"), False),
            (1, "ELM", march, day("2024-06-30"), False),
            (1, "FIR", july, OPEN_END, True),
        ],
    )
    quarantined = Store(spark, output).read(plan_history.QUARANTINED_ENTRIES)
    assert_rows(quarantined.select("customer_id", "reason"), [(2, "null_field")])


def test_adjustments_reconcile_billed_roster_with_final_roster(
    spark, awkward, output, tmp_path
):
    deliveries_path = table_path(awkward.path, "enrollment_snapshots")
    horizon = BILLED_HALF_YEAR
    for _ in range(2):
        adjustments = snapshots.adjust_billed_roster(
            spark, deliveries_path, output, horizon, horizon.last
        )
    assert_same_table(
        adjustments, awkward.sql(snapshots_sql.RETROACTIVE_ROSTER_ADJUSTMENTS)
    )
    final_roster = snapshots.build_roster(
        spark, deliveries_path, str(tmp_path / "final"), horizon
    )
    stored_roster = Store(spark, output).read(snapshots.ROSTER)
    assert_rows(stored_roster, rows(final_roster.select("member_id", "yearmonth")))


def test_rebilling_overwrites_only_requested_months(spark, output):
    start = day("2024-01-01")
    history = create_local_dataframe(
        spark, [(1, "OAK", start, OPEN_END, True)], schemas.CUSTOMER_PLAN_HISTORY
    )

    def run_billing(enrollment_end, price, date_range):
        enrollments = create_local_dataframe(
            spark, [(1, start, day(enrollment_end))], schemas.ENROLLMENTS
        )
        rates = create_local_dataframe(
            spark, [("OAK", start, OPEN_END, Decimal(price))], schemas.PLAN_RATES
        )
        return bill_months(
            spark, enrollments, history, rates, output, Horizon.parse(date_range)
        )

    run_billing("2024-03-31", 10, "2024-01-01/2024-03-31")
    corrected = run_billing("2024-02-10", 12, "2024-02-15/2024-03-15")
    assert_rows(
        corrected.select("yearmonth", "amount_usd"), [(202401, 10), (202402, 12)]
    )


def get_rewritten_rows(apply_change, spark, output, table):
    """Apply a change and return the rows it writes. The initial load must already be bucketed."""
    initial_store = Store(spark, output)
    assert (
        initial_store.version == 1
        and len(initial_store.parts(table)) >= initial_store.buckets[table] > 1
    )
    apply_change()
    initial_files = initial_store.read(table).inputFiles()
    new_files = [
        path
        for path in Store(spark, output).read(table).inputFiles()
        if path not in initial_files
    ]
    assert len({path.split("/")[-2].rpartition("_")[2] for path in new_files}) == 1
    return spark.read.parquet(*new_files)


@pytest.mark.usefixtures("as_if_large")
def test_single_plan_change_rewrites_only_its_bucket(spark, output):
    old_start = day("2020-01-01")
    new_start = day("2024-01-01")
    versions = [(n, "OAK", old_start, day("2023-12-31"), False) for n in range(400)]
    versions += [(n, "ELM", new_start, OPEN_END, True) for n in range(400)]
    history = create_local_dataframe(spark, versions, schemas.CUSTOMER_PLAN_HISTORY)

    def apply_changes(*changes):
        changes_df = create_local_dataframe(spark, changes, schemas.PLAN_CHANGES)
        return plan_history.apply_plan_changes(spark, history, changes_df, output)

    apply_changes()
    change = (1, 7, "FIR", day("2024-06-01"), at("2024-06-01"))
    rewritten = get_rewritten_rows(
        lambda: apply_changes(change), spark, output, plan_history.HISTORY
    )
    assert rewritten.count() < 130 and rewritten.where("plan_code = 'OAK'").isEmpty()
    assert_rows(
        rewritten.where("customer_id = 7").select("plan_code"), [("ELM",), ("FIR",)]
    )
    assert apply_changes().count() == 801


@pytest.mark.usefixtures("as_if_large")
def test_single_span_correction_rewrites_only_its_bucket(spark, output):
    def merge_delivery(received_date, member_ids, plan_code):
        records = [
            (day(received_date), n, day("2024-01-01"), OPEN_END, plan_code)
            for n in member_ids
        ]
        delivery = create_local_dataframe(spark, records, schemas.ENROLLMENT_SNAPSHOTS)
        snapshots.merge_deliveries(spark, delivery, output)

    merge_delivery("2024-02-01", range(400), "OAK")
    rewritten = get_rewritten_rows(
        lambda: merge_delivery("2024-03-01", [7], "ELM"),
        spark,
        output,
        snapshots.RESOLVED,
    )
    assert rewritten.count() < 130
    assert_rows(rewritten.where("plan_code = 'ELM'").select("member_id"), [(7,)])


@pytest.mark.usefixtures("as_if_large")
def test_single_profile_poll_rewrites_only_its_bucket(spark, output):
    def merge_poll(polled_at, customer_ids, status):
        profiles = [(n, at(polled_at), status, "North", None) for n in customer_ids]
        store = Store(spark, output)
        fold_profile_polls(
            store, create_local_dataframe(spark, profiles, schemas.PROFILE_POLLS)
        )
        store.commit()

    merge_poll("2024-01-01", range(400), "trial")
    rewritten = get_rewritten_rows(
        lambda: merge_poll("2024-02-01", [7], "active"),
        spark,
        output,
        plan_history.HISTORY,
    )
    assert rewritten.count() < 130


@pytest.mark.usefixtures("either_size")
def test_ledger_is_append_only_and_posts_each_delivery_once(spark, awkward, output):
    deliveries = load(spark, awkward.path, "enrollment_snapshots")
    billing_args = (output, table_path(awkward.path, "plan_rates"), Horizon.year(2024))
    older, newer = split_into_batches(deliveries, "file_received_date", 4)
    initial_files = bill_deliveries(spark, older, *billing_args).inputFiles()
    run_and_fail_before_commit(bill_deliveries, spark, newer, *billing_args)
    for batch in (newer, older, deliveries):
        ledger = bill_deliveries(spark, batch, *billing_args)
    assert Store(spark, output).version == 2 and set(initial_files) < set(
        ledger.inputFiles()
    )
    assert_same_table(
        ledger, awkward.sql(snapshots_sql.BILL_DELIVERIES_WITH_CORRECTIONS)
    )


@pytest.mark.parametrize("batch_size", [2, 4])
def test_billing_handles_lapses_reinstatements_and_unpriced_plans(
    spark, output, batch_size
):
    delivery_dates = [day(f"2024-02-0{n}") for n in range(1, 5)]
    start, end = day("2024-01-01"), day("2024-01-31")
    oak_span, absent = (end, "OAK"), None
    spans_by_member = {
        1: [oak_span, (None, "OAK"), absent, oak_span],
        2: [oak_span, (end, "ELM"), (end, "FIR"), (end, None)],
        3: [(end, None), oak_span, (day("2023-12-31"), "OAK"), absent],
        4: [oak_span, absent, oak_span, (end, "ASH")],
        None: [oak_span] * 4,
    }
    records = [
        (received_date, member_id, start, *span)
        for member_id, spans in spans_by_member.items()
        for received_date, span in zip(delivery_dates, spans, strict=True)
        if span
    ]
    prices = [
        (plan, start, end, usd) for plan, usd in (("OAK", 10), ("ELM", 10), ("ASH", 25))
    ]
    rates = create_local_dataframe(spark, prices, schemas.PLAN_RATES)
    deliveries = create_local_dataframe(
        spark, records * 2, schemas.ENROLLMENT_SNAPSHOTS
    )
    assert_rows(
        bill_deliveries(spark, deliveries.limit(0), output, rates, Horizon.year(2024)),
        [],
    )
    for batch in split_into_batches(deliveries, "file_received_date", batch_size):
        ledger = bill_deliveries(spark, batch, output, rates, Horizon.year(2024))
    assert_rows(
        ledger,
        [
            (delivery_dates[0], 1, 202401, "OAK", 10, 10),
            (delivery_dates[1], 1, 202401, None, 0, -10),
            (delivery_dates[3], 1, 202401, "OAK", 10, 10),
            (delivery_dates[0], 2, 202401, "OAK", 10, 10),
            (delivery_dates[2], 2, 202401, "FIR", 0, -10),
            (delivery_dates[1], 3, 202401, "OAK", 10, 10),
            (delivery_dates[2], 3, 202401, None, 0, -10),
            (delivery_dates[0], 4, 202401, "OAK", 10, 10),
            (delivery_dates[3], 4, 202401, "ASH", 25, 15),
        ],
    )


def test_two_feed_dimension_update_is_idempotent_across_restarts(
    spark, awkward, output
):
    tables = ("customer_plan_history", "plan_changes", "profile_polls")
    args = (spark, *[table_path(awkward.path, name) for name in tables], output)
    run_and_fail_before_commit(update_customer_dimension, *args, day("2024-09-15"))
    for _ in range(2):
        dimension = update_customer_dimension(*args, day("2024-09-15"))
    assert_same_table(
        dimension, awkward.sql(history_sql.MAINTAIN_DIMENSION_FROM_TWO_FEEDS)
    )
    reasons = Store(spark, output).read("quarantined_plans").select("reason").distinct()
    assert_rows(reasons, [("null_field",), ("back_dated",)])
