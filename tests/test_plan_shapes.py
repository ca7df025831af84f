"""Tests for physical plan properties that don't affect results but matter at scale."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, rand, sequence, when

from spanwise.functions.dates import Horizon
from spanwise.jobs.event_log import DELIMITED_KEY, load_polls, aggregate_new_events
from spanwise.jobs.incremental import QUARANTINE, filter_new_rows
from spanwise.jobs.ledger import LEDGER, bill_deliveries
from spanwise.jobs.snapshots import resolved_spans
from spanwise.operators.lookups import broadcast_if_small
from spanwise.operators.spans import expand_months
from spanwise.operators.windows import share_of_total
from spanwise.plans import attribution, history, membership, revenue, sessions
from spanwise.settings import MAX_BROADCAST_BYTES
from spanwise.sources import schemas
from spanwise.sources.store import Store
from spanwise.sources.tables import load, create_local_dataframe, table_path
from tests.support import at, configured

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_month_expansion_has_no_join_or_shuffle(spark, sample, plan_of):
    spans = load(spark, sample.path, "enrollments")
    plan = plan_of(
        expand_months(spans, ["member_id"], *spans.columns[1:], Horizon.year(2024))
    )
    assert count_shuffles(plan) == 0 and "Join" not in plan


def test_snapshots_are_partially_aggregated_before_single_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(resolved_spans(load(spark, sample.path, "enrollment_snapshots")))
    assert count_shuffles(plan) == 1 and "partial" in plan.split("Exchange")[1].lower()


@pytest.mark.parametrize(
    "query",
    [
        sessions.label_login_sessions,
        history.profile_status_runs,
        revenue.customer_running_revenue,
    ],
)
def test_chained_windows_share_one_shuffle_and_sort(spark, sample, plan_of, query):
    plan = plan_of(query(spark, sample.path))
    assert count_shuffles(plan) == 1 and plan.count("Sort [") == 1


def test_date_predicate_is_pushed_down_to_scan(spark, sample, plan_of):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = plan_of(history.plans_as_of_date(spark, sample.path))
    assert "LessThanOrEqual(valid_from,2024-03-15)" in plan and "is_current" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_small_batch_prunes_log_partitions_and_avoids_shuffle(spark, output, plan_of):
    events = [
        ("a", 1, "tap", at(f"2024-09-0{n} 08:00"), "{}", at("2024-09-03"))
        for n in (1, 2)
    ]
    load_polls(
        spark, create_local_dataframe(spark, events, schemas.STAGING_EVENTS), output
    )
    batch = DELIMITED_KEY.hashed(
        create_local_dataframe(spark, events[1:], schemas.STAGING_EVENTS)
    )
    new_events = aggregate_new_events(
        Store(spark, output), batch, DELIMITED_KEY, lambda df: df
    )
    assert count_shuffles(plan_of(new_events)) == 0
    assert [path.split("/")[-2] for path in new_events.inputFiles()] == [
        "_part=2024-09-02"
    ]


@pytest.mark.usefixtures("either_size")
def test_event_log_and_large_batch_are_not_broadcast(spark, output, plan_of):
    def create_poll(event_count):
        event = ("a", 1, "tap", at("2024-09-02 08:00"), "{}", at("2024-09-03"))
        event_ids = sequence(lit(1), lit(event_count)).cast("array<string>")
        template_df = create_local_dataframe(spark, [event], schemas.STAGING_EVENTS)
        return template_df.withColumn("event_id", explode(event_ids))

    load_polls(spark, create_poll(100), output)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        batch = DELIMITED_KEY.hashed(create_poll(30_000))
        new_events = aggregate_new_events(
            Store(spark, output), batch, DELIMITED_KEY, lambda df: df
        )
        assert new_events.toArrow().num_rows == 29_900
        assert "Broadcast" not in plan_of(new_events)


def test_replay_detection_does_not_broadcast_quarantine(spark, output, plan_of):
    invalid_events = [
        ("a", None, "tap", at("2024-09-02 08:00"), "{}", at("2024-09-03"))
    ]
    load_polls(
        spark,
        create_local_dataframe(spark, invalid_events, schemas.STAGING_EVENTS),
        output,
    )
    store = Store(spark, output)
    new_rows = filter_new_rows(store, QUARANTINE, store.read(QUARANTINE), "row_hash")
    assert new_rows.toArrow().num_rows == 0
    assert "Broadcast" not in plan_of(new_rows)


def test_billing_shuffles_spans_before_exploding_months(
    spark, sample, output, plan_of, monkeypatch
):
    def spy(store, table, df, original=Store.append):
        plans[table] = plan_of(df)
        return original(store, table, df)

    plans = {}
    monkeypatch.setattr(Store, "append", spy)
    deliveries_path, rates_path = (
        table_path(sample.path, t) for t in ("enrollment_snapshots", "plan_rates")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 5}):
        bill_deliveries(spark, deliveries_path, output, rates_path, Horizon.year(2024))
    plan_without_rates = plans[LEDGER].partition("BroadcastExchange")[0]
    months_plan, _, spans_plan = plan_without_rates.rpartition("Generate explode")
    assert (
        count_shuffles(spans_plan),
        count_shuffles(months_plan),
        months_plan.count("Sort ["),
    ) == (2, 0, 1)
    assert re.search(
        r"hashpartitioning\(member_id#\w+, 5\), REPARTITION_BY_NUM", spans_plan
    )


@pytest.mark.parametrize(
    "query",
    [
        membership.members_per_reporting_period,
        membership.enrollment_plan_overlaps,
        attribution.attribute_revenue_once,
        attribution.month_end_recurring_revenue,
        sessions.rolling_active_users,
    ],
)
def test_temporal_joins_avoid_nested_loops_and_python_udfs(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample.path))
    assert not re.search("NestedLoop|Cartesian|EvalPython|InPandas", plan)


def test_share_of_total_uses_skew_join_for_hot_key(spark, plan_of):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), rand(1).alias("value")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, NO_AUTO_BROADCAST_CONF | skew_join_conf):
        shares = share_of_total(skewed, ["key"], "value")
        shares.toArrow()
        assert "skew=true" in plan_of(shares)


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, plan_of):
    with configured(spark, NO_AUTO_BROADCAST_CONF | {MAX_BROADCAST_BYTES.name: 1000}):
        for length, expect_broadcast in ((1, True), (500, False)):
            lookup_df = spark.range(3).withColumn("text", lit("x" * length))
            plan = plan_of(spark.range(10).join(broadcast_if_small(lookup_df), "id"))
            assert ("BroadcastHashJoin" in plan) == expect_broadcast
