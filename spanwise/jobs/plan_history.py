"""Jobs that maintain the SCD Type 2 customer plan history and use it to attribute revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, when, year

from spanwise.functions.columns import all_not_null
from spanwise.functions.dates import OPEN_END
from spanwise.jobs.incremental import (
    append_new_rows,
    partition_table,
    filter_new_rows,
    quarantine,
    recompute_table,
    read_candidate_rows,
)
from spanwise.operators.bitemporal import bitemporal_history
from spanwise.operators.changes import (
    apply_changes,
    history_entries,
    rebuild_history,
    screen_changes,
)
from spanwise.operators.dimensions import (
    current_versions,
    point_in_time_join,
    to_half_open,
    versions_as_of,
)
from spanwise.operators.joins import as_of_join
from spanwise.operators.timelines import (
    Bounds,
    end_included,
    resolve_overlapping_versions,
)
from spanwise.sources import schemas
from spanwise.sources.names import CUSTOMER, PLAN
from spanwise.sources.store import Store, publish
from spanwise.sources.tables import Source, read_input

HISTORY = "history"
SEEN_CHANGES = "seen_changes"
QUARANTINED_ENTRIES = "quarantined_entries"
CURRENT_PLANS = "current_plans"
PLANS_AS_OF = "plans_as_of"
ATTRIBUTED = "attributed_revenue"
BITEMPORAL_PLANS = "plan_beliefs"


def plan_timeline(history: DataFrame) -> DataFrame:
    """Build a non-overlapping plan timeline per customer, ignoring versions with a null plan."""
    return resolve_overlapping_versions(
        history.where(isnotnull("plan_code")), CUSTOMER, PLAN
    )


def with_plan(df: DataFrame, history: DataFrame, date_col: str) -> DataFrame:
    """Add ``plan_code`` as of ``date_col``, or null. Expects at most one row per customer-day."""
    timeline = plan_timeline(history).select(*CUSTOMER, "since", *PLAN)
    return as_of_join(df, timeline, CUSTOMER, date_col, few_facts_per_key=True)


def apply_new_changes(
    store: Store,
    initial: DataFrame,
    changes: DataFrame,
    bounds: Bounds = "closed",
    skip_unchanged: bool = False,
    in_issue_order: bool = False,
) -> None:
    """Apply unprocessed changes to the stored ``history`` without committing.

    ``initial`` seeds the history if the table doesn't exist yet. Every change is recorded in
    ``seen_changes``, and rejected changes are also written to ``quarantine``.
    """
    store.pin(bounds=bounds)
    history = initial
    if HISTORY in store:
        history = read_candidate_rows(store, HISTORY, CUSTOMER, changes)
    new_changes = filter_new_rows(store, SEEN_CHANGES, changes.distinct(), "change_id")
    sequence_col = "change_id" if in_issue_order else None
    validated = store.append(
        SEEN_CHANGES,
        screen_changes(
            history, new_changes, CUSTOMER, PLAN, "effective_date", sequence_col
        ),
    )
    quarantine(store, validated.where(isnotnull("reason")))
    accepted = validated.where(isnull("reason"))

    def merge_changes(existing: DataFrame) -> DataFrame:
        return apply_changes(
            existing,
            accepted,
            CUSTOMER,
            PLAN,
            "effective_date",
            tie_break=["change_id"],
            skip_unchanged=skip_unchanged,
            bounds=bounds,
        )

    affected_keys = accepted.select(*CUSTOMER).distinct()
    recompute_table(
        store,
        HISTORY,
        CUSTOMER,
        affected_keys,
        merge_changes,
        year("valid_to"),
        initial,
    )


def apply_plan_changes(
    spark: SparkSession,
    history: Source,
    changes: Source,
    output: str,
    bounds: Bounds = "closed",
    skip_unchanged: bool = False,
) -> DataFrame:
    """Close current versions and insert new ones in the stored ``history`` in a single commit.

    The first run starts from the input history, converting its closed bounds if needed. Later runs
    continue from the stored table and never apply a ``change_id`` twice.
    """
    initial = read_input(spark, history, schemas.CUSTOMER_PLAN_HISTORY)
    store = Store(spark, output)
    apply_new_changes(
        store,
        initial if end_included(bounds) else to_half_open(initial),
        read_input(spark, changes, schemas.PLAN_CHANGES),
        bounds,
        skip_unchanged,
    )
    store.commit()
    return store.read(HISTORY)


def update_and_attribute(
    spark: SparkSession,
    history: Source,
    changes: Source,
    revenue: Source,
    output: str,
    as_of: date,
) -> DataFrame:
    """Apply plan changes, then overwrite ``attributed_revenue`` with events joined to their plans.

    ``current_plans`` and ``plans_as_of`` are snapshots of the input history before the changes.
    """
    initial = read_input(spark, history, schemas.CUSTOMER_PLAN_HISTORY)
    store = Store(spark, output)
    store.replace(CURRENT_PLANS, current_versions(initial).select(*CUSTOMER, *PLAN))
    store.replace(PLANS_AS_OF, versions_as_of(initial, as_of).select(*CUSTOMER, *PLAN))
    apply_new_changes(store, initial, read_input(spark, changes, schemas.PLAN_CHANGES))
    store.commit()
    events = read_input(spark, revenue, schemas.REVENUE_EVENTS)
    attributed = point_in_time_join(
        events, store.read(HISTORY), CUSTOMER, "occurred_at"
    ).select(*events.columns, col("plan_code").alias("plan_at_event_time"))
    return publish(attributed, output, ATTRIBUTED)


def rebuild_plan_history(
    spark: SparkSession, history: Source, changes: Source, output: str
) -> DataFrame:
    """Rebuild and compact ``history``, applying all changes including backdated ones.

    The changes are marked as seen, so ``apply_plan_changes`` can continue from the result. To
    backfill changes that it rejected, pass its ``history`` and ``seen_changes`` tables.
    """
    change_feed = read_input(spark, changes, schemas.PLAN_CHANGES)
    initial = read_input(spark, history, schemas.CUSTOMER_PLAN_HISTORY)
    entries = history_entries(
        initial, change_feed, CUSTOMER, PLAN, "effective_date", "change_id"
    )
    store = Store(spark, output)
    store.pin(bounds="closed")
    seen_changes = change_feed.distinct().withColumn(
        "reason", when(~all_not_null(change_feed.columns), "null_field")
    )
    append_new_rows(store, SEEN_CHANGES, seen_changes, "change_id")
    quarantine(store, entries.where(isnotnull("reason")), QUARANTINED_ENTRIES)
    store.replace(HISTORY, rebuild_history(entries, CUSTOMER, PLAN, "change_id"))
    partition_table(store, HISTORY, CUSTOMER, year("valid_to"))
    store.commit()
    return store.read(HISTORY)


def build_plan_beliefs(
    spark: SparkSession, history: Source, changes: Source, output: str, stored_on: date
) -> DataFrame:
    """Overwrite ``plan_beliefs`` with the bitemporal history of all plan versions.

    System time begins at the start of ``stored_on`` for history rows, and at the later of that and
    ``recorded_at`` for changes. A change is valid from its effective date onwards and takes
    precedence over a history row with the same start date.
    """
    initial = read_input(spark, history, schemas.CUSTOMER_PLAN_HISTORY)
    change_feed = read_input(spark, changes, schemas.PLAN_CHANGES).withColumns(
        {"valid_from": col("effective_date"), "valid_to": lit(OPEN_END)}
    )
    system_time = greatest("recorded_at", lit(stored_on).cast("timestamp_ntz"))
    versions = initial.unionByName(change_feed, allowMissingColumns=True).withColumn(
        "known", system_time
    )
    bitemporal_plans = bitemporal_history(
        versions, CUSTOMER, PLAN, "known", "change_id"
    )
    return publish(bitemporal_plans, output, BITEMPORAL_PLANS)
