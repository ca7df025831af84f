"""Maintain a wide SCD Type 2 dimension from change feeds that each update a subset of columns."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, year

from spanwise.functions.hashing import fingerprint
from spanwise.jobs.incremental import (
    filter_new_rows,
    quarantine,
    recompute_table,
    read_candidate_rows,
)
from spanwise.operators.changes import screen_changes
from spanwise.operators.feeds import Feed, apply_feeds
from spanwise.sources import schemas
from spanwise.sources.names import CUSTOMER, PLAN, PROFILE
from spanwise.sources.store import Store
from spanwise.sources.tables import Source, read_input

DIMENSION = "dimension"


def apply_change_feeds(
    store: Store, initial_df: DataFrame, feeds: Sequence[Feed], keys: Sequence[str]
) -> None:
    """Apply new changes to the stored ``dimension``, without committing.

    ``initial_df`` seeds the dimension if it does not exist yet. Each feed's changes are recorded in
    ``seen_<name>``. Rejected changes are also written to ``quarantined_<name>`` with a reason.
    """
    valid_feeds = [
        replace(feed, changes=_get_valid_changes(store, initial_df, feed, keys))
        for feed in feeds
    ]
    affected_keys = reduce(
        DataFrame.union, [feed.changes.select(*keys) for feed in valid_feeds]
    ).distinct()

    def apply_updates(stored_df: DataFrame) -> DataFrame:
        return apply_feeds(stored_df, valid_feeds, keys)

    recompute_table(
        store,
        DIMENSION,
        keys,
        affected_keys,
        apply_updates,
        year("valid_to"),
        initial_df,
    )


def update_customer_dimension(
    spark: SparkSession,
    history: Source,
    changes: Source,
    polls: Source,
    output: str,
    since: date,
) -> DataFrame:
    """Update ``dimension`` with plan changes and with profile polls on or after ``since``.

    The first run seeds the dimension from the plan history, with null profile columns. Both feeds
    are written in a single commit, and previously applied changes are skipped.
    """
    initial_df = read_input(spark, history, schemas.CUSTOMER_PLAN_HISTORY).select(
        *CUSTOMER,
        *PLAN,
        *[lit(None).cast("string").alias(name) for name in PROFILE],
        "valid_from",
        "valid_to",
        "is_current",
    )
    plans = read_input(spark, changes, schemas.PLAN_CHANGES)
    profiles = read_input(spark, polls, schemas.PROFILE_POLLS)
    profiles = profiles.where(col("polled_at") >= lit(since).cast("timestamp_ntz"))
    feeds = [
        Feed("plans", plans, PLAN, "effective_date", ["change_id"], required=PLAN),
        Feed("profiles", profiles, PROFILE, "polled_at", ["polled_at"]),
    ]
    store = Store(spark, output)
    apply_change_feeds(store, initial_df, feeds, CUSTOMER)
    store.commit()
    return store.read(DIMENSION)


def _get_valid_changes(
    store: Store, initial_df: DataFrame, feed: Feed, keys: Sequence[str]
) -> DataFrame:
    history = initial_df
    seen_table = f"seen_{feed.name}"
    if DIMENSION in store:
        history = read_candidate_rows(store, DIMENSION, keys, feed.changes)
    hashed_df = feed.changes.distinct().withColumn(
        "change_hash", fingerprint(feed.changes.columns)
    )
    new_changes = filter_new_rows(store, seen_table, hashed_df, "change_hash")
    validated_df = screen_changes(
        history, new_changes, keys, feed.required, feed.effective
    )
    validated_df = store.append(seen_table, validated_df)
    quarantine(
        store, validated_df.where(isnotnull("reason")), f"quarantined_{feed.name}"
    )
    return validated_df.where(isnull("reason"))
