"""Jobs that process a supplier's enrollment snapshot deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    year,
)

from spanwise.functions.columns import all_not_null
from spanwise.functions.dates import Horizon
from spanwise.jobs.incremental import quarantine_nulls, recompute_table
from spanwise.operators.snapshots import resolve_snapshots
from spanwise.operators.spans import expand_months, monthly_coverage, filter_valid_spans
from spanwise.sources import schemas
from spanwise.sources.names import DELIVERY, MEMBER, SPAN, SPAN_KEY, SPAN_VALUES
from spanwise.sources.store import Store, publish
from spanwise.sources.tables import Source, read_input

RESOLVED = "resolved_spans"
ROSTER = "roster"
ADJUSTMENTS = "adjustments"


def filter_keyed_reports(snapshots: DataFrame) -> DataFrame:
    """Return the rows with a non-null delivery date and span key."""
    return snapshots.where(all_not_null([DELIVERY, *SPAN_KEY]))


def resolved_spans(snapshots: DataFrame) -> DataFrame:
    """Return the latest record for each span, with its delivery date as ``resolved_from_file``."""
    return resolve_snapshots(snapshots, SPAN_KEY, DELIVERY, SPAN_VALUES).select(
        *SPAN_KEY, *SPAN_VALUES, col(DELIVERY).alias("resolved_from_file")
    )


def resolve_deliveries(
    spark: SparkSession, deliveries: Source, output: str
) -> DataFrame:
    """Overwrite ``resolved_spans`` with the latest record for each span across all deliveries."""
    snapshots = read_input(spark, deliveries, schemas.ENROLLMENT_SNAPSHOTS)
    return publish(resolved_spans(snapshots), output, RESOLVED)


def merge_deliveries(spark: SparkSession, deliveries: Source, output: str) -> DataFrame:
    """Upsert new deliveries into ``resolved_spans`` without rereading earlier deliveries.

    Each span stores the dates of the deliveries that listed it, so late, duplicate and partial
    deliveries are supported. Rows with a null delivery date or span key are quarantined.
    """
    store = Store(spark, output)
    batch = read_input(spark, deliveries, schemas.ENROLLMENT_SNAPSHOTS)
    updates = quarantine_nulls(store, batch, [DELIVERY, *SPAN_KEY]).select(
        *SPAN_KEY,
        *SPAN_VALUES,
        col(DELIVERY).alias("resolved_from_file"),
        array(DELIVERY).alias("listed_on"),
    )

    def merge_updates(existing: DataFrame) -> DataFrame:
        listed_on = sort_array(array_distinct(flatten(collect_set("listed_on"))))
        return (
            existing.unionByName(updates)
            .groupBy(*SPAN_KEY)
            .agg(
                F.max(struct("resolved_from_file", *SPAN_VALUES)).alias("latest"),
                listed_on.alias("listed_on"),
            )
            .select(*SPAN_KEY, "latest.*", "listed_on")
        )

    affected_keys = updates.select(*SPAN_KEY).distinct()
    period = year("enrollment_start")
    recompute_table(
        store,
        RESOLVED,
        SPAN_KEY,
        affected_keys,
        merge_updates,
        period,
        initial=updates.limit(0),
    )
    store.commit()
    return store.read(RESOLVED).select(
        *SPAN_KEY,
        *SPAN_VALUES,
        "resolved_from_file",
        array_min("listed_on").alias("first_file"),
        size("listed_on").cast("long").alias("delivery_count"),
    )


def build_roster(
    spark: SparkSession, deliveries: Source, output: str, horizon: Horizon
) -> DataFrame:
    """Overwrite ``roster`` with one row per covered member-month, with its plan and covered days."""
    snapshots = filter_keyed_reports(
        read_input(spark, deliveries, schemas.ENROLLMENT_SNAPSHOTS)
    )
    spans = resolved_spans(snapshots)
    months = monthly_coverage(
        spans, MEMBER, *SPAN, horizon, ["plan_code", "resolved_from_file"]
    )
    return publish(months.drop("first_day"), output, ROSTER)


def adjust_billed_roster(
    spark: SparkSession,
    deliveries: Source,
    output: str,
    horizon: Horizon,
    billed_on: date,
) -> DataFrame:
    """Reconcile a billed ``roster`` with later deliveries and log the changes in ``adjustments``.

    The first run stores the roster as of ``billed_on``. Every run then commits the added (+1) and
    removed (-1) member-months together with the corrected roster.
    """
    snapshots = filter_keyed_reports(
        read_input(spark, deliveries, schemas.ENROLLMENT_SNAPSHOTS)
    )
    store = Store(spark, output)
    store.pin(horizon=horizon)
    if ROSTER not in store:
        store.replace(
            ROSTER, _member_months(snapshots.where(col(DELIVERY) <= billed_on), horizon)
        )
        store.commit()
    billed = store.read(ROSTER)
    differences = (
        _member_months(snapshots, horizon)
        .withColumn("adjustment", lit(1))
        .unionByName(billed.withColumn("adjustment", lit(-1)))
        .groupBy(*billed.columns)
        .agg(F.sum("adjustment").cast("int").alias("adjustment"))
        .where(col("adjustment") != 0)
    )
    adjustments = store.append(ADJUSTMENTS, differences)
    if not adjustments.isEmpty():
        added = adjustments.where(col("adjustment") > 0).drop("adjustment")
        unchanged = billed.join(adjustments, billed.columns, "left_anti")
        store.replace(ROSTER, unchanged.unionByName(added))
    store.commit()
    return store.read(ADJUSTMENTS)


def _member_months(snapshots: DataFrame, horizon: Horizon) -> DataFrame:
    resolved = resolve_snapshots(snapshots.drop("plan_code"), SPAN_KEY, DELIVERY)
    spans = filter_valid_spans(resolved, MEMBER, *SPAN)
    months = expand_months(spans, MEMBER, *SPAN, horizon, distinct=True)
    return months.select(*MEMBER, "yearmonth")
