"""Queries over supplier snapshot deliveries and sponsor roster files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, when

from spanwise.functions.dates import OPEN_END, Horizon
from spanwise.functions.money import ratio
from spanwise.jobs import snapshots as jobs
from spanwise.jobs.ledger import bill_deliveries
from spanwise.jobs.roster_files import load_roster_lines
from spanwise.operators.coverage import find_coverage_mismatches
from spanwise.operators.dimensions import build_history
from spanwise.operators.snapshots import (
    coverage_counts_by_delivery,
    compare_deliveries,
    missing_from_latest,
)
from spanwise.plans.backlog import BATCH_SIZE, process_backlog
from spanwise.plans.calendar import BILLED_HALF_YEAR, REPORTING_YEAR
from spanwise.sources.names import DELIVERY, MEMBER, SPAN, SPAN_KEY, SPAN_VALUES
from spanwise.sources.scratch import scratch_location
from spanwise.sources.tables import load, table_path


def _load_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.filter_keyed_reports(load(spark, sf_dir, "enrollment_snapshots"))


def resolve_enrollment_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each span, including spans missing from later deliveries."""
    snapshots_path = table_path(sf_dir, "enrollment_snapshots")
    return jobs.resolve_deliveries(
        spark, snapshots_path, scratch_location(spark, "resolved")
    )


def upsert_snapshot_deliveries(
    spark: SparkSession, sf_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Upsert deliveries in batches and return the resolved spans with their delivery counts."""
    snapshots = load(spark, sf_dir, "enrollment_snapshots")
    return process_backlog(jobs.merge_deliveries, snapshots, DELIVERY, batch_size)


def load_enrollment_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse sponsor roster lines into typed columns, keeping and flagging invalid lines."""
    lines_path = table_path(sf_dir, "enrollment_file_lines")
    return load_roster_lines(spark, lines_path, scratch_location(spark, "roster-lines"))


def delivery_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans added, changed or dropped by each delivery, with old and new values."""
    return compare_deliveries(
        _load_snapshots(spark, sf_dir), SPAN_KEY, DELIVERY
    ).select(
        DELIVERY,
        *SPAN_KEY,
        "change_kind",
        col("old.enrollment_end").alias("old_end"),
        col("new.enrollment_end").alias("new_end"),
        col("old.plan_code").alias("old_plan"),
        col("new.plan_code").alias("new_plan"),
    )


def delivery_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of the previous delivery's open spans missing from each delivery.

    Suppliers may drop closed spans, but a missing open span suggests a truncated file.
    """
    is_open = F.max("enrollment_end").eqNullSafe(OPEN_END)
    span_window = Window.partitionBy(*SPAN_KEY).orderBy(DELIVERY)
    delivery_window = Window.orderBy(DELIVERY)
    prev_open_count = lag("open_spans").over(delivery_window)
    is_from_prev_delivery = col("continued.last_open") == lag(DELIVERY).over(
        delivery_window
    )
    retained_count = when(is_from_prev_delivery, col("continued.spans")).otherwise(0)
    return (
        _load_snapshots(spark, sf_dir)
        .groupBy(*SPAN_KEY, DELIVERY)
        .agg(is_open.alias("is_open"))
        .withColumn(
            "last_open", lag(when(col("is_open"), col(DELIVERY))).over(span_window)
        )
        .groupBy(DELIVERY, "last_open")
        .agg(count("*").alias("spans"), count_if("is_open").alias("open_spans"))
        .groupBy(DELIVERY)
        .agg(
            F.sum("spans").alias("spans"),
            F.sum("open_spans").alias("open_spans"),
            F.max(struct("last_open", "spans")).alias("continued"),
        )
        .withColumn("vanished_spans", prev_open_count - retained_count)
        .withColumn("vanished_share", ratio("vanished_spans", prev_open_count))
        .drop("continued")
    )


def dropped_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans missing from the latest delivery.

    Spans flagged ``still_open`` need confirmation from the supplier.
    """
    return missing_from_latest(
        _load_snapshots(spark, sf_dir), SPAN_KEY, DELIVERY
    ).select(
        *SPAN_KEY,
        *SPAN_VALUES,
        col(DELIVERY).alias("last_file"),
        "missing_since",
        col("enrollment_end").eqNullSafe(OPEN_END).alias("still_open"),
    )


def span_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an SCD2 history of each span's reported values, versioned by delivery date."""
    history = build_history(
        _load_snapshots(spark, sf_dir), SPAN_KEY, SPAN_VALUES, DELIVERY
    )
    return history.withColumnsRenamed(
        {"valid_from": "known_from", "valid_to": "known_to"}
    )


def roster_from_snapshots(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Build the roster from the supplier's latest records, with one plan per member-month."""
    snapshots_path = table_path(sf_dir, "enrollment_snapshots")
    return jobs.build_roster(
        spark, snapshots_path, scratch_location(spark, "roster"), horizon
    )


def retroactive_roster_adjustments(
    spark: SparkSession, sf_dir: str, horizon: Horizon = BILLED_HALF_YEAR
) -> DataFrame:
    """Return the member-months to bill (+1) or credit (-1) for a period billed on its last day."""
    snapshots_path = table_path(sf_dir, "enrollment_snapshots")
    output = scratch_location(spark, "billed-roster")
    return jobs.adjust_billed_roster(
        spark, snapshots_path, output, horizon, billed_on=horizon.last
    )


def membership_as_known_by_delivery(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Return monthly member counts as of each delivery, to show when the counts stabilize."""
    counts = coverage_counts_by_delivery(
        _load_snapshots(spark, sf_dir), MEMBER, *SPAN, DELIVERY, horizon
    )
    return counts.withColumnsRenamed(
        {DELIVERY: "known_on", "covered": "members", "change": "members_change"}
    )


def reconcile_enrollments_with_snapshots(
    spark: SparkSession, sf_dir: str, horizon: Horizon = REPORTING_YEAR
) -> DataFrame:
    """Return the date ranges where coverage differs between internal and supplier records."""
    sources = {
        "own": load(spark, sf_dir, "enrollments"),
        "supplier": jobs.resolved_spans(_load_snapshots(spark, sf_dir)),
    }
    return find_coverage_mismatches(sources, MEMBER, *SPAN, horizon)


def bill_deliveries_with_corrections(
    spark: SparkSession,
    sf_dir: str,
    horizon: Horizon = REPORTING_YEAR,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Bill each delivery in order and return the resulting ledger of charges and credits."""
    job = partial(
        bill_deliveries, rates=table_path(sf_dir, "plan_rates"), horizon=horizon
    )
    return process_backlog(job, _load_snapshots(spark, sf_dir), DELIVERY, batch_size)
