"""Job that bills a supplier's deliveries into an append-only ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    size,
    when,
    year,
    zeroifnull,
)

from spanwise.functions.columns import all_of, explode_rows
from spanwise.functions.dates import Horizon
from spanwise.jobs.incremental import recompute_table
from spanwise.jobs.membership import with_monthly_rate
from spanwise.jobs.snapshots import RESOLVED, filter_keyed_reports
from spanwise.operators.snapshots import resolve_snapshots
from spanwise.operators.spans import expand_months, filter_valid_spans
from spanwise.sources import schemas
from spanwise.sources.names import DELIVERY, MEMBER, PLAN, SPAN, SPAN_KEY, SPAN_VALUES
from spanwise.sources.store import Store
from spanwise.sources.tables import Source, create_local_dataframe, read_input

LEDGER = "ledger"
POSTINGS = "postings"

_MONTH = [*MEMBER, "yearmonth"]
_LEDGER_SCHEMA = (
    "posted_on date, member_id bigint, yearmonth int, plan_code string, due_usd decimal(10,2), "
    "amount_usd decimal(11,2)"
)


def bill_deliveries(
    spark: SparkSession,
    deliveries: Source,
    output: str,
    rates: Source,
    horizon: Horizon,
) -> DataFrame:
    """Append each new delivery's charges and credits to ``ledger`` in a single commit.

    A delivery bills every month in the horizon that has started, using the plan of the member's
    latest-starting span and the rate on the first of the month, net of amounts already posted. A
    delivery no newer than the latest in ``postings`` posts nothing; any data it adds is billed in
    the next posting.
    """
    reports = filter_keyed_reports(
        read_input(spark, deliveries, schemas.ENROLLMENT_SNAPSHOTS)
    )
    store = Store(spark, output)
    store.pin(horizon=horizon)
    processed_dates = (
        {day for (day,) in store.read(POSTINGS).collect()}
        if POSTINGS in store
        else set()
    )
    new_dates = sorted(
        {day for (day,) in reports.select(DELIVERY).distinct().collect()}
        - processed_dates
    )
    if new_dates:
        reports = reports.where(col(DELIVERY).isin(new_dates))
        if posting_dates := [
            day for day in new_dates if day > max(processed_dates, default=date.min)
        ]:
            all_reports = (
                reports.unionByName(store.read(RESOLVED))
                if RESOLVED in store
                else reports
            )
            plan_rates = read_input(spark, rates, schemas.PLAN_RATES)
            store.append(
                LEDGER,
                _build_ledger_lines(
                    _compute_amounts_due(
                        all_reports, plan_rates, posting_dates, horizon
                    ),
                    _read_ledger(store),
                    posting_dates,
                ),
            )

        def merge_reports(existing: DataFrame) -> DataFrame:
            return resolve_snapshots(
                existing.unionByName(reports), SPAN_KEY, DELIVERY, SPAN_VALUES
            )

        affected_keys = reports.select(*SPAN_KEY).distinct()
        period = year("enrollment_start")
        recompute_table(
            store,
            RESOLVED,
            SPAN_KEY,
            affected_keys,
            merge_reports,
            period,
            initial=reports.limit(0),
        )
        store.append(
            POSTINGS,
            create_local_dataframe(
                spark, [(day,) for day in new_dates], "posted_on date"
            ),
        )
        store.commit()
    return _read_ledger(store)


def _read_ledger(store: Store) -> DataFrame:
    return (
        store.read(LEDGER)
        if LEDGER in store
        else create_local_dataframe(store.spark, [], _LEDGER_SCHEMA)
    )


def _compute_amounts_due(
    reports: DataFrame, rates: DataFrame, posting_dates: list[date], horizon: Horizon
) -> DataFrame:
    """Return member-month plans and rates as of each ``posting`` (index into ``posting_dates``)."""
    dates_array = lit(posting_dates)
    posting = col("posting")
    earlier_dates = F.filter(dates_array, lambda day: day < col(DELIVERY))
    indexed_reports = reports.withColumn("posting", size(earlier_dates))
    span_window = Window.partitionBy(*SPAN_KEY).orderBy(posting)
    superseded_at = lead(posting, default=len(posting_dates)).over(span_window)
    span_versions = resolve_snapshots(
        indexed_reports, [*SPAN_KEY, "posting"], DELIVERY, SPAN_VALUES
    )
    # Shuffle spans before exploding them into months and postings. They are already deduplicated
    # per start date and posting, which limits skew from any one member. Pass an explicit partition
    # count, or AQE would coalesce the partitions based on their size before the explode.
    num_partitions = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span_versions = span_versions.repartition(num_partitions, *MEMBER)
    span_versions = filter_valid_spans(
        span_versions.withColumn("until", superseded_at - 1), MEMBER, *SPAN
    )
    plans = (
        expand_months(
            span_versions, [*SPAN_KEY, *PLAN, "posting", "until"], *SPAN, horizon
        )
        .withColumn("posting", explode(sequence(posting, "until")))
        .where(col("month_start") <= dates_array[posting])
        .groupBy(*_MONTH, "posting", "month_start")
        .agg(max_by("plan_code", "enrollment_start").alias("plan_code"))
    )
    return with_monthly_rate(plans, rates, "month_start", horizon.whole_months())


def _build_ledger_lines(
    amounts_due: DataFrame, ledger: DataFrame, posting_dates: list[date]
) -> DataFrame:
    """Build a line per change in the amount due. The first posting is net of the ledger balance."""
    posting = col("posting")
    deltas = _compute_due_deltas(amounts_due, len(posting_dates))
    balances = ledger.groupBy(*_MONTH).agg(F.sum("amount_usd").alias("posted"))
    join_condition = all_of(deltas[name] == balances[name] for name in _MONTH) & (
        posting == 0
    )
    net_amount = zeroifnull("amount") - zeroifnull("posted")
    return (
        deltas.join(balances, join_condition, "full")
        .select(
            lit(posting_dates)[zeroifnull(posting)].alias("posted_on"),
            *[coalesce(deltas[name], balances[name]).alias(name) for name in _MONTH],
            "plan_code",
            zeroifnull("due").cast("decimal(10,2)").alias("due_usd"),
            net_amount.cast("decimal(11,2)").alias("amount_usd"),
        )
        .where(col("amount_usd") != 0)
    )


def _compute_due_deltas(amounts_due: DataFrame, num_postings: int) -> DataFrame:
    """Compute ``amount``: the full amount due at the first posting, then each non-zero delta.

    A month that loses coverage at the next posting is credited in that posting with a null plan.
    """
    posting, due = col("posting"), col("due")
    month_window = Window.partitionBy(*_MONTH).orderBy(posting)
    in_previous_posting = lag(posting).over(month_window) == posting - 1
    remains_due = lead(posting, default=num_postings).over(month_window) == posting + 1
    delta = due - when(in_previous_posting, lag(due).over(month_window)).otherwise(0)
    adjustments = explode_rows(
        {
            "posting": posting,
            "plan_code": col("plan_code"),
            "due": due,
            "amount": col("rise"),
        },
        {
            "posting": posting + 1,
            "plan_code": None,
            "due": None,
            "amount": col("credit"),
        },
    )
    return (
        amounts_due.withColumn("due", zeroifnull("monthly_rate_usd"))
        .withColumns({"rise": delta, "credit": when(~remains_due, -due)})
        .select(*_MONTH, adjustments)
        .where((posting == 0) | (col("amount") != 0))
    )
