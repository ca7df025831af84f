"""Coverage analysis: census counts, gaps, continuity, cohorts, exposure and reconciliation.

Every operator ignores spans that contain a null or end before they start, and depends only on
which days a key's spans cover. None of them explodes a span into one row per day.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from spanwise.functions.columns import all_not_null, explode_rows
from spanwise.functions.dates import (
    OPEN_END,
    Horizon,
    day_count,
    month_number,
    month_start,
    yearmonth,
)
from spanwise.operators.islands import merge_spans
from spanwise.operators.joins import Span, as_of_join, overlap_join
from spanwise.operators.spans import (
    clip_spans,
    day_spine,
    month_spine,
    filter_valid_spans,
)
from spanwise.sources.scratch import materialize


def coverage_timeline(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Build a timeline of each key's ``covered`` flag, to be combined with other timelines."""
    boundaries = explode_rows(
        {"since": col("window_start"), "covered": True},
        {"since": date_add("window_end", 1), "covered": False},
    )
    return (
        merge_spans(df, keys, start, end)
        .select(*keys, boundaries)
        .where(col("since") <= OPEN_END)
    )


def coverage_gaps(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the gaps between each key's coverage windows, measured in days and whole months."""
    return (
        _windows_with_previous_end(df, keys, start, end)
        .where(col("previous_end").isNotNull())
        .select(
            *keys,
            date_add("previous_end", 1).alias("gap_start"),
            date_sub("window_start", 1).alias("gap_end"),
            (datediff("window_start", "previous_end") - 1).alias("gap_days"),
            greatest(
                month_number("window_start") - month_number("previous_end") - 1, lit(0)
            ).alias("whole_months"),
        )
    )


def coverage_continuity(
    df: DataFrame, keys: Sequence[str], start: str, end: str, horizon: Horizon
) -> DataFrame:
    """Summarize covered days, longest run and gaps for each key covered in the horizon.

    Gaps at the start and end of the horizon are included.
    """
    windows = _windows_with_previous_end(
        clip_spans(df, start, end, horizon), keys, start, end
    )
    run_days = day_count("window_start", "window_end")
    gap_before = coalesce(
        datediff("window_start", "previous_end") - 1,
        datediff("window_start", lit(horizon.first)),
    )
    trailing_gap = datediff(lit(horizon.last), F.max("window_end"))
    return windows.groupBy(*keys).agg(
        F.sum(run_days).cast("int").alias("covered_days"),
        F.max(run_days).alias("longest_run_days"),
        (count_if(gap_before > 0) + (trailing_gap > 0).cast("int"))
        .cast("int")
        .alias("gap_count"),
        greatest(F.max(gap_before), trailing_gap).alias("longest_gap_days"),
    )


def daily_census(
    df: DataFrame, keys: Sequence[str], start: str, end: str, horizon: Horizon
) -> DataFrame:
    """Count the keys ``covered`` each ``day``, and those whose coverage ``started`` or ``ended``."""
    windows = merge_spans(
        clip_spans(df, start, end, horizon.widened(1, 1)), keys, start, end
    )
    daily_counts = _count_starts_and_ends(windows, day_spine(df.sparkSession, horizon))
    running_window = Window.orderBy("day")
    covered = F.sum(col("started") - col("ended")).over(running_window) + col("ended")
    return daily_counts.select(
        "day", covered.alias("covered"), "started", "ended"
    ).where(horizon.holds("day"))


def monthly_coverage_counts(
    df: DataFrame, keys: Sequence[str], start: str, end: str, horizon: Horizon
) -> DataFrame:
    """Count the keys ``covered`` on any day of each month, and those that ``joined`` or ``lapsed``.

    A key joins if it is covered in a month but not the previous one, and lapses if it is covered
    in the previous month but not this one.
    """
    runs = _month_runs(
        clip_spans(df, start, end, horizon.widened(62, 31)), keys, start, end
    )
    months = month_spine(df.sparkSession, horizon).select(
        col("month_start").alias("day")
    )
    monthly_counts = _count_starts_and_ends(
        runs.withColumn("window_end", date_add("window_end", 1)), months
    )
    return monthly_counts.select(
        yearmonth("day").alias("yearmonth"),
        col("day").alias("month_start"),
        F.sum(col("started") - col("ended"))
        .over(Window.orderBy("day"))
        .alias("covered"),
        col("started").alias("joined"),
        col("ended").alias("lapsed"),
    ).where(horizon.holds_month(month_number("month_start")))


def cohort_retention(
    df: DataFrame, keys: Sequence[str], start: str, end: str, horizon: Horizon
) -> DataFrame:
    """Compute monthly retention for cohorts of keys first covered in each month of the horizon."""
    first_month = horizon.months[0]
    last_month = horizon.months[-1]
    cohort = col("cohort")
    run_counts = (
        _month_runs(df, keys, start, end)
        .select(
            month_number(F.min("window_start").over(Window.partitionBy(*keys))).alias(
                "cohort"
            ),
            month_number("window_start").alias("first"),
            least(month_number("window_end"), lit(last_month)).alias("last"),
        )
        .where((cohort >= first_month) & (col("first") <= last_month))
        .groupBy("cohort", "first", "last")
        .count()
    )
    is_covered = (cohort + col("months_since")).between(col("first"), col("last"))
    return (
        run_counts.withColumn(
            "months_since", explode(sequence(lit(0), last_month - cohort))
        )
        .groupBy(
            yearmonth(month_start(cohort)).alias("cohort_yearmonth"), "months_since"
        )
        .agg(
            F.sum(when(col("first") == cohort, col("count"))).alias("cohort_size"),
            F.sum(when(is_covered, col("count")).otherwise(0)).alias("covered"),
        )
        .withColumn("retention", col("covered") / col("cohort_size"))
    )


def period_exposure(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    periods: DataFrame,
    period_cols: Span,
) -> DataFrame:
    """Count overlapping ``spans``, ``covered_keys`` and ``covered_days`` for each distinct period.

    Keys are counted without joining them to periods. A covered key has exactly one more window
    overlapping a period than it has gaps between those windows, so the key count is the number of
    overlapping windows minus the number of gaps contained in the period. Intervals are
    pre-aggregated to counts per distinct date range before the join.
    """

    def build_interval(kind: str, start_col: str, end_col: str) -> dict:
        return {"_kind": kind, "_first": col(start_col), "_last": col(end_col)}

    interval_counts = materialize(
        _windows_with_previous_end(df, keys, start, end)
        .select(
            explode_rows(
                build_interval("window", "window_start", "window_end"),
                build_interval("gap", "previous_end", "window_start"),
            )
        )
        .unionByName(
            filter_valid_spans(df, keys, start, end).select(
                explode_rows(build_interval("span", start, end))
            )
        )
        .groupBy("_kind", "_first", "_last")
        .count()
    )
    kind, count = col("_kind"), col("count")
    overlap_days = day_count(
        greatest("_first", period_cols[0]), least("_last", period_cols[1])
    )
    is_contained = overlap_days == day_count("_first", "_last")
    measures = {
        "spans": when(kind == "span", count),
        "covered_keys": when(kind == "window", count).when(
            (kind == "gap") & is_contained, -count
        ),
        "covered_days": when(kind == "window", count * overlap_days),
    }
    return (
        overlap_join(
            interval_counts, periods.distinct(), ("_first", "_last"), period_cols
        )
        .unionByName(periods, allowMissingColumns=True)
        .groupBy(*periods.columns)
        .agg(
            *[F.sum(value.otherwise(0)).alias(name) for name, value in measures.items()]
        )
    )


def find_coverage_mismatches(
    sources: Mapping[str, DataFrame],
    keys: Sequence[str],
    start: str,
    end: str,
    horizon: Horizon,
) -> DataFrame:
    """Return the date ranges where exactly one source, named in ``covered_by``, covers a key."""
    deltas = [
        clip_spans(spans.where(all_not_null(keys)), start, end, horizon).select(
            *keys,
            lit(name).alias("_side"),
            explode_rows(
                {"_day": col(start), "_step": 1},
                {"_day": date_add(end, 1), "_step": -1},
            ),
        )
        for name, spans in sources.items()
    ]
    delta_cols = {name: f"_step_{index}" for index, name in enumerate(sources)}
    daily_deltas = (
        reduce(DataFrame.unionByName, deltas)
        .groupBy(*keys, "_day")
        .agg(
            *[
                F.sum(when(col("_side") == name, col("_step"))).alias(column)
                for name, column in delta_cols.items()
            ]
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_day")
    active_sources = array(
        *[when(col(column) > 0, name) for name, column in delta_cols.items()]
    )
    only_source = when(
        array_min(active_sources) == array_max(active_sources),
        array_min(active_sources),
    )
    return (
        daily_deltas.withColumns(
            {column: F.sum(column).over(key_window) for column in delta_cols.values()}
        )
        .withColumn("covered_by", only_source)
        .withColumn("_before", lag("covered_by").over(key_window))
        .where(~col("covered_by").eqNullSafe(col("_before")))
        .select(
            *keys,
            col("_day").alias("range_start"),
            date_sub(lead("_day").over(key_window), 1).alias("range_end"),
            "covered_by",
        )
        .where(col("covered_by").isNotNull())
        .withColumn("range_days", day_count("range_start", "range_end"))
    )


def uncovered_facts(
    facts: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Return facts outside their key's spans, with ``last_covered_day`` and ``next_covered_day``."""
    # In the as-of join, each window matches its own days and the preceding gap. A key's last
    # window also matches all later days.
    timeline = _windows_with_previous_end(spans, keys, start, end).select(
        *keys,
        coalesce(date_add("previous_end", 1), lit("0001-01-01").cast("date")).alias(
            "since"
        ),
        "previous_end",
        "window_start",
        "window_end",
    )
    before_start = col(date_col) < col("window_start")
    after_end = col(date_col) > col("window_end")
    return (
        as_of_join(
            facts.where(all_not_null([*keys, date_col])), timeline, keys, date_col
        )
        .where(before_start | after_end | isnull("window_start"))
        .select(
            *facts.columns,
            when(after_end, col("window_end"))
            .otherwise(col("previous_end"))
            .alias("last_covered_day"),
            when(before_start, col("window_start")).alias("next_covered_day"),
        )
    )


def _windows_with_previous_end(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge spans into windows and add ``previous_end``, the end of the key's previous window."""
    key_window = Window.partitionBy(*keys).orderBy("window_start")
    return merge_spans(df, keys, start, end).withColumn(
        "previous_end", lag("window_end").over(key_window)
    )


def _month_runs(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Merge spans into windows of consecutive months that each have at least one covered day."""
    month_spans = filter_valid_spans(df, keys, start, end).withColumns(
        {start: trunc(start, "month"), end: last_day(end)}
    )
    return merge_spans(month_spans, keys, start, end)


def _count_starts_and_ends(windows: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Count the windows ``started`` and ``ended`` per date, zero-filling from ``date_spine``."""
    return (
        windows.select(
            explode_rows(
                {"day": col("window_start"), "_starts": True},
                {"day": col("window_end"), "_starts": False},
            )
        )
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            count_if("_starts").alias("started"),
            count_if(~col("_starts")).alias("ended"),
        )
    )
