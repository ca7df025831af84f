"""Jobs that build SCD Type 2 history from a profile service that only exposes current state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from spanwise.jobs.incremental import partition_table, recompute_table
from spanwise.jobs.plan_history import HISTORY
from spanwise.operators.dimensions import build_history, build_instant_history
from spanwise.operators.lookups import broadcast_if_small, join_on_keys
from spanwise.operators.timelines import Bounds, timeline_from_observations, to_versions
from spanwise.sources import schemas
from spanwise.sources.names import CUSTOMER, PROFILE
from spanwise.sources.scratch import materialize
from spanwise.sources.store import Store, publish
from spanwise.sources.tables import Source, read_input

OBSERVATIONS = "observations"


def build_profile_history(
    spark: SparkSession, polls: Source, output: str, bounds: Bounds = "closed"
) -> DataFrame:
    """Overwrite ``history`` with one version per change, comparing the last poll of each day."""
    observations = read_input(spark, polls, schemas.PROFILE_POLLS)
    history = build_history(observations, CUSTOMER, PROFILE, "polled_at", bounds=bounds)
    return publish(history, output, HISTORY)


def build_profile_instants(
    spark: SparkSession, polls: Source, output: str
) -> DataFrame:
    """Overwrite ``history`` with half-open versions starting at each poll that shows a change."""
    observations = read_input(spark, polls, schemas.PROFILE_POLLS)
    history = build_instant_history(observations, CUSTOMER, PROFILE, "polled_at")
    return publish(history, output, HISTORY)


def fold_profile_polls(store: Store, polls: DataFrame) -> None:
    """Merge polls, including late ones, into the stored half-open ``history`` without committing.

    A late-arriving poll can turn a later, unchanged poll into a change, so all polls are retained
    in ``observations``. Each customer's history is rebuilt from the day of their earliest new poll.
    """
    new_polls = store.append(OBSERVATIONS, polls)
    period = year("valid_to")
    if HISTORY not in store:
        history = build_history(
            new_polls, CUSTOMER, PROFILE, "polled_at", bounds="half_open"
        )
        store.replace(HISTORY, history)
        partition_table(store, HISTORY, CUSTOMER, period)
        return
    poll_date = col("polled_at").cast("date")
    rebuild_from = col("rebuild_from")
    affected_keys = materialize(
        new_polls.groupBy(*CUSTOMER).agg(F.min(poll_date).alias("rebuild_from"))
    )
    rebuild_dates = broadcast_if_small(affected_keys)
    # A global lower bound lets the scan skip old files.
    lower_bound = new_polls.agg(F.min(poll_date).cast("timestamp_ntz")).scalar()
    candidates = store.read(OBSERVATIONS).where(col("polled_at") >= lower_bound)
    recent_polls = join_on_keys(
        candidates, rebuild_dates, CUSTOMER, "left_semi", poll_date >= rebuild_from
    )
    timeline = timeline_from_observations(recent_polls, CUSTOMER, PROFILE, "polled_at")

    def merge_polls(existing: DataFrame) -> DataFrame:
        # Versions starting before the rebuild date summarize the older polls, which aren't reread.
        is_stale = col("valid_from") >= rebuild_from
        earlier_versions = join_on_keys(
            existing, rebuild_dates, CUSTOMER, "left_anti", is_stale
        ).select(*CUSTOMER, col("valid_from").alias("since"), *PROFILE)
        return to_versions(
            timeline.unionByName(earlier_versions), CUSTOMER, PROFILE, "half_open"
        )

    recompute_table(
        store,
        HISTORY,
        CUSTOMER,
        affected_keys,
        merge_polls,
        period,
        initial=store.read(HISTORY),
        reach=col("valid_to") >= rebuild_from,
    )
