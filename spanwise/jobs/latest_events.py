"""Jobs that track the latest version of each event from polls containing updates and replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc

from spanwise.functions.columns import drop_null_rows
from spanwise.functions.json_members import with_json_members
from spanwise.jobs.event_log import JSON_KEY, append_new_events
from spanwise.jobs.incremental import recompute_table
from spanwise.operators.snapshots import resolve_snapshots
from spanwise.sources import schemas
from spanwise.sources.names import EVENT_FIELDS, POLL
from spanwise.sources.store import Store, publish
from spanwise.sources.tables import Source, read_input

LATEST = "latest_events"
PROPERTIES = "latest_properties"


def merge_latest_events(spark: SparkSession, polls: Source, output: str) -> DataFrame:
    """Upsert polls into ``latest_events``, keeping the version with the latest ``first_seen_at``.

    All versions are written to ``event_log`` in the same commit. Deduplicating against that log
    prevents a replayed old version from reverting an update. Rows containing nulls are dropped.
    """
    store = Store(spark, output)
    batch = drop_null_rows(read_input(spark, polls, schemas.STAGING_EVENTS))
    new_versions = append_new_events(store, batch, JSON_KEY).select(
        *EVENT_FIELDS,
        "first_seen_at",
        col("first_seen_at").alias("updated_at"),
        lit(1).cast("long").alias("version_count"),
    )
    id_col, *value_cols = EVENT_FIELDS

    def merge_versions(existing: DataFrame) -> DataFrame:
        return (
            existing.unionByName(new_versions)
            .groupBy(id_col)
            .agg(
                F.max(struct("updated_at", *value_cols)).alias("current"),
                F.min("first_seen_at").alias("first_seen_at"),
                F.sum("version_count").alias("version_count"),
            )
            .select("*", "current.*")
            .select(*new_versions.columns)
        )

    affected_keys = new_versions.select(id_col).distinct()
    week = trunc(col("first_seen_at").cast("date"), "week")
    recompute_table(
        store,
        LATEST,
        [id_col],
        affected_keys,
        merge_versions,
        week,
        initial=new_versions.limit(0),
    )
    store.commit()
    return store.read(LATEST)


def keep_latest_properties(
    spark: SparkSession, polls: Source, output: str
) -> DataFrame:
    """Overwrite ``latest_properties`` with the latest event per user and event type.

    Ties on event time are broken by the latest ``first_seen_at``, so replays have no effect. The
    payload is parsed into a map, which is empty if the payload isn't a single JSON object. Rows
    containing nulls are dropped.
    """
    staged = drop_null_rows(read_input(spark, polls, schemas.STAGING_EVENTS))
    events = staged.groupBy(*EVENT_FIELDS).agg(F.min(POLL).alias("first_seen_at"))
    tie_break = ["first_seen_at", "event_id", "payload"]
    latest = resolve_snapshots(
        events, ["user_id", "event_type"], "occurred_at", tie_break
    )
    parsed = with_json_members(latest, "payload", "properties").drop("payload")
    return publish(parsed, output, PROPERTIES)
