"""Job that loads the event log and resolved spans and exposes both as SQL views."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spanwise.jobs.event_log import DELIMITED_KEY, LOG, commit_events
from spanwise.jobs.snapshots import RESOLVED, resolve_deliveries
from spanwise.sources import schemas
from spanwise.sources.names import POLL
from spanwise.sources.store import Store
from spanwise.sources.tables import Source, read_input

UNIT_SEPARATOR = "\x1f"

# Join spans once per user and day to avoid fan-out for users with many events.
_EVENT_COVERAGE = """
WITH events AS (SELECT *, CAST(occurred_at AS DATE) AS day FROM IDENTIFIER(:events)),
covered AS (
    SELECT user_id, day, true AS enrolled, max_by(plan_code, enrollment_start) AS plan_code
    FROM (SELECT DISTINCT user_id, day FROM events)
    JOIN IDENTIFIER(:spans)
      ON member_id = user_id AND day BETWEEN enrollment_start AND enrollment_end
    GROUP BY user_id, day)
SELECT event_hash, event_id, user_id, event_type, occurred_at, first_seen_at,
       enrolled IS TRUE AS enrolled, plan_code
FROM events LEFT JOIN covered USING (user_id, day)
"""


def publish_for_sql(
    spark: SparkSession,
    polls: Source,
    deliveries: Source,
    output: str,
    events_view: str = LOG,
    spans_view: str = RESOLVED,
    sep: str = UNIT_SEPARATOR,
    temporary: bool = False,
) -> DataFrame:
    """Load ``event_log``, overwrite ``resolved_spans``, and create a SQL view over each.

    Events with a field that is null or contains ``sep`` are quarantined to prevent hash collisions.
    The views read the committed files in place. Returns each event with its user's coverage.
    """
    event_key = replace(DELIMITED_KEY, sep=sep, refuse_sep=True)
    commit_events(
        Store(spark, output),
        read_input(spark, polls, schemas.STAGING_EVENTS),
        event_key,
        POLL,
    )
    resolve_deliveries(spark, deliveries, output)
    store = Store(spark, output)
    store.create_view(LOG, events_view, temporary)
    store.create_view(RESOLVED, spans_view, temporary)
    return spark.sql(_EVENT_COVERAGE, {"events": events_view, "spans": spans_view})
