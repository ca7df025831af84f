"""Spark jobs and DataFrame operators for data that changes over time.

Commonly used operators are re-exported here; see the subpackages for the rest.
"""

from spanwise.functions.dates import OPEN_END, Horizon
from spanwise.jobs.event_log import KeyViolation, LogKey, ingest
from spanwise.operators.bitemporal import bitemporal_history
from spanwise.operators.capped_sessions import capped_sessions
from spanwise.operators.changes import apply_changes, screen_changes
from spanwise.operators.dimensions import (
    audit_history,
    build_history,
    build_instant_history,
    current_versions,
    look_up_versions,
    point_in_time_join,
    versions_as_of,
)
from spanwise.operators.feeds import Feed, apply_feeds
from spanwise.operators.islands import (
    assign_sessions,
    daily_streaks,
    event_gaps,
    merge_spans,
    state_runs,
    summarize_sessions,
)
from spanwise.operators.joins import as_of_join, overlap_join
from spanwise.operators.replays import key_violations, unseen_rows, with_content_hash
from spanwise.operators.snapshots import resolve_snapshots
from spanwise.operators.spans import expand_months, month_spine, prorate_months
from spanwise.operators.windows import (
    Series,
    frame_aggregate,
    period_delta,
    rank_rows,
    rolling_average,
    running_total,
    share_of_total,
)
from spanwise.session import build_session
from spanwise.sources.store import Store
from spanwise.streaming.session_windows import session_stream
from spanwise.streaming.tables import ingest_stream

__all__ = [
    "OPEN_END",
    "Feed",
    "Horizon",
    "KeyViolation",
    "LogKey",
    "Series",
    "Store",
    "apply_changes",
    "apply_feeds",
    "as_of_join",
    "assign_sessions",
    "audit_history",
    "bitemporal_history",
    "build_history",
    "build_instant_history",
    "build_session",
    "capped_sessions",
    "current_versions",
    "daily_streaks",
    "event_gaps",
    "expand_months",
    "frame_aggregate",
    "ingest",
    "ingest_stream",
    "key_violations",
    "look_up_versions",
    "merge_spans",
    "month_spine",
    "overlap_join",
    "period_delta",
    "point_in_time_join",
    "prorate_months",
    "rank_rows",
    "resolve_snapshots",
    "rolling_average",
    "running_total",
    "screen_changes",
    "session_stream",
    "share_of_total",
    "state_runs",
    "summarize_sessions",
    "unseen_rows",
    "versions_as_of",
    "with_content_hash",
]
