"""Registry of the batch jobs, streams and predefined queries that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from spanwise.jobs import (
    customer_dimension,
    event_log,
    latest_events,
    ledger,
    maintenance,
    membership,
    plan_history,
    profiles,
    publishing,
    revenue,
    roster_files,
    sessions,
    snapshots,
    whole_polls,
)
from spanwise.streaming import session_windows, tables

JOBS = (
    snapshots.resolve_deliveries,
    snapshots.merge_deliveries,
    snapshots.build_roster,
    snapshots.adjust_billed_roster,
    roster_files.load_roster_files,
    roster_files.load_roster_lines,
    membership.expand_enrollments,
    membership.bill_months,
    ledger.bill_deliveries,
    event_log.load_polls,
    whole_polls.load_whole_polls,
    latest_events.merge_latest_events,
    latest_events.keep_latest_properties,
    sessions.sessionize,
    sessions.update_sessions,
    sessions.sketch_logins,
    plan_history.apply_plan_changes,
    plan_history.update_and_attribute,
    plan_history.rebuild_plan_history,
    plan_history.build_plan_beliefs,
    profiles.build_profile_history,
    profiles.build_profile_instants,
    customer_dimension.update_customer_dimension,
    revenue.report_revenue,
    publishing.publish_for_sql,
    maintenance.read_table,
    maintenance.create_view,
    maintenance.export_table,
    maintenance.compact_table,
    maintenance.unused_folders,
)

STREAMS = (
    tables.stream_events,
    tables.stream_hourly_counts,
    tables.stream_sessions,
    tables.stream_roster_files,
    tables.stream_roster_lines,
    tables.stream_changes,
    tables.stream_profiles,
    tables.stream_revenue,
    session_windows.stream_session_log,
)

_QUERY_MODULES = (
    "snapshots",
    "membership",
    "ingest",
    "sessions",
    "history",
    "attribution",
    "revenue",
    "streams",
    "predictions",
)


def _discover_queries(module_name: str) -> list[Callable]:
    """Return a module's public functions that take an ``sf_dir`` parameter."""
    return [
        member
        for name, member in vars(import_module(f"spanwise.plans.{module_name}")).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and "sf_dir" in inspect.signature(member).parameters
    ]


QUERIES = tuple(
    query for module in _QUERY_MODULES for query in _discover_queries(module)
)
