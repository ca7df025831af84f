"""DuckDB reference SQL for the final output tables of the streaming queries."""

from spanwise.plans.ingest_sql import INGEST_EVENT_POLLS
from spanwise.plans.shared_sql import (
    VALID_CHANGES,
    DEDUPLICATED_EVENTS,
    ROSTER_LINES,
    changed_history,
    login_sessions,
    plan_as_of,
    profile_history,
)

_CHANGES_IN_ORDER = f"""SELECT * FROM ({VALID_CHANGES}) a
    WHERE NOT EXISTS (FROM ({VALID_CHANGES}) b WHERE b.customer_id = a.customer_id
                      AND b.change_id < a.change_id AND b.effective_date > a.effective_date)"""

STREAM_INGEST_EVENTS = INGEST_EVENT_POLLS

STREAM_LOGIN_SESSIONS = f"""
SELECT * EXCLUDE (session_num) FROM {login_sessions("logged_in_at IS NOT NULL")}"""

STREAM_RESOLVE_ENROLLMENT_FILES = f"""WITH {ROSTER_LINES}
SELECT DISTINCT ON (member_id, enrollment_start)
       * EXCLUDE (file_name, file_received_date, line_no), file_received_date AS resolved_from_file
FROM sound_lines ORDER BY file_received_date DESC, file_name DESC, line_no DESC"""

STREAM_PLAN_CHANGES = f"SELECT * FROM {changed_history(_CHANGES_IN_ORDER)}"

STREAM_PROFILE_HISTORY = profile_history(step=0)

STREAM_REVENUE_BY_PLAN = f"""WITH planned AS (
    SELECT *, {plan_as_of("e.customer_id", "occurred_at")} AS plan_code
    FROM (SELECT DISTINCT * FROM revenue_events) e
    WHERE occurred_at IS NOT NULL AND amount_usd IS NOT NULL)
SELECT occurred_at AS revenue_date, plan_code, count(*) AS event_count,
       sum(amount_usd)::DECIMAL(20, 2) AS revenue_usd,
       (sum(sum(amount_usd)) OVER (PARTITION BY plan_code ORDER BY occurred_at))::DECIMAL(20, 2)
           AS running_total
FROM planned GROUP BY occurred_at, plan_code"""

# The watermark lags the latest login by one hour and has millisecond precision.
STREAM_FINISHED_SESSIONS = f"""{STREAM_LOGIN_SESSIONS}
WHERE session_end + INTERVAL 90 MINUTES <= (
    SELECT date_trunc('millisecond', max(logged_in_at)) FROM login_events)"""

STREAM_HOURLY_EVENT_COUNTS = f"""WITH {DEDUPLICATED_EVENTS},
marks AS (
    SELECT seen, max(occurred_at) - INTERVAL 24 HOURS AS watermark
    FROM contents WHERE occurred_at <= seen GROUP BY seen),
hourly AS (SELECT *, date_trunc('hour', occurred_at) AS hour_start FROM contents),
placed AS (
    SELECT *, (SELECT min(seen) FROM marks WHERE hour_start + INTERVAL 1 HOUR <= watermark) AS shut
    FROM hourly),
judged AS (SELECT *, (shut < seen) IS TRUE AS late FROM placed)
SELECT hour_start, event_type, count(*) FILTER (NOT late) AS event_count,
       count(DISTINCT user_id) FILTER (NOT late) AS users, count(*) FILTER (late) AS late_events,
       shut IS NOT NULL AS is_final
FROM judged GROUP BY ALL"""
