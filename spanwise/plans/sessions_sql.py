"""DuckDB reference SQL for the session queries."""

from spanwise.plans.shared_sql import (
    COMPLETE_LOGINS,
    DEDUPLICATED_EVENTS,
    DAYS,
    login_sessions,
    minutes,
    month_of,
    numbered_events,
    plan_as_of,
)

_ACTIVE_DAYS = f"""active AS (
    SELECT user_id, logged_in_at::DATE AS seen, count(*) AS logins
    FROM login_events WHERE {COMPLETE_LOGINS} GROUP BY ALL)"""

_STREAKS = f"""{_ACTIVE_DAYS},
openings AS (
    SELECT user_id, seen AS streak_start FROM active a
    WHERE NOT EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.seen = a.seen - 1)),
streaks AS (
    SELECT a.user_id, streak_start, max(seen) AS streak_end, count(*)::INT AS streak_days,
           sum(logins)::BIGINT AS login_count
    FROM active a ASOF JOIN openings o ON a.user_id = o.user_id AND seen >= streak_start
    GROUP BY ALL)"""

SESSIONIZE_LOGINS = f"SELECT * FROM {login_sessions('logged_in_at IS NOT NULL')}"

LABEL_LOGIN_SESSIONS = f"""WITH paused AS (
    SELECT *, lag(logged_in_at) OVER (PARTITION BY user_id ORDER BY logged_in_at) AS previous
    FROM login_events WHERE logged_in_at IS NOT NULL),
marked AS (
    SELECT user_id, logged_in_at, {minutes("previous", "logged_in_at")} AS minutes_since_prev,
           if(minutes_since_prev <= 30, 0, 1) AS is_new_session
    FROM paused)
SELECT *, count(*) FILTER (is_new_session = 1) OVER (
    PARTITION BY user_id ORDER BY logged_in_at) AS session_num
FROM marked"""

CAPPED_LOGIN_SESSIONS = f"""WITH RECURSIVE
logins AS (SELECT * FROM login_events WHERE {COMPLETE_LOGINS}),
starts AS (
    SELECT user_id, session_start, session_end AS burst_end FROM {login_sessions()}
    UNION ALL
    SELECT user_id, (SELECT min(logged_in_at) FROM logins l WHERE l.user_id = s.user_id
                     AND logged_in_at > session_start + INTERVAL 4 HOURS), burst_end
    FROM starts s WHERE burst_end > session_start + INTERVAL 4 HOURS)
SELECT l.user_id, row_number() OVER (PARTITION BY l.user_id ORDER BY session_start) AS session_num,
       session_start, max(logged_in_at) AS session_end, count(*) AS event_count,
       {minutes("session_start", "session_end")} AS duration_minutes
FROM logins l ASOF JOIN starts s ON l.user_id = s.user_id AND logged_in_at >= session_start
GROUP BY l.user_id, session_start"""

UPDATE_SESSIONS_FROM_POLLS = f"""WITH {DEDUPLICATED_EVENTS}
SELECT user_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(*) AS event_count, first(event_type ORDER BY occurred_at, event_type) AS entry_type,
       last(event_type ORDER BY occurred_at, event_type) AS exit_type, max(seen) AS updated_at
FROM {numbered_events("contents", "occurred_at")} GROUP BY user_id, session_num"""

LOGIN_STREAKS = f"WITH {_STREAKS} SELECT * FROM streaks"

STREAK_LEADERBOARD = f"""WITH {_STREAKS}
SELECT user_id, sum(streak_days)::INT AS active_days, count(*)::INT AS streak_count,
       max(streak_days) AS longest_days,
       first(streak_start ORDER BY streak_days DESC, streak_start) AS longest_start,
       max(if(streak_end = (SELECT max(seen) FROM active), streak_days, 0)) AS current_days,
       rank() OVER (ORDER BY max(streak_days) DESC) AS rnk
FROM streaks GROUP BY user_id"""

PEAK_CONCURRENT_SESSIONS = f"""WITH {DAYS}, sessions AS {login_sessions()},
steps AS (
    SELECT session_start AS moment, 1 AS step FROM sessions
    UNION ALL SELECT day::TIMESTAMP, 0 FROM days
    UNION ALL SELECT session_end, -1 FROM sessions),
levels AS (
    SELECT *, (sum(step) OVER (ORDER BY moment, step DESC))::BIGINT AS level FROM steps
    QUALIFY step >= 0 AND year(moment) = 2024)
SELECT DISTINCT ON (activity_date) moment::DATE AS activity_date, level AS peak_sessions,
       CASE WHEN level > 0 THEN moment END AS peak_at
FROM levels ORDER BY level DESC, moment"""

SESSION_THRESHOLD_SWEEP = "\nUNION ALL\n".join(
    f"""SELECT {threshold} AS threshold_minutes, count(*) AS sessions,
       count(*) FILTER (event_count = 1) AS single_event_sessions,
       avg(epoch_us(session_end) - epoch_us(session_start)) / 6e7 AS mean_duration_minutes,
       max(duration_minutes) AS max_duration_minutes
FROM {login_sessions(gap_minutes=threshold)}""" for threshold in (5, 15, 30, 60, 120)
)

SESSIONS_BY_PLAN = f"""WITH planned AS (
    SELECT *, {plan_as_of("user_id", "session_start::DATE")} AS plan_code FROM {login_sessions()})
SELECT {month_of("session_start")} AS yearmonth, plan_code, count(*) AS sessions,
       count(DISTINCT user_id) AS users, sum(event_count)::BIGINT AS event_count,
       avg(epoch_us(session_end) - epoch_us(session_start)) / 6e7 AS mean_duration_minutes
FROM planned GROUP BY 1, 2"""

ROLLING_ACTIVE_USERS = f"""WITH {DAYS}, {_ACTIVE_DAYS}
SELECT day AS activity_date, count(DISTINCT user_id) FILTER (seen = day) AS users_1day,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS users_7day,
       count(DISTINCT user_id) AS users_30day
FROM days LEFT JOIN active ON seen BETWEEN day - 29 AND day GROUP BY day"""

# Exact baselines for the approximate queries.

EXACT_ACTIVE_USERS = f"""WITH {DAYS}, {_ACTIVE_DAYS}
SELECT day AS activity_date, count(DISTINCT user_id) FILTER (seen > day - 30) AS users_30day,
       count(DISTINCT user_id) FILTER (year(seen) = 2024) AS users_ytd
FROM days LEFT JOIN active ON seen <= day GROUP BY day"""

SESSION_DURATIONS = f"""
SELECT {month_of("session_start")} AS yearmonth, duration_minutes FROM {login_sessions()}"""

EXACT_HEAVY_USERS = f"""
SELECT {month_of("logged_in_at")} AS yearmonth, user_id, count(*) AS estimated_logins,
       (sum(count(*)) OVER (PARTITION BY yearmonth))::BIGINT AS month_logins
FROM login_events WHERE {COMPLETE_LOGINS}
GROUP BY yearmonth, user_id QUALIFY estimated_logins * 200 >= month_logins"""

SESSION_FUNNEL = f"""WITH RECURSIVE {DEDUPLICATED_EVENTS},
events AS {numbered_events("contents", "occurred_at")},
steps(step_num, event_type) AS (
    VALUES (1, 'screen_open'), (2, 'lookup'), (3, 'basket_add'), (4, 'form_sent')),
progress AS (
    SELECT user_id, session_num, min(occurred_at) AS began, 0 AS step_num,
           min(occurred_at) AS reached_at, true AS could
    FROM events GROUP BY ALL
    UNION ALL
    SELECT user_id, session_num, began, s.step_num,
           (SELECT min(occurred_at) FROM events e
            WHERE e.user_id = p.user_id AND e.session_num = p.session_num
              AND e.event_type = s.event_type AND (s.step_num = 1 OR occurred_at > reached_at)),
           reached_at IS NOT NULL
    FROM progress p JOIN steps s ON s.step_num = p.step_num + 1)
SELECT began::DATE AS session_date, step_num, event_type, count(*) AS sessions,
       count(reached_at) AS reached, reached / nullif(count(*) FILTER (could), 0) AS conversion,
       avg({minutes("began", "reached_at")}) AS mean_minutes
FROM progress JOIN steps USING (step_num) GROUP BY session_date, step_num, event_type"""
