"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour clarity over speed: they expand spans into days and compare all pairs,
so they validate the Spark plans independently instead of duplicating their logic.
"""

DAYS = """days AS (
    SELECT DATE '2024-01-01' + n::INT AS day FROM range(366) AS t(n))"""

MONTHS = """months AS (
    SELECT (202400 + n)::INT AS yearmonth, make_date(2024, n, 1) AS month_start,
           last_day(make_date(2024, n, 1)) AS month_end
    FROM range(1, 13) AS t(n))"""

SPANS = """spans AS (
    SELECT * FROM enrollments WHERE member_id IS NOT NULL AND enrollment_start <= enrollment_end)"""

COMPLETE_LOGINS = "user_id IS NOT NULL AND logged_in_at IS NOT NULL"

EVENT_FIELDS = "event_id, user_id, event_type, occurred_at, payload"

HASHED_EVENTS = f"""hashed AS (
    SELECT *, md5(content) AS event_hash
    FROM (SELECT *, CASE WHEN event_id IS NOT NULL AND user_id IS NOT NULL
                          AND event_type IS NOT NULL AND occurred_at IS NOT NULL
                          AND payload IS NOT NULL
                         THEN concat_ws('|', {EVENT_FIELDS}) END AS content
          FROM staging_events))"""

DEDUPLICATED_EVENTS = f"""{HASHED_EVENTS},
contents AS (
    SELECT {EVENT_FIELDS}, event_hash, min(polled_at) AS seen
    FROM hashed WHERE event_hash IS NOT NULL GROUP BY ALL)"""

_CSV_FIELD = """("(?:[^"]|"")*"|[^",]*)"""

ROSTER_LINES = f"""fields AS (
    SELECT file_name, file_received_date, line_no,
           [CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
            FOR f IN [m.a, m.b, m.c, m.d]] AS f
    FROM (SELECT *, regexp_extract(line_text, '^{",".join([_CSV_FIELD] * 4)}$',
                                   ['a', 'b', 'c', 'd']) AS m
          FROM enrollment_file_lines WHERE line_no > 1)),
typed AS (
    SELECT file_name, file_received_date, line_no,
           CASE WHEN f[1] SIMILAR TO '[0-9]{{1,18}}' THEN try_cast(f[1] AS BIGINT) END AS member_id,
           CASE WHEN length(f[2]) = 10 AND try_cast(f[2] AS DATE)::VARCHAR = f[2]
                THEN try_cast(f[2] AS DATE) END AS enrollment_start,
           CASE WHEN f[3] = '' THEN DATE '9999-12-31'
                WHEN length(f[3]) = 10 AND try_cast(f[3] AS DATE)::VARCHAR = f[3]
                THEN try_cast(f[3] AS DATE) END AS enrollment_end,
           nullif(f[4], '') AS plan_code
    FROM fields),
sound_lines AS (
    SELECT * FROM typed
    WHERE member_id IS NOT NULL AND enrollment_start IS NOT NULL AND enrollment_end IS NOT NULL)"""


def month_of(date_expr: str) -> str:
    """Return SQL that converts a date expression to a YYYYMM integer."""
    return f"(year({date_expr}) * 100 + month({date_expr}))::INT"


def minutes(start: str, end: str) -> str:
    """Return SQL for the fractional minutes between two timestamp expressions."""
    return f"(epoch_us({end}) - epoch_us({start})) / 6e7"


def mean_in_cents(amount: str, count: str) -> str:
    """Return SQL for a mean rounded half away from zero to cents, using integer arithmetic."""
    cents = f"(({amount}) * 100)::HUGEINT"
    rounded = (
        f"sign({cents}) * ((2 * abs({cents}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"(({rounded})::DECIMAL(18, 0) * 0.01)::DECIMAL(10, 2)"


def plan_as_of(customer_expr: str, date_expr: str) -> str:
    """Return a scalar subquery that looks up a customer's plan as of a date."""
    return f"""(SELECT h.plan_code FROM customer_plan_history h
        WHERE h.customer_id = {customer_expr} AND h.plan_code IS NOT NULL
          AND h.valid_from <= {date_expr} AND {date_expr} <= h.valid_to
        ORDER BY h.valid_from DESC, h.plan_code DESC LIMIT 1)"""


def numbered_events(events: str, time_col: str, gap_minutes: int = 30) -> str:
    """Return a subquery that adds ``session_num``, each user's running count of session starts."""
    return f"""(SELECT *, count(*) FILTER (opens) OVER (
                   PARTITION BY user_id ORDER BY {time_col}) AS session_num
        FROM (SELECT *, coalesce({time_col} > lag({time_col}) OVER (PARTITION BY user_id ORDER BY {time_col})
                                          + INTERVAL {gap_minutes} MINUTES, true) AS opens
              FROM {events}))"""


def login_sessions(predicate: str = COMPLETE_LOGINS, gap_minutes: int = 30) -> str:
    """Return a subquery with one row per session for the logins matching ``predicate``."""
    events = numbered_events(
        f"login_events WHERE {predicate}", "logged_in_at", gap_minutes
    )
    return f"""(SELECT user_id, session_num, min(logged_in_at) AS session_start,
               max(logged_in_at) AS session_end, count(*) AS event_count,
               {minutes("session_start", "session_end")} AS duration_minutes
        FROM {events} GROUP BY user_id, session_num)"""


def changed_history(
    changes: str, history: str = "customer_plan_history", step: int = 1
) -> str:
    """Return a subquery applying SCD2 changes; versions end ``step`` days before the next start."""
    return f"""(WITH applied AS ({changes}),
        marked AS (
            SELECT h.*, CASE WHEN is_current THEN (SELECT min(effective_date) FROM applied a
                                                   WHERE a.customer_id = h.customer_id) END AS cut
            FROM {history} h),
        added AS (
            SELECT *, lead(effective_date) OVER (
                PARTITION BY customer_id ORDER BY effective_date, change_id) AS cut
            FROM applied)
        SELECT customer_id, plan_code, valid_from, coalesce(cut - {step}, valid_to) AS valid_to,
               CASE WHEN cut IS NULL THEN is_current ELSE false END AS is_current
        FROM marked
        UNION ALL
        SELECT customer_id, plan_code, effective_date, coalesce(cut - {step}, DATE '9999-12-31'),
               cut IS NULL
        FROM added)"""


VALID_CHANGES = """SELECT DISTINCT * FROM plan_changes c
    WHERE plan_code IS NOT NULL AND effective_date IS NOT NULL
      AND NOT EXISTS (FROM customer_plan_history h
                      WHERE h.customer_id = c.customer_id AND h.valid_from > c.effective_date)"""


def profile_history(step: int) -> str:
    """Return SQL for the SCD2 profile history; versions end ``step`` days before the next start."""
    return f"""WITH daily AS (
    SELECT *, polled_at::DATE AS day FROM profile_polls
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY polled_at DESC) = 1),
changes AS (
    SELECT * FROM daily
    QUALIFY [status, region, test_arm] IS DISTINCT FROM lag([status, region, test_arm]) OVER (
        PARTITION BY customer_id ORDER BY day))
SELECT customer_id, status, region, test_arm, day AS valid_from,
       coalesce(lead(day) OVER w - {step}, DATE '9999-12-31') AS valid_to,
       lead(day) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY day)"""
