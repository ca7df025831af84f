"""DuckDB reference SQL for the history queries."""

from spanwise.plans.shared_sql import (
    VALID_CHANGES,
    DAYS,
    changed_history,
    month_of,
    plan_as_of,
    profile_history,
)

_STATUS_CHANGES = """polls AS (SELECT DISTINCT customer_id, polled_at, status FROM profile_polls),
changes AS (
    SELECT * FROM polls
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (
        PARTITION BY customer_id ORDER BY polled_at))"""

_HALF_OPEN_HISTORY = """(
    SELECT * REPLACE (if(valid_to = DATE '9999-12-31', valid_to, valid_to + 1) AS valid_to)
    FROM customer_plan_history)"""

_NON_REDUNDANT_CHANGES = f"""SELECT * FROM (
        SELECT *, lag(plan_code) OVER (
            PARTITION BY customer_id ORDER BY effective_date, change_id) AS previous
        FROM ({VALID_CHANGES})) c
    WHERE NOT coalesce(
        plan_code = previous,
        (SELECT bool_and(h.plan_code IS NOT DISTINCT FROM c.plan_code) FROM customer_plan_history h
         WHERE h.customer_id = c.customer_id AND is_current),
        false)"""

CURRENT_PLANS = (
    "SELECT customer_id, plan_code FROM customer_plan_history WHERE is_current"
)

PLANS_AS_OF_DATE = """SELECT customer_id, plan_code FROM customer_plan_history
WHERE valid_from <= DATE '2024-03-15' AND valid_to >= DATE '2024-03-15'"""

APPLY_PLAN_CHANGES = f"SELECT * FROM {changed_history(VALID_CHANGES)}"

APPLY_CHANGES_HALF_OPEN = (
    f"SELECT * FROM {changed_history(_NON_REDUNDANT_CHANGES, _HALF_OPEN_HISTORY, 0)}"
)

REBUILD_HISTORY_WITH_BACKDATED_CHANGES = """WITH entries AS (
    SELECT customer_id, plan_code, valid_from, valid_to, NULL AS change_id
    FROM customer_plan_history
    UNION ALL
    SELECT customer_id, plan_code, effective_date, DATE '9999-12-31', change_id FROM plan_changes),
kept AS (
    SELECT DISTINCT ON (customer_id, valid_from) * FROM entries
    WHERE customer_id IS NOT NULL AND plan_code IS NOT NULL AND valid_from <= valid_to
    ORDER BY change_id DESC NULLS LAST, valid_to DESC, plan_code DESC),
cut AS (
    SELECT customer_id, plan_code, valid_from, least(valid_to, lead(valid_from) OVER (
        PARTITION BY customer_id ORDER BY valid_from) - 1) AS valid_to
    FROM kept),
openings AS (
    SELECT * FROM cut a
    WHERE NOT EXISTS (FROM cut b WHERE b.customer_id = a.customer_id
                      AND b.plan_code = a.plan_code AND b.valid_to = a.valid_from - 1))
SELECT o.customer_id, o.plan_code, o.valid_from, max(c.valid_to) AS valid_to,
       max(c.valid_to) = DATE '9999-12-31' AS is_current
FROM cut c ASOF JOIN openings o ON c.customer_id = o.customer_id AND c.valid_from >= o.valid_from
GROUP BY 1, 2, 3"""

AUDIT_PLAN_HISTORY = """WITH h AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM customer_plan_history),
pairs AS (
    SELECT a.id, bool_or(a.is_current AND b.is_current) AS several,
           bool_or(sound AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to) AS shared,
           bool_or(sound AND b.valid_from < a.valid_from) AS preceded,
           bool_or(sound AND a.valid_from - 1 BETWEEN b.valid_from AND b.valid_to) AS joined
    FROM h a JOIN h b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.id <> b.id,
         LATERAL (SELECT a.valid_from <= a.valid_to AND b.valid_from <= b.valid_to AS sound)
    GROUP BY a.id),
found AS (
    SELECT customer_id, unnest([
        CASE WHEN customer_id IS NULL OR plan_code IS NULL OR valid_from IS NULL
                  OR valid_to IS NULL OR is_current IS NULL THEN 'null_field' END,
        CASE WHEN valid_to < valid_from THEN 'empty' END,
        CASE WHEN is_current AND valid_to <> DATE '9999-12-31'
                  OR NOT is_current AND valid_to = DATE '9999-12-31' THEN 'wrong_flag' END,
        CASE WHEN several THEN 'several_current' END,
        CASE WHEN shared THEN 'overlap' END,
        CASE WHEN preceded AND NOT joined THEN 'gap' END]) AS problem
    FROM h LEFT JOIN pairs USING (id))
SELECT customer_id, problem, count(*) AS row_count
FROM found WHERE problem IS NOT NULL GROUP BY ALL"""

PLAN_TRANSITIONS = f"""WITH steps AS (
    SELECT *, lag(plan_code) OVER w AS from_plan, valid_from - lag(valid_from) OVER w AS lasted
    FROM customer_plan_history
    WHERE customer_id IS NOT NULL AND plan_code IS NOT NULL AND valid_from <= valid_to
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, valid_to, plan_code))
SELECT {month_of("valid_from")} AS yearmonth, from_plan, plan_code AS to_plan, count(*) AS moves,
       count(DISTINCT customer_id) AS customers, avg(lasted) AS mean_days_before
FROM steps WHERE from_plan <> plan_code GROUP BY 1, 2, 3"""

BUILD_PROFILE_HISTORY = profile_history(step=1)

PROFILE_STATUS_RUNS = f"""WITH {_STATUS_CHANGES}
SELECT c.customer_id,
       row_number() OVER (PARTITION BY c.customer_id ORDER BY c.polled_at) AS run_num,
       c.status, c.polled_at AS first_polled_at, max(p.polled_at) AS last_polled_at,
       count(*) AS poll_count
FROM polls p ASOF JOIN changes c ON p.customer_id = c.customer_id AND p.polled_at >= c.polled_at
GROUP BY c.customer_id, c.polled_at, c.status"""

ATTRIBUTE_LOGINS_HALF_OPEN = f"""WITH {_STATUS_CHANGES},
versions AS (
    SELECT *, lead(polled_at, 1, TIMESTAMP 'infinity') OVER (
        PARTITION BY customer_id ORDER BY polled_at) AS until
    FROM changes)
SELECT user_id, logged_in_at, status AS status_at_login, polled_at AS status_since
FROM login_events LEFT JOIN versions
  ON user_id = customer_id AND polled_at <= logged_in_at AND logged_in_at < until"""

PLAN_STATUS_TIMELINE = f"""WITH {DAYS},
grid AS (
    SELECT id, day, {plan_as_of("id", "day")} AS plan_code
    FROM (SELECT customer_id AS id FROM customer_plan_history
          UNION SELECT customer_id FROM profile_polls), days),
states AS (
    SELECT id, day, plan_code, status, day - (row_number() OVER (
        PARTITION BY id, plan_code, status ORDER BY day))::INT AS run
    FROM grid ASOF LEFT JOIN profile_polls ON id = customer_id AND (day + 1)::TIMESTAMP > polled_at
    WHERE plan_code IS NOT NULL OR status IS NOT NULL)
SELECT id AS customer_id, plan_code, status, min(day) AS valid_from, max(day) AS valid_to
FROM states GROUP BY id, plan_code, status, run"""

PROFILE_HISTORY_BY_INSTANT = """WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM profile_polls)
    QUALIFY [status, region, test_arm] IS DISTINCT FROM lag([status, region, test_arm]) OVER (
        PARTITION BY customer_id ORDER BY polled_at))
SELECT customer_id, status, region, test_arm, polled_at AS valid_from,
       strftime(lead(polled_at, 1, '9999-12-31') OVER w, '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
       lead(polled_at) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY polled_at)"""

BITEMPORAL_PLAN_HISTORY = """WITH claims AS (
    SELECT * FROM (
        SELECT customer_id, plan_code, valid_from, valid_to, NULL AS change_id,
               TIMESTAMP '2024-09-14' AS known
        FROM customer_plan_history
        UNION
        SELECT customer_id, plan_code, effective_date, DATE '9999-12-31', change_id,
               greatest(recorded_at, TIMESTAMP '2024-09-14')
        FROM plan_changes)
    WHERE customer_id IS NOT NULL AND plan_code IS NOT NULL AND valid_from <= valid_to),
moments AS (
    SELECT *, row_number() OVER w AS n, lead(moment, 1, '9999-12-31') OVER w AS next_moment
    FROM (SELECT DISTINCT customer_id, known AS moment FROM claims)
    WINDOW w AS (PARTITION BY customer_id ORDER BY moment)),
stretches AS (
    SELECT *, row_number() OVER w AS k, lead(day) OVER w - 1 AS last_day
    FROM (SELECT DISTINCT customer_id, unnest([valid_from, valid_to + 1]) AS day FROM claims)
    WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
winners AS (
    SELECT DISTINCT ON (customer_id, n, k) *
    FROM moments JOIN stretches USING (customer_id) JOIN claims USING (customer_id)
    WHERE known <= moment AND day BETWEEN valid_from AND valid_to
    ORDER BY valid_from DESC, change_id DESC NULLS LAST, plan_code DESC),
versions AS (
    SELECT customer_id, n, moment, next_moment, plan_code, run,
           min(day) AS valid_from, max(last_day) AS valid_to
    FROM (SELECT *, k - row_number() OVER (PARTITION BY customer_id, n, plan_code ORDER BY k) AS run
          FROM winners)
    GROUP BY ALL)
SELECT customer_id, plan_code, valid_from, valid_to, min(moment) AS known_from,
       strftime(max(next_moment), '%Y-%m-%d %H:%M:%S.%f') AS known_to
FROM (SELECT *, n - row_number() OVER (
          PARTITION BY customer_id, plan_code, valid_from, valid_to ORDER BY n) AS period
      FROM versions)
GROUP BY customer_id, plan_code, valid_from, valid_to, period"""

MAINTAIN_DIMENSION_FROM_TWO_FEEDS = """WITH RECURSIVE
changes AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY day, change_id NULLS LAST, polled_at) AS n
    FROM (SELECT *, effective_date AS day FROM plan_changes
          WHERE plan_code IS NOT NULL AND effective_date IS NOT NULL
          UNION BY NAME
          SELECT *, polled_at::DATE AS day FROM profile_polls WHERE polled_at >= '2024-09-15') c
    WHERE NOT EXISTS (FROM customer_plan_history h
                      WHERE h.customer_id = c.customer_id AND h.valid_from > c.day)),
states AS (
    SELECT customer_id, 0::BIGINT AS n, NULL::DATE AS day, false AS applied,
           (SELECT [plan_code, NULL, NULL, NULL] FROM customer_plan_history h
            WHERE h.customer_id = c.customer_id AND is_current
            ORDER BY valid_from DESC NULLS LAST, plan_code DESC NULLS LAST LIMIT 1) AS held
    FROM changes c WHERE n = 1
    UNION ALL
    SELECT customer_id, n, day, wanted IS DISTINCT FROM held, wanted
    FROM (SELECT c.*, held,
                 CASE WHEN change_id IS NULL THEN [held[1], status, region, test_arm]
                      ELSE [plan_code, held[2], held[3], held[4]] END AS wanted
          FROM states s JOIN changes c ON c.customer_id = s.customer_id AND c.n = s.n + 1)),
added AS (
    SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY n) AS cut FROM states WHERE applied)
SELECT customer_id, held[1] AS plan_code, held[2] AS status, held[3] AS region, held[4] AS test_arm,
       day AS valid_from, coalesce(cut - 1, DATE '9999-12-31') AS valid_to,
       cut IS NULL AS is_current
FROM added
UNION ALL
SELECT customer_id, plan_code, NULL, NULL, NULL, valid_from, coalesce(cut - 1, valid_to),
       CASE WHEN cut IS NULL THEN is_current ELSE false END
FROM (SELECT *, (SELECT min(day) FROM added a
                 WHERE a.customer_id = h.customer_id AND h.is_current) AS cut
      FROM customer_plan_history h)"""
