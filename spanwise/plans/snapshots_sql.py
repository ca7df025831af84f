"""DuckDB reference SQL for the snapshot queries."""

from spanwise.plans.shared_sql import DAYS, MONTHS, ROSTER_LINES, SPANS, month_of

_SNAPSHOTS = """reports AS (
    SELECT * FROM enrollment_snapshots
    WHERE file_received_date IS NOT NULL AND member_id IS NOT NULL AND enrollment_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_received_date, member_id, enrollment_start
        ORDER BY enrollment_end DESC NULLS LAST, plan_code DESC NULLS LAST) = 1),
deliveries AS (SELECT DISTINCT file_received_date AS known_on FROM reports),
known AS (
    SELECT * FROM deliveries JOIN reports ON file_received_date <= known_on
    QUALIFY file_received_date = max(file_received_date) OVER (
        PARTITION BY known_on, member_id, enrollment_start)),
latest AS (SELECT * FROM known WHERE known_on = (SELECT max(known_on) FROM deliveries))"""

RESOLVE_ENROLLMENT_SNAPSHOTS = """
SELECT DISTINCT ON (member_id, enrollment_start)
       * EXCLUDE (file_received_date), file_received_date AS resolved_from_file
FROM enrollment_snapshots
ORDER BY file_received_date DESC NULLS LAST, enrollment_end DESC NULLS LAST,
         plan_code DESC NULLS LAST"""

UPSERT_SNAPSHOT_DELIVERIES = f"""WITH {_SNAPSHOTS}
SELECT member_id, enrollment_start, l.enrollment_end, l.plan_code,
       l.file_received_date AS resolved_from_file, min(r.file_received_date) AS first_file,
       count(*) AS delivery_count
FROM latest l JOIN reports r USING (member_id, enrollment_start) GROUP BY ALL"""

LOAD_ENROLLMENT_FILES = f"""WITH {ROSTER_LINES}
SELECT file_name, file_received_date, line_no, member_id IS NOT NULL AS accepted, member_id,
       enrollment_start, enrollment_end, plan_code
FROM enrollment_file_lines LEFT JOIN sound_lines USING (file_name, file_received_date, line_no)
WHERE line_no > 1"""

DELIVERY_CHANGES = f"""WITH {_SNAPSHOTS},
steps AS (
    SELECT known_on, lag(known_on) OVER (ORDER BY known_on) AS earlier FROM deliveries
    QUALIFY earlier IS NOT NULL),
o AS (SELECT * FROM steps JOIN reports ON file_received_date = earlier),
n AS (SELECT * FROM steps JOIN reports ON file_received_date = known_on)
SELECT known_on AS file_received_date, member_id, enrollment_start,
       CASE WHEN o.earlier IS NULL THEN 'added' WHEN n.earlier IS NULL THEN 'dropped'
            ELSE 'changed' END AS change_kind,
       o.enrollment_end AS old_end, n.enrollment_end AS new_end,
       o.plan_code AS old_plan, n.plan_code AS new_plan
FROM o FULL JOIN n USING (known_on, member_id, enrollment_start)
WHERE change_kind <> 'changed' OR old_end IS DISTINCT FROM new_end
   OR old_plan IS DISTINCT FROM new_plan"""

DELIVERY_COMPLETENESS = f"""WITH {_SNAPSHOTS},
sizes AS (
    SELECT file_received_date, count(*) AS spans,
           count(*) FILTER (enrollment_end = DATE '9999-12-31') AS open_spans,
           lag(file_received_date) OVER (ORDER BY file_received_date) AS earlier
    FROM reports GROUP BY file_received_date),
expected AS (
    SELECT s.file_received_date, count(*) AS due, count(*) - count(n.member_id) AS vanished
    FROM sizes s JOIN reports o
      ON o.file_received_date = earlier AND o.enrollment_end = DATE '9999-12-31'
    LEFT JOIN reports n ON n.file_received_date = s.file_received_date
      AND n.member_id = o.member_id AND n.enrollment_start = o.enrollment_start
    GROUP BY ALL)
SELECT file_received_date, spans, open_spans,
       CASE WHEN earlier IS NOT NULL THEN coalesce(vanished, 0) END AS vanished_spans,
       vanished / due AS vanished_share
FROM sizes LEFT JOIN expected USING (file_received_date)"""

DROPPED_SPANS = f"""WITH {_SNAPSHOTS}
SELECT member_id, enrollment_start, enrollment_end, plan_code, file_received_date AS last_file,
       (SELECT min(d.known_on) FROM deliveries d
        WHERE d.known_on > file_received_date) AS missing_since,
       coalesce(enrollment_end = DATE '9999-12-31', false) AS still_open
FROM latest WHERE file_received_date < known_on"""

SPAN_VERSION_HISTORY = f"""WITH {_SNAPSHOTS},
changes AS (
    SELECT * FROM reports
    WINDOW w AS (PARTITION BY member_id, enrollment_start ORDER BY file_received_date)
    QUALIFY row_number() OVER w = 1 OR enrollment_end IS DISTINCT FROM lag(enrollment_end) OVER w
         OR plan_code IS DISTINCT FROM lag(plan_code) OVER w)
SELECT member_id, enrollment_start, enrollment_end, plan_code, file_received_date AS known_from,
       coalesce(lead(file_received_date) OVER v - 1, DATE '9999-12-31') AS known_to,
       lead(file_received_date) OVER v IS NULL AS is_current
FROM changes WINDOW v AS (PARTITION BY member_id, enrollment_start ORDER BY file_received_date)"""

ROSTER_FROM_SNAPSHOTS = f"""WITH {_SNAPSHOTS}, {DAYS}
SELECT member_id, {month_of("day")} AS yearmonth,
       first(plan_code ORDER BY enrollment_start DESC) AS plan_code,
       first(file_received_date ORDER BY enrollment_start DESC) AS resolved_from_file,
       count(DISTINCT day)::INT AS covered_days
FROM latest JOIN days ON day BETWEEN enrollment_start AND enrollment_end GROUP BY 1, 2"""

RETROACTIVE_ROSTER_ADJUSTMENTS = f"""WITH {_SNAPSHOTS}, {DAYS},
rosters AS (
    SELECT DISTINCT known_on, member_id, {month_of("day")} AS yearmonth
    FROM known JOIN days ON day BETWEEN enrollment_start AND enrollment_end
    WHERE day <= DATE '2024-06-30'),
billed AS (
    SELECT member_id, yearmonth FROM rosters
    WHERE known_on = (SELECT max(known_on) FROM deliveries WHERE known_on <= DATE '2024-06-30')),
settled AS (
    SELECT member_id, yearmonth FROM rosters
    WHERE known_on = (SELECT max(known_on) FROM deliveries))
SELECT *, 1 AS adjustment FROM (FROM settled EXCEPT FROM billed)
UNION ALL SELECT *, -1 FROM (FROM billed EXCEPT FROM settled)"""

MEMBERSHIP_AS_KNOWN_BY_DELIVERY = f"""WITH {_SNAPSHOTS}, {MONTHS},
counts AS (
    SELECT known_on, yearmonth, count(DISTINCT member_id) FILTER (
        enrollment_start <= enrollment_end AND enrollment_start <= month_end
        AND enrollment_end >= month_start) AS members
    FROM known, months GROUP BY ALL)
SELECT *, members - lag(members) OVER (PARTITION BY yearmonth ORDER BY known_on) AS members_change
FROM counts"""

RECONCILE_ENROLLMENTS_WITH_SNAPSHOTS = f"""WITH {_SNAPSHOTS}, {DAYS}, {SPANS},
sides AS (
    SELECT member_id, enrollment_start, enrollment_end, 'own' AS side FROM spans
    UNION ALL SELECT member_id, enrollment_start, enrollment_end, 'supplier' FROM latest),
lone AS (
    SELECT member_id, day, min(side) AS covered_by
    FROM sides JOIN days ON day BETWEEN enrollment_start AND enrollment_end
    GROUP BY ALL HAVING count(DISTINCT side) = 1),
runs AS (
    SELECT *, day - (row_number() OVER (
        PARTITION BY member_id, covered_by ORDER BY day))::INT AS run
    FROM lone)
SELECT member_id, min(day) AS range_start, max(day) AS range_end, covered_by,
       count(*)::INT AS range_days
FROM runs GROUP BY member_id, covered_by, run"""

BILL_DELIVERIES_WITH_CORRECTIONS = f"""WITH {_SNAPSHOTS}, {MONTHS},
planned AS (
    SELECT DISTINCT ON (known_on, member_id, yearmonth)
           known_on AS posted_on, member_id, yearmonth, plan_code
    FROM known JOIN months ON enrollment_start <= month_end AND enrollment_end >= month_start
    WHERE enrollment_start <= enrollment_end ORDER BY enrollment_start DESC),
dues AS (
    SELECT posted_on, member_id, yearmonth, plan_code,
           coalesce((SELECT arg_max(monthly_rate_usd, valid_from) FROM plan_rates r
                     WHERE r.plan_code = p.plan_code
                       AND month_start BETWEEN valid_from AND valid_to), 0) AS due_usd
    FROM (FROM deliveries AS d(posted_on), months, (SELECT DISTINCT member_id FROM reports)
          WHERE month_start <= posted_on)
    LEFT JOIN planned p USING (posted_on, member_id, yearmonth))
SELECT * REPLACE (due_usd::DECIMAL(10, 2) AS due_usd),
       (due_usd - lag(due_usd, 1, 0) OVER (
           PARTITION BY member_id, yearmonth ORDER BY posted_on))::DECIMAL(11, 2) AS amount_usd
FROM dues QUALIFY amount_usd != 0"""
