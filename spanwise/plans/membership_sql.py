"""DuckDB reference SQL defining the expected results of the membership queries."""

from spanwise.plans.shared_sql import (
    DAYS,
    MONTHS,
    SPANS,
    mean_in_cents,
    month_of,
    plan_as_of,
)

_COVERED = f"""{SPANS}, {DAYS}, {MONTHS},
covered AS (
    SELECT DISTINCT member_id, day, {month_of("day")} AS yearmonth
    FROM spans JOIN (SELECT DATE '2023-12-01' + n::INT AS day FROM range(398) AS t(n))
      ON day BETWEEN enrollment_start AND enrollment_end),
roster AS (SELECT DISTINCT member_id, yearmonth FROM covered)"""

_WINDOWS = f"""{SPANS},
openings AS (
    SELECT DISTINCT member_id, enrollment_start AS window_start FROM spans s
    WHERE NOT EXISTS (FROM spans o WHERE o.member_id = s.member_id
                      AND s.enrollment_start - 1 BETWEEN o.enrollment_start AND o.enrollment_end)),
merged AS (
    SELECT s.member_id, window_start, max(enrollment_end) AS window_end, count(*) AS span_count
    FROM spans s ASOF JOIN openings o
      ON s.member_id = o.member_id AND s.enrollment_start >= o.window_start
    GROUP BY ALL)"""

_OVERLAPPING_MONTHS = f"""enrollments JOIN months
  ON yearmonth BETWEEN {month_of("enrollment_start")} AND {month_of("enrollment_end")}"""

EXPAND_MEMBER_MONTHS = (
    f"WITH {MONTHS} SELECT member_id, months.* FROM {_OVERLAPPING_MONTHS}"
)

MEMBER_MONTH_ROSTER = f"""WITH {MONTHS}
SELECT DISTINCT member_id, months.* FROM {_OVERLAPPING_MONTHS} WHERE member_id IS NOT NULL"""

PRORATE_MEMBER_MONTHS = f"""WITH {SPANS}, {MONTHS}
SELECT spans.*, yearmonth,
       (least(enrollment_end, month_end) - greatest(enrollment_start, month_start) + 1)::INT
           AS covered_days,
       1::DOUBLE AS full_weight,
       if(enrollment_start > month_start, 0.5, 1)::DOUBLE AS half_weight,
       covered_days / day(month_end) AS daily_weight
FROM spans, months WHERE covered_days > 0"""

MONTHLY_MEMBERSHIP = f"""WITH {_COVERED},
flags AS (
    SELECT m.yearmonth, member_id, bool_or(r.yearmonth = m.yearmonth) AS here,
           bool_or(r.yearmonth = {month_of("month_start - 1")}) AS earlier
    FROM months m, roster r GROUP BY ALL)
SELECT yearmonth, month_start, count(*) FILTER (here) AS members,
       count(*) FILTER (here AND NOT earlier) AS joined,
       count(*) FILTER (earlier AND NOT here) AS lapsed
FROM months LEFT JOIN flags USING (yearmonth) GROUP BY ALL"""

DAILY_ENROLLED_MEMBERS = f"""WITH {_COVERED}
SELECT d.day AS census_date, count(c.day) AS members, count(c.day) - count(b.day) AS started,
       count(c.day) - count(a.day) AS ended
FROM days d LEFT JOIN covered c ON c.day = d.day
LEFT JOIN covered b ON b.member_id = c.member_id AND b.day = c.day - 1
LEFT JOIN covered a ON a.member_id = c.member_id AND a.day = c.day + 1
GROUP BY ALL"""

MEMBERS_PER_REPORTING_PERIOD = f"""WITH {_WINDOWS}
SELECT period_code, period_kind, count(member_id) AS span_count,
       count(DISTINCT member_id) AS members,
       (SELECT coalesce(sum(greatest(
                   least(window_end, period_end) - greatest(window_start, period_start) + 1, 0)), 0)
        FROM merged)::BIGINT AS member_days
FROM reporting_periods LEFT JOIN spans
  ON greatest(enrollment_start, period_start) <= least(enrollment_end, period_end)
GROUP BY period_code, period_kind, period_start, period_end"""

MERGE_ENROLLMENT_SPANS = f"WITH {_WINDOWS} SELECT * FROM merged"

COVERAGE_GAPS = f"""WITH {_WINDOWS},
gaps AS (
    SELECT a.member_id, a.window_end + 1 AS gap_start, min(b.window_start) - 1 AS gap_end
    FROM merged a JOIN merged b ON a.member_id = b.member_id AND b.window_start > a.window_end
    GROUP BY a.member_id, a.window_end)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
       len([m FOR m IN generate_series(date_trunc('month', gap_start), gap_end, INTERVAL 1 MONTH)
            IF m >= gap_start AND last_day(m) <= gap_end])::INT AS whole_months
FROM gaps"""

CONTINUOUS_ENROLLMENT = f"""WITH {_COVERED},
grid AS (
    SELECT member_id, day, yearmonth IS NOT NULL AS enrolled
    FROM (SELECT * FROM (SELECT DISTINCT member_id FROM covered WHERE year(day) = 2024), days)
    LEFT JOIN covered USING (member_id, day)),
runs AS (
    SELECT member_id, enrolled, count(*)::INT AS length
    FROM (SELECT *, day - (row_number() OVER (
              PARTITION BY member_id, enrolled ORDER BY day))::INT AS run FROM grid)
    GROUP BY member_id, enrolled, run)
SELECT member_id, (sum(length) FILTER (enrolled))::INT AS covered_days,
       max(length) FILTER (enrolled) AS longest_run_days,
       (count(*) FILTER (NOT enrolled))::INT AS gap_count,
       coalesce(max(length) FILTER (NOT enrolled), 0) AS longest_gap_days
FROM runs GROUP BY member_id"""

ENROLLMENT_COHORT_RETENTION = f"""WITH {_COVERED},
cohorts AS (
    SELECT member_id, {month_of("min(enrollment_start)")} AS cohort_yearmonth
    FROM spans GROUP BY member_id HAVING year(min(enrollment_start)) = 2024)
SELECT cohort_yearmonth, m.yearmonth - cohort_yearmonth AS months_since, count(*) AS cohort_size,
       count(r.member_id) AS enrolled, count(r.member_id) / count(*) AS retention
FROM cohorts c JOIN months m ON m.yearmonth >= cohort_yearmonth
LEFT JOIN roster r ON r.member_id = c.member_id AND r.yearmonth = m.yearmonth
GROUP BY 1, 2"""

OVERLAPPING_ENROLLMENTS = f"""WITH {SPANS}
SELECT DISTINCT member_id, a.enrollment_start AS first_start, a.enrollment_end AS first_end,
       b.enrollment_start AS second_start, b.enrollment_end AS second_end,
       least(first_end, second_end) AS overlap_end
FROM spans a JOIN spans b USING (member_id)
WHERE [first_start, first_end] < [second_start, second_end] AND second_start <= first_end"""

ENROLLMENT_PLAN_OVERLAPS = f"""WITH {SPANS}
SELECT spans.*, plan_code, valid_from, valid_to,
       greatest(enrollment_start, valid_from) AS overlap_start,
       least(enrollment_end, valid_to) AS overlap_end
FROM spans JOIN customer_plan_history ON member_id = customer_id
WHERE valid_from <= valid_to AND overlap_start <= overlap_end"""

MONTHLY_SUBSCRIPTION_BILLING = f"""WITH {_COVERED},
billable AS (
    SELECT member_id, yearmonth, min(day) AS billing_date
    FROM covered WHERE year(day) = 2024 GROUP BY ALL),
planned AS (SELECT *, {plan_as_of("member_id", "billing_date")} AS plan_code FROM billable)
SELECT *, (SELECT arg_max(monthly_rate_usd, valid_from) FROM plan_rates r
           WHERE r.plan_code = p.plan_code
             AND billing_date BETWEEN valid_from AND valid_to) AS amount_usd
FROM planned p"""

PRORATED_PLAN_BILLING = f"""WITH {_COVERED},
planned AS (
    SELECT *, {plan_as_of("member_id", "day")} AS plan_code FROM covered WHERE year(day) = 2024),
prices AS (
    SELECT plan_code, day, arg_max(monthly_rate_usd, valid_from) AS rate
    FROM plan_rates JOIN days ON day BETWEEN valid_from AND valid_to GROUP BY ALL)
SELECT member_id, yearmonth, plan_code, count(*)::INT AS billed_days,
       {mean_in_cents("sum(rate)", "day(last_day(min(day)))")} AS amount_usd
FROM planned JOIN prices USING (plan_code, day) GROUP BY member_id, yearmonth, plan_code"""

REVENUE_OUTSIDE_ENROLLMENT = f"""WITH {SPANS}
SELECT *,
       (SELECT max(enrollment_end) FROM spans
        WHERE member_id = customer_id AND enrollment_end < occurred_at) AS last_covered_day,
       (SELECT min(enrollment_start) FROM spans
        WHERE member_id = customer_id AND enrollment_start > occurred_at) AS next_covered_day
FROM revenue_events
WHERE customer_id IS NOT NULL AND occurred_at IS NOT NULL AND NOT EXISTS (
    FROM spans
    WHERE member_id = customer_id AND occurred_at BETWEEN enrollment_start AND enrollment_end)"""

REVENUE_PER_MEMBER_MONTH = f"""WITH {_COVERED},
totals AS (
    SELECT yearmonth,
           (SELECT count(*) FROM roster r WHERE r.yearmonth = m.yearmonth) AS member_months,
           (SELECT coalesce(sum(amount_usd), 0)
            FROM revenue_events JOIN roster r ON member_id = customer_id
            WHERE r.yearmonth = m.yearmonth
              AND occurred_at BETWEEN month_start AND month_end)::DECIMAL(20, 2) AS revenue_usd
    FROM months m)
SELECT *, revenue_usd::DOUBLE / nullif(member_months, 0) AS per_member_usd,
       (sum(revenue_usd) OVER w)::DOUBLE / nullif(sum(member_months) OVER w, 0)
           AS ytd_per_member_usd
FROM totals WINDOW w AS (ORDER BY yearmonth)"""

SETTLE_BILLS_OLDEST_FIRST = f"""WITH {DAYS},
bills AS (
    SELECT *, sum(amount_usd) OVER (PARTITION BY member_id ORDER BY yearmonth) AS owed
    FROM ({MONTHLY_SUBSCRIPTION_BILLING}) WHERE amount_usd > 0),
funds AS (
    SELECT member_id, day, coalesce(sum(amount_usd), 0) AS funds
    FROM (FROM (SELECT DISTINCT member_id FROM bills), days)
    LEFT JOIN revenue_events
      ON customer_id = member_id AND occurred_at BETWEEN DATE '2024-01-01' AND day
    GROUP BY ALL)
SELECT member_id, yearmonth, billing_date, amount_usd AS billed_usd,
       greatest(least(arg_max(funds, day) - owed + amount_usd, amount_usd), 0)::DECIMAL(10, 2)
           AS paid_usd,
       nullif(greatest(max(day) FILTER (funds < owed) + 1, billing_date), DATE '2025-01-01')
           AS settled_on
FROM bills JOIN funds USING (member_id)
GROUP BY member_id, yearmonth, billing_date, amount_usd, owed"""
