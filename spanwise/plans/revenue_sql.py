"""DuckDB reference SQL defining the expected results of the revenue window queries."""

from spanwise.plans.shared_sql import mean_in_cents, month_of

_NUMBERED_REVENUE = """placed AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY region ORDER BY revenue_date NULLS LAST, revenue_usd NULLS LAST) AS place
    FROM daily_revenue)"""

_DATE_ORDER_WINDOW = "FROM placed WINDOW w AS (PARTITION BY region ORDER BY place)"

REGION_DAYS = """region_days AS (
    SELECT region, revenue_date, sum(revenue_usd)::DECIMAL(20, 2) AS revenue_usd
    FROM daily_revenue WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)"""

_FRAME_MEAN = mean_in_cents(
    "sum(revenue_usd) OVER frame", "count(revenue_usd) OVER frame"
)

REVENUE_WINDOW_REPORT = f"""WITH {_NUMBERED_REVENUE}
SELECT * EXCLUDE (place), (sum(revenue_usd) OVER w)::DECIMAL(20, 2) AS running_total,
       {_FRAME_MEAN} AS rolling_3day_avg,
       row_number() OVER (
           PARTITION BY region ORDER BY revenue_usd DESC NULLS LAST, place) AS row_num,
       rank() OVER best AS rnk, dense_rank() OVER best AS dense_rnk,
       lag(revenue_usd) OVER w AS prev_day,
       (revenue_usd - prev_day)::DECIMAL(11, 2) AS day_over_day_change
{_DATE_ORDER_WINDOW}, frame AS (PARTITION BY region ORDER BY place ROWS 2 PRECEDING),
       best AS (PARTITION BY region ORDER BY revenue_usd DESC NULLS LAST)"""

REVENUE_CENTERED_AVERAGE = f"""WITH {_NUMBERED_REVENUE}
SELECT * EXCLUDE (place), {_FRAME_MEAN} AS centered_avg FROM placed
WINDOW frame AS (PARTITION BY region ORDER BY place ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"""

REVENUE_NEXT_DAY_CHANGE = f"""WITH {_NUMBERED_REVENUE}
SELECT * EXCLUDE (place), lead(revenue_usd) OVER w AS next_day,
       (next_day - revenue_usd)::DECIMAL(11, 2) AS change_to_next
{_DATE_ORDER_WINDOW}"""

REVENUE_CHANGE_ZERO_FILLED = f"""WITH {_NUMBERED_REVENUE}
SELECT * EXCLUDE (place), coalesce(lag(revenue_usd) OVER w, 0)::DECIMAL(10, 2) AS prev_day,
       coalesce(revenue_usd - lag(revenue_usd) OVER w, 0)::DECIMAL(11, 2) AS day_over_day_change
{_DATE_ORDER_WINDOW}"""

REVENUE_CALENDAR_WINDOW = f"""
SELECT *, (sum(revenue_usd) OVER frame)::DECIMAL(20, 2) AS sum_3day,
       count(revenue_usd) OVER frame AS count_3day, {_FRAME_MEAN} AS avg_3day
FROM daily_revenue WHERE revenue_date IS NOT NULL
WINDOW frame AS (PARTITION BY region ORDER BY revenue_date RANGE INTERVAL 2 DAYS PRECEDING)"""

REVENUE_SHARE_OF_REGION = """
SELECT *, (sum(revenue_usd) OVER (PARTITION BY region))::DECIMAL(20, 2) AS region_total,
       revenue_usd::DOUBLE / nullif(region_total, 0)::DOUBLE AS revenue_share
FROM daily_revenue"""

TOP_REVENUE_DAYS = f"""WITH {REGION_DAYS}
SELECT a.region, {month_of("a.revenue_date")} AS yearmonth, a.revenue_date, a.revenue_usd,
       1 + count(*) FILTER (b.revenue_usd > a.revenue_usd) AS rnk
FROM region_days a JOIN region_days b
  ON a.region = b.region AND last_day(a.revenue_date) = last_day(b.revenue_date)
GROUP BY 1, 2, 3, 4 HAVING rnk <= 3"""

FILL_MISSING_REVENUE_DAYS = f"""WITH {REGION_DAYS},
grid AS (
    SELECT region, unnest(generate_series(
        min(revenue_date), max(revenue_date), INTERVAL 1 DAY))::DATE AS revenue_date
    FROM region_days GROUP BY region),
filled AS (
    SELECT region, revenue_date, coalesce(revenue_usd, 0)::DECIMAL(20, 2) AS revenue_usd,
           region_days.revenue_usd IS NULL AS is_filled
    FROM grid LEFT JOIN region_days USING (region, revenue_date))
SELECT f.*, (f.revenue_usd - d.revenue_usd)::DECIMAL(21, 2) AS day_over_day_change,
       (f.revenue_usd - w.revenue_usd)::DECIMAL(21, 2) AS week_over_week_change
FROM filled f LEFT JOIN filled d ON d.region = f.region AND d.revenue_date = f.revenue_date - 1
LEFT JOIN filled w ON w.region = f.region AND w.revenue_date = f.revenue_date - 7"""

REVENUE_REPORTING_OUTAGES = f"""WITH missing AS (
    SELECT *, revenue_date - (row_number() OVER (
        PARTITION BY region ORDER BY revenue_date))::INT AS run
    FROM ({FILL_MISSING_REVENUE_DAYS}) WHERE is_filled)
SELECT region, min(revenue_date) AS outage_start, max(revenue_date) AS outage_end,
       count(*)::INT AS outage_days
FROM missing GROUP BY region, run"""

CUSTOMER_RUNNING_REVENUE = """WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY occurred_at, event_id NULLS LAST, amount_usd NULLS LAST) AS event_num
    FROM revenue_events WHERE customer_id IS NOT NULL AND occurred_at IS NOT NULL)
SELECT *, (sum(amount_usd) OVER w)::DECIMAL(20, 2) AS running_total,
       (occurred_at - lag(occurred_at) OVER w)::INT AS days_since_prev
FROM numbered WINDOW w AS (PARTITION BY customer_id ORDER BY event_num)"""

CUSTOMER_REVENUE_RANKS = f"""WITH totals AS (
    SELECT date_trunc('month', occurred_at) AS began, customer_id,
           sum(amount_usd)::DECIMAL(20, 2) AS revenue_usd
    FROM revenue_events WHERE COLUMNS(* EXCLUDE (event_id)) IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER w AS rnk, dense_rank() OVER w AS dense_rnk
    FROM totals WINDOW w AS (PARTITION BY began ORDER BY revenue_usd DESC))
SELECT {month_of("r.began")} AS yearmonth, r.* EXCLUDE (began), p.rnk AS prev_month_rnk
FROM ranked r LEFT JOIN ranked p
  ON p.customer_id = r.customer_id AND p.began + INTERVAL 1 MONTH = r.began"""
