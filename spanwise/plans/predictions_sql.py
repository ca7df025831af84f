"""DuckDB reference SQL for the deterministic parts of the prediction queries."""

from spanwise.plans.revenue_sql import REGION_DAYS
from spanwise.plans.shared_sql import COMPLETE_LOGINS, minutes, plan_as_of

PROJECT_PLAN_MIX = f"""WITH RECURSIVE
held AS (
    SELECT id, n, {plan_as_of("id", "make_date(2024, n, 1) - 1")} AS plan_code
    FROM (SELECT DISTINCT customer_id AS id FROM customer_plan_history), range(1, 10) AS t(n)),
pairs AS (
    SELECT a.plan_code AS origin, b.plan_code AS target
    FROM held a JOIN held b ON a.id = b.id AND b.n = a.n + 1),
plans AS (
    SELECT plan_code, count(*) FILTER (n = 9) AS holders, count(*) FILTER (n < 9) AS starts
    FROM held WHERE plan_code IS NOT NULL GROUP BY ALL),
rates AS MATERIALIZED (
    SELECT a.plan_code AS origin, b.plan_code AS target,
           if(a.starts = 0, (a.plan_code = b.plan_code)::INT,
              (SELECT count(*) FROM pairs p
               WHERE p.origin = a.plan_code AND p.target = b.plan_code) / a.starts) AS rate
    FROM plans a, plans b),
projected(months_ahead, plan_code, expected_customers) AS (
    SELECT 0, plan_code, holders::DOUBLE FROM plans
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * rate)
    FROM projected JOIN rates ON origin = plan_code WHERE months_ahead < 12 GROUP BY 1, 2)
SELECT * FROM projected"""

# Input to the mixture model: log10 of the minutes between a user's consecutive logins.
LOG_LOGIN_GAPS = f"""WITH paused AS (
    SELECT *, lag(logged_in_at) OVER (PARTITION BY user_id ORDER BY logged_in_at) AS previous
    FROM (SELECT DISTINCT * FROM login_events WHERE {COMPLETE_LOGINS}))
SELECT log10({minutes("previous", "logged_in_at")}) AS x FROM paused WHERE previous IS NOT NULL"""

# The revenue forecast result, excluding the model's output column.
HELD_OUT_REVENUE = f"""WITH {REGION_DAYS},
recent AS (
    SELECT * FROM region_days WHERE revenue_date < DATE '2024-12-04'
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY revenue_date DESC) <= 28),
grid AS (
    SELECT region, DATE '2024-12-04' + unnest(range(28))::INT AS revenue_date,
           median(revenue_usd::DOUBLE) AS baseline_usd
    FROM recent GROUP BY region HAVING count(*) = 28)
SELECT region, revenue_date, revenue_usd AS actual_usd, baseline_usd
FROM grid LEFT JOIN region_days USING (region, revenue_date)"""

# The lapse prediction result, excluding the model's output column.
LAPSE_OUTCOMES = f"""
SELECT user_id, (count(DISTINCT elapsed) FILTER (elapsed BETWEEN -90 AND -1))::INT AS active_days,
       NOT bool_or(elapsed BETWEEN 0 AND 59) AS lapsed
FROM (SELECT user_id, logged_in_at::DATE - DATE '2024-10-01' AS elapsed
      FROM login_events WHERE {COMPLETE_LOGINS})
GROUP BY user_id HAVING active_days > 0"""
