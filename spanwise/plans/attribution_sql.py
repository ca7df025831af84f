"""DuckDB reference SQL for the attribution queries."""

from spanwise.plans.shared_sql import (
    VALID_CHANGES,
    MONTHS,
    changed_history,
    month_of,
    plan_as_of,
)

_NUMBERED_EVENTS = (
    "e AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM revenue_events)"
)
_EVENT_COLUMNS = "event_id, e.customer_id, occurred_at, amount_usd"

UPDATE_HISTORY_AND_ATTRIBUTE_REVENUE = f"""
SELECT revenue_events.*, plan_code AS plan_at_event_time
FROM revenue_events JOIN {changed_history(VALID_CHANGES)} USING (customer_id)
WHERE valid_from <= occurred_at AND occurred_at <= valid_to"""

ATTRIBUTE_REVENUE_ONCE = f"""WITH {_NUMBERED_EVENTS}
SELECT {_EVENT_COLUMNS},
       first(plan_code ORDER BY valid_from DESC, plan_code DESC NULLS LAST) AS plan_at_event_time,
       max(valid_from) AS plan_valid_from, count(valid_from) AS matching_versions
FROM e LEFT JOIN customer_plan_history h
  ON e.customer_id = h.customer_id AND valid_from <= occurred_at AND occurred_at <= valid_to
GROUP BY id, {_EVENT_COLUMNS}"""

MONTHLY_REVENUE_BY_PLAN = f"""WITH planned AS (
    SELECT date_trunc('month', occurred_at) AS began, amount_usd,
           {plan_as_of("e.customer_id", "occurred_at")} AS plan_code
    FROM revenue_events e WHERE occurred_at IS NOT NULL AND amount_usd IS NOT NULL),
totals AS (
    SELECT began, plan_code, count(*) AS event_count, sum(amount_usd)::DECIMAL(20, 2) AS revenue_usd
    FROM planned GROUP BY ALL)
SELECT {month_of("t.began")} AS yearmonth, t.plan_code, t.event_count, t.revenue_usd,
       (sum(t.revenue_usd) OVER (PARTITION BY t.plan_code ORDER BY t.began))::DECIMAL(20, 2)
           AS running_total,
       t.revenue_usd::DOUBLE / nullif(sum(t.revenue_usd) OVER (PARTITION BY t.began), 0)::DOUBLE
           AS share_of_month,
       (t.revenue_usd - p.revenue_usd)::DECIMAL(21, 2) AS month_over_month_change
FROM totals t LEFT JOIN totals p
  ON p.plan_code IS NOT DISTINCT FROM t.plan_code AND p.began + INTERVAL 1 MONTH = t.began"""

MONTH_END_RECURRING_REVENUE = f"""WITH {MONTHS},
held AS (
    SELECT month_end, {plan_as_of("id", "month_end")} AS plan_code
    FROM (SELECT DISTINCT customer_id AS id FROM customer_plan_history), months),
priced AS (
    SELECT *, (SELECT arg_max(monthly_rate_usd, valid_from) FROM plan_rates r
               WHERE r.plan_code = c.plan_code
                 AND month_end BETWEEN valid_from AND valid_to) AS monthly_rate_usd
    FROM (SELECT month_end, plan_code, count(*) AS customers
          FROM held WHERE plan_code IS NOT NULL GROUP BY ALL) c)
SELECT *, (customers * monthly_rate_usd)::DECIMAL(20, 2) AS recurring_revenue_usd FROM priced"""

RECURRING_REVENUE_MOVEMENTS = f"""WITH held AS (
    SELECT *, {plan_as_of("id", "month_end")} AS plan_code
    FROM (SELECT DISTINCT customer_id AS id FROM customer_plan_history),
         (SELECT n, last_day(DATE '2023-12-01' + to_months(n::INT)) AS month_end
          FROM range(13) AS t(n))),
priced AS (
    SELECT *, (SELECT coalesce(arg_max(monthly_rate_usd, valid_from), 0) FROM plan_rates r
               WHERE r.plan_code = held.plan_code
                 AND month_end BETWEEN valid_from AND valid_to) AS rate
    FROM held)
SELECT {month_of("b.month_end")} AS yearmonth,
       CASE WHEN a.plan_code IS NULL THEN 'joined' WHEN b.plan_code IS NULL THEN 'left'
            WHEN a.plan_code <> b.plan_code THEN 'changed_plan'
            ELSE 'changed_price' END AS movement,
       count(*) AS customers, sum(b.rate - a.rate)::DECIMAL(20, 2) AS change_usd
FROM priced a JOIN priced b ON a.id = b.id AND b.n = a.n + 1
WHERE a.plan_code IS DISTINCT FROM b.plan_code OR a.rate <> b.rate GROUP BY 1, 2"""

RESTATED_REVENUE = f"""WITH {_NUMBERED_EVENTS},
candidates AS (
    SELECT customer_id, plan_code, valid_from, valid_to, NULL AS change_id, valid_from AS recorded
    FROM customer_plan_history
    UNION ALL
    SELECT customer_id, plan_code, effective_date, DATE 'infinity', change_id, recorded_at::DATE
    FROM plan_changes)
SELECT {_EVENT_COLUMNS},
       first(plan_code ORDER BY valid_from DESC, change_id DESC NULLS LAST, plan_code DESC)
           FILTER (recorded <= occurred_at) AS booked_plan,
       first(plan_code ORDER BY valid_from DESC, change_id DESC NULLS LAST, plan_code DESC)
           AS final_plan
FROM e JOIN candidates c
  ON e.customer_id = c.customer_id AND valid_from <= occurred_at AND occurred_at <= valid_to
WHERE plan_code IS NOT NULL
GROUP BY id, {_EVENT_COLUMNS} HAVING booked_plan IS DISTINCT FROM final_plan"""

REVENUE_BY_TEST_ARM = """WITH armed AS (
    SELECT *, (SELECT test_arm FROM profile_polls p
               WHERE p.customer_id = e.customer_id AND polled_at::DATE <= occurred_at
               ORDER BY polled_at DESC LIMIT 1) AS test_arm
    FROM revenue_events e WHERE amount_usd IS NOT NULL),
arms AS (
    SELECT test_arm, count(DISTINCT customer_id) AS exposed_customers
    FROM profile_polls WHERE test_arm IS NOT NULL GROUP BY ALL)
SELECT test_arm, exposed_customers, count(DISTINCT customer_id) AS paying_customers,
       count(customer_id) AS event_count,
       coalesce(sum(amount_usd), 0)::DECIMAL(20, 2) AS revenue_usd,
       revenue_usd::DOUBLE / exposed_customers AS revenue_per_exposed
FROM arms LEFT JOIN armed USING (test_arm) GROUP BY test_arm, exposed_customers"""
