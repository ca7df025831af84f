"""Explicit schemas for the input tables. Schemas are never inferred from files."""

ENROLLMENT_SNAPSHOTS = (
    "file_received_date date, member_id bigint, enrollment_start date, enrollment_end date, "
    "plan_code string"
)
ENROLLMENT_FILE_LINES = (
    "file_name string, file_received_date date, line_no bigint, line_text string"
)
ENROLLMENTS = "member_id bigint, enrollment_start date, enrollment_end date"
REPORTING_PERIODS = (
    "period_code string, period_kind string, period_start date, period_end date"
)
STAGING_EVENTS = (
    "event_id string, user_id bigint, event_type string, occurred_at timestamp_ntz, "
    "payload string, polled_at timestamp_ntz"
)
LOGIN_EVENTS = "user_id bigint, logged_in_at timestamp_ntz"
CUSTOMER_PLAN_HISTORY = "customer_id bigint, plan_code string, valid_from date, valid_to date, is_current boolean"
PLAN_CHANGES = (
    "change_id bigint, customer_id bigint, plan_code string, effective_date date, "
    "recorded_at timestamp_ntz"
)
PLAN_RATES = (
    "plan_code string, valid_from date, valid_to date, monthly_rate_usd decimal(10,2)"
)
PROFILE_POLLS = "customer_id bigint, polled_at timestamp_ntz, status string, region string, test_arm string"
REVENUE_EVENTS = (
    "event_id bigint, customer_id bigint, occurred_at date, amount_usd decimal(10,2)"
)
DAILY_REVENUE = "region string, revenue_date date, revenue_usd decimal(10,2)"

BY_TABLE = {
    "enrollment_snapshots": ENROLLMENT_SNAPSHOTS,
    "enrollment_file_lines": ENROLLMENT_FILE_LINES,
    "enrollments": ENROLLMENTS,
    "reporting_periods": REPORTING_PERIODS,
    "staging_events": STAGING_EVENTS,
    "login_events": LOGIN_EVENTS,
    "customer_plan_history": CUSTOMER_PLAN_HISTORY,
    "plan_changes": PLAN_CHANGES,
    "plan_rates": PLAN_RATES,
    "profile_polls": PROFILE_POLLS,
    "revenue_events": REVENUE_EVENTS,
    "daily_revenue": DAILY_REVENUE,
}
