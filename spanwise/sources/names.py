"""Input column names used by jobs and queries for grouping, ordering and comparison."""

DELIVERY = "file_received_date"
MEMBER = ("member_id",)
SPAN = ("enrollment_start", "enrollment_end")
SPAN_KEY = ("member_id", "enrollment_start")
SPAN_VALUES = ("enrollment_end", "plan_code")

POLL = "polled_at"
# Fields that identify an event for deduplication, in hash input order.
EVENT_FIELDS = ("event_id", "user_id", "event_type", "occurred_at", "payload")

USER = ("user_id",)
LOGIN_TIME = "logged_in_at"

CUSTOMER = ("customer_id",)
PLAN = ("plan_code",)
PROFILE = ("status", "region", "test_arm")

REGION = ("region",)
DATE_ORDER = ("revenue_date", "revenue_usd")
