"""Default reporting dates and periods for the predefined queries."""

from datetime import date

from spanwise.functions.dates import Horizon

REPORTING_YEAR = Horizon.year(2024)
BILLED_HALF_YEAR = Horizon(date(2024, 1, 1), date(2024, 6, 30))
PLAN_LOOKUP_DATE = date(2024, 3, 15)
OBSERVED_MONTH_ENDS = Horizon(date(2023, 12, 31), date(2024, 8, 31))
HOLDOUT_PERIOD = Horizon(date(2024, 12, 4), date(2024, 12, 31))
LAPSE_CUTOFF = date(2024, 10, 1)

# Snapshot date of the stored plan history (inclusive); its change feeds start the next day.
HISTORY_STORED_ON = date(2024, 9, 14)
