"""Business defaults. Jobs also accept the report date and SLA as parameters."""

from datetime import date

# The as-of date for ages, recency and overdue shipments. It is fixed rather than read from
# the system clock, so reruns are reproducible.
REPORT_DATE = date(2026, 2, 28)

# An order is late when it ships more than this many days after it was placed.
SLA_DAYS = 7

# A new customer counts as a repeat customer if they reorder within this many days of their first order.
REPURCHASE_WINDOW_DAYS = 365
