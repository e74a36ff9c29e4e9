"""Default parameters of the reports.

Every job takes its reference time ``as_of`` (and date ranges) as arguments
instead of reading the clock, so reruns are repeatable.  The defaults below
describe the landed history the jobs are usually run over: it ends on
2025-12-31, so reports default to that day and to the calendar year before.
"""

from __future__ import annotations

import datetime as dt

AS_OF_DATE = dt.date(2025, 12, 31)
AS_OF = dt.datetime(2025, 12, 31, 0, 0, 0)
YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2025, 12, 31)
EARLY_PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
LATE_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
BUSINESS_ZONE = "America/Chicago"

# Sales tax folded into card totals: pre-tax = total / 1.0825.
TAX_DIVISOR = "1.0825"
