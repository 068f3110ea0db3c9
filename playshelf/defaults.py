"""Default dates for the reporting period. Every job that uses one also accepts it as a parameter.

The CLI defaults to the current date instead of ``AS_OF``.
"""

from datetime import date

AS_OF = date(2025, 7, 1)
TRACKING_START_DATE = date(2025, 3, 3)
