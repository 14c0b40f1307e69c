"""The warehouse's reporting period. Jobs use these constants as parameter defaults."""

from datetime import date

CALENDAR_START = date(2009, 12, 1)
CALENDAR_END = date(2011, 12, 31)

# Reference date for recency: the day after the last trading day.
AS_OF = date(2011, 12, 10)

# Seasonality is measured over this many full years from CALENDAR_START, so every month is equally represented.
WHOLE_YEARS = 2
