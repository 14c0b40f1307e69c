"""Date and time expressions whose results don't depend on the session's time zone or locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "January February March April May June July August September October November December"
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


def date_key(col: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)


def month_start(col: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(col, "month")


def year_month(col: Column | str) -> Column:
    """Format the date as a year-month string, e.g. '2010-03'."""
    return F.substring_index(month_start(col).cast("string"), "-", 2)


def days_apart(earlier: Column | str, later: Column | str) -> Column:
    """Return the number of calendar days between two dates or timestamps."""
    return F.datediff(later, earlier)


def months_apart(earlier: Column | str, later: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def within_years(col_name: str, first_day: date, years: int) -> Column:
    """Check whether the date is between `first_day` (inclusive) and `years` years later (exclusive)."""
    return (F.col(col_name) >= first_day) & (
        F.col(col_name) < F.add_months(F.lit(first_day), 12 * years)
    )


def iso_weekday(col: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(col) + 1


def month_name(col: Column | str) -> Column:
    """Return the month's full English name."""
    return F.element_at(F.split(F.lit(MONTH_NAMES), " "), F.month(col))


def day_name(col: Column | str) -> Column:
    """Return the weekday's full English name."""
    return F.element_at(F.split(F.lit(DAY_NAMES), " "), iso_weekday(col))


def hour_start(col: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), zero, zero
    )


def epoch_seconds(col_name: str) -> Column:
    """Convert a TIMESTAMP_NTZ to exact decimal seconds since the epoch, ignoring daylight saving time."""
    return (F.col(col_name) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
