"""Date and duration helpers. Calendar dates use UTC regardless of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from playshelf.functions.scalars import ColumnOrName, as_column

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

RUN_TIMESTAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), timezone.utc)


def epoch_seconds(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return int(start_of_day(day).timestamp())


def in_date_range(moment: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp is in ``[start, end)``, using a range predicate that can be pushed down to the scan."""
    moment = as_column(moment)
    return (moment >= start_of_day(start)) & (moment < start_of_day(end))


def epoch_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(seconds) / DAY_SECONDS).cast("int"))


def utc_date(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_date(F.unix_seconds(moment))


def end_of_day(moment: ColumnOrName) -> Column:
    """Return the next UTC midnight after a timestamp."""
    return F.timestamp_seconds(
        (F.floor(F.unix_seconds(moment) / DAY_SECONDS) + 1) * DAY_SECONDS
    )


def start_of_week(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return F.date_sub(day, F.weekday(day))


def days_since(moment: ColumnOrName, as_of: Column) -> Column:
    """Count the days from a timestamp's UTC date to ``as_of``. The result is negative for dates after ``as_of``."""
    return F.datediff(as_of, utc_date(moment))


def minutes_to_hours(minutes: ColumnOrName) -> Column:
    """Convert integer minutes to hours, rounded to two decimal places. Rounding ties cannot occur."""
    return F.rint(as_column(minutes) * 100 / 60) / 100


def run_stamp(moment: ColumnOrName) -> Column:
    """Format a timestamp for snapshot names, in UTC and truncated to seconds: ``2025-06-26_03-04-05``."""
    utc_timestamp = F.timestamp_add(
        "SECOND", F.unix_seconds(moment), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.to_csv(
        F.struct(utc_timestamp), {"timestampNTZFormat": RUN_TIMESTAMP_FORMAT}
    )


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse a leading ISO date such as ``2025-06-19``, returning null if it is missing or invalid."""
    return F.regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def store_date(text: ColumnOrName) -> Column:
    """Parse a date such as ``7 Mar, 2019`` or ``Mar 7, 2019``, returning null if it is invalid."""
    day_first = F.regexp_replace(text, r"\A([A-Za-z]{3}) ([0-9]{1,2}),", "$2 $1,")
    pattern = r"\A([0-9]{1,2}) ([A-Za-z]{3}), ([0-9]{4})\z"
    day, month, year = (
        F.regexp_extract(day_first, pattern, group) for group in (1, 2, 3)
    )
    month_number = F.array_position(F.lit(MONTHS), month).cast("string")
    return parse_date_prefix(
        F.concat_ws("-", year, F.lpad(month_number, 2, "0"), F.lpad(day, 2, "0"))
    )
