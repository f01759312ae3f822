"""UTC date and time helpers that are independent of the session and system time zones."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkspread.functions.columns import ColumnOrName, to_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(to_utc(dt))


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Extract the UTC date from a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(date_col: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.translate(timestamp_ntz.cast("string"), " -:", "_")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def weekdays_between(first: date, last: date) -> list[date]:
    """List the weekdays (Monday to Friday) from `first` to `last`, inclusive."""
    days = (first + timedelta(days=offset) for offset in range((last - first).days + 1))
    return [day for day in days if day.weekday() < 5]


def date_in_lookback(date_col: ColumnOrName, as_of: date, days: int) -> Column:
    """Check whether a date is in the lookback window from `as_of` minus `days` to `as_of`, inclusive."""
    return to_column(date_col).between(as_of - timedelta(days=days), as_of)


def timestamp_in_lookback(timestamp: ColumnOrName, as_of: date, days: int) -> Column:
    """Check whether a timestamp's UTC date is in the inclusive lookback window. Supports predicate pushdown."""
    start, end = (
        utc_midnight(F.lit(as_of + timedelta(days=offset))) for offset in (-days, 1)
    )
    return (to_column(timestamp) >= start) & (to_column(timestamp) < end)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast would also accept '2025-03'."""
    text = to_column(text)
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-ddTHH:mm:ss timestamp as UTC, returning null if invalid."""
    text = to_column(text)
    return F.when(
        text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
