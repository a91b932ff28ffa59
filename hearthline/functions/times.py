"""UTC time arithmetic on epoch microseconds, so that no result depends on the session's zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Jobs never read the clock, so that any run can be replayed. This is the instant they assume
# when the caller names none.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_UTC_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)


def as_utc(moment: datetime) -> datetime:
    """The moment in UTC; one without a zone is taken to be UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def format_utc(moment: datetime) -> str:
    """``YYYY-MM-DD HH:MM:SS`` in UTC, with a fraction only if there is one."""
    return as_utc(moment).replace(tzinfo=None).isoformat(sep=" ")


def format_utc_compact(moment: datetime) -> str:
    """The moment in a form that suits the name of a folder, such as ``20240131T000000``."""
    return format_utc(moment).translate(str.maketrans(" ", "T", "-:"))


def to_microseconds(length: timedelta) -> int:
    """A duration in whole microseconds."""
    return length // timedelta(microseconds=1)


def format_interval(length: timedelta) -> str:
    """A duration in the form that windows and watermarks take."""
    return f"{to_microseconds(length)} microseconds"


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return timestamp_micros(lit(to_microseconds(as_utc(moment) - _EPOCH)))


def shift_timestamp(ts: Column | str, by: timedelta) -> Column:
    """The timestamp moved by a fixed duration."""
    return timestamp_micros(unix_micros(ts) + to_microseconds(by))


def floor_timestamp(ts: Column | str, step: timedelta) -> Column:
    """The last multiple of ``step`` at or before the timestamp."""
    since_epoch = unix_micros(ts)
    return timestamp_micros(since_epoch - pmod(since_epoch, lit(to_microseconds(step))))


def ceil_timestamp(ts: Column | str, step: timedelta) -> Column:
    """The first multiple of ``step`` at or after the timestamp."""
    since_epoch = unix_micros(ts)
    return timestamp_micros(
        since_epoch + pmod(-since_epoch, lit(to_microseconds(step)))
    )


def utc_date(ts: Column | str) -> Column:
    """The timestamp's date in UTC."""
    return date_from_unix_date(
        (unix_micros(floor_timestamp(ts, DAY)) / to_microseconds(DAY)).cast("int")
    )


def week_start(ts: Column | str) -> Column:
    """The Monday of the timestamp's week in UTC."""
    date = utc_date(ts)
    return date_sub(date, weekday(date))


def parse_utc(text: Column) -> Column:
    """UTC text ``YYYY-MM-DD HH:MM:SS`` with an optional fraction; anything else is null."""
    return when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
