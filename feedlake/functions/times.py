"""UTC date and time arithmetic based on epoch offsets, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_AND_TIME = r"(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return utc(day.year, day.month, day.day)


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of a datetime, which must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return dt.astimezone(UTC).date()


def day_range(start: datetime, end: datetime | None) -> tuple[date, date]:
    """Return the first and last UTC dates that overlap `[start, end)`."""
    return to_utc_date(start), (
        date.max if end is None else to_utc_date(end - MICROSECOND)
    )


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def slot(ts: Column | str, width: timedelta, shift: timedelta = timedelta(0)) -> Column:
    """Return the index of the epoch-aligned time bucket of `width` that contains `ts + shift`."""
    epoch_micros = F.unix_micros(ts) + to_micros(shift) if shift else F.unix_micros(ts)
    return floor_div(epoch_micros, to_micros(width))


def slot_start(bucket_index: Column, width: timedelta) -> Column:
    return F.timestamp_micros(bucket_index * to_micros(width))


def truncated(ts: Column | str, width: timedelta) -> Column:
    """Truncate `ts` to the start of its time bucket (see `slot`)."""
    return slot_start(slot(ts, width), width)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def in_time_range(time_column: str, start: datetime, end: datetime | None) -> Column:
    """Check whether a timestamp is in `[start, end)`, with no upper bound if `end` is None."""
    ts = F.col(time_column)
    return ts >= start if end is None else (ts >= start) & (ts < end)


def shift_timestamp(ts: Column | str, delta: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(delta))


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(slot(ts, DAY).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Return the Monday that starts the UTC week containing `ts`."""
    return F.trunc(utc_day(ts), "week")


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Return the `year`, `month` and `day` partition columns for the cold tier."""
    day = utc_day(ts)
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def _parse(text: Column, pattern: str) -> Column:
    # The regex enforces the format and the cast rejects invalid dates.
    return F.concat(F.regexp_extract(text, pattern, 1), F.lit("Z")).try_cast(
        "timestamp"
    )


def parse_provider_time(text: Column) -> Column:
    """Read exactly `2024-01-05T01:02:03Z`, zero padding optional; anything else is null."""
    return _parse(text, rf"\A({_DATE_AND_TIME})Z\z")


def parse_message_time(text: Column) -> Column:
    """Parse like `parse_provider_time`, but allow fractional seconds and a missing `Z`."""
    return _parse(text, rf"\A({_DATE_AND_TIME}(?:\.\d+)?)Z?\z")


def iso_text(ts: Column | str) -> Column:
    """UTC text like `2024-01-05T01:02:03`, with six fraction digits unless they are zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
    text = F.translate(utc_ntz.cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
