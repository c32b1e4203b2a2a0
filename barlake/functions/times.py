"""UTC timestamp parsing and arithmetic. All expressions are independent of session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted ISO-8601 format: date, time, optional fractional seconds, optional UTC offset.
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z"
)

EPOCH = datetime(1970, 1, 1)
MINUTES_PER_DAY = 1440
MICROS_PER_MINUTE = 60_000_000


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 string to a UTC timestamp, or null if invalid. No offset means UTC."""
    sign = F.substring(text, -6, 1)
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    offset = minutes_interval(
        F.when(sign == "+", 1).otherwise(-1) * (hours * 60 + minutes)
    )
    utc_time = F.when(
        sign.isin("+", "-"),
        F.left(text, F.length(text) - 6).try_cast("timestamp_ntz") - offset,
    ).otherwise(F.substring_index(text, "Z", 1).try_cast("timestamp_ntz"))
    return F.when(text.rlike(TIME_PATTERN), utc_time)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time, for streams and the CLI. Operators take it as an argument."""
    return to_utc(datetime.now(timezone.utc))


def utc_literal(dt: datetime) -> Column:
    """Return a datetime as a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_utc(dt).isoformat()).cast("timestamp_ntz")


def minutes_interval(minutes: Column | int) -> Column:
    """Return an interval of the given number of minutes."""
    return F.lit(minutes) * F.expr("INTERVAL '1' MINUTE")


def day_of(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")


def year_month_columns(ts: Column | str) -> dict[str, Column]:
    """Derive ``year`` and ``month`` columns from a timestamp, for use with ``withColumns``."""
    return {"year": F.year(day_of(ts)), "month": F.month(day_of(ts))}


def tumbling_window_start(ts: Column | str, width_minutes: int) -> Column:
    """Return the start of the tumbling window that contains a timestamp.

    Uses ``F.window``, so only one is allowed per ``select`` and null timestamps are dropped.
    """
    return F.window(ts, f"{width_minutes} minutes")["start"]


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units between two timestamps, rounded down."""
    return F.floor(_seconds_between(start, end) / int(unit.total_seconds())).cast(
        "long"
    )


def epoch_micros(ts: str) -> Column:
    """Convert a timestamp to epoch microseconds, for ordering range-based window frames."""
    return (_seconds_between(utc_literal(EPOCH), F.col(ts)) * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return utc_literal(EPOCH) + micros * F.expr("INTERVAL '0.000001' SECOND")


def period_index(ts: Column | str, days: int) -> Column:
    """Return the index of the ``days``-day bucket that contains a timestamp or date."""
    return F.floor(F.unix_date(day_of(ts)) / days)


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
