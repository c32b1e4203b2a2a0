"""Date parsing and calendar arithmetic."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.times import day_of, utc_literal, to_utc

# Year, month and day in ASCII digits with no surrounding text. Month and day may be unpadded.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Lookback windows use fixed-length months, whereas file age is measured in calendar months.
DAYS_PER_LOOKBACK_MONTH = 30


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-M-D`` string as a date, returning null if it is invalid."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def is_valid_date(text: Column) -> Column:
    """Check whether a string is a valid calendar date. Never returns null."""
    return parse_date(text).isNotNull()


def today(now: datetime) -> Column:
    """Return the UTC date of the run."""
    return day_of(utc_literal(now))


def lookback_start(now: datetime, months_back: int) -> Column:
    """Return the start date of a lookback window that ends today."""
    return F.date_sub(today(now), DAYS_PER_LOOKBACK_MONTH * months_back)


def month_age(now: datetime) -> Column:
    """Return the age of a row's ``year`` and ``month`` in calendar months (negative if future)."""
    now = to_utc(now)
    return (now.year - F.col("year")) * 12 + now.month - F.col("month")


def month_label(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(date.cast("string"), "-", 2)


def split_range_by_month(start_date: Column, end_date: Column) -> Column:
    """Split an inclusive date range by month into ``(piece_start, piece_end)`` structs.

    Returns null if ``start_date`` is after ``end_date``.
    """
    months = F.sequence(
        F.trunc(start_date, "month"), end_date, F.expr("INTERVAL '1' MONTH")
    )
    return F.transform(
        F.when(start_date <= end_date, months),
        lambda month: F.struct(
            F.greatest(month, start_date).alias("piece_start"),
            F.least(F.last_day(month), end_date).alias("piece_end"),
        ),
    )
