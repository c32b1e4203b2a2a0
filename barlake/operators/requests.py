"""Validate and plan fetch requests."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import non_empty, with_computed_once
from barlake.functions.dates import (
    is_valid_date,
    split_range_by_month,
    parse_date,
    today,
)
from barlake.operators.intervals import merge_day_ranges
from barlake.schemas import ASSET_KEY

# The earliest date requested from the price API.
HISTORY_START = date(2012, 1, 1)

# Error messages for rejected requests.
TICKER_REQUIRED = "Ticker symbol is required"
INVALID_DATE = "Invalid date format: %s. Use YYYY-MM-DD format"
REVERSED_RANGE = "Start date must be before or equal to end date"
EXCHANGE_REQUIRED = "Exchange is required to store bars"

DATE_COLUMNS = ["start_date", "end_date", "specific_date"]


def _window_bound(column_name: str) -> Column:
    return F.coalesce(non_empty("specific_date"), non_empty(column_name))


def flag_valid_dates(requests: DataFrame) -> DataFrame:
    """Unpivot requests to one row per non-empty date field, with an ``is_valid`` flag."""
    dates = requests.unpivot("request_id", DATE_COLUMNS, "field", "date_text")
    non_empty_dates = dates.filter(non_empty("date_text").isNotNull())
    return non_empty_dates.withColumn("is_valid", is_valid_date(F.col("date_text")))


def resolve_window(requests: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end`` from ``specific_date`` if set, else the date range.

    A bound is null if it is open-ended or not a valid date. If a date is invalid,
    ``unreadable_date`` holds the first invalid value and the window must not be used.
    """
    start = parse_date(_window_bound("start_date"))
    end = parse_date(_window_bound("end_date"))
    invalid_date = F.coalesce(
        F.when(F.isnull("window_start"), _window_bound("start_date")),
        F.when(F.isnull("window_end"), _window_bound("end_date")),
    )
    windows = with_computed_once(requests, window_start=start, window_end=end)
    return windows.withColumn("unreadable_date", invalid_date)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's first validation ``error``, or its window if it is valid."""
    start, end, invalid_date = map(
        F.col, ["window_start", "window_end", "unreadable_date"]
    )
    error = (
        F.when(non_empty("ticker").isNull(), TICKER_REQUIRED)
        .when(invalid_date.isNotNull(), F.format_string(INVALID_DATE, invalid_date))
        .when(start > end, REVERSED_RANGE)
    )
    is_valid = F.col("error").isNull()
    validated = (
        resolve_window(requests).withColumn("error", error).drop("unreadable_date")
    )
    return validated.withColumns(
        {"window_start": F.when(is_valid, start), "window_end": F.when(is_valid, end)}
    )


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate requests and split them into ``(valid, rejected)`` DataFrames."""
    validated = validate_requests(requests)
    return validated.filter(F.col("error").isNull()), validated.filter(
        F.col("error").isNotNull()
    )


def clamp_request_windows(requests: DataFrame, now: datetime) -> DataFrame:
    """Return the valid requests with their windows clamped between ``HISTORY_START`` and today.

    A window entirely outside that range ends up with its start after its end.
    """
    valid_requests, _ = split_requests(requests)
    return valid_requests.withColumns(
        {
            "window_start": F.greatest("window_start", F.lit(HISTORY_START)),
            "window_end": F.least("window_end", today(now)),
        }
    )


def plan_month_requests(requests: DataFrame, now: datetime) -> DataFrame:
    """Split valid requests by calendar month to limit the size of each response."""
    month_ranges = split_range_by_month(F.col("window_start"), F.col("window_end"))
    return clamp_request_windows(requests, now).select(
        "request_id", *ASSET_KEY, F.inline(month_ranges)
    )


def coalesce_requests(requests: DataFrame, now: datetime) -> DataFrame:
    """Merge each ticker's valid requests into the fewest API calls.

    Requests are grouped by ticker only because the API has no exchange parameter.
    """
    windows = clamp_request_windows(requests, now).filter(
        F.col("window_start") <= F.col("window_end")
    )
    api_calls = merge_day_ranges(
        windows, ["ticker"], "window_start", "window_end", "request_id"
    )
    return api_calls.withColumnsRenamed(
        {"ranges": "requests", "lowest_id": "first_request_id"}
    )
