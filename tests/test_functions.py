"""Tests for the timestamp, date and path helper functions."""

from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.functions import dates, paths, times
from barlake.schemas import ASSET_MONTH_FIELDS
from tests.support import at, make_df, collect_rows


def evaluate(spark, column_fn, inputs):
    df = make_df(spark, "text string", [{"text": text} for text in inputs])
    return dict(collect_rows(df, "text", column_fn(F.col("text"))))


def test_parse_time_normalizes_to_utc(spark):
    expected = {
        "2024-01-01T00:00:00.000Z": at("2024-01-01 00:00"),
        "2024-01-01 00:00:00.000001": at("2024-01-01 00:00:00.000001"),
        "2024-01-31T23:30:00-05:00": at("2024-02-01 04:30"),
        "2024-01-01T00:00:00-00:30": at("2024-01-01 00:30"),
        "1970-01-01T00:00:00.5+09:00": at("1969-12-31 15:00:00.500"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
    }
    assert evaluate(spark, times.parse_time, expected) == expected


def test_parse_time_returns_null_for_incomplete_or_invalid_input(spark):
    invalid_timestamps = [
        "2024-01-01",
        "2024-01-01T00:00",
        "2024-1-1T00:00:00",
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "0000-01-01T00:00:00",
        "2024-01-01T00:00:00Z\n",
        "2024-01-01T00:00:00+01",
        "2024-01-01T00:00:00+01:60",
    ]
    assert evaluate(spark, times.parse_time, invalid_timestamps) == dict.fromkeys(
        invalid_timestamps
    )


TIMEZONE_STRATEGY = st.integers(-1439, 1439).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
DATETIME_STRATEGY = st.datetimes(
    datetime(2, 1, 1), datetime(9998, 1, 1), timezones=TIMEZONE_STRATEGY
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(DATETIME_STRATEGY, min_size=30))
def test_parse_time_round_trips_iso_timestamps(spark, timestamps):
    expected = {ts.isoformat(): times.to_utc(ts) for ts in timestamps}
    assert evaluate(spark, times.parse_time, expected) == expected


def test_is_valid_date_requires_calendar_date_without_extra_characters(spark):
    valid = ["2024-01-01", "2020-02-29", "2024-1-1", "0001-01-01"]
    invalid = [
        "01-01-2024",
        "2024/01/01",
        "2024-13-01",
        "2023-02-29",
        "24-01-01",
        "2024-01",
        "",
    ]
    invalid += [
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T00:00:00",
        "0000-01-01",
        "+2024-1-1",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, dates.is_valid_date, expected) == expected


def test_whole_units_between_floors_positive_and_negative_durations(spark):
    start = at("2024-01-01")
    ends = [
        times.utc_literal(start + timedelta(seconds=offset))
        for offset in (-0.000001, 59.999999, 60)
    ]
    durations = [
        times.whole_units_between(times.utc_literal(start), end, timedelta(minutes=1))
        for end in ends
    ]
    assert collect_rows(spark.range(1), *durations) == [(-1, 0, 1)]


def test_month_age_uses_calendar_months_and_lookback_uses_thirty_day_months(spark):
    months_df = make_df(
        spark,
        ASSET_MONTH_FIELDS,
        [{"year": 2024, "month": month} for month in (1, 2, 3)],
    )
    assert collect_rows(months_df, dates.month_age(at("2024-02-01"))) == [
        (-1,),
        (0,),
        (1,),
    ]
    start = dates.lookback_start(at("2024-03-01"), 12)
    assert collect_rows(spark.range(1), start) == [(date(2023, 3, 7),)]


def test_asset_month_round_trips_through_path(spark):
    month_df = make_df(spark, ASSET_MONTH_FIELDS, [{"year": 2024, "month": 1}])
    [(key, path)] = collect_rows(month_df, paths.object_key(), paths.local_path())
    assert key == "abcusd/North/2024/01/abcusd_North_202401.parquet"
    assert path == "data/" + key == paths.month_path("abcusd", "North", 2024, 1)
    parsed_df = month_df.select(
        paths.parse_path_month(paths.local_path()).alias("place")
    )
    assert collect_rows(parsed_df, "place.*") == collect_rows(month_df)
