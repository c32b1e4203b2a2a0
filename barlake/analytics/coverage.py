"""Coverage and gap detection for the minutes and days in the archive.

Only the asset key and ``ts`` are used, so the input does not need to be deduplicated.
Timestamps are packed into bitmaps with one bit per minute before any shuffle, so even a heavily
skewed asset reduces to one row per calendar hour.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.analytics.windows import with_day
from barlake.functions.bits import bit_mask, highest_bit
from barlake.functions.dates import split_range_by_month, today
from barlake.functions.times import (
    MINUTES_PER_DAY,
    day_of,
    utc_literal,
    minutes_interval,
    tumbling_window_start,
    whole_units_between,
)
from barlake.operators.registry import get_active_assets
from barlake.operators.requests import clamp_request_windows
from barlake.operators.skew import (
    OrderedGroups,
    running_max,
    nearest_non_null,
    salted_join,
    running_sum,
    with_surrogate_ids,
)
from barlake.schemas import ASSET_KEY, ASSET_MONTH_KEY, BAR_KEY, conform_to_schema

KEY_SUMMARY_KEY = [*ASSET_KEY, "hour", "micros_past_minute"]


def _with_hour_and_minute_bits(df: DataFrame) -> DataFrame:
    """Add each row's ``hour`` and a ``minute_bits`` mask with the bit for its minute set."""
    return df.withColumns(
        {
            "hour": tumbling_window_start("ts", 60),
            "minute_bits": bit_mask(F.minute("ts")),
        }
    )


def _hourly_minute_bitmaps(bars: DataFrame) -> DataFrame:
    by_hour = _with_hour_and_minute_bits(bars).groupBy(*ASSET_KEY, "hour")
    return by_hour.agg(F.bit_or("minute_bits").alias("minute_bits"))


def month_completeness(bars: DataFrame, now: datetime) -> DataFrame:
    """Count the expected, present and missing minutes, hours and days per asset-month with bars."""
    last_day = F.col("last_day")
    by_month = _hourly_minute_bitmaps(bars).groupBy(
        *ASSET_KEY, F.last_day(day_of("hour")).alias("last_day")
    )
    counts_by_width = {
        1: F.sum(F.bit_count("minute_bits")),
        60: F.count("*"),
        MINUTES_PER_DAY: F.bit_count(
            F.bit_or(bit_mask(F.dayofmonth(day_of("hour"))))
        ).cast("long"),
    }
    counts_map = F.map_from_arrays(
        F.lit(list(counts_by_width)), F.array(*counts_by_width.values())
    )
    slot_counts = by_month.agg(counts_map.alias("slots")).select(
        *ASSET_KEY, last_day, F.explode("slots").alias("slot_minutes", "present_slots")
    )
    expected = (F.dayofmonth(last_day) * MINUTES_PER_DAY / F.col("slot_minutes")).cast(
        "long"
    )
    missing = expected - F.col("present_slots")
    return slot_counts.select(
        *ASSET_KEY,
        F.year(last_day).alias("year"),
        F.month(last_day).alias("month"),
        "slot_minutes",
        expected.alias("expected_slots"),
        "present_slots",
        missing.alias("missing_slots"),
        ((missing == 0) & (last_day < today(now))).alias("is_complete"),
    )


def with_completeness(ledger: DataFrame, bars: DataFrame, now: datetime) -> DataFrame:
    """Recompute ``is_month_complete`` per ledger month, adding minute counts and a ``changed`` flag."""
    minute_completeness = month_completeness(bars, now).filter(
        F.col("slot_minutes") == 1
    )
    ledger_months = ledger.join(minute_completeness, ASSET_MONTH_KEY, "left")
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    stored_minutes = F.zeroifnull("present_slots")
    is_complete = F.col("is_complete").eqNullSafe(True)
    new_columns = {
        "stored_minutes": stored_minutes,
        "missing_minutes": days_in_month * MINUTES_PER_DAY - stored_minutes,
        "changed": ~F.col("is_month_complete").eqNullSafe(is_complete),
    }
    updated_ledger = ledger_months.withColumns(
        {**new_columns, "is_month_complete": is_complete}
    )
    return updated_ledger.select(*ledger.columns, *new_columns)


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Find every run of missing minutes between two bars, including across day and month boundaries."""
    bits = F.col("minute_bits")
    hour = F.col("hour")
    minute = F.col("minute")
    asset_window = Window.partitionBy(*ASSET_KEY).orderBy(hour)
    hourly_bitmaps = _hourly_minute_bitmaps(bars).withColumn(
        "last_before_hour",
        F.lag(hour + minutes_interval(highest_bit(bits))).over(asset_window),
    )
    # A gap can only end where a minute is present and the previous minute of that hour is not.
    run_start_bits = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    run_starts = hourly_bitmaps.withColumn(
        "minute", F.explode(F.sequence(F.lit(0), highest_bit(run_start_bits)))
    ).filter(F.getbit(run_start_bits, minute) == 1)
    previous_in_hour = hour + minutes_interval(
        highest_bit(bits.bitwiseAND(bit_mask(minute) - 1))
    )
    gaps = run_starts.select(
        *ASSET_KEY,
        (F.coalesce(previous_in_hour, "last_before_hour") + minutes_interval(1)).alias(
            "gap_start"
        ),
        (hour + minutes_interval(minute - 1)).alias("gap_end"),
    ).filter(F.col("gap_start") <= F.col("gap_end"))
    gap_minutes = (
        whole_units_between(F.col("gap_start"), F.col("gap_end"), timedelta(minutes=1))
        + 1
    )
    return gaps.withColumn("missing_minutes", gap_minutes)


def find_missing_days(bars: DataFrame, registry: DataFrame, now: datetime) -> DataFrame:
    """Find each active asset's missing date ranges since its first bar, split by month."""
    day = F.col("day")
    present_days = (
        bars.select(*ASSET_KEY, day_of("ts").alias("day"))
        .filter(day < today(now))
        .distinct()
    )
    next_day = F.lead(day).over(Window.partitionBy(*ASSET_KEY).orderBy(day))
    with_next_day = present_days.join(
        get_active_assets(registry), ASSET_KEY, "left_semi"
    ).withColumn("next_day", F.coalesce(next_day, today(now)))
    gaps_by_month = split_range_by_month(F.date_add(day, 1), F.date_sub("next_day", 1))
    missing_ranges = with_next_day.select(
        *ASSET_KEY, F.inline(gaps_by_month).alias("start_date", "end_date")
    )
    return missing_ranges.withColumn("days", F.datediff("end_date", "start_date") + 1)


def build_fetch_requests(
    date_ranges: DataFrame, existing_requests: DataFrame, now: datetime
) -> DataFrame:
    """Convert per-asset date ranges to fetch requests, with IDs following the existing ones."""
    max_request_id = existing_requests.agg(F.max("request_id")).first()[0] or 0
    new_requests = with_surrogate_ids(
        date_ranges, [*ASSET_KEY, "start_date"], "request_id", max_request_id
    )
    return conform_to_schema(
        new_requests.withColumn("requested_at", utc_literal(now)), schemas.REQUESTS
    )


def request_coverage(requests: DataFrame, bars: DataFrame, now: datetime) -> DataFrame:
    """Measure how much of each valid request's window is already stored in the archive.

    A window's totals are the difference between the prefix sums at its two boundaries, so the
    cost per request is independent of the window length.
    """
    start = F.col("window_start")
    end_exclusive = F.greatest(start, F.date_add("window_end", 1))
    boundaries = clamp_request_windows(requests, now).select(
        "request_id",
        *ASSET_KEY,
        F.datediff(end_exclusive, start).alias("days_requested"),
        F.explode(F.create_map(F.lit(-1), start, F.lit(1), end_exclusive)).alias(
            "sign", "day"
        ),
    )
    bar_keys = with_day(bars.select(*BAR_KEY))
    daily_stats = (
        bar_keys.unionByName(
            boundaries.select(*ASSET_KEY, "day"), allowMissingColumns=True
        )
        .groupBy(*ASSET_KEY, "day")
        .agg(
            F.count_distinct("ts").alias("n"),
            F.min("ts").alias("lo"),
            F.max("ts").alias("hi"),
        )
    )
    by_day = OrderedGroups(ASSET_KEY, ["day"])
    running_totals = by_day.before(
        by_day.after(daily_stats, first_later=nearest_non_null(F.col("lo"))),
        bars_before=running_sum(F.col("n")),
        days_before=running_sum((F.col("n") > 0).cast("int")),
        last_before=running_max(F.col("hi")),
    )
    sign = F.col("sign")
    bar_count = F.zeroifnull(F.sum(sign * F.col("bars_before")))
    return (
        salted_join(
            boundaries, running_totals, [*ASSET_KEY, "day"], ["request_id"], "left"
        )
        .groupBy("request_id", "days_requested")
        .agg(
            F.zeroifnull(F.sum(sign * F.col("days_before")))
            .cast("int")
            .alias("days_with_bars"),
            bar_count.alias("bars"),
            F.when(
                bar_count > 0, F.min_by(F.coalesce("lo", "first_later"), sign)
            ).alias("first_ts"),
            F.when(bar_count > 0, F.max_by("last_before", sign)).alias("last_ts"),
        )
    )


def _with_summary_key(df: DataFrame) -> DataFrame:
    micros_past_minute = F.extract(F.lit("SECOND"), F.col("ts")) * 1_000_000
    return _with_hour_and_minute_bits(df).withColumn(
        "micros_past_minute", micros_past_minute.cast("int")
    )


def build_key_summary(bars: DataFrame) -> DataFrame:
    """Build a bitmap index of stored bar keys: one row per asset and hour, one bit per minute.

    Bars that are not minute-aligned get separate rows, so the summary is exact. Unlike a Bloom
    filter it needs no sizing, and a dense series takes about one bit per bar.
    """
    by_summary_key = _with_summary_key(bars).groupBy(*KEY_SUMMARY_KEY)
    summary = by_summary_key.agg(F.bit_or("minute_bits").alias("stored_bits"))
    return summary.sortWithinPartitions(*KEY_SUMMARY_KEY)


def flag_maybe_stored(records: DataFrame, summary: DataFrame) -> DataFrame:
    """Set ``maybe_stored`` for each distinct bar key, using only a :func:`build_key_summary` result."""
    record_keys = _with_summary_key(records.select(*BAR_KEY).distinct())
    matching_bits = F.col("minute_bits").bitwiseAND(F.zeroifnull("stored_bits"))
    joined = record_keys.join(summary, KEY_SUMMARY_KEY, "left")
    return joined.select(*BAR_KEY, (matching_bits != 0).alias("maybe_stored"))
