"""Time series indicators over close prices. Input bars must be unique per asset and timestamp."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.analytics.windows import (
    ASSET_DAY,
    HISTORY,
    Columns,
    with_trailing_window,
    lag_one_minute,
    filter_positive_close,
    with_day,
)
from barlake.functions.times import (
    MICROS_PER_MINUTE,
    day_of,
    minutes_interval,
    tumbling_window_start,
)
from barlake.operators.skew import OrderedGroups, running_max, nearest_non_null
from barlake.schemas import ASSET_KEY, BAR_KEY

EMA_SPANS = {"ema_fast": 12, "ema_slow": 26}

# Far below double precision, so a price with this weight cannot affect an average.
_NEGLIGIBLE_WEIGHT = 1e-60


def minute_returns(bars: DataFrame) -> DataFrame:
    """Add ``day`` and ``minute_return``, the log return since the bar exactly one minute earlier."""

    def compute_return(window: WindowSpec) -> Columns:
        return {
            "minute_return": F.log(F.col("close") / lag_one_minute("close", window))
        }

    return with_trailing_window(
        filter_positive_close(bars).select(*BAR_KEY, "close"), 1, compute_return
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each asset's daily close, day-over-day log return and realized volatility."""
    minute_return = F.col("minute_return")
    daily_stats = (
        minute_returns(bars)
        .groupBy(*ASSET_KEY, F.col("day").alias("bar_date"))
        .agg(
            F.max_by("close", "ts").alias("close"),
            F.count(minute_return).alias("minute_returns"),
            F.sqrt(F.sum(minute_return * minute_return)).alias("realized_volatility"),
        )
    )
    previous_day_window = (
        Window.partitionBy(*ASSET_KEY)
        .orderBy(F.unix_date("bar_date"))
        .rangeBetween(-1, -1)
    )
    log_return = F.log(
        F.col("close") / F.first("close").over(previous_day_window)
    ).alias("log_return")
    return daily_stats.select(
        *ASSET_KEY,
        "bar_date",
        "close",
        log_return,
        "minute_returns",
        "realized_volatility",
    )


def rolling_indicators(bars: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Compute the mean, min, max and volume-weighted close over a trailing time window."""
    volume = F.when(F.col("volume") > 0, F.col("volume"))

    def compute_indicators(window: WindowSpec) -> Columns:
        frame = window.rangeBetween(1 - span_minutes * MICROS_PER_MINUTE, 0)
        return {
            "bars": F.count("*").over(frame).cast("int"),
            "mean_close": F.avg("close").over(frame),
            "min_close": F.min("close").over(frame),
            "max_close": F.max("close").over(frame),
            "weighted_close": F.sum(F.col("close") * volume).over(frame)
            / F.sum(volume).over(frame),
        }

    closes = filter_positive_close(bars).select(*BAR_KEY, "close", "volume")
    return with_trailing_window(closes, span_minutes, compute_indicators).drop(
        "day", "close", "volume"
    )


def fill_short_gaps(bars: DataFrame, max_gap_minutes: int = 15) -> DataFrame:
    """Return a minute series with short gaps forward-filled.

    Inserted rows have the previous close and zero volume, and are flagged as ``filled``.
    """
    minute_bars = (
        filter_positive_close(bars)
        .withColumn("minute", tumbling_window_start("ts", 1))
        .groupBy(*ASSET_KEY, "minute")
        .agg(
            F.max_by("close", "ts").alias("close"),
            F.max_by("volume", "ts").alias("volume"),
        )
        .withColumnRenamed("minute", "ts")
    )

    def compute_gap_columns(window: WindowSpec) -> Columns:
        elapsed_seconds = (F.col("ts") - F.lag("ts").over(window)).cast("long")
        return {
            "hole": (elapsed_seconds / 60).cast("int") - 1,
            "carried": F.lag("close").over(window),
        }

    minutes_to_fill = F.when(F.col("hole") <= max_gap_minutes, F.col("hole")).otherwise(
        0
    )
    with_gaps = with_trailing_window(
        minute_bars, max_gap_minutes + 1, compute_gap_columns
    )
    is_filled = F.col("back") > 0
    return with_gaps.withColumn(
        "back", F.explode(F.sequence(F.lit(0), minutes_to_fill))
    ).select(
        *ASSET_KEY,
        (F.col("ts") - minutes_interval(F.col("back"))).alias("ts"),
        F.when(is_filled, F.col("carried")).otherwise(F.col("close")).alias("close"),
        F.when(is_filled, 0.0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by the ratio of last close to first close."""
    by_asset_day = filter_positive_close(bars).groupBy(
        day_of("ts").alias("bar_date"), *ASSET_KEY
    )
    daily_moves = by_asset_day.agg(
        F.min_by("close", "ts").alias("first_close"),
        F.max_by("close", "ts").alias("last_close"),
    ).withColumn("ratio", F.col("last_close") / F.col("first_close"))
    ratio = F.col("ratio")
    rank_window = Window.partitionBy("bar_date", "side").orderBy(
        F.when(ratio > 1, -ratio).otherwise(ratio), *ASSET_KEY
    )
    return (
        daily_moves.filter(ratio != 1)
        .withColumn("side", F.when(ratio > 1, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "bar_date",
            "side",
            "place",
            *ASSET_KEY,
            "first_close",
            "last_close",
            "ratio",
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown, with its peak, trough and recovery time."""
    close, ts = F.col("close"), F.col("ts")
    closes = with_day(filter_positive_close(bars).select(*BAR_KEY, "close"))
    closes = HISTORY.before(closes, earlier_peak=running_max(close))
    peak = F.greatest(close, "earlier_peak")
    new_peak_ts = F.when(
        F.col("earlier_peak").isNull() | (close > F.col("earlier_peak")), ts
    )
    # The running peak is constant during a drawdown, so the next bar at a peak is the recovery.
    at_peak_ts = F.when(close == peak, ts)

    trough = F.struct((close / peak).alias("ratio"), ts, close, peak.alias("peak"))
    with_trough = closes.withColumn(
        "trough", F.min(trough).over(Window.partitionBy(*ASSET_DAY))
    )
    daily_stats = with_trough.groupBy(*ASSET_DAY, "trough").agg(
        F.max(F.when(ts <= F.col("trough.ts"), new_peak_ts)).alias("set_before_trough"),
        F.min(F.when(ts > F.col("trough.ts"), at_peak_ts)).alias("back_after_trough"),
        F.max(new_peak_ts).alias("last_set"),
        F.min(at_peak_ts).alias("first_back"),
    )
    by_day = OrderedGroups(ASSET_KEY, ["day"])
    daily_stats = by_day.before(
        daily_stats, set_earlier=nearest_non_null(F.col("last_set"))
    )
    daily_stats = by_day.after(
        daily_stats, back_later=nearest_non_null(F.col("first_back"))
    )
    drawdown = F.struct(
        F.coalesce("set_before_trough", "set_earlier").alias("peak_ts"),
        F.col("trough.peak").alias("peak_close"),
        F.col("trough.ts").alias("trough_ts"),
        F.col("trough.close").alias("trough_close"),
        F.col("trough.ratio").alias("trough_ratio"),
        F.coalesce("back_after_trough", "back_later").alias("recovered_ts"),
    )
    return (
        daily_stats.groupBy(*ASSET_KEY)
        .agg(F.min_by(drawdown, "trough").alias("fall"))
        .select(*ASSET_KEY, "fall.*")
    )


def smoothed_prices(
    bars: DataFrame, spans: Mapping[str, float] = EMA_SPANS
) -> DataFrame:
    """Compute exponential moving averages over each asset's full history, one column per span.

    With ``d = 1 - a``, the recurrence unrolls to ``d**i * (seed + sum(a * close_j / d**j))``,
    a running sum. Each day is split into blocks short enough that ``d**-j`` does not overflow,
    and each block's seed is computed from one summary row per preceding block.
    """
    if min(spans.values()) <= 1:
        raise ValueError("A span must be greater than 1")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    block_size = _decay_horizon_rows(min(decays.values()))
    block_key = [*ASSET_DAY, "block"]
    step = F.col("step")

    row_index = F.row_number().over(Window.partitionBy(*ASSET_DAY).orderBy("ts")) - 1
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    closes = with_day(
        filter_positive_close(bars).select(*BAR_KEY, "close")
    ).withColumns(
        {"block": F.floor(row_index / block_size), "step": row_index % block_size + 1}
    )
    terms = {
        name: (1 - d) * F.col("close") * F.pow(d, -step) for name, d in decays.items()
    }
    running_sums = closes.withColumns(
        {name: F.sum(term).over(running_window) for name, term in terms.items()}
    )
    block_summaries = closes.groupBy(*block_key).agg(
        F.count("*").alias("rows"),
        F.min_by("close", step).alias("first_close"),
        *(
            (F.sum(terms[name]) * F.pow(d, F.count("*"))).alias(name)
            for name, d in decays.items()
        ),
    )
    seeds = _block_seeds(block_summaries, decays)
    return running_sums.join(seeds, ASSET_DAY).select(
        *BAR_KEY,
        "close",
        *(
            (
                F.pow(d, step) * (F.col("seeds")[F.col("block")][name] + F.col(name))
            ).alias(name)
            for name, d in decays.items()
        ),
    )


def _decay_horizon_rows(decay: float) -> int:
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))


def _block_seeds(block_summaries: DataFrame, decays: Mapping[str, float]) -> DataFrame:
    """Return ``seeds`` per asset-day: a map from each block to the EMA values just before it.

    Applies the same running sum at block level, over each block's contribution to the average.
    Blocks are grouped into segments (``era``) of one decay horizon, so only the current and
    previous segments have non-negligible weight.
    """
    asset_window = Window.partitionBy(*ASSET_KEY)
    history_window = asset_window.orderBy("day", "block")
    row_count, end_row, segment, weighted = map(
        F.col, ["rows", "end", "era", "weighted"]
    )
    blocks = block_summaries.withColumn("end", F.sum(row_count).over(history_window))
    for name, decay in decays.items():
        segment_size = _decay_horizon_rows(decay)
        decay_in_segment = F.pow(decay, end_row % segment_size)
        initial_term = F.when(
            end_row == row_count, F.col("first_close") * F.pow(decay, row_count)
        ).otherwise(0.0)
        segment_sum = F.sum(weighted).over(
            Window.partitionBy(*ASSET_KEY, segment).orderBy(end_row)
        )
        previous_segment_sum = F.sum(weighted).over(
            asset_window.orderBy(segment).rangeBetween(-1, -1)
        )
        block_end_ema = decay_in_segment * (
            segment_sum + F.zeroifnull(previous_segment_sum) * decay**segment_size
        )
        blocks = blocks.withColumns(
            {
                "era": F.floor(end_row / segment_size),
                "weighted": (F.col(name) + initial_term) / decay_in_segment,
            }
        ).withColumn(name, block_end_ema)
    seed_columns = [
        F.coalesce(F.lag(name).over(history_window), "first_close").alias(name)
        for name in decays
    ]
    by_asset_day = blocks.withColumn(
        "entry", F.struct("block", F.struct(*seed_columns))
    ).groupBy(*ASSET_DAY)
    return by_asset_day.agg(F.map_from_entries(F.collect_list("entry")).alias("seeds"))
