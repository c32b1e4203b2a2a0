"""Resample trades into bars, roll up bars to wider intervals and consolidate exchanges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.times import MINUTES_PER_DAY, day_of, tumbling_window_start
from barlake.schemas import AMOUNT_COLUMNS, ASSET_KEY


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return the deduplicated trades that have a positive price and quantity."""
    return trades.filter((F.col("price") > 0) & (F.col("quantity") > 0)).distinct()


def resample_trades(trades: DataFrame, width_minutes: int = 1) -> DataFrame:
    """Aggregate trades into OHLCV bars, labelled by their start time."""
    trade_order = F.struct("ts", "trade_id")
    bucketed = filter_valid_trades(trades).withColumn(
        "slot", tumbling_window_start("ts", width_minutes)
    )
    bars = bucketed.groupBy(*ASSET_KEY, "slot").agg(
        F.min_by("price", trade_order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", trade_order).alias("close"),
        F.sum("quantity").alias("volume"),
        F.sum(F.col("price") * F.col("quantity")).alias("volume_notional"),
        F.count("*").alias("trades_done"),
    )
    return bars.withColumnRenamed("slot", "ts")


def rollup(bars: DataFrame, width_minutes: int) -> DataFrame:
    """Roll bars up to a wider interval, ignoring null measures, and count the source ``bars``.

    The result can be rolled up again.
    """

    def ts_if_not_null(col_name: str) -> Column:
        return F.when(F.col(col_name).isNotNull(), F.col("ts"))

    bucketed = bars.withColumn("slot", tumbling_window_start("ts", width_minutes))
    rolled_up = bucketed.groupBy(*ASSET_KEY, "slot").agg(
        F.min_by("open", ts_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", ts_if_not_null("close")).alias("close"),
        *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
        (F.sum("bars") if "bars" in bars.columns else F.count("*")).alias("bars"),
    )
    return rolled_up.withColumnRenamed("slot", "ts")


def daily_bars(bars: DataFrame) -> DataFrame:
    """Return one bar per asset and UTC day, labelled by ``bar_date``."""
    return rollup(bars, MINUTES_PER_DAY).select(
        *ASSET_KEY,
        day_of("ts").alias("bar_date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "bars",
    )


def consolidate_exchanges(bars: DataFrame) -> DataFrame:
    """Compute a volume-weighted price per ticker and minute across exchanges.

    Also reports the exchanges with the lowest and highest close.
    """
    close, volume = F.col("close"), F.col("volume")
    valid_bars = bars.withColumn("minute", tumbling_window_start("ts", 1)).filter(
        (F.col("ts") == F.col("minute")) & (close > 0) & (volume > 0)
    )
    return valid_bars.groupBy("ticker", "ts").agg(
        F.count("*").cast("int").alias("exchanges"),
        F.sum(volume).alias("volume"),
        (F.sum(close * volume) / F.sum(volume)).alias("price"),
        F.min(close).alias("low_close"),
        F.max(close).alias("high_close"),
        F.min(F.struct(close, "exchange"))["exchange"].alias("low_exchange"),
        F.min(F.struct(-close, "exchange"))["exchange"].alias("high_exchange"),
    )
