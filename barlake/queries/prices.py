"""Queries for derived bars and indicators."""

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics import asof, correlations, currencies, resample, series
from barlake.operators.payloads import extract_asset_currencies
from barlake.plans import derived
from barlake.queries.exports import LakeExport
from barlake.session import new_scratch_path


def resample_ohlcv(
    spark: SparkSession, folder: str, width_minutes: int = 1
) -> DataFrame:
    """Resample trade ticks into OHLCV bars."""
    return resample.resample_trades(
        LakeExport(spark, folder)["trade_ticks"], width_minutes
    )


def rollup_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up minute bars into five-minute, hourly and daily bars, partitioned by bar width."""
    stored = LakeExport(spark, folder).stored_bars()
    return derived.write_rollups(stored, new_scratch_path(spark, "rollups"))


def refresh_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily table, then recompute only the days affected by the incoming records."""
    export = LakeExport(spark, folder)
    table = derived.get_daily_table(spark, new_scratch_path(spark, "daily"))
    derived.build_daily_bars(table, export.stored_bars())
    archive = export.trial_lake("bars").archive
    return derived.refresh_daily_bars(table, archive, export.timed_records())


def consolidate_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate each ticker's bars across exchanges into one price per minute."""
    return resample.consolidate_exchanges(LakeExport(spark, folder).stored_bars())


def fill_short_gaps(
    spark: SparkSession, folder: str, max_gap_minutes: int = 15
) -> DataFrame:
    """Build a regular minute series by forward-filling the last close across short gaps."""
    return series.fill_short_gaps(
        LakeExport(spark, folder).stored_bars(), max_gap_minutes
    )


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's daily close, return and realized volatility."""
    return series.daily_returns(LakeExport(spark, folder).stored_bars())


def rolling_indicators(
    spark: SparkSession, folder: str, span_minutes: int = 60
) -> DataFrame:
    """Compute the trailing mean, range and volume-weighted average price for each bar."""
    return series.rolling_indicators(
        LakeExport(spark, folder).stored_bars(), span_minutes
    )


def smoothed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each asset's history."""
    return series.smoothed_prices(LakeExport(spark, folder).stored_bars())


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Find each asset's maximum peak-to-trough drawdown and when it recovered."""
    return series.max_drawdown(LakeExport(spark, folder).stored_bars())


def top_movers(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Rank each day's biggest gainers and losers across all assets."""
    return series.top_movers(LakeExport(spark, folder).stored_bars(), places)


def trades_asof_bars(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each trade to the latest archived close that was final at trade time."""
    export = LakeExport(spark, folder)
    return asof.trades_asof_bars(export["trade_ticks"], export.stored_bars())


def exchange_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between each ticker's exchanges to detect broken feeds."""
    return correlations.exchange_correlations(LakeExport(spark, folder).stored_bars())


def conversion_rates(
    spark: SparkSession, folder: str, anchor: str = "QUVO"
) -> DataFrame:
    """Compute each currency's rate to the anchor currency via the shortest path of currency pairs."""
    export = LakeExport(spark, folder)
    prices = currencies.latest_prices(export["archive_bars"])
    edges = currencies.build_currency_edges(
        extract_asset_currencies(export["api_responses"]), prices
    )
    return currencies.conversion_rates(edges, anchor)
