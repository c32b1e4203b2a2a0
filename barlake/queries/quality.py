"""Completeness and data quality checks for the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.analytics import coverage, estimates, quality
from barlake.queries.exports import EXPORTED_AT, LakeExport
from barlake.schemas import ASSET_KEY, BAR_KEY
from barlake.session import new_scratch_path
from barlake.sources.tables import write_table


def month_completeness(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Count expected, present and missing minutes, hours and days per asset-month."""
    return coverage.month_completeness(LakeExport(spark, folder)["archive_bars"], now)


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List every gap in each asset's minute series."""
    return coverage.bar_gaps(LakeExport(spark, folder)["archive_bars"])


def plan_gap_refetch(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Write fetch requests for the missing days of active assets, spanning at most a month each."""
    export = LakeExport(spark, folder)
    missing_days = coverage.find_missing_days(
        export["archive_bars"], export["monitored_assets"], now
    )
    requests = coverage.build_fetch_requests(
        missing_days, export["fetch_requests"], now
    )
    start = F.col("start_date").cast("date")
    end = F.col("end_date").cast("date")
    planned = write_table(requests, new_scratch_path(spark, "refetch"))
    return planned.select(
        *ASSET_KEY, start, end, (F.datediff(end, start) + 1).alias("days")
    )


def audit_bar_values(spark: SparkSession, folder: str) -> DataFrame:
    """List every OHLCV validation rule that each archived row violates."""
    violations = quality.audit_bar_values(LakeExport(spark, folder)["archive_bars"])
    return violations.select("row_id", "rule", *BAR_KEY)


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag closes that are outliers relative to neighbouring bars as likely feed errors."""
    return quality.price_spikes(LakeExport(spark, folder).stored_bars())


def check_bars_against_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minutes that have trades but no bar, or trades outside the bar's price range."""
    export = LakeExport(spark, folder)
    return quality.check_bars_against_trades(
        export.stored_bars(), export["trade_ticks"]
    )


def bar_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the version history of each bar to support point-in-time backtests."""
    history = quality.revision_history(LakeExport(spark, folder).timed_records())
    return write_table(history, new_scratch_path(spark, "revisions"))


def asset_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per registered asset: bars, ledger, runs and source failures."""
    export = LakeExport(spark, folder)
    return quality.asset_health(
        export["monitored_assets"],
        export["archive_bars"],
        export["collection_progress"],
        export["collection_runs"],
        export["api_responses"],
    )


def screen_new_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Flag bars as definitely new or possible corrections, using only the archive's key summary."""
    export = LakeExport(spark, folder)
    summary = coverage.build_key_summary(export["archive_bars"])
    stored_summary = write_table(summary, new_scratch_path(spark, "key-summary"))
    return coverage.flag_maybe_stored(export.timed_records(), stored_summary)


def approx_distinct_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct incoming bars, to size the archive before merging."""
    return estimates.approx_distinct_bars(LakeExport(spark, folder).timed_records())


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the arrival lag of each exchange's bars, to choose the refresh lookback window."""
    return estimates.approx_arrival_lag(LakeExport(spark, folder).timed_records())
