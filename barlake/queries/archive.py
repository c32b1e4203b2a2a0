"""Queries that write, merge, read and inspect the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.functions.dates import month_age as age_in_months
from barlake.functions.times import year_month_columns
from barlake.operators import bars, inventory
from barlake.operators.ledger import with_storage_paths
from barlake.operators.registry import resolve_canonical_names
from barlake.plans import ingest, maintain
from barlake.queries.exports import EXPORTED_AT, LakeExport
from barlake.schemas import (
    ASSET_MONTH_KEY,
    BAR_KEY,
    DELIVERY_ORDER,
    MEASURE_COLUMNS,
    REGISTRY,
)


def write_months(spark: SparkSession, folder: str) -> DataFrame:
    """Write the incoming records to a new archive; return each bar with its position in its file."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake()
    ingest.save_records(lake, export["incoming_bars"])
    return lake.archive.read().select(
        *ASSET_MONTH_KEY, "ts", "file_pos", *MEASURE_COLUMNS
    )


def upsert_months(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new, late and corrected records into the archive; return the full archive."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("bars")
    records = export["incoming_bars"]
    if not records.isEmpty():
        ingest.save_records(lake, records)
    return lake.archive.read().select(
        *ASSET_MONTH_KEY, "ts", *MEASURE_COLUMNS, "note", "open_interest"
    )


def read_month(
    spark: SparkSession,
    folder: str,
    ticker: str = "zorvaquvo",
    exchange: str = "Kelvorat",
    year: int = 2024,
    month: int = 1,
) -> DataFrame:
    """Read the bars of one asset-month from the archive without scanning other files."""
    lake = LakeExport(spark, folder).trial_lake("bars")
    return lake.archive.read_month(ticker, exchange, year, month)


def sort_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored bars sorted by timestamp; return each bar's position in its month file."""
    lake = LakeExport(spark, folder).trial_lake("bars")
    return lake.archive.read().select(*ASSET_MONTH_KEY, "ts", "file_pos")


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Recursively list the archive's files with their sizes."""
    lake = LakeExport(spark, folder).trial_lake("files")
    return lake.archive.files(pattern).select("path", "size_bytes")


def repair_archive(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Count null, duplicate, wrong-partition and unsorted rows per file; rewrite affected files."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("files", "ledger")
    return maintain.repair_archive(lake, export["archive_bars"], now)


def merge_asset_spellings(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Merge the bars of each asset's name variants under its canonical name; return the result."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("files", "registry", "ledger")
    registry = export.read("monitored_assets", f"asset_id bigint, {REGISTRY}")
    name_mapping = resolve_canonical_names(registry, seniority="asset_id")
    months = maintain.merge_asset_spellings(
        lake, name_mapping, export["archive_bars"], now
    )
    merged = lake.archive.read_months(months)
    return merged.select(
        *BAR_KEY, "from_ticker", "from_exchange", *MEASURE_COLUMNS, "note"
    )


def normalize_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incoming record's UTC timestamp and month, or the error if it has none."""
    normalized = bars.normalize_timestamp(LakeExport(spark, folder)["incoming_bars"])
    deduplicated = normalized.select(
        *DELIVERY_ORDER, "time_field", "ts", "error"
    ).distinct()
    return deduplicated.withColumns(year_month_columns("ts")).select(
        *DELIVERY_ORDER, "time_field", "ts", "year", "month", "error"
    )


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the incoming records, keeping the latest for each asset and timestamp."""
    latest = bars.dedup_keep_last(LakeExport(spark, folder).timed_records())
    return latest.select(*BAR_KEY, *DELIVERY_ORDER, *MEASURE_COLUMNS, "open_interest")


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Drop exact duplicates among the records that have no timestamp."""
    return bars.dedup_exact(LakeExport(spark, folder)["incoming_bars"])


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union stored and new bars by column name, as a merge does before deduplicating."""
    export = LakeExport(spark, folder)
    stored = bars.stored_bars(export["archive_bars"])
    combined = bars.union_batches(stored, bars.get_latest_bars(export["incoming_bars"]))
    return combined.select(
        *BAR_KEY, "is_new", *MEASURE_COLUMNS, "note", "open_interest"
    )


def group_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count the incoming records per asset-month partition."""
    return bars.group_by_month(LakeExport(spark, folder).timed_records())


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the records saved, months affected and records rejected for each delivery."""
    return bars.ingest_summary(LakeExport(spark, folder)["incoming_bars"])


def merge_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return a change feed of the bars a merge would insert or update, excluding no-op updates."""
    export = LakeExport(spark, folder)
    return bars.change_feed(
        export.stored_bars(), bars.get_latest_bars(export["incoming_bars"])
    )


def object_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive path and replica object key of each ledger month."""
    return with_storage_paths(
        LakeExport(spark, folder)["collection_progress"].select(*ASSET_MONTH_KEY)
    )


def month_age(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Compute the age of each ledger month in calendar months."""
    ledger = LakeExport(spark, folder)["collection_progress"]
    return ledger.select(*ASSET_MONTH_KEY, age_in_months(now).alias("age_months"))


def parse_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the asset-month from the path of each listed month file."""
    files = inventory.parse_file_paths(LakeExport(spark, folder)["file_listing"])
    return files.select("store", "path", *ASSET_MONTH_KEY)


def aged_files(
    spark: SparkSession, folder: str, months_old: int = 0, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Select the local month files that are old enough to upload, with their object keys."""
    return inventory.select_aged_files(
        LakeExport(spark, folder)["file_listing"], now, months_old
    )


def partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the file count and total bytes per asset-month in each store."""
    return inventory.compute_partition_sizes(LakeExport(spark, folder)["file_listing"])
