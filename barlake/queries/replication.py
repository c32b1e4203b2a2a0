"""Queries for ledger maintenance and replication."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.operators import bars, inventory, ledger
from barlake.plans import maintain, reconcile, replicate
from barlake.queries.exports import EXPORTED_AT, LakeExport
from barlake.schemas import ASSET_MONTH_KEY, LEGACY_COLUMN_NAMES, empty_dataframe
from barlake.session import new_scratch_path
from barlake.sources.object_store import FolderStore, ReplayObjectStore
from barlake.sources.parquet_files import with_row_count

_UPLOAD_STATE_COLUMNS = ["uploaded", "upload_attempts", "upload_error"]


def upsert_progress(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Upsert the ledger row of every month with delivered records and queue it for upload."""
    export = LakeExport(spark, folder)
    months = bars.last_delivery_by_month(export.timed_records())
    return maintain.upsert_progress(
        export.trial_lake("ledger").ledger, months, now
    ).select(
        *ASSET_MONTH_KEY,
        "action",
        "records_count",
        "last_date_collected",
        "object_key",
        "uploaded",
        "upload_attempts",
        "last_upload_attempt",
        "upload_error",
        "created_at",
    )


def apply_upload_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each logged upload attempt to the ledger once; the latest attempt sets the state."""
    export = LakeExport(spark, folder)
    updated = maintain.apply_upload_log(
        export.trial_lake("ledger").ledger, export["upload_log"]
    )
    return updated.select(
        *ASSET_MONTH_KEY,
        "applied",
        *_UPLOAD_STATE_COLUMNS,
        "last_upload_attempt",
        "updated_at",
    )


def rebuild_ledger(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Rebuild the ledger from the bars and file listings, and report what changed."""
    export = LakeExport(spark, folder)
    ledger_table = export.trial_lake("ledger").ledger
    rebuilt = maintain.rebuild_ledger(
        ledger_table, export["archive_bars"], export["file_listing"], now
    )
    return rebuilt.select(
        *ASSET_MONTH_KEY,
        "action",
        "stored_records",
        "last_bar_at",
        "object_key",
        "file_size_bytes",
        "uploaded",
        "was_uploaded",
    )


def replication_backlog(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """List the ledger months that are pending upload."""
    export = LakeExport(spark, folder)
    registry = export["monitored_assets"]
    backlog = ledger.get_replication_backlog(
        export["collection_progress"], registry, now
    )
    return backlog.select(
        *ASSET_MONTH_KEY,
        "local_path",
        "object_key",
        "upload_attempts",
        "upload_error",
        "age_months",
    )


def stranded_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find the months that are not uploaded and will never be included in the backlog."""
    export = LakeExport(spark, folder)
    stranded = ledger.find_stranded_uploads(
        export["collection_progress"], export["monitored_assets"]
    )
    return stranded.select(
        *ASSET_MONTH_KEY, "reason", "upload_attempts", "upload_error", "file_size_bytes"
    )


def replication_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize upload successes, failures and errors per day and asset."""
    return ledger.summarize_replication(LakeExport(spark, folder)["upload_log"])


def reconcile_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Compare disk, replica and ledger to find missing, stale and incorrectly recorded uploads."""
    export = LakeExport(spark, folder)
    return inventory.reconcile_replica(
        export["file_listing"], export["collection_progress"]
    )


def replicate_months(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every ledger month's file to a new replica and return statistics for each object."""
    export = LakeExport(spark, folder)
    replica = FolderStore(new_scratch_path(spark, "replica"))
    lake = export.trial_lake("files", replica=replica)
    outcomes = replicate.replicate_months(lake, export["collection_progress"])
    object_paths = outcomes.filter("success").select(F.col("object_key").alias("path"))
    timestamps = replica.read(object_paths, StructType.fromDDL("ts timestamp_ntz"))
    object_stats = timestamps.groupBy(F.col("file_path").alias("object_key")).agg(
        F.count("*").alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return outcomes.join(object_stats, "object_key", "left").select(
        *ASSET_MONTH_KEY,
        "object_key",
        "success",
        F.col("error_message").alias("error"),
        F.zeroifnull("rows").alias("rows_copied"),
        "first_ts",
        "last_ts",
    )


def _with_rows_copied(months: DataFrame, replica: FolderStore) -> DataFrame:
    uploaded_key = F.when(F.col("uploaded"), F.col("object_key"))
    return with_row_count(months, replica.tree, uploaded_key, "rows_copied").fillna(
        {"rows_copied": 0}
    )


def replicate_backlog(
    spark: SparkSession, folder: str, months_old: int = 1, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Attempt one upload per finished backlog month, using a store that replays the upload log."""
    export = LakeExport(spark, folder)
    replica = FolderStore(new_scratch_path(spark, "replica"))
    store = ReplayObjectStore(replica, export["upload_log"])
    lake = export.trial_lake("files", "ledger", "registry", replica=store)
    result = replicate.replicate_backlog(lake, now, months_old)
    return _with_rows_copied(result.months, replica).select(
        *ASSET_MONTH_KEY, *_UPLOAD_STATE_COLUMNS, "last_upload_attempt", "rows_copied"
    )


def replicate_with_retry(
    spark: SparkSession,
    folder: str,
    max_tries: int = ledger.MAX_UPLOAD_ATTEMPTS,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Upload pending months with retries, using a store that replays the upload log."""
    export = LakeExport(spark, folder)
    replica = FolderStore(new_scratch_path(spark, "replica"))
    store = ReplayObjectStore(replica, export["upload_log"])
    lake = export.trial_lake("files", "ledger", replica=store)
    result = replicate.replicate_with_retry(lake, now, replicate.RetryPolicy(max_tries))
    attempt_counts = result.attempts.groupBy(*ASSET_MONTH_KEY).agg(
        F.count("*").cast("int").alias("tries")
    )
    months = ledger.with_storage_paths(result.months).join(
        attempt_counts, ASSET_MONTH_KEY
    )
    return _with_rows_copied(months, replica).select(
        *ASSET_MONTH_KEY, "tries", *_UPLOAD_STATE_COLUMNS, "rows_copied"
    )


def restore_from_replica(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Restore the months that exist only in the replica and return statistics for each file."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("files", "ledger", replica=export.trial_replica())
    months = reconcile.restore_from_replica(lake, now).months
    restored_bars = lake.archive.read_files(
        months.select(F.col("local_path").alias("path"))
    )
    file_stats = restored_bars.groupBy(F.col("file_path").alias("local_path")).agg(
        F.count("*").alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("volume").alias("volume_sum"),
    )
    return months.join(file_stats, "local_path").select(
        *ASSET_MONTH_KEY,
        "local_path",
        "action",
        F.col("rows").alias("records_count"),
        "first_ts",
        "last_ts",
        "volume_sum",
        "last_date_collected",
        *_UPLOAD_STATE_COLUMNS,
    )


def verify_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Compare disk and replica bar by bar to find mismatches that file metadata does not show."""
    export = LakeExport(spark, folder)
    return reconcile.verify_replica(
        export.trial_lake("files").archive, export.trial_replica()
    )


def requeue_false_claims(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Requeue the months that the ledger incorrectly marks as uploaded."""
    export = LakeExport(spark, folder)
    registry_and_listing = export["monitored_assets"], export["file_listing"]
    requeued = reconcile.requeue_false_claims(
        export.trial_lake("ledger").ledger, *registry_and_listing, now
    )
    return requeued.select(
        *ASSET_MONTH_KEY,
        "reason",
        "uploaded",
        "upload_attempts",
        "last_upload_attempt",
        "upload_error",
        "updated_at",
        "object_key",
        "local_path",
        "in_backlog",
    )


def mark_complete_months(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Flag the ledger months that have ended and have a bar for every minute."""
    export = LakeExport(spark, folder)
    stored_bars = export["archive_bars"].union(export["dense_bars"])
    return maintain.mark_complete_months(
        export.trial_lake("ledger").ledger, stored_bars, now
    ).select(
        *ASSET_MONTH_KEY,
        "stored_minutes",
        "missing_minutes",
        "is_month_complete",
        "changed",
        "records_count",
        "uploaded",
        "upload_attempts",
    )


def export_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive with legacy column names and read the bars back from the object store."""
    lake = LakeExport(spark, folder).trial_lake("bars")
    uploads = replicate.export_archive(lake.archive, lake.replica, strict=True)
    legacy_schema = (
        empty_dataframe(spark, lake.archive.schema())
        .withColumnsRenamed(LEGACY_COLUMN_NAMES)
        .schema
    )
    published = lake.replica.read(
        uploads.select(F.col("object_key").alias("path")), legacy_schema
    )
    return published.select(
        F.col("file_path").alias("object_key"), "file_pos", *legacy_schema.names
    )
