"""Detect and repair inconsistencies between the archive, its replica and the ledger."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.columns import with_computed_once
from barlake.functions.paths import DATA_FOLDER, parse_key_month, local_path, object_key
from barlake.lake import Lake
from barlake.operators import inventory
from barlake.operators import ledger as ledger_rows
from barlake.schemas import ASSET_MONTH_KEY, LEGACY_COLUMN_NAMES
from barlake.session import materialize
from barlake.sources.archive import Archive
from barlake.sources.object_store import ObjectStore
from barlake.sources.parquet_files import with_file_size
from barlake.sources.scans import get_file_schemas
from barlake.sources.tables import KeyedTable

UNREADABLE_REPLICA_ERROR = (
    "the copy is empty or damaged, or has the former column names and needs an import"
)


class RestoreResult(NamedTuple):
    """The ledger rows of the restored ``months`` with their ``action``, and the ``failures``."""

    months: DataFrame
    failures: DataFrame


def file_listing(lake: Lake) -> DataFrame:
    """List the month files in the archive and the replica, labeled by ``store``."""
    local_files = lake.archive.files().withColumn("store", F.lit(inventory.LOCAL))
    replica_files = lake.replica.files(lake.archive.spark).withColumn(
        "store", F.lit(inventory.REPLICA)
    )
    return local_files.unionByName(replica_files)


def restore_from_replica(lake: Lake, now: datetime) -> RestoreResult:
    """Restore the month files that exist only in the replica, as is, and mark them as uploaded.

    The months are checkpointed from before the first copy until the ledger is written, so a
    restarted job also records files copied by an interrupted run. A failed copy changes nothing.
    """
    archive = lake.archive
    objects = with_computed_once(
        lake.replica.files(archive.spark), place=parse_key_month(F.col("path"))
    )
    months = objects.select("path", "size_bytes", "place.*").filter(
        F.col("path") == object_key()
    )
    in_progress = lake.restoring.read().withColumn("begun", F.lit(True))
    with_progress = months.join(in_progress, ASSET_MONTH_KEY, "left")
    with_local_size = with_file_size(with_progress, archive.tree, local_path(), "held")
    is_missing = F.isnull("held")
    is_unrecorded = F.col("begun") & (F.col("held") == F.col("size_bytes"))
    pending = materialize(
        ledger_rows.with_storage_paths(
            with_local_size.filter(is_missing | is_unrecorded)
        )
    )
    readable = materialize(
        pending.join(_find_readable_objects(lake.replica, pending), "path")
    )
    lake.restoring.replace(readable)

    downloads = materialize(lake.replica.get(archive.tree, readable.filter(is_missing)))
    unreadable = pending.join(readable, "path", "left_anti").withColumn(
        "error_message", F.lit(UNREADABLE_REPLICA_ERROR)
    )
    failed = downloads.filter(~F.col("success")).unionByName(
        unreadable, allowMissingColumns=True
    )
    restored = readable.join(failed, ASSET_MONTH_KEY, "left_anti")
    for schema in get_file_schemas(
        restored.select(F.col("local_path").alias("path")), archive.tree
    ):
        archive.widen(schema)
    month_stats = restored.withColumns(
        {
            "records_count": F.col("stored_records"),
            "file_size_bytes": F.col("size_bytes"),
        }
    )
    existing = lake.ledger.read().select(
        *ASSET_MONTH_KEY, F.lit("replaced").alias("action")
    )
    uploaded = ledger_rows.build_ledger_rows(month_stats, now).withColumn(
        "uploaded", F.lit(True)
    )
    upserted = lake.ledger.upsert(uploaded)
    lake.restoring.replace(pending.limit(0))
    failure_message = ledger_rows.format_failure_message(
        F.col("local_path"), F.col("error_message")
    )
    return RestoreResult(
        upserted.join(existing, ASSET_MONTH_KEY, "left").fillna({"action": "inserted"}),
        failed.select(*ASSET_MONTH_KEY, failure_message.alias("failure")),
    )


def _find_readable_objects(store: ObjectStore, objects: DataFrame) -> DataFrame:
    """Return the row count and latest timestamp of each object usable as a month file as is."""
    legacy_ts_col = LEGACY_COLUMN_NAMES["ts"]
    rows = store.read(
        objects, StructType.fromDDL(f"ts timestamp_ntz, {legacy_ts_col} timestamp_ntz")
    )
    object_stats = rows.groupBy(F.col("file_path").alias("path")).agg(
        F.count("*").alias("stored_records"),
        F.max("ts").alias("last_bar_at"),
        F.count(legacy_ts_col).alias("former_rows"),
    )
    return object_stats.filter(F.col("former_rows") == 0)


def verify_replica(archive: Archive, store: ObjectStore) -> DataFrame:
    """Compare each month file with its replica bar by bar, without modifying either."""
    local_bars = archive.read_files(archive.files())
    replica_bars = store.read(store.files(archive.spark), archive.schema())
    relative_path = F.substr("file_path", F.lit(len(DATA_FOLDER) + 1))
    return inventory.compare_contents(
        local_bars.withColumn("file_path", relative_path), replica_bars
    )


def requeue_false_claims(
    ledger: KeyedTable, registry: DataFrame, listing: DataFrame, now: datetime
) -> DataFrame:
    """Requeue the months incorrectly marked as uploaded, without copying or deleting files.

    Returns every ledger row with its ``reason``, if any, and whether it is now ``in_backlog``.
    """
    updated = materialize(
        inventory.reset_false_upload_flags(ledger.read(), listing, now)
    )
    backlog = ledger_rows.get_replication_backlog(
        ledger.replace(updated), registry, now
    )
    backlog_flags = backlog.select(*ASSET_MONTH_KEY, F.lit(True).alias("in_backlog"))
    return updated.join(backlog_flags, ASSET_MONTH_KEY, "left").fillna(
        {"in_backlog": False}
    )
