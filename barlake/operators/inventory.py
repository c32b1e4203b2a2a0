"""Inventory of archive and replica file listings, and their reconciliation with the ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.columns import with_computed_once, drop_null_rows
from barlake.functions.dates import month_age, today
from barlake.functions.paths import (
    DATA_FOLDER,
    FILE_SUFFIX,
    object_key,
    parse_path_month,
)
from barlake.functions.times import utc_literal, year_month_columns
from barlake.operators.ledger import is_uploaded, with_storage_paths
from barlake.schemas import ASSET_MONTH_KEY, conform_to_schema

LOCAL, REPLICA = "local", "replica"


def parse_file_paths(listing: DataFrame) -> DataFrame:
    """Return the month files in a listing, with the asset-month parsed from each path."""
    parsed = with_computed_once(listing, place=parse_path_month(F.col("path")))
    return parsed.filter(F.isnotnull("place")).select(*listing.columns, "place.*")


def select_aged_files(
    listing: DataFrame, now: datetime, min_age_months: int = 0
) -> DataFrame:
    """Return local month files old enough to upload, regardless of ledger or registry state."""
    files = parse_file_paths(listing.filter(F.col("store") == LOCAL)).select(
        F.col("path").alias("local_path"),
        *ASSET_MONTH_KEY,
        month_age(now).alias("age_months"),
        object_key().alias("object_key"),
    )
    return files.filter(F.col("age_months") >= min_age_months)


def compute_partition_sizes(listing: DataFrame) -> DataFrame:
    """Compute file count, total bytes and last modification time per store and asset-month."""
    by_partition = parse_file_paths(listing).groupBy("store", *ASSET_MONTH_KEY)
    return by_partition.agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified_at"),
    )


def _pivot_listing_by_store(listing: DataFrame, suffix: str = FILE_SUFFIX) -> DataFrame:
    """Return one row per object key, with its file size and modification time in each store."""
    store, path = F.col("store"), F.col("path")
    key = F.when(
        store == LOCAL, F.regexp_replace(path, f"^{DATA_FOLDER}", "")
    ).otherwise(path)
    files = listing.filter(store.isin(LOCAL, REPLICA) & path.endswith(suffix))
    return files.groupBy(key.alias("object_key")).agg(
        *(
            F.max(F.when(store == name, F.col(column))).alias(f"{name}_{alias_suffix}")
            for column, alias_suffix in [("size_bytes", "bytes"), ("modified_at", "at")]
            for name in (LOCAL, REPLICA)
        )
    )


def _replica_state() -> Column:
    local_bytes = F.col("local_bytes")
    replica_bytes = F.col("replica_bytes")
    return (
        F.when(local_bytes.isNull() & replica_bytes.isNull(), "ledger_only")
        .when(replica_bytes.isNull(), "local_only")
        .when(local_bytes.isNull(), "replica_only")
        .when(local_bytes != replica_bytes, "size_differs")
        .when(F.col("replica_at") < F.col("local_at"), "replica_older")
        .otherwise("in_sync")
    )


def reconcile_replica(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report each object's replication state and whether the ledger wrongly marks it uploaded."""
    upload_flags = drop_null_rows(ledger, "object_key").groupBy("object_key")
    upload_flags = upload_flags.agg(F.bool_or("uploaded").alias("uploaded"))
    objects = _pivot_listing_by_store(listing).join(upload_flags, "object_key", "full")
    return objects.select(
        "object_key",
        _replica_state().alias("state"),
        "local_bytes",
        "replica_bytes",
        is_uploaded().alias("ledger_uploaded"),
        (is_uploaded() & ~_replica_state().isin("in_sync", "replica_only")).alias(
            "false_claim"
        ),
    )


def reset_false_upload_flags(
    ledger: DataFrame, listing: DataFrame, now: datetime
) -> DataFrame:
    """Reset the upload state of ledger rows that contradict the listings, and add a ``reason``.

    Objects that exist only in the replica are not reset, since they cannot be uploaded again.
    """
    data_files = listing.filter(
        (F.col("store") == REPLICA) | F.col("path").startswith(DATA_FOLDER)
    )
    objects = _pivot_listing_by_store(data_files, suffix="").withColumnRenamed(
        "object_key", "key"
    )
    keyed_ledger = ledger.withColumn("key", F.coalesce("object_key", object_key()))
    joined = keyed_ledger.join(objects, "key", "left")
    needs_reset = is_uploaded() & ~_replica_state().isin("in_sync", "replica_only")
    reset_values = {
        "uploaded": False,
        "upload_attempts": 0,
        "last_upload_attempt": None,
        "upload_error": None,
        "updated_at": utc_literal(now),
        "object_key": F.col("key"),
        "local_path": F.concat(F.lit(DATA_FOLDER), "key"),
    }
    updates = {
        name: F.when(needs_reset, value).otherwise(F.col(name))
        for name, value in reset_values.items()
    }
    updated = joined.withColumns(
        {**updates, "reason": F.when(needs_reset, _replica_state())}
    )
    return updated.select(*ledger.columns, "reason")


def compare_contents(local: DataFrame, replica: DataFrame) -> DataFrame:
    """Count each store's rows and the timestamps with mismatched bars, per ``object_key``.

    Both inputs must hold the object key in ``file_path``. If a file has several rows with the same
    timestamp, only the last one is compared.
    """
    value_cols = local.drop(*ASSET_MONTH_KEY, "ts", "file_path", "file_pos").columns
    stores = {LOCAL: local, REPLICA: replica}
    local, replica = (
        df.withColumn("store", F.lit(store)) for store, df in stores.items()
    )
    combined = local.unionByName(replica).withColumnRenamed("file_path", "object_key")
    positions = {
        store: F.when(F.col("store") == store, F.col("file_pos")) for store in stores
    }
    bar_pairs = combined.groupBy("object_key", "ts").agg(
        *(
            F.max_by(F.struct(*value_cols), position).alias(store)
            for store, position in positions.items()
        ),
        *(
            F.count_if(F.col("store") == store).alias(f"{store}_rows")
            for store in stores
        ),
    )
    local_bar = F.col(LOCAL)
    replica_bar = F.col(REPLICA)
    is_mismatch = F.isnotnull("ts") & ~local_bar.eqNullSafe(replica_bar)
    comparison = bar_pairs.groupBy("object_key").agg(
        *(F.sum(f"{store}_rows").alias(f"{store}_rows") for store in stores),
        F.count_if(is_mismatch & replica_bar.isNull()).alias("only_local"),
        F.count_if(is_mismatch & local_bar.isNull()).alias("only_replica"),
        F.count_if(is_mismatch & (local_bar != replica_bar)).alias("differing"),
        F.min(F.when(is_mismatch, F.col("ts"))).alias("first_difference"),
    )
    return comparison.withColumn("same_bars", F.isnull("first_difference"))


def rebuild_ledger(
    bars: DataFrame, listing: DataFrame, ledger: DataFrame, now: datetime
) -> DataFrame:
    """Rebuild ledger rows from the bars and listings, recording how each row changed.

    ``action`` is "added", "rebuilt", or "dropped" for a month without bars. Upload attempts are
    reset to zero, so every month with a missing or stale replica returns to the backlog.
    """
    by_month = (
        drop_null_rows(bars, "ts")
        .withColumns(year_month_columns("ts"))
        .groupBy(*ASSET_MONTH_KEY)
    )
    month_stats = by_month.agg(
        F.count_distinct("ts").alias("bars"), F.max("ts").alias("last_bar_at")
    )
    old_rows = ledger.select(*ASSET_MONTH_KEY, F.struct("*").alias("old"))
    joined = with_storage_paths(month_stats.join(old_rows, ASSET_MONTH_KEY, "full"))
    old, bar_count = F.col("old"), F.col("bars")
    action = (
        F.when(bar_count.isNull(), "dropped")
        .when(old.isNull(), "added")
        .otherwise("rebuilt")
    )
    rebuilt = joined.join(
        _pivot_listing_by_store(listing), "object_key", "left"
    ).withColumns(
        {
            "action": action,
            "was_uploaded": old["uploaded"],
            "stored_records": F.zeroifnull(bar_count),
            "records_count": F.coalesce(old["records_count"], bar_count),
            "last_date_collected": F.coalesce(old["last_date_collected"], today(now)),
            "is_month_complete": F.lit(False),
            "file_size_bytes": F.col("local_bytes"),
            "uploaded": _replica_state() == "in_sync",
            "upload_attempts": F.lit(0),
            "created_at": F.coalesce(old["created_at"], utc_literal(now)),
            "updated_at": utc_literal(now),
        }
    )
    return conform_to_schema(
        rebuilt, f"{schemas.LEDGER}, action string, was_uploaded boolean"
    )
