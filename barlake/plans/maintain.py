"""Archive and ledger maintenance: import, repair, merge asset name variants, and rebuild."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.analytics.coverage import with_completeness
from barlake.functions.paths import (
    DATA_FOLDER,
    FILE_SUFFIX,
    parse_key_month,
    local_path,
    parse_path_month,
)
from barlake.functions.times import year_month_columns
from barlake.lake import Lake, new_run_key
from barlake.operators import bars, faults, inventory
from barlake.operators import ledger as ledger_rows
from barlake.operators.skew import lookup_join
from barlake.plans.assets import deactivate_assets, register_assets
from barlake.plans.ingest import quarantine, upsert_ledger_months, quarantine_and_save
from barlake.schemas import ASSET_KEY, ASSET_MONTH_KEY, LEGACY_COLUMN_NAMES
from barlake.session import (
    repartition_work,
    materialize,
    qualify_path,
    run_concurrently,
)
from barlake.sources import parquet_files, scans
from barlake.sources.archive import Archive
from barlake.sources.file_tree import FileTree
from barlake.sources.object_store import FolderStore
from barlake.sources.tables import KeyedTable


class ImportResult(NamedTuple):
    """The raw ``rows`` of the imported files, and the ``skipped`` files with a reason for each."""

    rows: DataFrame
    skipped: DataFrame


def import_archive(
    lake: Lake,
    source_root: str,
    now: datetime,
    pattern: str = "*",
    extra_columns: str | None = None,
    slashed_tickers: bool = False,
    run_key: str | None = None,
) -> ImportResult:
    """Import a local or replica directory tree of ``ticker/exchange/year/month`` files.

    The asset is parsed from a file's four parent directories; with ``slashed_tickers``, the path
    is first tried as a full object key. Each row's timestamp determines its month partition.
    New assets are registered, and the imported months are queued for upload.

    Columns other than the timestamp and measures must be declared as DDL in ``extra_columns``,
    e.g. ``"note string"``, so that none is silently dropped.
    """
    spark = lake.archive.spark
    run_key = run_key or new_run_key()
    source = FolderStore(qualify_path(spark, source_root))
    tree = source.tree
    listing_df = source.files(spark, pattern)
    asset_month = parse_path_month(F.col("path"), named_folders=False)
    if slashed_tickers:
        asset_month = F.coalesce(parse_key_month(F.col("path")), asset_month)
    parsed_df = listing_df.withColumn("place", asset_month)
    is_month_file = F.isnotnull("place")
    month_file_path = F.when(is_month_file, F.col("path"))
    files_df = materialize(
        parquet_files.with_row_count(parsed_df, tree, month_file_path, "rows")
    )
    reason = F.when(is_month_file, "not readable as Parquet").otherwise(
        "not a month file"
    )
    skipped_df = files_df.filter(F.col("rows").isNull()).select(
        "path", reason.alias("reason")
    )

    schema = StructType.fromDDL(", ".join(filter(None, [schemas.BARS, extra_columns])))
    valid_files_df = files_df.dropna(subset="rows")
    scanned_df = scans.scan_files(
        valid_files_df, tree, schema, LEGACY_COLUMN_NAMES, whole=True
    ).drop(*ASSET_MONTH_KEY)
    file_months_df = valid_files_df.select(F.col("path").alias("file_path"), "place.*")
    imported_df = materialize(file_months_df.join(scanned_df, "file_path"))
    saved_df = quarantine_and_save(
        lake, _flag_missing_timestamps(imported_df), ["file_path", "file_pos"], run_key
    )
    register_assets(lake.registry, saved_df, now)
    upsert_ledger_months(lake, saved_df, now, run_key)
    return ImportResult(imported_df, skipped_df)


def restore_files(export_df: DataFrame, tree: FileTree) -> DataFrame:
    """Write exported rows back to their ``file_path`` in ``row_id`` order, including bad rows."""
    next_row_id = F.lead("row_id").over(
        Window.partitionBy("file_path").orderBy("row_id")
    )
    ordered_df = repartition_work(export_df, "file_path").withColumn(
        "ends_file", next_row_id.isNull()
    )
    data_cols = export_df.drop("row_id", "file_path").columns
    written_df = parquet_files.write_files(
        ordered_df.drop("row_id"), tree, ["file_path"], str, data_cols
    )
    return materialize(written_df.select("file_path", "file_rows", "file_size_bytes"))


def repair_archive(
    lake: Lake, export_df: DataFrame, now: datetime, run_key: str | None = None
) -> DataFrame:
    """Rewrite only the month files that have null, duplicate, mispartitioned or unsorted rows.

    ``export_df`` is a snapshot of the files' rows, which stays intact while bars move between
    files; see :func:`rewrite_months`. Returns the fault counts for every file.
    """
    run_key = run_key or new_run_key()
    report_df = materialize(faults.count_file_faults(export_df))
    faulty_files_df = report_df.filter("rewritten")
    bars_df = bars.stored_bars(export_df).withColumns(year_month_columns("ts"))
    replaced_df = export_df.join(faulty_files_df, "file_path", "left_semi")
    rewrite_months(
        lake,
        replaced_df,
        bars_df.join(faulty_files_df, ASSET_MONTH_KEY, "left_semi"),
        now,
        run_key,
    )
    return report_df.drop(*ASSET_MONTH_KEY)


def merge_asset_spellings(
    lake: Lake,
    name_mapping_df: DataFrame,
    export_df: DataFrame,
    now: datetime,
    run_key: str | None = None,
) -> DataFrame:
    """Merge the bars of an asset's name variants under its canonical name; deactivate the rest.

    ``name_mapping_df`` is the output of ``resolve_canonical_names`` for the registry, and
    ``export_df`` is a snapshot as in :func:`repair_archive`. Conflicts are last-write-wins across
    all variants, and each row records its source name in ``from_ticker`` and ``from_exchange``.
    Deactivated variants keep their files and ledger rows.
    Returns the new ledger rows for the canonical assets.
    """
    name_mapping_df = materialize(name_mapping_df)
    is_canonical = F.struct(*ASSET_KEY) == F.col("survivor")
    mapped_df = lookup_join(export_df, name_mapping_df, ASSET_KEY, ["row_id"])
    column_updates = {name: F.col("survivor")[name] for name in ASSET_KEY}
    for name in ASSET_KEY:
        lineage_col = f"from_{name}"
        column_updates[lineage_col] = (
            F.coalesce(lineage_col, name)
            if lineage_col in mapped_df.columns
            else F.col(name)
        )
    merged_df = bars.stored_bars(mapped_df.withColumns(column_updates).drop("survivor"))
    replaced_df = mapped_df.filter(is_canonical).drop("survivor")
    ledger_df = rewrite_months(
        lake, replaced_df, merged_df, now, run_key or new_run_key()
    )
    deactivate_assets(lake.registry, name_mapping_df.filter(~is_canonical), now)
    return ledger_df


def rewrite_months(
    lake: Lake,
    export_df: DataFrame,
    new_bars_df: DataFrame,
    now: datetime,
    run_key: str,
) -> DataFrame:
    """Overwrite the exported files with new bars, which must be unique per asset and timestamp.

    No bars are written if a file has changed since the export, unless an earlier attempt at the
    same rewrite changed it. Rows without a timestamp are quarantined, files with no remaining rows
    are truncated, and the months are requeued for upload. Returns their new ledger rows.
    """
    archive = lake.archive
    if missing_cols := set(archive.schema().names) - set(new_bars_df.columns):
        raise ValueError(f"The export lacks stored columns: {sorted(missing_cols)}")
    staged_df = materialize(
        new_bars_df.withColumns(year_month_columns("ts")).withColumn(
            "file_path", local_path()
        )
    )
    archive.widen(staged_df.schema)
    checksums_df = materialize(
        _compute_file_checksums(export_df, archive, "before").join(
            _compute_file_checksums(staged_df, archive, "after"), "file_path", "full"
        )
    )
    current_df = archive.read_files(
        checksums_df.withColumnRenamed("file_path", "path"), whole=True
    )
    checksum_matches = F.col("live").eqNullSafe(F.col("before")) | F.col(
        "live"
    ).eqNullSafe(F.col("after"))
    comparison_df = _compute_file_checksums(current_df, archive, "live").join(
        checksums_df, "file_path"
    )
    if changed_file := comparison_df.filter(~checksum_matches).first():
        raise ValueError(
            f"{changed_file['file_path']} has changed since the export; export again"
        )
    rewritten_df, _ = run_concurrently(
        archive.spark,
        lambda: archive.replace_months(staged_df),
        lambda: quarantine(lake, _flag_missing_timestamps(export_df), run_key),
    )
    truncated_df = _truncate_months(lake, checksums_df.filter(F.isnull("after")))
    saved_df = rewritten_df.unionByName(
        truncated_df, allowMissingColumns=True
    ).withColumns({"records_count": F.col("stored_records"), "run_key": F.lit(run_key)})
    return upsert_ledger_months(lake, saved_df, now, run_key)


def _compute_file_checksums(
    df: DataFrame, archive: Archive, checksum_col: str
) -> DataFrame:
    """Compute an order-independent checksum of each file's rows."""
    conformed_df = schemas.conform_to_schema(
        df, archive.schema().add("file_path", "string")
    )
    row_hash = F.xxhash64(F.to_json(F.struct("*")), "ts").cast("decimal(38)")
    return conformed_df.groupBy("file_path").agg(F.sum(row_hash).alias(checksum_col))


def _truncate_months(lake: Lake, files_df: DataFrame) -> DataFrame:
    """Truncate the given month files and return those that are tracked in the ledger."""
    archive, path = lake.archive, F.col("file_path")
    files_df = files_df.select(path).filter(
        path.startswith(DATA_FOLDER) & path.endswith(FILE_SUFFIX)
    )
    pending_writes_df = parquet_files.write_empty_files(
        files_df, archive.tree, path, archive.schema()
    )
    written_df = materialize(pending_writes_df)
    months_df = lake.ledger.read().select(
        *ASSET_MONTH_KEY, local_path().alias("file_path")
    )
    return months_df.join(written_df, "file_path").withColumn(
        "stored_records", F.lit(0)
    )


def _flag_missing_timestamps(df: DataFrame) -> DataFrame:
    return df.withColumn("error", F.when(F.isnull("ts"), "missing"))


def upsert_progress(
    ledger: KeyedTable, months_df: DataFrame, now: datetime
) -> DataFrame:
    """Upsert the ledger rows for the given months and return all rows with their ``action``."""
    updated_df = ledger_rows.upsert_progress(ledger.read(), materialize(months_df), now)
    ledger.replace(updated_df)
    return updated_df


def apply_upload_log(ledger: KeyedTable, upload_log_df: DataFrame) -> DataFrame:
    """Apply new upload attempts to the ledger and return its rows with an ``applied`` column."""
    current_df = ledger.read()
    attempts_df = ledger_rows.find_unapplied_attempts(current_df, upload_log_df)
    updated_df = materialize(ledger_rows.apply_attempts(current_df, attempts_df))
    ledger.replace(updated_df)
    return updated_df


def mark_complete_months(
    ledger: KeyedTable, bars_df: DataFrame, now: datetime
) -> DataFrame:
    """Flag past months with no missing minutes and return all ledger rows with minute counts."""
    updated_df = materialize(with_completeness(ledger.read(), bars_df, now))
    ledger.replace(updated_df)
    return updated_df


def rebuild_ledger(
    ledger: KeyedTable, bars_df: DataFrame, listing_df: DataFrame, now: datetime
) -> DataFrame:
    """Rebuild the ledger from stored bars and file listings; return all rows, including dropped."""
    rebuilt_df = materialize(
        inventory.rebuild_ledger(bars_df, listing_df, ledger.read(), now)
    )
    ledger.replace(rebuilt_df.filter(F.col("action") != "dropped"))
    return rebuilt_df
