"""End-to-end ingestion and collection queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.times import utc_literal
from barlake.operators.fields import unpivot_extra_fields
from barlake.operators.runs import DEFAULT_MONTHS_BACK
from barlake.plans import collect, fetch, ingest
from barlake.queries.exports import EXPORTED_AT, LakeExport
from barlake.schemas import ASSET_KEY, ASSET_MONTH_KEY, BAR_KEY, MEASURE_COLUMNS
from barlake.session import new_scratch_path
from barlake.sources.archive import Archive
from barlake.sources.object_store import FolderStore
from barlake.sources.parquet_files import with_row_count
from barlake.sources.prices import DeliveredBarSource, RecordedPriceService

_RUN_COLUMNS = [*ASSET_KEY, "start_date", "end_date", "status", "records_fetched"]


def _with_month_stats(months: DataFrame, archive: Archive) -> DataFrame:
    bars_by_month = archive.read_months(months).groupBy(*ASSET_MONTH_KEY)
    month_stats = bars_by_month.agg(
        F.max_by("close", "ts").alias("last_close"), F.sum("volume").alias("volume_sum")
    )
    return months.join(month_stats, ASSET_MONTH_KEY)


def ingest_bars(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Merge incoming records into the archive, ledger and replica; summarize the affected months."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("bars", "ledger")
    result = ingest.ingest_bars(lake, export["incoming_bars"], now)
    return _with_month_stats(result.months, lake.archive).select(
        *ASSET_MONTH_KEY,
        "records_count",
        "stored_records",
        "last_bar_at",
        "last_close",
        "volume_sum",
        "object_key",
        "last_date_collected",
        "uploaded",
        "upload_attempts",
    )


def ingest_responses(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Ingest the valid landed API responses; return all bars in the affected months."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("bars", "ledger")
    result = ingest.ingest_responses(lake, export["api_responses"], now)
    return lake.archive.read_months(result.saved).select(*BAR_KEY, *MEASURE_COLUMNS)


def archive_new_fields(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Ingest the landed API responses; return each bar's extra (non-measure) fields, unpivoted."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("bars")
    ingest.ingest_responses(lake, export["api_responses"], now)
    return unpivot_extra_fields(lake.archive.read())


def resume_ingest(
    spark: SparkSession,
    folder: str,
    first_run_at: datetime = datetime(2024, 2, 15),
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Simulate a restart: run two ingests, stop the second after it writes its bars, and rerun it.

    Returns the final ledger, with archive and replica statistics for each month.
    """
    export = LakeExport(spark, folder)
    replica = FolderStore(new_scratch_path(spark, "replica"))
    lake = export.trial_lake(replica=replica)
    in_first_batch = F.col("received_at") < utc_literal(first_run_at)
    records = export["incoming_bars"]
    first_batch = records.filter(in_first_batch)
    second_batch = records.filter(~in_first_batch)
    if not first_batch.isEmpty():
        ingest.ingest_bars(lake, first_batch, first_run_at, run_key="1")
    if not second_batch.isEmpty():
        ingest.save_records(lake, second_batch, run_key="2")
        ingest.ingest_bars(lake, second_batch, now, run_key="2")
    months = _with_month_stats(lake.ledger.read(), lake.archive)
    return with_row_count(
        months, replica.tree, F.col("object_key"), "replica_records"
    ).select(
        *ASSET_MONTH_KEY,
        F.col("run_key").cast("int").alias("last_run"),
        "records_count",
        "stored_records",
        "last_close",
        "replica_records",
        "uploaded",
        "upload_attempts",
    )


def collect_range(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Validate requests, replay their recorded responses and store the bars; return the outcomes."""
    export = LakeExport(spark, folder)
    service = RecordedPriceService(export["api_responses"])
    return fetch.collect_range(
        export.trial_lake(), export["fetch_requests"], service, now
    )


def backfill_assets(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Register every configured asset and backfill its full history into a new archive."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("registry", "runs")
    source = DeliveredBarSource(export["incoming_bars"])
    runs = collect.backfill_assets(lake, export["asset_config"], source, now)
    return runs.select(
        *_RUN_COLUMNS,
        "stored_records",
        "months_saved",
        "newly_registered",
        "error_message",
    )


def refresh_assets(
    spark: SparkSession,
    folder: str,
    months_back: int = DEFAULT_MONTHS_BACK,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Refetch the recent months of every active asset and merge them into the archive."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("bars", "registry", "ledger", "runs")
    runs = collect.refresh_assets(
        lake, DeliveredBarSource(export["incoming_bars"]), now, months_back
    )
    return runs.select(*_RUN_COLUMNS, "new_bars", "stored_records", "error_message")


def scheduled_collection(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Sync the registry, backfill the assets never collected, and refresh those that are due."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("bars", "registry", "ledger", "runs")
    source = DeliveredBarSource(export["incoming_bars"])
    runs = collect.scheduled_collection(lake, export["asset_config"], source, now)
    return runs.select(
        *ASSET_KEY, "mode", "status", "records_fetched", "stored_records"
    )
