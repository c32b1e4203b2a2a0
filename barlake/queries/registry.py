"""Queries for the asset registry, the asset config and the run log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import bars, ledger, registry, runs
from barlake.plans import assets, collect, ingest
from barlake.queries.exports import EXPORTED_AT, LakeExport
from barlake.schemas import ASSET_KEY
from barlake.sources.prices import DeliveredBarSource

_REGISTRY_COLUMNS = [*ASSET_KEY, "is_active", "fetch_frequency_hours", "created_at"]


def active_assets(spark: SparkSession, folder: str) -> DataFrame:
    """List the assets that are being collected."""
    return registry.get_active_assets(LakeExport(spark, folder)["monitored_assets"])


def list_assets(spark: SparkSession, folder: str) -> DataFrame:
    """List all registered assets, numbered in order of ticker and exchange."""
    return registry.list_assets(LakeExport(spark, folder)["monitored_assets"])


def configured_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Number the config entries and flag missing fields, duplicates and invalid dates."""
    return registry.configured_assets(LakeExport(spark, folder)["asset_config"])


def first_config_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the first config entry for each registered ticker."""
    export = LakeExport(spark, folder)
    return registry.get_first_config_per_ticker(
        export["monitored_assets"], export["asset_config"]
    )


def orphan_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Preview a sync: list the active assets no longer in the config, with their ledger totals."""
    export = LakeExport(spark, folder)
    orphans = registry.find_orphan_assets(
        export["monitored_assets"], export["asset_config"]
    )
    return orphans.join(
        ledger.aggregate_asset_totals(export["collection_progress"]), ASSET_KEY, "left"
    ).fillna(0)


def similar_asset_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find assets registered under multiple name variants, which splits their history."""
    export = LakeExport(spark, folder)
    return registry.similar_asset_names(
        export["monitored_assets"], export["collection_progress"]
    )


def register_assets(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Insert each requested asset into the registry if it does not already exist."""
    export = LakeExport(spark, folder)
    table = export.trial_lake("registry").registry
    registered = assets.register_assets(table, export["fetch_requests"], now)
    return registered.select(*_REGISTRY_COLUMNS, "inserted")


def _filter_commands(export: LakeExport, command: str) -> DataFrame:
    return export["asset_commands"].filter(F.col("command") == command)


def deactivate_assets(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Soft-delete the assets named in deactivate commands; return the registry."""
    export = LakeExport(spark, folder)
    table = export.trial_lake("registry").registry
    updated_registry = assets.deactivate_assets(
        table, _filter_commands(export, "deactivate"), now
    )
    return updated_registry.select(*ASSET_KEY, "is_active", "updated_at", "matched")


def reactivate_assets(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Reactivate the registered assets named in reactivate commands; return the registry."""
    export = LakeExport(spark, folder)
    table = export.trial_lake("registry").registry
    updated_registry = assets.reactivate_assets(
        table, _filter_commands(export, "reactivate"), now
    )
    return updated_registry.select(*ASSET_KEY, "is_active", "updated_at", "matched")


def apply_asset_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the registry command log in order and return the outcome of each command."""
    export = LakeExport(spark, folder)
    table = export.trial_lake("registry").registry
    outcomes = assets.apply_commands(table, export["asset_commands"])
    return outcomes.select("command_seq", "outcome", "is_active")


def sync_assets(
    spark: SparkSession,
    folder: str,
    remove_orphans: bool = False,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Sync the registry with the asset config and return the action taken for each asset."""
    export = LakeExport(spark, folder)
    lake = export.trial_lake("registry")
    result = assets.sync_assets(
        lake.registry, export["asset_config"], now, remove_orphans
    )
    ingest.quarantine(lake, result.errors, "sync")
    return result.assets.select(*_REGISTRY_COLUMNS, "action")


def stale_assets(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Find the active assets that are due for collection based on their fetch frequency."""
    export = LakeExport(spark, folder)
    return runs.stale_assets(export["monitored_assets"], export["collection_runs"], now)


def lookback_window(
    spark: SparkSession,
    folder: str,
    months_back: int = runs.DEFAULT_MONTHS_BACK,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Return the date range that a refresh would request for each active asset."""
    return runs.build_lookback_windows(active_assets(spark, folder), now, months_back)


def run_outcomes(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Preview a refresh: compute each active asset's run outcome without writing any bars."""
    windows = lookback_window(spark, folder, now=now)
    records = DeliveredBarSource(LakeExport(spark, folder)["incoming_bars"]).within(
        windows
    )
    return runs.compute_run_outcomes(windows, bars.group_by_month(records), now)


def log_runs(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Append the runs from :func:`run_outcomes` to the run log; return the full log."""
    run_log = LakeExport(spark, folder).trial_lake("runs").runs
    collect.log_runs(run_log, run_outcomes(spark, folder, now), now)
    return run_log.read().drop("run_id")


def run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the run log by exchange and month, with subtotals."""
    return runs.run_statistics(LakeExport(spark, folder)["collection_runs"])


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each asset's completed runs into contiguous date ranges and report the gaps."""
    return runs.compute_run_coverage(LakeExport(spark, folder)["collection_runs"])


def run_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each asset's streaks of consecutive failed runs, and whether it has recovered."""
    return runs.find_failure_streaks(LakeExport(spark, folder)["collection_runs"])
