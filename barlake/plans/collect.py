"""Collection jobs: select assets and time windows, fetch, ingest, and log one run per asset.

Each job returns its runs with the run log columns plus ``months_saved``, ``new_bars`` (number of
timestamps not previously stored) and ``stored_records`` (the asset's total bar count).
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.paths import name_error
from barlake.lake import Lake, new_run_key
from barlake.operators import runs
from barlake.operators.registry import get_active_assets
from barlake.plans.assets import register_assets, sync_assets
from barlake.plans.ingest import publish_months, quarantine, save_bars
from barlake.plans.replicate import RetryPolicy
from barlake.schemas import ASSET_KEY
from barlake.session import cached, materialize, run_concurrently
from barlake.sources.prices import BarSource
from barlake.sources.tables import AppendLog


def backfill_assets(
    lake: Lake,
    assets_df: DataFrame,
    source: BarSource,
    now: datetime,
    retry: RetryPolicy = RetryPolicy(),
    run_key: str | None = None,
) -> DataFrame:
    """Backfill the full history of the given assets, flagging new ones as ``newly_registered``."""
    assets_df = runs.get_collectable_assets(assets_df)
    registry_df = register_assets(lake.registry, assets_df, now)
    outcomes_df = _run_collection(
        lake, runs.build_history_windows(assets_df, now), source, now, retry, run_key
    )
    registered_df = registry_df.select(
        *ASSET_KEY, F.col("inserted").alias("newly_registered")
    )
    return _with_stored_record_counts(lake, outcomes_df, assets_df).join(
        registered_df, ASSET_KEY
    )


def refresh_assets(
    lake: Lake,
    source: BarSource,
    now: datetime,
    months_back: int = runs.DEFAULT_MONTHS_BACK,
    assets_df: DataFrame | None = None,
    retry: RetryPolicy = RetryPolicy(),
    run_key: str | None = None,
) -> DataFrame:
    """Reload the last ``months_back`` 30-day months for the given assets (default: all active)."""
    if assets_df is None:
        assets_df = get_active_assets(lake.registry.read())
    else:
        assets_df = runs.get_collectable_assets(assets_df)
        register_assets(lake.registry, assets_df, now)
    windows_df = runs.build_lookback_windows(assets_df, now, months_back)
    return _with_stored_record_counts(
        lake, _run_collection(lake, windows_df, source, now, retry, run_key), assets_df
    )


def scheduled_collection(
    lake: Lake,
    config_df: DataFrame,
    source: BarSource,
    now: datetime,
    months_back: int = runs.DEFAULT_MONTHS_BACK,
    retry: RetryPolicy = RetryPolicy(),
    run_key: str | None = None,
) -> DataFrame:
    """Sync the registry, backfill assets that were never collected, and refresh those that are due.

    Returns every configured asset with its ``mode``; skipped assets have a null status.
    Incomplete config entries are quarantined.
    """
    run_key = run_key or new_run_key()
    quarantine(
        lake, sync_assets(lake.registry, config_df, now).errors, f"{run_key}.config"
    )
    assets_df = runs.get_collectable_assets(config_df)
    schedule_df = materialize(
        runs.build_collection_schedule(
            assets_df, lake.registry.read(), lake.runs.read(), now
        )
    )
    windows_df = runs.build_scheduled_windows(schedule_df, now, months_back)
    outcomes_df = _run_collection(lake, windows_df, source, now, retry, run_key)
    return _with_stored_record_counts(
        lake, schedule_df.join(outcomes_df, ASSET_KEY, "left"), schedule_df
    )


def log_runs(
    run_log: AppendLog,
    outcomes_df: DataFrame,
    now: datetime,
    run_key: str | None = None,
) -> DataFrame:
    """Append runs to the log, idempotently per run key. An unknown status fails the whole batch."""
    build_rows = partial(runs.new_log_rows, outcomes_df, run_log.highest_id(), now)
    return run_log.append(run_key or new_run_key(), build_rows)


def _run_collection(
    lake: Lake,
    windows_df: DataFrame,
    source: BarSource,
    now: datetime,
    retry: RetryPolicy,
    run_key: str | None,
) -> DataFrame:
    run_key = run_key or new_run_key()
    validated_df = windows_df.withColumn("error", name_error())
    failures_df = validated_df.select(
        *ASSET_KEY, F.col("error").alias("error_message")
    ).dropna()
    try:
        fetch_result = source.fetch(
            windows_df.filter(name_error().isNull()), now, run_key
        )
        if fetch_result.failures is not None:
            failures_df = failures_df.unionByName(fetch_result.failures)
        with cached(fetch_result.records) as records_df:
            saved_df = save_bars(lake, records_df, fetch_result.order, run_key)
        outcomes_df, *_ = run_concurrently(
            windows_df.sparkSession,
            lambda: materialize(
                _summarize_runs(windows_df, saved_df, now, failures_df)
            ),
            lambda: publish_months(lake, saved_df, now, retry, run_key),
            lambda: quarantine(lake, validated_df, run_key),
        )
    except Exception as error:
        log_runs(lake.runs, runs.build_aborted_runs(windows_df, now, error), now)
        raise
    log_runs(lake.runs, outcomes_df, now, run_key)
    return outcomes_df


def _summarize_runs(
    windows_df: DataFrame, saved_df: DataFrame, now: datetime, failures_df: DataFrame
) -> DataFrame:
    new_bar_count = F.sum(F.col("stored_records") - F.col("stored_before")).alias(
        "new_bars"
    )
    outcomes_df = runs.compute_run_outcomes(windows_df, saved_df, now, failures_df)
    return outcomes_df.join(
        saved_df.groupBy(*ASSET_KEY).agg(new_bar_count), ASSET_KEY, "left"
    )


def _with_stored_record_counts(
    lake: Lake, outcomes_df: DataFrame, assets_df: DataFrame
) -> DataFrame:
    counts_df = lake.archive.stored_counts(assets_df, lake.ledger.read())
    return outcomes_df.join(counts_df, ASSET_KEY, "left").fillna(0)
