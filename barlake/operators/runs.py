"""The collection run log: scheduling, run outcomes and reporting."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import lookback_start, month_label, today
from barlake.functions.times import utc_literal, whole_units_between
from barlake.operators import skew
from barlake.operators.intervals import merge_day_ranges
from barlake.operators.payloads import NO_PRICE_DATA
from barlake.operators.registry import get_distinct_assets, frequency_hours
from barlake.operators.requests import HISTORY_START
from barlake.operators.subtotals import expand_subtotal_levels
from barlake.schemas import ASSET_KEY, conform_to_schema

STATUSES = ["pending", "running", "completed", "failed"]

DEFAULT_MONTHS_BACK = 12


def _has_status(status: str) -> Column:
    return F.col("status").eqNullSafe(status)


def get_collectable_assets(config: DataFrame) -> DataFrame:
    """Return the distinct configured assets that have a non-empty ticker and exchange."""
    return get_distinct_assets(config).filter(
        (F.col("ticker") != "") & (F.col("exchange") != "")
    )


def _build_windows(
    assets: DataFrame, is_backfill: Column, now: datetime, months_back: int
) -> DataFrame:
    start = F.when(is_backfill, F.lit(HISTORY_START)).otherwise(
        lookback_start(now, months_back)
    )
    end = F.when(~is_backfill, today(now))
    return assets.select(
        *ASSET_KEY, start.alias("window_start"), end.alias("window_end")
    )


def build_history_windows(assets: DataFrame, now: datetime) -> DataFrame:
    """Build an open-ended window from ``HISTORY_START`` for each asset."""
    return _build_windows(assets, F.lit(True), now, 0)


def build_lookback_windows(
    assets: DataFrame, now: datetime, months_back: int = DEFAULT_MONTHS_BACK
) -> DataFrame:
    """Build a window of ``months_back`` 30-day months ending today for each asset."""
    return _build_windows(assets, F.lit(False), now, months_back)


def build_scheduled_windows(
    schedule: DataFrame, now: datetime, months_back: int = DEFAULT_MONTHS_BACK
) -> DataFrame:
    """Build a window for each asset that :func:`build_collection_schedule` did not skip."""
    mode = F.col("mode")
    return _build_windows(
        schedule.filter(mode != "skip"), mode == "backfill", now, months_back
    )


def _with_last_run_age(assets: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    completed_by_asset = runs.filter(F.col("status") == "completed").groupBy(*ASSET_KEY)
    latest_runs = completed_by_asset.agg(
        F.max("completed_at").alias("last_completed_at")
    )
    age_hours = whole_units_between(
        F.col("last_completed_at"), utc_literal(now), timedelta(hours=1)
    )
    return assets.join(latest_runs, ASSET_KEY, "left").select(
        *ASSET_KEY,
        frequency_hours().alias("fetch_frequency_hours"),
        "last_completed_at",
        age_hours.alias("age_hours"),
    )


def _is_due() -> Column:
    return F.col("age_hours").isNull() | (
        F.col("age_hours") >= F.col("fetch_frequency_hours")
    )


def stale_assets(registry: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Return the active assets that were never collected or are due per their fetch frequency."""
    return _with_last_run_age(registry.filter("is_active"), runs, now).filter(_is_due())


def build_collection_schedule(
    assets: DataFrame, registry: DataFrame, runs: DataFrame, now: datetime
) -> DataFrame:
    """Assign each asset a ``mode``: backfill if never collected, refresh if due, else skip."""
    with_frequency = assets.join(
        registry.select(*ASSET_KEY, "fetch_frequency_hours"), ASSET_KEY, "left"
    )
    mode = (
        F.when(F.col("last_completed_at").isNull(), "backfill")
        .when(_is_due(), "refresh")
        .otherwise("skip")
    )
    return _with_last_run_age(with_frequency, runs, now).select(
        *ASSET_KEY, mode.alias("mode")
    )


def _run_window_columns(now: datetime) -> list[Column | str]:
    return [
        *ASSET_KEY,
        F.col("window_start").alias("start_date"),
        F.coalesce("window_end", today(now)).alias("end_date"),
    ]


def build_aborted_runs(
    windows: DataFrame, now: datetime, error: Exception
) -> DataFrame:
    """Build a failed run for each asset of a job that aborted with an exception."""
    cause = str(error).strip().partition("\n")[0] or type(error).__name__
    return windows.select(
        *_run_window_columns(now),
        F.lit("failed").alias("status"),
        F.lit(f"Collection failed: {cause}").alias("error_message"),
    )


def compute_run_outcomes(
    windows: DataFrame,
    months: DataFrame,
    now: datetime,
    failures: DataFrame | None = None,
) -> DataFrame:
    """Compute each asset's run outcome from the ``records_count`` of its saved months.

    A run fails if it fetched no data, or if it has a row with an ``error_message`` in ``failures``.
    A failed run still reports what it stored. Replication failures do not affect the outcome.
    """
    saved_counts = months.groupBy(*ASSET_KEY).agg(
        F.sum("records_count").alias("records_fetched"),
        F.count("*").cast("int").alias("months_saved"),
    )
    runs = windows.join(saved_counts, ASSET_KEY, "left")
    error = F.when(F.col("records_fetched").isNull(), NO_PRICE_DATA)
    if failures is not None:
        runs = runs.join(failures, ASSET_KEY, "left")
        error = F.coalesce("error_message", error)
    return runs.select(
        *_run_window_columns(now),
        F.when(error.isNull(), "completed").otherwise("failed").alias("status"),
        F.zeroifnull("records_fetched").alias("records_fetched"),
        F.zeroifnull("months_saved").alias("months_saved"),
        error.alias("error_message"),
    )


def new_log_rows(runs: DataFrame, highest_id: int, now: datetime) -> DataFrame:
    """Build rows to append to the run log, with surrogate IDs, timestamps and default values.

    Evaluating the result raises an error if a run has a status that is not in ``STATUSES``.
    """
    status = F.coalesce("status", F.lit("completed"))
    unknown_status_error = F.raise_error(
        F.concat(F.lit("Unknown run status: "), status)
    )
    rows = conform_to_schema(runs, schemas.RUNS).withColumns(
        {
            "status": F.when(status.isin(STATUSES), status).otherwise(
                unknown_status_error
            ),
            "records_fetched": F.zeroifnull("records_fetched"),
            **dict.fromkeys(
                ["started_at", "completed_at", "created_at"], utc_literal(now)
            ),
        }
    )
    return skew.with_surrogate_ids(
        rows, [*ASSET_KEY, "start_date", "end_date"], "run_id", highest_id
    )


def run_statistics(runs: DataFrame) -> DataFrame:
    """Aggregate runs, failures, records and the top error by exchange and month, with subtotals."""
    is_completed = _has_status("completed")
    is_failed = _has_status("failed")
    group_key = ["level", "exchange", "run_month"]
    # Subtotal expansion triples the row count, so pre-aggregate to the required grain first.
    pre_aggregated = (
        runs.groupBy(
            *ASSET_KEY,
            F.trunc("end_date", "month").alias("run_month"),
            F.when(is_failed, F.col("error_message")).alias("error"),
        )
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_completed).alias("completed"),
            F.count_if(is_failed).alias("failed"),
            F.count_if(~is_completed & ~is_failed).alias("unfinished"),
            F.sum(F.when(is_completed, F.col("records_fetched"))).alias(
                "records_fetched"
            ),
        )
        .withColumn("run_month", month_label(F.col("run_month")))
    )
    sum_columns = ["runs", "completed", "failed", "unfinished", "records_fetched"]
    expanded = expand_subtotal_levels(pre_aggregated, "run_month")
    totals = expanded.groupBy(*group_key).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in sum_columns),
        F.count_distinct("ticker", "own_exchange").alias("assets"),
    )
    error_counts = (
        expanded.dropna(subset="error")
        .groupBy(*group_key, "error")
        .agg(F.sum("runs").alias("seen"))
    )
    top_error = F.min(F.struct(-F.col("seen"), "error"))["error"].alias("top_error")
    return totals.join(
        error_counts.groupBy(*group_key).agg(top_error), group_key, "left"
    )


def compute_run_coverage(runs: DataFrame) -> DataFrame:
    """Merge each asset's completed runs into contiguous date ranges, with the gap before each."""
    completed_runs = runs.filter(
        _has_status("completed") & (F.col("start_date") <= F.col("end_date"))
    )
    merged_ranges = merge_day_ranges(
        completed_runs, ASSET_KEY, "start_date", "end_date", "run_id"
    )
    previous_end = F.lag("end_date").over(
        Window.partitionBy(*ASSET_KEY).orderBy("start_date")
    )
    return merged_ranges.select(
        *ASSET_KEY,
        F.col("start_date").alias("covered_from"),
        F.col("end_date").alias("covered_to"),
        F.col("ranges").alias("runs"),
        (F.datediff("start_date", previous_end) - 1).alias("days_missing_before"),
    )


def find_failure_streaks(
    runs: DataFrame, hot_rows: int = skew.HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Find each asset's streaks of consecutive failed runs, and any completed run ending them."""
    finished_runs = runs.filter(F.col("status").isin("completed", "failed"))
    value_columns = ["status", "error_message"]
    streaks = skew.scan_groups(
        finished_runs.select(*ASSET_KEY, "run_id", *value_columns),
        ASSET_KEY,
        ["run_id"],
        lambda df, asset_groups: skew.collapse_consecutive_duplicates(
            df, asset_groups, ["status"], value_columns
        ),
        hot_rows,
    )
    return streaks.filter(F.col("first.status") == "failed").select(
        *ASSET_KEY,
        F.col("first.run_id").alias("first_run_id"),
        F.col("last.run_id").alias("last_run_id"),
        F.col("length").alias("failures"),
        F.col("last.error_message").alias("last_error"),
        F.col("next.run_id").alias("recovered_run_id"),
    )
