"""Streaming jobs that incrementally update bar tables.

Corrections can arrive arbitrarily late, so these jobs cannot use watermarks. Jobs that need earlier
rows use the archive or a partitioned table as state, so each micro-batch processes only the
affected partitions.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.analytics.resample import resample_trades, rollup
from barlake.functions.times import (
    MINUTES_PER_DAY,
    period_index,
    tumbling_window_start,
    utc_now,
)
from barlake.lake import Lake
from barlake.operators.bars import (
    DELIVERY_COLUMNS,
    group_by_month,
    filter_timestamped_records,
    dedup_skewed_months,
)
from barlake.operators.registry import get_active_assets
from barlake.plans.ingest import ingest_responses
from barlake.plans.replicate import RetryPolicy
from barlake.schemas import ASSET_KEY, ASSET_FIELDS, BAR_KEY, BARS, DELIVERY_ORDER
from barlake.session import cached
from barlake.sources.archive import Archive
from barlake.sources.tables import KeyedTable, PartitionedTable
from barlake.streaming.batches import (
    start_foreach_batch,
    start_foreach_batch_with_history,
)

HOURLY_BARS_SCHEMA = f"""
    {ASSET_FIELDS}, ts timestamp_ntz,
    open double, high double, low double, close double, volume double, bars bigint"""

LATEST_PRICES_SCHEMA = f"""
    {ASSET_FIELDS}, ts timestamp_ntz, batch_seq bigint, close double, volume double,
    last_received_at timestamp_ntz"""


def create_bar_table(
    spark: SparkSession, root: str, schema: str = BARS, days_per_partition: int = 1
) -> PartitionedTable:
    """Create a time-partitioned bar table. Each micro-batch overwrites the affected partitions."""
    return PartitionedTable(spark, root, schema, period_index("ts", days_per_partition))


def start_ingest(
    responses: DataFrame,
    lake: Lake,
    checkpoint: str,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
    retry: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Ingest responses with one run per micro-batch. A replayed batch resumes the same run."""

    def ingest_batch(batch_df: DataFrame, batch_key: str) -> None:
        ingest_responses(lake, batch_df, clock(), retry, run_key=batch_key)

    return start_foreach_batch(responses, ingest_batch, checkpoint, every)


def start_trade_bars(
    trades: DataFrame,
    table: PartitionedTable,
    checkpoint: str,
    every: str | None = None,
    width_minutes: int = 1,
) -> StreamingQuery:
    """Resample trades into a :func:`create_bar_table` table, handling late and duplicate trades."""
    if MINUTES_PER_DAY % width_minutes:
        raise ValueError("The width of a bar must divide a day")

    def recompute_bars(
        _: DataFrame, history_df: DataFrame, partition_ids: set[int]
    ) -> None:
        table.replace(resample_trades(history_df, width_minutes), partition_ids)

    return start_foreach_batch_with_history(
        trades, table.partition, recompute_bars, checkpoint, every
    )


def start_hourly_bars_stream(
    records: DataFrame,
    minute_bars: Archive,
    table: PartitionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert hourly bars (``HOURLY_BARS_SCHEMA``) from records that may include corrections.

    A running maximum cannot retract a corrected high, so each affected hour is recomputed from
    the minute bars, which are stored with their delivery order.
    """

    def process_batch(batch_df: DataFrame, _: str) -> None:
        valid_df = filter_timestamped_records(batch_df).drop(*DELIVERY_COLUMNS)
        with cached(valid_df) as cached_df, cached(
            group_by_month(cached_df)
        ) as months_df:
            deduped_df = dedup_skewed_months(cached_df, months_df, DELIVERY_ORDER)
            minute_bars.plan_merge(
                deduped_df, months_df, DELIVERY_ORDER, keep_order=True
            ).count()
            affected_hours_df = cached_df.select(
                *ASSET_KEY, tumbling_window_start("ts", 60).alias("ts")
            ).distinct()
            hourly_bars_df = rollup(minute_bars.read_months(months_df), 60)
            table.upsert(
                hourly_bars_df.join(affected_hours_df, BAR_KEY, "left_semi"), BAR_KEY
            )

    return start_foreach_batch(records, process_batch, checkpoint, every)


def get_latest_prices(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each active asset's latest bar and last arrival time, for batch or streaming input."""
    latest_bar = F.max(F.struct("ts", *DELIVERY_ORDER, "close", "volume")).alias("bar")
    by_asset = filter_timestamped_records(records).groupBy(*ASSET_KEY)
    latest_df = by_asset.agg(latest_bar, F.max("received_at").alias("last_received_at"))
    return latest_df.join(get_active_assets(registry), ASSET_KEY).select(
        *ASSET_KEY, "bar.*", "last_received_at"
    )


def start_latest_prices_stream(
    records: DataFrame,
    registry: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the output of :func:`get_latest_prices` into a ``LATEST_PRICES_SCHEMA`` table.

    Late records never overwrite a newer bar. The state store holds one row per asset and retains
    the shuffle partition count of the session that first started the query. Replayed batches are
    written again, which is idempotent and lets Spark rebuild the state.
    """
    updates_df = get_latest_prices(records, registry)
    return start_foreach_batch(
        updates_df, lambda batch_df, _: table.upsert(batch_df), checkpoint, every
    )
