"""Streaming jobs run over exported tables that are replayed as landing files.

Rows arrive in several batches, out of order and with duplicates spread across batches. After each
batch the stream starts from its checkpoint, processes the available data and stops, so every run
also exercises checkpoint recovery.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake import schemas
from barlake.queries.exports import EXPORTED_AT, TABLE_SCHEMAS, LakeExport
from barlake.schemas import ASSET_KEY, ASSET_MONTH_KEY
from barlake.session import new_scratch_path
from barlake.sources.tables import KeyedTable
from barlake.streaming import bars, monitors
from barlake.streaming.batches import read_parquet_stream

NUM_REPLAY_BATCHES = 3

# Each replay batch spans the whole history, so the usual daily partitions would give no benefit.
DAYS_PER_PARTITION = 128


class _StreamReplay(LakeExport):
    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.root = new_scratch_path(spark, "stream")
        self.checkpoint = f"{self.root}/checkpoint"

    def table(self, name: str, schema: str, key: list[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key)

    def run(self, names: list[str], start: Callable[..., StreamingQuery]) -> None:
        """Land the tables in batches, calling ``start`` with their streams after each batch."""
        for batch_index in range(NUM_REPLAY_BATCHES):
            start(*(self._land(name, batch_index) for name in names)).awaitTermination()

    def _land(self, name: str, batch_index: int) -> DataFrame:
        df = self[name]
        landing_path = f"{self.root}/landing/{name}"
        row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        assigned_batch = F.pmod(row_hash, F.lit(NUM_REPLAY_BATCHES))
        df.filter(assigned_batch == batch_index).write.mode("append").parquet(
            landing_path
        )
        return read_parquet_stream(self.spark, landing_path, TABLE_SCHEMAS[name])


def stream_ingest(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Stream responses into a new archive and return each bar with its request ID."""
    replay = _StreamReplay(spark, folder)
    lake = replay.trial_lake()
    replay.run(
        ["api_responses"],
        lambda responses: bars.start_ingest(
            responses, lake, replay.checkpoint, clock=lambda: now
        ),
    )
    stored_bars = lake.archive.read_months(lake.ledger.read())
    return schemas.conform_to_schema(stored_bars, f"{schemas.BARS}, request_id bigint")


def stream_resample_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one-minute bars from a stream with late and duplicate trades."""
    replay = _StreamReplay(spark, folder)
    table = bars.create_bar_table(
        spark, f"{replay.root}/bars", schemas.BARS, DAYS_PER_PARTITION
    )
    replay.run(
        ["trade_ticks"],
        lambda trades: bars.start_trade_bars(trades, table, replay.checkpoint),
    )
    return table.read()


def stream_corrected_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly bars from minute bars, applying corrections from later deliveries."""
    replay = _StreamReplay(spark, folder)
    archive = replay.trial_lake().archive
    table = bars.create_bar_table(
        spark, f"{replay.root}/hours", bars.HOURLY_BARS_SCHEMA, DAYS_PER_PARTITION
    )
    replay.run(
        ["incoming_bars"],
        lambda records: bars.start_hourly_bars_stream(
            records, archive, table, replay.checkpoint
        ),
    )
    return table.read()


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest bar per active asset; late data never overwrites a newer bar."""
    replay = _StreamReplay(spark, folder)
    registry = replay["monitored_assets"]
    table = replay.table("board", bars.LATEST_PRICES_SCHEMA, ASSET_KEY)
    replay.run(
        ["incoming_bars"],
        lambda records: bars.start_latest_prices_stream(
            records, registry, table, replay.checkpoint
        ),
    )
    return table.read()


def stream_upload_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Track each month's upload state, with an alert after three consecutive failures."""
    replay = _StreamReplay(spark, folder)
    ledger = replay["collection_progress"]
    table = replay.table("states", monitors.UPLOAD_STATES_SCHEMA, ASSET_MONTH_KEY)
    replay.run(
        ["upload_log"],
        lambda attempts: monitors.start_upload_states_stream(
            attempts, ledger, table, replay.checkpoint
        ),
    )
    return table.read()


def stream_request_outcomes(
    spark: SparkSession,
    folder: str,
    patience: timedelta = monitors.DEFAULT_RESPONSE_TIMEOUT,
) -> DataFrame:
    """Match requests to responses to detect failures, slow responses and unanswered requests."""
    replay = _StreamReplay(spark, folder)
    table = monitors.create_outcome_table(spark, f"{replay.root}/outcomes")
    replay.run(
        ["fetch_requests", "api_responses"],
        lambda requests, responses: monitors.start_request_outcomes_stream(
            requests, responses, table, replay.checkpoint, patience=patience
        ),
    )
    return table.read()


def stream_feed_silences(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Detect outages where an active asset received no data for longer than its fetch interval."""
    replay = _StreamReplay(spark, folder)
    gap_table, outage_table = monitors.create_outage_tables(
        spark, replay.root, DAYS_PER_PARTITION
    )
    replay.run(
        ["incoming_bars"],
        lambda records: monitors.start_feed_outages_stream(
            records,
            replay["monitored_assets"],
            gap_table,
            outage_table,
            replay.checkpoint,
            clock=lambda: now,
        ),
    )
    return outage_table.read()
