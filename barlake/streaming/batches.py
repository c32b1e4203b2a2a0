"""Shared streaming helpers for reading file sources and processing micro-batches."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.sources.tables import PartitionedTable


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Read a directory of Parquet files as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its key.

    The batch key is stable when a batch is replayed after a failure. If ``every`` is set to a
    trigger interval such as ``"1 minute"``, the query keeps running. Otherwise it processes all
    available data and stops.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{query_id.result()}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    query_id.set_result(query.id)
    return query


def start_foreach_batch_with_history(
    stream_df: DataFrame,
    partition_expr: Column,
    handler: Callable[[DataFrame, DataFrame, set[int]], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends rows to a partitioned history table in the checkpoint directory.

    ``handler`` receives each micro-batch, the full history of the affected partitions, and their
    partition IDs. Late rows are never dropped, and the cost of a batch is independent of the total
    history size. A replayed batch is appended twice, so ``handler`` must deduplicate rows.
    """
    spark = stream_df.sparkSession
    schema = stream_df.schema.toNullable().toDDL()
    history_table = PartitionedTable(
        spark, f"{checkpoint}/history", schema, partition_expr
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        if partition_ids := history_table.append(batch_df):
            handler(batch_df, history_table.read(partition_ids), partition_ids)

    return start_foreach_batch(stream_df, process_batch, checkpoint, every)
