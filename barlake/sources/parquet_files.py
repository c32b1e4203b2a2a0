"""Read and write Parquet files at explicit paths from within Spark tasks.

Spark's writer generates its own file names and commits every directory on the driver. Its reader
also resolves every explicit path on the driver. An archive has millions of files with fixed names,
so here the tasks do the file I/O, while Spark partitions, shuffles and sorts the paths and rows.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from barlake.session import repartition_work
from barlake.sources.file_tree import FileTree

ROW_GROUP_ROWS = 250_000
BATCH_ROWS = 10_000


def with_file_size(
    df: DataFrame, tree: FileTree, path_col: Column, output_col: str
) -> DataFrame:
    """Add the size of the file at each row's path, or null if the file does not exist."""
    return map_paths(df, path_col, output_col, tree.size)


def with_row_count(
    df: DataFrame, tree: FileTree, path_col: Column, output_col: str
) -> DataFrame:
    """Add the row count from each file's footer, or null if the file is missing or not Parquet."""

    def read_row_count(path: str) -> int | None:
        try:
            with tree.open(path) as source:
                return pq.read_metadata(source).num_rows
        except (FileNotFoundError, pa.ArrowInvalid):
            return None

    return map_paths(df, path_col, output_col, read_row_count)


def map_paths(
    df: DataFrame,
    path_col: Column,
    output_col: str,
    func: Callable[[str], object],
    data_type: str = "long",
) -> DataFrame:
    """Add a column by applying ``func`` to each path on the executors. Null paths yield null."""
    added_schema = StructType.fromDDL(f"{output_col} {data_type}")
    arrow_type = to_arrow_schema(added_schema).types[0]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                None if path is None else func(path)
                for path in batch["_path"].to_pylist()
            ]
            yield batch.drop_columns("_path").append_column(
                output_col, pa.array(values, arrow_type)
            )

    output_schema = StructType([*df.schema, *added_schema])
    return repartition_work(df.withColumn("_path", path_col)).mapInArrow(
        map_partition, output_schema
    )


def read_files(
    files_df: DataFrame, tree: FileTree, path_col: str, schema: StructType
) -> DataFrame:
    """Read the ``schema`` columns from each file in ``path_col``.

    Each output row also carries the columns of its ``files_df`` row and its ``file_pos``. Every
    file must contain the requested columns. Files are streamed in batches to bound memory use.
    """
    spark = files_df.sparkSession
    arrow_schema = to_arrow_schema(schema)
    output_schema = StructType(
        [*schema, *files_df.schema, StructField("file_pos", LongType())]
    )

    def iter_chunks(path: str) -> Iterator[pa.RecordBatch]:
        with tree.open(path) as source:
            file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
            for chunk in file.iter_batches(
                BATCH_ROWS, columns=schema.names, use_threads=False
            ):
                yield (
                    chunk
                    if chunk.schema.equals(arrow_schema)
                    else chunk.select(schema.names).cast(arrow_schema)
                )

    def build_output(
        batch: pa.RecordBatch, buffer: list[tuple]
    ) -> list[pa.RecordBatch]:
        file_indices, positions, chunks = zip(*buffer)
        file_metadata = batch.take(np.repeat(file_indices, list(map(len, chunks))))
        columns = (
            *pa.Table.from_batches(chunks).columns,
            *file_metadata.columns,
            np.concatenate(positions),
        )
        return (
            pa.table(list(columns), names=output_schema.names)
            .combine_chunks()
            .to_batches()
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_rows = [], 0
            for file_index, path in enumerate(batch[path_col].to_pylist()):
                offset = 0
                for chunk in iter_chunks(path):
                    buffer.append(
                        (file_index, np.arange(offset, offset + len(chunk)), chunk)
                    )
                    offset = offset + len(chunk)
                    buffered_rows = buffered_rows + len(chunk)
                    if buffered_rows >= BATCH_ROWS:
                        yield from build_output(batch, buffer)
                        buffer, buffered_rows = [], 0
            if buffer:
                yield from build_output(batch, buffer)

    # Union with an empty RDD so the size estimate is unknown. Otherwise Spark would estimate the
    # output from the size of the path list and broadcast it in joins.
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), output_schema
    )
    return (
        repartition_work(files_df)
        .mapInArrow(read_partition, output_schema)
        .union(unknown_size_df)
    )


def write_files(
    df: DataFrame,
    tree: FileTree,
    keys: Sequence[str],
    path_func: Callable[..., str],
    columns: Sequence[str],
) -> DataFrame:
    """Write ``columns`` to one Snappy file per key at ``path_func(*key)``, overwriting any there.

    The rows of a key must be contiguous within one partition and in write order, with the last
    one flagged by ``ends_file``. Within a task, executor loss can look like the end of the input,
    so without the flag a truncated file could overwrite a complete one.

    Returns the last row of each file, with ``file_rows`` and ``file_size_bytes``. Files are
    written when the result is evaluated, so materialize it once to avoid writing them twice.
    """
    columns, writer_factory = list(columns), _ParquetWriterFactory()
    output_schema = StructType(
        [
            *df.schema,
            StructField("file_rows", LongType()),
            StructField("file_size_bytes", LongType()),
        ]
    )

    def write_file(chunks: Iterator[pa.RecordBatch]) -> tuple[pa.RecordBatch, int, int]:
        first_chunk, row_count = next(chunks), 0
        key = [first_chunk[name][0].as_py() for name in keys]
        if None in key:
            raise ValueError(f"Cannot name the file of {key}")
        with tree.replace(path_func(*key)) as sink:
            with writer_factory(sink, first_chunk.select(columns).schema) as writer:
                for row_group in _iter_row_groups(chain([first_chunk], chunks)):
                    table = row_group.select(columns)
                    schema_matches = table.schema.equals(writer.schema)
                    writer.write_table(
                        table if schema_matches else table.cast(writer.schema)
                    )
                    row_count += row_group.num_rows
            last_row = row_group.to_batches()[-1][-1:]
            size_bytes = sink.tell()
            if not last_row["ends_file"][0].as_py():
                raise EOFError(f"The rows of {key} broke off")
        return last_row, row_count, size_bytes

    def build_output(results: list[tuple]) -> list[pa.RecordBatch]:
        last_rows, *file_stats = zip(*results)
        arrays = *pa.Table.from_batches(last_rows).columns, *np.array(
            file_stats, np.int64
        )
        return (
            pa.table(list(arrays), names=output_schema.names)
            .combine_chunks()
            .to_batches()
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Batch the results for small files. Each buffered last row keeps its whole source batch
        # in memory until it is flushed.
        results, buffered_rows = [], 0
        for _, chunks in groupby(_split_by_file(batches), itemgetter(0)):
            results.append(write_file(map(itemgetter(1), chunks)))
            buffered_rows += results[-1][1]
            if buffered_rows >= BATCH_ROWS:
                yield from build_output(results)
                results, buffered_rows = [], 0
        if results:
            yield from build_output(results)

    return df.mapInArrow(write_partition, output_schema)


def write_empty_files(
    df: DataFrame, tree: FileTree, path_col: Column, schema: StructType
) -> DataFrame:
    """Like :func:`write_files`, but write zero-row files and add their ``file_size_bytes``."""
    arrow_schema = to_arrow_schema(schema)
    writer_factory = _ParquetWriterFactory()

    def write_file(path: str) -> int:
        with tree.replace(path) as sink:
            writer_factory(sink, arrow_schema).close()
            return sink.tell()

    return map_paths(df, path_col, "file_size_bytes", write_file)


class _ParquetWriterFactory:
    """Creates Parquet writers, caching their options across files with the same schema."""

    def __init__(self):
        self._given = self._stored = self._texts = None

    def __call__(self, sink: pa.NativeFile, schema: pa.Schema) -> pq.ParquetWriter:
        if self._given is None or not schema.equals(self._given):
            self._given = schema
            self._texts = [
                field.name for field in schema if pa.types.is_string(field.type)
            ]
            # Arrow tags timestamps with the session time zone. Use UTC so files don't depend on it.
            for index, field in enumerate(schema):
                if pa.types.is_timestamp(field.type) and field.type.tz:
                    schema = schema.set(
                        index, field.with_type(pa.timestamp("us", "UTC"))
                    )
            self._stored = schema
        return pq.ParquetWriter(
            sink, self._stored, compression="snappy", use_dictionary=self._texts
        )


def _split_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at file boundaries, yielding each chunk with its file index."""
    file_index = 0
    for batch in batches:
        start = 0
        for last_index in pc.indices_nonzero(batch["ends_file"]).to_pylist():
            yield file_index, batch[start : last_index + 1]
            file_index, start = file_index + 1, last_index + 1
        if start < len(batch):
            yield file_index, batch[start:]


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches into row groups, so that a file of any size is written in bounded memory."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= ROW_GROUP_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
