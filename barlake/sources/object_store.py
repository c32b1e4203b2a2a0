"""Object stores that hold a replica of each monthly file."""

from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from barlake.operators.skew import deduplicate
from barlake.schemas import ASSET_MONTH_KEY, LEGACY_COLUMN_NAMES
from barlake.session import repartition_work
from barlake.sources.file_tree import FileTree
from barlake.sources.scans import LISTING_SCHEMA, scan_files


class ObjectStore(Protocol):
    """Object store interface used by the replication jobs."""

    def put(
        self, source: FileTree, files_df: DataFrame, attempt_number: int = 1
    ) -> DataFrame:
        """Make one attempt to upload each row's ``local_path`` to its ``object_key``.

        Rows also carry the asset-month key, and are returned with ``success`` and
        ``error_message``. Uploads must be idempotent, and a failed upload must neither leave an
        object behind nor abort the others.
        """

    def files(self, spark: SparkSession) -> DataFrame:
        """List the ``path``, ``size_bytes`` and ``modified_at`` of each stored monthly file."""

    def get(self, target: FileTree, files_df: DataFrame) -> DataFrame:
        """Download each row's ``object_key`` to its ``local_path``; the inverse of :meth:`put`."""

    def read(self, objects_df: DataFrame, schema: StructType) -> DataFrame:
        """Read the objects in the ``path`` column, adding ``file_path`` and ``file_pos``."""


class FolderStore:
    """An object store rooted at a local path or a URI such as ``s3://bucket/prefix``."""

    def __init__(self, root: str):
        self.tree = FileTree(root)

    def put(
        self, source: FileTree, files_df: DataFrame, attempt_number: int = 1
    ) -> DataFrame:
        """Upload the files byte for byte, in parallel on the executors."""
        return _copy_files(
            files_df, (source, "local_path"), (self.tree, "object_key"), "upload"
        )

    def get(self, target: FileTree, files_df: DataFrame) -> DataFrame:
        """Download the objects byte for byte, in parallel on the executors."""
        return _copy_files(
            files_df, (self.tree, "object_key"), (target, "local_path"), "download"
        )

    def files(self, spark: SparkSession, pattern: str = "*.parquet") -> DataFrame:
        """List the keys under each ticker prefix, in parallel on the executors.

        Keys are not escaped, so Spark's own listing would skip tickers such as ``_a`` as hidden.
        """
        tree = self.tree
        schema = to_arrow_schema(StructType.fromDDL(LISTING_SCHEMA))

        def to_listing_batch(entries: list) -> pa.RecordBatch:
            files = [entry for entry in entries if entry[1].is_file]
            matches = [
                entry for entry in files if fnmatchcase(entry[1].base_name, pattern)
            ]
            rows = [
                dict(zip(schema.names, (path, info.size, info.mtime)))
                for path, info in matches
            ]
            return pa.RecordBatch.from_pylist(rows, schema)

        def list_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for prefix in (
                prefix for batch in batches for prefix in batch["prefix"].to_pylist()
            ):
                yield to_listing_batch(list(tree.entries(prefix, recursive=True)))

        root_entries = list(tree.entries())
        prefixes = pa.array(
            [path for path, info in root_entries if not info.is_file], pa.string()
        )
        prefixes_df = repartition_work(
            spark.createDataFrame(pa.table({"prefix": prefixes})), "prefix"
        )
        root_files_df = spark.createDataFrame(
            pa.table(to_listing_batch(root_entries)), LISTING_SCHEMA
        )
        return prefixes_df.mapInArrow(list_prefixes, LISTING_SCHEMA).union(
            root_files_df
        )

    def read(self, objects_df: DataFrame, schema: StructType) -> DataFrame:
        """Scan the objects with Spark, skipping corrupt ones."""
        return scan_files(
            objects_df, self.tree, schema, LEGACY_COLUMN_NAMES, skip_damaged=True
        )


def _copy_files(
    files_df: DataFrame,
    source: tuple[FileTree, str],
    target: tuple[FileTree, str],
    operation: str,
) -> DataFrame:
    """Copy files between two trees, adding ``success`` and ``error_message`` columns.

    ``source`` and ``target`` are each a pair of a tree and the name of its path column.
    """

    def copy_file(source_path: str, target_path: str) -> str | None:
        try:
            target[0].copy_from(source[0], source_path, target_path)
        except (OSError, pa.ArrowException) as error:
            return f"Failed to {operation}: {error}"
        return None

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_paths = batch[source[1]].to_pylist()
            target_paths = batch[target[1]].to_pylist()
            errors = pa.array(map(copy_file, source_paths, target_paths), pa.string())
            yield batch.append_column("error_message", errors)

    schema = StructType([*files_df.schema, StructField("error_message", StringType())])
    results_df = repartition_work(files_df, "object_key").mapInArrow(
        copy_partition, schema
    )
    return results_df.withColumn("success", F.col("error_message").isNull())


class ReplayObjectStore:
    """Replays the failures in an upload log, to test a job against real outages.

    The nth attempt for an asset-month gets the outcome of its nth logged attempt. Attempts that
    succeeded in the log, or are absent from it, are delegated to ``store``.
    """

    def __init__(self, store: ObjectStore, upload_log: DataFrame):
        self.store = store
        self.upload_log = upload_log

    def put(
        self, source: FileTree, files_df: DataFrame, attempt_number: int = 1
    ) -> DataFrame:
        """Fail the uploads that failed in the log, and delegate the rest."""
        attempts_df = deduplicate(self.upload_log, ["attempt_seq"])
        attempt_rank = F.row_number().over(
            Window.partitionBy(*ASSET_MONTH_KEY).orderBy("attempt_seq")
        )
        failures_df = (
            attempts_df.withColumn("turn", attempt_rank)
            .where((F.col("turn") == attempt_number) & ~F.col("success"))
            .select(*ASSET_MONTH_KEY, "success", "error_message")
        )
        to_upload_df = files_df.join(failures_df, ASSET_MONTH_KEY, "left_anti")
        results_df = self.store.put(source, to_upload_df, attempt_number)
        return results_df.unionByName(files_df.join(failures_df, ASSET_MONTH_KEY))

    def files(self, spark: SparkSession) -> DataFrame:
        """List the files in the underlying store."""
        return self.store.files(spark)

    def get(self, target: FileTree, files_df: DataFrame) -> DataFrame:
        """Download from the underlying store."""
        return self.store.get(target, files_df)

    def read(self, objects_df: DataFrame, schema: StructType) -> DataFrame:
        """Read from the underlying store."""
        return self.store.read(objects_df, schema)
