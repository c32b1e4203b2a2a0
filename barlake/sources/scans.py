"""Scan monthly files by directory or explicit path, tagging each row with its source file."""

import json
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import reduce
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from barlake.functions.paths import FILE_SUFFIX, percent_decode
from barlake.functions.times import from_epoch_micros, parse_time
from barlake.schemas import empty_dataframe
from barlake.session import materialize, shared_listing_tasks
from barlake.sources.file_tree import FileTree, SparkSafeFileTree
from barlake.sources.parquet_files import map_paths, read_files

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"

# Columns that a scan adds to each row. Year and month are parsed from the file name.
FILE_METADATA_COLUMNS = ["file_path", "file_pos", "year", "month"]

# Spark has no nanosecond timestamp type, so these columns are read as integers.
_NANOSECONDS = "nanoseconds"

# Size of the per-task layout cache. Nearly all files share a few layouts.
_MAX_KNOWN_LAYOUTS = 8


def list_folder(
    spark: SparkSession, tree: SparkSafeFileTree, directory: str, pattern: str
) -> DataFrame:
    """Recursively list the non-empty files whose name matches a glob, as ``LISTING_SCHEMA``."""
    if not tree.exists(directory):
        return empty_dataframe(spark, LISTING_SCHEMA)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    reader = reader.option("pathGlobFilter", pattern)
    with shared_listing_tasks(spark):
        files_df = reader.load(tree.uri(directory))
    return files_df.select(
        _relative_file_path(tree).alias("path"),
        F.col("length").alias("size_bytes"),
        from_epoch_micros(F.unix_micros("modificationTime")).alias("modified_at"),
    )


def scan(
    spark: SparkSession, tree: FileTree, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read existing files and directories that match ``schema``, adding ``FILE_METADATA_COLUMNS``.

    Filters on the file path, year or month prune files without opening them.
    """
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    with shared_listing_tasks(spark):
        df = reader.option("pathGlobFilter", "*.parquet").parquet(*map(tree.uri, paths))
    metadata_cols = (
        _relative_file_path(tree),
        F.col("_metadata.row_index"),
        *_parse_year_month("_metadata.file_name"),
    )
    return df.withColumns(dict(zip(FILE_METADATA_COLUMNS, metadata_cols)))


def scan_files(
    files_df: DataFrame,
    tree: FileTree,
    schema: StructType,
    legacy_names: Mapping[str, str] | None = None,
    whole: bool = False,
    skip_damaged: bool = False,
) -> DataFrame:
    """Like :func:`scan` for the distinct files in the ``path`` column, tolerating schema drift.

    The paths stay on the executors, so planning cost does not grow with the number of files.

    Missing files yield no rows. A column that is absent under both its current and its legacy
    name is null. Files with other timestamp units or numeric types are scanned separately and
    cast. With ``whole``, a file with a column that is not in the output raises an error. So does
    a file that is not valid Parquet, unless ``skip_damaged`` is set to treat it as missing.
    """
    spark, legacy_names, scans = files_df.sparkSession, legacy_names or {}, []
    layouts_df = materialize(_with_footer_layout(files_df, tree, skip_damaged))
    year, month = _parse_year_month(F.substring_index("path", "/", -1))
    metadata_cols = (
        F.col("path").alias("file_path"),
        year.alias("year"),
        month.alias("month"),
    )
    for layout, example_path in _collect_distinct_layouts(layouts_df):
        source_types = json.loads(layout)
        source_names = [
            name if name in source_types else legacy_names.get(name)
            for name in schema.names
        ]
        if whole and (
            undeclared := source_types.keys() - {*source_names, *FILE_METADATA_COLUMNS}
        ):
            raise ValueError(
                f"{example_path} has undeclared columns: {sorted(undeclared)}"
            )
        read_schema = _layout_to_schema(
            {name: source_types[name] for name in source_names if name in source_types}
        )
        columns = [
            _cast_column(name, source_types.get(name), field)
            for name, field in zip(source_names, schema)
        ]
        layout_files_df = layouts_df.where(
            (F.col("layout") == layout) & F.col("path").endswith(FILE_SUFFIX)
        )
        df = read_files(
            layout_files_df.select(*metadata_cols), tree, "file_path", read_schema
        )
        scans.append(df.select(*columns, *FILE_METADATA_COLUMNS))
    return reduce(
        lambda left, right: left.union(right), scans or [scan(spark, tree, [], schema)]
    )


def get_file_schemas(files_df: DataFrame, tree: FileTree) -> list[StructType]:
    """Return the distinct schemas of the files in the ``path`` column."""
    return [
        _layout_to_schema(json.loads(layout))
        for layout, _ in _collect_distinct_layouts(_with_footer_layout(files_df, tree))
    ]


def _with_footer_layout(
    files_df: DataFrame, tree: FileTree, skip_damaged: bool = False
) -> DataFrame:
    """Return each existing file's ``path`` and ``layout``, its footer schema encoded as JSON."""
    layout_cache: list[tuple[pq.FileMetaData, str]] = []

    def get_layout(footer: pq.FileMetaData) -> str:
        for cached_footer, layout in layout_cache:
            if (
                footer.schema.equals(cached_footer.schema)
                and footer.metadata == cached_footer.metadata
            ):
                return layout
        layout_cache[:] = [
            (footer, json.dumps(_infer_spark_types(footer.schema))),
            *layout_cache[: _MAX_KNOWN_LAYOUTS - 1],
        ]
        return layout_cache[0][1]

    def read_layout(path: str) -> str | None:
        if tree.size(path) is None:
            return None
        with suppress(pa.ArrowInvalid if skip_damaged else ()), tree.open(
            path
        ) as source:
            return get_layout(pq.read_metadata(source))
        return None

    paths_df = files_df.select("path").distinct()
    return map_paths(paths_df, F.col("path"), "layout", read_layout, "string").dropna()


def _collect_distinct_layouts(layouts_df: DataFrame) -> list[Row]:
    """Collect each distinct ``layout`` with its minimum path, sorted by that path."""
    return sorted(
        layouts_df.groupBy("layout").agg(F.min("path")).collect(), key=itemgetter(1)
    )


def _parse_year_month(file_name: Column | str) -> tuple[Column, Column]:
    """Parse the year and month from the ``YYYYMM`` suffix of a file name."""
    suffix = F.substring_index(F.replace(file_name, F.lit("%5F"), F.lit("_")), "_", -1)
    year_month = F.substring_index(suffix, ".", 1).try_cast("int")
    return (year_month / 100).cast("int"), year_month % 100


def _infer_spark_types(parquet_schema: pq.ParquetSchema) -> dict[str, str]:
    """Map each column to the type Spark can read it as, skipping null-typed columns."""

    def to_spark_type(field: pa.Field) -> str:
        if not pa.types.is_timestamp(field.type):
            return from_arrow_type(field.type).simpleString()
        is_int64 = (
            parquet_schema.column(parquet_schema.names.index(field.name)).physical_type
            == "INT64"
        )
        return _NANOSECONDS if field.type.unit == "ns" and is_int64 else "timestamp_ntz"

    fields = parquet_schema.to_arrow_schema()
    return {
        field.name: to_spark_type(field) for field in fields if field.type != pa.null()
    }


def _layout_to_schema(layout: Mapping[str, str]) -> StructType:
    fields = (
        f"`{name}`: {data_type.replace(_NANOSECONDS, 'bigint')}"
        for name, data_type in layout.items()
    )
    return StructType.fromDDL(f"struct<{', '.join(fields)}>")


def _cast_column(
    source_name: str | None, source_type: str | None, field: StructField
) -> Column | str:
    target_type = field.dataType.simpleString()
    if (source_name, source_type) == (field.name, target_type):
        return f"`{source_name}`"
    column = F.col(f"`{source_name}`") if source_type else F.lit(None)
    if source_type == _NANOSECONDS:
        column = from_epoch_micros(F.call_function("div", column, F.lit(1000)))
    elif (source_type, target_type) == ("string", "timestamp_ntz"):
        column = parse_time(column)
    return column.cast(target_type).alias(field.name)


def _relative_file_path(tree: FileTree) -> Column:
    """Convert the full URI that Spark reports for a row's source file to a tree-relative path."""
    depth = len(re.findall("/[^/]+", re.sub("^[^:/]+:(//[^/]*)?", "", tree.root)))
    root_pattern = f"^[^:/]+:(//[^/]*)?(/[^/]+){{{depth}}}/"
    stored_path = percent_decode(
        F.regexp_replace("_metadata.file_path", root_pattern, "")
    )
    if not isinstance(tree, SparkSafeFileTree):
        return stored_path
    unescaped_path = percent_decode(
        F.regexp_replace(stored_path, "(?<![^/])%(?![^/])", "")
    )
    return F.when(
        F.col("_metadata.file_path").contains("%25"), unescaped_path
    ).otherwise(stored_path)
