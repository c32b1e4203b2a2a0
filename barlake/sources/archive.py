"""The bar archive: one time-ordered Parquet file per asset and UTC month."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barlake import schemas
from barlake.functions.columns import with_computed_once
from barlake.functions.paths import DATA_FOLDER, parse_key_month, local_path, month_path
from barlake.functions.times import epoch_micros, year_month_columns
from barlake.operators.bars import union_batches
from barlake.operators.skew import with_global_index
from barlake.schemas import ASSET_KEY, ASSET_MONTH_KEY, ORDER_COLUMNS
from barlake.session import repartition_work, materialize, qualify_path
from barlake.sources import parquet_files, scans
from barlake.sources.file_tree import FileTree, SparkSafeFileTree

MONTH_NOT_FOUND = "Monthly file not found: "

SCHEMA_FILE = "bar_schema.json"

_DATA_FOLDER_NAME = DATA_FOLDER.rstrip("/")


class Archive:
    """Month files stored at ``data/ticker/exchange/YYYY/MM/ticker_exchange_YYYYMM.parquet``.

    A month's path is derived from its key, so reads and merges open only the months they need
    without listing the rest. Characters that Spark's readers cannot handle are escaped on disk,
    but reported paths are unescaped. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tree = SparkSafeFileTree(qualify_path(spark, root))

    def schema(self) -> StructType:
        """Return the bar schema: the declared columns plus any added by schema evolution."""
        schema_json = self.tree.text(SCHEMA_FILE)
        if schema_json is None:
            return StructType.fromDDL(schemas.BARS)
        return StructType.fromJson(json.loads(schema_json))

    def widen(self, incoming_schema: StructType) -> StructType:
        """Add any new columns to the archive schema and return the evolved schema.

        New columns are recorded before any file contains them, so that later merges do not drop
        them. Existing columns keep their type, but string columns accept values of any type.
        """
        stored_schema = self.schema()
        for name in set(stored_schema.names) & set(incoming_schema.names) - {
            "ts",
            *schemas.MEASURE_COLUMNS,
        }:
            stored_type, incoming_type = (
                s[name].dataType.simpleString()
                for s in (stored_schema, incoming_schema)
            )
            if stored_type not in (incoming_type, "string"):
                raise ValueError(
                    f"Column {name} is stored as {stored_type}, not as {incoming_type}"
                )
        known_columns = {*stored_schema.names, *scans.FILE_METADATA_COLUMNS}
        new_fields = [
            StructField(f.name, f.dataType)
            for f in incoming_schema
            if f.name not in known_columns
        ]
        evolved_schema = StructType([*stored_schema, *new_fields])
        if new_fields:
            self.tree.set_text(SCHEMA_FILE, evolved_schema.json())
        return evolved_schema

    def is_empty(self) -> bool:
        """Return True if no month has ever been written."""
        return not self.tree.exists(_DATA_FOLDER_NAME)

    def files(self, pattern: str = "*.parquet") -> DataFrame:
        """List the ``path``, ``size_bytes`` and ``modified_at`` of files matching ``pattern``."""
        return scans.list_folder(self.spark, self.tree, _DATA_FOLDER_NAME, pattern)

    def read(
        self,
        assets: Iterable[tuple[str, str]] | None = None,
        first_month: tuple[int, int] | None = None,
        last_month: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read bars with their file's ``year`` and ``month`` and their row position ``file_pos``.

        This is a plain Parquet scan, so predicate pushdown and column pruning apply. Only the
        folders of the given ``(ticker, exchange)`` pairs are listed, and only files from the
        first ``(year, month)`` through the last are opened.
        """
        folders = [_DATA_FOLDER_NAME]
        predicate = F.lit(True)
        if assets is not None:
            assets = sorted(set(assets))
            folders = _drop_nested_folders(
                {DATA_FOLDER + "/".join(asset) for asset in assets}
            )
            predicate = F.array(*ASSET_KEY).isin(
                [F.lit(list(asset)) for asset in assets]
            )
        year_month = F.col("year") * 100 + F.col("month")
        if first_month:
            predicate &= year_month >= first_month[0] * 100 + first_month[1]
        if last_month:
            predicate &= year_month <= last_month[0] * 100 + last_month[1]
        existing_folders = list(filter(self.tree.exists, folders))
        bars = scans.scan(self.spark, self.tree, existing_folders, self.schema())
        return bars.filter(predicate).drop("file_path")

    def read_months(self, months: DataFrame) -> DataFrame:
        """Like :meth:`read`, for the given distinct asset-months. Missing months yield no rows."""
        return self.read_files(months.select(local_path().alias("path"))).drop(
            "file_path"
        )

    def read_files(self, files: DataFrame, whole: bool = False) -> DataFrame:
        """Read the files listed in the ``path`` column; see ``scans.scan_files``."""
        return scans.scan_files(
            files, self.tree, self.schema(), schemas.LEGACY_COLUMN_NAMES, whole
        )

    def read_month(
        self, ticker: str, exchange: str, year: int, month: int
    ) -> DataFrame:
        """Read the bars of one asset-month. Raises ``FileNotFoundError`` if it is not stored."""
        path = month_path(ticker, exchange, year, month)
        if self.tree.size(path) is None:
            raise FileNotFoundError(MONTH_NOT_FOUND + path)
        return self.spark.read.schema(self.schema()).parquet(self.tree.uri(path))

    def file_rows(self) -> DataFrame:
        """Return every row as stored, with its ``file_path`` and a ``row_id`` in write order."""
        files = with_global_index(self.files(), ["modified_at", "path"], "file_number")
        file_numbers = files.select(F.col("path").alias("file_path"), "file_number")
        rows = self.read_files(files, whole=True).join(file_numbers, "file_path")
        row_id = F.shiftleft("file_number", 32) + F.col("file_pos")
        return rows.select(row_id.alias("row_id"), "file_path", *self.schema().names)

    def with_stored_count(self, months: DataFrame, output_col: str) -> DataFrame:
        """Add each asset-month's stored bar count, read from its Parquet footer."""
        if self.is_empty():
            return months.withColumn(output_col, F.lit(0).cast("long"))
        return parquet_files.with_row_count(
            months, self.tree, local_path(), output_col
        ).fillna({output_col: 0})

    def merge(self, bars: DataFrame) -> DataFrame:
        """Eagerly upsert bars, unique by asset and timestamp; see :meth:`plan_merge`."""
        months = (
            bars.withColumns(year_month_columns("ts"))
            .select(*ASSET_MONTH_KEY)
            .distinct()
        )
        return materialize(self.plan_merge(bars, months))

    def replace_months(self, bars: DataFrame) -> DataFrame:
        """Like :meth:`merge`, but overwrite the affected months with the given bars."""
        return materialize(
            self._plan_write(_repartition_by_month(self._admit(bars)), ())
        )

    def plan_merge(
        self,
        bars: DataFrame,
        months: DataFrame,
        order_by: Sequence[str] = (),
        keep_order: bool = False,
    ) -> DataFrame:
        """Plan an upsert of bars into their distinct ``months``; it runs when the result is stored.

        New bars are deduplicated per asset and timestamp, keeping the highest by ``order_by``.
        That bar replaces the entire stored bar (last write wins). Missing months are created,
        and other months are not opened.

        Use ``keep_order`` for bars that are sequenced upstream and may arrive late. Their ordering
        columns are persisted, and a stored bar with an equal or higher sequence is kept. Other
        writes preserve the stored ordering columns, so values from different sequences are never
        compared, and data that was stale before such a write remains stale.

        Each file is replaced atomically and the merge is idempotent, so a task or the whole job
        can be retried. The result has one row per month, with its ``stored_records``,
        ``last_bar_at`` and ``file_size_bytes``.
        """
        if not keep_order:
            order_aliases = {
                name: f"_order_{index}" for index, name in enumerate(order_by)
            }
            bars, order_by = bars.withColumnsRenamed(order_aliases), list(
                order_aliases.values()
            )
        bars = self._admit(bars, () if keep_order else order_by)
        if self.is_empty():
            return self._plan_write(_repartition_by_month(bars), order_by)
        # Each month that was read starts with a sentinel row with a null timestamp. Writing a
        # month without one would overwrite its stored bars instead of merging with them.
        months = months.select(*ASSET_MONTH_KEY)
        stored = self._read_for_merge(months).unionByName(
            months, allowMissingColumns=True
        )
        combined = _repartition_by_month(union_batches(stored, bars)).withColumn(
            "_is_stored", ~F.col("is_new")
        )
        precedence = [*order_by, "_is_stored"] if keep_order else ["is_new", *order_by]
        if not keep_order:
            combined = _with_stored_order(combined, precedence)
        is_unread_month = (
            F.isnotnull("ts")
            & F.lag("is_new").over(_month_file_window(precedence)).isNull()
        )
        return self._plan_write(combined, precedence, is_unread_month)

    def write_former_files(self, tree: FileTree) -> DataFrame:
        """Write every month to another file tree in the legacy format, and return the months.

        Columns use their legacy names, timestamps are marked as UTC, and asset columns come last.
        """
        data_columns = [
            name
            for name in self.schema().names
            if name not in (*ASSET_KEY, *ORDER_COLUMNS)
        ]
        bars = _repartition_by_month(
            self.read().filter(F.isnotnull("ts")).withColumns(year_month_columns("ts"))
        )
        deduplicated = _deduplicate_bars(bars, ["file_pos"]).withColumn(
            "ts", F.timestamp_micros(epoch_micros("ts"))
        )
        legacy_columns = [
            schemas.LEGACY_COLUMN_NAMES.get(name, name)
            for name in (*data_columns, *ASSET_KEY)
        ]
        renamed = deduplicated.withColumnsRenamed(schemas.LEGACY_COLUMN_NAMES)
        written = parquet_files.write_files(
            renamed, tree, ASSET_MONTH_KEY, month_path, legacy_columns
        )
        return materialize(written.select(*ASSET_MONTH_KEY))

    def stored_counts(self, assets: DataFrame, ledger: DataFrame) -> DataFrame:
        """Return the total ``stored_records`` for each given asset that has a month file.

        The ledger's count is used when its recorded file size matches the file. Parquet footers
        are read only for the remaining files.
        """
        files = with_computed_once(self.files(), place=parse_key_month(F.col("path")))
        months = files.select("place.*", F.col("size_bytes").alias("file_size_bytes"))
        ledger_counts = ledger.select(*months.columns, "stored_records")
        joined = months.join(assets, ASSET_KEY, "left_semi").join(
            ledger_counts, months.columns, "left"
        )
        path_to_count = F.when(F.isnull("stored_records"), local_path())
        counted = parquet_files.with_row_count(
            joined, self.tree, path_to_count, "counted"
        )
        total_records = F.sum(F.coalesce("stored_records", "counted"))
        return counted.groupBy(*ASSET_KEY).agg(total_records.alias("stored_records"))

    def _read_for_merge(self, months: DataFrame) -> DataFrame:
        """Read stored bars, failing before anything is written if a rewrite would lose data."""
        stored = self.read_files(months.select(local_path().alias("path")), whole=True)
        is_valid = F.struct(*year_month_columns("ts").values()) == F.struct(
            "year", "month"
        )
        is_valid &= F.isnotnull("ticker") & F.isnotnull("exchange")
        reason = "holds rows that are not of its month, and needs a repair first"
        return stored.filter(_fail_if(~is_valid, reason).otherwise(True)).drop(
            "file_path", "file_pos"
        )

    def _admit(
        self, bars: DataFrame, transient_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Conform bars to the archive schema, evolving it as needed, and add year and month."""
        stored_schema = self.widen(
            StructType([f for f in bars.schema if f.name not in transient_columns])
        )
        if bars.schema["ts"].dataType != stored_schema["ts"].dataType:
            raise ValueError("Column ts is stored as timestamp_ntz, which means UTC")
        target_schema = StructType(
            [*stored_schema, *(bars.schema[name] for name in transient_columns)]
        )
        return schemas.conform_to_schema(bars, target_schema).withColumns(
            year_month_columns("ts")
        )

    def _plan_write(
        self,
        bars: DataFrame,
        precedence: Sequence[str],
        is_unread_month: Column | bool = False,
    ) -> DataFrame:
        columns = self.schema().names
        deduplicated = _deduplicate_bars(bars, precedence, is_unread_month).select(
            *columns, "year", "month", "ends_file"
        )
        return parquet_files.write_files(
            deduplicated, self.tree, ASSET_MONTH_KEY, month_path, columns
        ).select(
            *ASSET_MONTH_KEY,
            F.col("file_rows").alias("stored_records"),
            F.col("ts").alias("last_bar_at"),
            "file_size_bytes",
        )


def _repartition_by_month(bars: DataFrame) -> DataFrame:
    """Repartition by asset-month, a write's only shuffle. Even a small month costs a file write."""
    return repartition_work(bars, *ASSET_MONTH_KEY)


def _deduplicate_bars(
    bars: DataFrame, precedence: Sequence[str], is_unread_month: Column | bool = False
) -> DataFrame:
    """Deduplicate and order bars by timestamp and flag each file's last row, in a single sort."""
    next_ts = F.lead("ts").over(_month_file_window(precedence))
    ordered = bars.withColumns({"_next": next_ts, "_unread": F.lit(is_unread_month)})
    is_last_for_ts = F.isnotnull("ts") & ~F.col("ts").eqNullSafe(F.col("_next"))
    should_keep = _fail_if(
        F.col("_unread"), "is not among the months to merge"
    ).otherwise(is_last_for_ts)
    return ordered.filter(should_keep).withColumn("ends_file", F.isnull("_next"))


def _month_file_window(precedence: Sequence[str]) -> WindowSpec:
    """Return an asset-month window ordered by timestamp, with the highest precedence last."""
    return Window.partitionBy(*ASSET_MONTH_KEY).orderBy("ts", *precedence)


def _with_stored_order(df: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Forward-fill each stored bar's ordering columns to the new bars with the same timestamp."""
    order_columns = [name for name in ORDER_COLUMNS if name in df.columns]
    running_window = _month_file_window(precedence).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_stored = F.last(
        F.when(~F.col("is_new"), F.struct("ts", *order_columns)), True
    ).over(running_window)
    matching_stored = F.when(last_stored["ts"] == F.col("ts"), last_stored)
    return df.withColumns(
        {name: F.coalesce(matching_stored[name], name) for name in order_columns}
    )


def _drop_nested_folders(folders: set[str]) -> list[str]:
    """Drop folders nested in another, which can happen when an asset name contains ``/``."""

    def is_nested(folder: str) -> bool:
        return any(
            folder[:index] in folders
            for index, char in enumerate(folder)
            if char == "/"
        )

    return sorted(folder for folder in folders if not is_nested(folder))


def _fail_if(condition: Column, reason: str) -> Column:
    """Return a ``when`` expression that fails the job on any row matching ``condition``."""
    message = F.concat_ws(" ", local_path(), F.lit(reason))
    return F.when(condition, F.raise_error(message).cast("boolean"))
