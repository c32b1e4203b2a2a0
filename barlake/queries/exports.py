"""Export a lake's tables to a folder, read them back, and load them into a temporary lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.functions.paths import object_key
from barlake.lake import Lake
from barlake.operators import bars
from barlake.plans.maintain import restore_files
from barlake.plans.reconcile import file_listing
from barlake.session import run_concurrently, new_scratch_path
from barlake.sources.object_store import FolderStore, ObjectStore

# Snapshot time of the sample exports, used as the default "now" for every query.
EXPORTED_AT = datetime(2024, 3, 10)

TABLE_SCHEMAS = {
    "incoming_bars": schemas.RECORDS,
    "archive_bars": schemas.FILE_ROWS,
    "fetch_requests": schemas.REQUESTS,
    "api_responses": schemas.RESPONSES,
    "trade_ticks": schemas.TRADES,
    "monitored_assets": schemas.REGISTRY,
    "asset_config": schemas.ASSET_CONFIG,
    "asset_commands": schemas.ASSET_COMMANDS,
    "collection_progress": schemas.LEDGER,
    "upload_log": schemas.UPLOAD_ATTEMPTS,
    "collection_runs": schemas.RUNS,
    "file_listing": schemas.FILE_LISTING,
    "replica_bars": schemas.REPLICA_ROWS,
    "dense_bars": schemas.FILE_ROWS,
}


def export_lake(lake: Lake, folder: str) -> None:
    """Export the tables in ``TABLE_SCHEMAS`` that describe a lake's state to a new folder.

    The remaining tables are inputs to a lake and can be added to the same folder.
    """
    tables = {
        "archive_bars": lake.archive.file_rows(),
        "api_responses": lake.responses.read(),
        "monitored_assets": lake.registry.read(),
        "collection_progress": lake.ledger.read(),
        "upload_log": lake.uploads.read(),
        "collection_runs": lake.runs.read(),
        "file_listing": file_listing(lake),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


class LakeExport:
    """A folder that stores each table in ``TABLE_SCHEMAS`` as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, TABLE_SCHEMAS[name])

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table with the given schema instead of its default one."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def stored_bars(self) -> DataFrame:
        """Return the measures of the archived bars, one row per asset and timestamp."""
        return bars.stored_measures(self["archive_bars"])

    def timed_records(self) -> DataFrame:
        """Return the incoming records that have a parseable timestamp."""
        return bars.filter_timestamped_records(self["incoming_bars"])

    def trial_replica(self) -> FolderStore:
        """Create a temporary store populated with the exported replica objects."""
        store = FolderStore(new_scratch_path(self.spark, "replica"))
        replica_rows = (
            self["replica_bars"]
            .withColumn("file_path", object_key())
            .drop("year", "month")
        )
        restore_files(replica_rows, store.tree)
        return store

    def trial_lake(self, *components: str, replica: ObjectStore | None = None) -> Lake:
        """Create a temporary lake seeded with the given components of the export.

        The components are ``registry``, ``ledger``, ``runs``, and the archive as either ``bars``
        (cleaned and partitioned by timestamp) or ``files`` (exactly as exported).
        """
        lake = Lake.at(self.spark, new_scratch_path(self.spark, "lake"), replica)

        def load_files() -> None:
            lake.archive.widen(self["archive_bars"].drop("row_id").schema)
            restore_files(self["archive_bars"], lake.archive.tree)

        loaders = {
            "bars": lambda: lake.archive.merge(bars.stored_bars(self["archive_bars"])),
            "files": load_files,
            "registry": lambda: lake.registry.replace(self["monitored_assets"]),
            "ledger": lambda: lake.ledger.replace(self["collection_progress"]),
            "runs": lambda: lake.runs.append("exported", self["collection_runs"]),
        }
        run_concurrently(self.spark, *(loaders[component] for component in components))
        return lake
