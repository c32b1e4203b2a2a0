"""Persistent storage for the jobs: the archive, its replica and the metadata tables."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from barlake import schemas
from barlake.session import qualify_path
from barlake.sources.archive import Archive
from barlake.sources.object_store import FolderStore, ObjectStore
from barlake.sources.tables import AppendLog, KeyedTable


@dataclass(frozen=True)
class Lake:
    """The stores that jobs read and write. Use ``dataclasses.replace`` to override any of them.

    Attributes:
        archive: Bar data, stored as month files.
        replica: Object store that holds a copy of each month file.
        registry: Active and previously collected assets.
        ledger: State of each asset-month.
        runs: One row per asset and collection run.
        uploads: One row per attempt to upload a month to the replica.
        responses: Raw price service responses to callers' requests.
        run_requests: Requests planned by collection runs.
        run_responses: Price service responses to ``run_requests``.
        quarantine: Rejected input, with the rejection reason.
        journal: Planned and completed month writes for each run, for restart recovery.
        restoring: Months currently being restored from the replica, for restart recovery.
    """

    archive: Archive
    replica: ObjectStore
    registry: KeyedTable
    ledger: KeyedTable
    runs: AppendLog
    uploads: AppendLog
    responses: AppendLog
    run_requests: AppendLog
    run_responses: AppendLog
    quarantine: AppendLog
    journal: AppendLog
    restoring: KeyedTable

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, replica: ObjectStore | None = None
    ) -> "Lake":
        """Return the lake at ``root``. The replica defaults to a directory under the same root."""
        root = qualify_path(spark, root)

        def make_table(name: str, schema: str, key_columns: list[str]) -> KeyedTable:
            return KeyedTable(spark, f"{root}/{name}", schema, key_columns)

        def make_log(name: str, schema: str, id_column: str | None = None) -> AppendLog:
            return AppendLog(spark, f"{root}/{name}", schema, id_column)

        return cls(
            archive=Archive(spark, root),
            replica=replica or FolderStore(f"{root}/replica"),
            registry=make_table("registry", schemas.REGISTRY, schemas.ASSET_KEY),
            ledger=make_table("ledger", schemas.LEDGER, schemas.ASSET_MONTH_KEY),
            runs=make_log("runs", schemas.RUNS, "run_id"),
            uploads=make_log("uploads", schemas.UPLOAD_ATTEMPTS, "attempt_seq"),
            responses=make_log("responses", schemas.LANDED_RESPONSES, "request_id"),
            run_requests=make_log("run_requests", schemas.CALLS, "request_id"),
            run_responses=make_log(
                "run_responses", schemas.LANDED_RESPONSES, "request_id"
            ),
            quarantine=make_log("quarantine", schemas.QUARANTINE),
            journal=make_log("journal", schemas.JOURNAL),
            restoring=make_table(
                "restoring", schemas.ASSET_MONTH_FIELDS, schemas.ASSET_MONTH_KEY
            ),
        )


def new_run_key() -> str:
    """Generate a unique run key. Rerunning an interrupted job with the same key resumes it."""
    return uuid.uuid4().hex
