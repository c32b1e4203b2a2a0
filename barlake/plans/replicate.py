"""Copy month files to the replica and keep the ledger and the upload log in sync."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from time import sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.times import utc_literal
from barlake.lake import Lake, new_run_key
from barlake.operators import ledger
from barlake.operators.skew import with_surrogate_ids
from barlake.schemas import ASSET_MONTH_KEY
from barlake.session import materialize, new_scratch_path
from barlake.sources.archive import MONTH_NOT_FOUND, Archive
from barlake.sources.file_tree import FileTree, SparkSafeFileTree
from barlake.sources.object_store import ObjectStore
from barlake.sources.parquet_files import with_file_size

MISSING_FILE = "missing file"
MISSING_KEY = "missing key"

_FILE_COLUMNS = [*ASSET_MONTH_KEY, "local_path", "object_key"]

_MAX_FAILURES_IN_MESSAGE = 1000


class CopyError(RuntimeError):
    """Raised when files fail to copy. ``failures`` holds all; the message lists the first 1,000."""

    def __init__(self, failures: DataFrame):
        first_failures = (
            failures.orderBy("failure").limit(_MAX_FAILURES_IN_MESSAGE).collect()
        )
        details = "; ".join(row["failure"] for row in first_failures)
        super().__init__(f"Failed to copy {failures.count()} files: {details}")
        self.failures = failures


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts per file and the backoff delay before each retry.

    The last delay is reused for further retries. Waiting does not block any Spark task: each
    attempt is a separate job over only the files that are still failing.
    """

    max_tries: int = ledger.MAX_UPLOAD_ATTEMPTS
    pause_seconds: Sequence[float] = (0,)

    def __post_init__(self) -> None:
        if self.max_tries < 1:
            raise ValueError("A file must be tried at least once")

    def pause_before(self, attempt_number: int) -> None:
        """Sleep for the backoff delay that precedes the given attempt."""
        if attempt_number > 1 and self.pause_seconds:
            sleep(
                self.pause_seconds[min(attempt_number - 1, len(self.pause_seconds)) - 1]
            )


@dataclass(frozen=True)
class ReplicationResult:
    """The updated ledger rows of the ``months`` a job processed, and its upload ``attempts``."""

    months: DataFrame
    attempts: DataFrame

    def copied(self) -> int:
        """Return the number of files copied to the replica."""
        return self.months.filter("uploaded").count()

    def failures(self) -> DataFrame:
        """Return the failed files, each with a ``failure`` message formatted as ``path: error``."""
        return _select_failures(self.months, "uploaded", "upload_error")


def replicate_months(lake: Lake, months: DataFrame, strict: bool = False) -> DataFrame:
    """Copy each asset-month's file once, without updating the ledger or the upload log."""
    return copy_months(lake.archive.tree, lake.replica, months, strict)


def export_archive(
    archive: Archive, store: ObjectStore, strict: bool = False
) -> DataFrame:
    """Export every month with the legacy column names, for consumers that still expect them."""
    staging = SparkSafeFileTree(new_scratch_path(archive.spark, "export"))
    return copy_months(staging, store, archive.write_former_files(staging), strict)


def copy_months(
    source: FileTree, store: ObjectStore, months: DataFrame, strict: bool = False
) -> DataFrame:
    """Copy month files once; return each one's ``object_key``, ``success`` and ``error_message``.

    Like the other jobs in this module, it attempts every file first and only then, if
    ``strict``, raises a :class:`CopyError` for those that were missing or failed.
    """
    files = _precheck_files(
        source, ledger.with_storage_paths(months), _not_found_message()
    )
    outcomes = materialize(_attempt_copy(source, store, files, 1))
    if strict:
        _raise_on_failures(_select_failures(outcomes, "success", "error_message"))
    return outcomes


def replicate_with_retry(
    lake: Lake,
    now: datetime,
    retry: RetryPolicy = RetryPolicy(),
    run_key: str | None = None,
    strict: bool = False,
) -> ReplicationResult:
    """Copy every month that is not yet uploaded, regardless of its previous attempts.

    A missing file counts as one attempt and is not retried.
    """
    ledger_rows = lake.ledger.read().filter(~ledger.is_uploaded())
    files = _precheck_files(
        lake.archive.tree, ledger.with_storage_paths(ledger_rows), _not_found_message()
    )
    return _copy_and_record(
        lake, ledger_rows, files, now, retry, run_key or new_run_key(), strict
    )


def replicate_backlog(
    lake: Lake,
    now: datetime,
    months_old: int = 1,
    max_tries: int = ledger.MAX_UPLOAD_ATTEMPTS,
    run_key: str | None = None,
    strict: bool = False,
) -> ReplicationResult:
    """Attempt one upload of each backlog month that is at least ``months_old`` months old."""
    backlog = ledger.get_replication_backlog(
        lake.ledger.read(), lake.registry.read(), now, max_tries
    )
    ledger_rows = backlog.filter(F.col("age_months") >= months_old)
    files = _precheck_files(lake.archive.tree, ledger_rows, F.lit(MISSING_FILE))
    return _copy_and_record(
        lake, ledger_rows, files, now, RetryPolicy(1), run_key or new_run_key(), strict
    )


def replicate_written_months(
    lake: Lake, ledger_rows: DataFrame, now: datetime, retry: RetryPolicy, run_key: str
) -> ReplicationResult:
    """Copy the month files that the current run just wrote, given their ledger rows."""
    files = ledger_rows.select(
        *_FILE_COLUMNS, F.lit(None).cast("string").alias("obstacle")
    )
    return _copy_and_record(lake, ledger_rows, files, now, retry, run_key)


def _select_failures(outcomes: DataFrame, success_col: str, error: str) -> DataFrame:
    message = ledger.format_failure_message(F.col("local_path"), F.col(error))
    return outcomes.filter(~F.col(success_col)).select(
        *ASSET_MONTH_KEY, message.alias("failure")
    )


def _raise_on_failures(failures: DataFrame) -> None:
    if not failures.isEmpty():
        raise CopyError(failures)


def _not_found_message() -> Column:
    return F.concat(F.lit(MONTH_NOT_FOUND), "local_path")


def _precheck_files(
    source: FileTree, months: DataFrame, missing_message: Column
) -> DataFrame:
    """Check each file once and set ``obstacle`` to the error, if any, that prevents its upload."""
    files = with_file_size(
        months.select(*_FILE_COLUMNS), source, F.col("local_path"), "size"
    )
    precheck_error = F.when(F.isnull("size"), missing_message).when(
        F.isnull("object_key"), MISSING_KEY
    )
    return materialize(files.select(*_FILE_COLUMNS, precheck_error.alias("obstacle")))


def _attempt_copy(
    source: FileTree, store: ObjectStore, files: DataFrame, attempt_number: int
) -> DataFrame:
    uploadable = files.filter(F.isnull("obstacle")).drop("obstacle")
    outcomes = store.put(source, uploadable, attempt_number)
    blocked = files.filter(F.isnotnull("obstacle")).withColumnRenamed(
        "obstacle", "error_message"
    )
    return outcomes.unionByName(blocked.withColumn("success", F.lit(False)))


def _copy_and_record(
    lake: Lake,
    ledger_rows: DataFrame,
    files: DataFrame,
    now: datetime,
    retry: RetryPolicy,
    run_key: str,
    strict: bool = False,
) -> ReplicationResult:
    """Copy files with retries and upsert the results into the ledger.

    Each attempt is logged before the next starts, so a restart neither repeats nor loses one.
    """

    def run_attempt(pending: DataFrame, attempt_number: int) -> DataFrame:
        retry.pause_before(attempt_number)
        outcomes = _attempt_copy(
            lake.archive.tree, lake.replica, pending, attempt_number
        )
        outcomes = outcomes.withColumn("attempted_at", utc_literal(now))
        return with_surrogate_ids(
            outcomes, ASSET_MONTH_KEY, "attempt_seq", lake.uploads.highest_id()
        )

    def run_and_log_attempt(pending: DataFrame, attempt_number: int) -> DataFrame:
        return lake.uploads.append(
            f"{run_key}.try{attempt_number}",
            partial(run_attempt, pending, attempt_number),
        )

    attempts = last_attempt = run_and_log_attempt(files, 1)
    for attempt_number in range(2, retry.max_tries + 1):
        failed = last_attempt.filter(~F.col("success"))
        retryable = files.filter(F.isnull("obstacle")).join(
            failed, ASSET_MONTH_KEY, "left_semi"
        )
        if retryable.isEmpty():
            break
        last_attempt = run_and_log_attempt(retryable, attempt_number)
        attempts = attempts.unionByName(last_attempt)
    updated = lake.ledger.upsert(
        ledger.apply_attempts(ledger_rows, attempts), f"{run_key}.copied"
    )
    result = ReplicationResult(updated, attempts)
    if strict:
        _raise_on_failures(result.failures())
    return result
