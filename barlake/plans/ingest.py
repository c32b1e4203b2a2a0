"""Ingestion: merge bars into the archive, record their months in the ledger, and replicate them.

Each step checkpoints its result under the run key before the next begins. A job restarted with
the same key and input skips completed steps and reaches the same state as an uninterrupted
run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.paths import name_error
from barlake.lake import Lake, new_run_key
from barlake.operators import bars, fields, ledger, payloads
from barlake.plans.replicate import RetryPolicy, replicate_written_months
from barlake.schemas import ASSET_KEY, ASSET_MONTH_KEY, DELIVERY_ORDER, RESPONSE_ORDER
from barlake.session import cached, run_concurrently, repartition_if_few_files

NO_DATA = "No data to save"


@dataclass(frozen=True)
class IngestResult:
    """The journal rows (``saved``) and ledger rows (``months``) for the months a run wrote."""

    saved: DataFrame
    months: DataFrame

    def summary(self) -> DataFrame:
        """Return ``total_records`` (pre-merge), ``months_saved`` and ``failed_uploads`` per asset."""
        return self.months.groupBy(*ASSET_KEY).agg(
            F.sum("records_count").alias("total_records"),
            F.count("*").alias("months_saved"),
            F.count_if(~F.col("uploaded")).alias("failed_uploads"),
        )


def ingest_bars(
    lake: Lake,
    records: DataFrame,
    now: datetime,
    retry: RetryPolicy = RetryPolicy(),
    run_key: str | None = None,
) -> IngestResult:
    """Ingest raw records. Empty input raises ``ValueError``; a failed upload does not raise."""
    run_key = run_key or new_run_key()
    return publish_months(
        lake, save_records(lake, records, run_key), now, retry, run_key
    )


def ingest_responses(
    lake: Lake,
    responses: DataFrame,
    now: datetime,
    retry: RetryPolicy = RetryPolicy(),
    run_key: str | None = None,
) -> IngestResult:
    """Ingest the entries of valid responses and quarantine the rest."""
    with cached(
        payloads.flatten_responses(repartition_if_few_files(responses))
    ) as entries_df:
        return ingest_entries(lake, entries_df, now, retry, run_key or new_run_key())


def ingest_entries(
    lake: Lake, entries_df: DataFrame, now: datetime, retry: RetryPolicy, run_key: str
) -> IngestResult:
    """Ingest flattened responses.

    Bars keep their ``request_id`` and ``pos`` in the archive, so a late-arriving older response
    does not overwrite a newer one. New fields are added to the archive schema as columns.
    """
    saved_df = quarantine_and_save(
        lake, entries_df, RESPONSE_ORDER, run_key, keep_order=True
    )
    return publish_months(lake, saved_df, now, retry, run_key)


def save_records(
    lake: Lake, records: DataFrame, run_key: str | None = None
) -> DataFrame:
    """Quarantine and merge records as in :func:`ingest_bars`, without ledger or replica updates."""
    if records.isEmpty():
        raise ValueError(NO_DATA)
    run_key = run_key or new_run_key()
    saved_df = lake.journal.appended_as(f"{run_key}.saved")
    if saved_df is not None and lake.quarantine.appended_as(run_key) is not None:
        return saved_df
    with cached(
        bars.normalize_timestamp(repartition_if_few_files(records))
    ) as normalized_df:
        return quarantine_and_save(lake, normalized_df, DELIVERY_ORDER, run_key)


def quarantine_and_save(
    lake: Lake,
    df: DataFrame,
    order_by: Sequence[str],
    run_key: str,
    keep_order: bool = False,
) -> DataFrame:
    """Send rows with an ``error`` to :func:`quarantine` and valid rows to :func:`save_bars`.

    An asset name that cannot be used in a file path also counts as an error.
    """
    df = df.withColumn("error", F.coalesce("error", name_error()))
    valid_df = df.filter(F.isnull("error"))
    saved_df, _ = run_concurrently(
        df.sparkSession,
        lambda: save_bars(lake, valid_df, order_by, run_key, keep_order),
        lambda: quarantine(lake, df, run_key),
    )
    return saved_df


def quarantine(lake: Lake, df: DataFrame, run_key: str) -> None:
    """Append rows with an ``error`` to the quarantine table, serializing the full row as JSON."""
    rejected_df = df.filter(F.isnotnull("error")).select(
        F.lit(run_key).alias("run_key"),
        *ASSET_KEY,
        F.col("error").alias("reason"),
        F.to_json(F.struct(*df.drop("error").columns)).alias("record"),
    )
    lake.quarantine.append(run_key, rejected_df.distinct())


def save_bars(
    lake: Lake,
    records: DataFrame,
    order_by: Sequence[str],
    run_key: str,
    keep_order: bool = False,
) -> DataFrame:
    """Upsert the latest record per bar (by ``order_by``) into the archive; return the journal rows.

    Records must have a timestamp. Each month's row count is journaled before the merge, so the
    counts stay correct if a task or the job is retried.
    """

    def plan_months() -> DataFrame:
        months_df = bars.group_by_month(records, order_by).withColumn(
            "run_key", F.lit(run_key)
        )
        return lake.archive.with_stored_count(months_df, "stored_before")

    def merge_months() -> DataFrame:
        deduped_df = bars.dedup_skewed_months(expanded_df, planned_df, order_by)
        written_df = lake.archive.plan_merge(
            deduped_df, planned_df, order_by, keep_order
        )
        counts_df = planned_df.select(
            *ASSET_MONTH_KEY, "run_key", "records_count", "stored_before"
        )
        return written_df.join(counts_df, ASSET_MONTH_KEY, "left")

    planned_df, expanded_df = run_concurrently(
        records.sparkSession,
        lambda: lake.journal.append(f"{run_key}.planned", plan_months),
        lambda: fields.expand_extra_fields(records, lake.archive.schema()),
    )
    return lake.journal.append(f"{run_key}.saved", merge_months)


def upsert_ledger_months(
    lake: Lake, saved_df: DataFrame, now: datetime, run_key: str
) -> DataFrame:
    """Upsert the ledger rows for the saved months, which queues them for upload."""
    return lake.ledger.upsert(
        ledger.build_ledger_rows(saved_df, now), f"{run_key}.saved"
    )


def publish_months(
    lake: Lake, saved_df: DataFrame, now: datetime, retry: RetryPolicy, run_key: str
) -> IngestResult:
    """Complete an ingest by recording the saved months in the ledger and replicating them."""
    ledger_df = upsert_ledger_months(lake, saved_df, now, run_key)
    return IngestResult(
        saved_df, replicate_written_months(lake, ledger_df, now, retry, run_key).months
    )
