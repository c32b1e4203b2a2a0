"""The ledger: one row per asset-month, tracking collection progress and replication status."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.columns import non_empty
from barlake.functions.dates import month_age, today
from barlake.functions.paths import local_path, object_key
from barlake.functions.times import day_of, utc_literal
from barlake.operators.registry import get_active_assets, is_active
from barlake.operators.skew import deduplicate, salted_join
from barlake.schemas import ASSET_KEY, ASSET_MONTH_KEY, conform_to_schema

MAX_UPLOAD_ATTEMPTS = 3

UNKNOWN_ERROR = "Unknown error"


def is_uploaded() -> Column:
    """Return whether a ledger row is uploaded, treating a null flag as false."""
    return F.col("uploaded").eqNullSafe(True)


def with_storage_paths(months: DataFrame) -> DataFrame:
    """Set each asset-month's ``local_path`` and ``object_key``."""
    return months.withColumns({"local_path": local_path(), "object_key": object_key()})


def build_ledger_rows(months: DataFrame, now: datetime) -> DataFrame:
    """Build ledger rows for newly written months, marked not uploaded and with zero attempts."""
    rows = with_storage_paths(months).withColumns(
        {
            "last_date_collected": today(now),
            "is_month_complete": F.lit(False),
            "uploaded": F.lit(False),
            "upload_attempts": F.lit(0),
            "created_at": utc_literal(now),
            "updated_at": utc_literal(now),
        }
    )
    return conform_to_schema(rows, schemas.LEDGER).fillna(
        0, ["records_count", "file_size_bytes"]
    )


def upsert_progress(ledger: DataFrame, months: DataFrame, now: datetime) -> DataFrame:
    """Upsert months into the ledger, replacing whole rows, and add each row's ``action``."""
    existing = conform_to_schema(ledger, schemas.LEDGER).select(
        *ASSET_MONTH_KEY, F.struct("*").alias("old")
    )
    incoming = build_ledger_rows(months, now).select(
        *ASSET_MONTH_KEY, F.struct("*").alias("new")
    )
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    joined = existing.join(incoming, ASSET_MONTH_KEY, "full")
    merged = joined.select(
        F.coalesce("new", "old").alias("row"), action.alias("action")
    )
    return merged.select("row.*", "action")


def find_unapplied_attempts(ledger: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Return the deduplicated upload attempts made after their ledger row was last updated."""
    update_times = ledger.select(*ASSET_MONTH_KEY, "updated_at")
    attempts = deduplicate(upload_log, ["attempt_seq"])
    joined = salted_join(attempts, update_times, ASSET_MONTH_KEY, ["attempt_seq"])
    is_new = F.col("updated_at").isNull() | (
        F.col("attempted_at") > F.col("updated_at")
    )
    return joined.filter(is_new).drop("updated_at")


def _last_attempt_aggregates() -> list[Column]:
    """Return aggregates that take ``uploaded`` and ``upload_error`` from the latest attempt."""
    error = F.when(~F.col("success"), F.col("error_message"))
    return [
        F.max_by("success", "attempt_seq").alias("uploaded"),
        F.max_by(error, "attempt_seq").alias("upload_error"),
    ]


def apply_attempts(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """Apply deduplicated upload attempts to the ledger, adding the number ``applied`` per row.

    Every attempt increments ``upload_attempts``, even a successful one. The latest attempt
    determines the month's upload state.
    """
    summary_agg = F.struct(
        F.count("*").alias("tries"),
        F.max("attempted_at").alias("at"),
        *_last_attempt_aggregates(),
    )
    summary = F.col("_tried")
    updates = {
        "uploaded": summary["uploaded"],
        "upload_error": summary["upload_error"],
        "upload_attempts": (F.col("upload_attempts") + summary["tries"]).cast("int"),
        "last_upload_attempt": summary["at"],
        "updated_at": summary["at"],
    }
    monthly_summaries = attempts.groupBy(*ASSET_MONTH_KEY).agg(
        summary_agg.alias("_tried")
    )
    updated = ledger.join(monthly_summaries, ASSET_MONTH_KEY, "left").withColumns(
        {
            name: F.when(summary.isNull(), F.col(name)).otherwise(value)
            for name, value in updates.items()
        }
    )
    return updated.withColumn("applied", F.zeroifnull(summary["tries"])).drop("_tried")


def compute_upload_states(
    attempts: DataFrame, alert_threshold: int = MAX_UPLOAD_ATTEMPTS
) -> DataFrame:
    """Compute each month's upload state from its full, deduplicated attempt history.

    ``alert`` is set when the number of failures since the last success reaches ``alert_threshold``.
    """
    by_month = attempts.groupBy(*ASSET_MONTH_KEY)
    last_successes = by_month.agg(
        F.max(F.when(F.col("success"), F.col("attempt_seq"))).alias("cleared")
    )
    is_open_failure = F.col("cleared").isNull() | (
        F.col("attempt_seq") > F.col("cleared")
    )
    return (
        salted_join(attempts, last_successes, ASSET_MONTH_KEY, ["attempt_seq"])
        .groupBy(*ASSET_MONTH_KEY)
        .agg(
            F.count("*").alias("attempts"),
            *_last_attempt_aggregates(),
            F.max_by("attempted_at", "attempt_seq").alias("last_upload_attempt"),
            F.count_if(is_open_failure).alias("open_failures"),
        )
        .withColumn("alert", F.col("open_failures") >= alert_threshold)
    )


def get_replication_backlog(
    ledger: DataFrame,
    registry: DataFrame,
    now: datetime,
    max_attempts: int = MAX_UPLOAD_ATTEMPTS,
) -> DataFrame:
    """Return the ledger rows of active assets that are pending upload, with ``age_months``."""
    pending = ledger.filter(
        ~is_uploaded()
        & (F.col("upload_attempts") < max_attempts)
        & F.col("local_path").isNotNull()
    )
    backlog = pending.join(get_active_assets(registry), ASSET_KEY, "left_semi")
    return backlog.withColumn("age_months", month_age(now))


def find_stranded_uploads(
    ledger: DataFrame, registry: DataFrame, max_attempts: int = MAX_UPLOAD_ATTEMPTS
) -> DataFrame:
    """Return the ledger rows that are neither uploaded nor in the backlog, with the ``reason``."""
    assets = registry.select(*ASSET_KEY, is_active().alias("_active"))
    reason = (
        F.when(F.col("_active").isNull(), "unregistered")
        .when(~F.col("_active"), "inactive")
        .when(F.col("local_path").isNull(), "no_path")
        .when(
            F.coalesce(F.col("upload_attempts") >= max_attempts, F.lit(True)),
            "out_of_tries",
        )
    )
    not_uploaded = ledger.filter(~is_uploaded()).join(assets, ASSET_KEY, "left")
    return (
        not_uploaded.withColumn("reason", reason)
        .dropna(subset="reason")
        .drop("_active")
    )


def aggregate_asset_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate ``months``, ``months_not_uploaded`` and ``total_bytes`` per asset."""
    return ledger.groupBy(*ASSET_KEY).agg(
        F.count("*").alias("months"),
        F.count_if(~is_uploaded()).alias("months_not_uploaded"),
        F.sum(F.zeroifnull("file_size_bytes")).alias("total_bytes"),
    )


def format_failure_message(path: Column, error: Column) -> Column:
    """Format a failed upload as ``path: error``."""
    return F.concat_ws(": ", path, F.coalesce(error, F.lit(UNKNOWN_ERROR)))


def summarize_replication(upload_log: DataFrame) -> DataFrame:
    """Count upload outcomes per day and asset, and list the failed files with their errors."""
    message = format_failure_message(local_path(), F.col("error_message"))
    failure = F.struct("attempt_seq", message.alias("text"))
    failures = F.sort_array(F.collect_list(F.when(~F.col("success"), failure)))
    attempts = deduplicate(upload_log, ["attempt_seq"])
    return attempts.groupBy(
        day_of("attempted_at").alias("attempt_date"), *ASSET_KEY
    ).agg(
        F.count_if("success").alias("copied"),
        F.count_if(~F.col("success")).alias("failed"),
        F.size(F.collect_set(F.struct("year", "month"))).cast("long").alias("months"),
        non_empty(F.array_join(failures["text"], "; ")).alias("failures"),
    )
