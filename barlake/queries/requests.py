"""Queries for fetch requests and their API responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.analytics import coverage
from barlake.operators import bars, payloads, requests
from barlake.plans import fetch
from barlake.queries.exports import EXPORTED_AT, LakeExport
from barlake.schemas import BAR_KEY, RESPONSE_ORDER
from barlake.session import new_scratch_path
from barlake.sources.prices import RecordedPriceService
from barlake.sources.tables import write_table


def flag_valid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each date in a request is a valid calendar date."""
    return requests.flag_valid_dates(LakeExport(spark, folder)["fetch_requests"])


def resolve_request_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's date window, or the date that could not be parsed."""
    windows = requests.resolve_window(LakeExport(spark, folder)["fetch_requests"])
    return windows.select("request_id", "window_start", "window_end", "unreadable_date")


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's first error or window; write valid and rejected requests separately."""
    validated = requests.validate_requests(LakeExport(spark, folder)["fetch_requests"])
    status = F.when(F.col("error").isNull(), "valid").otherwise("rejected")
    output_path = new_scratch_path(spark, "requests")
    stored = write_table(
        validated.withColumn("verdict", status), output_path, "verdict"
    )
    return stored.select("request_id", "error", "window_start", "window_end")


def plan_month_requests(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Split long or open-ended requests into calendar-month windows."""
    return requests.plan_month_requests(
        LakeExport(spark, folder)["fetch_requests"], now
    )


def coalesce_requests(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Merge each ticker's overlapping requests into the fewest API calls."""
    return requests.coalesce_requests(LakeExport(spark, folder)["fetch_requests"], now)


def request_coverage(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Report how much of each valid request the archive already covers."""
    export = LakeExport(spark, folder)
    return coverage.request_coverage(
        export["fetch_requests"], export["archive_bars"], now
    )


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Land the recorded response to each valid request, capturing failed calls as rows."""
    export = LakeExport(spark, folder)
    service = RecordedPriceService(export["api_responses"])
    responses = fetch.fetch_responses(
        export["fetch_requests"], service, export.trial_lake().responses
    )
    is_failed = payloads.request_failed()
    return responses.select(
        "request_id",
        "start_sent",
        "end_sent",
        "status_code",
        is_failed.alias("failed"),
        F.when(~is_failed, F.octet_length("body")).cast("long").alias("body_bytes"),
        F.col("fetch_error").alias("error"),
    )


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each landed response as usable or by its failure type."""
    return payloads.classify_responses(LakeExport(spark, folder)["api_responses"])


def explode_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the usable responses into one typed row per price entry."""
    return payloads.explode_bars(LakeExport(spark, folder)["api_responses"])


def tag_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Add the requested ticker and exchange to each fetched entry."""
    export = LakeExport(spark, folder)
    entries = payloads.explode_bars(export["api_responses"])
    tagged = bars.with_request_asset(entries, export["fetch_requests"])
    return tagged.select(*RESPONSE_ORDER, *BAR_KEY, "close")


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile price entry fields by month to detect new fields and type changes early."""
    return payloads.profile_entry_fields(LakeExport(spark, folder)["api_responses"])
