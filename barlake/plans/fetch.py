"""Call the price service and write its responses to a landing table."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import split_range_by_month, today
from barlake.functions.paths import name_error
from barlake.functions.times import day_of
from barlake.lake import Lake, new_run_key
from barlake.operators import payloads
from barlake.operators.requests import (
    EXCHANGE_REQUIRED,
    split_requests,
    validate_requests,
)
from barlake.operators.skew import deduplicate, with_global_index, with_surrogate_ids
from barlake.plans.ingest import ingest_entries, quarantine
from barlake.plans.replicate import RetryPolicy
from barlake.schemas import ASSET_KEY, RESPONSE_ORDER
from barlake.session import materialize, run_concurrently, repartition_if_few_files
from barlake.sources.prices import ONE_MINUTE, FetchResult, PriceService
from barlake.sources.tables import AppendLog


def fetch_responses(
    requests_df: DataFrame, service: PriceService, landing_table: AppendLog
) -> DataFrame:
    """Send valid requests that have no landed response, and return the responses to all valid ones.

    Failed calls are landed too, with a ``fetch_error``. Responses are written chunk by chunk, so
    a restarted job repeats at most one chunk. The result is read from the landing table, so
    evaluating it does not call the service again.
    """
    valid_df, _ = split_requests(requests_df)
    bounds = F.col("window_start").alias("start_sent"), F.col("window_end").alias(
        "end_sent"
    )
    calls_df = deduplicate(
        valid_df.select("request_id", *ASSET_KEY, *bounds), ["request_id"]
    )
    return _fetch_and_land_responses(materialize(calls_df), service, landing_table)


def _fetch_and_land_responses(
    calls_df: DataFrame, service: PriceService, landing_table: AppendLog
) -> DataFrame:
    id_range = calls_df.agg(
        *(F.zeroifnull(agg_fn("request_id")) for agg_fn in (F.min, F.max))
    ).first()
    pending_df = calls_df.join(
        landing_table.read_ids(*id_range), "request_id", "left_anti"
    )
    for chunk_df in _iter_call_chunks(pending_df, service.calls_per_chunk):
        landing_table.append(new_run_key(), _call_service(service, chunk_df))
    return landing_table.read_ids(*id_range).join(calls_df, "request_id", "left_semi")


def _iter_call_chunks(calls_df: DataFrame, size: int | None) -> Iterator[DataFrame]:
    if size is None:
        yield calls_df
        return
    indexed_df = materialize(with_global_index(calls_df, ["request_id"], "number"))
    for offset in range(0, indexed_df.count(), size):
        yield indexed_df.filter(
            F.col("number").between(offset + 1, offset + size)
        ).drop("number")


def _call_service(service: PriceService, calls_df: DataFrame) -> DataFrame:
    calls_df = calls_df.withColumn("resolution", F.lit(ONE_MINUTE))
    cause = F.coalesce(
        "link_error", F.concat(F.lit("HTTP "), "status_code"), F.lit("no answer")
    )
    error = F.concat(F.lit(f"{payloads.REQUEST_FAILED}: "), cause)
    return service.call(calls_df).withColumn(
        "fetch_error", F.when(payloads.request_failed(), error)
    )


def collect_range(
    lake: Lake,
    requests_df: DataFrame,
    service: PriceService,
    now: datetime,
    retry: RetryPolicy = RetryPolicy(),
    run_key: str | None = None,
) -> DataFrame:
    """Validate, fetch and ingest requests; the latest request takes precedence on overlap.

    Returns each request's ``outcome``, ``total_records`` and ``months_saved``.
    Rejected requests are never sent. Neither rejected nor failed requests write any bars.
    """
    run_key = run_key or new_run_key()
    missing_exchange_error = F.when(F.col("exchange").isNull(), EXCHANGE_REQUIRED)
    error = F.coalesce("error", missing_exchange_error, name_error())
    validated_df = validate_requests(requests_df).withColumn("error", error)
    responses_df, _ = run_concurrently(
        requests_df.sparkSession,
        lambda: fetch_responses(
            validated_df.filter(F.isnull("error")), service, lake.responses
        ),
        lambda: quarantine(lake, validated_df, f"{run_key}.requests"),
    )
    entries_df = materialize(
        payloads.flatten_responses(repartition_if_few_files(responses_df))
    )
    ingest_entries(lake, entries_df, now, retry, run_key)
    outcomes_df = requests_df.select("request_id").join(
        _aggregate_request_outcomes(entries_df), "request_id", "left"
    )
    return outcomes_df.fillna(
        {"outcome": "rejected", "total_records": 0, "months_saved": 0}
    )


def _aggregate_request_outcomes(entries_df: DataFrame) -> DataFrame:
    error = F.max("error")
    outcome = (
        F.when(F.count("ts") > 0, "stored")
        .when(error.isin(payloads.REQUEST_FAILED, payloads.ERROR_IN_BODY), "api_error")
        .when(error == payloads.INVALID_FORMAT, "invalid_format")
        .when(error == payloads.NO_PRICE_DATA, "no_price_data")
        .otherwise("no_valid_records")
    )
    return entries_df.groupBy("request_id").agg(
        outcome.alias("outcome"),
        F.count("ts").alias("total_records"),
        F.count_distinct(F.trunc(day_of("ts"), "month"))
        .cast("int")
        .alias("months_saved"),
    )


@dataclass(frozen=True)
class ServiceBarSource:
    """Bar source for collection runs that calls the price service once per asset and month.

    An empty month is not a failure. Any other unusable response is reported as a failure with
    its root cause.
    """

    service: PriceService
    lake: Lake

    def fetch(self, windows_df: DataFrame, now: datetime, run_key: str) -> FetchResult:
        """Fetch bars, logging calls under ``run_key`` so that a restart sends only pending ones."""
        request_log = self.lake.run_requests

        def build_calls() -> DataFrame:
            month_ranges = split_range_by_month(
                F.col("window_start"), F.coalesce("window_end", today(now))
            )
            ranges_df = windows_df.select(*ASSET_KEY, F.inline(month_ranges))
            calls_df = ranges_df.selectExpr(
                *ASSET_KEY, "piece_start AS start_sent", "piece_end AS end_sent"
            )
            return with_surrogate_ids(
                calls_df,
                [*ASSET_KEY, "start_sent"],
                "request_id",
                request_log.highest_id(),
            )

        responses_df = _fetch_and_land_responses(
            request_log.append(run_key, build_calls),
            self.service,
            self.lake.run_responses,
        )
        entries_df = materialize(
            payloads.flatten_responses(repartition_if_few_files(responses_df))
        )
        failed_responses_df = entries_df.filter(
            F.col("pos").isNull() & ~F.col("is_empty")
        )
        cause = F.when(
            F.col("detail").startswith(F.col("error")), F.col("detail")
        ).otherwise(F.concat_ws(": ", "error", "detail"))
        failures_df = failed_responses_df.groupBy(*ASSET_KEY).agg(
            F.min(cause).alias("error_message")
        )
        quarantine(
            self.lake, entries_df.filter(~F.col("is_empty")), f"{run_key}.answers"
        )
        return FetchResult(
            entries_df.filter(F.isnull("error")), RESPONSE_ORDER, failures_df
        )
