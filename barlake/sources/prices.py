"""Price data sources: the HTTP service, and recorded data that can replace it."""

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.functions.times import day_of, utc_now
from barlake.operators.bars import filter_timestamped_records
from barlake.operators.skew import deduplicate, lookup_join
from barlake.schemas import ASSET_KEY, DELIVERY_ORDER
from barlake.session import repartition_if_few_files

ONE_MINUTE = "1Min"

# Maps request columns to the service's query parameters.
QUERY_PARAMETERS = {
    "ticker": "tickers",
    "resolution": "resampleFreq",
    "start_sent": "startDate",
    "end_sent": "endDate",
}

_RESPONSE_FIELDS = (
    "fetched_at timestamp_ntz, status_code int, body string, link_error string"
)

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]


class PriceService(Protocol):
    """Interface for a service that returns a JSON response for each price request.

    Attributes:
        calls_per_chunk: Number of requests after which responses are persisted, so that they
            survive a job failure. ``None`` if requests are free to repeat.
    """

    calls_per_chunk: int | None

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Send one request per row of ``request_id, ticker, resolution, start_sent, end_sent``.

        Rows are returned with ``fetched_at``, ``status_code`` and ``body``. A request that gets
        no response has a null status and a ``link_error``, and must not abort the others.
        """


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Return the status and body of a GET request, without raising on HTTP error statuses."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # Don't forward headers on redirects, which could leak the token to another host.
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpPriceService:
    """Calls the service from the executors, with at most ``connections`` concurrent requests."""

    url: str
    token: str | None = field(repr=False)
    connections: int = 16
    timeout_seconds: float = 120.0
    transport: Transport = http_get
    calls_per_chunk: int = 2000

    def __post_init__(self) -> None:
        if not self.token:
            raise ValueError("The price service needs an access token")

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Send the requests lazily. They run on evaluation, so persist the result before use."""
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL(_RESPONSE_FIELDS)]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    # Response bodies can be megabytes in size, so emit one per batch.
                    yield pa.RecordBatch.from_pylist(
                        [request | self._answer(request)], arrow_schema
                    )

        return requests_df.repartition(self.connections, "request_id").mapInArrow(
            fetch_partition, schema
        )

    def _answer(self, request: dict) -> dict:
        query = {
            name: request[column]
            for column, name in QUERY_PARAMETERS.items()
            if request[column]
        }
        url = f"{self.url}?{urllib.parse.urlencode(query)}"
        headers = {
            "Content-Type": "application/json",
            "Authorization": f"Token {self.token}",
        }
        try:
            status, body = self.transport(url, headers, self.timeout_seconds)
            response = {"status_code": status, "body": body}
        except (OSError, HTTPException) as error:
            response = {"link_error": str(error) or type(error).__name__}
        return response | {"fetched_at": utc_now()}


@dataclass(frozen=True)
class RecordedPriceService:
    """Replays recorded responses, matched to requests by ``request_id``."""

    responses: DataFrame
    calls_per_chunk: int | None = None

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Join requests to recorded responses. Unmatched requests fail as connection errors."""
        recorded_df = self.responses.select(
            "request_id", "fetched_at", "status_code", "body"
        )
        responses_df = requests_df.join(
            deduplicate(recorded_df, ["request_id"]), "request_id", "left"
        )
        return responses_df.withColumn(
            "link_error", F.when(F.col("status_code").isNull(), "no answer")
        )


class FetchResult(NamedTuple):
    """Timestamped ``records``, their arrival ``order`` columns, and any per-asset ``failures``."""

    records: DataFrame
    order: list[str]
    failures: DataFrame | None = None


class BarSource(Protocol):
    """Interface for a source of bar records for a collection run."""

    def fetch(self, windows_df: DataFrame, now: datetime, run_key: str) -> FetchResult:
        """Fetch each asset's records from ``window_start`` to ``window_end`` (null: unbounded)."""


@dataclass(frozen=True)
class DeliveredBarSource:
    """A bar source backed by a table of previously delivered raw records."""

    records: DataFrame

    def within(self, windows_df: DataFrame) -> DataFrame:
        """Return the records with a valid timestamp inside their asset's window."""
        matched_df = lookup_join(
            repartition_if_few_files(self.records),
            windows_df,
            ASSET_KEY,
            DELIVERY_ORDER,
        )
        day = day_of("ts")
        in_window = day.between(F.col("window_start"), F.coalesce("window_end", day))
        return (
            filter_timestamped_records(matched_df)
            .where(in_window)
            .drop("window_start", "window_end")
        )

    def fetch(self, windows_df: DataFrame, now: datetime, run_key: str) -> FetchResult:
        """Return the in-window records without persisting them, as the table can be re-read."""
        return FetchResult(self.within(windows_df), DELIVERY_ORDER)
