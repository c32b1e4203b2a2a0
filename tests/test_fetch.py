"""Tests for request validation, the price service client and collection runs."""

import io
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import date, timedelta

import pytest

from barlake import schemas
from barlake.operators.requests import split_requests
from barlake.plans import collect, fetch, ingest
from barlake.sources.prices import DeliveredBarSource, HttpPriceService, http_get
from tests.doubles import TOKEN, URL, InjectedFailure, make_stub_service, stop
from tests.support import (
    NOW,
    make_response_body,
    get_local_path,
    make_df,
    records,
    responses,
    collect_rows,
    collect_values,
)

SINGLE_BAR_BODY = make_response_body({"date": "2024-03-01T00:00:00Z", "close": 1})


def make_requests_df(spark, *rows):
    return make_df(
        spark,
        schemas.REQUESTS,
        [{"request_id": n, **row} for n, row in enumerate(rows)],
    )


def make_asset_config_df(spark, *tickers):
    rows = [{"pos": pos, "ticker": ticker} for pos, ticker in enumerate(tickers)]
    return make_df(spark, schemas.ASSET_CONFIG, rows)


def test_invalid_request_is_rejected_with_first_error(spark):
    valid_df, rejected_df = split_requests(
        make_requests_df(
            spark,
            {"ticker": "", "start_date": "bad"},
            {"start_date": "2024/01/01", "end_date": "bad"},
            {"start_date": "2024-1-10", "end_date": "2024-1-9"},
            {"start_date": "bad", "specific_date": "2024-01-03"},
            {"start_date": "2024-01-01", "end_date": ""},
        )
    )
    assert collect_rows(rejected_df, "request_id", "error") == [
        (0, "Ticker symbol is required"),
        (1, "Invalid date format: 2024/01/01. Use YYYY-MM-DD format"),
        (2, "Start date must be before or equal to end date"),
    ]
    assert collect_rows(valid_df, "request_id", "window_start", "window_end") == [
        (3, date(2024, 1, 3), date(2024, 1, 3)),
        (4, date(2024, 1, 1), None),
    ]


@pytest.mark.parametrize("token", [None, ""])
def test_service_init_rejects_missing_token(token):
    with pytest.raises(ValueError, match="access token"):
        HttpPriceService(URL, token)


def test_service_repr_omits_token():
    assert TOKEN not in repr(HttpPriceService(URL, TOKEN))


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_not_found(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": TOKEN} and timeout == 3
        raise urllib.error.HTTPError(
            URL, 404, "Not Found", {}, io.BytesIO(b"no such pair")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert http_get(URL, {"Authorization": TOKEN}, 3) == (404, "no such pair")


def test_fetch_sends_each_valid_request_once_and_records_failures(
    spark, lake, tmp_path
):
    def handle_request(query):
        if query["tickers"] == "slow":
            raise TimeoutError("timed out")
        return (500, "down") if query["tickers"] == "a/b" else (200, "[ž]")

    service, get_calls = make_stub_service(tmp_path / "calls", handle_request)
    requests_df = make_requests_df(
        spark,
        {"specific_date": "2024-1-3"},
        {"ticker": "a/b", "start_date": "2024-01-01"},
        {"ticker": "slow"},
        {"end_date": "never"},
    )
    for _ in range(2):
        responses_df = fetch.fetch_responses(requests_df, service, lake.responses)
        assert collect_rows(
            responses_df, "request_id", "status_code", "body", "fetch_error"
        ) == [
            (0, 200, "[ž]", None),
            (1, 500, "down", "API request failed: HTTP 500"),
            (2, None, None, "API request failed: timed out"),
        ]
    assert get_calls() == [
        "tickers=a%2Fb&resampleFreq=1Min&startDate=2024-01-01",
        "tickers=abcusd&resampleFreq=1Min&startDate=2024-01-03&endDate=2024-01-03",
        "tickers=slow&resampleFreq=1Min",
    ]


def test_restarted_collection_does_not_refetch(spark, lake, tmp_path, monkeypatch):
    def handle_request(query, body=SINGLE_BAR_BODY):
        return (200 if query["tickers"] == "abcusd" else 503, body)

    service, get_calls = make_stub_service(tmp_path / "calls", handle_request)
    requests_df = make_requests_df(spark, {}, {"ticker": "down"}, {"exchange": None})
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(fetch, "ingest_entries", stop)
        fetch.collect_range(lake, requests_df, service, NOW)
    outcomes_df = fetch.collect_range(lake, requests_df, service, NOW)
    assert collect_rows(outcomes_df) == [
        (0, "stored", 1, 1),
        (1, "api_error", 0, 0),
        (2, "rejected", 0, 0),
    ]
    assert len(get_calls()) == 2
    assert collect_rows(lake.ledger.read(), "ticker", "uploaded") == [("abcusd", True)]


def test_refresh_fetches_by_month_and_fails_only_on_api_error_or_no_data(
    spark, lake, tmp_path
):
    def handle_request(query, body=SINGLE_BAR_BODY):
        if query["tickers"] == "flaky" and query["startDate"] == "2024-02-01":
            return 429, '{"error": "quota used up"}'
        has_data = query["tickers"] != "quiet" and query["startDate"] == "2024-03-01"
        return 200, body if has_data else "[]"

    service, get_calls = make_stub_service(tmp_path / "calls", handle_request)
    assets_df = make_asset_config_df(spark, "fine", "flaky", "quiet")
    runs_df = collect.refresh_assets(
        lake, fetch.ServiceBarSource(service, lake), NOW, 2, assets_df
    )

    expected = [
        ("fine", "completed", 1, None),
        ("flaky", "failed", 1, "API request failed: quota used up"),
        ("quiet", "failed", 0, "No price data found in API response"),
    ]
    for df in runs_df, lake.runs.read():
        assert (
            collect_rows(df, "ticker", "status", "records_fetched", "error_message")
            == expected
        )
    assert [query.split("&", 2)[2] for query in get_calls() if "fine" in query] == [
        "startDate=2024-01-10&endDate=2024-01-31",
        "startDate=2024-02-01&endDate=2024-02-29",
        "startDate=2024-03-01&endDate=2024-03-10",
    ]
    assert collect_values(lake.registry.read(), "ticker") == ["fine", "flaky", "quiet"]


def test_scheduled_collection_backfills_then_skips_then_refreshes(spark, lake):
    old_bar = {"date_text": "2015-06-01T00:00:00Z"}
    new_bar = {"date_text": "2024-03-01T00:00:00Z"}

    def run_collection(hours_later, *bars):
        source = DeliveredBarSource(records(spark, *bars))
        now = NOW + timedelta(hours=hours_later)
        runs_df = collect.scheduled_collection(
            lake, make_asset_config_df(spark, "abcusd"), source, now
        )
        return collect_rows(
            runs_df, "mode", "records_fetched", "new_bars", "stored_records"
        )

    assert run_collection(0, old_bar) == [("backfill", 1, 1, 1)]
    assert run_collection(23, old_bar, new_bar) == [("skip", 0, 0, 1)]
    assert run_collection(24, old_bar, new_bar) == [("refresh", 1, 1, 2)]
    logged_runs = collect_rows(lake.runs.read(), "run_id", "start_date")
    assert [start for _, start in logged_runs] == [date(2012, 1, 1), date(2023, 3, 17)]


def test_job_failure_logs_failed_runs(spark, lake, monkeypatch):
    monkeypatch.setattr(collect, "save_bars", stop)
    with pytest.raises(InjectedFailure):
        source = DeliveredBarSource(records(spark))
        collect.backfill_assets(
            lake, make_asset_config_df(spark, "abcusd"), source, NOW
        )
    logged_runs = collect_rows(
        lake.runs.read(), "status", "records_fetched", "error_message"
    )
    assert logged_runs == [("failed", 0, "Collection failed: the job stops here")]


def test_log_runs_fills_defaults_and_rejects_unknown_status(spark, lake):
    with pytest.raises(Exception, match="Unknown run status: done"):
        collect.log_runs(
            lake.runs, make_df(spark, schemas.RUNS, [{}, {"status": "done"}]), NOW
        )
    collect.log_runs(lake.runs, make_df(spark, schemas.RUNS, [{}]), NOW)
    logged_runs = collect_rows(
        lake.runs.read(), "status", "records_fetched", "completed_at"
    )
    assert logged_runs == [("completed", 0, NOW)]


def test_last_write_wins_across_jobs_and_stale_responses_do_not_overwrite(
    spark, lake, tmp_path
):
    def make_body(close):
        return make_response_body({"date": "2024-03-01T00:00:00Z", "close": close})

    def make_service(close):
        response = 200, make_body(close)
        return make_stub_service(tmp_path / f"calls{close}", lambda _: response)[0]

    def collect_request(request_id, close):
        fetch.collect_range(
            lake,
            make_requests_df(spark, {"request_id": request_id}),
            make_service(close),
            NOW,
        )

    def refresh(_, close):
        source = fetch.ServiceBarSource(make_service(close), lake)
        collect.refresh_assets(
            lake, source, NOW, 1, make_asset_config_df(spark, "abcusd")
        )

    def ingest_response(request_id, close):
        response = {"request_id": request_id, "body": make_body(close)}
        ingest.ingest_responses(lake, responses(spark, response), NOW)

    jobs = [
        collect_request,
        refresh,
        collect_request,
        refresh,
        ingest_response,
        ingest_response,
        ingest_response,
    ]
    stored_closes = []
    for close, (job, request_id) in enumerate(
        zip(jobs, [1, None, 3, None, 2, 3, 4]), start=1
    ):
        job(request_id, close)
        stored_closes += collect_values(lake.archive.read(), "close")
    assert stored_closes == [1, 2, 3, 4, 4, 4, 7]


def test_interrupted_fetch_repeats_at_most_one_chunk(
    spark, lake, tmp_path, monkeypatch
):
    service, get_calls = make_stub_service(tmp_path / "calls", lambda _: (200, "[]"))
    service = replace(service, calls_per_chunk=4)
    original_append = lake.responses.append
    requests_df = make_requests_df(spark, *({"ticker": f"t{n}"} for n in range(10)))

    def fail_on_second_chunk(label, chunk_df):
        return (
            stop(chunk_df.collect())
            if get_calls()
            else original_append(label, chunk_df)
        )

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(lake.responses, "append", fail_on_second_chunk)
        fetch.fetch_responses(requests_df, service, lake.responses)
    responses_df = fetch.fetch_responses(requests_df, service, lake.responses)
    assert collect_values(responses_df, "request_id") == list(range(10))
    assert len(set(get_calls())) == 10 and len(get_calls()) == 14


def test_overlong_ticker_fails_only_its_own_run(spark, lake):
    tickers = ["fine", "x" * 245]
    records_df = records(
        spark, *({"ticker": t, "date_text": "2024-03-01 00:00:00"} for t in tickers)
    )
    source = DeliveredBarSource(records_df)
    runs_df = collect.backfill_assets(
        lake, make_asset_config_df(spark, *tickers), source, NOW
    )
    assert collect_rows(runs_df, "status", "error_message") == [
        ("completed", None),
        ("failed", "name cannot be stored"),
    ]
    assert collect_values(lake.quarantine.read(), "ticker") == tickers[1:]


def test_stored_counts_opens_only_files_with_missing_or_stale_ledger_entries(
    spark, lake
):
    def make_month_records(month, days):
        return records(
            spark, *({"date_text": f"2024-0{month}-0{d} 00:00:00"} for d in days)
        )

    result = ingest.ingest_bars(
        lake, make_month_records(1, "12").union(make_month_records(2, "1")), NOW
    )
    ingest.save_records(
        lake, make_month_records(2, "234").union(make_month_records(3, "12345678"))
    )
    january_path = (
        get_local_path(lake.archive.tree)
        / collect_values(result.months, "local_path")[0]
    )
    january_path.write_bytes(bytes(january_path.stat().st_size))
    counts_df = lake.archive.stored_counts(
        make_asset_config_df(spark, "abcusd"), lake.ledger.read()
    )
    assert collect_values(counts_df, "stored_records") == [2 + 4 + 8]
