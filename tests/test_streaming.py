"""Streaming tests using hand-built micro-batches: late data, cross-batch duplicates and retries."""

from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from barlake import schemas
from barlake.queries import streams
from barlake.schemas import ASSET_KEY, ASSET_MONTH_KEY
from barlake.sources.tables import KeyedTable
from barlake.streaming import bars, monitors
from barlake.streaming.batches import read_parquet_stream
from tests.doubles import stop
from tests.support import (
    NOW,
    at,
    make_response_body,
    get_file_fingerprints,
    make_df,
    collect_rows,
    collect_values,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that appends a Parquet file to a directory and reads it as a stream."""

    def land_rows(schema, *rows, folder="landing"):
        path = str(tmp_path / folder)
        make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(path)
        return read_parquet_stream(spark, path, schema)

    return land_rows


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def run_with_failure_after_write(monkeypatch, table, method_name, start_query):
    """Run a streaming query, injecting a failure right after its batch writes to the table."""
    original_write = getattr(table, method_name)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stops here"
    ):
        patch.setattr(table, method_name, lambda *args: stop(original_write(*args)))
        start_query().awaitTermination()


def test_ingest_retry_after_partial_failure_is_idempotent(
    lake, land, checkpoint, monkeypatch
):
    body = make_response_body(
        {"date": "2024-01-01T00:00:00Z", "close": 1}, {"date": "soon"}
    )
    stream = land(
        schemas.RESPONSES, {"request_id": 1, "status_code": 200, "body": body}
    )
    start_query = partial(bars.start_ingest, stream, lake, checkpoint)
    run_with_failure_after_write(monkeypatch, lake.ledger, "upsert", start_query)
    assert collect_values(lake.ledger.read(), "uploaded") == [False]

    start_query().awaitTermination()

    assert collect_rows(lake.ledger.read(), "uploaded", "upload_attempts") == [
        (True, 1)
    ]
    for table in lake.archive, lake.uploads, lake.quarantine:
        assert table.read().count() == 1


def test_batches_from_new_checkpoint_are_not_treated_as_replays(lake, land, tmp_path):
    for day in (1, 2):
        body = make_response_body({"date": f"2024-01-0{day} 00:00:00"})
        row = {"request_id": day, "status_code": 200, "body": body}
        stream = land(schemas.RESPONSES, row, folder=f"landing{day}")
        bars.start_ingest(
            stream, lake, str(tmp_path / f"checkpoint{day}")
        ).awaitTermination()
    assert collect_values(lake.ledger.read(), "stored_records") == [2]


def test_late_and_replayed_trades_are_counted_once(
    spark, land, checkpoint, tmp_path, monkeypatch
):
    table = bars.create_bar_table(spark, tmp_path / "bars")

    def start_query(*trades):
        rows = [
            {"trade_id": n, "ts": at(ts), "price": float(n), "quantity": 1.0}
            for n, ts in trades
        ]
        return bars.start_trade_bars(land(schemas.TRADES, *rows), table, checkpoint)

    start_query((1, "2020-01-01 00:00:30"), (2, "2024-01-01")).awaitTermination()
    late_trades = (1, "2020-01-01 00:00:30"), (3, "2020-01-01 00:00:10")
    run_with_failure_after_write(
        monkeypatch, table, "replace", lambda: start_query(*late_trades)
    )
    start_query(*late_trades).awaitTermination()
    assert collect_rows(table.read(), "ts", "open", "close", "trades_done") == [
        (at("2020-01-01"), 3.0, 1.0, 2),
        (at("2024-01-01"), 2.0, 2.0, 1),
    ]


def test_hourly_bar_is_recomputed_after_high_is_corrected(
    spark, lake, land, checkpoint, tmp_path
):
    table = bars.create_bar_table(spark, tmp_path / "hours", bars.HOURLY_BARS_SCHEMA)

    def process_batch(batch_seq, *highs):
        rows = [
            {
                "batch_seq": batch_seq,
                "pos": n,
                "date_text": f"2024-01-01 00:0{n}:00",
                "high": high,
            }
            for n, high in enumerate(highs)
        ]
        stream = land(schemas.RECORDS, *rows)
        bars.start_hourly_bars_stream(
            stream, lake.archive, table, checkpoint
        ).awaitTermination()
        return collect_rows(table.read(), "high", "bars")

    assert process_batch(2, 99.0, 5.0) == [(99.0, 2)]
    assert process_batch(3, 4.0) == [(5.0, 2)]
    assert process_batch(1, 77.0) == [(5.0, 2)]


def test_late_success_splits_consecutive_failures(spark, land, checkpoint, tmp_path):
    month = {"year": 2024, "month": 1}
    ledger = make_df(spark, schemas.LEDGER, [month])
    table = KeyedTable(
        spark, tmp_path / "states", monitors.UPLOAD_STATES_SCHEMA, ASSET_MONTH_KEY
    )

    def process_attempts(success, *attempt_seqs):
        rows = [{**month, "attempt_seq": n, "success": success} for n in attempt_seqs]
        stream = land(schemas.UPLOAD_ATTEMPTS, *rows)
        query = monitors.start_upload_states_stream(stream, ledger, table, checkpoint)
        query.awaitTermination()
        return collect_rows(
            table.read(), "attempts", "uploaded", "open_failures", "alert"
        )

    assert process_attempts(False, 1, 3, 4) == [(3, False, 3, True)]
    assert process_attempts(True, 2, 2) == [(4, False, 2, False)]
    assert process_attempts(False, 1, 4) == [(4, False, 2, False)]


def test_requests_and_responses_join_in_any_arrival_order(
    spark, land, checkpoint, tmp_path
):
    table = monitors.create_outcome_table(
        spark, tmp_path / "outcomes", ids_per_partition=2
    )

    def process_batch(request_id, response_request_id):
        request = {"request_id": request_id, "requested_at": NOW}
        response = {
            "request_id": response_request_id,
            "fetched_at": NOW,
            "status_code": 200,
        }
        sources = land(schemas.REQUESTS, request), land(
            schemas.RESPONSES, response, folder="answers"
        )
        monitors.start_request_outcomes_stream(
            *sources, table, checkpoint
        ).awaitTermination()
        return collect_rows(table.read(), "request_id", "outcome")

    assert process_batch(1, 2) == [(1, "unanswered")]
    assert process_batch(2, 1) == [(1, "ok"), (2, "ok")]


def test_partition_count_is_bounded_for_sparse_ids(spark, land, checkpoint, tmp_path):
    table = monitors.create_outcome_table(spark, tmp_path / "outcomes")
    ids = range(-(10**9), 10**9, 10**7)
    requests = land(
        schemas.REQUESTS, *({"request_id": n, "requested_at": NOW} for n in ids)
    )
    response_rows = [
        {"request_id": n, "fetched_at": NOW, "status_code": 200} for n in ids if n > 0
    ]
    responses = land(schemas.RESPONSES, *response_rows, folder="answers")
    monitors.start_request_outcomes_stream(
        requests, responses, table, checkpoint
    ).awaitTermination()
    expected = [(n, "ok" if n > 0 else "unanswered") for n in ids]
    assert collect_rows(table.read(), "request_id", "outcome") == expected
    assert len(table.partitions()) <= 64
    with pytest.raises(ValueError, match="partitioned otherwise"):
        monitors.create_outcome_table(spark, tmp_path / "outcomes", partitions=8)


def test_late_records_split_and_remove_outages(spark, land, checkpoint, tmp_path):
    registry = make_df(
        spark, schemas.REGISTRY, [{"is_active": True, "fetch_frequency_hours": 10}]
    )
    (gaps_table, table), hour = monitors.create_outage_tables(
        spark, tmp_path
    ), timedelta(hours=1)

    def process_batch(*hours_ago):
        stream = land(
            schemas.RECORDS, *({"received_at": NOW - n * hour} for n in hours_ago)
        )
        monitors.start_feed_outages_stream(
            stream, registry, gaps_table, table, checkpoint, clock=lambda: NOW
        ).awaitTermination()
        outages = collect_rows(table.read(), "silent_from", "silent_until")
        return [((NOW - start) // hour, (NOW - end) // hour) for start, end in outages]

    assert process_batch(100, 90, 80, 70, 30) == [(70, 30), (30, 0)]
    assert process_batch(95, 50, 30) == [(70, 50), (50, 30), (30, 0)]
    assert process_batch(120, 60, 20, 10) == [(120, 100), (50, 30)]
    files_before = set(table.read().inputFiles())
    assert (
        process_batch(5) == [(120, 100), (50, 30)]
        and set(table.read().inputFiles()) == files_before
    )
    assert process_batch(55, 40) == [(120, 100)]


def test_files_read_and_written_per_batch_do_not_grow_with_history(
    spark, land, checkpoint, tmp_path, monkeypatch
):
    table = bars.create_bar_table(spark, tmp_path / "bars")
    resample = bars.resample_trades
    file_counts = []

    def resample_spy(trades, width):
        file_counts.append([len(trades.inputFiles())])
        return resample(trades, width)

    monkeypatch.setattr(bars, "resample_trades", resample_spy)
    for days in ([0], range(1, 40), [40]):
        trade = {"price": 1.0, "quantity": 1.0}
        rows = [{"trade_id": n, "ts": NOW + timedelta(n), **trade} for n in days]
        stream = land(schemas.TRADES, *rows)
        files_before = get_file_fingerprints(tmp_path)
        bars.start_trade_bars(stream, table, checkpoint).awaitTermination()
        file_counts[-1].append(
            len(get_file_fingerprints(tmp_path).items() - files_before.items())
        )
    assert file_counts[0] == file_counts[-1] == [1, 2] and table.read().count() == 41


def test_stale_records_do_not_overwrite_latest_price(spark, land, checkpoint, tmp_path):
    registry = make_df(
        spark, schemas.REGISTRY, [{"is_active": True}, {"ticker": "idle"}]
    )
    table = KeyedTable(spark, tmp_path / "board", bars.LATEST_PRICES_SCHEMA, ASSET_KEY)

    def process_batch(*updates):
        rows = [
            dict(
                ticker=ticker,
                batch_seq=n,
                date_text=f"2024-01-0{day} 00:00:00",
                close=n / 2,
            )
            for n, day in updates
            for ticker in ("abcusd", "idle")
        ]
        stream = land(schemas.RECORDS, *rows)
        bars.start_latest_prices_stream(
            stream, registry, table, checkpoint
        ).awaitTermination()
        return collect_rows(table.read(), "ticker", "ts", "close")

    assert process_batch((5, 2)) == [("abcusd", at("2024-01-02"), 2.5)]
    assert process_batch((9, 1), (4, 2)) == [("abcusd", at("2024-01-02"), 2.5)]
    assert process_batch((6, 2)) == [("abcusd", at("2024-01-02"), 3.0)]


def test_replay_spreads_duplicates_across_batches(spark, awkward_dir, monkeypatch):
    original_start = bars.start_trade_bars
    id_counts_per_run = []

    def start_spy(trades, table, checkpoint):
        landing_path = checkpoint.replace("/checkpoint", "/landing/trade_ticks")
        id_counts_per_run.append(
            Counter(collect_values(spark.read.parquet(landing_path), "trade_id"))
        )
        return original_start(trades, table, checkpoint)

    monkeypatch.setattr(bars, "start_trade_bars", start_spy)
    streams.stream_resample_trades(spark, awkward_dir)
    assert (
        id_counts_per_run[0].keys()
        & (id_counts_per_run[-1] - id_counts_per_run[0]).keys()
    )
