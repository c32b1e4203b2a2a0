"""Query tests on small inputs with hand-calculated expected results."""

import math
from datetime import date

import pytest

from barlake.models.anomalies import SIGNALS, learn_baselines
from barlake.queries.catalog import get_all_queries
from barlake.queries.exports import TABLE_SCHEMAS
from tests.support import ASSET, NOW, assert_same_rows, at, make_df, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on tables given as lists of dicts.

    The helper collects the requested columns, or all but the asset key by default.
    """

    def run_query(name, *columns, **tables):
        for table, rows in tables.items():
            make_df(spark, TABLE_SCHEMAS[table], rows).write.parquet(
                f"{tmp_path}/{name}/{table}.parquet"
            )
        result = get_all_queries()[name](spark, f"{tmp_path}/{name}")
        return (
            collect_rows(result, *columns)
            if columns
            else collect_rows(result.drop(*ASSET))
        )

    return run_query


def make_stored_rows(*bars):
    """Build archive rows from ``(ts, close)`` tuples, each with an optional dict of extra columns."""
    return [
        {"row_id": n, "ts": ts and at(ts), "close": close, **dict(*extra_columns)}
        for n, (ts, close, *extra_columns) in enumerate(bars)
    ]


def make_delivered_records(*records):
    """Build incoming records from ``(batch_seq, date_text, close)`` tuples.

    Each tuple may end with a dict of extra columns.
    """
    return [
        {
            "batch_seq": batch_seq,
            "pos": n,
            "date_text": date_text,
            "close": close,
            **dict(*extra_columns),
        }
        for n, (batch_seq, date_text, close, *extra_columns) in enumerate(records)
    ]


def test_asof_join_uses_close_of_latest_completed_bar(run):
    bars = make_stored_rows(
        ("2023-06-01 00:00", 4.0),
        ("2024-01-01 10:00", 9.0),
        ("2024-01-01 10:00", 10.0),
        ("2024-01-01 10:05", -1.0),
    )
    trade_times = [
        "2023-06-01 00:00:59",
        "2024-01-01 10:00:59",
        "2024-01-01 10:01",
        "2024-01-03 00:00",
    ]
    trades = [
        {"trade_id": n, "ts": at(ts), "price": 20.0} for n, ts in enumerate(trade_times)
    ]
    trades[-1]["price"] = None
    assert run("trades_asof_bars", archive_bars=bars, trade_ticks=trades * 2) == [
        (0, None, None, None),
        (1, at("2023-06-01 00:00"), 4.0, 5.0),
        (2, at("2024-01-01 10:00"), 10.0, 2.0),
        (3, at("2024-01-01 10:00"), 10.0, None),
    ]


def test_gap_detection_spans_month_boundaries_and_truncates_to_minute(run):
    times = [
        "2024-02-28 23:57",
        "2024-02-28 23:58:30",
        "2024-03-01 00:01",
        "2024-03-01 00:03",
    ]
    times.append(None)
    assert run(
        "bar_gaps", archive_bars=make_stored_rows(*((ts, None) for ts in times * 2))
    ) == [
        (at("2024-02-28 23:59"), at("2024-03-01 00:00"), 1442),
        (at("2024-03-01 00:02"), at("2024-03-01 00:02"), 1),
    ]


def test_coverage_counts_distinct_bars_on_the_requested_days(run):
    times = [
        "2024-03-01 00:00",
        "2024-03-01 00:00",
        "2024-03-01 23:59",
        "2024-03-04 12:00",
    ]
    requests = [
        {"request_id": 1, "start_date": "2024-3-1"},
        {"request_id": 2, "start_date": "2024-03-04", "specific_date": "2024-03-01"},
        {"request_id": 3, "start_date": "2025-01-01"},
        {"request_id": 4, "specific_date": "2024-03-01", "exchange": None},
        {"request_id": 5, "start_date": "2024-02-30"},
    ]
    bars = make_stored_rows(*((ts, 1.0) for ts in times))
    assert run("request_coverage", archive_bars=bars, fetch_requests=requests) == [
        (1, 10, 2, 3, at(times[0]), at(times[3])),
        (2, 1, 1, 2, at(times[0]), at(times[2])),
        (3, 0, 0, 0, None, None),
        (4, 1, 0, 0, None, None),
    ]


def test_request_window_distinguishes_invalid_date_from_open_bound(run):
    requests = [
        {"request_id": 1, "start_date": "", "end_date": "2024-1-2"},
        {"request_id": 2, "start_date": "2024-02-30", "end_date": "soon"},
        {"request_id": 3, "start_date": "soon", "specific_date": "2024-01-05"},
    ]
    assert run("resolve_request_window", fetch_requests=requests) == [
        (1, None, date(2024, 1, 2), None),
        (2, None, None, "2024-02-30"),
        (3, date(2024, 1, 5), date(2024, 1, 5), None),
    ]


def test_returns_require_consecutive_days_or_minutes(run):
    bars = make_stored_rows(
        ("2024-01-01 23:59", 1.0),
        ("2024-01-02 00:00", 2.0),
        ("2024-01-02 00:01", 4.0),
        ("2024-01-02 00:03", 8.0),
        ("2024-01-02 00:04", 0.0),
        ("2024-01-04 00:00", 5.0),
    )
    expected = [
        (date(2024, 1, 1), 1.0, None, 0, None),
        (date(2024, 1, 2), 8.0, math.log(8), 2, math.sqrt(2) * math.log(2)),
        (date(2024, 1, 4), 5.0, None, 0, None),
    ]
    assert_same_rows(run("daily_returns", archive_bars=bars), expected)


def test_daily_bar_is_recomputed_after_high_is_corrected(run):
    bars = make_stored_rows(
        ("2024-01-01 00:00", 1.0, {"high": 99.0, "volume": 50.0}),
        ("2024-01-01 00:01", 2.0, {"high": 3.0, "volume": 1.0}),
        ("2024-01-02 00:00", 7.0),
    )
    records = make_delivered_records(
        (2, "2024-01-01T01:00:00+01:00", 1.0, {"high": 4.0, "volume": 2.0}),
        (1, "2024-01-01T00:00:00Z", 1.0, {"high": 88.0}),
        (1, "2024-03-01T00:00:00Z", 6.0),
    )
    assert run("refresh_daily_bars", archive_bars=bars, incoming_bars=records) == [
        (date(2024, 1, 1), None, 4.0, None, 2.0, 3.0, 2, True),
        (date(2024, 1, 2), None, None, None, 7.0, None, 1, False),
        (date(2024, 3, 1), None, None, None, 6.0, None, 1, True),
    ]


def test_change_feed_excludes_unchanged_rows(run):
    bars = make_stored_rows(
        ("2024-01-01", 1.0), ("2024-01-02", 2.0, {"open": 2.0, "volume": 3.0})
    )
    records = make_delivered_records(
        (1, "2024-01-01 00:00:00", 9.0),
        (2, "2024-01-01 00:00:00", 1.0),
        (1, "2024-01-02 00:00:00", 2.5, {"open": 2.0}),
        (1, "2024-01-03 00:00:00", None),
    )
    assert run("merge_change_feed", archive_bars=bars, incoming_bars=records) == [
        (at("2024-01-02"), "update", "close,volume", 2.0, 2.5),
        (at("2024-01-03"), "insert", None, None, None),
    ]


def test_upsert_fully_replaces_matched_ledger_rows(run):
    existing = {
        "year": 2024,
        "records_count": 7,
        "uploaded": True,
        "upload_attempts": 2,
    }
    ledger = [{**existing, "month": month, "upload_error": "once"} for month in (1, 2)]
    february = "2024-02-01 00:00:00"
    march = "2024-03-01 00:00:00"
    records = make_delivered_records(
        *[(1, february, 1.0)] * 3, *[(2, february, 1.0)] * 2, (1, march, 1.0)
    )
    columns = "month action records_count uploaded upload_attempts upload_error created_at".split()
    tables = {"collection_progress": ledger, "incoming_bars": records * 2}
    assert run("upsert_progress", *columns, **tables) == [
        (1, "kept", 7, True, 2, "once", None),
        (2, "replaced", 2, False, 0, None, NOW),
        (3, "inserted", 1, False, 0, None, NOW),
    ]


@pytest.mark.parametrize("command, flag", [("deactivate", False), ("reactivate", True)])
def test_command_updates_registered_assets_without_inserting(run, command, flag):
    initial_flags = {
        "already": flag,
        "changed": not flag,
        "other": not flag,
        "unknown flag": None,
    }
    registry = [
        {"ticker": ticker, "is_active": active}
        for ticker, active in initial_flags.items()
    ]
    target_tickers = [
        "already",
        "changed",
        "changed",
        "unknown flag",
        "absent",
        "Other",
    ]
    commands = [{"ticker": ticker, "command": command} for ticker in target_tickers]
    tables = {"monitored_assets": registry, "asset_commands": commands}
    assert run(f"{command}_assets", "ticker", "is_active", "matched", **tables) == [
        ("already", flag, True),
        ("changed", flag, True),
        ("other", not flag, False),
        ("unknown flag", flag, True),
    ]


def test_consolidation_weights_by_volume_and_breaks_ties_by_exchange_name(run):
    quotes = [("b", 10.0, 1.0), ("a", 10.0, 1.0), ("c", 16.0, 4.0), ("d", 99.0, 0.0)]
    bars = make_stored_rows(
        *(("2024-01-01", p, {"exchange": e, "volume": v}) for e, p, v in quotes)
    )
    expected = (at("2024-01-01"), 3, 6.0, 14.0, 10.0, 16.0, "a", "c")
    assert run("consolidate_exchanges", archive_bars=bars) == [expected]


def test_top_movers_ranks_gainers_and_losers_and_excludes_unchanged(run):
    closes = {"up": 8.0, "also up": 8.0, "flat": 4.0, "down": 1.0}
    first_bars = [("2024-01-01 00:00", 4.0, {"ticker": ticker}) for ticker in closes]
    last_bars = [
        ("2024-01-01 23:59", close, {"ticker": ticker})
        for ticker, close in closes.items()
    ]
    columns = "side", "place", "ticker", "ratio"
    assert run(
        "top_movers", *columns, archive_bars=make_stored_rows(*first_bars, *last_bars)
    ) == [
        ("gainer", 1, "also up", 2.0),
        ("gainer", 2, "up", 2.0),
        ("loser", 1, "down", 0.25),
    ]


def test_baseline_shifts_gradually_from_prior_as_sample_size_grows(spark):
    rows = [
        (str(n), "North", *[0.01] * len(SIGNALS)) for n in (4, 8, 24) for _ in range(n)
    ]
    baselines = learn_baselines(spark.createDataFrame(rows, [*ASSET, *SIGNALS]))
    expected = [("4", 0.002, 0.0084), ("8", 0.005, 0.006), ("24", 0.009, 0.0028)]
    assert_same_rows(collect_rows(baselines, "ticker", "usual_return.*"), expected)
