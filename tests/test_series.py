"""Test indicators against plain Python loops on series long and dense enough to cross all bucket boundaries."""

import math
import random
import statistics
from datetime import timedelta

import pytest

from barlake import schemas
from barlake.analytics import correlations, coverage, currencies, quality, resample
from barlake.analytics import series as indicators
from barlake.plans.derived import write_rollups
from barlake.queries.exports import LakeExport
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    make_bar_series,
    collect_values,
)

START = at("2024-01-31 20:00")
STEPS = [timedelta(seconds=7), timedelta(minutes=37), timedelta(hours=31)]


def generate_random_walk(length):
    rng, price = random.Random(length), 100.0
    for _ in range(length):
        price *= math.exp(rng.gauss(0, 0.01))
        yield round(price, 1) * rng.choice([1] * 40 + [10, 0.1])


@pytest.mark.parametrize("step", STEPS, ids=str)
def test_ema_matches_recurrence_relation(spark, step):
    closes = list(generate_random_walk(3000))
    spans = {"quick": 2, "usual": 26, "slow": 500}
    alphas = [2 / (span + 1) for span in spans.values()]
    expected, emas = [], [closes[0]] * len(spans)
    for n, close in enumerate(closes):
        emas = [prev + alpha * (close - prev) for prev, alpha in zip(emas, alphas)]
        expected.append((START + n * step, *emas))
    ema_df = indicators.smoothed_prices(
        make_bar_series(spark, closes, str(START), step), spans
    )
    assert_same_rows(collect_rows(ema_df, "ts", *spans), expected)


def test_ema_stays_accurate_with_truncated_history(spark):
    closes = list(generate_random_walk(6000))
    step = timedelta(minutes=5)
    expected = [closes[0]]
    for close in closes[1:]:
        expected.append(2 / 27 * close + 25 / 27 * expected[-1])
    bars_df = make_bar_series(spark, closes, step=step)
    ema_rows = collect_rows(indicators.smoothed_prices(bars_df), "ts", "ema_slow")
    assert [value for _, value in ema_rows] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("step", STEPS, ids=str)
def test_spike_detection_uses_rolling_median_across_day_boundaries(spark, step):
    closes = list(generate_random_walk(2500))
    expected = []
    for n, close in enumerate(closes):
        window = closes[max(n - 10, 0) : n + 11]
        median = statistics.median(window)
        if not median / 2 <= close <= median * 2:
            expected.append((START + n * step, median, len(window)))
    spikes_df = quality.price_spikes(make_bar_series(spark, closes, str(START), step))
    assert_same_rows(
        collect_rows(spikes_df, "ts", "median_close", "neighbours"), expected
    )


def test_rolling_window_can_exceed_one_day(spark):
    closes = list(generate_random_walk(40))
    bars_df = make_bar_series(spark, closes, step=timedelta(hours=10))
    rolling_rows = collect_rows(
        indicators.rolling_indicators(bars_df, 70 * 60), "ts", "max_close"
    )
    assert [value for _, value in rolling_rows] == [
        max(closes[max(n - 6, 0) : n + 1]) for n in range(40)
    ]


@pytest.mark.parametrize(
    ("closes", "peak", "trough", "recovery"),
    [
        ([4, 8, 8, 2, 7, 8, 2, 9], 1, 3, 5),
        ([1, 2, 3], 0, 0, 1),
        ([5, 9, 6, 3, 8], 1, 3, None),
    ],
)
def test_max_drawdown_spans_day_boundaries(spark, closes, peak, trough, recovery):
    step = timedelta(hours=11)
    drawdown_df = indicators.max_drawdown(
        make_bar_series(spark, closes, str(START), step)
    )
    expected = tuple(
        None if n is None else START + n * step for n in (peak, trough, recovery)
    )
    assert collect_rows(drawdown_df, "peak_ts", "trough_ts", "recovered_ts") == [
        expected
    ]


@pytest.mark.parametrize(("limit", "filled"), [(2, 0), (3, 3)])
def test_gap_is_forward_filled_completely_or_not_at_all(spark, limit, filled):
    bars_df = make_bar_series(spark, [5, 6], "2024-01-31 23:58", timedelta(minutes=4))
    closes = collect_values(
        indicators.fill_short_gaps(bars_df, limit).filter("filled"), "close"
    )
    assert closes == [5.0] * filled


def test_month_is_complete_only_when_ended_with_no_missing_slots(spark):
    hourly_df = make_bar_series(spark, [1] * 29 * 24, "2024-02-01", timedelta(hours=1))
    columns = ["slot_minutes", "missing_slots", "is_complete"]
    ended_df = coverage.month_completeness(hourly_df, at("2024-03-01"))
    assert collect_rows(ended_df, *columns) == [
        (1, 29 * 24 * 59, False),
        (60, 0, True),
        (1440, 0, True),
    ]
    in_progress_df = coverage.month_completeness(hourly_df, at("2024-02-29 23:30"))
    assert not any(collect_values(in_progress_df, "is_complete"))


def test_rollup_widths_need_not_be_multiples_of_each_other(spark, tmp_path):
    rollups_df = write_rollups(
        make_bar_series(spark, range(12)), str(tmp_path / "wider"), (4, 6, 12)
    )
    assert collect_rows(rollups_df, "width_minutes", "close", "bars") == [
        (width, close, width)
        for width in (4, 6, 12)
        for close in range(width - 1, 12, width)
    ]


def test_resample_breaks_timestamp_ties_by_trade_id_at_custom_width(spark):
    trades = [
        (2, "00:00:00", 2.0),
        (1, "00:00:00", 1.0),
        (0, "00:04:59", 3.0),
        (3, "00:05:00", 9.0),
    ]
    rows = [
        {
            "trade_id": trade_id,
            "ts": at(f"2024-01-01 {time}"),
            "price": price,
            "quantity": 2.0,
        }
        for trade_id, time, price in trades * 2
    ]
    bars_df = resample.resample_trades(
        make_df(spark, schemas.TRADES, rows), width_minutes=5
    )
    assert collect_rows(bars_df, "open", "close", "volume_notional") == [
        (1.0, 3.0, 12.0),
        (9.0, 9.0, 18.0),
    ]


def test_correlation_is_null_for_constant_returns(spark):
    walk = list(generate_random_walk(20))
    closes = {
        "doubling": [2.0**n for n in range(20)],
        "same": walk,
        "twice": [2 * x for x in walk],
    }
    rows = [
        {
            "exchange": exchange,
            "ts": at("2024-01-31 23:50") + timedelta(minutes=n),
            "close": close,
        }
        for exchange, values in closes.items()
        for n, close in enumerate(values)
    ]
    correlations_df = correlations.exchange_correlations(
        make_df(spark, schemas.BARS, rows), tile_size=1
    )
    assert_same_rows(
        collect_rows(correlations_df.drop("ticker")),
        [
            ("doubling", "same", 19, None),
            ("doubling", "twice", 19, None),
            ("same", "twice", 19, 1.0),
        ],
    )


def test_conversion_rates_use_shortest_path_in_cyclic_graph(spark):
    edges = [(f"C{n:02d}", f"C{(n + 1) % 12:02d}") for n in range(12)] + [("X", "Y")]
    rows = [{"via": a, "currency": b, "worth": 2.0} for a, b in edges]
    rows += [{"via": b, "currency": a, "worth": 0.5} for a, b in edges]
    edges_df = make_df(spark, "currency string, via string, worth double", rows)
    rates = collect_rows(
        currencies.conversion_rates(edges_df, "C00"), "currency", "hops", "rate"
    )
    signed_hops = [n if n <= 6 else n - 12 for n in range(12)]
    assert rates == [
        (f"C{n:02d}", abs(hops), 2.0**hops) for n, hops in enumerate(signed_hops)
    ]


def test_key_summary_is_under_a_tenth_of_archive_size(spark, data_dir, tmp_path):
    export_dir = data_dir / "sf0.1"
    summary_df = coverage.build_key_summary(
        LakeExport(spark, export_dir)["archive_bars"]
    )
    summary_df.write.parquet(str(tmp_path / "keys"))
    summary_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert summary_bytes < (export_dir / "archive_bars.parquet").stat().st_size / 10
