"""Tests that estimates stay within their error bounds and models beat baselines on held-out rows."""

import bisect
import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from barlake import schemas
from barlake.models import anomalies, liquidity, revisions, volume
from barlake.operators.bars import filter_timestamped_records
from barlake.queries import models, quality
from barlake.queries.exports import LakeExport
from barlake.queries.statements import prepend_shared_ctes
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    records,
    collect_rows,
    run_sql,
)

DISTANT_PAST = at("1900-01-01")


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir):
    return data_dir / "sf0.1" if request.param == "sample" else awkward_dir


@pytest.fixture
def sample(spark, data_dir):
    return LakeExport(spark, data_dir / "sf0.01")


def query_timestamped_rows(export_dir):
    sql = "SELECT ticker, exchange, ts, received_at FROM records WHERE ts IS NOT NULL"
    return run_sql(export_dir, prepend_shared_ctes(sql))[1]


def test_approx_distinct_bars_is_within_five_percent(spark, folder):
    bars_by_group = defaultdict(list)
    for ticker, exchange, ts, _ in query_timestamped_rows(folder):
        for group in (
            ("month", exchange, f"{ts:%Y-%m}"),
            ("exchange", exchange, "all"),
            ("all",) * 3,
        ):
            bars_by_group[group].append((ticker, exchange, ts))
    result = {
        row[:3]: row[3:]
        for row in collect_rows(quality.approx_distinct_bars(spark, folder))
    }
    assert result.keys() == bars_by_group.keys()
    for group, bars in bars_by_group.items():
        assert result[group] == (
            len(bars),
            pytest.approx(len(set(bars)), rel=0.05, abs=2),
        )


def test_approx_arrival_lag_is_within_half_a_percentile(spark, folder):
    lags_by_exchange = defaultdict(list)
    for _, exchange, ts, received_at in query_timestamped_rows(folder):
        lags_by_exchange[exchange].append((received_at - ts) // timedelta(seconds=1))
    result = collect_rows(quality.approx_arrival_lag(spark, folder))
    assert [row[:2] for row in result] == [
        (name, p) for name in sorted(lags_by_exchange) for p in (50, 90, 99)
    ]
    for exchange, percentile, arrival_count, lag in result:
        sorted_lags = sorted(lags_by_exchange[exchange])
        assert arrival_count == len(sorted_lags) and lag in sorted_lags
        assert (
            bisect.bisect_left(sorted_lags, lag)
            <= (percentile + 0.5) / 100 * arrival_count + 1
        )
        assert (
            bisect.bisect_right(sorted_lags, lag)
            >= (percentile - 0.5) / 100 * arrival_count - 1
        )


def test_volume_model_beats_previous_minute_baseline_and_reloads(sample, tmp_path):
    result = volume.forecast_volume(
        sample.stored_bars(), models.TRAIN_UNTIL, str(tmp_path)
    )
    actual, previous, predicted = np.array(
        collect_rows(result.scored.drop(*schemas.BAR_KEY))
    ).T
    rmses = [
        math.sqrt(np.mean((forecast - actual) ** 2))
        for forecast in (predicted, previous)
    ]
    assert len(actual) > 1000 and rmses[0] <= 0.95 * rmses[1]
    assert_same_rows(collect_rows(result.report), [(len(actual), *rmses)])

    holdout_df = volume.volume_examples(sample.stored_bars()).filter(
        "ts >= '2024-02-01'"
    )
    rescored_df = volume.predict_volume(
        holdout_df, LinearRegressionModel.load(f"{tmp_path}/model")
    )
    assert_same_rows(collect_rows(rescored_df), collect_rows(result.scored))


def test_volume_forecast_covers_every_holdout_example(spark, awkward_dir):
    forecasts_df = models.forecast_volume(spark, awkward_dir)
    sql = """
        SELECT ticker, exchange, b.ts, ln(1 + b.volume) AS actual, ln(1 + a.volume) AS previous
        FROM stored_bars b JOIN stored_bars a USING (ticker, exchange)
        WHERE a.ts = b.ts - INTERVAL 1 MINUTE AND a.volume >= 0 AND b.volume >= 0
          AND b.ts >= DATE '2024-02-01'"""
    assert assert_matches_sql(
        forecasts_df.drop("predicted"), awkward_dir, prepend_shared_ctes(sql)
    )
    assert all(
        math.isfinite(value) for (value,) in collect_rows(forecasts_df, "predicted")
    )


def test_volume_features_do_not_leak_current_or_future_bars(spark, tmp_path):
    def make_bars_df(*volumes):
        rows = [
            {"ts": at(f"2024-03-01 00:0{n}"), "volume": value}
            for n, value in enumerate(volumes)
        ]
        return make_df(spark, schemas.BARS, rows)

    def collect_features(*volumes):
        return collect_rows(
            volume.volume_examples(make_bars_df(*volumes)), "ts", *volume.FEATURES
        )

    assert (
        collect_features(1.0, 2.0, 3.0, 4.0)[:2]
        == collect_features(1.0, 2.0, 300.0, 400.0)[:2]
    )
    fallback_df = volume.forecast_volume(
        make_bars_df(1.0, 2.0), DISTANT_PAST, str(tmp_path)
    ).scored
    assert collect_rows(fallback_df, "predicted") == [(math.log(2),)]


def test_revision_model_meets_auc_threshold_and_reloads(sample, tmp_path):
    result = revisions.predict_revisions(
        sample.timed_records(), models.TRAIN_UNTIL, str(tmp_path)
    )
    revised, scores = map(
        np.array, zip(*collect_rows(result.scored, "revised", "score"))
    )
    auc = np.mean(np.sign(scores[revised][:, None] - scores[~revised])) / 2 + 0.5
    assert auc >= 0.7 and 0 <= scores.min() and scores.max() <= 1
    assert collect_rows(result.report) == [
        (len(scores), revised.sum(), pytest.approx(auc, abs=0.01))
    ]
    assert LogisticRegressionModel.load(f"{tmp_path}/model").numFeatures == len(
        revisions.FEATURES
    )


def test_every_redelivered_holdout_bar_is_labelled(spark, awkward_dir):
    sql = """
        SELECT ticker, exchange, ts,
               first(measures ORDER BY batch_seq, pos)
                   IS DISTINCT FROM last(measures ORDER BY batch_seq, pos) AS revised
        FROM (SELECT *, (open, high, low, close, volume, volume_notional, trades_done) AS measures
              FROM accepted WHERE ts >= DATE '2024-02-01')
        GROUP BY ALL HAVING count(*) > 1"""
    scored_df = models.predict_bar_revisions(spark, awkward_dir)
    assert assert_matches_sql(
        scored_df.drop("score"), awkward_dir, prepend_shared_ctes(sql)
    )
    assert all(0 <= score <= 1 for (score,) in collect_rows(scored_df, "score"))


def test_revision_features_use_only_first_record(spark, tmp_path):
    def make_redelivered_df(**overrides):
        first_record = {"date_text": "2024-03-01T00:00:00Z", "trades_done": 3}
        return filter_timestamped_records(
            records(spark, first_record, {**first_record, **overrides})
        )

    unchanged_df = make_redelivered_df()
    revised_df = make_redelivered_df(trades_done=9, received_at=at("2025-01-01"))
    assert collect_rows(
        revisions.revision_examples(unchanged_df), *revisions.FEATURES
    ) == collect_rows(revisions.revision_examples(revised_df), *revisions.FEATURES)
    fallback_df = revisions.predict_revisions(
        revised_df, DISTANT_PAST, str(tmp_path)
    ).scored
    assert collect_rows(fallback_df, "revised", "score") == [(True, 0.5)]


def test_liquidity_tiers_are_compact_ordered_and_independent_of_row_order(
    spark, data_dir, tmp_path
):
    bars_df = LakeExport(spark, data_dir / "sf0.1").stored_bars()
    result = liquidity.cluster_assets(bars_df, str(tmp_path / "first"))
    scored_rows = np.array(collect_rows(result.scored, "tier", "activity", "turnover"))
    tiers, points = scored_rows[:, 0].astype(int) - 1, scored_rows[:, 1:]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[tiers == tier].mean(axis=0) for tier in range(3)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert centroids[0, 0] > centroids[1, 0] > centroids[2, 0]
    assert np.mean(squared_distances.argmin(axis=1) == tiers) >= 0.95
    assert (
        squared_distances[np.arange(len(tiers)), tiers].sum() <= 0.6 * (points**2).sum()
    )
    reported_centroids = [
        centroid for _, centroid in collect_rows(result.report, "tier", "scaled_centre")
    ]
    assert np.allclose(reported_centroids, centroids, atol=0.01)

    shuffled_result = liquidity.cluster_assets(
        bars_df.repartition(5, F.rand(1)), str(tmp_path / "second")
    )
    columns = [*schemas.ASSET_KEY, "tier"]
    assert collect_rows(shuffled_result.scored, *columns) == collect_rows(
        result.scored, *columns
    )


def test_liquidity_features_use_only_bars_with_trades(spark, awkward_dir):
    sql = """
        SELECT ticker, exchange,
               avg(ln(trades_done)) AS activity, avg(ln(volume_notional)) AS turnover
        FROM stored_bars WHERE trades_done > 0 AND volume_notional > 0 GROUP BY ALL"""
    tiers_df = models.cluster_assets(spark, awkward_dir)
    assert assert_matches_sql(
        tiers_df.drop("tier"), awkward_dir, prepend_shared_ctes(sql)
    )


def test_identical_assets_share_one_tier(spark, tmp_path):
    rows = [
        {"ticker": name, "trades_done": 3, "volume_notional": 7.0} for name in "abcd"
    ]
    result = liquidity.cluster_assets(make_df(spark, schemas.BARS, rows), str(tmp_path))
    assert collect_rows(result.scored, "tier") == [(1,)] * 4


def test_detects_injected_anomalies_and_reports_main_cause(spark, tmp_path):
    rng, rows = random.Random(5), {}
    for minute in range(300):
        for exchange in "ABCD":
            close = 100 * math.exp(rng.gauss(0, 0.001))
            rows[exchange, minute] = {
                "ticker": "lone" if exchange == "D" else "shared",
                "exchange": exchange,
                "ts": at("2024-01-31 22:00") + timedelta(minutes=minute),
                **{
                    "open": close,
                    "high": close * 1.001,
                    "low": close * 0.999,
                    "close": close,
                },
                "volume": rng.uniform(50, 150),
            }
    rows["D", 50] |= dict.fromkeys(schemas.PRICE_COLUMNS, 1000.0)
    rows["D", 100] |= {"high": 150.0}
    rows["D", 150] |= {"volume": 1e9}
    rows["D", 200] |= {"low": -1.0}
    for minute in range(250, 300):
        rows["C", minute] |= dict.fromkeys(schemas.PRICE_COLUMNS, 108.0)

    bars_df = make_df(spark, schemas.BARS, rows.values())
    scored_df = anomalies.score_anomalies(bars_df, str(tmp_path)).scored

    assert scored_df.count() == len(rows)
    detected = collect_rows(
        scored_df.filter("is_anomaly"), "exchange", "ts", "main_cause"
    )
    injected_keys = [("C", n) for n in range(250, 300)] + [
        ("D", n) for n in (50, 100, 150, 200)
    ]
    assert [row[:2] for row in detected] == [
        (key[0], rows[key]["ts"]) for key in injected_keys
    ]
    causes = [cause for _, _, cause in detected[-5:]]
    assert causes == [
        "other_exchanges",
        "return",
        "range",
        "volume",
        "impossible_values",
    ]


def test_every_stored_bar_has_finite_anomaly_score(spark, awkward_dir):
    scored_df = models.score_bar_anomalies(spark, awkward_dir)
    sql = prepend_shared_ctes("SELECT ticker, exchange, ts FROM stored_bars")
    assert assert_matches_sql(scored_df.select(*schemas.BAR_KEY), awkward_dir, sql)
    assert all(0 <= score < math.inf for (score,) in collect_rows(scored_df, "score"))
