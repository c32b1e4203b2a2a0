"""Pairwise correlation of a ticker's minute returns across exchanges."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.analytics.series import minute_returns
from barlake.schemas import ASSET_KEY
from barlake.session import repartition_work, materialize

EXCHANGES_PER_TILE = 32

_PAIR_KEY = ["ticker", "exchange_a", "exchange_b"]
_MOMENTS_SCHEMA = """
    ticker string, exchange_a string, exchange_b string, n bigint, ab double,
    mean_a double, aa double, min_a double, max_a double,
    mean_b double, bb double, min_b double, max_b double"""


def exchange_correlations(
    bars: DataFrame, min_shared_returns: int = 10, tile_size: int = EXCHANGES_PER_TILE
) -> DataFrame:
    """Correlate each pair of a ticker's exchanges over the minutes where both have a return.

    To avoid materializing a row per pair and minute, each task pivots one month of two exchange
    tiles into a matrix and emits one row of moments per pair. Spark then merges the months.
    """
    returns_with_month = minute_returns(bars).withColumn(
        "month", F.trunc("day", "month")
    )
    returns = materialize(
        returns_with_month.select(*ASSET_KEY, "month", "ts", "minute_return").dropna()
    )
    group_keys = ["ticker", "month", "tile_a", "tile_b"]
    tiled = returns.join(_assign_tiles(returns, tile_size), [*ASSET_KEY, "month"])
    moments = (
        repartition_work(tiled, *group_keys)
        .groupBy(*group_keys)
        .applyInPandas(_tile_moments, _MOMENTS_SCHEMA)
    )
    return _merge_monthly_moments(moments).where(
        F.col("shared_returns") >= min_shared_returns
    )


def _assign_tiles(returns: DataFrame, tile_size: int) -> DataFrame:
    """Index each ticker-month's exchanges in name order and emit a row per exchange and tile pair."""
    ticker_month_window = Window.partitionBy("ticker", "month")
    exchange_index = F.col("seat")
    exchange_count = F.col("seats")
    exchanges = returns.select(*ASSET_KEY, "month").distinct()
    exchanges = exchanges.withColumns(
        {
            "seat": F.row_number().over(ticker_month_window.orderBy("exchange")) - 1,
            "seats": F.count("*").over(ticker_month_window),
        }
    )
    tile = F.floor(exchange_index / tile_size)
    other_tile = F.col("other")
    all_tiles = F.sequence(F.lit(0), F.floor((exchange_count - 1) / tile_size))
    return (
        exchanges.where(exchange_count > 1)
        .withColumn("other", F.explode(all_tiles))
        .select(
            *ASSET_KEY,
            "month",
            exchange_index,
            tile.alias("tile"),
            F.least(tile, other_tile).alias("tile_a"),
            F.greatest(tile, other_tile).alias("tile_b"),
        )
    )


def _tile_moments(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    ticker, _, tile_a, tile_b = key
    _, first_indices, col_indices = np.unique(
        rows["seat"], return_index=True, return_inverse=True
    )
    exchanges = rows["exchange"].to_numpy()[first_indices]
    tiles = rows["tile"].to_numpy()[first_indices]
    row_indices, distinct_times = pd.factorize(rows["ts"])
    matrix = np.full((len(distinct_times), len(exchanges)), np.nan)
    matrix[row_indices, col_indices] = rows["minute_return"]
    has_return = ~np.isnan(matrix)
    pair_moments = []
    for col_index in np.flatnonzero(tiles == tile_a):
        row_mask = has_return[:, col_index]
        pair_mask = (
            (tiles == tile_b)
            & (np.arange(len(exchanges)) > col_index)
            & has_return[row_mask].any(axis=0)
        )
        if pair_mask.any():
            b = matrix[row_mask][:, pair_mask]
            a = np.where(np.isnan(b), np.nan, matrix[row_mask, col_index][:, None])
            pair_key = {
                "ticker": ticker,
                "exchange_a": exchanges[col_index],
                "exchange_b": exchanges[pair_mask],
            }
            pair_moments.append(pd.DataFrame(pair_key | _column_moments(a, b)))
    return pd.concat(pair_moments) if pair_moments else pd.DataFrame()


def _column_moments(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the central moments of paired columns. Both arrays must have the same NaN mask."""
    moments = {"n": (~np.isnan(a)).sum(axis=0)}
    centred = []
    for side, values in (("a", a), ("b", b)):
        mean = np.nanmean(values, axis=0)
        centred.append(values - mean)
        moments |= {
            f"mean_{side}": mean,
            side * 2: np.nansum(centred[-1] ** 2, axis=0),
            f"min_{side}": np.nanmin(values, axis=0),
            f"max_{side}": np.nanmax(values, axis=0),
        }
    return moments | {"ab": np.nansum(centred[0] * centred[1], axis=0)}


def _merge_monthly_moments(moments: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy(*_PAIR_KEY)
    n = F.col("n")

    def compute_mean_shift(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def merge_comoments(left: str, right: str) -> Column:
        return F.sum(
            F.col(left + right) + n * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        )

    both_have_variance = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    denominator = F.sqrt(merge_comoments("a", "a") * merge_comoments("b", "b"))
    correlation = F.when(
        both_have_variance, F.try_divide(merge_comoments("a", "b"), denominator)
    )
    with_shifts = moments.withColumns(
        {"shift_a": compute_mean_shift("a"), "shift_b": compute_mean_shift("b")}
    )
    return with_shifts.groupBy(*_PAIR_KEY).agg(
        F.sum(n).alias("shared_returns"), correlation.alias("correlation")
    )
