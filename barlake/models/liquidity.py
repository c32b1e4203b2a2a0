"""Clustering of assets into liquidity tiers, used to set fetch frequencies."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.models.trained import TrainingResult, save_report
from barlake.schemas import ASSET_KEY
from barlake.session import materialize, run_concurrently

FEATURES = ["activity", "turnover"]

ASSETS_PER_TASK = 200_000

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest cost.
SEEDS = (1, 2, 3)

# Floating-point means vary with summation order. Round them so this cannot change an asset's tier.
_ROUNDING_DIGITS = 9


def liquidity_features(bars: DataFrame) -> DataFrame:
    """Compute per-asset mean log trade count (``activity``) and log notional (``turnover``)."""
    traded_bars = bars.filter(
        (F.col("trades_done") > 0) & (F.col("volume_notional") > 0)
    )
    return traded_bars.groupBy(*ASSET_KEY).agg(
        F.avg(F.log("trades_done")).alias("activity"),
        F.avg(F.log("volume_notional")).alias("turnover"),
    )


def cluster_assets(
    bars: DataFrame, model_dir: str, num_tiers: int = 3
) -> TrainingResult:
    """Cluster assets with k-means on standardized features; ``tier`` 1 is the most active.

    The report contains each tier's centroid and the means and standard deviations used for scaling.
    Results are deterministic regardless of input order or partitioning.
    """
    assets = materialize(liquidity_features(bars))
    rounded = [F.round(name, _ROUNDING_DIGITS) for name in FEATURES]
    num_assets, means, stddevs = assets.agg(
        F.count("*"),
        F.array(
            *(F.zeroifnull(F.round(F.avg(col), _ROUNDING_DIGITS)) for col in rounded)
        ),
        F.array(
            *(
                F.zeroifnull(F.round(F.stddev_pop(col), _ROUNDING_DIGITS))
                for col in rounded
            )
        ),
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, mean, stddev in zip(rounded, means, stddevs)
    ]
    centroids = (
        _fit_centres(assets, scaled, num_assets, num_tiers)
        if num_assets
        else [[0.0] * len(FEATURES)]
    )

    distances = [
        F.struct(
            sum(F.pow(x - c, 2) for x, c in zip(scaled, centroid)),
            F.lit(tier).alias("tier"),
        )
        for tier, centroid in enumerate(centroids, start=1)
    ]
    tiered = assets.withColumn("tier", F.array_min(F.array(distances))["tier"])
    report = assets.sparkSession.range(1, len(centroids) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("tier"),
        F.lit(FEATURES).alias("features"),
        F.element_at(F.lit(centroids), F.col("id").cast("int")).alias("scaled_centre"),
        F.lit(means).alias("means"),
        F.lit(stddevs).alias("deviations"),
    )
    return save_report(tiered, report, model_dir)


def _fit_centres(
    assets: DataFrame,
    scaled_features: Sequence[Column],
    num_assets: int,
    num_tiers: int,
) -> list[list[float]]:
    """Fit k-means and return the centroids in descending order of activity.

    Initialization samples each partition, so the input is first partitioned deterministically.
    """
    partitioned = assets.repartition(
        1 + num_assets // ASSETS_PER_TASK, *ASSET_KEY
    ).sortWithinPartitions(*ASSET_KEY)
    points = partitioned.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )
    estimators = [
        KMeans(k=num_tiers, seed=seed, maxIter=100, tol=1e-3) for seed in SEEDS
    ]
    models = run_concurrently(
        assets.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / num_assets, _ROUNDING_DIGITS
        ),
    )
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), reverse=True
    )
