"""Queries that train a model on the export, save it, and use it to score the export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.models import anomalies, liquidity, revisions, volume
from barlake.queries.exports import LakeExport
from barlake.session import new_scratch_path

TRAIN_UNTIL = datetime(2024, 2, 1)


def forecast_volume(
    spark: SparkSession, folder: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Forecast per-minute log volume after the training cutoff, with actual and previous values."""
    model_path = new_scratch_path(spark, "volume-model")
    return volume.forecast_volume(
        LakeExport(spark, folder).stored_bars(), train_until, model_path
    ).scored


def predict_bar_revisions(
    spark: SparkSession, folder: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict each held-out redelivered bar's probability of revision from its first record."""
    records = LakeExport(spark, folder).timed_records()
    model_path = new_scratch_path(spark, "revision-model")
    return revisions.predict_revisions(records, train_until, model_path).scored


def cluster_assets(spark: SparkSession, folder: str, tiers: int = 3) -> DataFrame:
    """Cluster the assets into liquidity tiers by their trading activity."""
    model_path = new_scratch_path(spark, "liquidity-model")
    return liquidity.cluster_assets(
        LakeExport(spark, folder).stored_bars(), model_path, tiers
    ).scored


def score_bar_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each stored bar from its return, range, volume and price level."""
    model_path = new_scratch_path(spark, "anomaly-model")
    return anomalies.score_anomalies(
        LakeExport(spark, folder).stored_bars(), model_path
    ).scored
