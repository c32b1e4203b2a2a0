"""Single-pass approximate aggregations over timestamped records, using mergeable sketches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import month_label
from barlake.functions.times import day_of, whole_units_between
from barlake.operators.subtotals import expand_subtotal_levels

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def approx_distinct_bars(records: DataFrame) -> DataFrame:
    """Estimate the distinct bar count per exchange and month, per exchange, and overall.

    Each bar belongs to exactly one month and exchange, so the subtotals are plain sums.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("ticker", "ts"), SKETCH_BITS)
    monthly_counts = (
        records.groupBy("exchange", F.trunc(day_of("ts"), "month").alias("month"))
        .agg(F.count("*").alias("rows"), F.hll_sketch_estimate(sketch).alias("bars"))
        .withColumn("bar_month", month_label(F.col("month")))
    )
    by_level = expand_subtotal_levels(monthly_counts, "bar_month").groupBy(
        "level", "exchange", "bar_month"
    )
    return by_level.agg(
        F.sum("rows").alias("raw_rows"), F.sum("bars").alias("estimated_bars")
    )


def approx_arrival_lag(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-exchange percentiles of the lag between event time and arrival time."""
    lag_seconds = whole_units_between(
        F.col("ts"), F.col("received_at"), timedelta(seconds=1)
    )
    lag_percentiles = F.percentile_approx(
        lag_seconds, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    exchange_stats = records.groupBy("exchange").agg(
        F.count("*").alias("arrivals"), lag_percentiles.alias("lags")
    )
    exploded_lags = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "lags"))
    return exchange_stats.select(
        "exchange", "arrivals", exploded_lags.alias("percentile", "lag_seconds")
    ).select("exchange", "percentile", "arrivals", "lag_seconds")
