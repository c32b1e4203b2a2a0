"""Anomaly scoring of bars against per-asset baselines."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlake.analytics.windows import Columns, with_trailing_window
from barlake.functions.times import MICROS_PER_MINUTE
from barlake.models.trained import TrainingResult, save_report
from barlake.operators.skew import lookup_join
from barlake.schemas import AMOUNT_COLUMNS, ASSET_KEY, BAR_KEY, PRICE_COLUMNS
from barlake.session import materialize
from barlake.sources.tables import write_table

# Minimum spread for each signal. Without this floor, the first price change in a previously flat
# market would get an infinite score.
SIGNALS = {"return": 0.002, "range": 0.002, "volume": 0.5, "other_exchanges": 0.005}

RECENT_MINUTES = 15

# Number of observations at which an asset's own quartiles and the prior have equal weight. The
# prior spread is the signal's floor multiplied by PRIOR_FLOOR_FACTOR.
PRIOR_OBSERVATIONS = 8
PRIOR_FLOOR_FACTOR = 5

# Score for a bar with impossible values, regardless of the asset's history.
IMPOSSIBLE_SCORE = 1000.0

_IQR_PER_STDDEV = 1.349


def bar_signals(bars: DataFrame) -> DataFrame:
    """Compute each bar's log-scale ``SIGNALS`` and its ``impossible`` flag.

    ``return`` is relative to the median of recent closes, so a spike does not also flag the bars
    that follow it. ``other_exchanges`` is the deviation from the mean log close on other exchanges.
    """
    log_close = F.col("level")
    recent_log_closes = F.col("recent")

    def collect_recent_closes(time_window: WindowSpec) -> Columns:
        lookback = time_window.rangeBetween(-RECENT_MINUTES * MICROS_PER_MINUTE, -1)
        return {"recent": F.sort_array(F.collect_list(log_close).over(lookback))}

    min_price = F.least(*PRICE_COLUMNS)
    max_price = F.greatest(*PRICE_COLUMNS)
    is_impossible = F.greatest(
        *map(F.isnull, PRICE_COLUMNS),
        min_price <= 0,
        F.col("low") > min_price,
        F.col("high") < max_price,
        F.least(*AMOUNT_COLUMNS) < 0,
    )
    bar_features = bars.select(
        *BAR_KEY,
        F.log("close").alias("level"),
        (F.log(max_price) - F.log(min_price)).alias("range"),
        F.when(F.col("volume") >= 0, F.log1p("volume")).alias("volume"),
        is_impossible.alias("impossible"),
    )
    cross_exchange_totals = (
        bar_features.groupBy("ticker", "ts")
        .agg(F.count(log_close).alias("quotes"), F.sum(log_close).alias("levels"))
        .filter(F.col("quotes") > 1)
    )
    median = F.get(recent_log_closes, F.shiftright(F.size(recent_log_closes), 1))
    other_exchanges_mean = (F.col("levels") - log_close) / (F.col("quotes") - 1)
    return (
        with_trailing_window(bar_features, RECENT_MINUTES, collect_recent_closes)
        .withColumn("return", log_close - median)
        .join(cross_exchange_totals, ["ticker", "ts"], "left")
        .withColumn("other_exchanges", log_close - other_exchanges_mean)
        .select(*BAR_KEY, *SIGNALS, "impossible")
    )


def learn_baselines(
    signals: DataFrame, prior_observations: float = PRIOR_OBSERVATIONS
) -> DataFrame:
    """Estimate an outlier-robust ``centre`` and ``spread`` per asset and signal from quartiles.

    Both are shrunk toward the prior, whose weight decays smoothly as observations accumulate.
    """

    def estimate_baseline(name: str, floor: float) -> Column:
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75], 200)
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(floor)
        )
        weight = F.count(name) ** 2 / (F.count(name) ** 2 + prior_observations**2)
        # Price signals have a prior centre of zero. Volume has no prior centre.
        centre = quartiles[1] if name == "volume" else weight * quartiles[1]
        return F.struct(
            centre.alias("centre"),
            (weight * spread + (1 - weight) * floor * PRIOR_FLOOR_FACTOR).alias(
                "spread"
            ),
        ).alias(f"usual_{name}")

    return signals.groupBy(*ASSET_KEY).agg(
        *(estimate_baseline(*signal) for signal in SIGNALS.items())
    )


def score_signals(
    signals: DataFrame, baselines: DataFrame, threshold: float = 10.0
) -> DataFrame:
    """Score each bar by its largest absolute robust z-score and report the signal responsible."""
    deviations = {
        name: (F.col(name) - F.col(f"usual_{name}.centre"))
        / F.col(f"usual_{name}.spread")
        for name in SIGNALS
    }
    magnitudes = {name: F.abs(f"{name}_deviation") for name in SIGNALS}
    magnitudes["impossible_values"] = F.when(F.col("impossible"), IMPOSSIBLE_SCORE)
    score = F.col("score")
    cause = F.coalesce(
        *(F.when(magnitude == score, name) for name, magnitude in magnitudes.items())
    )
    return (
        lookup_join(signals, baselines, ASSET_KEY, ["ts"], "left")
        .withColumns({f"{name}_deviation": value for name, value in deviations.items()})
        .withColumn("score", F.greatest(F.lit(0.0), *magnitudes.values()))
        .select(
            *BAR_KEY,
            score,
            (score >= threshold).alias("is_anomaly"),
            cause.alias("main_cause"),
            *(f"{name}_deviation" for name in SIGNALS),
        )
    )


def score_anomalies(
    bars: DataFrame, model_dir: str, threshold: float = 10.0
) -> TrainingResult:
    """Fit and save per-asset baselines, then score every bar against them.

    The report counts anomalies by main cause.
    """
    signals = materialize(bar_signals(bars))
    baselines = write_table(learn_baselines(signals), f"{model_dir}/baselines")
    scored = score_signals(signals, baselines, threshold)
    report = (
        scored.filter("is_anomaly")
        .groupBy("main_cause")
        .agg(F.count("*").alias("anomalies"))
    )
    return save_report(scored, report, model_dir)
