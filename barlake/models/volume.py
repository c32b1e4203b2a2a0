"""Per-minute volume forecasts from earlier bars, used as a baseline for thin or broken feeds."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlake.analytics.windows import Columns, with_trailing_window, lag_one_minute
from barlake.functions.times import MICROS_PER_MINUTE, utc_literal
from barlake.models.trained import TrainingResult, linear_score, save_report
from barlake.schemas import BAR_KEY
from barlake.session import materialize

MEAN_SPANS_MINUTES = (3, 10, 60)

FEATURES = ["previous", *(f"mean_{span}" for span in MEAN_SPANS_MINUTES)]


def volume_examples(bars: DataFrame) -> DataFrame:
    """Compute ``actual`` log volume and ``FEATURES`` for bars that have a bar one minute earlier.

    Features use only bars with an earlier timestamp.
    """

    def build_lag_features(time_window: WindowSpec) -> Columns:
        features = {"previous": lag_one_minute("actual", time_window)}
        for span in MEAN_SPANS_MINUTES:
            lookback = time_window.rangeBetween(-span * MICROS_PER_MINUTE, -1)
            features[f"mean_{span}"] = F.avg("actual").over(lookback)
        return features

    log_volumes = bars.filter(F.col("volume") >= 0).select(
        *BAR_KEY, F.log1p("volume").alias("actual")
    )
    examples = with_trailing_window(
        log_volumes, max(MEAN_SPANS_MINUTES), build_lag_features
    )
    return examples.dropna(subset="previous").drop("day")


def predict_volume(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Predict log volume, falling back to the previous minute's value if there is no model."""
    predicted = linear_score(model, FEATURES) if model else F.col("previous")
    return examples.select(*BAR_KEY, "actual", "previous", predicted.alias("predicted"))


def forecast_volume(
    bars: DataFrame, train_until: datetime, model_dir: str
) -> TrainingResult:
    """Fit and save a linear regression on examples before ``train_until``, and forecast the rest.

    The report compares the model's RMSE with a naive baseline that repeats the previous minute.
    """
    examples = materialize(volume_examples(bars))
    is_training = F.col("ts") < utc_literal(train_until)
    features = array_to_vector(F.array(FEATURES)).alias("features")
    train_df = examples.filter(is_training).select("actual", features)
    model = None
    if not train_df.isEmpty():
        model = LinearRegression(labelCol="actual", regParam=1e-4, solver="normal").fit(
            train_df
        )
        model.save(f"{model_dir}/model")
    forecasts = predict_volume(examples.filter(~is_training), model)
    report = forecasts.agg(
        F.count("*").alias("examples"),
        _root_mean_squared_error("predicted").alias("model_rmse"),
        _root_mean_squared_error("previous").alias("baseline_rmse"),
    )
    return save_report(forecasts, report, model_dir)


def _root_mean_squared_error(prediction_col: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual"), 2)))
