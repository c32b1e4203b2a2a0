"""Prediction of which newly delivered bars will be revised, used to prioritize refetches."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.times import utc_literal, whole_units_between
from barlake.models.trained import TrainingResult, linear_score, save_report
from barlake.schemas import BAR_KEY, DELIVERY_ORDER, MEASURE_COLUMNS
from barlake.session import materialize

# A bar's age on arrival is the strongest predictor. Each cap acts as a knot, letting a linear
# model fit a piecewise-linear effect of log age.
AGE_CAPS_MINUTES = (4, 16, 64, 1440)

FEATURES = [
    *(f"age_to_{cap}" for cap in AGE_CAPS_MINUTES),
    "has_null",
    "bad_range",
    "log_trades",
]


def _features(record: Column) -> dict[str, Column]:
    age_seconds = whole_units_between(
        F.col("ts"), record["received_at"], timedelta(seconds=1)
    )
    age_features = {
        f"age_to_{cap}": F.log1p(
            F.least(F.greatest(age_seconds, F.lit(0)), F.lit(cap * 60))
        )
        for cap in AGE_CAPS_MINUTES
    }
    return {
        **age_features,
        "has_null": F.greatest(
            *(record[name].isNull() for name in MEASURE_COLUMNS)
        ).cast("double"),
        "bad_range": (record["high"] < record["low"]).eqNullSafe(True).cast("double"),
        "log_trades": F.log1p(F.greatest(record["trades_done"], F.lit(0))),
    }


def revision_examples(records: DataFrame) -> DataFrame:
    """Build one example per bar, with ``FEATURES`` from its first timestamped record only.

    The ``revised`` label is true if the bar's last record differs from its first, and null if the
    bar has only one record.
    """
    record = F.struct(*DELIVERY_ORDER, "received_at", *MEASURE_COLUMNS)
    first, last = F.col("first"), F.col("last")

    def any_changed(columns: list[str]) -> Column:
        return ~F.least(*(first[name].eqNullSafe(last[name]) for name in columns))

    first_and_last = records.groupBy(*BAR_KEY).agg(
        F.min(record).alias("first"), F.max(record).alias("last")
    )
    is_revised = F.when(any_changed(DELIVERY_ORDER), any_changed(MEASURE_COLUMNS))
    return first_and_last.withColumns({"revised": is_revised, **_features(first)}).drop(
        "first", "last"
    )


def score_revisions(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return each example's revision probability as ``score``, or 0.5 if there is no model."""
    score = 1 / (1 + F.exp(-linear_score(model, FEATURES))) if model else F.lit(0.5)
    return examples.select(*BAR_KEY, "revised", score.alias("score"))


def predict_revisions(
    records: DataFrame, train_until: datetime, model_dir: str
) -> TrainingResult:
    """Fit and save a logistic regression on redelivered bars before ``train_until``.

    The remaining redelivered bars are scored, and the report gives their area under the ROC curve.
    """
    examples = materialize(revision_examples(records).dropna(subset="revised"))
    is_training = F.col("ts") < utc_literal(train_until)
    label = F.col("revised").cast("double")
    train_df = examples.filter(is_training).select(
        label.alias("label"), array_to_vector(F.array(FEATURES)).alias("features")
    )
    model = None
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(train_df)
        model.save(f"{model_dir}/model")
    scored = score_revisions(examples.filter(~is_training), model)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(scored.withColumn("label", label))
    report = scored.agg(
        F.count("*").alias("examples"),
        F.count_if("revised").alias("revised"),
        F.when(F.min("revised") < F.max("revised"), auc).alias("area_under_roc"),
    )
    return save_report(scored, report, model_dir)
