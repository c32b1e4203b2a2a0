"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes.

Each n-gram's feature is multiplied by its log-count ratio between toxic and clean texts (Wang and
Manning, 2012). Counting and fitting are both distributed, and use every labelled document.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.frames import null_to_empty
from barlake.llm.labels import labelled_texts
from barlake.llm.texts import run_starts
from barlake.session import materialize

MAX_FEATURES = 1 << 15

_SHORTEST, _LONGEST = 3, 6
_BUCKET_BITS = 22
_WINDOW_CHARS = 1 << 20
# An n-gram is selected as a feature only if its G-statistic exceeds this value (p < 0.001).
_CHI_SQUARED_THRESHOLD = 10.83


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model: the selected n-gram hash buckets, their weights, and an intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, assuming equal class priors.

        Case and whitespace are normalized. A null or empty text has no n-grams, so its score
        depends only on the intercept.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                sums = np.array([terms.sum() for _, terms in self.terms(texts)])
                yield pa.array(np.exp(-np.logaddexp(0, -sums - self.intercept)))

        return toxicity(null_to_empty(text))

    def terms(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse feature indices and their weighted values.

        A value is the square root of the count per 1,000 characters, smoothed for very short texts.
        """
        bucket_to_feature = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
        is_feature = bucket_to_feature >= 0
        for text in map(_normalized, texts):
            buckets, counts = _count_ngrams(text, among=is_feature)
            features = bucket_to_feature[buckets]
            yield features, self.weights[features] * np.sqrt(
                counts * 1000 / (len(text) + 200)
            )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = MAX_FEATURES,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Train on the texts in ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Selects the ``max_features`` most discriminative n-grams and uses balanced class weights. If
    either class has no examples, every text is scored with the smoothed fraction of toxic examples.
    """
    train_df = labelled_texts(docs, labels).drop("doc_id")
    class_counts = dict(train_df.groupBy("label").count().collect())
    num_clean = class_counts.get(0, 0)
    num_toxic = class_counts.get(1, 0)
    nb_model = _log_count_ratios(train_df, max_features)
    if not len(nb_model.buckets):
        return replace(nb_model, intercept=math.log((num_toxic + 1) / (num_clean + 1)))

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector_fields = {"type": pa.int8(), "size": pa.int32()}
        vector_fields |= {
            "indices": pa.list_(pa.int32()),
            "values": pa.list_(pa.float64()),
        }
        for batch in batches:
            vectors = [
                (0, len(nb_model.buckets), *terms)
                for terms in nb_model.terms(batch["text"])
            ]
            features = pa.array(vectors, pa.struct(vector_fields))
            yield pa.record_batch({"label": batch["label"], "features": features})

    schema = train_df.select("label").schema.add("features", VectorUDT())
    class_size = F.when(F.col("label") == 1, num_toxic).otherwise(num_clean)
    features_df = materialize(train_df.mapInArrow(vectorize, schema))
    weighted_df = features_df.withColumn(
        "weight", (num_clean + num_toxic) / (2 * class_size)
    )
    lr_params = {
        "regParam": penalty,
        "maxIter": 50,
        "tol": 1e-5,
        "standardization": False,
    }
    lr_model = LogisticRegression(weightCol="weight", **lr_params).fit(weighted_df)
    return ToxicityModel(
        nb_model.buckets,
        nb_model.weights * lr_model.coefficients.toArray(),
        lr_model.intercept,
    )


def _log_count_ratios(train_df: DataFrame, max_features: int) -> ToxicityModel:
    """Compute naive Bayes log-count ratios from each n-gram's per-class document frequency."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in batches:
            for text, label in zip(
                map(_normalized, batch["text"]), batch["label"].to_numpy()
            ):
                doc_freqs[label][_count_ngrams(text)[0]] += 1
        seen = np.flatnonzero(doc_freqs.any(axis=0))
        yield pa.record_batch(
            [seen, *doc_freqs[:, seen]], names=["bucket", "clean", "toxic"]
        )

    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in ("clean", "toxic")]
    partial_counts_df = train_df.mapInArrow(
        count_doc_freqs, "bucket long, clean int, toxic int"
    )
    counts_df = materialize(partial_counts_df.groupBy("bucket").agg(*sum_exprs))
    totals = counts_df.agg(*sum_exprs).first()
    if not all(totals):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0))

    def g_test_term(name: str) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * (totals[name] / sum(totals))
        return F.zeroifnull(2 * F.col(name) * F.log(F.col(name) / expected))

    def log_rate(name: str) -> Column:
        return F.log1p(F.col(name) * (sum(totals) / totals[name]))

    g_statistic = g_test_term("clean") + g_test_term("toxic")
    ranked_df = counts_df.filter(g_statistic > _CHI_SQUARED_THRESHOLD).orderBy(
        g_statistic.desc(), "bucket"
    )
    ratio = (log_rate("toxic") - log_rate("clean")).alias("ratio")
    table = (
        ranked_df.limit(max_features)
        .select("bucket", ratio)
        .toArrow()
        .sort_by("bucket")
    )
    return ToxicityModel(table["bucket"].to_numpy(), table["ratio"].to_numpy())


def _normalized(text: pa.StringScalar) -> str:
    return f" {' '.join(text.as_py().lower().split())} "


def _count_ngrams(
    text: str, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted n-gram buckets and counts, filtered by the ``among`` mask if given."""
    windows = (
        _ngram_buckets(text, start) for start in range(0, len(text), _WINDOW_CHARS)
    )
    if among is not None:
        windows = (buckets.compress(among.take(buckets)) for buckets in windows)
    if len(text) > _WINDOW_CHARS:
        counts = sum(
            np.bincount(buckets, minlength=1 << _BUCKET_BITS) for buckets in windows
        )
        return np.flatnonzero(counts), counts[counts > 0]
    buckets = np.sort(next(windows))
    starts = np.flatnonzero(run_starts(buckets))
    return buckets[starts], np.append(starts[1:], len(buckets)) - starts


def _ngram_buckets(text: str, start: int) -> np.ndarray:
    """Hash the n-grams that begin in one window of a text."""
    window = text[start : start + _WINDOW_CHARS + _LONGEST - 1]
    code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
    rolling_hashes, hashes = code_points, []
    for length in range(2, _LONGEST + 1):
        rolling_hashes = rolling_hashes[:-1] * 0x9E3779B1 + code_points[length - 1 :]
        if length >= _SHORTEST:
            hashes.append(rolling_hashes[:_WINDOW_CHARS])
    return np.concatenate(hashes) * 0x85EBCA6B >> 32 - _BUCKET_BITS
