"""Quality classifier built on pooled random-indexing word vectors and a small calibrated network.

Each word has a sparse random index vector, and its word vector is the sum of its neighbours' index
vectors across the corpus (Sahlgren, 2005). Word vectors are pooled into document features. A network
with one hidden layer maps the features to a probability, calibrated by temperature scaling.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.frames import select_id_and_text, null_to_empty
from barlake.llm.labels import labelled_texts
from barlake.llm.texts import (
    WHITE_SPACE,
    release_memory,
    splitmix64,
    text_slices,
    word_hashes,
)

MAX_EXAMPLES = 40_000

# Words are hashed into a fixed-size embedding table: 8 MB regardless of vocabulary size.
_WORD_ROWS, _DIMENSIONS = 1 << 15, 64
_INDEX_SIGNS = (1, -1, 1, -1)
_POOL_SIZE = 2 * _DIMENSIONS + 3
_WORD_BATCH_SIZE = 1 << 12

_HIDDEN_UNITS, _STEPS, _BATCH = 32, 2000, 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_INPUT_DROPOUT = 0.1

# Punctuation runs count as words and case is preserved, since both are strong quality signals.
_BYTE_CLASSES = bytes(
    0 if chr(code) in WHITE_SPACE else 1 + (chr(code) in string.punctuation)
    for code in range(256)
)


@dataclass(frozen=True, eq=False)
class Network:
    """Two-layer network over standardised inputs. The last row of each layer is its bias."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def activations(
        self, features: np.ndarray, dropout_mask: np.ndarray | float = 1.0
    ) -> list[np.ndarray]:
        """Run a forward pass and return the inputs to both layers and the uncalibrated logits."""
        inputs = _with_bias(
            np.clip((features - self.centre) / self.scale, -8, 8) * dropout_mask
        )
        hidden = _with_bias(np.maximum(inputs @ self.hidden, 0))
        return [inputs, hidden, hidden @ self.output]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.activations(features)[-1] / self.temperature)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A broadcast word vector table and the trained classifier network."""

    word_vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null or empty text has all-zero features."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(
                    _pool_word_vectors(texts, self.word_vectors.value)
                )
            )

        return quality(null_to_empty(text))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all documents and train the network on the labelled ones.

    ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad). The network is fitted on the
    driver, using the features of at most ``max_examples`` documents, a fifth of which are held out
    for temperature calibration. Unless both classes are present, every text scores the smoothed
    positive rate. Training is deterministic.
    """
    word_vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))
    release_memory()
    examples_df = labelled_texts(docs, labels, max_examples)
    network = fit_network(
        *_pooled_examples(examples_df, word_vectors, max_examples), seed
    )
    release_memory()
    return QualityModel(word_vectors, network)


def _pooled_examples(
    examples_df: DataFrame, word_vectors: Broadcast, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * _POOL_SIZE
        return pa.ListArray.from_arrays(
            offsets, _pool_word_vectors(texts, word_vectors.value).ravel()
        )

    features_df = examples_df.select(
        F.xxhash64("doc_id", "text").alias("draw"), "label", featurize("text")
    )
    table = (
        features_df.toDF("draw", "label", "pool")
        .limit(max_examples)
        .toArrow()
        .sort_by("draw")
    )
    features = pc.list_flatten(table["pool"]).to_numpy().reshape(-1, _POOL_SIZE)
    return features, table["label"].to_numpy()


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector for each word hash bucket from neighbouring words across the corpus."""
    sum_columns = [f"context_{dimension}" for dimension in range(_DIMENSIONS)] + [
        "occurrences"
    ]

    def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_WORD_ROWS * len(sum_columns), np.int64)
        positions = _random_index_positions()
        # Rotate the left neighbour's index vector to distinguish left from right context.
        rotated_positions = (positions + 1) % _DIMENSIONS
        for batch in text_slices(batches):
            word_ids, offsets = _word_vector_indices(batch["text"])
            has_previous = np.ones(len(word_ids) + 1, bool)
            has_previous[offsets] = False
            left = word_ids[has_previous[1:]]
            right = word_ids[has_previous[:-1]]
            np.add.at(sums, word_ids * len(sum_columns) + _DIMENSIONS, 1)
            for targets, neighbours, side_positions in (
                (left, right, positions),
                (right, left, rotated_positions),
            ):
                row_offsets = targets * len(sum_columns)
                for sign, dimension in zip(_INDEX_SIGNS, side_positions):
                    np.add.at(sums, row_offsets + dimension[neighbours], sign)
        sums = sums.reshape(_WORD_ROWS, -1)
        seen_ids = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            [seen_ids, *sums[seen_ids].T], names=["word", *sum_columns]
        )

    schema = ", ".join(f"{name} long" for name in ["word", *sum_columns])
    partial_sums_df = (
        select_id_and_text(docs).select("text").mapInArrow(sum_contexts, schema)
    )
    word_ids, *columns = (
        partial_sums_df.groupBy("word").sum(*sum_columns).toArrow().columns
    )
    sums = np.zeros((_WORD_ROWS, len(sum_columns)))
    for column_index, column in enumerate(columns):
        sums[word_ids.to_numpy(), column_index] = column.to_numpy()

    # Subtract the mean context, since only the deviation from it distinguishes a word.
    contexts, occurrences = sums[:, :-1], sums[:, -1:]
    contexts -= occurrences * contexts.sum(axis=0) / max(occurrences.sum(), 1)
    index_vectors = np.zeros(contexts.shape, np.float32)
    for sign, dimension in zip(_INDEX_SIGNS, _random_index_positions()):
        index_vectors[np.arange(_WORD_ROWS), dimension] += sign
    return _normalize_rows(
        _normalize_rows(contexts.astype(np.float32))
        + _normalize_rows(index_vectors) / 2
    )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train with Adam on a stratified 80% split and calibrate the temperature on the rest."""
    num_positive = int(labels.sum())
    num_features = features.shape[1]
    if num_positive in (0, len(labels)):
        log_odds = np.log([(num_positive + 1) / (len(labels) - num_positive + 1)])
        return Network(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros((num_features + 1, 0)),
            log_odds,
        )
    holdout_indices = np.concatenate(
        [np.flatnonzero(labels == label)[4::5] for label in (0, 1)]
    )
    train_indices = np.delete(np.arange(len(labels)), holdout_indices)
    rng = np.random.default_rng(seed)
    shapes = (num_features + 1, _HIDDEN_UNITS), (_HIDDEN_UNITS + 1,)
    layers = [rng.normal(size=shape) / np.sqrt(shape[0]) for shape in shapes]
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-6, *layers)
    moments = [np.zeros((2, *shape)) for shape in shapes]
    for step in range(1, _STEPS + 1):
        batch = rng.choice(train_indices, _BATCH)
        dropout_mask = (rng.random((_BATCH, num_features)) >= _INPUT_DROPOUT) / (
            1 - _INPUT_DROPOUT
        )
        inputs, hidden, logits = network.activations(features[batch], dropout_mask)
        error = (_sigmoid(logits) - labels[batch]) / _BATCH
        hidden_error = np.outer(error, network.output[:-1]) * (hidden[:, :-1] > 0)
        gradients = inputs.T @ hidden_error, hidden.T @ error
        for layer, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments
        ):
            gradient += _WEIGHT_DECAY * layer
            first_moment += (gradient - first_moment) * 0.1 / (1 - 0.9**step)
            second_moment += (gradient**2 - second_moment) * 0.001 / (1 - 0.999**step)
            layer -= (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    logits = network.activations(features[holdout_indices])[-1]
    return replace(
        network, temperature=_calibrate_temperature(logits, labels[holdout_indices])
    )


def _calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Minimise log loss on Platt-smoothed labels, so separable data cannot push the temperature to 0."""
    if not len(labels):
        return 1.0
    class_counts = np.bincount(labels, minlength=2)[labels]
    targets = (labels * class_counts + 1) / (class_counts + 2)

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(1 / 8, 8, 121), key=loss))


def _pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return the mean and standard deviation of each text's word vectors, plus three scalars.

    These are the norm of the mean, the mean cosine similarity of adjacent words and the log word count.
    """
    sums, squared_sums = np.zeros((2, len(texts), _DIMENSIONS))
    (cosine_sums, counts), ones = np.zeros((2, len(texts), 1)), np.ones(
        _WORD_BATCH_SIZE, np.float32
    )
    hashed_batches = (
        _word_vector_indices(batch["text"])
        for batch in text_slices([pa.record_batch({"text": texts})])
    )
    ids_per_text = (
        ids
        for word_ids, offsets in hashed_batches
        for ids in np.split(word_ids, offsets[1:-1])
    )
    for text_index, word_ids in enumerate(ids_per_text):
        counts[text_index] = len(word_ids)
        for start in range(0, len(word_ids), _WORD_BATCH_SIZE):
            vectors = word_vectors.take(
                word_ids[start : start + _WORD_BATCH_SIZE + 1], axis=0
            )
            cosine_sums[text_index] += np.einsum("ij,ij->", vectors[1:], vectors[:-1])
            vectors = vectors[:_WORD_BATCH_SIZE]
            sums[text_index] += np.einsum("i,ij->j", ones[: len(vectors)], vectors)
            squared_sums[text_index] += np.einsum("ij,ij->j", vectors, vectors)
    means = sums / np.maximum(counts, 1)
    stddevs = np.sqrt(np.maximum(squared_sums / np.maximum(counts, 1) - means**2, 0))
    mean_norms = np.linalg.norm(means, axis=1, keepdims=True)
    scalar_features = (
        mean_norms,
        cosine_sums / np.maximum(counts - 1, 1),
        np.log1p(counts),
    )
    return np.hstack([means, stddevs, *scalar_features], dtype=np.float32)


def _word_vector_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts, _BYTE_CLASSES)
    return (hashes & _WORD_ROWS - 1).view(np.int64), offsets


def _random_index_positions() -> np.ndarray:
    """Return the dimension of each ``_INDEX_SIGNS`` entry in every hash bucket's index vector."""
    hashes = splitmix64(np.arange(len(_INDEX_SIGNS) * _WORD_ROWS))
    return (hashes % _DIMENSIONS).astype(np.uint8).reshape(-1, _WORD_ROWS)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def _with_bias(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
