"""Tests for the toxicity and quality classifiers, evaluated on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm import queries
from barlake.llm.labels import labelled_texts
from barlake.llm.quality import fit_network, learn_word_vectors, train_quality_model
from barlake.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_labels_df, generate_text
from tests.support import collect_rows, collect_values

TRAINERS = [train_toxicity_model, train_quality_model]
QUERIES = {"toxic": queries.toxicity_scores, "quality": queries.quality_scores}


def score_texts(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)), score="x", label=7)
    return [
        score for _, score in collect_rows(docs.select("doc_id", model.score("text")))
    ]


@pytest.mark.parametrize(
    "label, ones, zeros", [("toxic", 0.85, 0.99), ("quality", 0.99, 0.93)]
)
def test_held_out_recall_meets_per_class_thresholds(
    spark, data_dir, label, ones, zeros
):
    sf_dir = data_dir / "sf0.1"
    scored_df = QUERIES[label](spark, sf_dir).join(
        queries.table(spark, sf_dir, "labels"), "doc_id"
    )
    fraction_correct = F.avg((F.col("predicted") == F.col(label)).cast("int"))
    recall = dict(
        scored_df.filter("held_out").groupBy(label).agg(fraction_correct).collect()
    )
    assert recall[1] >= ones and recall[0] >= zeros, recall


@pytest.mark.parametrize("label", QUERIES)
def test_scores_depend_only_on_text_and_training_labels(
    spark, data_dir, tmp_path, label
):
    sf_dir = data_dir / "sf0.001"
    baseline_df = QUERIES[label](spark, sf_dir)
    labelled_df = queries.table(spark, sf_dir, "labels").join(baseline_df, "doc_id")
    flipped_label = F.when(F.col("held_out"), 1 - F.col(label)).otherwise(F.col(label))
    labelled_df.select("doc_id", flipped_label.alias(label)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.table(spark, sf_dir, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert np.allclose(
        collect_rows(QUERIES[label](spark, tmp_path)),
        collect_rows(baseline_df),
        atol=1e-6,
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_scores_full_text_and_handles_edge_cases(spark, train):
    # The synthetic token "zqzq" marks the positive class.
    marker = " zqzq" * 30
    texts = [
        generate_text(n, 20 + n) + marker * (n % 2) for n in range(120)
    ] + EDGE_CASE_TEXTS
    rows = list(enumerate(texts))
    labels = [(n, n % 2) for n in range(122)] + [
        (1, 1),
        (3, None),
        (4, 9),
        (None, 1),
        (999, 0),
    ]
    docs = documents(
        spark, [*rows, rows[0], (None, "x")], label="x", features=1, pool=2
    )
    model = train(docs, make_labels_df(spark, labels))
    long_text = generate_text("long", 200_000)
    test_texts = [
        generate_text("a", 50),
        generate_text("a", 50) + marker,
        long_text,
        long_text + marker * 3000,
        *EDGE_CASE_TEXTS,
    ]
    negative, positive, long_negative, long_positive, null, empty, *others = (
        score_texts(spark, model, test_texts)
    )
    assert negative < 0.3 and positive > 0.7 and long_positive > long_negative
    assert null == empty and all(0 <= score <= 1 for score in [empty, *others])


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize("count, share", [(0, 1 / 2), (3, 4 / 5)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, train, count, share
):
    docs = documents(spark, [(n, generate_text(n, 9)) for n in range(count)])
    model = train(docs, make_labels_df(spark, [(n, 1) for n in range(count)]))
    assert score_texts(spark, model, [None, "any text"]) == pytest.approx(
        [share, share]
    )


def test_counts_ngrams_across_window_boundaries():
    all_buckets = np.arange(1 << 22)
    length = (1 << 20) + 50
    model = ToxicityModel(all_buckets, np.ones(len(all_buckets)))
    ((_, values),) = model.terms(pa.array(["ab" * (length // 2 - 1)]))
    ngram_count = (values**2).sum() * (length + 200) / 1000
    assert round(ngram_count) == sum(length - n + 1 for n in (3, 4, 5, 6))


def test_word_vectors_do_not_depend_on_partitioning(spark):
    rows = [(n, generate_text(n, 40)) for n in range(30)]
    single_partition, multi_partition = (
        learn_word_vectors(documents(spark, rows, num_partitions))
        for num_partitions in (1, 5)
    )
    assert np.array_equal(single_partition, multi_partition)


def test_network_is_calibrated_on_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 4))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    labels = (rng.random(len(features)) < true_probs).astype(int)
    network = fit_network(features[:8000], labels[:8000])
    assert network.temperature != 1
    assert (
        np.abs(network.probabilities(features[8000:]) - true_probs[8000:]).mean() < 0.05
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(n, "x") for n in range(200)])
    labels = [(n, 1) for n in range(200)]
    samples = (
        labelled_texts(docs, make_labels_df(spark, labels), 50) for _ in range(2)
    )
    first_ids, second_ids = (collect_values(sample, "doc_id") for sample in samples)
    assert 30 < len(first_ids) <= 50 and first_ids == second_ids
