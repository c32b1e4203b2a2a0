"""Tests for source mixing: per-source targets, sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from barlake.llm import queries
from barlake.llm.mixing import Corpus
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_rows


def reference_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def group_by_source(mix_df):
    groups = defaultdict(list)
    for row in mix_df.collect():
        groups[row.source].append(row)
    return groups


def test_exponentially_tilted_rates_meet_targets_and_round_to_adjacent_copy_counts(
    spark,
):
    rng = random.Random(0)
    sources = ["a"] * 6 + ["B", "é", "￿", "😀", "", None]
    sizes = (int(rng.lognormvariate(3, 1.2)) for _ in range(900))
    rows = [(n, "w " * size, rng.choice(sources)) for n, size in enumerate(sizes)]
    rows += [(1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] + rows[:5]
    rows += [(None, "w w", "B"), (2000, None, "wordless"), (2001, "w " * 20_000, "a")]
    corpus = Corpus(documents(spark, rows, size="own", copies=9, row=1, row_key=2))
    mix_df = queries.mix_corpus(corpus)

    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len((text or "").encode().split())
    groups = group_by_source(mix_df)
    targets = reference_mix_targets(word_counts)
    assert sum(map(len, groups.values())) == len(rows)
    for source, docs in groups.items():
        assert {doc.source_size for doc in docs} == {word_counts[source]}
        assert [doc.target for doc in docs] == pytest.approx(
            [targets[source]] * len(docs)
        )
        assert sum(doc.rate * doc.size for doc in docs) == pytest.approx(
            targets[source], abs=1
        )
        tilts = [
            math.log(doc.rate) / doc.size
            for doc in docs
            if doc.size and 1e-9 < doc.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(doc.rate) <= doc.copies <= math.ceil(doc.rate) <= 2
            for doc in docs
        )
        assert sum(doc.taken for doc in docs) == pytest.approx(
            targets[source], rel=0.01
        )

    sampled_df = corpus.take(mix_df)
    expected_counts = Counter()
    for doc_id, copies in collect_rows(mix_df, "doc_id", "copies"):
        expected_counts[doc_id, "own", 9] += copies
    assert sampled_df.columns == [
        "doc_id",
        "text",
        "source",
        "size",
        "copies",
        "row",
        "row_key",
    ]
    assert (
        Counter(collect_rows(sampled_df, "doc_id", "size", "copies"))
        == +expected_counts
    )

    reordered_mix_df = queries.mix_corpus(
        Corpus(documents(spark, rows[::-1], partitions=7))
    )
    assert collect_rows(reordered_mix_df, "doc_id", "taken") == collect_rows(
        mix_df, "doc_id", "taken"
    )


def test_unweighted_sources_get_zero_copies_and_oversampling_is_capped(spark):
    corpus = Corpus(
        documents(spark, [(1, "w w", "a"), (2, "w", "b"), (3, "w w w", "c")])
    )
    weights = spark.createDataFrame(
        [("a", 1), ("b", 0), ("absent", 5)], ["source", "weight"]
    )
    mix_df = corpus.mix(weights, share=10, max_copies=3)
    assert collect_rows(mix_df, "doc_id", "target", "copies") == [
        (1, 6, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_query_meets_targets_within_tolerance(spark, data_dir):
    groups = group_by_source(queries.source_mix(spark, data_dir / "sf0.01"))
    targets = reference_mix_targets(
        {name: sum(doc.size for doc in docs) for name, docs in groups.items()}
    )
    for source, docs in groups.items():
        assert docs[0].target == pytest.approx(targets[source])
        assert sum(doc.taken for doc in docs) == pytest.approx(
            targets[source], rel=0.05
        )


def test_size_counts_words_split_on_ascii_whitespace(spark):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("é \n\v\xa0", repeat=size)
    ]
    corpus = Corpus(documents(spark, [(n, text, "a") for n, text in enumerate(texts)]))
    sizes = dict(queries.mix_corpus(corpus).select("doc_id", "size").collect())
    assert sizes == {n: len(text.encode().split()) for n, text in enumerate(texts)}
