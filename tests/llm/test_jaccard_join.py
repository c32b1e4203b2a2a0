"""Tests for the Jaccard similarity join, checked against brute-force comparison of Python sets."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlake.llm import queries, statements
from barlake.llm.jaccard_join import drop_near_duplicates, jaccard_components
from barlake.llm.shingles import build_shingle_bitmaps, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    reference_connected_components,
)
from tests.support import assert_matches_sql, collect_rows


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_jaccard_join(rows, threshold=Fraction(3, 4), width=5):
    doc_shingles = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
    ]
    component_ids = reference_connected_components(
        [doc_id for doc_id, _ in rows], edges
    )
    return sort_rows(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in doc_shingles
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(30)}"
    return " ".join(words[: len(words) - rng.randrange(1 + len(words) // 4)])


@given(
    st.lists(st.text("aAbÉé \t\x0b\x1c\x00", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts), width)
    hashed_sets = np.split(hashes, offsets[1:-1])
    reference_sets = [get_shingles(text, width) for text in texts]
    assert [hashed.tolist() for hashed in hashed_sets] == [
        sorted(set(hashed)) for hashed in hashed_sets
    ]
    overlaps = [len(set(hashed) & set(hashed_sets[0])) for hashed in hashed_sets]
    assert overlaps == [
        len(shingles & reference_sets[0]) for shingles in reference_sets
    ]
    assert list(map(len, hashed_sets)) == list(map(len, reference_sets))


def test_folded_bitmaps_bound_symmetric_difference_and_prune_unrelated_sets():
    texts = [generate_text("a", 300), generate_text("a", 250), generate_text("b", 250)]
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    wide, similar, unrelated = (
        np.frombuffer(b, np.uint8)
        for b in build_shingle_bitmaps(hashes, offsets).tolist()
    )
    folded = np.bitwise_xor.reduce(wide.reshape(2, -1))
    assert np.bitwise_count(folded ^ similar).sum() <= 50
    assert np.bitwise_count(folded ^ unrelated).sum() > (296 + 246) / 7


@pytest.mark.parametrize(
    "threshold, width, block_sets", [(0.75, 5, 512), (0.75, 5, 2), (0.5, 2, 6)]
)
def test_components_match_brute_force(spark, threshold, width, block_sets):
    rng = random.Random(1)
    passage = generate_text("passage", 60)
    texts = EDGE_CASE_TEXTS * 2 + [
        "a b c",
        "A  b\nC",
        "a b c d",
        "É",
        "é",
        "go " * 50,
        "go " * 7,
    ]
    for cluster_id, size in enumerate([8, 20, 45, 90, 200, 400]):
        original = generate_text(cluster_id, size)
        texts += [
            apply_random_edits(original, rng, rng.randrange(size // 25 + 2))
            for _ in range(25)
        ]
    texts += [f"{generate_text(100 + n, n)} {passage}" for n in range(30)] + [
        passage
    ] * 10
    texts += [generate_text("long", 60_000), generate_text("long", 59_000)]
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    rows += [rows[40], (None, passage), (rows[50][0], "a b c")]

    docs = documents(spark, rows, digest=1, component_id="x", anchor=2)
    result_df = jaccard_components(docs, threshold, width, block_sets)
    assert collect_rows(result_df) == brute_force_jaccard_join(
        rows, Fraction(threshold), width
    )


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    def make_text(num_shingles, prefix):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    chain = [
        (9, make_text(27, "a")),
        (3, make_text(36, "a")),
        (5, make_text(48, "a")),
        (4, make_text(64, "a")),
    ]
    rows = [
        *chain,
        (10, make_text(74, "b")),
        (11, make_text(99, "b")),
        (12, None),
        (13, None),
    ]
    docs = documents(spark, rows, component_id="own").select(
        "text", "component_id", "doc_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_rows(deduped_df, "doc_id", "component_id") == [
        (n, "own") for n in (3, 10, 11, 12, 13)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(jaccard_components(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    result_df = queries.near_duplicates(spark, dataset_dir)
    assert (
        assert_matches_sql(result_df, dataset_dir, statements.NEAR_DUPLICATES_SQL) > 0
    )
