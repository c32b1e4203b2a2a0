"""Tests for bin completion against exhaustive search, and for the sequence packing round trip."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm import queries
from barlake.llm.bin_completion import best_fit_decreasing, bin_count, plan_bins
from barlake.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from barlake.llm.tokenizing import tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sort_rows, generate_text
from tests.llm.test_token_shards import encode_text
from tests.support import collect_rows


def optimal_bin_count(items, capacity):
    states = {()}
    for item in items:
        states = {
            tuple(sorted((*loads[:n], load + item, *loads[n + 1 :])))
            for loads in states
            for n, load in enumerate((*loads, 0))
            if load + item <= capacity
        }
    return min(map(len, states))


def best_fit_bin_count(items, capacity):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    return len(loads)


def assert_valid_packing(plan, histogram, capacity):
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert sum(length * count for length, count in pattern) <= capacity
        for length, count in pattern:
            packed_counts[length] += count * num_bins
    assert packed_counts == histogram


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=10))
def test_bin_completion_finds_optimal_bin_count(items):
    plan = plan_bins(Counter(items), 30)
    assert_valid_packing(plan, Counter(items), 30)
    assert bin_count(plan) == optimal_bin_count(items, 30)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    plan = best_fit_decreasing(np.bincount(items, minlength=21))
    assert_valid_packing(plan, Counter(items), 20)
    assert bin_count(plan) == best_fit_bin_count(items, 20)


@pytest.mark.parametrize("seed", range(20))
def test_triplet_instances_are_packed_optimally(seed):
    pairs = np.random.default_rng(seed).integers(26, 38, (6, 2)).tolist()
    items = Counter(item for pair in pairs for item in (*pair, 100 - sum(pair)))
    assert bin_count(plan_bins(items, 100)) == 6


def test_bin_completion_beats_best_fit_on_large_counts_and_respects_step_limit():
    histogram = {4: 10**12, 3: 2 * 10**12}
    assert bin_count(plan_bins(histogram, 10)) == 10**12
    fallback_plan = plan_bins(histogram, 10, search_steps=0)
    assert_valid_packing(fallback_plan, histogram, 10)
    assert bin_count(fallback_plan) > 1.1 * 10**12


def test_sequences_contain_each_chunk_once_without_gaps(spark):
    texts = (
        [generate_text(n, n % 40) for n in range(150)]
        + EDGE_CASE_TEXTS
        + [generate_text("long", 4000)]
    )
    rows = [*enumerate([*texts, "a " * 63, "a " * 64]), (7, texts[7]), (None, "no id")]
    docs = documents(spark, rows, length="x", piece=1.5)
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_file(queries.PACKING_TOKENIZER), 1, 64
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'own' AS rank", "'old' AS offset"), 64
    )

    expected = []
    for doc_id, text in rows:
        ids = np.array(encode_text(text, queries.PACKING_TOKENIZER, 1), "<u4")
        chunks = [ids[start : start + 64] for start in range(0, len(ids), 64)]
        expected += [
            (doc_id, n, 64 * n, len(chunk), chunk.tobytes(), "own")
            for n, chunk in enumerate(chunks)
        ]
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == sort_rows(expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "token_ids"
    ):
        assert 4 * offset == len(sequences[sequence_id]) <= 4 * 64 - len(ids)
        sequences[sequence_id] += ids
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) <= best_fit_bin_count([row[3] for row in expected], 64)
    assembled = collect_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    assert assembled == list(sequences.items())


def test_empty_input_returns_no_rows_and_oversized_chunks_are_rejected(spark):
    assert collect_rows(queries.pack_documents(documents(spark, []))) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(spark.range(6).toDF("length"), 4)
