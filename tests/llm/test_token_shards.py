"""Tests for tokenization, wavelet matrices and the shard file round trip."""

import io
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from barlake.llm import queries
from barlake.llm.token_shards import Shard, write_token_shards
from barlake.llm.tokenizing import TextEncoder, tokenizer_file
from barlake.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_rows

FRAGMENTS = [*"ab1Z'.,!| \n\t\r\x0b\x1c\x85\xa0 　é́Σİ×数😀", "'s", "<|endoftext|>"]
FRAGMENTS += [*"Éß÷$-", "\nword", " word"]


@cache
def tokenizer(name=queries.SHARD_TOKENIZER):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def forgetful_encoder(name):
    return TextEncoder(tokenizer(name), remembered_bytes=2000)


def encode_text(text, name=queries.SHARD_TOKENIZER, end_id=2):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", [queries.SHARD_TOKENIZER, queries.PACKING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokens, offsets = forgetful_encoder(name).encode(pa.array(texts), 2)
    actual = [ids.tolist() for ids in np.split(tokens, offsets[1:-1])]
    assert actual == [encode_text(text, name) for text in texts]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer().to_str())
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    tokens, _ = TextEncoder(prefix_space_tokenizer).encode(
        pa.array(["one, two\nthree."]), 2
    )
    assert tokens.tolist() == [
        *prefix_space_tokenizer.encode("one, two\nthree.").ids,
        2,
    ]


@pytest.mark.parametrize(
    "length, alphabet", [(1, 1), (512, 2), (700, 256), (150_000, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    rng = np.random.default_rng(length)
    symbols = rng.permutation(np.arange(length) % alphabet * 3).astype(np.uint32)
    matrix = WaveletMatrix.of(symbols)
    positions = rng.integers(length, size=200)
    assert np.array_equal(matrix.symbols(), symbols)
    assert np.array_equal(matrix.access(positions), symbols[positions])
    for symbol in [*symbols[positions[:5]], symbols[-1], 1]:
        assert np.array_equal(
            matrix.occurrences(symbol), np.flatnonzero(symbols == symbol)
        )
        assert (
            matrix.count(symbol, length // 3)
            == (symbols[length // 3 :] == symbol).sum()
        )


def test_shards_round_trip_and_support_count_and_occurrence_queries(spark, tmp_path):
    texts = (
        [generate_text(n, 5 * n) for n in range(40)]
        + EDGE_CASE_TEXTS
        + [generate_text("long", 30_000)]
    )
    rows = [(None, "no id"), *((3 * n - 20, text) for n, text in enumerate(texts))]
    rows.insert(9, rows[9])
    docs = documents(spark, rows, start="x")
    tokenizer_path = tokenizer_file(queries.SHARD_TOKENIZER)
    shards = write_token_shards(
        docs, str(tmp_path), tokenizer_path, end_id=2, shard_tokens=700
    )
    encoded_docs = [encode_text(text) for _, text in rows]
    starts = list(accumulate(map(len, encoded_docs), initial=0))
    all_tokens = np.concatenate(encoded_docs)

    assert shards.index.count() == len(list(tmp_path.glob("shards/*.wm"))) > 5
    assert collect_rows(shards.documents()) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, encoded_docs)
    ]
    assert (
        collect_rows(shards.tokens(650, 2500)) == list(enumerate(all_tokens))[650:2500]
    )
    query_tokens = sorted([2, int(all_tokens[900]), 50_000])
    assert collect_rows(shards.counts(query_tokens)) == [
        (n, (all_tokens == n).sum()) for n in query_tokens
    ]
    eos_occurrences = [
        (end - 1, row[0], len(ids) - 1)
        for row, end, ids in zip(rows, starts[1:], encoded_docs)
    ]
    assert collect_rows(shards.occurrences(2)) == eos_occurrences
    assert sum(file.stat().st_size for file in tmp_path.glob("shards/*")) < 1.5 * len(
        all_tokens
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(tmp_path), tokenizer_path, end_id=2)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    tokenizer_path = tokenizer_file(queries.SHARD_TOKENIZER)
    shards = write_token_shards(
        documents(spark, []), str(tmp_path), tokenizer_path, end_id=2
    )
    assert collect_rows(shards.documents()) == []


def test_corrupt_or_truncated_shard_is_rejected():
    stream = io.BytesIO()
    tokens = WaveletMatrix.of(np.arange(40, dtype=np.uint32))
    Shard(pa.array([7]), np.array([0, 40]), tokens).write(stream)
    shard_bytes = stream.getvalue()
    for data in [
        shard_bytes[:-6] + b"damage",
        *(shard_bytes[:size] for size in range(len(shard_bytes))),
    ]:
        with pytest.raises((ValueError, zstandard.ZstdError)):
            Shard.read(io.BytesIO(data))


def test_query_matches_reference_tokenizer(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    start = 0
    expected = []
    for doc_id, text in collect_rows(
        queries.table(spark, dataset_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(encode_text(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_rows(queries.token_shards(spark, dataset_dir)) == expected
