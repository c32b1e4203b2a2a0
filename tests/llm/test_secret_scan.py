"""Tests for secret scanning, checked against full-text regex matching. All credentials are fake."""

import hashlib
import random
import re
import zlib

from barlake.llm import checksums, queries
from barlake.llm.secret_scan import CHECKSUM_RULES, scan_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sort_rows, generate_text
from tests.support import collect_rows

PATTERNS = [
    (
        "assign",
        r"""(?ai)(passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]+)", 16),
]
FRAGMENTS = (
    "password PassWd secre Token api_key APIKEY toKen ſecret AKIA akia 0123abcd deadbeef "
    "ABCDEFG7 = = : \" ' é 😀 İ ? x."
).split() + [" ", "\n"]


def brute_force_scan(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match.groups()[-1]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def encode_in_base(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** n % len(alphabet)] for n in range(width)
    )[::-1]


def test_query_matches_brute_force_regex_scan(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=60)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=secret : abcdefghijklmnop",
        generate_text("long", 100_000) + " token: " + "f" * 99_999,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    documents(spark, rows, secrets=1, spans=2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_rows(queries.secret_scan(spark, tmp_path))
    assert actual == sort_rows(
        (doc_id, *brute_force_scan(text)) for doc_id, text in rows
    )
    assert all(sum(row[column] for row in actual) > 5 for column in (1, 2, 3))


def test_detects_only_tokens_with_valid_checksums(spark):
    body = "MadeUpForThisTestOnlyMadeUpFor"
    grafana_body = "glsa_" + "M" * 32
    body_with_checksum = body + encode_in_base(
        zlib.crc32(body.encode()), checksums.BASE62, 6
    )
    wallet_key = bytes.fromhex("0488ade4") + bytes(74)
    wallet_key += hashlib.sha256(hashlib.sha256(wallet_key).digest()).digest()[:4]
    tokens = {
        "github_token": f"ghp_{body_with_checksum}",
        "npm_token": f"npm_{body_with_checksum}",
        "grafana_token": f"{grafana_body}_{zlib.crc32(grafana_body.encode()).to_bytes(4, 'little').hex()}",
        "wallet_key": encode_in_base(
            int.from_bytes(wallet_key, "big"), checksums.BASE58, 111
        ),
        "card": "4" + "1" * 15,
    }
    corrupted_tokens = {
        token: token[:-1] + ("3" if token[-1] == "2" else "2")
        for token in tokens.values()
    }
    texts = [
        f"é😀 {token} {corrupted}" for token, corrupted in corrupted_tokens.items()
    ]
    result_df = scan_secrets(documents(spark, list(enumerate(texts))), CHECKSUM_RULES)
    assert [spans for _, spans in collect_rows(result_df, "doc_id", "secrets")] == [
        [{"kind": kind, "start": 3, "end": 3 + len(token)}]
        for kind, token in tokens.items()
    ]


def test_bech32_accepts_spec_test_vectors():
    assert checksums.bech32("A12UEL5L") and not checksums.bech32("A12UEL5M")
    assert checksums.bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_secrets(documents(spark, []))) == []
