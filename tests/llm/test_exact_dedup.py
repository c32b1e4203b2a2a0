"""Tests for streaming deduplication across batches, restarts and hash collisions."""

import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barlake.llm import queries, statements
from barlake.llm.exact_dedup import DuplicateLedger, drop_exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_matches_sql, collect_rows


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def test_state_survives_restarts_and_byte_comparison_resolves_hash_collisions(
    spark, tmp_path
):
    long_text = generate_text("long", 50_000)
    source_dir = tmp_path / "new files"
    seen = []
    batches = [
        [
            (10, "a b"),
            (11, "ab"),
            (12, "cd"),
            (13, long_text),
            *enumerate(EDGE_CASE_TEXTS, 20),
        ],
        [(5, "a\tb"), (6, "c d"), (7, "Ab"), (8, long_text[:-1] + "!"), (9, "a b")],
        [(40, " a\n\nb "), (41, long_text.replace(" ", "")), (42, "A b")],
    ]
    source_dir.mkdir()
    for batch_id, batch in enumerate(batches):
        file = source_dir / f"wave [{batch_id}]+%.parquet"
        pq.write_table(
            pa.table(list(map(list, zip(*batch))), names=["doc_id", "text"]), file
        )
        os.utime(file, (1e9 - batch_id * 1e7,) * 2)
        seen += batch
        ledger = DuplicateLedger(
            spark,
            str(source_dir),
            str(tmp_path / "state"),
            lambda text: F.length(text).cast("string"),
        )
        decisions = ledger.catch_up().decisions()
        assert collect_rows(
            decisions, "doc_id", "keep_id", "group_size", "kept"
        ) == brute_force_dedup(seen)

    # Simulate a crash between the ledger write and the batch commit, so Spark replays the batch.
    for name in ("2", ".2.crc"):
        (tmp_path / "state/checkpoints/state/commits" / name).unlink()
    decisions = ledger.catch_up().decisions()
    assert collect_rows(
        decisions, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force_dedup(seen)
    assert list((tmp_path / "state/checkpoints/state/state").rglob("*.changelog"))


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (None, "c"),
        (2, None),
        (3, " "),
        (4, "d", None),
    ]
    docs = documents(spark, rows, locator="own", key=1, others=2, digest=3)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(None, "c"), (1, "a b"), (3, " "), (4, "d")]
    assert collect_rows(deduped_df, "doc_id", "text", "locator") == [
        (*row, "own") for row in expected
    ]


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "source").mkdir()
    ledger = DuplicateLedger(spark, str(tmp_path / "source"), str(tmp_path / "state"))
    assert collect_rows(ledger.catch_up().decisions()) == []


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    result_df = queries.exact_duplicates(spark, dataset_dir)
    assert (
        assert_matches_sql(result_df, dataset_dir, statements.EXACT_DUPLICATES_SQL) > 0
    )
