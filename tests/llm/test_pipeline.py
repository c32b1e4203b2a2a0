"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from barlake.llm import queries
from barlake.session import materialize, release_planning_memory
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_token_shards import encode_text
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    docs = queries.table(spark, dataset_dir, "documents")
    edge_case_docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS * 2, 9000), (None, None, None)],
        digest=1,
        size=2,
    )
    docs = docs.union(docs.limit(9)).unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, dataset_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(collect_rows(docs, "doc_id", "text"))
    filtered, exact_deduped, near_deduped, mixed = stage_outputs

    accepted = collect_rows(
        queries.quality_scores(spark, dataset_dir).filter("predicted = 1"), "doc_id"
    )
    assert {(n,) for n, _ in filtered if n is not None and n < 9000} == set(accepted)
    normalized = [
        [b"".join((text or "").encode().split()) for _, text in rows]
        for rows in stage_outputs[:2]
    ]
    assert sorted(set(normalized[0])) == sorted(normalized[1]) and len(
        exact_deduped
    ) < len(filtered)
    canonical_ids = [
        doc_id
        for doc_id, _, component in brute_force_jaccard_join(exact_deduped)
        if doc_id == component
    ]
    assert [doc_id for doc_id, _ in near_deduped] == canonical_ids and len(
        canonical_ids
    ) < len(exact_deduped)
    word_counts = [
        sum(len((text or "").split()) for _, text in rows)
        for rows in (near_deduped, mixed)
    ]
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)

    packed_df = corpus_pipeline.pack_sequences(spark, docs, dataset_dir)
    token_counts = Counter()
    for doc_id, text in mixed:
        token_counts[doc_id] += len(encode_text(text, queries.PACKING_TOKENIZER))
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts


def test_empty_tables_pass_through_all_stages(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.table(spark, data_dir / "sf0.001", name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()


def test_stage_releases_planning_memory(spark, data_dir, monkeypatch):
    release_results = []

    def record_release(session):
        release_results.append(release_planning_memory(session))

    monkeypatch.setattr(corpus_pipeline, "release_planning_memory", record_release)
    docs = queries.table(spark, data_dir / "sf0.001", "documents").limit(1)
    assert not corpus_pipeline.pack_sequences(spark, docs, data_dir).isEmpty()
    assert release_results == [True, True]
