"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema, so
stages can be skipped or run independently.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import queries
from barlake.llm.exact_dedup import drop_exact_duplicates
from barlake.llm.jaccard_join import drop_near_duplicates
from barlake.llm.mixing import Corpus
from barlake.session import materialize, release_planning_memory

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(stage: Stage) -> Stage:
    """Release query planning memory before and after a stage so that it does not accumulate."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_planning_memory(spark)
        result = stage(spark, docs, sf_dir)
        release_planning_memory(spark)
        return result

    return wrapper


@_with_memory_cleanup
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    return docs.filter(
        queries.quality_model(spark, sf_dir).score("text") >= queries.DECISION_THRESHOLD
    )


@_with_memory_cleanup
def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


@_with_memory_cleanup
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle Jaccard similarity and keep the first of each cluster."""
    return drop_near_duplicates(docs, queries.JACCARD_THRESHOLD, queries.SHINGLE_WORDS)


@_with_memory_cleanup
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    corpus = Corpus(docs)
    return corpus.take(queries.mix_corpus(corpus))


@_with_memory_cleanup
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including repeats, a position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to scratch space."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
