"""Run each operator with production parameters, as ``query(spark, folder)`` over Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import packing
from barlake.llm.embedding_dedup import near_duplicate_vectors
from barlake.llm.exact_dedup import DuplicateLedger
from barlake.llm.html_extraction import extract_main_text
from barlake.llm.jaccard_join import jaccard_components
from barlake.llm.mixing import Corpus
from barlake.llm.quality import QualityModel, train_quality_model
from barlake.llm.secret_scan import PATTERN_RULES, scan_secrets
from barlake.llm.token_shards import write_token_shards
from barlake.llm.tokenizing import tokenizer_file
from barlake.llm.toxicity import train_toxicity_model
from barlake.session import new_scratch_path

COSINE_THRESHOLD = 0.98
JACCARD_THRESHOLD, SHINGLE_WORDS = 0.75, 5
DECISION_THRESHOLD = 0.7
SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2

# Maps each label to (number of folds, index of the fold held out from training).
HELD_OUT_FOLD = {"toxic": (3, 1), "quality": (4, 2)}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's near-duplicates within its label and flag the vectors to keep."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"), COSINE_THRESHOLD)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return jaccard_components(
        table(spark, folder, "documents"), JACCARD_THRESHOLD, SHINGLE_WORDS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out labels."""
    docs = table(spark, folder, "documents")
    model = train_toxicity_model(docs, _training_labels(spark, folder, "toxic"))
    return _predictions(docs, model.score("text"), "toxic")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token shards, then read them back and summarise each document."""
    docs = table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokens")
    shards = write_token_shards(
        docs, output_path, tokenizer_file(SHARD_TOKENIZER), SHARD_END_ID
    )
    return _with_token_checksum(shards.documents())


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-only matches."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return scan_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming deduplication with a new ledger and report which copy of each document is kept."""
    source_path = f"{folder}/documents.parquet"
    state_path = new_scratch_path(spark, "duplicates")
    decisions_df = (
        DuplicateLedger(spark, source_path, state_path).catch_up().decisions()
    )
    return decisions_df.withColumnRenamed("digest", "text_sha256").drop("locator")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return pack_documents(table(spark, folder, "documents"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    score = quality_model(spark, folder).score("text")
    return _predictions(table(spark, folder, "documents"), score, "quality")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    mix_df = mix_corpus(Corpus(table(spark, folder, "documents")))
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model on the documents and training labels in ``folder``."""
    labels = _training_labels(spark, folder, "quality")
    return train_quality_model(table(spark, folder, "documents"), labels)


def mix_corpus(corpus: Corpus) -> DataFrame:
    """Mix the corpus using the production weights and limits."""
    return corpus.mix(corpus.weights_in_turn(SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack with the production tokenizer and sequence length, replacing token ids with a checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_chunks(_with_token_checksum(chunks), SEQUENCE_TOKENS)


def _is_held_out(label: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLD[label]
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold


def _training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    labels = table(spark, folder, "labels").filter(~_is_held_out(label))
    return labels.select("doc_id", F.col(label).alias("label"))


def _predictions(docs: DataFrame, score: Column, label: str) -> DataFrame:
    scored_df = docs.select(
        "doc_id", _is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def _with_token_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
