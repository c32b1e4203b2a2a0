"""Incremental exact deduplication of a corpus with Structured Streaming and no Python UDFs.

Texts are duplicates if they are identical after removing whitespace. One streaming query hashes the
documents in newly arrived files. A second stores the id and locator of the first document for each
digest in RocksDB state, with no expiry. When a later document matches that state, both texts are
fetched by locator and compared in full, so a hash collision cannot cause a false match. Each result
is appended to a ledger.
"""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake.llm.frames import broadcast_join_if_small, null_to_empty
from barlake.llm.texts import WHITE_SPACE
from barlake.operators.skew import deduplicate, salted_join
from barlake.schemas import empty_dataframe
from barlake.session import materialize, qualify_path, new_scratch_path

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory limit across an executor's state stores and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# On a mounted file system, Spark's default state file commit spawns 16 processes just to check for
# symlinks, and writes a checksum file in addition to the one Hadoop already maintains.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_DOCUMENT_SCHEMA = "doc_id long, text string"
_ARRIVAL_SCHEMA = (
    "digest string, doc_id long, n_chars int, locator struct<file: string, row: long>"
)
# ``variant`` holds the normalized text if it differs from the digest's first text, otherwise null.
_LEDGER_SCHEMA = f"{_ARRIVAL_SCHEMA}, first_id long, variant string"


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the UTF-8 bytes as lowercase hex. This is the default digest."""
    return F.sha2(text, 256)


class DuplicateLedger:
    """Deduplication state for the Parquet documents at ``source``, persisted in ``folder``.

    Files may be added to the source at any time, but must not change afterwards because locators
    reference their rows. Null text is treated as empty. Documents are identified by locator, so
    repeated rows are ordinary duplicates and ids may be null. Other columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark, self._digest = spark, digest
        self._source = qualify_path(spark, source)
        self._folder = qualify_path(spark, folder)
        self._ledger = f"{self._folder}/ledger"

    def catch_up(self, max_bytes_per_batch: int = 256 << 30) -> "DuplicateLedger":
        """Process files added since the last call. Safe to retry after an interruption."""
        checkpoint_conf = (
            _MOUNTED_FOLDER_SETTINGS if self._folder.startswith("file:") else {}
        )
        stream_session = _clone_session(self._spark, checkpoint_conf, _STATE_SETTINGS)

        def read_stream(schema: str, path: str) -> DataFrame:
            reader = stream_session.readStream.option(
                "maxBytesPerTrigger", max_bytes_per_batch
            )
            # By default, Spark ignores files more than a week older than the newest one.
            return reader.option("maxFileAge", "36500d").schema(schema).parquet(path)

        def run_query(name: str, writer: DataStreamWriter) -> None:
            writer = writer.option(
                "checkpointLocation", f"{self._folder}/checkpoints/{name}"
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        # Use a glob pattern so the source can be either a single file or a directory.
        docs_df = read_stream(
            _DOCUMENT_SCHEMA, re.sub("[^/]+$", r"{\g<0>}", self._source)
        )
        arrivals_df = docs_df.select(
            self._digest(_normalized_text()).alias("digest"),
            "doc_id",
            F.length(null_to_empty("text")).alias("n_chars"),
            _locator().alias("locator"),
        )
        run_query(
            "digests",
            arrivals_df.writeStream.option("path", f"{self._folder}/arrivals"),
        )
        updates_df = _with_first_of_each_digest(
            read_stream(_ARRIVAL_SCHEMA, f"{self._folder}/arrivals")
        )
        run_query(
            "state",
            updates_df.writeStream.outputMode("update").foreachBatch(self._record),
        )
        empty_dataframe(self._spark, _LEDGER_SCHEMA).write.mode("ignore").parquet(
            self._ledger
        )
        return self

    def decisions(self) -> DataFrame:
        """Return one row per processed document, identifying which of its duplicates to keep.

        The document whose original text has the most code points is kept. Ties are broken by
        smallest id (nulls last), then by locator. The columns are ``doc_id``, ``keep_id``,
        ``group_size``, ``kept``, ``digest`` and ``locator``. Empty if there are no documents.
        """
        ledger_df = deduplicate(
            self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger), ["locator"]
        )
        entries_df = materialize(ledger_df).withColumn(
            "text_key", F.struct("digest", "variant")
        )
        sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "locator")
        groups_df = entries_df.groupBy("text_key").agg(
            F.count("*").alias("size"), F.min(sort_key).alias("keeper")
        )
        duplicate_groups_df = materialize(groups_df.filter(F.col("size") > 1))
        is_unique = F.isnull("keeper")
        return salted_join(
            entries_df, duplicate_groups_df, ["text_key"], ["locator"], "left"
        ).select(
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("keeper.doc_id"))
            .alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("locator") == F.col("keeper.locator"))).alias("kept"),
            "digest",
            "locator",
        )

    def _record(self, batch_df: DataFrame, _: int) -> None:
        """Verify a micro-batch's digest matches and append the results to the ledger.

        Rows from a replayed batch are deduplicated on read.
        """
        batch_df = materialize(batch_df)
        arrivals_df = batch_df.filter(F.isnull("first")).drop("first")
        first_seen_df = batch_df.filter(F.isnotnull("first")).select("digest", "first")
        joined_df = materialize(
            salted_join(arrivals_df, first_seen_df, ["digest"], ["locator"], "left")
        )
        matches_df = joined_df.filter(F.col("locator") != F.col("first.locator"))
        collisions_df = _find_digest_collisions(
            matches_df.select("locator", F.col("first.locator").alias("original"))
        )
        entries_df = joined_df.join(
            materialize(collisions_df), "locator", "left"
        ).withColumn(
            "first_id",
            F.when(F.isnull("first"), F.col("doc_id")).otherwise(F.col("first.doc_id")),
        )
        entries_df.drop("first").write.mode("append").parquet(self._ledger)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns of the document the ledger selects.

    The rows are first staged in shared scratch storage so that they have locators.
    """
    spark = docs.sparkSession
    folder = new_scratch_path(spark, "duplicates")
    other_cols = F.struct("*").dropFields("text").alias("others")
    staging_df = docs.select(F.col("doc_id").cast("long"), "text", other_cols)
    staging_df.write.parquet(f"{folder}/documents")
    decisions_df = (
        DuplicateLedger(spark, f"{folder}/documents", folder).catch_up().decisions()
    )
    scan_df = spark.read.schema(staging_df.schema).parquet(f"{folder}/documents")
    deduped_df = _select_by_locator(
        scan_df, decisions_df.filter(~F.col("kept")), "left_anti"
    )
    return deduped_df.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _with_first_of_each_digest(arrivals_df: DataFrame) -> DataFrame:
    """Union the incoming rows with a row holding the ``first`` occurrence of each repeated digest.

    The state is a streaming aggregation, so each task sends it only one row per digest, regardless
    of the number of duplicates.
    """
    timestamped_df = arrivals_df.withColumn("seen_at", F.current_timestamp())
    state_df = timestamped_df.groupBy("digest").agg(
        F.min(F.struct("seen_at", "locator", "doc_id")).alias("first"),
        F.count("*").alias("seen"),
    )
    repeated_digests_df = state_df.filter(F.col("seen") > 1).select("digest", "first")
    return arrivals_df.unionByName(repeated_digests_df, allowMissingColumns=True)


def _find_digest_collisions(matches_df: DataFrame) -> DataFrame:
    """Return the locator and text (``variant``) of matches that differ from their ``original``."""
    locators_df = matches_df.select(
        F.explode(F.array("locator", "original")).alias("locator")
    ).distinct()
    files = [
        file for (file,) in locators_df.select("locator.file").distinct().collect()
    ]
    if not files:
        return matches_df.select("locator", F.lit("").alias("variant"))
    docs_df = matches_df.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(
        *map(_escape_glob, files)
    )
    matched_docs_df = _select_by_locator(docs_df, locators_df, "left_semi")
    texts_df = materialize(
        matched_docs_df.select("locator", _normalized_text().alias("variant"))
    )
    originals_df = texts_df.toDF("original", "expected")
    text_pairs_df = salted_join(
        matches_df.join(texts_df, "locator"), originals_df, ["original"], ["locator"]
    )
    return text_pairs_df.filter(F.col("variant") != F.col("expected")).select(
        "locator", "variant"
    )


def _select_by_locator(
    scan_df: DataFrame, locators_df: DataFrame, how: str
) -> DataFrame:
    """Filter a file scan by ``locators_df``, hashing file paths to get a fixed-size join key."""
    join_key = F.struct(
        F.unhex(F.md5("locator.file")).alias("file"), F.col("locator.row")
    )
    keyed_df = scan_df.withColumn("locator", _locator()).withColumn("key", join_key)
    return broadcast_join_if_small(
        keyed_df, locators_df.select(join_key.alias("key")), ["key"], how
    ).drop("key")


def _normalized_text() -> Column:
    """Remove whitespace. Literal replacement works on bytes; a regex would allocate per word."""
    return reduce(F.replace, map(F.lit, WHITE_SPACE), null_to_empty("text"))


def _locator() -> Column:
    """Return a scanned row's file path and row index, decoding Spark's percent-encoded path."""
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.struct(file_path.alias("file"), F.col("_metadata.row_index").alias("row"))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _clone_session(
    spark: SparkSession, defaults: dict[str, str], overrides: dict[str, str]
) -> SparkSession:
    """Clone the session with config defaults and overrides, leaving the caller's config intact."""
    session = spark.newSession()
    for key, value in (defaults | spark.conf.getAll | overrides).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session
