"""Store a tokenized corpus as compressed shards that support reads, counts and searches.

A corpus folder contains ``shards/*.wm`` and the Parquet table ``index``, which records the shard
order and is written last. A shard is an 8-byte magic number followed by sections, each a
checksummed Zstandard frame with an 8-byte length prefix: the document ids, the per-document token
offsets, the alphabet, and the bit planes of a wavelet matrix. Integers are little-endian.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.frames import select_id_and_text
from barlake.llm.texts import to_binary_array, lengths_to_offsets, text_slices
from barlake.llm.tokenizing import ENCODE_BYTES, TOKEN_TYPE, broadcast_encoder
from barlake.llm.wavelet_matrix import BitPlane, WaveletMatrix
from barlake.operators.skew import OrderedGroups, running_sum
from barlake.session import repartition_work, materialize, qualify_path
from barlake.sources.file_tree import FileTree

SHARD_TOKENS = 1 << 22

_FORMAT = b"WAVELET1"
_MANIFEST_SCHEMA = "part int, number int, file string, n_documents long, n_tokens long"


@dataclass(frozen=True, eq=False)
class Shard:
    """Consecutive documents, with tokens delimited by ``offsets``. Null ids come first."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def write(self, stream: BinaryIO) -> None:
        """Serialize the shard to a binary stream."""
        sections = [
            self.doc_ids.drop_null().to_numpy().astype("<i8").tobytes(),
            self.offsets.astype("<i8").tobytes(),
            self.tokens.alphabet.astype(TOKEN_TYPE).tobytes(),
            *(plane.packed for plane in self.tokens.planes),
        ]
        stream.write(_FORMAT)
        for frame in map(
            zstandard.ZstdCompressor(1, write_checksum=True).compress, sections
        ):
            stream.write(len(frame).to_bytes(8, "little") + frame)

    @classmethod
    def read(cls, stream: BinaryIO) -> "Shard":
        """Deserialize a shard. Raise if the file has the wrong format, is corrupt or truncated."""
        if stream.read(len(_FORMAT)) != _FORMAT:
            raise ValueError("Not a token shard")
        sections = []
        while length_prefix := stream.read(8):
            sections.append(
                zstandard.decompress(
                    stream.read(int.from_bytes(length_prefix, "little"))
                )
            )
        doc_ids, offsets, alphabet = map(
            np.frombuffer, sections, ["<i8", "<i8", TOKEN_TYPE]
        )
        planes = [BitPlane(packed, int(offsets[-1])) for packed in sections[3:]]
        if not planes or len(alphabet) > 1 << len(planes):
            raise ValueError("The token shard is cut short")
        null_ids = pa.nulls(len(offsets) - 1 - len(doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([null_ids, pa.array(doc_ids)])
        return cls(doc_ids, offsets, WaveletMatrix(alphabet, planes))


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    A null text is treated as empty and yields only ``end_id``. Duplicate rows are kept, null ids
    sort first, and other columns are ignored. Empty input produces an empty corpus. Documents are
    never split: a shard ends with the document that brings it to at least ``shard_tokens``.

    ``folder`` must be accessible to all executors and must not already contain a corpus. Task
    retries are idempotent: they write the same files under the same names.
    """
    spark = docs.sparkSession
    tree = FileTree(qualify_path(spark, folder))
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    if tree.exists("index"):
        raise FileExistsError(f"There is a corpus in {folder} already")

    def encode_docs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in text_slices(batches, ENCODE_BYTES):
            tokens, offsets = get_encoder().encode(batch["text"], end_id)
            yield from zip(batch["doc_id"].to_pylist(), np.split(tokens, offsets[1:-1]))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_id, shard in enumerate(
            _fill_shards(encode_docs(batches), shard_tokens)
        ):
            path = f"shards/{partition_id:07d}-{shard_id:05d}.wm"
            with tree.replace(path) as stream:
                shard.write(stream)
            location = {
                "part": np.int32([partition_id]),
                "number": np.int32([shard_id]),
                "file": [path],
            }
            sizes = {
                "n_documents": [len(shard.doc_ids)],
                "n_tokens": [len(shard.tokens)],
            }
            yield pa.record_batch(location | sizes)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    index_df = OrderedGroups([], ["number"], "part").before(
        manifest_df, start=running_sum(F.col("n_tokens"))
    )
    index_df.select("file", "start", "n_documents", "n_tokens").write.parquet(
        tree.uri("index")
    )
    return TokenShards(spark, folder)


def _fill_shards(
    documents: Iterable[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    def build_shard() -> Shard:
        tokens = WaveletMatrix.of(np.concatenate(sequences))
        return Shard(
            pa.array(doc_ids, pa.int64()),
            lengths_to_offsets(list(map(len, sequences))),
            tokens,
        )

    doc_ids, sequences, num_tokens = [], [], 0
    for doc_id, token_ids in documents:
        doc_ids.append(doc_id)
        sequences.append(token_ids)
        num_tokens += len(token_ids)
        if num_tokens >= shard_tokens:
            yield build_shard()
            doc_ids, sequences, num_tokens = [], [], 0
    if doc_ids:
        yield build_shard()


class TokenShards:
    """Reader for the output of :func:`write_token_shards`. Positions are global token offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tree = FileTree(qualify_path(spark, folder))
        self.index = spark.read.parquet(self._tree.uri("index"))

    def documents(self) -> DataFrame:
        """Return each document's start position, length and token ids (little-endian uint32)."""

        def decode(shard: Shard, shard_start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "token_ids": to_binary_array(shard.tokens.symbols(), shard.offsets),
            }

        return self._ask(
            decode, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at positions ``[start, stop)``, opening only overlapping shards."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            indices = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, len(shard.tokens))
            )
            return {
                "position": shard_start + indices,
                "token_id": np.int64(shard.tokens.access(indices)),
            }

        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self._ask(read_range, "position long, token_id long", overlaps)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count occurrences of each given token id using rank queries, without decoding."""
        unique_ids = np.unique(np.int64(token_ids))

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "token_id": unique_ids,
                "count": np.int64(list(map(shard.tokens.count, unique_ids))),
            }

        shard_counts_df = self._ask(count_tokens, "token_id long, count long")
        return shard_counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every position of a token id, with its document and offset in that document."""

        def locate(shard: Shard, shard_start: int) -> dict:
            indices = shard.tokens.occurrences(token_id)
            doc_indices = np.searchsorted(shard.offsets, indices, side="right") - 1
            return {
                "position": shard_start + indices,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": indices - shard.offsets[doc_indices],
            }

        return self._ask(locate, "position long, doc_id long, offset long")

    def _ask(
        self,
        query: Callable[[Shard, int], dict],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Run ``query(shard, shard_start)`` on each matching shard and combine the results."""
        tree = self._tree

        def scan_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with tree.open(entry["file"]) as stream:
                    shard = Shard.read(stream)
                yield pa.record_batch(query(shard, entry["start"]))

        shards_df = self.index if predicate is None else self.index.filter(predicate)
        return repartition_work(shards_df.select("file", "start")).mapInArrow(
            scan_shards, schema
        )
