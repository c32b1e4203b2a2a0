"""Word shingle sets and prefix-filter blocking for Jaccard similarity joins.

Order all shingles by ascending document frequency. If two sets have Jaccard similarity at least
``t``, then at least a fraction ``t`` of each set lies at or after their rarest shared shingle. A
document is therefore only compared with those that share a shingle in that short prefix, and one
with too many unique shingles has no candidates. Each block (neighbourhood) is keyed by ``anchor``,
the lowest id containing the shingle, so a shared passage produces one block instead of hundreds.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm import texts as arrays
from barlake.llm.frames import (
    broadcast_join_if_small,
    materialize_with_metric,
    num_shuffle_partitions,
)
from barlake.operators.skew import deduplicate

# A shingle is frequent if enough documents in one slice contain it. The most frequent ones, up to
# a fixed limit, are ranked by those counts and never shuffled to a single task, which avoids skew.
_SLICE_BYTES = 2 << 20
_FREQUENT_SHINGLE_MIN_DOCS = 4
_MAX_FREQUENT_SHINGLES = 1 << 18

# Target number of shingles per bucket, and of buckets per task.
_BUCKET_SHINGLES, _BUCKETS_PER_TASK = 1 << 20, 8

_BITS_PER_SHINGLE = 2

_WORD_BYTES = bytes(chr(code) not in arrays.WHITE_SPACE for code in range(256))
_SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest binary, popular array<long>, holders array<long>"


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus per-text offsets."""
    words, offsets = arrays.word_hashes(pc.ascii_lower(texts), _WORD_BYTES)
    lengths = np.diff(offsets)
    # Zero-pad each text so that a short one yields one shingle, distinct from any longer text's.
    padded = np.insert(words, np.repeat(offsets[1:], shingle_size - 1), 0)
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= 0xD1342543DE82EF95
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    counts = np.maximum(lengths - shingle_size + 1, np.sign(lengths))
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(lengths))
    shingles = arrays.splitmix64(rolling_hashes[arrays.ranges(starts, counts)]).view(
        np.int64
    )
    offsets = arrays.lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_distinct = arrays.run_starts(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], arrays.lengths_to_offsets(is_distinct)[offsets]


def build_shingle_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one bitmap per set, in which each shingle toggles the bit it hashes to.

    Widths are powers of two, so a bitmap can be folded to a narrower one by XORing its halves.
    """
    sizes = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(_BITS_PER_SHINGLE * sizes, 64))).astype(
        np.int64
    )
    starts = arrays.lengths_to_offsets(widths)
    bit_indices = np.repeat(starts[:-1], sizes) + (
        shingles & np.repeat(widths - 1, sizes)
    )
    is_set = np.bincount(bit_indices, minlength=starts[-1]) & 1 == 1
    return arrays.to_binary_array(np.packbits(is_set), starts // 8)


class ShingledTexts:
    """Shingle sets for a DataFrame with ``doc_id`` and ``text`` columns.

    The sets are larger than the texts and cheap to build, so they are recomputed on demand.
    ``summary`` holds each row's ``n_shingles`` and a ``digest`` that is equal for identical sets.
    """

    def __init__(self, texts_df: DataFrame, shingle_size: int):
        def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, shingles, offsets in _iter_shingle_sets(batches, shingle_size):
                sizes = np.diff(offsets)
                tally = _Tally.of(shingles, np.repeat(np.arange(len(sizes)), sizes))
                frequent = np.flatnonzero(tally.holders >= _FREQUENT_SHINGLE_MIN_DOCS)
                frequent = frequent[np.argsort(tally.first[frequent])]
                doc_offsets = np.searchsorted(
                    tally.first[frequent], np.arange(len(offsets))
                )
                columns = {
                    "doc_id": doc_ids,
                    "n_shingles": sizes,
                    "digest": _digests(shingles, offsets),
                    "popular": pa.ListArray.from_arrays(
                        doc_offsets, tally.keys[frequent]
                    ),
                    "holders": pa.ListArray.from_arrays(
                        doc_offsets, tally.holders[frequent]
                    ),
                }
                yield pa.record_batch(columns)

        self._texts = texts_df.filter(F.isnotnull("doc_id"))
        self._width = shingle_size
        summary_df = texts_df.mapInArrow(summarize, _SUMMARY_SCHEMA)
        self._described, self._size = materialize_with_metric(
            summary_df, F.sum("n_shingles")
        )
        self.summary = self._described.select("doc_id", "n_shingles", "digest")

    def sets_of(self, docs_df: DataFrame) -> DataFrame:
        """Return sorted ``shingles`` and a ``bitmap`` for the given ids, one row per ``digest``."""
        shingle_size = self._width

        def build_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, *sets in _iter_shingle_sets(batches, shingle_size):
                columns = {
                    "digest": _digests(*sets),
                    "shingles": arrays.to_binary_array(*sets),
                }
                yield pa.record_batch(
                    {**columns, "bitmap": build_shingle_bitmaps(*sets)}
                )

        ids_df = docs_df.select("doc_id").distinct()
        texts_df = broadcast_join_if_small(self._texts, ids_df, ["doc_id"], "left_semi")
        sets_df = texts_df.mapInArrow(
            build_sets, "digest binary, shingles binary, bitmap binary"
        )
        return deduplicate(sets_df, ["digest"])

    def neighbourhoods(self, summary_df: DataFrame, threshold: Fraction) -> DataFrame:
        """Expand the given summary rows to one row per candidate block, keyed by ``anchor``."""
        counts_df = (
            self._shared_shingles().groupBy("doc_id", "holders", "anchor").count()
        )
        by_freq_desc = Window.partitionBy("doc_id").orderBy(
            F.desc("holders"), F.desc("anchor")
        )
        ranked_df = counts_df.withColumn("to_come", F.sum("count").over(by_freq_desc))
        scaled_min_overlap = F.col("n_shingles") * threshold.numerator
        in_prefix = F.col("to_come") * threshold.denominator >= scaled_min_overlap
        prefix_df = ranked_df.join(summary_df, "doc_id").filter(in_prefix)
        return prefix_df.select(*summary_df.columns, "anchor").distinct()

    def _shared_shingles(self) -> DataFrame:
        """Return one row per document and shared shingle, with the shingle's frequency and anchor.

        Shingles are shuffled in arrays, as 32-bit keys within buckets. A key collision overstates
        their frequency, which can only enlarge a block. Frequent shingles are instead partitioned
        by document into negative-numbered buckets, keyed by their index in the broadcast table.
        Document ids occur in runs, so they are delta-encoded and compressed for the shuffle.
        """
        shingle_size = self._width
        num_buckets = max(
            num_shuffle_partitions(self._texts), self._size // _BUCKET_SHINGLES
        )
        frequent = self._texts.sparkSession.sparkContext.broadcast(
            self._popular_shingles()
        )

        def assign_buckets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = frequent.value["popular"]
            compress = zstandard.ZstdCompressor(1).compress
            for batch_doc_ids, shingles, offsets in _iter_shingle_sets(
                batches, shingle_size
            ):
                doc_ids = np.repeat(batch_doc_ids.to_numpy(), np.diff(offsets))
                keys = shingles.astype(np.int32)
                bucket = (shingles >> 32) % num_buckets
                if len(lookup):
                    indices = np.searchsorted(lookup, shingles)
                    hits = np.flatnonzero(lookup.take(indices, mode="clip") == shingles)
                    keys[hits] = indices[hits]
                    bucket[hits] = ~(
                        arrays.splitmix64(doc_ids[hits]).view(np.int64) % num_buckets
                    )
                order = np.argsort(
                    bucket.astype(np.min_scalar_type(-num_buckets)), kind="stable"
                )
                starts = np.flatnonzero(arrays.run_starts(bucket[order]))
                boundaries = np.append(starts, len(order))
                deltas = np.diff(doc_ids[order], prepend=0)
                deltas[starts] = doc_ids[order[starts]]
                compressed = [
                    compress(deltas[start:stop]) for start, stop in pairwise(boundaries)
                ]
                columns = {
                    "bucket": bucket[order[starts]].astype(np.int32),
                    "keys": pa.ListArray.from_arrays(boundaries, keys[order]),
                    "owners": pa.array(compressed, pa.binary()),
                }
                yield pa.record_batch(columns)

        def count_doc_freqs(bucket: pa.Table) -> pa.Table:
            keys = pc.list_flatten(bucket["keys"]).to_numpy()
            deltas = map(
                zstandard.ZstdDecompressor().decompress, bucket["owners"].to_pylist()
            )
            doc_ids = np.concatenate(
                [np.frombuffer(chunk, np.int64).cumsum() for chunk in deltas]
            )
            if bucket["bucket"][0].as_py() < 0:
                doc_freqs = frequent.value["holders"][keys]
                anchors = frequent.value["anchor"][keys]
            else:
                tally = _Tally.of(keys, doc_ids)
                is_shared = tally.holders > 1
                doc_ids = tally.owners[np.repeat(is_shared, tally.holders)]
                counts = tally.holders[is_shared]
                min_doc_ids = tally.first[is_shared]
                doc_freqs = np.repeat(counts, counts)
                anchors = np.repeat(min_doc_ids, counts)
            return pa.table(
                {"doc_id": doc_ids, "holders": doc_freqs, "anchor": anchors}
            )

        bucketed_df = self._texts.mapInArrow(
            assign_buckets, "bucket int, keys array<int>, owners binary"
        )
        num_partitions = max(
            num_shuffle_partitions(bucketed_df), num_buckets // _BUCKETS_PER_TASK
        )
        by_bucket = bucketed_df.repartitionById(num_partitions, "bucket").groupBy(
            "bucket"
        )
        return by_bucket.applyInArrow(
            arrays.with_memory_release(count_doc_freqs),
            "doc_id long, holders long, anchor long",
        )

    def _popular_shingles(self) -> dict[str, np.ndarray]:
        slice_counts_df = self._described.select(
            "doc_id", F.inline(F.arrays_zip("popular", "holders"))
        )
        counts_df = slice_counts_df.groupBy("popular").agg(
            F.sum("holders").alias("holders"),
            F.zeroifnull(F.min("doc_id")).alias("anchor"),
        )
        top_df = counts_df.orderBy(F.desc("holders"), "popular").limit(
            _MAX_FREQUENT_SHINGLES
        )
        table = top_df.toArrow().sort_by("popular")
        return {name: table[name].to_numpy() for name in table.column_names}


class _Tally(NamedTuple):
    """Inverted index: distinct keys, each key's document count and lowest id, and its postings."""

    keys: np.ndarray
    holders: np.ndarray
    first: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, doc_ids: np.ndarray) -> "_Tally":
        order = np.argsort(keys)
        keys, doc_ids = keys[order], doc_ids[order]
        starts = np.flatnonzero(arrays.run_starts(keys))
        doc_freqs = np.diff(starts, append=len(keys))
        return cls(
            keys[starts], doc_freqs, np.minimum.reduceat(doc_ids, starts), doc_ids
        )


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in arrays.text_slices(batches, _SLICE_BYTES):
        yield batch["doc_id"], *shingle_sets(batch["text"], shingle_size)


def _digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sets = np.split(shingles, offsets[1:-1])
    return pa.array(
        [blake2b(hashes, digest_size=16).digest() for hashes in sets], pa.binary()
    )
