"""Pack documents into fixed-length training sequences with little padding and few splits.

Spark computes a histogram of chunk lengths, which has at most ``capacity`` rows. Bin completion
turns it into a packing plan for the whole corpus, and Spark assigns the chunks to the plan's slots.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.bin_completion import SEARCH_STEPS, BinGroup, plan_bins
from barlake.llm.frames import select_id_and_text, num_shuffle_partitions
from barlake.llm.texts import to_binary_array, ranges, text_slices
from barlake.llm.tokenizing import ENCODE_BYTES, broadcast_encoder
from barlake.operators.skew import OrderedGroups, running_sum
from barlake.session import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "sequences",
    "first_offset",
]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (within the document), ``length``
    and ``token_ids`` (little-endian 32-bit integers). Only a document's last chunk can be partial.
    Null text is treated as empty and yields one chunk containing only ``end_id``. Duplicate rows
    yield duplicate chunks, and null ids are preserved. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, ENCODE_BYTES):
            tokens, offsets = get_encoder().encode(batch["text"], end_id)
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_indices = ranges(0, chunk_counts)
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(tokens)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "token_ids": to_binary_array(tokens, chunk_offsets),
            }
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int, search_steps: int = SEARCH_STEPS
) -> DataFrame:
    """Bin-pack chunks into sequences, assigning each a ``sequence_id`` and an ``offset``.

    Sequences are numbered from 0 and filled contiguously from offset 0. All columns of ``chunks``
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Each
    ``length`` must be between 1 and ``capacity``. Chunks of equal length are assigned in row hash
    order, so the result is deterministic, and duplicate rows each get their own slot. Empty input
    returns no rows. ``search_steps`` only limits the search for a tighter plan; every chunk is
    placed regardless of its value.
    """
    chunks = chunks.drop("sequence_id", "offset")
    rows_df = materialize(
        chunks.select(F.struct("*").alias("row"), F.col("length").cast("long"))
    )
    is_valid_length = F.col("length").between(1, capacity)
    histogram = dict(
        rows_df.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have between 1 and {capacity} tokens"
        )
    # A plan has at most a few bin patterns per length, regardless of the number of chunks.
    plan = plan_bins(histogram, capacity, search_steps)
    slots_df = chunks.sparkSession.createDataFrame(_build_slot_table(plan))

    # Most chunks may share one length, so rank each length in hash buckets to avoid skew.
    row_hash = F.shiftrightunsigned(F.xxhash64("row"), 1)
    bucketed_df = rows_df.withColumns(
        {
            "draw": row_hash,
            "lot": F.floor(row_hash / 2.0**63 * num_shuffle_partitions(rows_df)),
        }
    )
    ranked_df = OrderedGroups(["length"], ["draw"], "lot").before(
        bucketed_df, rank=running_sum(F.lit(1))
    )
    in_slot = F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    assigned_df = ranked_df.join(
        F.broadcast(slots_df), (F.col("length") == F.col("slot_length")) & in_slot
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) % sequences AS sequence_id",
        "first_offset + (rank - first_rank) DIV sequences * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with its document ids and offsets."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        token_ids.alias("token_ids"),
    )


def _build_slot_table(plan: list[BinGroup]) -> pa.Table:
    """Map each length in each bin pattern to a range of chunk ranks and their target positions."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, num_bins in plan:
        offset = 0
        for length, chunks_per_bin in pattern:
            first_rank = assigned_counts[length]
            assigned_counts[length] += chunks_per_bin * num_bins
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length] - 1,
                    sequence_id,
                    num_bins,
                    offset,
                )
            )
            offset += chunks_per_bin * length
        sequence_id += num_bins
    return pa.table(
        list(np.int64(slots).reshape(-1, len(_SLOT_COLUMNS)).T), names=_SLOT_COLUMNS
    )
