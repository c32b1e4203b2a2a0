"""Exact Jaccard similarity self-join over word shingles, using size bands and bitmap signatures.

Similar sets have similar sizes, so sets are bucketed into size bands and compared only within the
same or an adjacent band. Sets sharing a band and a neighbourhood (see :mod:`barlake.llm.shingles`)
form a cell, and cells are split into bounded-size tiles. A tile holds only bitmap signatures, in
which each shingle toggles one hashed bit. The Hamming distance between two bitmaps never exceeds
the size of their sets' symmetric difference, so a popcount gives an upper bound on the overlap
(Sandes et al., 2020). The sorted shingle arrays are fetched only for candidate clusters that pass
this filter, which are then verified by exact intersection.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.frames import (
    select_id_and_text,
    broadcast_join_if_small,
    materialize_with_metric,
)
from barlake.llm.shingles import ShingledTexts
from barlake.llm.texts import with_memory_release
from barlake.operators.skew import get_latest_per_key, salted_join
from barlake.session import materialize

# Target number of sets per block (one side of a tile), reduced if they exceed the shingle limit.
BLOCK_SETS = 512
_BLOCK_SHINGLES = 1 << 21

_SET_BATCH_SIZE = 32
_CELL_KEY = ["anchor", "band"]
_MEMBER_COLUMNS = ["digest", "n_shingles", "component"]


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set is its
    distinct ``width``-word n-grams, or a single shingle of all its words if it has fewer. Shingles
    are compared by 64-bit hash.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its connected component. A text that is null or has no words matches nothing. A row with a
    null id also matches nothing and gets a null component. Rows with the same id share their edges.
    Other columns are ignored. ``block_sets`` affects the query plan but not the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    shingled = ShingledTexts(select_id_and_text(docs), width)
    tiling = _Tiling(shingled, Fraction(threshold).limit_denominator(10**6), block_sets)

    valid_df = shingled.summary.filter(
        F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    )
    by_set = valid_df.groupBy("digest", "n_shingles")
    distinct_df = materialize(
        by_set.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    )
    duplicate_sets_df = distinct_df.filter(F.col("rows") > 1).select(
        "digest", F.col("doc_id").alias("linked_to")
    )
    duplicate_edges_df = salted_join(
        valid_df, duplicate_sets_df, ["digest"], ["doc_id"]
    ).select("doc_id", "linked_to")

    components_df = tiling.components(
        distinct_df.drop("rows"), duplicate_edges_df
    ).toDF("doc_id", "component")
    return shingled.summary.join(components_df, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in their component, preserving all columns."""
    components_df = jaccard_components(docs, threshold, width)
    duplicate_ids_df = components_df.filter(
        F.col("doc_id") != F.col("component_id")
    ).select("doc_id")
    return broadcast_join_if_small(
        docs, duplicate_ids_df, ["doc_id"], "left_anti"
    ).select(docs["*"])


class _Tiling:
    """Processes tiles in two passes, so that a large group of near-duplicates takes linear work.

    The first pass treats each small cell as one tile. Each set in an oversized cell is also hashed
    to a block of its largest such cell, with two different salts, and each block is compared with
    itself, which is enough to connect a large group. The second pass processes all tiles of the
    oversized cells, except those entirely within their cell's largest component.
    """

    def __init__(self, shingled: ShingledTexts, threshold: Fraction, block_sets: int):
        self._sets = shingled
        self._threshold = threshold
        self._block_sets = block_sets
        # Slightly wider than needed, so that rounding cannot put similar sets two bands apart.
        self._band_ratio = 1.001 * max(float(1 / threshold), 1.25)

    def components(
        self, distinct_df: DataFrame, known_edges_df: DataFrame
    ) -> DataFrame:
        members_df, max_blocks = materialize_with_metric(
            self._cell_members(distinct_df), F.max("blocks")
        )
        sets_df = materialize(self._sets.sets_of(members_df))
        edges_df = self._links(_assign_blocks(members_df), sets_df)
        components_df = connected_components(edges_df.union(known_edges_df))
        if max_blocks <= 1:
            return components_df
        oversized_df = members_df.filter(F.col("blocks") > 1)
        assignments_df, row_count = materialize_with_metric(
            self._open_tiles(oversized_df, components_df), F.count("*")
        )
        if row_count:
            edges_df, row_count = materialize_with_metric(
                self._links(assignments_df, sets_df), F.count("*")
            )
        return (
            connected_components(components_df.union(edges_df))
            if row_count
            else components_df
        )

    def _blocks(self, num_sets: Column) -> Column:
        """Return the number of blocks needed for ``num_sets`` sets in a cell."""
        block_capacity = F.floor(
            _BLOCK_SHINGLES / F.pow(self._band_ratio, F.col("band") + 2)
        )
        return F.ceil(
            num_sets
            / F.greatest(F.least(block_capacity, F.lit(self._block_sets)), F.lit(1))
        )

    def _cell_members(self, distinct_df: DataFrame) -> DataFrame:
        """Assign each set to its own band and replicate it to the band below as a ``guest``.

        Cells with a single set or only replicas are dropped.
        """
        primary_band = F.floor(F.log("n_shingles") / math.log(self._band_ratio))
        neighbourhoods_df = materialize(
            self._sets.neighbourhoods(distinct_df, self._threshold)
        )
        members_df = neighbourhoods_df.withColumn(
            "band", F.explode(F.array(primary_band, primary_band - 1))
        )
        members_df = members_df.withColumn("guest", F.col("band") != primary_band)
        cells_df = members_df.groupBy(*_CELL_KEY).agg(
            F.count("*").alias("sets"), F.every("guest").alias("idle")
        )
        active_cells_df = cells_df.filter((F.col("sets") > 1) & ~F.col("idle"))
        cell_sizes_df = active_cells_df.select(
            *_CELL_KEY, "sets", self._blocks(F.col("sets")).alias("blocks")
        )
        return members_df.join(materialize(cell_sizes_df), _CELL_KEY)

    def _open_tiles(self, members_df: DataFrame, components_df: DataFrame) -> DataFrame:
        """Assign tiles that pair sets outside a cell's largest component with all its sets."""
        labelled_df = members_df.join(
            components_df.toDF("doc_id", "component"), "doc_id", "left"
        )
        labelled_df = materialize(
            labelled_df.withColumn("component", F.coalesce("component", "doc_id"))
        )
        component_sizes_df = labelled_df.groupBy(*_CELL_KEY, "component").count()
        cells_df = component_sizes_df.groupBy(*_CELL_KEY).agg(
            F.max_by("component", "count").alias("largest"),
            self._blocks(F.max("count")).alias("settled"),
            self._blocks(F.sum("count") - F.max("count")).alias("loose"),
        )
        assignments_df = labelled_df.join(
            materialize(cells_df.filter(F.col("loose") > 0)), _CELL_KEY
        )
        n_other_blocks = F.col("loose")
        n_largest_blocks = F.col("settled")
        set_hash = F.xxhash64("digest")
        in_largest = F.col("component") == F.col("largest")
        block_id = F.when(
            in_largest, n_other_blocks + F.pmod(set_hash, n_largest_blocks)
        ).otherwise(F.pmod(set_hash, n_other_blocks))
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(in_largest, n_other_blocks).otherwise(
                n_other_blocks + n_largest_blocks
            )
            - 1,
        )
        assignments_df = assignments_df.withColumn("block", block_id).withColumn(
            "partner", F.explode(paired_blocks)
        )
        return assignments_df.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )

    def _links(self, assignments_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Return edges spanning all tiles' similar pairs, verifying each distinct cluster once."""
        threshold = self._threshold
        tile_key = [*_CELL_KEY, "low", "high"]
        signatures_df = assignments_df.join(
            sets_df.select("digest", "bitmap"), "digest"
        )
        by_tile = signatures_df.select(
            *tile_key, *_MEMBER_COLUMNS, "block", "guest", "bitmap"
        ).groupBy(*tile_key)
        clusters_df = by_tile.applyInArrow(
            with_memory_release(_candidate_clusters, threshold),
            "digest binary, n_shingles long, component long, cluster binary",
        )
        by_cluster = broadcast_join_if_small(
            sets_df, clusters_df.distinct(), ["digest"], "inner"
        ).groupBy("cluster")
        return by_cluster.applyInArrow(
            with_memory_release(_verify_edges, threshold), "doc_id long, linked_to long"
        )


def _assign_blocks(members_df: DataFrame) -> DataFrame:
    """Assign each set to its small cells and to two salted blocks of its largest oversized cell."""
    num_blocks = F.col("blocks")
    oversized_df = members_df.filter((num_blocks > 1) & ~F.col("guest"))
    largest_cell_df = get_latest_per_key(oversized_df, ["digest"], ["sets", "anchor"])
    salted_df = largest_cell_df.withColumn("cut", F.explode(F.lit([0, 1])))
    salted_df = salted_df.union(
        members_df.filter(num_blocks == 1).withColumn("cut", F.lit(0))
    )
    block_id = F.col("cut") * num_blocks + F.pmod(
        F.xxhash64("digest", "cut"), num_blocks
    )
    tile_cols = dict.fromkeys(["block", "low", "high"], block_id)
    return salted_df.withColumns({**tile_cols, "component": F.col("doc_id")})


def _candidate_clusters(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the sets whose components merge under the overlap bound, with their cluster ids."""
    block_ids, is_replica, initial_labels = (
        tile[name].to_numpy() for name in ("block", "guest", "component")
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    pair_mask = (is_diagonal | (block_ids[:, None] != block_ids)) & ~(
        is_replica[:, None] & is_replica
    )
    labels = _merge_similar_components(tile, threshold, pair_mask)
    digests = tile["digest"].to_pylist()
    cluster_id_by_label = {}
    for label in set(labels[labels != initial_labels]):
        member_digests = sorted(digests[idx] for idx in np.flatnonzero(labels == label))
        cluster_id_by_label[label] = blake2b(
            b"".join(member_digests), digest_size=16
        ).digest()
    cluster_ids = pa.array(map(cluster_id_by_label.get, labels), pa.binary())
    return (
        tile.select(_MEMBER_COLUMNS).append_column("cluster", cluster_ids).drop_null()
    )


def _verify_edges(cluster: pa.Table, threshold: Fraction) -> pa.Table:
    sets = [
        np.frombuffer(shingles.as_buffer(), np.int64)
        for shingles in cluster["shingles"]
    ]
    initial_labels = cluster["component"].to_numpy()
    all_pairs = np.ones((len(sets), len(sets)), bool)
    labels = _merge_similar_components(
        cluster, threshold, all_pairs, lambda a, b: _intersection_size(sets[a], sets[b])
    )
    changed = labels != initial_labels
    return pa.table({"doc_id": initial_labels[changed], "linked_to": labels[changed]})


def _merge_similar_components(
    sets: pa.Table,
    threshold: Fraction,
    pair_mask: np.ndarray,
    exact_overlap: Callable[[int, int], int] | None = None,
) -> np.ndarray:
    """Merge the components of pairs in ``pair_mask`` whose overlap bound meets the threshold.

    If given, ``exact_overlap`` must also meet it. Pairs already in the same component are skipped.
    """
    sizes = sets["n_shingles"].to_numpy()
    labels = sets["component"].to_numpy().copy()
    bitmap_words = [
        np.frombuffer(bitmap, np.uint64) for bitmap in sets["bitmap"].to_pylist()
    ]
    min_width = min(map(len, bitmap_words))
    bitmaps = np.array(
        [np.bitwise_xor.reduce(words.reshape(-1, min_width)) for words in bitmap_words]
    )

    def meets_threshold(
        overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    for start in range(0, len(sizes), _SET_BATCH_SIZE):
        batch = slice(start, start + _SET_BATCH_SIZE)
        prefix = slice(start + _SET_BATCH_SIZE)
        hamming = np.bitwise_count(bitmaps[batch, None] ^ bitmaps[prefix]).sum(
            2, np.int64
        )
        min_sym_diff = np.maximum(hamming, np.abs(sizes[batch, None] - sizes[prefix]))
        size_sum = sizes[batch, None] + sizes[prefix]
        is_candidate = pair_mask[batch, prefix] & meets_threshold(
            (size_sum - min_sym_diff) // 2, size_sum
        )
        is_candidate = np.tril(is_candidate, start - 1)
        for i in start + np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[i - start])
            while len(candidates := candidates[labels[candidates] != labels[i]]):
                j, candidates = candidates[0], candidates[1:]
                if not exact_overlap or meets_threshold(
                    exact_overlap(i, j), sizes[i] + sizes[j]
                ):
                    low, high = sorted((labels[i], labels[j]))
                    labels[labels == high] = low
    return labels


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
