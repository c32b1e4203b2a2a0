"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. The rest are sorted by a locality-sensitive hash and split
into bounded-size blocks, however many vectors share a label. One cover tree is built per block.
Spark prunes block pairs with a hierarchy of bounding balls over the tree roots, using the same
covering-radius bound that tasks then apply within each candidate pair of trees.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import connected_components, union_labels
from barlake.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    Nodes,
    build_tree_layout,
    cosine_to_distance,
    find_similar_node_pairs,
)
from barlake.llm.frames import materialize_with_metric
from barlake.llm.texts import lengths_to_offsets, ranges
from barlake.operators.skew import salted_join, with_global_index
from barlake.session import materialize

BLOCK_VECTORS = 2048

_FAN_OUT = 32
_LOCALITY_BITS = 48
_TREE_SCHEMA = (
    "space string, block long, place long, born int, vec_id long, copies long, "
    "unit array<double>, radius double"
)


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Group vectors within each ``label`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other rows it matches
    directly), ``component_id`` (smallest id in its connected component) and ``kept`` (whether that
    is its own id). Similarity is computed in double precision.

    A row matches nothing if its id, label or ``embedding`` is null, or if the vector is empty, all
    zeros or has a null or non-finite element. Vectors of different dimensions never match.
    Duplicate rows match each other. Other columns are ignored. ``block_vectors`` does not affect
    the result.
    """
    keyed_df = _with_vector_keys(embeddings)
    points_df = _distinct_points(keyed_df)
    schema = "vec_id long, reached long, linked_to long"
    edges_df = materialize(
        _traverse_tree_pairs(
            points_df, threshold, block_vectors, _summarize_edges, schema
        )
    )
    degrees_df = edges_df.groupBy("vec_id").agg((F.sum("reached") - 1).alias("n_links"))
    components_df = connected_components(edges_df.select("vec_id", "linked_to")).toDF(
        "vec_id", "lowest"
    )
    point_stats_df = points_df.join(degrees_df, "vec_id").join(
        components_df, "vec_id", "left"
    )
    point_stats_df = point_stats_df.select(
        "key", "n_links", F.coalesce("lowest", "vec_id").alias("lowest")
    )
    joined_df = salted_join(
        keyed_df, materialize(point_stats_df), ["key"], ["vec_id"], "left"
    )
    component_id = F.coalesce("lowest", "vec_id")
    return joined_df.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def similar_pairs(
    embeddings: DataFrame, threshold: float = 0.98, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return similar pairs as ``low_id`` and ``high_id``.

    Identical vectors are represented by their smallest id.
    """
    points_df = _distinct_points(_with_vector_keys(embeddings))
    return _traverse_tree_pairs(
        points_df, threshold, block_vectors, _list_edges, "low_id long, high_id long"
    )


def _with_vector_keys(embeddings: DataFrame) -> DataFrame:
    """Add ``space`` (dimension and label) and a hash ``key`` that is null for invalid rows."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    space = F.concat(F.size(vector), F.lit(":"), F.col("label").cast("string"))
    key = F.array(F.xxhash64(space, vector), F.xxhash64(vector, space))
    return embeddings.select(
        F.col("vec_id").cast("long"),
        vector,
        space.alias("space"),
        F.when(is_valid & F.isnotnull("label") & F.isnotnull("vec_id"), key).alias(
            "key"
        ),
    )


def _distinct_points(keyed_df: DataFrame) -> DataFrame:
    @F.arrow_udf("long")
    def locality_hash(vectors: pa.Array) -> pa.Array:
        """Compute a locality-sensitive hash with one bit per seeded random hyperplane."""
        dims = pc.list_value_length(vectors).to_numpy()
        hashes = np.zeros(len(vectors), np.int64)
        for dim in np.unique(dims):
            hyperplanes = np.random.default_rng(dim).normal(size=(dim, _LOCALITY_BITS))
            sign_bits = _unit_vectors(vectors.filter(dims == dim)) @ hyperplanes > 0
            hashes[dims == dim] = sign_bits @ (1 << np.arange(_LOCALITY_BITS))
        return pa.array(hashes)

    by_vector = keyed_df.filter(F.isnotnull("key")).groupBy("key", "space", "embedding")
    points_df = by_vector.agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    return materialize(points_df.withColumn("locality", locality_hash("embedding")))


class _Tile(NamedTuple):
    """The concatenated points of two trees and their similar node pairs.

    When a tree is compared with itself, each pair appears in both orders.
    """

    vec_ids: np.ndarray
    copies: np.ndarray
    one_tree: bool
    links: Iterator[tuple[Nodes, Nodes]]


def _traverse_tree_pairs(
    points_df: DataFrame,
    threshold: float,
    block_vectors: int,
    process_tile: Callable[[_Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Build the trees and apply ``process_tile`` to each pair not pruned by its bounding balls."""
    if not -1 < threshold < 1:
        raise ValueError("The threshold must lie strictly between -1 and 1")

    def build_tree(block: pa.Table) -> pa.Table:
        unit_vectors = _unit_vectors(block["embedding"])
        order, insert_levels = build_tree_layout(unit_vectors, threshold)
        block, unit_vectors, positions = (
            block.take(order),
            unit_vectors[order],
            np.arange(len(order) + 1),
        )
        columns = {name: block[name] for name in ("space", "block", "vec_id", "copies")}
        columns["unit"] = pa.ListArray.from_arrays(
            positions * unit_vectors.shape[1], unit_vectors.ravel()
        )
        columns["radius"] = np.full(
            len(order), np.linalg.norm(unit_vectors - unit_vectors[0], axis=1).max()
        )
        return pa.table({**columns, "place": positions[:-1], "born": insert_levels})

    def compare_trees(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("place", "ascending")])
        unit_vectors = _to_matrix(table["unit"])
        insert_levels = table["born"].to_numpy()
        right_offset = np.flatnonzero(insert_levels == 0)[-1]
        right_tree = CoverTree(
            unit_vectors[right_offset:], insert_levels[right_offset:]
        )
        left_tree = (
            CoverTree(unit_vectors[:right_offset], insert_levels[:right_offset])
            if right_offset
            else right_tree
        )
        node_pairs = (
            (left_nodes, right_nodes._replace(starts=right_nodes.starts + right_offset))
            for left_nodes, right_nodes in find_similar_node_pairs(
                left_tree, right_tree, threshold
            )
        )
        vec_ids = table["vec_id"].to_numpy()
        copies = table["copies"].to_numpy()
        return process_tile(_Tile(vec_ids, copies, not right_offset, node_pairs))

    indexed_df = with_global_index(points_df, ["space", "locality", "key"], "number")
    blocks_df = indexed_df.withColumn(
        "block", F.expr(f"(number - 1) DIV {block_vectors}")
    )
    trees_df = blocks_df.groupBy("space", "block").applyInArrow(
        build_tree, _TREE_SCHEMA
    )
    trees_df, max_block_id = materialize_with_metric(trees_df, F.max("block"))
    roots_df = trees_df.filter(F.col("place") == 0).selectExpr(
        "space", "block AS node", "unit", "radius"
    )
    pairs_df = _candidate_ball_pairs(
        roots_df, max_block_id, float(cosine_to_distance(threshold))
    )
    tile_blocks_df = pairs_df.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    by_tile = tile_blocks_df.join(trees_df, ["space", "block"]).groupBy(
        "space", "low", "high"
    )
    return by_tile.applyInArrow(compare_trees, schema)


def _candidate_ball_pairs(
    balls_df: DataFrame, max_node_id: int, max_distance: float
) -> DataFrame:
    """Return ball pairs that may contain similar points, recursively pruning by parent pairs."""
    if not max_node_id:
        return balls_df.selectExpr("space", "node AS low", "node AS high")
    parent_id = F.expr(f"node DIV {_FAN_OUT}")
    centre = F.first("unit").over(
        Window.partitionBy("space", parent_id).orderBy("node")
    )
    by_parent = balls_df.withColumn("centre", centre).groupBy(
        "space", parent_id.alias("node")
    )
    parents_df = by_parent.agg(
        F.first("centre").alias("unit"),
        F.max(_euclidean_distance("centre", "unit") + F.col("radius")).alias("radius"),
    )
    pairs_df = _candidate_ball_pairs(
        materialize(parents_df), max_node_id // _FAN_OUT, max_distance
    )
    children_df = balls_df.select(
        "space", parent_id, F.struct("node", "unit", "radius")
    )
    for parent_col, child_col in (("low", "one"), ("high", "other")):
        pairs_df = pairs_df.join(
            children_df.toDF("space", parent_col, child_col), ["space", parent_col]
        )
    min_distance = (
        _euclidean_distance("one.unit", "other.unit")
        - F.col("one.radius")
        - F.col("other.radius")
    )
    candidates_df = pairs_df.filter(
        (F.col("one.node") <= F.col("other.node"))
        & (min_distance <= max_distance + DISTANCE_TOLERANCE)
    )
    return candidates_df.selectExpr("space", "one.node AS low", "other.node AS high")


def _summarize_edges(tile: _Tile) -> pa.Table:
    """Return each point's matching row count and a spanning edge, without enumerating pairs."""
    num_points = len(tile.vec_ids)
    row_offsets = lengths_to_offsets(tile.copies)
    labels = np.arange(num_points)
    count_deltas = np.zeros(num_points + 1, np.int64)
    for left_nodes, right_nodes in tile.links:
        union_labels(labels, left_nodes.starts, right_nodes.starts)
        for src, dst in (
            [(left_nodes, right_nodes)]
            if tile.one_tree
            else [(left_nodes, right_nodes), (right_nodes, left_nodes)]
        ):
            match_counts = row_offsets[dst.starts + dst.sizes] - row_offsets[dst.starts]
            np.add.at(count_deltas, src.starts, match_counts)
            np.subtract.at(count_deltas, src.starts + src.sizes, match_counts)
            starts, sizes = np.unique(src.take(src.sizes > 1)[:2], axis=1)
            union_labels(labels, np.repeat(starts, sizes), ranges(starts, sizes))
    match_counts = np.cumsum(count_deltas[:-1])
    columns = {
        "vec_id": tile.vec_ids,
        "reached": match_counts,
        "linked_to": tile.vec_ids[labels],
    }
    return pa.table(columns).filter(match_counts > 0)


def _list_edges(tile: _Tile) -> pa.Table:
    pairs = [np.empty((2, 0), np.int64)]
    for left_nodes, right_nodes in tile.links:
        matched_nodes = right_nodes.take(
            np.repeat(np.arange(len(left_nodes.starts)), left_nodes.sizes)
        )
        left_idx = np.repeat(
            ranges(left_nodes.starts, left_nodes.sizes), matched_nodes.sizes
        )
        right_idx = ranges(matched_nodes.starts, matched_nodes.sizes)
        pairs.append(np.stack([left_idx, right_idx])[:, left_idx < right_idx])
    low_ids, high_ids = np.sort(tile.vec_ids[np.concatenate(pairs, axis=1)], axis=0)
    return pa.table({"low_id": low_ids, "high_id": high_ids})


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors, scaling by a power of two first to avoid overflow and underflow."""
    matrix = _to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
