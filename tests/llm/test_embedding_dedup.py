"""Tests for cover trees and embedding deduplication, checked against brute-force comparison."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import queries, statements
from barlake.llm.components import connected_components
from barlake.llm.cover_tree import CoverTree, build_tree_layout, find_similar_node_pairs
from barlake.llm.embedding_dedup import near_duplicate_vectors, similar_pairs
from tests.llm.corpora import sort_rows, reference_connected_components
from tests.support import assert_matches_sql, collect_rows


def generate_clustered_vectors(seed, count, dimensions):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // 12, dimensions))
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [1e-4, 0.03, 0.14, 1], (count, 1)
    )
    points = centres[rng.integers(len(centres), size=count)] + noise
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_embeddings_df(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([r[n] for r in rows], t)
        for n, (name, t) in enumerate(types.items())
    }
    conflicting_columns = {
        name: pa.repeat("x", len(rows)) for name in ("key", "space", "kept", "block")
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def build_cover_tree(points):
    order, insertion_levels = build_tree_layout(points, 0.98)
    return CoverTree(points[order], insertion_levels)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(dimensions):
    tree = build_cover_tree(generate_clustered_vectors(1, 400, dimensions))
    for level in range(1, 6):
        parents = tree.within(level - 1, tree.root)
        nodes = tree.within(level, tree.root)
        assert set(parents.starts) <= set(nodes.starts) and nodes.sizes.sum() == 400
        assert nodes.radii.max() <= 2.0 ** (1 - level) + 1e-9
        for parent in range(len(parents.starts)):
            centres = tree.points[tree.within(level, parents.take([parent])).starts]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(
                len(centres)
            )
            assert distances.min() > 2.0 ** (1 - level) - 1e-9


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_finds_each_similar_pair_once(dimensions):
    points = generate_clustered_vectors(2, 900, dimensions)
    left = build_cover_tree(points[:500])
    right = build_cover_tree(points[500:])
    for other in (left, right):
        match_counts = np.zeros((500, len(other.points)), int)
        for left_nodes, other_nodes in find_similar_node_pairs(left, other, 0.98):
            for row, height, column, width in zip(*left_nodes[:2], *other_nodes[:2]):
                match_counts[row : row + height, column : column + width] += 1
        assert match_counts.any() and np.array_equal(
            match_counts, left.points @ other.points.T >= 0.98
        )


def test_pairs_and_components_match_brute_force_across_blocks(spark):
    points = generate_clustered_vectors(3, 420, 3) * np.linspace(0.1, 30, 420)[:, None]
    valid_rows = [
        (n, point.tolist(), int(n % 7 == 0)) for n, point in enumerate(points)
    ]
    valid_rows += [(500 + n, valid_rows[1][1], 0) for n in range(20)] + [
        valid_rows[2],
        (600, [1.0, 0.0], 0),
    ]
    valid_rows += [
        (601, [1e300, 1e299], 0),
        (602, [1e-300, 0.0], 0),
        (603, [-1.0, 0.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    invalid_rows = [
        (700 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)
    ]
    invalid_rows += [
        (800, [1.0, 0.0], None),
        (801, [1.0, 0.0], None),
        (None, [1.0, 0.0], 0),
    ]

    unit_vectors = [
        np.array(vector) / math.hypot(*vector) for _, vector, _ in valid_rows
    ]
    index_pairs = [
        (a, b)
        for a, b in combinations(range(len(valid_rows)), 2)
        if valid_rows[a][2] == valid_rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        if unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    edges = [(valid_rows[a][0], valid_rows[b][0]) for a, b in index_pairs]
    component_ids = reference_connected_components(
        [row[0] for row in valid_rows], edges
    )
    degrees = np.bincount(np.ravel(index_pairs), minlength=len(valid_rows))
    expected = [
        (n, d, component_ids[n], component_ids[n] == n)
        for (n, _, _), d in zip(valid_rows, degrees)
    ]
    expected += [(n, 0, n, True) for n, _, _ in invalid_rows]

    embeddings_df = make_embeddings_df(spark, valid_rows + invalid_rows)
    assert collect_rows(
        near_duplicate_vectors(embeddings_df, block_vectors=10)
    ) == sort_rows(expected)
    distinct_pairs = {tuple(sorted(pair)) for pair in edges if pair[0] != pair[1]}
    representative_pairs = sorted(
        pair for pair in distinct_pairs if not 500 <= pair[1] < 600
    )
    assert (
        collect_rows(similar_pairs(embeddings_df, block_vectors=150))
        == representative_pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_vectors(make_embeddings_df(spark, []))) == []


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    order = np.random.default_rng(0).permutation(40).tolist()
    edges = (
        list(zip(order, order[1:]))
        + [(200, n) for n in range(100, 150)]
        + [(7, 7), (None, 3)]
    )
    actual = collect_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert actual == [(n, 0) for n in range(40)] + [
        (n, 100) for n in [*range(100, 150), 200]
    ]


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    result_df = queries.embedding_duplicates(spark, dataset_dir)
    assert (
        assert_matches_sql(result_df, dataset_dir, statements.EMBEDDING_DUPLICATES_SQL)
        > 0
    )
