"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, 2006) with dual-tree traversal.

Level 0 is a single node of radius 2, and the radius halves at each level. A node's children cover
its points and are separated by more than their radius; the first child shares its parent's centre.
The leaves are the individual points. Points are ordered so that every node is a contiguous range
starting at its centre, so a tree is fully described by the level at which each point first becomes
a centre (the ``born`` array).
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from barlake.llm.texts import ranges, run_starts

# Safety margin on distance bounds, so that rounding errors never prune or accept a pair.
DISTANCE_TOLERANCE = 1e-6

_NODE_BATCH_SIZE = 256


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray | float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree_layout(
    points: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree and return the point order and the level at which each point becomes a centre.

    The tree is deep enough that all pairs between two neighbouring nodes meet the threshold.
    """
    depth = math.ceil(math.log2(8 / cosine_to_distance(threshold)))
    order = np.arange(len(points))
    born = np.full(len(points), depth + 1, np.int32)
    born[0] = 0
    for level in range(1, depth + 1):
        min_cosine = 1 - (2.0 ** (1 - level)) ** 2 / 2
        for start, stop in pairwise([*np.flatnonzero(born < level), len(points)]):
            if stop - start > 1:
                centres = _assign_centres(points[order[start:stop]], min_cosine)
                child_order = np.argsort(centres, kind="stable")
                order[start:stop] = order[start:stop][child_order]
                born[start + np.flatnonzero(run_starts(centres[child_order]))[1:]] = (
                    level
                )
    return order, born


def _assign_centres(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily assign each point a centre index. Any uncovered point becomes a new centre."""
    centres = np.full(len(points), -1)
    for i, point in enumerate(points):
        if centres[i] < 0:
            centres[i:][(centres[i:] < 0) & (points[i:] @ point >= min_cosine)] = i
            centres[i] = i
    return centres


class Nodes(NamedTuple):
    """Tree nodes as point ranges. A radius is the maximum distance from the range's first point."""

    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    def take(self, indexer: np.ndarray) -> "Nodes":
        """Select nodes by index array, boolean mask or slice."""
        return Nodes(*(column[indexer] for column in self))


class CoverTree:
    """A cover tree built from points and levels in the order given by :func:`build_tree_layout`."""

    def __init__(self, points: np.ndarray, born: np.ndarray):
        self.points, self._levels = points, []
        for level in range(born.max() + 1):
            starts = np.flatnonzero(born <= level)
            sizes = np.diff(starts, append=len(points))
            distances = np.linalg.norm(
                points - points[np.repeat(starts, sizes)], axis=1
            )
            self._levels.append(
                Nodes(starts, sizes, np.maximum.reduceat(distances, starts))
            )
        self.root = self._levels[0]

    def within(self, level: int, ancestors: Nodes) -> Nodes:
        """Return the descendants of ``ancestors`` at the given level."""
        nodes = self._levels[min(level, len(self._levels) - 1)]
        start_idx = np.searchsorted(nodes.starts, ancestors.starts)
        stop_idx = np.searchsorted(nodes.starts, ancestors.starts + ancestors.sizes)
        return nodes.take(ranges(start_idx, stop_idx - start_idx))


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[Nodes, Nodes]]:
    """Yield node pairs covering exactly the point pairs with cosine >= ``threshold``, once each.

    Uses a dual-tree traversal. A node pair is pruned if its centre distance exceeds the distance
    threshold plus both radii, and accepted whole if it is below that threshold minus both radii.
    """
    max_distance = cosine_to_distance(threshold)
    stack = [(1, left.root, right.root)]
    while stack:
        level, node, candidates = stack.pop()
        left_children = left.within(level, node)
        right_children = right.within(level, candidates)
        right_centres = right.points[right_children.starts].T
        for offset in range(0, len(left_children.starts), _NODE_BATCH_SIZE):
            batch = left_children.take(slice(offset, offset + _NODE_BATCH_SIZE))
            cosines = left.points[batch.starts] @ right_centres
            prune_bound = batch.radii[:, None] + (
                right_children.radii + max_distance + DISTANCE_TOLERANCE
            )
            rows, columns = np.nonzero(2 - 2 * cosines <= prune_bound**2)
            lhs = batch.take(rows)
            rhs = right_children.take(columns)
            cosines = cosines[rows, columns]
            is_leaf_pair = (lhs.sizes == 1) & (rhs.sizes == 1)
            all_similar = (
                cosine_to_distance(cosines) + lhs.radii + rhs.radii + DISTANCE_TOLERANCE
                < max_distance
            )
            is_match = np.where(is_leaf_pair, cosines >= threshold, all_similar)
            if is_match.any():
                yield lhs.take(is_match), rhs.take(is_match)
            unresolved = np.flatnonzero(~is_leaf_pair & ~all_similar)
            for pair_indices in np.split(
                unresolved, np.flatnonzero(run_starts(rows[unresolved]))
            )[1:]:
                stack.append(
                    (level + 1, lhs.take(pair_indices[:1]), rhs.take(pair_indices))
                )
