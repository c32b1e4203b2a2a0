"""Connected components of the near-duplicate graph."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.frames import materialize_with_metric
from barlake.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list with its ``component``, the smallest reachable id.

    Edges point from the larger id to the smaller. Each iteration shortcuts a node's minimum edge
    to its grandparent (pointer jumping) and moves its other edges to its minimum neighbour (after
    Liu and Tarjan, 2019). Path lengths halve each time, until only star graphs remain. Every
    iteration is materialized in the shared scratch space. A star's root is a hot key, but it is
    only aggregated or used to join two materialized tables, where AQE splits skewed partitions.
    """
    edges_df = _orient_edges(pairs_df, *map(F.col, pairs_df.columns))
    is_active = F.isnotnull("lowest") & (F.col("degree") > 1)
    while True:
        endpoints_df = edges_df.selectExpr(
            "stack(2, child, parent, parent, NULL) AS (node, target)"
        )
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("target").alias("lowest"), F.count("*").alias("degree")
        )
        nodes_df, active_count = materialize_with_metric(
            nodes_df, F.count_if(is_active)
        )
        if not active_count:
            return nodes_df.select(
                "node", F.coalesce("lowest", "node").alias("component")
            )
        active_df = nodes_df.filter(is_active).select("node", "lowest")
        for endpoint in ("child", "parent"):
            edges_df = edges_df.join(
                active_df.toDF(endpoint, f"below_{endpoint}"), endpoint, "left"
            )
        is_non_min_edge = F.col("below_child") < F.col("parent")
        src = F.when(is_non_min_edge, F.col("below_child")).otherwise(F.col("child"))
        edges_df = _orient_edges(edges_df, src, F.coalesce("below_parent", "parent"))


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    return materialize(edges_df.filter(src != dst).select(*endpoints).distinct())


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place. ``labels`` maps each index to the smallest in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents
