"""Compute connected components by iterative graph contraction.

In each iteration, every task merges the links in its partition into local clusters. Clusters that share
a node become linked nodes in a smaller graph for the next iteration. Each cluster is labelled by its
member with the lowest random priority, so the graph shrinks by a constant factor per iteration on
average, regardless of its diameter (Bögeholz, Brand and Todor, 2020).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlag.functions import exprs
from roadlag.operators.roads import road_points
from roadlag.operators.skew import lookup
from roadlag.storage.paths import materialize

LINKS_PER_TASK = 1_000_000


def road_components(roads: DataFrame) -> DataFrame:
    """Return each way's connected component: its minimum way_id (component_id) and its number of ways.

    Ways are connected if they share a vertex. All ways at a vertex are linked to the one with the lowest way_id.
    """
    vertices = road_points(roads).selectExpr("way_id AS node", "lon", "lat")
    junctions = (
        vertices.groupBy("lon", "lat")
        .agg(*exprs("min(node) AS neighbour", "min(node) < max(node) AS is_shared"))
        .filter("is_shared")
    )
    labels = component_labels(lookup(vertices, junctions, ["lon", "lat"]))
    ways = (
        roads.selectExpr("way_id AS node")
        .distinct()
        .join(labels, "node", "left")
        .selectExpr("node AS way_id", "coalesce(label, node) AS label")
    )
    components = ways.groupBy("label").agg(
        *exprs("min(way_id) AS component_id", "count(*) AS component_size")
    )
    return lookup(ways, components, ["label"]).drop("label")


def component_labels(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each node of an undirected graph (node, neighbour; both bigint) with its component's representative.

    Isolated nodes are omitted. `links_per_task` is an approximate upper bound on partition size.
    """
    links = materialize(
        links.select("node", "neighbour").filter("node != neighbour"), "links"
    )
    num_links = links.count()
    labels_by_level = []
    for level in itertools.count():
        num_partitions = max(math.ceil(2 * num_links / links_per_task), 1)
        merged = (
            _deal_out(links.filter("node != neighbour"), num_partitions, level)
            .mapInArrow(_merge_links, "node bigint, cluster bigint, priority bigint")
            .groupBy("node")
            # A node belongs to at most one cluster per partition, which bounds the collected set.
            .agg(
                *exprs(
                    "min_by(cluster, priority) AS label",
                    "collect_set(cluster) AS clusters",
                )
            )
        )
        clusters = materialize(merged, "components")
        labels_by_level.append(clusters.select("node", "label"))
        num_links = clusters.selectExpr("sum(size(clusters) - 1)").first()[0]
        if not num_links:
            break
        links = clusters.selectExpr("label AS node", "explode(clusters) AS neighbour")

    labels = labels_by_level.pop()
    for children in reversed(labels_by_level):
        parents = labels.selectExpr("node AS label", "label AS merged")
        labels = lookup(children, parents, ["label"], "left").selectExpr(
            "node", "coalesce(merged, label) AS label"
        )
    return labels


def _deal_out(links: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Range-partition the links in both directions and add seeded node priorities.

    This co-locates a node's links while splitting high-degree nodes across partitions.
    """
    symmetric = links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    partitioned = (
        symmetric.distinct().repartitionByRange(tasks, "node", "neighbour")
        if tasks > 1
        else links.repartition(1)
    )
    return partitioned.selectExpr(
        "*",
        *(
            f"xxhash64({col}, {seed}) AS {col}_priority"
            for col in ("node", "neighbour")
        ),
    )


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, mapping each node to the lowest-priority node in its local component."""
    batches = list(batches)
    if not batches:
        return
    node, neighbour, node_priority, neighbour_priority = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_idx, inverse_idx = np.unique(
        np.concatenate([node, neighbour]), return_index=True, return_inverse=True
    )
    priorities = np.concatenate([node_priority, neighbour_priority])[first_idx]
    priority_order = np.argsort(priorities, kind="stable")
    nodes = nodes[priority_order]
    priorities = priorities[priority_order]
    left, right = np.argsort(priority_order)[inverse_idx].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    yield pa.record_batch(
        {"node": nodes, "cluster": nodes[parent], "priority": priorities[parent]}
    )
