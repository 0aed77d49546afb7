"""Distributed connected components using large-star/small-star contraction (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.execution import map_batches, store
from wardlens.operators.joins import salted_join

EDGE_SCHEMA = "node bigint, root bigint"
LINKS_AT_ONCE = 1 << 19


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in the connected component of each node in ``range(size)``."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _star_edges(left: np.ndarray, right: np.ndarray) -> dict:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = find_component_roots(len(nodes), *np.split(node_indices, 2))
    non_root = parent != np.arange(len(nodes))
    return {"node": nodes[non_root], "root": nodes[parent[non_root]]}


def spanning_edges(links: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[dict]:
    """Reduce a task's edge stream to about one edge per node while preserving connectivity."""
    buffer, edge_count = [], 0
    for left, right in links:
        buffer.append((left, right))
        edge_count += len(left)
        if edge_count >= LINKS_AT_ONCE:
            star_edges = _star_edges(*map(np.concatenate, zip(*buffer)))
            buffer = [(star_edges["node"], star_edges["root"])]
            edge_count = len(star_edges["node"])
            if edge_count > LINKS_AT_ONCE // 2:
                yield star_edges
                buffer, edge_count = [], 0
    if edge_count:
        yield _star_edges(*map(np.concatenate, zip(*buffer)))


def _contract_partitions(links: DataFrame) -> DataFrame:
    """Contract components locally within each partition and materialise the result."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return spanning_edges(
            (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
        )

    return store(
        map_batches(
            links.where("node != root").distinct(), contract_partition, EDGE_SCHEMA
        ),
        "links",
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    return salted_join(links, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = links.join(_min_neighbours(links), "node")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    root_assignments = links.selectExpr("explode(array(node, root)) AS node", "root")
    return (
        root_assignments.groupBy("node")
        .agg(F.expr("min(root) != max(root) AS torn"))
        .where("torn")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two bigint columns. The iteration count is logarithmic in the graph size, and each
    iteration is materialised to shared storage. Edges of high-degree nodes are spread across all tasks to avoid skew.
    """
    links = _contract_partitions(links.toDF("node", "root"))
    while not _has_converged(links):
        links = _contract_partitions(_small_star(_large_star(links)))
    return links


def with_component_root(nodes: DataFrame, name: str, links: DataFrame) -> DataFrame:
    """Add a ``root`` column. The node ID column ``name`` must be unique. An isolated node is its own root."""
    roots = connected_components(links).withColumnRenamed("node", name)
    return nodes.join(roots, name, "left").withColumn("root", F.coalesce("root", name))
