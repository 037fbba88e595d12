"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Hashable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerloom.session import register_pickle_by_value
from ledgerloom.storage.scratch import materialize

register_pickle_by_value(__name__)

UNION_FIND_MAX_EDGES = 250_000


def connected_components(
    edges: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges ``a``, ``b``.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours,
    then contracts the graph by those labels. A constant fraction of nodes is removed each time, so
    even a long path takes a logarithmic number of iterations, and the edges of high-degree nodes
    are partially aggregated before the shuffle. Once the contracted graph has at most
    ``union_find_max_edges`` edges, a single task finishes it with union-find.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while True:
        mappings.append(materialize(_assign_min_hash_labels(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        edge_count = edges.count()
        if edge_count <= union_find_max_edges:
            break
    if edge_count:
        mappings.append(edges.coalesce(1).mapInPandas(_union_find, mappings[0].schema))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", coalesce("later", "component").alias("component"))
    return labels


def _assign_min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        struct(xxhash64(lit(seed), col), F.col(col).alias("node")) for col in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*hashed_nodes).alias("draw")
        )
        .groupBy("node")
        .agg(F.min("draw")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("a", "new_a"), "a")
        .join(labels.toDF("b", "new_b"), "b")
        .where(F.col("new_a") != F.col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    # Label each component with its minimum node so labels are deterministic across task retries.
    min_nodes: dict[Hashable, Hashable] = {}
    for node in sorted(nodes):
        min_nodes.setdefault(find_root(node), node)
    yield pd.DataFrame(
        {"node": nodes, "component": [min_nodes[find_root(node)] for node in nodes]}
    )
