"""Connected components by repeated contraction of the edge list."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from marketflow.plans.shipping import register_module_by_value
from marketflow.plans.staging import stage

register_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` of the undirected edges ``(a, b)``.

    Each Arrow batch of edges is solved independently, so a node of any degree emits one row per
    batch. A node with several roots links them, and the next pass runs on the roots only. Roots are
    chosen by hash, which shrinks even a long chain by a constant factor per pass. The label is an
    arbitrary node of the component.
    """
    node_type = dict(edges.dtypes)["a"]
    labels_by_pass = []
    while True:
        local_roots = edges.select("a", "b").mapInPandas(
            _find_local_roots, f"node {node_type}, rank long, root {node_type}"
        )
        roots = sort_array(collect_set(struct("rank", "root")))["root"]
        node_roots = stage(local_roots.groupBy("node").agg(roots.alias("roots")))
        labels_by_pass.append(node_roots.selectExpr("node", "roots[0] AS component"))
        edges = node_roots.selectExpr("roots[0] AS a", "explode(roots) AS b").where(
            "a != b"
        )
        if edges.isEmpty():
            break

    labels = labels_by_pass.pop()
    for prior_labels in reversed(labels_by_pass):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = prior_labels.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def find_min_reachable_nodes(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes ``0 .. num_nodes - 1``."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for edges in batches:
        endpoints, nodes = pd.factorize(
            np.concatenate([edges["a"], edges["b"]]), sort=True
        )
        ranks = pd.util.hash_array(nodes).view(np.int64)
        order = np.argsort(ranks, kind="stable")
        root = order[
            find_min_reachable_nodes(
                len(nodes), *np.split(np.argsort(order)[endpoints], 2)
            )
        ]
        yield pd.DataFrame(
            {"node": nodes[order], "rank": ranks[root], "root": nodes[root]}
        )
