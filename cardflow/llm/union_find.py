"""Distributed union-find.

Each task runs union-find on its own edges and keeps one root per local component. When a node gets
different roots in different tasks, new edges connect those roots, and the step repeats on this
smaller, roots-only graph. A high-degree node therefore shuffles one row per task, not one per edge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.arrays import mix64
from cardflow.llm.corpus import store
from cardflow.operators.joins import lookup_join
from cardflow.tasks import Batches, map_batches


def find_roots(edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Map each node ``id`` to ``root``, an arbitrary member of its connected component.

    ``edges`` has columns ``(a, b)`` and should already be materialized.
    """
    levels = []
    while n_edges := edges.count():
        coalesced = edges.coalesce(-(-n_edges // edges_per_task))
        forest = _local_forests(coalesced, len(levels), edges_per_task)
        min_root = F.min_by("local_root", "priority").over(Window.partitionBy("id"))
        level = store(forest.select("id", "local_root", min_root.alias("root")))
        levels.append(level.select("id", "root").distinct())
        edges = level.filter("local_root <> root").selectExpr(
            "local_root AS a", "root AS b"
        )

    roots = levels.pop() if levels else edges.selectExpr("a AS id", "b AS root")
    for level in reversed(levels):
        parents = roots.selectExpr("id AS root", "root AS top")
        roots = lookup_join(level, parents, ["root"]).selectExpr(
            "id", "coalesce(top, root) AS root"
        )
    return store(roots)


def min_component_labels(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges ``(a, b)``."""
    parents = np.arange(n_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        a, b = parents[a], parents[b]
    return parents


def _local_forests(edges: DataFrame, level: int, edges_per_task: int) -> DataFrame:
    def build_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[col].to_numpy() for col in "ab" for batch in batches]
        )
        # Rehash node priorities at each level so a chain does not shrink by just one node per level.
        priorities, first_idx, nodes = np.unique(
            mix64(mix64(endpoints) + np.uint64(level)).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        ids = endpoints[first_idx]
        roots = min_component_labels(len(first_idx), *np.split(nodes, 2))
        return pa.record_batch(
            {"id": ids, "local_root": ids[roots], "priority": priorities[roots]}
        )

    def build_forests(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield build_forest(buffer)
                buffer = []
        if buffer:
            yield build_forest(buffer)

    return map_batches(
        edges, build_forests, "id bigint, local_root bigint, priority bigint"
    )
