"""Iterative graph operators that never send all edges of a high-degree node to one task."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import lookup_join
from cardflow.session import get_shuffle_partitions
from cardflow.sources.storage import cached, materialize

MessageFn = Callable[[DataFrame], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node as its ``component``.

    Each iteration contracts every node into its minimum-hash neighbour. This shrinks the graph by
    a constant factor on average, so even a long chain converges in O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        # Add self-loops so that each node counts as its own neighbour.
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
        )
        representative = F.min_by("other", F.xxhash64("other", F.lit(len(mappings))))
        mapping = materialize(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
            "a <> b"
        )
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


@contextmanager
def sender(
    edges: DataFrame, source: str, target: str, edges_per_task: int = 100_000
) -> Iterator[MessageFn]:
    """Yield a message-passing function that joins each ``source`` node's ``value`` to its edges.

    Edges are partitioned once and cached, so each iteration shuffles only the values. The edges of
    a high-degree node are salted and its value is replicated to each salt bucket, so the nodes must
    also have a ``degree`` column.
    """
    num_salts = f"(degree div {edges_per_task} + 1)"
    degrees = edges.groupBy(source).agg(F.count("*").alias("degree"))
    salted_edges = (
        lookup_join(edges, degrees, [source], "inner")
        .selectExpr(*edges.columns, f"pmod(xxhash64({target}), {num_salts}) AS part")
        .repartition(get_shuffle_partitions(edges.sparkSession), source, "part")
    )

    def send_messages(nodes: DataFrame) -> DataFrame:
        replicas = nodes.selectExpr(
            source, "value", f"explode(sequence(0, {num_salts} - 1)) AS part"
        )
        return salted_edges.join(replicas.hint("shuffle_hash"), [source, "part"]).drop(
            "part"
        )

    with cached(salted_edges):
        yield send_messages


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.selectExpr(f"node AS {column}", "component AS _label")
    relabelled = lookup_join(df, mapping, [column]).withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.drop("_label")
