"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.lookup import Lookup
from airledger.scratch import materialize, materialize_with_metrics

# Graphs with at most this many edges are labelled in a single task, using tens of MB of memory.
SMALL_GRAPH_EDGES = 1_000_000


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, (a, b) = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "label": nodes[root]})


def _relabel(df: DataFrame, node_col: str, labels: Lookup) -> DataFrame:
    joined = labels.attach(df, node_col, node=node_col, label="new_label")
    return joined.withColumn(node_col, F.coalesce("new_label", node_col)).drop(
        "new_label"
    )


def connected_components(
    edges: DataFrame, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Return the component `label` of every `node` in the bigint edge columns `a` and `b`.

    Uses randomized contraction: each iteration merges every node into the first node of its
    neighbourhood under a new random ordering. This shrinks any graph, including long chains, by a
    constant fraction in expectation (Bögeholz et al., In-database connected component
    analysis, ICDE 2020).
    """
    edges, metrics = materialize_with_metrics(edges.select("a", "b"))
    contractions = []
    while metrics["rows"] > small_graph_edges:
        endpoints = F.array("a", "b")
        neighbours = edges.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        neighbours = neighbours.select("node", F.explode("ends").alias("label"))
        priority = F.struct(F.xxhash64("label", F.lit(len(contractions))), "label")
        contractions.append(
            Lookup.of(
                neighbours.groupBy("node").agg(
                    F.min_by("label", priority).alias("label")
                )
            )
        )
        contracted = _relabel(
            _relabel(edges, "a", contractions[-1]), "b", contractions[-1]
        ).filter("a != b")
        normalized = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(normalized.distinct())

    labels = edges.repartition(1).mapInArrow(
        _label_small_graph, "node bigint, label bigint"
    )
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction.table, "label", Lookup.of(labels)))
    return labels.select("node", "label")
