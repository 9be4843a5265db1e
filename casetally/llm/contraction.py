"""Connected components of a graph with 64-bit integer node ids, by iterative contraction.

In each iteration, tasks find the components within their own blocks of edges. Every node is
relabeled to the local root with the lowest priority value, and only edges that still connect
different nodes are kept. A node's new label therefore ranks no later than any of its neighbours.
Priorities are rehashed in every iteration, so the graph shrinks geometrically even if no block
contains two adjacent edges. See Bögeholz et al., "In-database connected component analysis" (2020).

No step collects all edges of a node or component in one task, and every iteration is materialized
to shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from casetally.llm.hashing import mix64
from casetally.llm.tasks import ship_library
from casetally.sources.scratch import materialize

EDGES_PER_BLOCK = 500_000


def compute_component_labels(
    edges_df: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return a ``node`` and its component ``label`` for each endpoint of the edges ``a``, ``b``.

    The label is the id of one representative node in the component.
    """
    ship_library(edges_df.sparkSession)
    edges_df = materialize(edges_df.select("a", "b"))
    label_mappings: list[DataFrame] = []
    while not label_mappings or not edges_df.isEmpty():
        label_mappings.append(
            materialize(
                _select_roots_by_priority(
                    edges_df, len(label_mappings), edges_per_block
                )
            )
        )
        relabeled_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", label_mappings[-1]), "b", label_mappings[-1]
        )
        edges_df = materialize(
            relabeled_df.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    labels_df = label_mappings.pop()
    while label_mappings:
        labels_df = materialize(
            _relabel_nodes(label_mappings.pop(), "label", labels_df)
        )
    return labels_df.select("node", "label")


def _relabel_nodes(df: DataFrame, col_name: str, labels_df: DataFrame) -> DataFrame:
    """Replace the node ids in ``col_name`` with their labels, leaving unmatched ids unchanged.

    Uses a plain join so that adaptive query execution can split partitions skewed by a hot node.
    """
    mapping_df = labels_df.select(
        col("node").alias(col_name), col("label").alias("new")
    )
    return (
        df.join(mapping_df, col_name, "left")
        .withColumn(col_name, coalesce("new", col_name))
        .drop("new")
    )


def _select_roots_by_priority(
    edges_df: DataFrame, seed: int, edges_per_block: int
) -> DataFrame:
    def find_roots_per_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, num_edges = [], 0
        for batch in batches:
            block.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_edges += len(batch)
            if num_edges >= edges_per_block:
                yield _find_local_roots(np.hstack(block), seed)
                block, num_edges = [], 0
        if num_edges:
            yield _find_local_roots(np.hstack(block), seed)

    return (
        edges_df.select("a", "b")
        .mapInArrow(find_roots_per_block, "node bigint, root bigint, priority bigint")
        .groupBy("node")
        .agg(min_by("root", "priority").alias("label"))
    )


def _find_local_roots(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Run union-find on a 2 x n edge array, rooting each component at its lowest-hash node."""
    nodes, indexes = np.unique(edges, return_inverse=True)
    priority = mix64(nodes.view(np.uint64), seed).view(np.int64)
    order = np.argsort(priority)
    nodes, priority, (a, b) = nodes[order], priority[order], np.argsort(order)[indexes]
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return pa.record_batch(
        {"node": nodes, "root": nodes[parent], "priority": priority[parent]}
    )
