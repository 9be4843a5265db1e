"""Find connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, and a path shrinks geometrically rather than by one edge per iteration. Components that have
converged to a star around their smallest node are excluded from later iterations. Each iteration
is materialized, which truncates the query plan and tolerates executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from casetally.operators.timeline import Timeline, partition_min, total
from casetally.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the components of multiple undirected graphs, given edges ``graph``, ``a``, ``b``.

    Returns ``graph``, ``node``, its component's smallest node as ``root``, and the component's
    ``size``. Duplicate edges and self-loops are ignored.
    """
    converged_dfs = []
    edges = materialize(edges.where("a != b"))
    while True:
        contracted = materialize(_small_star(_large_star(edges)))
        converged_dfs.append(contracted.where("size IS NOT NULL"))
        edges = contracted.where("size IS NULL")
        if edges.isEmpty():
            break
    members = expr("IF(is_first_leaf, array(a, b), array(a))")
    return reduce(DataFrame.union, converged_dfs).select(
        "graph", explode(members).alias("node"), col("b").alias("root"), "size"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each centre's larger neighbours to the minimum of its neighbourhood (``parent``).

    Edges of a converged star are unchanged, and are the only ones with a non-null ``size``.
    """
    symmetric_edges = edges.selectExpr(
        "graph", "inline(array((a AS node, b AS centre), (b AS node, a AS centre)))"
    )
    degrees = Timeline.of_repeating(symmetric_edges, ["node", "graph"], ["centre"]).add(
        degree=total(lit(1))
    )
    neighbourhoods = Timeline.of(degrees.rows, ["centre", "graph"], ["node"]).add(
        smallest=partition_min("node"),
        neighbours=total(lit(1)),
        leaves=total(expr("INT(degree = 1 AND node > centre)")),
    )
    return neighbourhoods.rows.where("node > centre").selectExpr(
        "graph",
        "node",
        "least(smallest, centre) AS parent",
        "IF(leaves = neighbours, leaves + 1, NULL) AS size",
        "node = smallest AS is_first_leaf",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    parents = Timeline.of(edges, ["node", "graph"], ["parent"]).add(
        smallest=partition_min("parent")
    )
    return parents.rows.selectExpr(
        "graph",
        "IF(parent = smallest, node, parent) AS a",
        "smallest AS b",
        "size",
        "is_first_leaf",
    )
