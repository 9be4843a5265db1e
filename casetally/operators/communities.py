"""Detect communities in a weighted graph using average-linkage clustering with parallel merges.

The affinity of two clusters is the edge weight between them, relative to the weight expected by
chance from their weighted degrees. Each iteration merges mutual nearest neighbours, along with any
lower-weight clusters whose nearest neighbour is in that pair. It stops when no affinity meets the
threshold, so the graph determines the number of clusters. See Sumengen et al., "Scaling
Hierarchical Agglomerative Clustering to Billion-sized Datasets" (2021).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from casetally.functions.numbers import sums
from casetally.sources.scratch import materialize

# Prevents a singleton hub node from merging into a tiny cluster that has high affinity by chance.
MIN_SHARE_OF_NODE = 0.02


def detect_communities(edges: DataFrame, min_affinity: float) -> DataFrame:
    """Return each ``node`` and its community (``group``), given edges ``a``, ``b``, ``weight``."""
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight")
    edges = materialize(symmetric_edges.groupBy("a", "b").agg(*sums("weight")))
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    assignments = edges.selectExpr("a AS node", "a AS group").distinct()
    while not (
        merges := materialize(_find_merges(edges, min_affinity / total_weight))
    ).isEmpty():
        assignments = _apply_merges(assignments, "group", merges)
        merged_edges = _apply_merges(_apply_merges(edges, "a", merges), "b", merges)
        edges = materialize(merged_edges.groupBy("a", "b").agg(*sums("weight")))
    return assignments.select("node", "group")


def _find_merges(edges: DataFrame, threshold: float) -> DataFrame:
    """Return the ``old`` and ``new`` label of each cluster that merges in this iteration."""
    weighted_degree = F.sum("weight").cast("double")
    degrees = edges.groupBy("a").agg(
        weighted_degree, when(expr("bool_and(a != b)"), weighted_degree).otherwise(0)
    )
    # Tie-breaking is symmetric, so the highest-affinity edge is always chosen by both endpoints.
    sort_key = (
        "(attraction, hash(least(a, b), greatest(a, b)), least(a, b), greatest(a, b))"
    )
    nearest_neighbours = (
        edges.where("a != b")
        .join(degrees.toDF("a", "mass_a", "lone_a"), "a")
        .join(degrees.toDF("b", "mass_b", "lone_b"), "b")
        .withColumn("attraction", expr("weight / (mass_a * mass_b)"))
        .where(col("attraction") >= threshold)
        .where(col("weight") >= MIN_SHARE_OF_NODE * greatest("lone_a", "lone_b"))
        .groupBy("a")
        .agg(expr(f"max_by((b, mass_a <= mass_b AS is_lighter), {sort_key}) AS choice"))
        .select("a", "choice.*")
    )
    mutual_merges = (
        nearest_neighbours.groupBy(
            least("a", "b").alias("new"), greatest("a", "b").alias("other")
        )
        .count()
        .where("count = 2")
        .selectExpr("explode(array(new, other)) AS b", "new")
    )
    neighbour_merges = (
        nearest_neighbours.where("is_lighter")
        .join(mutual_merges, "b")
        .select("a", "new")
    )
    return mutual_merges.union(neighbour_merges).toDF("old", "new").distinct()


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "new"), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")
