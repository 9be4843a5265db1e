"""Hamming-distance similarity join on 64-bit fingerprints, implemented with equi-joins.

When split into ``k // 2 + 1`` segments, two fingerprints within distance ``k`` have a segment that
differs in at most one bit. That segment matches exactly once the bit is replaced by a wildcard, so
every single-wildcard variant of every segment is used as a join key and the candidate pairs are
verified. See Zhang et al., "HmSearch: an efficient Hamming distance query processing algorithm".
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from casetally.sources.scratch import broadcast_if_small, materialize

# A segment value shared by more fingerprints than this is a hot bucket and skips the self-join.
MAX_BUCKET_SIZE = 128


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values, possibly duplicated.

    Every edge is within ``max_distance``, and every pair within that distance is connected, either
    directly or, in hot buckets, through one hub. ``max_bucket_size`` therefore does not affect the
    connected components.
    """
    segments = fingerprints.select(
        "fingerprint", _explode_masks(_segment_masks(max_distance)).alias("segment")
    )
    segments = segments.withColumn("value", expr("fingerprint & segment"))
    bucket_sizes = segments.groupBy("segment", "value").count()
    hot_buckets = broadcast_if_small(
        bucket_sizes.where(col("count") > max_bucket_size).drop("count")
    )
    cold_variants = _explode_wildcard_variants(
        segments.join(hot_buckets, ["segment", "value"], "left_anti")
    )
    edges = _find_verified_matches(cold_variants, cold_variants, max_distance).where(
        "a < b"
    )
    if hot_buckets.isEmpty():
        return edges
    hot_segments = materialize(
        segments.join(hot_buckets, ["segment", "value"], "left_semi")
    )
    hot_to_cold_edges = _find_verified_matches(
        _explode_wildcard_variants(hot_segments), cold_variants, max_distance
    )
    hot_fingerprints = hot_segments.select("fingerprint").distinct()
    return edges.union(hot_to_cold_edges).union(
        _link_via_midpoints(hot_fingerprints, max_distance)
    )


def _segment_masks(max_distance: int) -> list[int]:
    num_segments = max_distance // 2 + 1
    bounds = (64 * n // num_segments for n in range(num_segments + 1))
    return [(1 << end) - (1 << start) for start, end in pairwise(bounds)]


def _explode_masks(masks: list[int]) -> Column:
    """Explode unsigned bit masks into one signed long per row."""
    signed_masks = (mask - (mask >> 63 << 64) for mask in masks)
    return explode(expr(f"array({', '.join(f'{mask}L' for mask in signed_masks)})"))


def _explode_wildcard_variants(segments: DataFrame) -> DataFrame:
    """Emit one row per segment bit, with its index (``wildcard``) and the other bits (``rest``)."""
    return (
        segments.withColumn("wildcard", explode(sequence(lit(0), lit(63))))
        .where("getbit(segment, wildcard) = 1")
        .selectExpr(
            "fingerprint",
            "wildcard",
            "value & ~shiftleft(1L, wildcard) AS rest",
            "(segment & ~shiftleft(-1L, wildcard)) = 0 AS opens_segment",
        )
    )


def _find_verified_matches(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Join on wildcard variants and keep the pairs within ``max_distance``.

    Identical segments match on every wildcard, so only their first match is emitted.
    """
    xor_expr = "l.fingerprint ^ r.fingerprint"
    return (
        left.alias("l")
        .join(right.alias("r").hint("merge"), ["rest", "wildcard", "opens_segment"])
        .where(f"bit_count({xor_expr}) <= {max_distance}")
        .where(f"opens_segment OR getbit({xor_expr}, wildcard) = 1")
        .selectExpr("l.fingerprint AS a", "r.fingerprint AS b")
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that preserve exact connectivity, at a cost linear in the fingerprint count.

    Two fingerprints are within ``max_distance`` if and only if some midpoint is within half that
    distance of both. All neighbors of a midpoint are linked to one hub. A midpoint has at most one
    neighbor per bit-flip mask, which is 65 for a distance of 2.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(outer_radius + 1)
        for bits in combinations(range(64), num_bits)
    ]
    midpoints = fingerprints.withColumn("flip", _explode_masks(flip_masks)).selectExpr(
        "fingerprint AS a",
        "fingerprint ^ flip AS midpoint",
        f"bit_count(flip) <= {inner_radius} AS close",
    )
    hub = F.min(when(col("close"), col("a"))).over(Window.partitionBy("midpoint"))
    return midpoints.select("a", hub.alias("b")).where("a != b")
