"""Fuzzy string matching within edit distance 2, without a cross join.

When a string is split into equal chunks, two edits affect at most two chunks and the rest match
exactly. Each reference string is therefore indexed by signatures of what remains after masking two
chunks, and each query string probes every length and offset that two edits allow. Strings become
candidates only if three quarters of their content agree, no match is missed, and the number of
signatures is independent of string length. This is the pigeonhole filter of Pass-Join (Li et al.,
VLDB 2011).

Many strings can still share a signature, such as one name with thousands of serial numbers. Instead
of generating all pairs for such a hot signature, the search recurses on the masked quarter.
"""

from itertools import batched, combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    col,
    concat,
    expr,
    floor,
    inline,
    levenshtein,
    lit,
    md5,
    struct,
    substring,
    unhex,
    xxhash64,
)

from casetally.operators.versions import first_per_key
from casetally.sources.scratch import materialize

MAX_EDITS = 2
CHUNKS = 8
MAX_PARTNERS = 256

type Mask = tuple[int, int, int, int]


def _build_masks(edits: int) -> list[Mask]:
    """Build masks: two chunk indexes, the first chunk's length change, and the total change."""
    # A single edit affects one chunk, so masking each chunk once is enough.
    chunk_pairs = (
        combinations(range(CHUNKS), 2) if edits > 1 else batched(range(CHUNKS), 2)
    )
    masks = set()
    for first, second in chunk_pairs:
        if second == first + 1:
            # Adjacent chunks form one gap, which also covers two edits within a single chunk.
            masks |= {
                (first, second, 0, length_delta)
                for length_delta in range(-edits, edits + 1)
            }
        else:
            deltas = product((-1, 0, 1), repeat=2)
            masks |= {
                (first, second, delta1, delta1 + delta2) for delta1, delta2 in deltas
            }
    return sorted(masks)


def _compute_signatures(df: DataFrame, masks: list[Mask]) -> DataFrame:
    """Return one row per ``_id`` and mask, with a signature of the unmasked text.

    Input and output both have the columns ``_id``, ``signature`` and ``text``. The output signature
    incorporates the input signature, and the output text is the masked portion.
    """
    masks_sql = ", ".join(f"struct{mask}" for mask in masks)
    exploded_masks = inline(expr(f"array({masks_sql})")).alias(
        "first", "second", "shift", "growth"
    )
    first, second, shift, length_delta = map(
        col, ("first", "second", "shift", "growth")
    )
    reference_length = col("length") - length_delta

    def boundary(chunk: Column, offset: Column | int = 0) -> Column:
        return floor(reference_length * chunk / CHUNKS).cast("int") + offset

    boundaries = [
        boundary(first),
        boundary(first + 1, shift),
        boundary(second, shift),
        boundary(second + 1, length_delta),
    ]
    segments = [
        substring("text", start + 1, end - start)
        for start, end in pairwise([lit(0), *boundaries, col("length")])
    ]
    return (
        df.select("*", char_length("text").alias("length"))
        .select("*", exploded_masks)
        .where(reference_length >= 0)
        .select(
            "_id",
            xxhash64(
                "signature", reference_length, first, second, *segments[::2]
            ).alias("signature"),
            concat(*segments[1::2]).alias("text"),
        )
    )


def _find_candidate_pairs(
    queries: DataFrame, references: DataFrame, edits: int
) -> DataFrame:
    """Return ``(_id, _known_id)`` pairs that share a signature, recursing on hot signatures."""
    probes = _compute_signatures(queries, _build_masks(edits))
    index = _compute_signatures(
        references, [mask for mask in _build_masks(edits) if not any(mask[2:])]
    )
    # Strings that differ in at most two characters are all true matches, so never split them.
    splittable = index.where(char_length("text") > MAX_EDITS)
    hot_signatures = (
        splittable.groupBy("signature").count().where(col("count") > MAX_PARTNERS)
    )

    def join_probes(index_entries: DataFrame) -> DataFrame:
        reference_ids = index_entries.selectExpr("signature", "_id AS _known_id").hint(
            "merge"
        )
        return probes.join(reference_ids, "signature").select("_id", "_known_id")

    def filter_by_signatures(df: DataFrame, signatures: DataFrame) -> DataFrame:
        return materialize(df.join(signatures, "signature", "left_semi"))

    if hot_signatures.isEmpty():
        return join_probes(index)
    hot_signatures = materialize(hot_signatures)
    hot_probes = filter_by_signatures(probes, hot_signatures)
    hot_index = filter_by_signatures(index, hot_probes.select("signature").distinct())
    non_skewed_index = index.join(hot_signatures, "signature", "left_anti")
    return join_probes(non_skewed_index).union(
        _find_candidate_pairs(hot_probes, hot_index, edits)
    )


def match_within_two_edits(
    queries: DataFrame, references: DataFrame, text: str, prefer: str
) -> DataFrame:
    """Return the rows of ``queries`` that match a reference within Levenshtein distance 2.

    Adds the closest row of ``references`` as the struct ``nearest``, and its ``distance``. Ties are
    broken by the highest value of the ``prefer`` column. ``text`` must be unique on both sides.
    Only digests are shuffled with the signatures; strings are joined back once per candidate pair.

    Most typos are a single edit, which takes 12 signatures to find. Only the unmatched rows need
    the 224 signatures for two edits.
    """
    one_edit_matches = materialize(
        _match_nearest(queries, references, text, prefer, edits=1)
    )
    unmatched = queries.join(one_edit_matches.select(text), text, "left_anti")
    return one_edit_matches.unionByName(
        _match_nearest(unmatched, references, text, prefer, MAX_EDITS)
    )


def _match_nearest(
    queries: DataFrame, references: DataFrame, text: str, prefer: str, edits: int
) -> DataFrame:
    digest = unhex(md5(col(text)))
    initial_cols = [
        digest.alias("_id"),
        lit(0).alias("signature"),
        col(text).alias("text"),
    ]
    candidates = _find_candidate_pairs(
        queries.select(initial_cols), references.select(initial_cols), edits
    ).distinct()
    reference_lookup = references.select(
        digest.alias("_known_id"), struct(*references.columns).alias("nearest")
    )
    matches = (
        candidates.join(reference_lookup, "_known_id")
        .join(queries.withColumn("_id", digest), "_id")
        .withColumn("distance", levenshtein(text, f"nearest.{text}", edits))
        .where("distance >= 0")
    )
    closest_first = ["distance", f"nearest.{prefer} DESC", f"nearest.{text}"]
    return first_per_key(matches, ["_id", text], closest_first).drop("_id", "_known_id")
