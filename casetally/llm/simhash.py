"""Near-duplicate document detection with SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, row_number, struct
from xxhash import xxh64_intdigest

from casetally.llm.columns import (
    text_hash,
    unique_column_name,
    text_or_empty,
    with_lookup,
)
from casetally.llm.contraction import compute_component_labels
from casetally.llm.hamming import MAX_BUCKET_SIZE, find_near_duplicate_edges
from casetally.llm.tasks import as_bytes, with_computed_columns
from casetally.sources.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash of the text as eight little-endian bytes.

    A bit is set if it is set in more than half of the shingle hashes.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` over all shingles, including repeats, with A-Z lowercased.

    A text shorter than ``shingle_words`` is treated as a single shingle. A text without words has
    fingerprint 0, and tied bits resolve to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, pa.Array]:
        packed = b"".join(fingerprint(text, shingle_words) for text in as_bytes(texts))
        return {"fingerprint": pa.array(np.frombuffer(packed, "<i8"))}

    return with_computed_columns(
        docs, text_or_empty(), compute_fingerprints, {"fingerprint": "bigint"}
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    its ids are null. ``is_first`` flags that document, with ``text_hash`` breaking ties between
    texts that share the id. Fingerprints are deduplicated first, so exact duplicates add no search
    cost.
    """
    texts = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    fingerprints = materialize(with_fingerprint(texts, shingle_words).drop("text"))
    sort_key = struct(isnull("doc_id").alias("is_null"), "doc_id", "text_hash")
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    labels = compute_component_labels(
        find_near_duplicate_edges(
            deduplicated.select("fingerprint"), max_distance, max_bucket_size
        )
    )
    labelled = deduplicated.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    first_by_label = materialize(
        labelled.groupBy("label").agg(F.min("first").alias("first_linked"))
    )
    first_by_node = labels.join(first_by_label, "label").selectExpr(
        "node AS fingerprint", "first_linked"
    )
    representatives = deduplicated.join(
        first_by_node, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(first_linked, first) AS first")
    # With both sides materialized, adaptive query execution can split skewed fingerprint keys.
    return fingerprints.join(materialize(representatives), "fingerprint").select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each near-duplicate group, unchanged.

    Ties between rows with the same id and text are broken by the remaining columns.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = (
        groups.where("is_first")
        .groupBy("doc_id", "text_hash")
        .agg(count("*").alias("rows"))
    )
    count_col = unique_column_name(docs, "rows")
    row_number_col = unique_column_name(docs, "place")
    join_keys = {"doc_id": col("doc_id"), "text_hash": text_hash()}
    with_counts = with_lookup(
        docs,
        materialize(representatives),
        join_keys,
        lambda lookup: {count_col: lookup["rows"]},
    )
    tiebreaker = struct(
        *(docs[i] for i, name in enumerate(docs.columns) if name != "text")
    )
    dedup_window = Window.partitionBy(*join_keys.values()).orderBy(
        tiebreaker.cast("string")
    )
    duplicates = with_counts.where(col(count_col) > 1).withColumn(
        row_number_col, row_number().over(dedup_window)
    )
    deduplicated = duplicates.where(col(row_number_col) == 1).drop(row_number_col)
    return with_counts.where(col(count_col) == 1).union(deduplicated).drop(count_col)
