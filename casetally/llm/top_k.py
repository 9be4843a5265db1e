"""Exact nearest-neighbour search by inner product.

Queries and data are partitioned into blocks of bounded size, and each pair of blocks is searched
with a pair of cover trees in one task. A task emits at most ``k`` rows per query and block. Neither
side is broadcast or collected, so both can be arbitrarily large.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from casetally.llm.cover_tree import NO_SCORE, DualTreeSearch
from casetally.llm.tasks import ship_library
from casetally.sources.scratch import materialize
from casetally.sources.tables import to_ddl

# Target number of vector components per query or data block. Bounds the memory used by a task.
BLOCK_COMPONENTS = 1 << 20

_RESULT_COLUMNS = dict.fromkeys(["query_id", "query_hash", "vec_id", "score"], "bigint")


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that does not fit a 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by the smaller id, rows with the query's own id are excluded, and a query may have fewer
    than ``k`` matches.

    A row is skipped if its id, its vector or any component is null, or if its squared norm
    overflows 64 bits. Shorter vectors are zero-padded. Duplicate data rows each count as a match.
    Duplicate queries are deduplicated, while queries with the same id but different vectors are
    ranked separately.
    """
    spark = queries.sparkSession
    ship_library(spark)
    queries = _deduplicate_vectors(queries)
    data = _deduplicate_vectors(data)
    num_query_blocks = _blocks(queries, block_components)
    min_blocks_for_parallelism = math.ceil(
        spark.sparkContext.defaultParallelism / num_query_blocks
    )
    num_data_blocks = max(_blocks(data, block_components), min_blocks_for_parallelism)

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(F.hash("vec_id", "vector"), lit(num_blocks))

    def replicate_to_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_block_pair(
        df: DataFrame, query_block: Column, data_block: Column
    ) -> GroupedData:
        block_keys = {"query_block": query_block, "data_block": data_block}
        return (
            df.withColumns(block_keys)
            .repartition(num_query_blocks * num_data_blocks, *block_keys)
            .groupBy(*block_keys)
        )

    hashed_queries = queries.withColumn("hash", xxhash64("vector"))
    candidates = (
        group_by_block_pair(
            hashed_queries,
            hash_to_block(num_query_blocks),
            replicate_to_blocks(num_data_blocks),
        )
        .cogroup(
            group_by_block_pair(
                data,
                replicate_to_blocks(num_query_blocks),
                hash_to_block(num_data_blocks),
            )
        )
        .applyInArrow(
            lambda left, right: _search_cell(left, right, k), to_ddl(_RESULT_COLUMNS)
        )
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and collapse duplicates into a ``copies`` count to avoid skewed blocks."""
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = typed.where(col("vec_id").isNotNull() & (squared_norm < 0.999 * 2.0**63))
    return materialize(
        valid.groupBy("vec_id", "vector").agg(count("*").alias("copies"))
    )


def _blocks(df: DataFrame, block_components: int) -> int:
    num_rows, dim = df.agg(count("*"), F.max(size("vector"))).first()
    return max(1, math.ceil(num_rows * (dim or 1) / block_components))


def _search_cell(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(data):
        return pa.table({name: pa.array([], pa.int64()) for name in _RESULT_COLUMNS})
    data = data.take(
        np.repeat(np.arange(len(data)), np.minimum(data["copies"].to_numpy(), k))
    )
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, data)
    )
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    search = DualTreeSearch(
        query_ids, _to_matrix(queries, dim), data_ids, _to_matrix(data, dim), k
    )
    is_match = search.scores != NO_SCORE
    query_indexes = np.nonzero(is_match)[0]
    columns = (
        query_ids[query_indexes],
        queries["hash"].take(query_indexes),
        search.ids[is_match],
        search.scores[is_match],
    )
    return pa.table(dict(zip(_RESULT_COLUMNS, columns, strict=True)))


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
