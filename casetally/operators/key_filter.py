"""Use a Bloom filter to drop rows that cannot match a set of keys before a shuffle.

A key set quickly becomes too large to broadcast, but its Bloom filter has a bounded size: each key
sets four bits in one row of a table with at most ``BLOCKS`` rows. There are no false negatives. The
false positive rate is about 0.1% at 5 million keys and 10% at 25 million, so the number of keys
affects performance but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, collect_set, expr

from casetally.sources.scratch import materialize

BLOCKS = 1 << 19

_WORD_COLUMNS = ("_word0", "_word1", "_word2", "_word3")


class KeyFilter:
    """Bloom filter over the SQL expressions in ``key``, built in a single scan of ``df``.

    A ``lazy`` filter is instead recomputed by each job that uses it, so it needs no scratch space.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], lazy: bool = False) -> None:
        self.key = key
        word_exprs = (
            bit_or(mask).alias(word_col)
            for word_col, mask in _build_bit_masks(key).items()
        )
        blocks = df.groupBy(_block(key).alias("_block")).agg(*word_exprs)
        self._blocks = blocks if lazy else materialize(blocks)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return rows with a matching key, plus false positives. Key types must match the filter's."""
        return self._joined(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passing``. None of these rows has a matching key."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        bit_conditions = [
            col(word_col).bitwiseAND(mask) != 0
            for word_col, mask in _build_bit_masks(self.key).items()
        ]
        block_condition = _block(self.key) == col("_block")
        return df.join(broadcast(self._blocks), [block_condition, *bit_conditions], how)

    def hashes(self, modulus: int) -> list[int]:
        """Return the distinct ``pmod(hash(key), modulus)`` values. ``modulus`` must divide ``BLOCKS``."""
        return self._blocks.select(collect_set(col("_block") % modulus)).first()[0]


def _block(key: Sequence[str]) -> Column:
    return expr(f"pmod(hash({', '.join(key)}), {BLOCKS})")


def _build_bit_masks(key: Sequence[str]) -> dict[str, Column]:
    hash_expr = f"xxhash64({', '.join(key)})"
    return {
        word_col: expr(f"shiftleft(1L, int(shiftright({hash_expr}, {6 * index}) & 63))")
        for index, word_col in enumerate(_WORD_COLUMNS)
    }
