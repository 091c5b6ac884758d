"""Shuffle-free Bloom filter pre-filtering for key sets that are too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tillroll.operators.sizing import get_small_table_bytes
from tillroll.sources.tables import materialize

_BYTES_PER_WORD = 16


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a table of at most ``size`` 64-bit words, small enough to broadcast.

    Each key sets three bits in one word. The false positive rate grows with the key count, so an exact join must follow.
    """

    types: Sequence[tuple[str, str]]
    size: int
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        """Build a Bloom filter using all columns of ``keys`` as a composite key. Duplicates and nulls are allowed."""
        size = max(get_small_table_bytes(keys.sparkSession) // _BYTES_PER_WORD, 1)
        word_index, mask = _bloom_index_and_mask(keys.dtypes, size)
        return cls(
            keys.dtypes,
            size,
            keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits")),
        )

    def stored(self) -> "Sieve":
        """Return a materialized copy of the filter for reuse across jobs."""
        return replace(self, words=materialize(self.words))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        word_index, mask = _bloom_index_and_mask(self.types, self.size)
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        words = broadcast(self.words)
        return df.join(words, might_contain, "left_semi"), df.join(
            words, might_contain, "left_anti"
        )


def _bloom_index_and_mask(
    dtypes: Sequence[tuple[str, str]], size: int
) -> tuple[Column, Column]:
    hash_expr = f"xxhash64({', '.join(f'try_cast(`{name}` AS {dtype})' for name, dtype in dtypes)})"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return expr(f"pmod({hash_expr}, {size})"), expr(mask_expr)
