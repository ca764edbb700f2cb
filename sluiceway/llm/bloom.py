"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a table with a configurable number of rows."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.storage import materialize

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


class BloomFilter:
    """A Bloom filter over the ``key`` column, stored as a broadcast table of at most ``blocks`` rows of eight 64-bit words.

    Each key sets one bit in every word of its block. At 32, 64 and 128 keys per block, the false positive rate is
    about 0.1%, 3% and 30%, respectively. Null is treated as a regular key, and an empty filter matches nothing.
    """

    def __init__(self, keys: DataFrame, key: str, blocks: int) -> None:
        self._block = F.pmod(F.xxhash64(key), F.lit(blocks))
        bit_positions = (
            F.shiftright(F.xxhash64(F.lit(1), key), 6 * i).bitwiseAND(63)
            for i in range(len(_WORD_COLUMNS))
        )
        self._bits = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
            for position in bit_positions
        ]
        words = (
            F.bit_or(bit).alias(word) for word, bit in zip(_WORD_COLUMNS, self._bits)
        )
        self._table = materialize(keys.groupBy(self._block.alias("_block")).agg(*words))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is definitely not, without a shuffle."""
        joined = df.withColumn("_block", self._block).join(
            F.broadcast(self._table), "_block", "left"
        )
        might_contain = self._has_all_bits()
        return joined.filter(might_contain).drop(
            "_block", *_WORD_COLUMNS
        ), joined.filter(~might_contain).drop("_block", *_WORD_COLUMNS)

    def _has_all_bits(self) -> Column:
        return reduce(
            operator.and_,
            (
                F.zeroifnull(word).bitwiseAND(bit) != 0
                for word, bit in zip(_WORD_COLUMNS, self._bits)
            ),
        )
