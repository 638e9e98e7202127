"""A Bloom filter in built-in functions only, for key sets that are too large to broadcast themselves.

A key picks one 64-bit word and sets four of its bits. The filter is the table of those words, so an aggregation builds
it and one broadcast lookup per row probes it. See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters" (2007).
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.plans.lineage import materialize

# At 16 bytes a row this is 32 MB, however many keys there are.
MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    """``table`` has the ``_bits`` of each ``_word`` out of ``words`` in which any are set."""

    table: DataFrame
    words: int

    @classmethod
    def of(cls, stored: DataFrame, key: str) -> Self:
        """Take in every value of a column, null included.

        Of other values, about 1 in 200 passes up to 8 million keys, and 1 in 6 at 34 million. Far beyond that all do.
        """
        words = min(stored.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
        table = stored.groupBy(_word(key, words).alias("_word")).agg(
            F.bit_or(_bit_mask(key)).alias("_bits")
        )
        return cls(materialize(table), words)

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows whose key, of the same type, may have been taken in, and the others. Neither takes a shuffle."""
        probed = rows.join(
            F.broadcast(self.table), _word(key, self.words) == F.col("_word"), "left"
        )
        passes = F.col("_bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
        return tuple(
            probed.filter(side).drop("_word", "_bits") for side in (passes, ~passes)
        )


def _word(key: str, words: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 6 * _BITS_PER_KEY) % words


def _bit_mask(key: str) -> Column:
    places = (
        F.shiftright(F.xxhash64(key), 6 * turn).bitwiseAND(63).cast("int")
        for turn in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
            for place in places
        ),
    )
