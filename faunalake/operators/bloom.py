"""Bloom filter for pre-filtering wide rows by key without shuffling them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

from faunalake.scratch import materialize

N_WORDS = 2**21
_BITS_PER_KEY = 3


class BloomFilter:
    """A blocked Bloom filter over a single-column DataFrame, stored as a table of 64-bit words.

    The table has at most `n_words` rows, so it can always be broadcast. At the default size, ten
    million keys give a false positive rate of about 1%. Adding keys only increases that rate.
    """

    def __init__(self, keys: DataFrame, n_words: int = N_WORDS):
        (self.key,), self.n_words = keys.columns, n_words
        by_word = keys.groupBy(self._word().alias("_word"))
        self.words = materialize(by_word.agg(bit_or(self._bits()).alias("_bits")))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        probed = df.join(broadcast(self.words), self._word() == col("_word"), "left")
        is_hit = col("_bits").bitwiseAND(self._bits()).eqNullSafe(self._bits())
        return probed.filter(is_hit).select(*df.columns), probed.filter(~is_hit).select(
            *df.columns
        )

    def _word(self) -> Column:
        return pmod(xxhash64(self.key), self.n_words)

    def _bits(self) -> Column:
        bits = [
            f"shiftleft(1L, hash({n}, `{self.key}`) & 63)" for n in range(_BITS_PER_KEY)
        ]
        return expr(" | ".join(bits))
