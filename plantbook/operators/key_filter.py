"""A Bloom filter that drops most non-matching rows before a join shuffles them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from plantbook.operators.relational import summarize
from plantbook.sources.scratch import materialize_as_parquet

_KEYS_PER_WORD = 8

# Caps the broadcast bit array at 8 MB. Exceeding its capacity only raises the false positive rate.
_MAX_WORDS = 2**20


class BloomFilter:
    """A Bloom filter over a single-column DataFrame, including nulls. Each key sets three bits of a 64-bit word.

    `about` is the expected number of keys, used to size the filter.
    """

    def __init__(self, keys: DataFrame, about: int):
        (key_col,) = keys.columns
        num_words = min(about // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._word = expr(f"pmod(xxhash64({key_col}) >> 18, {num_words})")
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, int((xxhash64({key_col}) >> {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        words = summarize(keys, [self._word.alias("_word")], _bits=bit_or(self._bits))
        self._words = materialize_as_parquet(words, "filter", about=num_words)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows, plus some false positives. Rows with equal keys are kept or dropped together."""
        all_bits_set = col("_bits").bitwiseAND(self._bits) == self._bits
        return df.join(
            broadcast(self._words),
            (self._word == col("_word")) & all_bits_set,
            "left_semi",
        )
