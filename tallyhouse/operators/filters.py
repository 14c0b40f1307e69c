"""A Bloom filter for prefiltering a large table so that only candidate rows are shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# A filter has at most this many 64-bit words, so it is always safe to broadcast.
NUM_WORDS = 1 << 19
BITS_PER_MEMBER = 4


class BloomFilter:
    """A Bloom filter over the rows of `members`, including nulls. False positives rise beyond a few million rows."""

    def __init__(self, members: DataFrame, words: int = NUM_WORDS):
        row_hash = F.xxhash64(*members.columns)
        one = F.lit(1).cast("long")
        bit_positions = [
            F.shiftright(row_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
            for n in range(BITS_PER_MEMBER)
        ]
        bitmask = reduce(
            lambda a, b: a.bitwiseOR(b),
            [F.call_function("shiftleft", one, pos) for pos in bit_positions],
        )
        self._address = {"_word": F.pmod(row_hash, words), "_bits": bitmask}
        self._table = materialize(
            members.withColumns(self._address)
            .groupBy("_word")
            .agg(F.bit_or("_bits").alias("_set_bits"))
        )

    def mark(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a boolean `output_column` that is false only for rows with no match on the member columns."""
        all_bits_set = F.zeroifnull("_set_bits").bitwiseAND(F.col("_bits")) == F.col(
            "_bits"
        )
        joined = df.withColumns(self._address).join(
            F.broadcast(self._table), "_word", "left"
        )
        return joined.select(*df.columns, all_bits_set.alias(output_column))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a member, plus any false positives."""
        return self.mark(df, "_member").filter("_member").drop("_member")
