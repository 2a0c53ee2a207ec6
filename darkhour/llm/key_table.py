"""Join a corpus to a lookup table covering a subset of its documents without shuffling the entire corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    length,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from darkhour.sources.scratch import checkpoint_and_coalesce

# A table of this size, measured as text, takes about 100 MB as a broadcast hash table.
MAX_BROADCAST_BYTES = 32_000_000
# A Bloom filter of this many 64-bit words also takes about 100 MB. Its false positive rate is 10% at 50 million keys.
MAX_FILTER_WORDS = 4_000_000


class KeyTable:
    """A narrow lookup table with a document ``key`` column, checkpointed and measured on construction.

    Small tables use a broadcast join. Larger tables broadcast a size-limited Bloom filter to prefilter the
    documents before a shuffle join. Both strategies return the same result.
    """

    def __init__(self, df: DataFrame):
        self.rows, metrics = checkpoint_and_coalesce(
            df, n_bytes=F.sum(length(struct(*df.columns).cast("string")))
        )
        self.n_rows = metrics["n_rows"]
        self._fits_broadcast = (metrics["n_bytes"] or 0) <= MAX_BROADCAST_BYTES

    def beside(self, docs: DataFrame) -> DataFrame:
        """Inner join ``docs`` with this table on ``key``."""
        if self._fits_broadcast:
            return docs.join(broadcast(self.rows), "key")
        return self._screened(docs, passes=True).join(self.rows, "key")

    def others(self, docs: DataFrame) -> DataFrame:
        """Return the documents whose ``key`` is not in this table (left anti join)."""
        if self._fits_broadcast:
            return docs.join(broadcast(self.rows), "key", "anti")
        false_positives_df = self._screened(docs, passes=True).join(
            self.rows, "key", "anti"
        )
        return self._screened(docs, passes=False).unionByName(false_positives_df)

    def _screened(self, docs: DataFrame, passes: bool) -> DataFrame:
        """Return the documents that pass the Bloom filter, or those that fail it if ``passes`` is False.

        Each key sets three bits in a single word, so the filter is stored as a table of words and a membership
        test takes one lookup.
        """
        key_hash = xxhash64("key")
        word_index = shiftrightunsigned(key_hash, 18) % min(
            self.n_rows // 4 + 1, MAX_FILTER_WORDS
        )
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first_bit, second_bit, third_bit = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        key_mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
        bloom_filter_df = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(key_mask).alias("_bits")
        )
        joined_df = docs.join(
            broadcast(bloom_filter_df), word_index == col("_word"), "left"
        )
        return joined_df.where(
            col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask) == passes
        ).drop("_word", "_bits")
