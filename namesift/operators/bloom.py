"""A Bloom filter of bounded size, built by an aggregation and probed by a broadcast join.

All bits of a key are in one 64-bit word, so a probe is one comparison (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Each row stores a block of words.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import null_as_false
from namesift.workspace import reliable_checkpoint

BLOCK_WORDS = 32

# Size of a block's words plus the per-row overhead in a hash table.
BLOCK_BYTES = 8 * BLOCK_WORDS + 64

# These give false positive rates of about 1% and 16%, respectively.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 4


def compute_num_blocks(num_keys: int, max_bytes: int) -> int:
    """Return the block count for `num_keys` keys, or 0 if no useful filter fits in `max_bytes`."""
    block_bits = 64 * BLOCK_WORDS
    num_blocks = min(
        math.ceil(num_keys * BITS_PER_KEY / block_bits), max_bytes // BLOCK_BYTES
    )
    return num_blocks if num_blocks * block_bits >= num_keys * MIN_BITS_PER_KEY else 0


class BloomFilter:
    """A Bloom filter over `members`, keyed by `key_hash`, a well-distributed non-null long."""

    def __init__(self, members: DataFrame, key_hash: Column, num_blocks: int):
        self.key_hash = key_hash
        self.blocks = num_blocks
        block, word, mask = self._address()
        # A task's keys span all blocks, so map-side aggregation would increase the shuffle size.
        hashes = members.select(key_hash.alias("_hash")).withColumn("_block", block)
        by_block = hashes.repartition("_block").groupBy("_block")
        words = (
            F.bit_or(F.when(word == i, mask).otherwise(0)) for i in range(BLOCK_WORDS)
        )
        self.words = reliable_checkpoint(by_block.agg(F.array(*words).alias("_words")))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        block, word, mask = self._address()
        hashed = df.withColumn("_hash", self.key_hash)
        probed = hashed.join(F.broadcast(self.words), block == F.col("_block"), "left")
        might_contain = null_as_false(F.col("_words")[word].bitwiseAND(mask) == mask)
        temp_cols = "_hash", "_block", "_words"
        return probed.filter(might_contain).drop(*temp_cols), probed.filter(
            ~might_contain
        ).drop(*temp_cols)

    def _address(self) -> tuple[Column, Column, Column]:
        """Derive the block index, word index and three-bit mask from disjoint bits of `_hash`."""

        def extract_index(bit_offset: int, modulus: int) -> Column:
            return (F.shiftrightunsigned("_hash", bit_offset) % modulus).cast("int")

        one = F.lit(1).cast("long")
        bits = (
            F.call_function("shiftleft", one, extract_index(offset, 64))
            for offset in (0, 6, 12)
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return extract_index(24, self.blocks), extract_index(18, BLOCK_WORDS), mask
