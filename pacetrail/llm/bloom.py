"""A blocked Bloom filter in Spark expressions: each key sets its bits within one 64-bit word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits set per key.
PROBES = 4


def _block_and_bits(key: Column, blocks: int) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    place = lambda i: F.call_function("shiftright", hashed, F.lit(6 * i)).bitwiseAND(63).cast("int")
    bits = reduce(lambda a, b: a.bitwiseOR(b), (F.call_function("shiftleft", F.lit(1).cast("long"), place(i)) for i in range(PROBES)))
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(blocks)).cast("int"), bits


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with an array of ``blocks`` 64-bit words; ``keys`` has a column key."""
    block, bits = _block_and_bits(F.col("key"), blocks)
    words = keys.where(F.col("key").isNotNull()).groupBy(block.alias("block")).agg(F.bit_or(bits).alias("word"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    dense = every.join(words, "block", "left").select(F.struct("block", F.coalesce("word", F.lit(0)).alias("word")).alias("at"))
    return dense.agg(F.transform(F.sort_array(F.collect_list("at")), lambda at: at["word"]).alias("words"))


def may_contain(keys: DataFrame, value: Column, blocks: int) -> Column:
    """False only where ``value`` is null or surely not among ``keys`` (column key).

    The filter is made once and sent to every task: ``blocks`` * 8 bytes, whatever the number
    of keys.  Beyond about four keys a block it lets more and more values through.
    """
    block, bits = _block_and_bits(value, blocks)
    word = F.get(bloom_filter(keys, blocks).scalar(), block)
    return F.coalesce(word.bitwiseAND(bits) == bits, F.lit(False))
