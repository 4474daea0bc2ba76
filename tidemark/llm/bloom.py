"""A blocked Bloom filter in front of a join: most rows without a partner are told apart without moving them.

Each value sets ``BITS_SET`` bits of one 512-bit block, so a probe reads one block.  The filter is a
table with a row per block, small enough to send to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_VALUE, BITS_SET = 12, 6
WORDS = 8  # 64-bit words of a block
MAX_BLOCKS = 1 << 17  # 8 MB of bits are sent at most; a longer list only means more possible rows for the join that follows


def _block(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks))


def _masks(value: Column) -> list[Column]:
    """The value's bits in each of its block's words."""
    random = F.xxhash64(value, F.lit(1))
    bits = [F.shiftrightunsigned(random, 9 * i).bitwiseAND(F.lit(511)).cast("int") for i in range(BITS_SET)]
    masks = []
    for word in range(WORDS):
        mask = F.lit(0).cast("long")
        for bit in bits:
            one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)))
            here = F.shiftright(bit, 6) == word
            mask = mask.bitwiseOR(F.when(here, one).otherwise(F.lit(0).cast("long")))
        masks.append(mask)
    return masks


def bloom_filter(listed: DataFrame, column: str, blocks: int) -> DataFrame:
    """The filter of a list: a row per block in use with its ``WORDS`` words."""
    rows = listed.select(_block(F.col(column), blocks).alias("_block"), *[m.alias(f"_word{i}") for i, m in enumerate(_masks(F.col(column)))])
    return rows.groupBy("_block").agg(*[F.bit_or(f"_word{i}").alias(f"_word{i}") for i in range(WORDS)])


def with_possible(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """``rows`` with ``_possible``: false only if the value of ``column`` is not in the same column of ``listed``."""
    blocks = min(MAX_BLOCKS, 1 + listed.count() * BITS_PER_VALUE // (64 * WORDS))
    sent = F.broadcast(bloom_filter(listed, column, blocks))  # at most MAX_BLOCKS rows
    probed = rows.withColumn("_block", _block(F.col(column), blocks)).join(sent, "_block", "left")
    hit = F.col("_word0").isNotNull()
    for i, mask in enumerate(_masks(F.col(column))):
        hit = hit & (F.col(f"_word{i}").bitwiseAND(mask) == mask)
    return probed.select(*rows.columns, F.coalesce(hit, F.lit(False)).alias("_possible"))
