"""A blocked Bloom filter held as a small table.

Each key sets a few bits within one block of 256 bits, so a test reads a single
row: a broadcast join on the block number followed by bit operations, all of it
inside the JVM. The table never has more than ``MAX_BLOCKS`` rows, whatever the
number of keys, which bounds what is broadcast (about 6 MB). More keys than that
suits only let more rows pass; an exact join has to follow in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 16
KEYS_PER_BLOCK = 16
WORDS = 4


def _hash(key: Column) -> Column:
    return F.xxhash64(key, F.lit("block"))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(_hash(key), F.lit(blocks)).cast("int")


def _masks(key: Column) -> list[Column]:
    """One 64-bit mask with a single bit set for each word of the block."""
    bits = F.xxhash64(key, F.lit("bits"))
    places = [F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def build(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The filter of the non-null values of ``key``, and its number of blocks."""
    present = keys.where(F.col(key).isNotNull()).select(F.col(key).alias("k"))
    wanted = max(1, present.count() // KEYS_PER_BLOCK)
    blocks = min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())
    masks = _masks(F.col("k"))
    table = (present.groupBy(_block(F.col("k"), blocks).alias("bloom_block"))
             .agg(*(F.bit_or(m).alias(f"bloom_{i}") for i, m in enumerate(masks))))
    return table, blocks


def _hit(key: Column, blocks: int) -> Column:
    hit = _block(key, blocks) == F.col("bloom_block")
    for i, mask in enumerate(_masks(key)):
        hit = hit & (F.col(f"bloom_{i}").bitwiseAND(mask) != 0)
    return hit


def may_hold(rows: DataFrame, key: str, bloom: tuple[DataFrame, int]) -> DataFrame:
    """Rows whose ``key`` may be among the filter's keys: all that are, and a few others."""
    table, blocks = bloom
    return rows.join(F.broadcast(table), _hit(rows[key], blocks), "left_semi")


def cannot_hold(rows: DataFrame, key: str, bloom: tuple[DataFrame, int]) -> DataFrame:
    """The other rows: those whose ``key`` is null or surely not among the filter's keys."""
    table, blocks = bloom
    return rows.join(F.broadcast(table), _hit(rows[key], blocks), "left_anti")


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not among ``keys``; rows with a null key stay.

    Only rows that the filter cannot clear are shuffled to the exact join, which
    matters where rows are wide and few of them go.
    """
    gone = keys.select(key).where(F.col(key).isNotNull()).distinct()
    bloom = build(gone, key)
    return cannot_hold(rows, key, bloom).unionByName(may_hold(rows, key, bloom).join(gone, key, "left_anti"))
