"""Bloom filters over a column: a bounded bitmap that tells which rows can't match."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 16
MAX_FILTER_BITS = 28


def filter_bits(rows: int) -> int:
    """log2 of the filter's bits: about 16 a row, 32 MB at most.

    Beyond that size more rows pass the filter in vain; no match is ever lost.
    """
    return min(MAX_FILTER_BITS, max(10, (rows * BITS_PER_ROW).bit_length()))


class Possible:
    """A test that is true for every value in the filter, and for few others."""

    def __init__(self, bitmap: Broadcast | None, bits: int):
        self.bitmap, self.bits = bitmap, bits

    def slots(self, value: Column) -> list[Column]:
        """The two filter slots of a value."""
        return [F.pmod(F.xxhash64(F.lit(k), value), F.lit(1 << self.bits)) for k in range(2)]

    def held(self, *slots: pa.Array) -> np.ndarray:
        """Whether the filter has both slots, for tasks that work on Arrow batches anyway."""
        hit = np.ones(len(slots[0]), bool)
        for slot in map(np.asarray, slots):
            hit &= (self.bitmap.value[slot >> 6] >> (slot & 63)) & 1 == 1
        return hit

    def __call__(self, value: Column) -> Column:
        @F.arrow_udf("boolean")
        def held(first: pa.Array, second: pa.Array) -> pa.Array:
            return pa.array(self.held(first, second))

        return held(*self.slots(value))


def possible(values: DataFrame, column: str, hits: int = 1) -> Possible:
    """A test that is true for every value held ``hits`` times or more, and for few others.

    A value fills each of its slots once a row. So slots are counted, and those with
    enough hits become bits of a bitmap, which is all that is collected and broadcast.
    """
    bits = filter_bits(values.count())
    test = Possible(None, bits)
    counted = (values.select(F.explode(F.array_distinct(F.array(*test.slots(F.col(column))))).alias("slot"))
               .groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= hits))
    test.bitmap = values.sparkSession.sparkContext.broadcast(bitmap(counted, bits))
    return test


def bitmap(slots: DataFrame, bits: int) -> np.ndarray:
    """``1 << bits`` bits, 64 to a number, of which those in the column ``slot`` are set."""
    words = (slots.groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("mask"))).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["mask"].to_numpy()
    return out


class Keys:
    """Which 64-bit hashes a column may hold: one bit each, by their low bits."""

    def __init__(self, keys: DataFrame):
        self.rows = keys.count()
        bits = filter_bits(self.rows)
        self.last = (1 << bits) - 1
        self.bitmap = bitmap(keys.select(F.col("key").bitwiseAND(self.last).alias("slot")), bits)

    def held(self, key: np.ndarray) -> np.ndarray:
        slot = key & self.last
        return (self.bitmap[slot >> 6] >> (slot & 63)) & 1 == 1
