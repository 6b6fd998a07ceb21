"""Pages of a sorted table, found by rank without sorting the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
KEYS_AT_ONCE = 50_000

Key = Sequence[str | None]


def _compared(df: DataFrame, order: Sequence[str], key: Key) -> tuple[Column, Column]:
    """Whether a row comes before ``key``, and whether it has it; nulls come first.

    Keys are given as text, which Spark turns back into exactly the value it came from.
    """
    before, same = F.lit(False), F.lit(True)
    for name, value in reversed(list(zip(order, key))):
        given = F.lit(value).cast(df.schema[name].dataType)
        less = F.lit(False) if value is None else F.col(name).isNull() | (F.col(name) < given)
        before = less | (F.col(name).eqNullSafe(given) & before)
        same = F.col(name).eqNullSafe(given) & same
    return before, same


def _narrowed(df: DataFrame, order: Sequence[str], first: int, last: int) -> tuple[DataFrame, int]:
    """The rows of a range of keys that holds the positions ``first`` to ``last``, and how many precede it.

    Each round draws a few keys at random, counts the rows before each, and keeps the range
    between the two that enclose the positions.
    """
    part, skipped = df, 0
    text = F.struct(*[F.col(name).cast("string").alias(name) for name in order])
    draw = [F.min_by(text, F.xxhash64(F.lit(k), *order)).alias(f"k{k}") for k in range(PIVOTS)]
    while True:
        keys, *drawn = part.agg(F.approx_count_distinct(F.xxhash64(*order)), *draw).first()
        if keys <= KEYS_AT_ONCE:
            return part, skipped
        pivots = sorted({tuple(key) for key in drawn}, key=repr)
        before = [_compared(df, order, key)[0] for key in pivots]
        ranks = [skipped + n for n in part.agg(*[F.count_if(b) for b in before]).first()]
        low = max((k for k, rank in enumerate(ranks) if rank <= first), key=ranks.__getitem__, default=None)
        high = min((k for k, rank in enumerate(ranks) if rank > last), key=ranks.__getitem__, default=None)
        if (low is None or ranks[low] == skipped) and high is None:
            return part, skipped
        if low is not None:
            part, skipped = part.where(~before[low]), ranks[low]
        if high is not None:
            part = part.where(before[high])


def ordered_page(df: DataFrame, order: Sequence[str], page: int, size: int, pos_col: str = "pos") -> DataFrame:
    """Rows ``(page-1)*size + 1`` to ``page*size`` in ascending order of ``order``, with their position.

    Nulls come first. The order has to be total but for rows that are equal throughout. No
    task holds the rows before the page: rows are counted by key range, and only the keys of
    the range that holds the page are sorted. A key that many rows share is counted, not
    sorted. A page beyond the end is empty, the last one may be short.
    """
    first = (page - 1) * size
    part, skipped = _narrowed(df, order, first, first + size - 1)
    sorted_keys = Window.orderBy(*[F.col(name).asc_nulls_first() for name in order])
    upto = F.sum("n").over(sorted_keys.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + skipped
    text = F.struct(*[F.col(name).cast("string").alias(name) for name in order]).alias("key")
    held = (part.groupBy(*order).agg(F.count(F.lit(1)).alias("n")).select(text, "n", upto.alias("upto"))
            .where((F.col("upto") > first) & (F.col("upto") - F.col("n") < first + size)))
    ends = held.agg(F.min_by(F.struct("key", "upto"), "upto").alias("first"),
                    F.max_by(F.struct("key", "upto", "n"), "upto").alias("last")).first()
    if ends["first"] is None:
        return df.limit(0).select("*", F.lit(0).cast("long").alias(pos_col))
    before_first, has_first = _compared(df, order, ends["first"]["key"])
    before_last, has_last = _compared(df, order, ends["last"]["key"])
    rows = df.where(has_first).limit(min(ends["first"]["upto"] - first, size))
    if ends["last"]["key"] != ends["first"]["key"]:
        rows = (rows.unionByName(df.where(~before_first & ~has_first & before_last))
                .unionByName(df.where(has_last).limit(first + size - ends["last"]["upto"] + ends["last"]["n"])))
    return rows.withColumn(pos_col, (F.row_number().over(sorted_keys) + first).cast("long"))
