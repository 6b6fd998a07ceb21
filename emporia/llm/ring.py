"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Texts are hashed to points of a ring, and each point belongs to the next virtual
node clockwise. A shard that has its share of the rows is full: what would still
fall to it continues clockwise to the next node of a shard with room. Equal texts
start at the same point and stay together as far as the balance allows.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.storage import stored, value_table

POINT_BITS = 11
VIRTUAL_NODES = 32
CELL_ROWS = 5_000


def ring_nodes(shards: int) -> list[tuple[int, int]]:
    """(point, shard) of every virtual node in ring order."""
    place = lambda shard, node: zlib.crc32(f"{shard}/{node}".encode()) >> (32 - POINT_BITS)
    return sorted((place(s, v), s) for s in range(shards) for v in range(VIRTUAL_NODES))


def fill_ring(counts: Sequence[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows at each point to shards, none taking more than its share.

    ``counts`` holds (point, rows), at most one entry a point. Returns ranges
    (point, first row, end, shard, slot of the first row). The shares add up to
    all rows and differ by one at most, so every shard ends up exactly full.
    """
    nodes = ring_nodes(shards)
    total = sum(n for _, n in counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, out, at = [0] * shards, [], 0
    for point, rows in sorted(counts):
        while at < len(nodes) and nodes[at][0] < point:
            at += 1
        node, done = at, 0
        while done < rows:
            shard = nodes[node % len(nodes)][1]
            take = min(room[shard] - used[shard], rows - done)
            if take:
                out.append((point, done, done + take, shard, used[shard]))
                used[shard] += take
                done += take
            node += 1
    return out


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every row; row counts of the shards differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law``
    (``rows``), ``shard``, ``slot`` (numbered from 0 without gaps in each shard) and
    ``grown_shard`` (null: which shard a row gets also depends on the other rows).
    Null texts count as empty; repeated rows are placed one by one; other columns
    are ignored. Only the row count of each ring point, 2,048 at most, is collected.
    """
    text = F.coalesce("text", F.lit(""))
    spread = F.xxhash64(F.lit(5), "doc_id", "text_crc32")
    keyed = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - POINT_BITS).cast("int").alias("point")), "ring-keys")
    cells = -(-keyed.count() // CELL_ROWS) or 1
    rows = keyed.withColumn("spread", spread).withColumn("cell", F.pmod("spread", F.lit(cells)))
    sizes = stored(rows.groupBy("point", "cell").agg(F.count(F.lit(1)).alias("cell_rows")), "ring-cells")
    counts = sizes.groupBy("point").agg(F.sum("cell_rows").alias("n")).collect()
    ranges = value_table(docs.sparkSession, fill_ring([tuple(r) for r in counts], shards),
                         "at long, first long, end long, shard int, slot_first long")
    before = Window.partitionBy("point").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("point", "cell", F.coalesce(F.sum("cell_rows").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("point", "cell").orderBy("spread", "doc_id", "size")
    ranked = (rows.withColumn("place", F.row_number().over(inside) - 1).join(offsets, ["point", "cell"])
              .withColumn("place", F.col("place") + F.col("offset")))
    here = (F.col("point") == F.col("at")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("end"))
    return ranked.join(F.broadcast(ranges), here).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("slot_first") + F.col("place") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
