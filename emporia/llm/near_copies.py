"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature has 60 slots of 16 bits, one per hash function, and the distance of two
signatures is the number of slots that differ. They are cut into 12 chunks of 5
slots. If two signatures differ in at most 23 slots, some chunk differs in at most
one (pigeonhole). So each signature is indexed under all chunks with each one slot
left out, 60 keys, and every such pair shares a key.

Buckets are not expanded into pairs. Each bucket has a pivot that all its members are
compared with. Members that are linked already need no further comparison. Where a
bucket still holds separate groups, pairs across them are found by their rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.bloom import possible
from emporia.llm.components import connected
from emporia.llm.spans import Chunk, chunks, mix
from emporia.llm.storage import stored

SHINGLE_WORDS = 5
CHUNK_BYTES = 250_000
MIN_PERCENT = 75
CHUNKS, CHUNK_SLOTS = 12, 5
SLOTS = CHUNKS * CHUNK_SLOTS
_SALTS = np.random.default_rng(9).integers(1, 1 << 63, 2 * SLOTS, dtype=np.uint64) | np.uint64(1)


def shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, with their ranges; and of whole texts.

    A text with fewer than five words has its whole word sequence as one shingle.
    """
    word = chunk.span_hash(chunk.word_start, chunk.word_end)
    counts = chunk.n_words
    run = np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(chunk.count), run)
    ptr = np.concatenate([[0], np.cumsum(run)])
    at = np.arange(ptr[-1]) - ptr[text] + chunk.word_ptr[text]
    value = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = at + k < chunk.word_ptr[text + 1]
        value = mix(value + np.where(inside, word[np.minimum(at + k, len(word) - 1)], np.uint64(k + 1)))
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.searchsorted(text, np.arange(chunk.count + 1)), counts


def _slots(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash slots, 16 bits each, of the sets that start at ``first``."""
    out = np.empty((len(first), SLOTS), np.uint16)
    for k in range(SLOTS):
        least = np.minimum.reduceat((value ^ _SALTS[k]) * _SALTS[SLOTS + k], first)
        out[:, k] = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as bytes."""
    rows = np.ascontiguousarray(rows)
    kind = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.FixedSizeBinaryArray.from_buffers(kind, len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def sign(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_hash, slots, low, high) of each row.

    ``set_hash`` is equal for equal shingle sets. ``low`` and ``high`` hold two bits of
    each slot, so SQL can bound the distance of two signatures by counting bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=True, limit=CHUNK_BYTES):
                value, ptr, _ = shingles(chunk)
                full = np.flatnonzero(np.diff(ptr))
                slots = np.zeros((chunk.count, SLOTS), np.uint16)
                whole = np.zeros((chunk.count, 2), np.uint64)
                if len(full):
                    slots[full] = _slots(value, ptr[full])
                    for k in range(2):
                        whole[full, k] = np.add.reduceat(mix(value + np.uint64(k + 1)), ptr[full])
                pairs = [np.zeros(chunk.count, np.int64) for _ in range(2)]
                for k in range(SLOTS):
                    pairs[k % 2] |= (slots[:, k] & 3).astype(np.int64) << (k // 2 * 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.count), pa.array(np.diff(ptr)),
                     _binary(whole), _binary(slots), *map(pa.array, pairs)],
                    ["doc_id", "n_shingles", "set_hash", "slots", "low", "high"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_hash binary, slots binary, low long, high long")


def index_keys(signed: DataFrame) -> DataFrame:
    """(key, node): each signature under every chunk with every one of its slots left out.

    A signature gives 60 rows, so few of them fill a task. They are dealt out first: a task
    that groups its rows by key holds them all in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            slots = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16)
            slots = slots.reshape(-1, CHUNKS, CHUNK_SLOTS).astype(np.uint64)
            for chunk in range(CHUNKS):
                for out in range(CHUNK_SLOTS):
                    key = np.full(len(slots), chunk * CHUNK_SLOTS + out + 1, np.uint64)
                    for k in range(CHUNK_SLOTS):
                        if k != out:
                            key = mix(key * np.uint64(0x10001) + slots[:, chunk, k])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), batch.column(0)], ["key", "node"])

    tasks = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return signed.select("node", "slots").repartition(tasks, "node").mapInArrow(run, "key long, node long")


def _close(a: str, b: str) -> Column:
    """Whether two signatures can belong to similar sets.

    Two of 16 bits are compared in each slot. At 75 % similarity about 11 of 60 differ;
    more than 26 is five standard deviations off. Sizes have to fit as well.
    """
    differ = F.lit(0)
    for half in ("low", "high"):
        bits = F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ = differ + F.bit_count(either)
    small, large = (f(F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")) for f in (F.least, F.greatest))
    return (differ <= 26) & (100 * small >= MIN_PERCENT * large)


def _shingles_of(wanted: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """(node, items): the shingle set of the documents in ``column`` of ``wanted``, as bytes.

    A Bloom filter picks the texts where they are read, so a few others come along.
    """
    maybe = possible(wanted, column)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe.held(*batch.columns[2:])))
            for chunk in chunks(batch.column(1), lower=True, limit=CHUNK_BYTES):
                value, ptr, _ = shingles(chunk)
                ends = pa.py_buffer((ptr * 8).astype(np.int32))
                items = pa.Array.from_buffers(pa.binary(), chunk.count, [None, ends, pa.py_buffer(value)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, chunk.count), items], ["node", "items"])

    return docs.select("doc_id", "text", *maybe.slots(F.col("doc_id"))).mapInArrow(sets, "node long, items binary")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = stored(pairs, "candidate-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for row, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep[row] = 100 * shared >= MIN_PERCENT * (len(x) + len(y) - shared)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep))

    items = stored(_shingles_of(wanted, docs, "doc_id"), "shingle-sets")
    both = (pairs.join(items.select(F.col("node").alias("a"), F.col("items").alias("items_a")), "a")
            .join(items.select(F.col("node").alias("b"), F.col("items").alias("items_b")), "b"))
    return stored(both.select("a", "b", "items_a", "items_b").mapInArrow(similar, "a long, b long"), "links")


def _across_groups(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (node, component) in different groups that may be similar.

    Items are ranked from rare to frequent. Sets that share 75 % of their union share an
    item among the first quarter of the larger and the first seventh of the smaller one.
    Only these parts are joined, so what many texts have in common, such as a template,
    comes late. Items of a single group are left out. From the first item that two sets
    share, enough items have to be left in both; otherwise they are no pair.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(v.as_buffer(), np.int64) for v in batch.column(2)]
            size = np.array([len(v) for v in sets], np.int64)
            row = pa.array(np.repeat(np.arange(len(sets)), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *sets])), pa.array(np.repeat(size, size))],
                ["node", "component", "item", "size"])

    sets = _shingles_of(nodes, docs, "node").join(nodes, "node").select("node", "component", "items")
    items = stored(sets.mapInArrow(listed, "node long, component long, item long, size long"), "open-items")
    known = items.groupBy("item").agg(F.count(F.lit(1)).alias("texts"),
                                      (F.min("component") < F.max("component")).alias("mixed"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("texts", "item"))
    upto = lambda share: F.col("rank") <= F.col("size") - F.ceil(F.col("size") * share) + 1
    smaller = 2 * MIN_PERCENT / (100 + MIN_PERCENT)
    rare = stored(items.join(known, "item").withColumn("rank", rank).where(upto(MIN_PERCENT / 100)).where("mixed").select(
        "item", "node", "component", "size", (F.col("size") - F.col("rank") + 1).alias("rest"),
        upto(smaller - 1e-9).alias("early")), "rare-items")
    other = rare.where("early").select("item", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "rest")])
    least_shared = MIN_PERCENT * (F.col("size") + F.col("other_size"))
    fits = (100 + MIN_PERCENT) * F.least("rest", "other_rest") >= least_shared
    larger = F.struct("size", "node") > F.struct("other_size", "other_node")
    return (rare.join(other, "item").where(larger & fits & (F.col("component") != F.col("other_component")))
            .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct())


def group_near_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies of each row.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id that links
    lead to) and ``kept`` (whether that is the row's own). Texts are linked if they share
    at least 75 % of their distinct five-word shingles, ignoring the case of A to Z.
    Null texts and texts without words are linked with nothing. Equal sets count as one
    until the end, so copies cost nothing. Rows that repeat a doc_id are one document and
    should have one text; rows without an id are groups of their own. Other columns are
    ignored.
    """
    signed = stored(sign(docs), "signatures")
    info = F.struct("low", "high", "n_shingles")
    nodes = stored(signed.where("n_shingles > 0 and doc_id is not null")
                   .groupBy("set_hash", "slots", "low", "high", "n_shingles")
                   .agg(F.min("doc_id").alias("node")), "distinct-sets")
    facts = nodes.select("node", info.alias("facts")).dropDuplicates(["node"])
    entries = index_keys(nodes)
    pivots = stored(entries.groupBy("key").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last"), F.count(F.lit(1)).alias("members"))
        .where("pivot < last").drop("last"), "buckets")
    members = stored(entries.join(pivots, "key"), "bucket-members")
    spokes = members.where("node != pivot").select("node", "pivot").distinct()
    compared = (spokes.join(facts.withColumnRenamed("facts", "x"), "node")
                .join(facts.select(F.col("node").alias("pivot"), F.col("facts").alias("y")), "pivot")
                .where(_close("x", "y")).select(F.col("node").alias("a"), F.col("pivot").alias("b")))
    links = _confirmed(compared, docs)
    first = stored(connected(links), "first-groups")

    grouped = (members.where("members > 2 and node != pivot").join(first, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    mixed = (grouped.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"))
             .where("one < other").select("key"))
    open_nodes = stored(grouped.join(mixed, "key").select("node", "component").distinct(), "open-nodes")
    groups = connected(links.union(_confirmed(_across_groups(open_nodes, docs), docs)))

    own = F.when(F.col("n_shingles") > 0, F.col("set_hash"))
    smallest = nodes.select("set_hash", "node").join(groups, "node", "left").select(
        F.col("set_hash").alias("of_set"), F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.withColumn("own", own).join(smallest, F.col("own") == F.col("of_set"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
