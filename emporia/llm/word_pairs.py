"""Words and word pairs of well-written text, with what each costs or saves a text.

The counts are Spark tables that grow with the text they come from. Every word and
pair has one weight, so a text is scored by adding up the weights of those it holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.spans import Chunk, chunks
from emporia.llm.storage import stored

# Stands before the first and after the last word of a text.
EDGE = np.uint64(0x5851F42D4C957F2D)
SLOT_BITS = 21
# Most words stand in many pairs, so a dictionary with room for them saves half the space.
SMALL_FILES = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}
PAIR_KEY = "(shiftleft(before, 1) | shiftrightunsigned(before, 63)) ^ word"


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; scripts without spaces give one word a character."""
    lead = np.flatnonzero(chunk.buf >= 0xE0)
    a, b = chunk.buf[lead], chunk.buf[np.minimum(lead + 1, len(chunk.buf) - 1)]
    # Kana and Han; Thai and Lao; Myanmar; Khmer; rarer Han.
    alone = (((a >= 0xE3) & (a <= 0xE9)) | ((a == 0xE0) & (b >= 0xB8) & (b < 0xBC))
             | ((a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F))) | ((a == 0xF0) & (b >= 0xA0)))
    if not alone.any():
        return chunk.word_start, chunk.word_end
    begins = np.zeros(len(chunk.buf) + 4, bool)
    begins[chunk.word_start] = True
    begins[lead[alone]] = True
    begins[lead[alone] + np.where(a[alone] >= 0xF0, 4, 3)] = True
    start = np.flatnonzero(begins[:len(chunk.buf)] & ~chunk.white)
    word = np.searchsorted(chunk.word_start, start, side="right") - 1
    return start, np.minimum(np.append(start[1:], len(chunk.buf)), chunk.word_end[word])


class Sequence:
    """The words of a chunk's texts in order, an edge after each text, and the pairs they form.

    ``text`` is the text of each item; word ``i`` of the chunk is item ``place[i]``.
    """

    def __init__(self, chunk: Chunk):
        self.start, end = tokens(chunk)
        self.of_word = np.searchsorted(chunk.begin, self.start, side="right") - 1
        self.place = np.arange(len(self.start)) + self.of_word
        self.text = np.repeat(np.arange(chunk.count), np.bincount(self.of_word, minlength=chunk.count) + 1)
        self.word = np.full(len(self.text), EDGE, np.uint64)
        self.word[self.place] = chunk.span_hash(self.start, end)
        self.before = np.concatenate([[EDGE], self.word[:-1]]).astype(np.uint64)
        # Both are hashes with well-spread bits; PAIR_KEY is the same number in Spark.
        self.pair = (self.before << np.uint64(1) | self.before >> np.uint64(63)) ^ self.word


def count_pairs(texts: DataFrame) -> DataFrame:
    """(before, word, n, owner) over all rows of (doc_id, text).

    ``owner`` is the document that holds the pair if there is only one, else null.
    """
    names = ["before", "word", "n", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                seen = Sequence(chunk)
                order = np.argsort(seen.pair, kind="stable")
                order = order[(seen.before[order] != EDGE) | (seen.word[order] != EDGE)]
                if not len(order):
                    continue
                pair, doc = seen.pair[order], ids[chunk.first + seen.text[order]]
                first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
                columns = [seen.before[order[first]].view(np.int64), seen.word[order[first]].view(np.int64),
                           np.diff(np.append(first, len(order))),
                           np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    seen = texts.select("doc_id", "text").mapInArrow(run, ", ".join(f"{name} long" for name in names))
    return (seen.groupBy("before", "word")
            .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
            .select("before", "word", "n", F.when(F.col("low") == F.col("high"), F.col("low")).alias("owner")))


def discounts(counts: DataFrame) -> list[float]:
    """Discounts for n-grams seen once, twice, and three times or more."""
    row = counts.agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(v, 1) for v in row)
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1)]


def _with_cut(counts: DataFrame) -> DataFrame:
    d1, d2, d3 = discounts(counts)
    return counts.withColumn("cut", F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3))


@dataclass
class Counts:
    """Counted pairs (before, word, n, owner), the odds of each word, and the cost of a new word."""

    pairs: DataFrame
    words: DataFrame
    new_word: float

    def keys(self) -> DataFrame:
        """(key, n, owner) of all words and pairs."""
        return self.words.select(F.col("word").alias("key"), "n", "owner").unionByName(
            self.pairs.select(F.expr(PAIR_KEY).alias("key"), "n", "owner"))

    def weights(self) -> DataFrame:
        """(key, cost, n, owner) of all words and pairs.

        Nothing is joined before it is read, so a condition on ``key`` or ``n`` spares the
        joins all other pairs.
        """
        of_words = self.words.select(F.col("word").alias("key"), (
            -F.log("p") - F.log("rest") - self.new_word).alias("cost"), "n", "owner")
        first = self.words.select(F.col("word").alias("before"), "total", "rest")
        p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("rest") * F.col("p")
        of_pairs = self.pairs.join(first, "before").join(self.words.select("word", "p"), "word").select(
            F.expr(PAIR_KEY).alias("key"), (F.log("rest") + F.log("p") - F.log(p)).alias("cost"), "n", "owner")
        return of_words.unionByName(of_pairs)


def count_words(texts: DataFrame) -> Counts:
    """Count all words and pairs of (doc_id, text).

    Kneser-Ney smoothing: a pair falls back on its word, and a word counts by how many
    different words it follows. A new word costs its spelling besides. ``owner`` is the
    document of what a single one holds: it must not vouch for itself.
    """
    pairs = _with_cut(stored(count_pairs(texts), "word-pairs", **SMALL_FILES))
    alone = (F.count("owner") == F.count(F.lit(1))) & (F.min("owner") == F.max("owner"))
    words = _with_cut(stored(pairs.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.when(alone, F.min("owner")).alias("owner")), "words"))
    total, left = words.agg(F.sum("n"), F.sum("cut")).first()
    contexts = pairs.groupBy("before").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest"))
    odds = words.join(contexts, F.col("word") == F.col("before")).select(
        "word", "n", "owner", "total", "rest", ((F.col("n") - F.col("cut")) / (total or 1)).alias("p"))
    return Counts(pairs, stored(odds, "word-odds"), -math.log(left / total) if total else 0.0)


def learn(texts: DataFrame) -> tuple[DataFrame, float]:
    """Weights (key, cost, n, owner) of all words and pairs, and the cost of a new word."""
    counts = count_words(texts)
    return counts.weights(), counts.new_word


@dataclass
class Frequent:
    """Frequent words and pairs, ordered by the low bits of their key; those of slot ``i`` begin at ``start[i]``."""

    start: np.ndarray
    key: np.ndarray
    cost: np.ndarray
    owner: np.ndarray
    owned: np.ndarray

    def find(self, key: np.ndarray) -> np.ndarray:
        """Where the table has each key, or -1."""
        slot, found = key & (len(self.start) - 2), np.full(len(key), -1)
        at, end = self.start[slot], self.start[slot + 1]
        left = np.flatnonzero(at < end)
        while len(left):
            same = self.key[at[left]] == key[left]
            found[left[same]] = at[left[same]]
            left = left[~same]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found


def frequent(counts: Counts) -> Frequent:
    """A table of limited size that spares most words and pairs the join, and changes no result."""
    least, room = 1, 1 << SLOT_BITS
    for row in counts.keys().groupBy("n").agg(F.count(F.lit(1)).alias("keys")).orderBy(F.desc("n")).toLocalIterator():
        room -= row["keys"]
        if room < 0:
            least = row["n"] + 1
            break
    found = counts.weights().where(F.col("n") >= least).select(
        "key", "cost", F.coalesce("owner", F.lit(0)).alias("owner"),
        F.col("owner").isNotNull().alias("owned")).toArrow()
    slots = 2 << SLOT_BITS
    slot = found["key"].to_numpy() & (slots - 1)
    order = np.argsort(slot)
    start = np.zeros(slots + 1, np.int32)
    np.cumsum(np.bincount(slot, minlength=slots), out=start[1:])
    return Frequent(start, *(found[name].to_numpy()[order] for name in ("key", "cost", "owner", "owned")))
