"""Best-fit packing of token pieces into sequences by length patterns.

Patterns are sets of two or three lengths that fill a sequence exactly. How often each is
used comes from non-negative least squares against the histogram of lengths. The counts are
rounded, and what they leave over is packed best-fit, longest first. All of that works on
the histogram, so it costs the same for any number of pieces. Pieces find their place by
their length and their rank among the pieces of that length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporia.llm.spans import Chunk, chunks
from emporia.llm.storage import stored

CAPACITY = 2_048
END_ID = 0
TABLE_WORDS = 2_000_000
SWEEPS, SWEEP_PATTERNS = 60, 2_000


class WordTable:
    """Ids of words between white space; each distinct word is encoded once.

    For tokenizers that drop white space and never look beyond it.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._clear()

    def _clear(self) -> None:
        self.key, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ptr = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, key: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        entry = len(self.ptr) - 1 + np.arange(len(found))
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, size.sum())])
        self.ptr = np.concatenate([self.ptr, self.ptr[-1] + np.cumsum(size)])
        at = np.searchsorted(self.key, key)
        self.key, self.entry = np.insert(self.key, at, key), np.insert(self.entry, at, entry)

    def encode(self, chunk: Chunk, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, ``end_id`` after each text, and where each text begins among them."""
        if len(self.key) > TABLE_WORDS:
            self._clear()
        key, first, word = np.unique(chunk.span_hash(chunk.word_start, chunk.word_end),
                                     return_index=True, return_inverse=True)
        at = np.searchsorted(self.key, key)
        new = np.append(self.key, np.uint64(0))[at] != key
        new |= at == len(self.key)
        if new.any():
            raw = chunk.buf.tobytes()
            self._learn(key[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(
                chunk.word_start[first[new]].tolist(), chunk.word_end[first[new]].tolist())])
        entry = self.entry[np.searchsorted(self.key, key)][word]
        size = (self.ptr[1:] - self.ptr[:-1])[entry]
        # Each text is followed by one id more, so a word's ids move on by the texts before it.
        text = np.repeat(np.arange(chunk.count), chunk.n_words)
        start = np.append(0, np.cumsum(size))
        begin = start[np.append(chunk.word_ptr[:-1], len(size))] + np.arange(chunk.count + 1)
        out = np.full(begin[-1], end_id, np.uint32)
        step = np.arange(start[-1])
        out[step + np.repeat(text, size)] = self.ids[step + np.repeat(self.ptr[entry] - start[:-1], size)]
        return out, begin


@lru_cache(maxsize=1)
def word_table(definition: str) -> WordTable:
    """The table of this Python worker, which serves all its tasks."""
    return WordTable(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's ids, ``end_id`` at its end, cut every ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts have ``end_id``
    alone. Repeated rows give repeated pieces; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(shared.value)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ids, begin = table.encode(chunk, end_id)
                count = -(-np.diff(begin) // capacity)
                text = np.repeat(np.arange(chunk.count), count)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                start = begin[text] + piece * capacity
                ends = np.append(start, begin[-1]).astype("<i4") * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(chunk.first + text)), pa.array(piece.astype(np.int32)),
                     pa.array(piece * capacity), pa.array(np.diff(ends).astype(np.int64) // 4),
                     pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of two or three of the ``lengths`` that add up to ``capacity``, one a row; 0 pads pairs."""
    known = np.zeros(capacity + 1, bool)
    known[lengths] = True
    known[0] = True
    out = []
    for a in np.flatnonzero(known[:capacity // 3 + 1]):
        b = np.arange(max(a, 1), (capacity - a) // 2 + 1)
        b = b[known[b] & known[capacity - a - b]]
        out.append(np.column_stack([np.full(len(b), a), b, capacity - a - b]))
    return np.concatenate(out)


def fit_patterns(count: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of the patterns that together come near the histogram ``count``.

    Non-negative least squares by coordinate descent: in each sweep the patterns with the
    steepest error take their best count one after another. Rounded counts never use more
    pieces of a length than there are.
    """
    table = patterns(np.flatnonzero(count[:capacity]), capacity)
    same = (table[:, 1] == table[:, 2]).astype(int) + (table[:, 0] == table[:, 1])
    weight = (table > 0).sum(1) + 2 * same + 2 * (same == 2)
    times, left = np.zeros(len(table)), count[:capacity].astype(float)
    for _ in range(SWEEPS if len(table) else 0):
        left[0] = 0
        change = np.maximum(left[table].sum(1) / weight, -times)
        steep = np.argsort(-np.abs(change), kind="stable")[:SWEEP_PATTERNS]
        if abs(change[steep[0]]) < 0.5:
            break
        for k, (a, b, c), w in zip(steep.tolist(), table[steep].tolist(), weight[steep].tolist()):
            left[0] = 0
            step = max((left[a] + left[b] + left[c]) / w, -times[k])
            times[k] += step
            left[a] -= step
            left[b] -= step
            left[c] -= step
    spare, out = count.copy(), []
    for k in np.argsort(-times, kind="stable")[:np.count_nonzero(times >= 0.5)].tolist():
        lengths = tuple(v for v in table[k].tolist() if v)
        most = min(int(spare[v]) // lengths.count(v) for v in lengths)
        repeats = min(int(times[k] + 0.5), most)
        if repeats:
            out.append((lengths, repeats))
            for v in lengths:
                spare[v] -= repeats
    return out


def best_fit(count: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) that pack a histogram best-fit, longest first; equal sequences are one entry."""
    open_, full = [], []
    for length in np.flatnonzero(count)[::-1].tolist():
        left = int(count[length])
        while left:
            at = bisect_left(open_, (length,))
            space, lengths, repeats = open_.pop(at) if at < len(open_) else (capacity, (), left)
            fits = min(space // length, left)
            filled = min(left // fits, repeats)
            left -= filled * fits
            if filled < repeats and lengths:
                insort(open_, (space, lengths, repeats - filled))
            space -= fits * length
            lengths += (length,) * fits
            if space:
                insort(open_, (space, lengths, filled))
            else:
                full.append((lengths, filled))
    return full + [(lengths, repeats) for _, lengths, repeats in open_]


def fullest(count: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of all sequences: fitted patterns, and what they leave packed best-fit.

    Short pieces that fill a pattern can be missed later beside a long one. So patterns are
    also tried without those whose longest piece is short, up to leaving out all of them.
    """
    fitted, best = fit_patterns(count, capacity), None
    for eighth in range(9):
        kept = [(lengths, repeats) for lengths, repeats in fitted if 8 * max(lengths) > eighth * capacity]
        left = count.copy()
        for lengths, repeats in kept:
            for length in lengths:
                left[length] -= repeats
        packed = kept + best_fit(left, capacity)
        sequences = sum(repeats for _, repeats in packed)
        if best is None or sequences < best[0]:
            best = sequences, packed
    return best[1]


class Plan:
    """Where the pieces of each length go, by their rank among the pieces of that length."""

    def __init__(self, count: np.ndarray, capacity: int):
        used, rows, self.sequences = np.zeros(capacity + 1, np.int64), [], 0
        for lengths, repeats in fullest(count, capacity):
            offset = 0
            for length in lengths:
                rows.append((length, used[length], self.sequences - used[length], offset))
                used[length] += repeats
                offset += length
            self.sequences += repeats
        found = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.key = (found[:, 0] << 48) + found[:, 1]
        self.ahead, self.offset = found[:, 2], found[:, 3]

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and rank (from 0)."""
        at = np.searchsorted(self.key, (length << 48) + rank, side="right") - 1
        return rank + self.ahead[at], self.offset[at]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of up to ``capacity``.

    Only the column ``length`` (1 to ``capacity``) is read; all others are carried along. Pieces
    lie in a sequence end to end from 0. The histogram of lengths, one number a length, is
    all that reaches the driver. An empty table gives no rows.
    """
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # A part is what one task wrote; ranks are counted in each part and moved on by the parts before it.
    part = F.shiftright("_row", 33)
    counts = stored(rows.groupBy("length", part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    count = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        count[row["length"]] = row["n"]
    shared = rows.sparkSession.sparkContext.broadcast(Plan(count, capacity))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_ahead"))
    ranked = (rows.withColumn("_part", part)
              .withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1)
              .join(ahead, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_ahead")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = shared.value.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
