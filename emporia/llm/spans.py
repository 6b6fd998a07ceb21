"""Vectorised views of text columns: words, spans and their hashes over raw UTF-8 bytes.

Tasks receive Arrow batches. Their texts are laid out in one byte buffer per
chunk, so the work per character is a few numpy passes instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1_000_000
PAIRS_AT_ONCE = 4_000_000

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Chunk:
    """Some texts in one buffer, each followed by a line feed.

    ``first`` and ``count`` say which rows of the column they are; row ``i``
    starts at ``begin[i]``; its line feed is just before ``begin[i + 1]``.
    """

    def __init__(self, first: int, parts: list[np.ndarray], lower: bool):
        self.first, self.count = first, len(parts)
        sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
        self.begin = np.concatenate([[1], 1 + np.cumsum(sizes)])
        self.buf = np.full(int(self.begin[-1]), 0x0A, np.uint8)
        for at, part in zip(self.begin, parts):
            self.buf[at:at + len(part)] = part
        if lower:
            self.buf = LOWER[self.buf]
        self.white = WHITE[self.buf]
        edge = np.flatnonzero(self.white[1:] != self.white[:-1]) + 1
        self.word_start, self.word_end = edge[0::2], edge[1::2]
        self.word_ptr = np.searchsorted(self.word_start, self.begin)
        self._sums: np.ndarray | None = None

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_ptr)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return np.add.reduceat(flags, self.begin[:-1], dtype=np.int64)

    def _prefix(self) -> np.ndarray:
        if self._sums is None:
            powers, _ = _powers(_round(len(self.buf) + 1))
            self._sums = np.zeros(len(self.buf) + 1, np.uint64)
            np.cumsum(_CODES[self.buf] * powers[:len(self.buf)], out=self._sums[1:])
        return self._sums

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges ``[start, end)``."""
        sums, (_, inverse) = self._prefix(), _powers(_round(len(self.buf) + 1))
        raw = (sums[end] - sums[start]) * inverse[start]
        return mix(raw + (end - start).astype(np.uint64))

    def gram_codes(self, n: int, bits: int) -> np.ndarray:
        """For each byte the hashed n-gram that starts there, in ``1 .. 2**bits - 1``.

        N-grams lie inside one word and its two separators; all others are 0.
        """
        size = len(self.buf)
        out = np.zeros(size, np.int32)
        if size <= n:
            return out
        m = size - n + 1
        h = np.zeros(m, np.uint64)
        inner = np.zeros(m, bool)
        for k in range(n):
            h *= np.uint64(0x100000001B3)
            h += self.buf[k:k + m] if k not in (0, n - 1) else np.where(
                self.white[k:k + m], np.uint8(0x20), self.buf[k:k + m])
            if 0 < k < n - 1:
                inner |= self.white[k:k + m]
        h *= np.uint64(_BASE)
        code = (h >> np.uint64(64 - bits)).astype(np.int32)
        np.maximum(code, 1, out=code)
        code[inner] = 0
        out[:m] = code
        return out


def _round(size: int) -> int:
    """Sizes for which powers are kept: the next multiple of the chunk size."""
    return -(-size // (CHUNK_BYTES + 65536)) * (CHUNK_BYTES + 65536)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The UTF-8 bytes of each text without a copy; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return []
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].tolist()
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return [raw[a:b] for a, b in zip(at, at[1:])]


def chunks(column: pa.Array | pa.ChunkedArray, lower: bool = False,
           limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``limit`` bytes; a longer text is one chunk."""
    part: list[np.ndarray] = []
    held = first = 0
    for row, text in enumerate(text_bytes(column)):
        if part and held + len(text) > limit:
            yield Chunk(first, part, lower)
            part, held, first = [], 0, row
        part.append(text)
        held += len(text) + 1
    if part:
        yield Chunk(first, part, lower)


def sum_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:end]`` along the first axis for consecutive, ordered ranges."""
    if not len(start):
        return np.zeros((0, *values.shape[1:]), values.dtype)
    cuts = np.empty(2 * len(start), np.int64)
    cuts[0::2], cuts[1::2] = start, end
    padded = cuts if cuts[-1] < len(values) else cuts[:-1]
    return np.add.reduceat(values, padded, axis=0)[0::2]


def viterbi(scores: np.ndarray, ptr: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Best label sequence of many chains at once.

    ``scores`` holds one row of label scores per item, chain ``i`` being rows
    ``ptr[i]:ptr[i + 1]``; ``change[a, b]`` is added when label b follows a.
    Chains advance together, longest first, so a step is one numpy operation
    over all chains that are still running. Ties go to the lower label.
    """
    total, labels = scores.shape
    out = np.zeros(total, np.int32)
    lengths = np.diff(ptr)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return out
    start, lengths = np.asarray(ptr)[order], lengths[order]
    steps = int(lengths[0])
    running = np.searchsorted(-lengths, -np.arange(steps), side="left")
    back = np.zeros((total, labels), np.int32)
    best = scores[start].astype(np.float64)
    turn = change.T[None, :, :]
    # With many labels, the label pairs of all chains together would not fit in memory.
    block = max(1, PAIRS_AT_ONCE // labels ** 2)
    for t in range(1, steps):
        a = running[t]
        at = start[:a] + t
        for low in range(0, a, block):
            part = slice(low, min(low + block, a))
            options = best[part, None, :] + turn
            choice = options.argmax(2)
            back[at[part]] = choice
            best[part] = np.take_along_axis(options, choice[:, :, None], 2)[:, :, 0] + scores[at[part]]
    label = best.argmax(1)
    for t in range(steps - 1, -1, -1):
        a = running[t]
        at = start[:a] + t
        out[at] = label[:a]
        if t:
            label[:a] = back[at, label[:a]]
    return out
