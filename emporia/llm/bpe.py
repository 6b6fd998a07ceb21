"""Byte-level BPE encoding through one table of distinct words, and decoding through a table of pieces.

BPE never merges across words, so the ids of a word are the same wherever it stands.
Spark splits all texts into words, counts them and encodes each word of a table once. The
ids are then joined back by position. The table has a bounded size and holds the most
frequent words; the few that it lacks are encoded where they stand, so no text is shuffled.
Decoding joins ids to the bytes of their pieces.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporia.llm.storage import stored

# The split of byte-level BPE: contractions, letters, numbers, other marks, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Words and ids that every task gets, in bytes; the ids of a word take about IDS_BYTES.
TABLE_BYTES = 16_000_000
IDS_BYTES = 16
COUNTED_CHARS = 8_000_000
PART_SIZE = 500_000


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The definition of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _ranges(flat: np.ndarray, ptr: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``chosen`` of a ragged table end to end, and where each of them begins."""
    size = (ptr[1:] - ptr[:-1])[chosen]
    start = np.concatenate([[0], np.cumsum(size)])
    return flat[np.arange(start[-1]) + np.repeat(ptr[chosen] - start[:-1], size)], start


def _ends(rows: Iterable) -> np.ndarray:
    """Where each of some sequences begins when they stand end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int64)


class Codec:
    """Splits texts into words, encodes words and decodes ids with one tokenizer."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special))) + ")") \
            if self.special else None

    def split(self, text: str) -> list[str]:
        """The words of a text in order; together they are the text."""
        if self.cut is None or not self.cut.search(text):
            return WORDS.findall(text)
        return [word for part in self.cut.split(text) if part
                for word in ([part] if part in self.special else WORDS.findall(part))]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    @cached_property
    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces end to end, and where each begins."""
        # Byte-level vocabularies write each byte as a printable character.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        raw = [p.encode() if p in self.special else bytes(byte[c] for c in p) for p in pieces]
        return np.frombuffer(b"".join(raw), np.uint8), _ends(raw)

    def decode(self, ids: np.ndarray, ptr: np.ndarray) -> list[bytes]:
        """The UTF-8 bytes of each text."""
        data, start = _ranges(*self.pieces, ids)
        return [data[a:b].tobytes() for a, b in zip(start[ptr[:-1]], start[ptr[1:]])]


def _parts(values: Iterable) -> Iterator[tuple[int, list]]:
    """Texts or arrays in runs of about PART_SIZE characters or items, each with its first row."""
    part, held, first = [], 0, 0
    for row, value in enumerate(values):
        part.append(value)
        held += len(value)
        if held > PART_SIZE:
            yield first, part
            part, held, first = [], 0, row + 1
    if part:
        yield first, part


def _texts(column: pa.Array) -> Iterator[str]:
    return (text.as_py() or "" for text in column)


def count_words(docs: DataFrame, definition: str) -> DataFrame:
    """(word, n): every distinct word of the column ``text`` and how often it occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, seen, held = Codec(shared.value), Counter(), 0
        counted = lambda: pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in _texts(batch.column(0)):
                seen.update(codec.split(text))
                held += len(text)
                if held > COUNTED_CHARS:
                    yield counted()
                    seen, held = Counter(), 0
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_table(counts: DataFrame, definition: str) -> DataFrame:
    """(word, ids): the most frequent words of (word, n), each encoded once, about TABLE_BYTES in all.

    The limit lies at a power of two of ``n``, so only a few sizes reach the driver.
    """
    counts = stored(counts, "word-counts")
    power = F.length(F.bin("n"))
    size = F.octet_length("word") + IDS_BYTES
    sizes = counts.groupBy(power.alias("power")).agg(F.sum(size).alias("bytes")).orderBy(F.desc("power")).collect()
    upto = np.cumsum([row["bytes"] for row in sizes])
    beyond = max((row["power"] for row, held in zip(sizes, upto) if held > TABLE_BYTES), default=0)
    shared = counts.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            ids = pa.array(codec.encode(batch.column(0).to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["word", "ids"])

    return counts.where(power > beyond).select("word").mapInArrow(run, "word string, ids array<int>")


Finish = Callable[[Codec, np.ndarray, np.ndarray], list[pa.Array]]


def _encoded(docs: DataFrame, definition: str, finish: Finish, columns: str) -> DataFrame:
    """``doc_id`` and what ``finish`` makes of the ids of each row; ``docs`` is read twice."""
    known = word_table(count_words(docs, definition), definition).toArrow()
    ids = [chunk.flatten().to_numpy() for chunk in known["ids"].chunks]
    ptr = np.concatenate([[0], np.cumsum(pc.list_value_length(known["ids"]).to_numpy())]).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, known["word"].to_pylist(), np.concatenate([np.zeros(0, np.int32), *ids]), ptr))
    names = ["doc_id", *(column.split()[0] for column in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, listed, flat, ptr = shared.value
        codec, number = Codec(definition), {word: k for k, word in enumerate(listed)}
        for batch in batches:
            for first, part in _parts(_texts(batch.column(1))):
                rows = [codec.split(text) for text in part]
                words, ends = list(chain.from_iterable(rows)), _ends(rows)
                chosen = np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))
                rare = np.flatnonzero(chosen < 0)
                new = {word: len(number) + k for k, word in enumerate(dict.fromkeys(words[k] for k in rare))}
                chosen[rare] = [new[words[k]] for k in rare]
                found = codec.encode(list(new))
                more = np.fromiter(chain.from_iterable(found), np.int32)
                ids, start = _ranges(np.concatenate([flat, more]),
                                     np.concatenate([ptr, ptr[-1] + _ends(found)[1:]]), chosen)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), *finish(codec, ids, start[ends])], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {columns}")


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` (array) and ``n_tokens`` of every row, no special tokens added.

    Null and empty texts have no ids; the name of a special token inside a text becomes
    that token. Repeated rows get equal results; other columns are ignored. A very long
    text is encoded like any other and has to fit in a task.
    """
    def lists(codec: Codec, ids: np.ndarray, ptr: np.ndarray) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(ptr.astype(np.int32)), pa.array(ids, pa.int32())),
                pa.array(np.diff(ptr))]

    return _encoded(docs, definition, lists, "ids array<int>, n_tokens long")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``text`` from the columns ``doc_id`` and ``ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            lists = [np.asarray(v.values if v.is_valid else [], np.int64) for v in batch.column(1)]
            texts = codec.decode(np.concatenate([np.zeros(0, np.int64), *lists]), _ends(lists))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
                ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every text; digests of ids and decoded text instead of both.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` the decoded text in UTF-8. Edge cases are those of ``encode_texts``.
    """
    def digests(codec: Codec, ids: np.ndarray, ptr: np.ndarray) -> list[pa.Array]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        return [pa.array(np.diff(ptr)), pa.array([sha(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ptr, ptr[1:])]),
                pa.array([sha(text) for text in codec.decode(ids, ptr)])]

    return _encoded(docs, definition, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
