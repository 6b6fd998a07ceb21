"""Quality rules: base counts of a text, and a sequence labeller for its lines.

A linear-chain conditional random field marks each line as content or
boilerplate from its shape and its neighbours. Viterbi decoding finds the best
marking, and a text is kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.samples import sample_per_label
from emporia.llm.spans import Chunk, chunks, mix, sum_ranges, viterbi

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
CONTENT, BOILERPLATE = 0, 1
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, content_share double")


def _flags(values: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(values)] = True
    return out


SYMBOL = _flags(b"#*$%&|<>")
UPPER, DIGIT = _flags(bytes(range(65, 91))), _flags(bytes(range(48, 58)))
STOP, SHOUT = _flags(b".?:;"), _flags(b"!")


@dataclass
class LineModel:
    """Weights of the line features per label, and of a label following another."""

    weights: np.ndarray
    change: np.ndarray


@dataclass
class Lines:
    """Lines of a chunk that hold a word, with their features and words per line."""

    ptr: np.ndarray
    features: np.ndarray
    words: np.ndarray
    repeated: np.ndarray
    n_dup: np.ndarray


def _first_of_equals(keys: np.ndarray) -> np.ndarray:
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def repeated_words(chunk: Chunk) -> np.ndarray:
    """Marks the words inside a 3-word window that its text holds twice or more."""
    out = np.zeros(len(chunk.word_start), bool)
    if len(out) < 3:
        return out
    word = chunk.span_hash(chunk.word_start, chunk.word_end)
    text = np.repeat(np.arange(chunk.count, dtype=np.uint64), chunk.n_words)
    three = np.uint64(3)
    window = mix(mix(mix(word[:-2] + text[:-2] * three) + word[1:-1]) + word[2:])
    at = np.flatnonzero(text[:-2] == text[2:])
    _, group, count = np.unique(window[at], return_inverse=True, return_counts=True)
    hit = at[count[group] > 1]
    for k in range(3):
        out[hit + k] = True
    return out


def read_lines(chunk: Chunk) -> Lines:
    """Cut texts at line feeds, drop lines without a word, and describe the rest."""
    feed = np.flatnonzero(chunk.buf == 0x0A)
    start, end = feed[:-1] + 1, feed[1:]
    first = np.searchsorted(chunk.word_start, start)
    words = np.searchsorted(chunk.word_start, end) - first
    full = words > 0
    start, end, first, words = start[full], end[full], first[full], words[full]
    text = np.searchsorted(chunk.begin, start, side="right") - 1
    ptr = np.searchsorted(text, np.arange(chunk.count + 1))
    key = mix(chunk.span_hash(start, end) + text.astype(np.uint64) * np.uint64(3))
    repeat = ~_first_of_equals(key)
    twice = repeat | ~_first_of_equals(key[::-1])[::-1]
    repeated = repeated_words(chunk)
    share = sum_ranges(repeated.astype(np.float32), first, first + words) / np.maximum(words, 1)
    size = (end - start).astype(np.float32)
    part = lambda flags: sum_ranges(flags[chunk.buf].astype(np.float32), start, end) / size
    marks, shout = part(SYMBOL), part(SHOUT)
    features = np.stack([
        np.ones(len(start)), np.minimum(marks * 10, 1), np.minimum(shout * 10, 1),
        part(UPPER), part(DIGIT), share, twice, words < 3, np.minimum(words, 40) / 40,
        STOP[chunk.buf[np.maximum(end - 1, 0)]]], 1).astype(np.float64)
    return Lines(ptr, features, words, repeated,
                 np.bincount(text, repeat, chunk.count).astype(np.int64))


def _expectations(scores: np.ndarray, size: np.ndarray, change: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities per line and expected label changes (forward-backward).

    ``scores`` is (texts, longest, labels), each text filled up to its ``size``.
    """
    texts, longest, labels = scores.shape
    up, down = np.zeros_like(scores), np.zeros_like(scores)
    total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    up[:, 0] = scores[:, 0]
    for t in range(1, longest):
        up[:, t] = scores[:, t] + total(up[:, t - 1, :, None] + change, 1)
    for t in range(longest - 2, -1, -1):
        step = total(change + (scores[:, t + 1] + down[:, t + 1])[:, None, :], 2)
        down[:, t] = np.where((t + 1 < size)[:, None], step, 0)
    inside = np.arange(longest) < size[:, None]
    norm = total(up[:, 0] + down[:, 0], 1)[:, None, None]
    chance = np.exp(up + down - norm) * inside[:, :, None]
    pairs = np.exp(up[:, :-1, :, None] + change
                   + (scores[:, 1:] + down[:, 1:])[:, :, None, :] - norm[..., None])
    return chance, (pairs * inside[:, 1:, None, None]).sum((0, 1))


def fit(texts: pa.Array, quality: Sequence[int], rounds: int = 150) -> LineModel:
    """Train the field on whole texts labelled good (1) or poor (0).

    Lines take the label of their text: content in good ones, boilerplate in
    poor ones. Long texts are trained in runs of 64 lines. Without texts of both
    labels every line is content.
    """
    label = np.asarray(quality, int)
    features, goal, size = [], [], []
    for chunk in chunks(texts):
        lines = read_lines(chunk)
        for row in range(chunk.count):
            for a in range(lines.ptr[row], lines.ptr[row + 1], 64):
                run = lines.features[a:min(a + 64, lines.ptr[row + 1])]
                features.append(np.pad(run, ((0, 64 - len(run)), (0, 0))))
                goal.append(BOILERPLATE if label[chunk.first + row] == 0 else CONTENT)
                size.append(len(run))
    width = 10
    weights, change = np.zeros((width, 2)), np.zeros((2, 2))
    if len(set(goal)) < 2:
        weights[0, CONTENT] = 1.0
        return LineModel(weights, change)
    x, y, n = np.stack(features), np.asarray(goal), np.asarray(size)
    inside = np.arange(64) < n[:, None]
    truth = np.eye(2)[y][:, None, :] * inside[:, :, None]
    follow = np.diag(np.bincount(y, n - 1, 2))
    seen = [np.full(v.shape, 1e-8) for v in (weights, change)]
    for _ in range(rounds):
        chance, pairs = _expectations(x @ weights, n, change)
        slope = np.einsum("tlf,tlk->fk", x, chance - truth) / n.sum() + 1e-4 * weights
        turn = (pairs - follow) / n.sum() + 1e-2 * change
        for value, grad, total in zip((weights, change), (slope, turn), seen):
            total += grad * grad
            value -= 0.5 * grad / np.sqrt(total)
    return LineModel(weights, change)


def measure(column: pa.Array, model: LineModel) -> list[np.ndarray]:
    """The result columns after ``doc_id`` for each text of a column."""
    out = [np.zeros(len(column), np.int64) for _ in range(5)] + [np.zeros(len(column))]
    for chunk in chunks(column):
        rows = slice(chunk.first, chunk.first + chunk.count)
        lines = read_lines(chunk)
        starts = ~chunk.white & ((chunk.buf & 0xC0) != 0x80)
        label = viterbi(lines.features @ model.weights, lines.ptr, model.change)
        text = np.repeat(np.arange(chunk.count), np.diff(lines.ptr))
        content = np.bincount(text, lines.words * (label == CONTENT), chunk.count)
        spread = np.repeat(np.arange(chunk.count), chunk.n_words)
        for target, value in zip(out, (
                chunk.n_words, chunk.per_text(starts), chunk.per_text(SYMBOL[chunk.buf]),
                lines.n_dup, np.bincount(spread, lines.repeated, chunk.count),
                content / np.maximum(chunk.n_words, 1))):
            target[rows] = value
    words, repeats, share = out[0], out[4], out[5]
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    return [*out[:5], failed, ~failed & (share >= MIN_CONTENT_SHARE), share]


def fit_on_sample(docs: DataFrame, labels: DataFrame, per_label: int = 600) -> LineModel:
    """Fit on about ``per_label`` whole documents of each quality label.

    ``labels`` holds (doc_id, quality). The sample is all that reaches the driver.
    """
    chosen = sample_per_label(labels.select("doc_id", "quality").dropna(), "quality", per_label)
    sample = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
              .select("text", F.col("quality").cast("int"), "doc_id").toArrow().sort_by("doc_id"))
    return fit(sample["text"].combine_chunks(), sample["quality"].to_numpy())


def apply_line_rules(docs: DataFrame, model: LineModel) -> DataFrame:
    """Base counts, verdict and content share of every row.

    Null and empty texts have no words and fail the base rules. Repeated rows get
    the same result; other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.strip().split(" ")[0] for part in SCHEMA.split(",")]
        for batch in batches:
            values = measure(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values)], names)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
