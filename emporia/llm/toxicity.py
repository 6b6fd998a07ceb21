"""Toxicity scores from subword-bag embeddings and a linear softmax.

A span of words is the mean of the vectors of its character n-grams. A softmax
over that mean gives the probability that the span is toxic. Vectors and softmax
are trained together in numpy, so a misspelling or an unseen inflection scores
like the words whose n-grams it shares. A text scores as its worst span: a few
abusive words stand out in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.samples import sample_per_label
from emporia.llm.spans import Chunk, chunks, sum_ranges

ORDERS = (3, 4, 5)
BITS = 18
SPAN_WORDS = 8


@dataclass
class ToxicityModel:
    """The softmax applied to every n-gram vector, one number each, and the bias.

    Averaging and the softmax's linear part commute, so scoring needs no vectors.
    """

    weights: np.ndarray
    bias: float


def _spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the spans, with both separators, and the first span of each text."""
    counts = -(-chunk.n_words // SPAN_WORDS)
    ptr = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(chunk.count), counts)
    word = chunk.word_ptr[text] + (np.arange(ptr[-1]) - ptr[text]) * SPAN_WORDS
    last = np.minimum(word + SPAN_WORDS, chunk.word_ptr[text + 1]) - 1
    return chunk.word_start[word] - 1, chunk.word_end[last], ptr


def score_texts(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic; an empty text scores as the bias alone."""
    out = np.full(len(column), model.bias)
    for chunk in chunks(column, lower=True):
        start, end, ptr = _spans(chunk)
        if not len(start):
            continue
        total = np.zeros(len(start))
        grams = np.zeros(len(start))
        for n in ORDERS:
            codes = chunk.gram_codes(n, BITS)
            total += sum_ranges(model.weights[codes], start, end)
            grams += sum_ranges((codes > 0).astype(np.float32), start, end)
        logit = model.bias + total / np.maximum(grams, 1)
        filled = np.flatnonzero(np.diff(ptr))
        out[chunk.first + filled] = np.maximum.reduceat(logit, ptr[filled])
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _top_spans(score: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The highest-scoring span of each text; the earliest of equals."""
    hits = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, first), count))
    owner = np.searchsorted(first, hits, side="right")
    return hits[np.unique(owner, return_index=True)[1]]


def fit(texts: pa.Array, toxic: Sequence[int], dim: int = 8, rounds: int = 80,
        seed: int = 3) -> ToxicityModel:
    """Train vectors and softmax together on whole labelled texts.

    A toxic text is toxic somewhere, not everywhere. After a start on random
    spans, each round therefore learns from the span of a text that now scores
    highest. Without texts of both labels the model scores every text 0.
    """
    label = np.asarray(toxic, np.float64)
    parts, offset, spans = [], 0, 0
    for chunk in chunks(texts, lower=True):
        start, end, ptr = _spans(chunk)
        filled = np.flatnonzero(np.diff(ptr))
        codes = np.stack([chunk.gram_codes(n, BITS) for n in ORDERS])
        parts.append((codes, start + offset, end + offset, ptr[filled] + spans,
                      np.diff(ptr)[filled], label[chunk.first + filled]))
        offset, spans = offset + codes.shape[1], spans + len(start)
    truth = np.concatenate([p[5] for p in parts]) if parts else label[:0]
    if not len(truth) or truth.min() == truth.max():
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -30.0)
    codes = np.concatenate([p[0] for p in parts], axis=1)
    start, end, first, count = (np.concatenate([p[k] for p in parts]) for k in range(1, 5))
    filled = sum_ranges((codes > 0).sum(0).astype(np.float32), start, end)

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, dim))
    vectors[0] = 0
    softmax, bias = rng.normal(0, 0.1, (dim, 2)), np.zeros(2)
    seen = [np.full(x.shape, 1e-8) for x in (vectors, softmax, bias)]
    share = truth.mean()
    start_rounds = rounds // 4
    for turn in range(rounds):
        if turn < start_rounds:
            picks = np.concatenate([first + rng.integers(0, count) for _ in range(4)])
            goal = np.tile(truth, 4)
        elif (turn - start_rounds) % 3 == 0:
            flat = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
            score = sum_ranges(flat[codes].sum(0), start, end) / np.maximum(filled, 1)
            picks, goal = _top_spans(score, first, count), truth
        size = end[picks] - start[picks]
        ptr = np.concatenate([[0], np.cumsum(size)])
        owner = np.repeat(np.arange(len(picks)), size)
        ids = codes[:, np.arange(ptr[-1]) - ptr[owner] + start[picks][owner]]
        grams = np.maximum(filled[picks], 1)[:, None]
        mean = np.add.reduceat(vectors[ids].sum(0), ptr[:-1], axis=0) / grams
        odds = mean @ softmax + bias
        chance = np.exp(odds - odds.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        weight = np.where(goal == 1, 0.5 / share, 0.5 / (1 - share)) / len(goal)
        error = (chance - np.stack([1 - goal, goal], 1)) * weight[:, None]
        back = (error @ softmax.T) / grams
        slope = np.stack([np.bincount(ids.ravel(), np.tile(back[owner, k], len(ORDERS)), 1 << BITS)
                          for k in range(dim)], 1)
        slope[0] = 0
        for value, grad, total in zip((vectors, softmax, bias),
                                      (slope, mean.T @ error, error.sum(0)), seen):
            total += grad * grad
            value -= 0.2 * grad / np.sqrt(total)
    flat = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(flat.astype(np.float32), float(bias[1] - bias[0]))


def fit_on_sample(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> ToxicityModel:
    """Fit on about ``per_label`` labelled documents of each label, whole texts.

    ``labels`` holds (doc_id, toxic). The sample is all that reaches the driver.
    Rows without an id, text or label are not learned from.
    """
    chosen = sample_per_label(labels.select("doc_id", "toxic").dropna(), "toxic", per_label)
    sample = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
              .select("text", F.col("toxic").cast("int"), "doc_id").toArrow().sort_by("doc_id"))
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for every row.

    Null and empty texts score as the bias alone, near 0. Repeated rows get the
    same score; other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = score_texts(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
