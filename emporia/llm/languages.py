"""Language identification of mixed-language text, word by word.

The script of a word narrows the languages it can belong to. Character n-gram
frequencies score the word in each of them. Viterbi decoding with a penalty for
every switch then labels spans of words, so one foreign-looking word doesn't
break a span, while a real passage in another language does.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.samples import sample_per_label
from emporia.llm.spans import Chunk, chunks, sum_ranges, viterbi

UNKNOWN = "und"
ORDER = 3
BITS = 16
SWITCH_PENALTY = 6.0
# A language is a candidate for a script that at least this share of its words use.
SCRIPT_SHARE = 0.01

# Ranges of the code points that letters of these scripts have; Latin is whatever is left.
SCRIPTS = {
    "greek": (0x0370, 0x03FF), "cyrillic": (0x0400, 0x052F), "armenian": (0x0530, 0x058F),
    "hebrew": (0x0590, 0x05FF), "arabic": (0x0600, 0x077F), "indic": (0x0900, 0x0DFF),
    "thai": (0x0E00, 0x0E7F), "georgian": (0x10A0, 0x10FF), "kana": (0x3040, 0x30FF),
    "han": (0x3400, 0x9FFF), "hangul": (0xAC00, 0xD7A3),
}


@dataclass
class LanguageModel:
    """Log-probabilities per n-gram and language; which languages each script allows."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def _word_scripts(chunk: Chunk) -> np.ndarray:
    """The script of each word: that of its first letter outside Latin, else 0."""
    out = np.zeros(len(chunk.word_start), np.int8)
    lead = np.flatnonzero((chunk.buf >= 0xCD) & (chunk.buf < 0xF0))
    if not len(lead):
        return out
    at = chunk.buf.astype(np.int32)
    two = ((at[lead] & 0x1F) << 6) | (at[lead + 1] & 0x3F)
    three = ((at[lead] & 0x0F) << 12) | ((at[lead + 1] & 0x3F) << 6) \
        | (at[np.minimum(lead + 2, len(at) - 1)] & 0x3F)
    point = np.where(at[lead] < 0xE0, two, three)
    script = np.zeros(len(lead), np.int8)
    for k, (low, high) in enumerate(SCRIPTS.values(), 1):
        script[(point >= low) & (point <= high)] = k
    lead, script = lead[script > 0][::-1], script[script > 0][::-1]
    out[np.searchsorted(chunk.word_start, lead, side="right") - 1] = script
    return out


def fit(texts: pa.Array, langs: Sequence[str]) -> LanguageModel:
    """Count the n-grams and scripts of each language over whole labelled texts.

    Without texts the model knows no language and finds none.
    """
    names = sorted(set(langs))
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.ones((len(SCRIPTS) + 1, 0), bool))
    label = np.searchsorted(names, langs)
    counts = np.zeros((1 << BITS, len(names)))
    scripts = np.zeros((len(SCRIPTS) + 1, len(names)))
    for chunk in chunks(texts, lower=True):
        codes = chunk.gram_codes(ORDER, BITS)
        of_word = np.repeat(label[chunk.first:chunk.first + chunk.count], chunk.n_words)
        np.add.at(scripts, (_word_scripts(chunk), of_word), 1)
        for row in range(chunk.count):
            a, b = chunk.begin[row] - 1, chunk.begin[row + 1] - 1
            counts[:, label[chunk.first + row]] += np.bincount(codes[a:b], minlength=1 << BITS)
    counts[0] = 0
    scores = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * (1 << BITS)))
    scores -= scores.max(1, keepdims=True)
    scores[0] = 0
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
    allowed[~allowed.any(1)] = True
    return LanguageModel(names, scores.astype(np.float32), allowed)


def label_words(chunk: Chunk, model: LanguageModel) -> np.ndarray:
    """The language of each word as an index into the model's languages."""
    codes = chunk.gram_codes(ORDER, BITS)
    scores = np.stack([sum_ranges(model.scores[:, k][codes], chunk.word_start - 1,
                                  chunk.word_end) for k in range(len(model.languages))], 1)
    scores -= 1e4 * ~model.allowed[_word_scripts(chunk)]
    size = len(model.languages)
    change = -SWITCH_PENALTY * (1 - np.eye(size))
    return viterbi(scores, chunk.word_ptr, change)


def predict(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Per text the language with the most bytes of words, and its share of them.

    Texts without words get index -1 and share 0. Ties go to the first language.
    """
    best, share = np.full(len(column), -1), np.zeros(len(column))
    size = len(model.languages)
    if not size:
        return best, share
    for chunk in chunks(column, lower=True):
        if not len(chunk.word_start):
            continue
        label = label_words(chunk, model)
        text = np.repeat(np.arange(chunk.count), chunk.n_words)
        length = chunk.word_end - chunk.word_start
        held = np.bincount(text * size + label, length, chunk.count * size).reshape(-1, size)
        total = held.sum(1)
        rows = np.flatnonzero(total)
        best[chunk.first + rows] = held[rows].argmax(1)
        share[chunk.first + rows] = held[rows].max(1) / total[rows]
    return best, share


def fit_on_sample(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Fit on about ``per_language`` whole documents of each language.

    ``docs`` holds (doc_id, text, lang). The sample is all that reaches the driver.
    """
    known = docs.select("doc_id", "lang").dropna()
    chosen = sample_per_label(known, "lang", per_language)
    sample = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
              .toArrow().sort_by("doc_id"))
    return fit(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; null has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """(lang_pred, score) of a text: its main language and that language's share of the text.

    Only the text goes through Python; a row's other columns stay in Spark.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def found(texts: pa.Array, letters: pa.Array) -> pa.Array:
        values = pa.array([*shared.value.languages, UNKNOWN])
        best, share = predict(texts, shared.value)
        best = np.where(letters.to_numpy(zero_copy_only=False) & (best >= 0), best, len(values) - 1)
        share = np.where(best < len(values) - 1, share, 0.0)
        return pa.StructArray.from_arrays([values.take(pa.array(best)), pa.array(share)], ["lang_pred", "score"])

    return found(text, has_letter(text))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of the text) of each row.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows get the same
    result; an empty table gives no rows. Other columns are ignored. A text of several
    megabytes is labelled whole, word by word.
    """
    found = docs.select("doc_id", language_of(docs.sparkSession, model, F.col("text")).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")
