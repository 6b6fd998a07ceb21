"""Perplexity of documents under a model of words, word pairs and spelling.

Words and word pairs are counted over all trusted text and stay in Spark tables that
grow with it. Only a word that no trusted text has is judged by its spelling: a small
modified Kneser-Ney model of characters folded into 64 symbols, four at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.bloom import Keys, possible
from emporia.llm.spans import chunks
from emporia.llm.storage import Packed, brief_shuffles, stored
from emporia.llm.word_pairs import Counts, Sequence, count_words, discounts, frequent

ORDER = 4
SYMBOLS = 64
SYMBOL_BITS = 6
ROWS_AT_ONCE = 3_000_000
MOST_PARTS = 4


def _fold() -> np.ndarray:
    """The symbol of each byte: letters, capitals, digits, marks, and parts of other letters."""
    out = np.full(256, 47, np.int32)
    out[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 0
    out[ord("a"):ord("z") + 1] = np.arange(1, 27)
    out[ord("A"):ord("Z") + 1] = 27
    out[ord("0"):ord("9") + 1] = 28
    for k, byte in enumerate(b"\n.,!?:;'\"-()|#*$%&"):
        out[byte] = 29 + k
    out[0x80:0xC0] = 48 + np.arange(64) % 14
    out[0xC2:0xE0], out[0xE0:] = 62, 63
    return out


FOLD = _fold()


def _codes(buf: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte from the fourth on, as one number."""
    symbol = FOLD[buf]
    code = symbol[:1 - ORDER].copy()
    for k in range(1, ORDER):
        code <<= SYMBOL_BITS
        code |= symbol[k:len(symbol) - ORDER + 1 + k]
    return code


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(code, n): how often each n-gram occurs in the column ``text``, over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0), limit=8_000_000):
                if len(chunk.buf) >= ORDER:
                    code, n = np.unique(_codes(chunk.buf), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])

    seen = texts.select("text").mapInArrow(run, "code int, n long")
    return seen.groupBy("code").agg(F.sum("n").alias("n"))


def _smoothed(counts: DataFrame, order: int, lower: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Join counts with the totals of their contexts and with the next lower order.

    Returns (code, p) for the seen n-grams and (context, rest): the weight that
    a context leaves to the lower order.
    """
    d1, d2, d3 = discounts(counts)
    cut = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
    keyed = counts.select("code", "n", cut.alias("cut"), F.shiftright("code", SYMBOL_BITS).alias("context"))
    contexts = keyed.groupBy("context").agg(F.sum("n").alias("total"),
                                            (F.sum("cut") / F.sum("n")).alias("rest"))
    joined = keyed.join(contexts, "context")
    own = (F.col("n") - F.col("cut")) / F.col("total")
    if lower is None:
        return joined.select("code", (own + F.col("rest") / SYMBOLS).alias("p")), contexts.select("context", "rest")
    suffix = F.col("code").bitwiseAND((1 << SYMBOL_BITS * (order - 1)) - 1)
    below = lower.select(F.col("code").alias("suffix"), F.col("p").alias("p_below"))
    return (joined.withColumn("suffix", suffix).join(below, "suffix")
            .select("code", (own + F.col("rest") * F.col("p_below")).alias("p")),
            contexts.select("context", "rest"))


def train(trusted: DataFrame) -> np.ndarray:
    """Negative log-probability of every possible n-gram, learned from all rows of ``trusted``.

    Lower orders count the different n-grams that end in them, as Kneser-Ney
    smoothing asks. Without any text all n-grams are equally likely.
    """
    counts = [stored(count_ngrams(trusted), "ngram-counts")]
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("code").bitwiseAND((1 << SYMBOL_BITS * order) - 1)
        counts.append(counts[-1].groupBy(suffix.alias("code")).agg(F.count(F.lit(1)).alias("n")))
    dense, lower = np.full(1, 1 / SYMBOLS, np.float32), None
    for order, table in enumerate(reversed(counts), 1):
        seen, contexts = _smoothed(table, order, lower)
        lower = stored(seen, f"ngram-order-{order}")
        rest = np.ones(SYMBOLS ** (order - 1), np.float32)
        given, known = contexts.toArrow(), lower.toArrow()
        rest[given["context"].to_numpy()] = given["rest"].to_numpy()
        # Unseen n-grams: what their context leaves, times their probability one order lower.
        unseen = np.repeat(dense, SYMBOLS) if order == 1 else np.tile(dense, SYMBOLS)
        dense = unseen * np.repeat(rest, SYMBOLS)
        dense[known["code"].to_numpy()] = known["p"].to_numpy()
    return (-np.log(dense)).astype(np.float16)


def score_perplexity(docs: DataFrame, surprise: np.ndarray, counts: Counts) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` and ``spelling`` (that of the characters alone) of every row.

    Both are null for texts without a character.

    Tasks look up the most frequent words and pairs themselves. The others are counted
    per document and joined to their weights, unless a bitmap tells that they have none.
    ``learned`` marks the documents that were counted: what only one of them holds has no
    weight for itself, so they need no more than what several hold.
    """
    context, keys, new_word = docs.sparkSession.sparkContext, counts.keys(), counts.new_word
    shared = context.broadcast([Packed(surprise), Packed(frequent(counts)), Packed(Keys(keys)),
                                Packed(Keys(keys.where("owner is null")))])
    names = ["doc_id", "lang", "length", "spelled", "cost", "keys", "times", "spent"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, table, known, common = (packed.value for packed in shared.value)
        for batch in batches:
            ids = pc.fill_null(batch.column(0), -1 << 63).to_numpy()
            learned = batch.column(3).to_numpy(zero_copy_only=False)
            length, (spelled, cost) = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows))
            rest = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for chunk in chunks(batch.column(2)):
                bits = np.zeros(len(chunk.buf) + 1)
                if len(chunk.buf) >= ORDER:
                    bits[ORDER:] = spelling[_codes(chunk.buf)]
                upto, seen = np.cumsum(bits), Sequence(chunk)
                stop = np.minimum(np.append(seen.start[1:], len(chunk.buf))[:len(seen.start)],
                                  chunk.begin[seen.of_word + 1])
                spent = np.zeros(2 * len(seen.word))
                spent[seen.place] = upto[stop] - upto[seen.start]
                key = np.concatenate([seen.word, seen.pair]).view(np.int64)
                row = chunk.first + np.tile(seen.text, 2)
                place = table.find(key)
                used = np.flatnonzero(place >= 0)
                at = place[used]
                alone = table.owned[at] & (table.owner[at] == ids[row[used]])
                used, at = used[~alone], at[~alone]
                rows = slice(chunk.first, chunk.first + chunk.count)
                length[rows] = np.diff(chunk.begin) - 1
                spelled[rows] = upto[chunk.begin[1:]] - upto[chunk.begin[:-1]]
                cost[rows] = (spelled[rows] + new_word * np.bincount(seen.text, minlength=chunk.count)
                              + np.bincount(row[used] - chunk.first, table.cost[at] - spent[used], chunk.count))
                other = np.flatnonzero(place < 0)
                other = other[known.held(key[other])]
                other = other[~learned[row[other]] | common.held(key[other])]
                other = other[np.lexsort((key[other], row[other]))]
                if len(other):
                    k, r = key[other], row[other]
                    first = np.flatnonzero(np.append(True, (k[1:] != k[:-1]) | (r[1:] != r[:-1])))
                    rest.append((r[first], k[first], np.diff(np.append(first, len(k))),
                                 np.add.reduceat(spent[other], first)))
            of_row, *lists = (np.concatenate(part) for part in zip(*rest))
            ends = pa.array(np.searchsorted(of_row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(length), pa.array(spelled), pa.array(cost),
                 *[pa.ListArray.from_arrays(ends, pa.array(part)) for part in lists]], names)

    # The row number is written with the rows, so both sides of the join read the same one.
    read = stored(docs.select("doc_id", "lang", "text", "learned").mapInArrow(
        run, "doc_id long, lang string, length long, spelled double, cost double, keys array<long>, "
             "times array<long>, spent array<double>").withColumn("row", F.monotonically_increasing_id()),
        "text-costs", compression="zstd")
    shared.destroy()
    others = read.select("row", "doc_id", F.explode(F.arrays_zip("keys", "times", "spent")).alias("of")).select(
        "row", "doc_id", F.col("of.keys").alias("key"), "of.times", "of.spent")
    wanted = Keys(others)
    sent = context.broadcast(Packed(wanted))

    @F.arrow_udf("boolean")
    def held(key: pa.Array) -> pa.Array:
        return pa.array(sent.value.value.held(key.to_numpy()))

    # Large joins run in a few parts, one after the other, so that less is shuffled at once.
    parts, found = min(MOST_PARTS, 1 + wanted.rows // ROWS_AT_ONCE), []
    for part in range(parts):
        here = F.pmod("key", F.lit(parts)) == part
        weights = counts.weights().where(here & held("key")).select("key", F.col("cost").alias("weight"), "owner")
        found.append(stored(others.where(here).join(weights, "key")
                            .where(~F.col("owner").eqNullSafe(F.col("doc_id")) | F.col("doc_id").isNull())
                            .groupBy("row").agg(F.sum(F.col("times") * F.col("weight") - F.col("spent")).alias("more")),
                            "rare-costs"))
    sent.destroy()
    more = reduce(DataFrame.unionByName, found).groupBy("row").agg(F.sum("more").alias("more"))
    total = F.col("cost") + F.coalesce("more", F.lit(0.0))
    per_character = lambda cost: F.when(F.col("length") > 0, F.exp(cost / (F.col("length") + 1)))
    return read.join(more, "row", "left").select(
        "doc_id", "lang", per_character(total).alias("perplexity"), per_character(F.col("spelled")).alias("spelling"))


def mark_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with a column ``learned``: whether ``ids`` (doc_id) has the document.

    No text is shuffled: a filter finds the documents, and the few ids that pass it in
    vain are joined as a small table.
    """
    passed = F.col("doc_id").isNotNull() & possible(ids, "doc_id")(F.col("doc_id"))
    vain = stored(docs.select("doc_id").where(passed).join(ids, "doc_id", "left_anti").distinct(), "vain-ids")
    return (docs.withColumn("passed", passed)
            .join(F.broadcast(vain.withColumn("vain", F.lit(True))), "doc_id", "left")
            .select(*docs.columns, (F.col("passed") & F.col("vain").isNull()).alias("learned")))


def keep_by_perplexity(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99,
                       slack: float = 1.1) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` of every row.

    The model learns from all documents listed in ``trusted_ids`` (doc_id). The
    threshold of a language is ``slack`` times the given quantile of its trusted
    documents. Spelling has a threshold of its own, found alike, and a kept text passes
    both: familiar words must not make up for noise. A language without any takes the quantile over all of them, and
    rows of a null language form one language. Texts without a character have no
    perplexity and are not kept. Repeated rows get the same result. Without
    trusted documents there is no threshold and every text with a character is kept.
    """
    with brief_shuffles(docs.sparkSession):
        trusted = stored(trusted_ids.select("doc_id").dropna().distinct(), "trusted-ids")
        marked = mark_listed(docs.select("doc_id", "lang", "text"), trusted)
        texts = marked.where("learned")
        scored = stored(score_perplexity(marked, train(texts), count_words(texts)), "perplexity")
    good = scored.join(trusted, "doc_id", "left_semi")
    at = [(F.percentile_approx(name, F.lit(quantile), F.lit(10_000)) * slack).alias(f"{name}_limit")
          for name in ("perplexity", "spelling")]
    overall = [math.inf if limit is None else limit for limit in good.agg(*at).first()]
    limits = good.groupBy(F.col("lang").alias("of_lang")).agg(*at)
    joined = scored.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    threshold, spelling = (F.coalesce(f"{name}_limit", F.lit(limit))
                           for name, limit in zip(("perplexity", "spelling"), overall))
    kept = (F.col("perplexity") <= threshold) & (F.col("spelling") <= spelling)
    return joined.select("doc_id", "lang", "perplexity", threshold.alias("threshold"),
                         F.coalesce(kept, F.lit(False)).alias("kept"))
