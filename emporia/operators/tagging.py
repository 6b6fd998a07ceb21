"""Substring matching at scale: keyword tagging and the first-containing-name lookup.

Both are theta joins ("text contains pattern"). Instead of comparing every
text with every pattern, each distinct text is cut into its substrings of the
lengths the patterns actually have, and the substrings are equi-joined to the
patterns. The join emits only true matches, runs as a hash or sort-merge join
and grows with total text length times the number of distinct pattern lengths,
not with texts times patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def pattern_lengths(patterns: DataFrame, col: str) -> list[int]:
    """The distinct lengths of the patterns (a short list of small integers)."""
    rows = patterns.select(F.length(col).alias("n")).where(F.col("n").isNotNull()).distinct()
    return sorted(r["n"] for r in rows.collect())


def substrings(df: DataFrame, text: Column, lengths: list[int], out_col: str = "_sub") -> DataFrame:
    """Every substring of ``text`` whose length is in ``lengths``, one row each."""
    size = F.length(text)
    with_len = (df.select("*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_len"))
                .where(F.col("_len") <= size))
    with_pos = with_len.select("*", F.explode(F.sequence(F.lit(1), size - F.col("_len") + 1))
                               .alias("_pos"))
    return (with_pos.withColumn(out_col, F.substring(text, F.col("_pos"), F.col("_len")))
            .drop("_len", "_pos"))


def keyword_tag(items: DataFrame, rules: DataFrame, text_col: str,
                category: str = "category", keyword1: str = "keyword1",
                keyword2: str = "keyword2") -> DataFrame:
    """One output row per input row and matching category, with a ``category`` column first.

    A rule matches a text containing ``keyword1`` and, unless ``keyword2`` is
    ``''``, also ``keyword2``; both are literal, case-sensitive substrings. A
    category matches if any of its rules does. NULL text matches nothing.
    Matching runs once per distinct text; the (text, category) hits are then
    joined back, so repeated input rows stay repeated.
    """
    rules = rules.select(F.col(category).alias("_cat"), F.col(keyword1).alias("_k1"),
                         F.col(keyword2).alias("_k2")).distinct()
    lengths = pattern_lengths(rules, "_k1")
    texts = items.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    if not lengths:
        return items.select(F.lit(None).cast("string").alias(category), *items.columns).limit(0)
    pieces = substrings(texts, F.col("_text"), lengths).select("_text", "_sub").distinct()
    hits = pieces.join(rules, pieces["_sub"] == rules["_k1"])
    hits = (hits.where((F.col("_k2") == "") | (F.instr(F.col("_text"), F.col("_k2")) > 0))
            .select("_text", "_cat").distinct())
    tagged = items.join(hits, items[text_col] == hits["_text"])
    return tagged.select(F.col("_cat").alias(category), *[items[c] for c in items.columns])


def contains_join(a: DataFrame, a_col: str, b: DataFrame, b_col: str) -> DataFrame:
    """For each value of ``a_col``, the smallest ``b_col`` value (code-point order) that
    contains it, ignoring case; values without such a ``b`` are dropped.

    Substrings of the lower-cased ``b`` values meet the patterns first, so only those
    that are a pattern are shuffled for the smallest ``b``, combined on the map side.
    """
    needles = a.select(F.col(a_col), F.lower(F.col(a_col)).alias("_needle")).distinct()
    lengths = pattern_lengths(needles, "_needle")
    if not lengths:
        return needles.select(a_col, F.lit(None).cast("string").alias(b_col)).limit(0)
    hay = b.select(F.col(b_col)).where(F.col(b_col).isNotNull()).distinct()
    pieces = substrings(hay, F.lower(F.col(b_col)), lengths)
    matched = pieces.join(needles, pieces["_sub"] == needles["_needle"])
    return matched.groupBy(a_col).agg(F.min(b_col).alias(b_col))
