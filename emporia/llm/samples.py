"""Bounded samples of labelled documents for fitting classifiers, and the held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str)
                              else doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def sample_per_label(df: DataFrame, label: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``doc_id``.

    One pass counts the labels and one filters by hash, so no label's rows
    are gathered in one task, however frequent it is.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("label_rows"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000_007)) / 1_000_000_007
    return (df.join(F.broadcast(counts), label)
            .where(draw * F.col("label_rows") < per_label).drop("label_rows"))
