"""Exact deduplication: Bloom filtering finds possible copies, and only those are shuffled.

The first pass over the hashes fills the filter, the second asks it. Texts whose hash
can't be repeated pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.bloom import possible
from emporia.llm.storage import stored


def normalised(text: str | Column = "text") -> Column:
    """The text with each run of white space as one space; null counts as empty.

    The pattern skips single spaces, which are most of the white space already.
    """
    value = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_replace(value, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def text_hash() -> Column:
    """SHA-256 of the normalised text, as bytes."""
    return F.unhex(F.sha2(F.encode(normalised(), "UTF-8"), 256))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays, for every row.

    Returns ``doc_id``, ``keep_id`` (smallest doc_id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when they are the same after each
    run of white space became one space; null counts as empty. Rows that repeat a
    doc_id too are all marked like it. Null ids stay behind others; a group of null
    ids only has a null ``keep_id`` and is kept. Other columns are ignored.
    """
    hashes = stored(docs.select("doc_id", text_hash().alias("text_hash")), "text-hashes")
    marked = hashes.withColumn("maybe", possible(hashes, "text_hash", hits=2)(F.col("text_hash")))
    digest = F.lower(F.hex("text_hash")).alias("text_sha256")
    single = marked.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest)
    suspects = marked.where("maybe").drop("maybe")
    groups = stored(suspects.groupBy("text_hash").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return single.unionByName(suspects.join(groups, "text_hash").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        digest))


def drop_copies(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with one row per text: the one with the smallest doc_id.

    Rows whose text the filter has seen once pass straight through. Of rows that
    repeat text and doc_id, one stays.
    """
    hashes = stored(docs.select(text_hash().alias("text_hash")), "text-hashes")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), text_hash().alias("text_hash"))
    marked = rows.withColumn("maybe", possible(hashes, "text_hash", hits=2)(F.col("text_hash")))
    first = F.min_by("doc", F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id"))
    repeated = marked.where("maybe").groupBy("text_hash").agg(first.alias("doc"))
    return marked.where("not maybe").select("doc.*").unionByName(repeated.select("doc.*"))
