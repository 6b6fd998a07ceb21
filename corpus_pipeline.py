"""From raw documents to token ids: language ID, deduplication, mixing and encoding.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. It is written as
Parquet and read again as the next stage's ``docs``, so a failed run can go on from
the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import bpe, exact_copies, languages, mixing, near_copies
from emporia.llm.storage import stored
from emporia.sources.tables import read_table


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter; a missing language is filled with the one found.

    Without any labelled document no language can be learned, and ``lang`` stays null.
    """
    model = languages.fit_on_sample(docs)
    found = languages.language_of(spark, model, F.col("text"))["lang_pred"]
    return (docs.where(languages.has_letter(F.col("text")))
            .withColumn("lang", F.coalesce("lang", F.nullif(found, F.lit(languages.UNKNOWN)))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    dropped = near_copies.group_near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs, bpe.read_tokenizer())


STAGES = [
    ("language_id", label_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
