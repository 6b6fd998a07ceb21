"""Corpus operators applied to the whole ``documents`` table of a warehouse folder.

Classifiers learn from a bounded sample outside the held-out fifth of the documents;
everything else reads every row and every whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import (bpe, exact_copies, languages, licences, line_quality, mixing, near_copies,
                         packing, perplexity, ring, toxicity, whitening)
from emporia.llm.samples import held_out
from emporia.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and label of every document, for review or removal of abusive text."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.fit_on_sample(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and lines that are a known licence or licence notice."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of well-written text, with the verdict."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1").where(~held_out())
    return perplexity.keep_by_perplexity(read_table(spark, data_dir, "documents"), trusted)


def line_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of every document and whether enough of it is content."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return line_quality.apply_line_rules(docs, line_quality.fit_on_sample(docs, labels))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.group_near_copies(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded and decoded again."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), bpe.read_tokenizer())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that the sources reach their target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_copies.mark_copies(read_table(spark, data_dir, "documents"))


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight balanced shards."""
    return ring.assign_shards(read_table(spark, data_dir, "documents"), shards=8)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = languages.fit_on_sample(docs.where(~held_out()))
    found = languages.identify_language(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, with their place in training sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, bpe.read_tokenizer(name="word_bpe_49k.json"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 main axes of the distinct ones, each with unit variance."""
    cells = whitening.on_grid(read_table(spark, data_dir, "embeddings"))
    return whitening.whiten(cells, whitening.fit_whitening(cells))
