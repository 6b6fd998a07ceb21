"""Mixing sources to target weights with Sainte-Lague apportionment of equal-token blocks.

The target of a source becomes a whole number of blocks, and its blocks are dealt
to the shards of its documents, both times by highest quotients. Each shard lays its
documents in a seeded order end to end and takes as many blocks as it was given, in
whole passes and then from the front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
BLOCK_WORDS = 64
SHARD_ROWS = 5_000


def word_count(text: str = "text") -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size): weights 1, 2, 3, repeating in code point order.

    The targets add up to all sizes. No target exceeds three times its source's
    size; what is left over is shared again by weight. Sources reach that limit in
    the order of limit over weight, so running sums give the common level: the
    highest one that its own source can still take.
    """
    everything = Window.partitionBy()
    ranked = sources.withColumn(
        "weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    limit = MAX_PASSES * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    levelled = ranked.withColumn("level", level).withColumn(
        "open", F.when(F.col("level") <= limit / F.col("weight"), F.col("level")))
    common = F.max("open").over(everything)
    return levelled.select("source", "source_size", F.least(
        limit.cast("double"), F.col("weight") * common).alias("target"))


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str) -> DataFrame:
    """Add ``won``: how many of its group's ``seats`` each party gets for its ``votes``.

    Sainte-Lague: the seats go to the highest quotients votes / (2k + 1). With n
    parties the winning divisor lies between those for n / 2 seats more and fewer.
    So all quotients above that range win, and only those inside it, about two a
    party, are listed and ranked. Ties go to the smaller ``party``, a unique column.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(whole)), F.lit(0.0))
    spare = F.count(F.lit(1)).over(whole) / 2 + 1
    ranged = (parties.withColumn("sure", F.floor(share * F.greatest(F.col(seats) - spare, F.lit(0)) + 0.5))
              .withColumn("most", F.floor(share * (F.col(seats) + spare) + 0.5))
              .withColumn("left", F.col(seats) - F.sum("sure").over(whole)))
    quotients = ranged.where("most > sure").select(
        *group, "party", votes, "left", F.explode(F.sequence(F.col("sure"), F.col("most") - 1)).alias("k"))
    best = Window.partitionBy(*group).orderBy((F.col(votes) / (2 * F.col("k") + 1)).desc(), "party", "k")
    more = (quotients.withColumn("place", F.row_number().over(best)).where("place <= left")
            .groupBy("party").agg(F.count(F.lit(1)).alias("more")))
    return (ranged.join(more, "party", "left")
            .withColumn("won", F.coalesce("sure", F.lit(0)) + F.coalesce("more", F.lit(0)))
            .drop("sure", "most", "left", "more"))


def within_passes(cells: DataFrame) -> DataFrame:
    """Add ``quota``: the words of the blocks each cell has ``won``, three passes at most.

    Words beyond a cell's limit go to the next cells of its source that have room.
    """
    source = Window.partitionBy("source_no")
    before = source.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    asked, limit = F.col("won") * BLOCK_WORDS, MAX_PASSES * F.col("cell_size")
    capped = cells.withColumn("own", F.least(asked, limit)).withColumn("room", limit - F.col("own"))
    left = F.sum(asked - F.col("own")).over(source) - F.coalesce(F.sum("room").over(before), F.lit(0))
    return capped.withColumn("quota", F.col("own") + F.greatest(F.lit(0), F.least("room", left)))


def mix_sources(docs: DataFrame, seed: int = 11) -> DataFrame:
    """How many words of each row the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the row's
    source, in words) and ``taken`` (words taken, passes counted; three times ``size``
    at most). Rows with a null source form one source; null and empty texts have no
    words and give none. Repeated rows count as documents of their own. The same
    rows and seed give the same mix in any layout. Other columns are ignored.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    # Only sources with more rows than a shard holds are cut, so this table stays short.
    large = (sized.groupBy(F.col("source").alias("large_source")).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > SHARD_ROWS).select("large_source", F.ceil(F.col("n") / SHARD_ROWS).alias("shards")))
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.coalesce("shards", F.lit(1))).alias("shard")
    rows = sized.join(F.broadcast(stored(large, "large-sources")),
                      F.col("source").eqNullSafe(F.col("large_source")), "left").select(*sized.columns, shard)
    cells = stored(rows.groupBy("source", "shard").agg(F.sum("size").alias("cell_size")), "mix-cells")
    sources = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    targets = source_targets(sources).withColumn(
        "party", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    blocks = F.floor(F.sum("source_size").over(Window.partitionBy()) / BLOCK_WORDS + 0.5)
    quotas = stored(apportion(targets.withColumn("seats", blocks).withColumn("all", F.lit(1)),
                              ["all"], "target", "seats"), "source-quotas")
    named = quotas.select(F.col("source").alias("of_source"), "source_size", "target",
                          F.col("party").alias("source_no"), F.col("won").alias("blocks"))
    dealt = cells.join(named, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "party", F.struct("source_no", "shard"))
    cell_quotas = stored(within_passes(apportion(dealt, ["source_no"], "cell_size", "blocks")).select(
        F.col("source").alias("of_source"), F.col("shard").alias("of_shard"), "cell_size", "source_size",
        "target", "quota"), "cell-quotas")
    line = (Window.partitionBy("source", "shard")
            .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("start", F.sum("size").over(line) - F.col("size")).join(
        cell_quotas, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard")))
    passes = F.coalesce(F.expr("quota div nullif(cell_size, 0)"), F.lit(0))
    rest = F.col("quota") - passes * F.col("cell_size") - F.col("start")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix as documents: each row of ``docs`` none, one, two or three times.

    A row comes back once for each pass that takes at least half of its words.
    Rows without an id can't be chosen by it and come back once.
    """
    copies = (mix_sources(docs, seed).where("size > 0 and doc_id is not null")
              .groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
              .select(F.col("doc_id").alias("of_doc"), "copies"))
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(
        copies, F.col("doc.doc_id") == F.col("of_doc"), "left")
    times = F.when(F.col("doc.doc_id").isNull(), 1).otherwise(F.coalesce("copies", F.lit(0)))
    return (joined.withColumn("pass", F.explode(F.array_repeat(F.lit(1), times)))
            .select("doc.*"))
