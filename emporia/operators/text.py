"""Parsing recognised text: brand ranking lines and markdown tables under headings.

A text is exploded into numbered lines; context that applies to later lines
(the current platform, the current heading, the current table) is carried with
running windows partitioned by document. A document's lines are one window
partition, so the cost is bounded by the longest document, not the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank, (change), brand, amount with its unit, growth in percent; all but the rank can be missing.
RANKING_ENTRY = (r"^([0-9]+)(?:\s+[(]([^)]*)[)])?(?:\s+(.*?))??"
                 r"(?:\s+([0-9][0-9.,]*[^\s0-9.,%]+))?(?:\s+([+-]?[0-9.]+%))?\z")


def numbered_lines(texts: DataFrame, doc_cols: Sequence[str], text_col: str) -> DataFrame:
    """One row per line of each text: ``doc_cols``, ``line_no`` (from 0) and trimmed ``line``."""
    exploded = texts.select(*doc_cols, F.posexplode(F.split(F.col(text_col), "\n"))
                            .alias("line_no", "_raw"))
    return exploded.select(*doc_cols, "line_no", F.trim(F.col("_raw")).alias("line"))


def ranking_lines(texts: DataFrame, doc_cols: Sequence[str], platforms: Sequence[str],
                  text_col: str = "text") -> DataFrame:
    """Ranking text to ``(platform, rank, change, brand, sales, growth)`` rows.

    A line that is one of ``platforms`` applies to the lines after it. Lines before the
    first one belong to the first of ``platforms`` that the text names anywhere, or to the
    first of all if it names none. Every other
    line is read as words: a rank, a change in brackets, a brand of any number of
    words, an amount and a percentage, in this order (``RANKING_ENTRY``). Only the rank
    is required; a missing part is NULL, and a line with neither brand nor amount is
    no entry.
    """
    doc_cols = list(doc_cols)
    named = F.filter(F.array(*[F.lit(p) for p in platforms]), lambda p: F.contains(F.col(text_col), p))
    default = F.coalesce(F.try_element_at(named, F.lit(1)), F.lit(platforms[0])).alias("_default")
    lines = numbered_lines(texts.select(*doc_cols, text_col, default), [*doc_cols, "_default"], text_col)
    upto = (Window.partitionBy(*doc_cols).orderBy("line_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_platform = F.col("line").isin(list(platforms))
    lines = lines.withColumn("platform", F.coalesce(F.last(F.when(is_platform, F.col("line")), True).over(upto), "_default"))

    part = lambda k: F.nullif(F.regexp_extract("line", RANKING_ENTRY, k), F.lit(""))
    names = ["rank", "change", "brand", "sales", "growth"]
    rows = lines.where(~is_platform).select(
        *doc_cols, "line_no", "platform", *[part(k).alias(name) for k, name in enumerate(names, 1)])
    return rows.where("rank is not null and (brand is not null or sales is not null)")


def markdown_rows(texts: DataFrame, doc_cols: Sequence[str], text_col: str = "text",
                  min_cells: int = 4) -> DataFrame:
    """Rows of the first pipe table under each ``### `` heading, tagged with the heading.

    The table's header line and its rule line are skipped, and a row needs at
    least ``min_cells`` non-empty cells. Returns ``doc_cols``, heading,
    ``row_no`` (from 1 within the table) and ``cells``.
    """
    doc_cols = list(doc_cols)
    lines = numbered_lines(texts, doc_cols, text_col)
    order = Window.partitionBy(*doc_cols).orderBy("line_no")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_heading = F.col("line").startswith("### ")
    is_pipe = F.col("line").startswith("|")
    lines = (lines.withColumn("_heading", F.when(is_heading, F.trim(F.substr("line", F.lit(5)))))
             .withColumn("_pipe", is_pipe)
             .withColumn("_prev_pipe", F.coalesce(F.lag("_pipe").over(order), F.lit(False))))
    lines = (lines.withColumn("heading", F.last("_heading", ignorenulls=True).over(upto))
             .withColumn("_section", F.sum(is_heading.cast("int")).over(upto))
             .withColumn("_table", F.sum((F.col("_pipe") & ~F.col("_prev_pipe")).cast("int"))
                         .over(upto)))
    tables = lines.where(F.col("_pipe") & F.col("heading").isNotNull())
    section = Window.partitionBy(*doc_cols, "_section")
    tables = tables.withColumn("_first", F.min("_table").over(section)).where(
        F.col("_table") == F.col("_first"))
    in_table = Window.partitionBy(*doc_cols, "_section").orderBy("line_no")
    tables = tables.withColumn("_k", F.row_number().over(in_table))
    rule = F.col("line").rlike(r"^\|?(\s*:?-+:?\s*\|)*\s*(:?-+:?)?\s*\z")
    body = tables.where((F.col("_k") > 1) & ~rule)
    inner = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\|", ""), r"\|$", "")
    cells = F.transform(F.split(inner, r"\|"), lambda c: F.trim(c))
    body = body.withColumn("cells", cells)
    body = body.where(F.size(F.filter("cells", lambda c: c != "")) >= min_cells)
    numbered = body.withColumn("row_no", F.row_number().over(in_table))
    return numbered.select(*doc_cols, "heading", "row_no", "cells")
