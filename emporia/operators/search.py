"""Search documents, facet lists, time coverage and routing of documents to indexes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Channel groups whose month ranges are reported.
COVERAGE_GROUPS = {"tmall_taobao": ["天猫", "淘宝"], "jd": ["京东"], "douyin": ["抖音"]}


def _text(c: str, df: DataFrame) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("")) if c in df.columns else F.lit("")


def search_documents(rows: DataFrame, renames: Mapping[str, str], measures: Sequence[str]) -> DataFrame:
    """Flat search documents: fields renamed, NULL measures 0, combined filter keys added.

    ``parm_category`` is ``category__1``, ``parm_segment`` is ``category__segment``
    and ``parm_channelandsubchannel`` is ``channel__subchannel__``; a NULL part
    is blank.
    """
    filled = rows.withColumnsRenamed(dict(renames)).fillna(0, list(measures))
    return filled.select(
        "*",
        F.concat(_text("category", filled), F.lit("__1")).alias("parm_category"),
        F.concat(_text("category", filled), F.lit("__"), _text("segment", filled))
        .alias("parm_segment"),
        F.concat(_text("channel", filled), F.lit("__"), _text("subchannel", filled), F.lit("__"))
        .alias("parm_channelandsubchannel"))


def facet_values(df: DataFrame, category: str = "sp_category_i", segment: str = "sp_category_ii",
                 brand: str = "sp_brand_cnen") -> DataFrame:
    """Distinct categories, (category, segment) and (category, brand) pairs; blanks skipped."""
    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    cats = (df.where(filled(category))
            .select(F.lit("category").alias("facet"), F.col(category).alias("category"),
                    F.lit(None).cast("string").alias("second")))
    segs = (df.where(filled(category) & filled(segment))
            .select(F.lit("category_segment").alias("facet"), F.col(category).alias("category"),
                    F.col(segment).alias("second")))
    brands = (df.where(filled(category) & filled(brand))
              .select(F.lit("category_brand").alias("facet"), F.col(category).alias("category"),
                      F.col(brand).alias("second")))
    return cats.unionByName(segs).unionByName(brands).distinct()


def time_coverage(df: DataFrame, groups: Mapping[str, Sequence[str]] = COVERAGE_GROUPS,
                  channel: str = "channel", month: str = "pt_ym") -> DataFrame:
    """``min-max`` month per channel group, one row per group (NULL when it has no rows)."""
    names = F.create_map(*[x for g, chans in groups.items() for ch in chans
                           for x in (F.lit(ch), F.lit(g))])
    spans = (df.select(F.try_element_at(names, F.col(channel)).alias("channel_group"), month)
             .where(F.col("channel_group").isNotNull())
             .groupBy("channel_group")
             .agg(F.concat(F.min(month), F.lit("-"), F.max(month)).alias("coverage")))
    all_groups = df.sparkSession.createDataFrame([(g,) for g in groups], "channel_group string")
    return all_groups.join(spans, "channel_group", "left")


def number_indexes(docs: DataFrame, key: str, prefix: str, level: str, at: str) -> DataFrame:
    """One index per value of ``key``: (key, index_name).

    Names are ``prefix_level_number_value_at``; values are numbered in code point
    order. Blank values and those marked ``NULL-`` get no index.
    """
    values = docs.select(key).where((F.col(key) != "") & ~F.col(key).startswith("NULL-")).distinct()
    number = F.row_number().over(Window.orderBy(key)).cast("string")
    return values.select(key, F.concat_ws("_", F.lit(prefix), F.lit(level), number, F.col(key), F.lit(at))
                         .alias("index_name"))


def route_documents(docs: DataFrame, indexes: DataFrame, key: str) -> DataFrame:
    """Each document with the ``index_name`` of its ``key``; documents without an index are dropped."""
    return docs.join(indexes, key)
