"""Jobs on the labelled item-month fact: slices, keys, search indexes and warehouse export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import brand_key, shop_key
from emporia.operators.labels import (
    OTHER_BRANDS,
    brand_cascade,
    brand_dictionary,
    category_cascade,
    heal_labels,
)
from emporia.operators.search import (
    facet_values,
    number_indexes,
    route_documents,
    search_documents,
    time_coverage,
)
from emporia.operators.sets import distinct_values
from emporia.session import run_dir
from emporia.sources.sinks import index_export, read_index, write_table
from emporia.sources.tables import partition_scan, read_table

CATEGORY_INDEX_PREFIX = "market_items_category_"
SEARCH_INDEX_PREFIX = "market_search"

# Columns of the fact and the names that search documents give them.
SEARCH_FIELDS = {"pt_ym": "ym", "sp_category_i": "category", "sp_category_ii": "segment",
                 "sp_brand_cnen": "brand", "pt_channel": "subchannel", "value_rmb": "value",
                 "volume_pack": "volume"}

_WHITE = (r"[\s\x0B\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

MONTH_CHANNEL_SLICE_SQL = """
SELECT * FROM market_items
WHERE pt_channel = 'tmall' AND pt_ym BETWEEN '202301' AND '202306'
"""

DISTINCT_SOURCE_MONTHS_SQL = "SELECT DISTINCT pt_channel, pt_ym FROM market_items"

NORMALISED_BRAND_KEYS_SQL = f"""
SELECT DISTINCT 'brand' AS kind, raw, regexp_replace(lower(raw), '{_WHITE}', '', 'g') AS key
FROM (SELECT s4_brandname AS raw FROM market_items UNION ALL
      SELECT ldl_brand FROM market_items UNION ALL SELECT dy_brandname FROM market_items)
WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'shop', shop, replace(replace(lower(shop), '（', '('), '）', ')')
FROM market_items WHERE shop IS NOT NULL
"""

CHANNEL_TIME_COVERAGE_SQL = """
SELECT g.channel_group, c.coverage
FROM (VALUES ('tmall_taobao'), ('jd'), ('douyin')) g(channel_group)
LEFT JOIN (
  SELECT CASE WHEN channel IN ('天猫', '淘宝') THEN 'tmall_taobao' WHEN channel = '京东' THEN 'jd'
              WHEN channel = '抖音' THEN 'douyin' END AS grp,
         min(pt_ym) || '-' || max(pt_ym) AS coverage
  FROM market_items GROUP BY 1) c ON c.grp = g.channel_group
"""

SEARCH_FACETS_SQL = """
SELECT DISTINCT 'category' AS facet, sp_category_i AS category, NULL AS second FROM market_items
WHERE coalesce(sp_category_i, '') <> ''
UNION ALL
SELECT DISTINCT 'category_segment', sp_category_i, sp_category_ii FROM market_items
WHERE coalesce(sp_category_i, '') <> '' AND coalesce(sp_category_ii, '') <> ''
UNION ALL
SELECT DISTINCT 'category_brand', sp_category_i, sp_brand_cnen FROM market_items
WHERE coalesce(sp_category_i, '') <> '' AND coalesce(sp_brand_cnen, '') <> ''
"""

CATEGORY_INDEX_EXPORT_SQL = """
SELECT 'market_items_category_' || sp_category_i AS index_name, count(*) AS source_rows,
       count(*) AS indexed_rows, true AS match
FROM market_items
WHERE sp_category_i <> '' AND NOT starts_with(sp_category_i, 'NULL-')
GROUP BY sp_category_i
"""

MARKET_COLUMNS = ["pt_ym", "pt_channel", "channel", "itemid", "itemname", "shop", "s4_brandname",
                  "ldl_brand", "dy_brandname", "s4_rootcategoryname", "s4_categoryname",
                  "s4_subcategoryname", "ldl_categoryname1", "ldl_categoryname2",
                  "dy_categoryname", "sp_category_i", "sp_category_ii", "sp_category_iii",
                  "sp_brand_cnen", "sp_brand_cn", "sp_brand_en", "ser_num", "value_rmb",
                  "volume_pack", "price"]

WAREHOUSE_EXPORT_SQL = "SELECT * FROM market_items"


def _market(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_items")


def month_channel_slice(spark: SparkSession, data_dir: str, months=("202301", "202306"),
                        channels=("tmall",)) -> DataFrame:
    """Rows of the chosen months (inclusive range) and channels."""
    return partition_scan(_market(spark, data_dir), months=tuple(months), channels=channels)


def distinct_source_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (pt_channel, pt_ym) partitions present."""
    return distinct_values(_market(spark, data_dir), ["pt_channel", "pt_ym"])


def normalised_brand_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching keys for every distinct brand name (three sources) and shop name."""
    m = _market(spark, data_dir)
    names = (m.select(F.col("s4_brandname").alias("raw"))
             .unionByName(m.select(F.col("ldl_brand").alias("raw")))
             .unionByName(m.select(F.col("dy_brandname").alias("raw")))
             .where(F.col("raw").isNotNull()).distinct())
    brands = names.select(F.lit("brand").alias("kind"), "raw", brand_key("raw").alias("key"))
    shops = (m.select(F.col("shop").alias("raw")).where(F.col("raw").isNotNull()).distinct()
             .select(F.lit("shop").alias("kind"), "raw", shop_key("raw").alias("key")))
    return brands.unionByName(shops)


def channel_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """'min-max' month per channel group, always three rows."""
    return time_coverage(_market(spark, data_dir))


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet values for search filters, replacing the previous facet table."""
    folder = run_dir(spark, "search_facets")
    return write_table(facet_values(_market(spark, data_dir)), f"{folder}/facets",
                       mode="overwrite")


def category_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route item-month rows to one index per standard category and validate the counts."""
    m = _market(spark, data_dir)
    valid = (F.col("sp_category_i") != "") & ~F.col("sp_category_i").startswith("NULL-")
    docs = m.where(valid).withColumn("index_name",
                                     F.concat(F.lit(CATEGORY_INDEX_PREFIX), F.col("sp_category_i")))
    folder = run_dir(spark, "category_index_export")
    path = index_export(docs, f"{folder}/indexes", "index_name", MARKET_COLUMNS)
    indexed = read_index(spark, path).groupBy("index_name").agg(
        F.count(F.lit(1)).alias("indexed_rows"))
    source = docs.groupBy("index_name").agg(F.count(F.lit(1)).alias("source_rows"))
    report = source.join(indexed, "index_name", "full_outer").select(
        "index_name", F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("indexed_rows", F.lit(0)).alias("indexed_rows"))
    report = report.withColumn("match", F.col("source_rows") == F.col("indexed_rows"))
    return write_table(report, f"{folder}/validation", mode="overwrite")


def search_rows(market: DataFrame, per_channel: bool = True) -> DataFrame:
    """Monthly sums of the fact per category, segment and brand, and per channel if asked."""
    channels = ["channel", "pt_channel"] if per_channel else []
    return (market.groupBy("pt_ym", "sp_category_i", "sp_category_ii", "sp_brand_cnen", *channels)
            .agg(F.sum("value_rmb").alias("value_rmb"), F.sum("volume_pack").alias("volume_pack")))


def _documents(rows: DataFrame) -> DataFrame:
    return search_documents(rows, SEARCH_FIELDS, ["value", "volume"])


def search_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search documents shaped from the monthly report rows of the fact."""
    return _documents(search_rows(_market(spark, data_dir)))


def search_index_routing(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Route search documents to one index per standard category, replacing each index.

    Index names carry the level, the category's number, its label and the run time.
    Returns one row per index with its document count.
    """
    stamp = at or datetime.now().strftime("%Y%m%d%H%M%S")
    folder = run_dir(spark, "search_index_routing")
    docs = write_table(_documents(search_rows(_market(spark, data_dir))), f"{folder}/documents")
    indexes = number_indexes(docs, "category", SEARCH_INDEX_PREFIX, "sku", stamp)
    path = index_export(route_documents(docs, indexes, "category"), f"{folder}/indexes", "index_name")
    return read_index(spark, path).groupBy("index_name").agg(F.count(F.lit(1)).alias("documents"))


def search_index_build(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Search documents, facets and time coverage loaded into per-level indexes.

    The sku level holds the monthly report rows, the brand level the same rows
    summed over channels; each category gets one index per level. Facets and
    coverage are written beside the indexes. Returns one row per index with its
    level, category and document count.
    """
    stamp = at or datetime.now().strftime("%Y%m%d%H%M%S")
    market = _market(spark, data_dir)
    folder = run_dir(spark, "search_index_build")
    rows = write_table(search_rows(market), f"{folder}/rows")
    found = None
    for level, docs in (("sku", _documents(rows)), ("brand", _documents(search_rows(rows, per_channel=False)))):
        indexes = number_indexes(docs, "category", SEARCH_INDEX_PREFIX, level, stamp)
        index_export(route_documents(docs, indexes, "category"), f"{folder}/indexes", "index_name")
        named = indexes.select("index_name", F.lit(level).alias("level"), "category")
        found = named if found is None else found.unionByName(named)
    write_table(facet_values(market), f"{folder}/facets", mode="overwrite")
    write_table(time_coverage(market), f"{folder}/coverage", mode="overwrite")
    counts = read_index(spark, f"{folder}/indexes").groupBy("index_name").agg(
        F.count(F.lit(1)).alias("documents"))
    return found.join(counts, "index_name", "left").select(
        "index_name", "level", "category", F.coalesce("documents", F.lit(0)).alias("documents"))


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fact to a warehouse table partitioned by channel, then month (created if absent)."""
    folder = run_dir(spark, "warehouse_export")
    return write_table(_market(spark, data_dir), f"{folder}/market_items",
                       partition_by=["pt_channel", "pt_ym"], mode="append")


def rank_brands(fact: DataFrame) -> DataFrame:
    """Monthly sales, share and rank of each brand in its channel and category.

    Equal values share a rank. ``prev_rank`` is the rank one calendar month earlier.
    """
    labelled = fact.where((F.col("sp_category_i") != "") & ~F.col("sp_category_i").startswith("NULL-")
                          & ~F.col("sp_brand_cnen").isin("", OTHER_BRANDS))
    group = ["ym", "channel", "category"]
    sums = labelled.groupBy(F.col("pt_ym").alias("ym"), "channel", F.col("sp_category_i").alias("category"),
                            F.col("sp_brand_cnen").alias("brand")).agg(
        F.round(F.sum(F.coalesce("value_rmb", F.lit(0.0))), 2).alias("value"),
        F.sum("volume_pack").alias("volume"))
    ranked = (sums.withColumn("share", F.try_divide("value", F.sum("value").over(Window.partitionBy(*group))))
              .withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy(F.desc("value")))))
    later = F.date_format(F.add_months(F.to_date("ym", "yyyyMM"), 1), "yyyyMM")
    before = ranked.select(later.alias("ym"), "channel", "category", "brand", F.col("rank").alias("prev_rank"))
    return ranked.join(before, [*group, "brand"], "left")


def brand_market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand rankings on the fact after its brands and categories have been corrected."""
    rules = read_table(spark, data_dir, "label_rules")
    branded = brand_cascade(_market(spark, data_dir), brand_dictionary(read_table(spark, data_dir, "brand_log")))
    corrected = heal_labels(category_cascade(branded, rules).drop("tier"))
    return rank_brands(write_table(corrected, f"{run_dir(spark, 'brand_market_ranking')}/fact"))
