"""Label jobs on the labelled item-month fact: dictionaries, cascades, overrides, healing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import labels as L
from emporia.operators.tagging import contains_join
from emporia.plans.fact import correct_labels
from emporia.session import run_dir
from emporia.sources.sinks import write_table
from emporia.sources.tables import read_table

# brand_key in DuckDB: lower case, every white-space character removed.
_WHITE = (r"[\s\x0B\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _key(c: str) -> str:
    return f"regexp_replace(lower({c}), '{_WHITE}', '', 'g')"


LATEST_BRAND_DICTIONARY_SQL = f"""
SELECT brand_key, sp_brand_cnen, sp_brand_cn, sp_brand_en, createtime FROM (
  SELECT {_key('brandname')} AS brand_key, *,
         row_number() OVER (PARTITION BY {_key('brandname')}
           ORDER BY createtime DESC NULLS LAST, sp_brand_cn DESC NULLS LAST,
                    sp_brand_cnen DESC NULLS LAST, sp_brand_en DESC NULLS LAST) AS rn
  FROM brand_log)
WHERE rn = 1 AND brand_key <> ''
"""

LATEST_RULE_DICTIONARY_SQL = """
SELECT rule_kind, channel, s4_rootcategoryname, s4_categoryname, s4_subcategoryname,
       ldl_categoryname2, itemid, ym_begin, ym_end, sp_category_i, sp_category_ii,
       sp_category_iii, sp_brand_cnen, sp_brand_cn, sp_brand_en, createtime FROM (
  SELECT *, row_number() OVER (
    PARTITION BY rule_kind, channel, s4_rootcategoryname, s4_categoryname, s4_subcategoryname,
                 ldl_categoryname2, itemid
    ORDER BY createtime DESC NULLS LAST, sp_category_i DESC NULLS LAST,
             sp_category_ii DESC NULLS LAST, sp_category_iii DESC NULLS LAST,
             sp_brand_cn DESC NULLS LAST, sp_brand_cnen DESC NULLS LAST,
             sp_brand_en DESC NULLS LAST, ym_begin DESC NULLS LAST, ym_end DESC NULLS LAST) AS rn
  FROM label_rules)
WHERE rn = 1
"""

MIXED_LABEL_ITEMS_SQL = """
SELECT channel, itemid, count_if(sp_category_i = '') AS blank_rows,
       count_if(sp_category_i <> '') AS filled_rows
FROM market_items WHERE itemid <> ''
GROUP BY channel, itemid
HAVING count_if(sp_category_i = '') > 0 AND count_if(sp_category_i <> '') > 0
"""

UNMAPPED_BRANDS_SQL = f"""
SELECT {_key('s4_brandname')} AS brand_key, count(*) AS rows, min(s4_brandname) AS example
FROM market_items
WHERE {_key('s4_brandname')} <> ''
  AND {_key('s4_brandname')} NOT IN
      (SELECT {_key('brandname')} FROM brand_log WHERE brandname IS NOT NULL)
GROUP BY 1
"""

IMAGE_ENRICHMENT_SQL = """
SELECT m.pt_ym, m.channel, m.itemid, m.itemname, i.image
FROM market_items m
LEFT JOIN (SELECT pt_ym, itemid, max(images) AS image FROM feed_rows
           WHERE images IS NOT NULL AND images <> '' GROUP BY pt_ym, itemid) i
  ON i.pt_ym = m.pt_ym AND i.itemid = m.itemid
"""

BRAND_SHOP_MATCH_SQL = """
SELECT a.brandname, min(b.shop) AS shop
FROM (SELECT DISTINCT brandname FROM brand_log WHERE trim(brandname) <> '') a
JOIN (SELECT DISTINCT shop FROM market_items WHERE shop IS NOT NULL) b
  ON contains(lower(b.shop), lower(a.brandname))
GROUP BY a.brandname
"""

BRAND_CASCADE_SQL = f"""
WITH d AS ({LATEST_BRAND_DICTIONARY_SQL}),
m AS (SELECT *, CASE WHEN ser_num IN ('source4', 'LDL') THEN {_key('s4_brandname')} END AS k1,
             CASE WHEN ser_num IN ('source4', 'LDL') THEN {_key('ldl_brand')}
                  WHEN ser_num = 'DY' THEN {_key('dy_brandname')} END AS k2 FROM market_items)
SELECT m.* EXCLUDE (k1, k2) REPLACE (
  CASE WHEN a.brand_key IS NOT NULL THEN a.sp_brand_cnen WHEN b.brand_key IS NOT NULL THEN b.sp_brand_cnen
       ELSE m.sp_brand_cnen END AS sp_brand_cnen,
  CASE WHEN a.brand_key IS NOT NULL THEN a.sp_brand_cn WHEN b.brand_key IS NOT NULL THEN b.sp_brand_cn
       ELSE m.sp_brand_cn END AS sp_brand_cn,
  CASE WHEN a.brand_key IS NOT NULL THEN a.sp_brand_en WHEN b.brand_key IS NOT NULL THEN b.sp_brand_en
       ELSE m.sp_brand_en END AS sp_brand_en)
FROM m LEFT JOIN d a ON a.brand_key = k1 LEFT JOIN d b ON b.brand_key = k2
"""

CATEGORY_CASCADE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY rule_kind, channel, CASE rule_kind WHEN 'category_path' THEN
      (s4_rootcategoryname, s4_categoryname, s4_subcategoryname) ELSE (ldl_categoryname2, NULL, NULL) END
    ORDER BY createtime DESC NULLS LAST, sp_category_i DESC NULLS LAST, sp_category_ii DESC NULLS LAST,
             sp_category_iii DESC NULLS LAST) AS rn
  FROM label_rules WHERE rule_kind IN ('category_path', 'category_name')),
p AS (SELECT * FROM r WHERE rn = 1 AND rule_kind = 'category_path'),
n AS (SELECT * FROM r WHERE rn = 1 AND rule_kind = 'category_name'),
t AS (SELECT m.*, CASE WHEN p.rn = 1 THEN 1 WHEN b.rn = 1 THEN 2 WHEN c.rn = 1 THEN 3 END AS tier,
             (p.sp_category_i, p.sp_category_ii, p.sp_category_iii) AS x1,
             (b.sp_category_i, b.sp_category_ii, b.sp_category_iii) AS x2,
             (c.sp_category_i, c.sp_category_ii, c.sp_category_iii) AS x3
      FROM market_items m
      LEFT JOIN p ON p.channel = m.channel AND p.s4_rootcategoryname = nullif(m.s4_rootcategoryname, '')
        AND p.s4_categoryname = nullif(m.s4_categoryname, '') AND p.s4_subcategoryname = nullif(m.s4_subcategoryname, '')
      LEFT JOIN n b ON m.channel IN ('淘宝', '天猫') AND b.channel = m.channel
        AND b.ldl_categoryname2 = nullif(m.ldl_categoryname2, '')
      LEFT JOIN n c ON c.channel = m.channel AND c.ldl_categoryname2 = nullif(m.ldl_categoryname1, ''))
SELECT pt_ym, channel, itemid, s4_rootcategoryname, s4_categoryname, s4_subcategoryname, ldl_categoryname1,
       ldl_categoryname2, tier,
       CASE tier WHEN 1 THEN x1[1] WHEN 2 THEN x2[1] WHEN 3 THEN x3[1] ELSE sp_category_i END AS sp_category_i,
       CASE tier WHEN 1 THEN x1[2] WHEN 2 THEN x2[2] WHEN 3 THEN x3[2] ELSE sp_category_ii END AS sp_category_ii,
       CASE tier WHEN 1 THEN x1[3] WHEN 2 THEN x2[3] WHEN 3 THEN x3[3] ELSE sp_category_iii END AS sp_category_iii
FROM t
"""

JD_CATEGORY_UPDATE_SQL = """
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY s4_rootcategoryname, s4_categoryname, s4_subcategoryname
      ORDER BY createtime DESC NULLS LAST, sp_category_i DESC NULLS LAST,
               sp_category_ii DESC NULLS LAST, sp_category_iii DESC NULLS LAST) AS rn
    FROM label_rules WHERE rule_kind = 'category_path' AND channel = '京东')
  WHERE rn = 1)
SELECT m.pt_ym, m.channel, m.itemid, m.s4_rootcategoryname, m.s4_categoryname,
       m.s4_subcategoryname,
       CASE WHEN r.rn IS NOT NULL THEN r.sp_category_i ELSE m.sp_category_i END AS sp_category_i,
       CASE WHEN r.rn IS NOT NULL THEN r.sp_category_ii ELSE m.sp_category_ii END AS sp_category_ii,
       CASE WHEN r.rn IS NOT NULL THEN r.sp_category_iii ELSE m.sp_category_iii END
         AS sp_category_iii
FROM market_items m
LEFT JOIN r ON m.channel = '京东' AND r.s4_rootcategoryname = m.s4_rootcategoryname
  AND r.s4_categoryname = m.s4_categoryname AND r.s4_subcategoryname = m.s4_subcategoryname
"""


def _market(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_items")


def latest_brand_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest standard brand per normalised brand name, from the brand log."""
    return L.brand_dictionary(read_table(spark, data_dir, "brand_log"))


def latest_rule_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest rule per rule kind and key, from the rule log."""
    return L.rule_dictionary(read_table(spark, data_dir, "label_rules"))


def dictionary_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both dictionaries into the working folder; returns one row per written entry.

    Columns: dictionary ('brand' or 'rule'), entry_key (the key as JSON text),
    labels (the winning labels as JSON text) and createtime.
    """
    folder = run_dir(spark, "dictionary_rebuild")
    brands = write_table(latest_brand_dictionary(spark, data_dir), f"{folder}/brand_dictionary",
                         mode="overwrite")
    rules = write_table(latest_rule_dictionary(spark, data_dir), f"{folder}/rule_dictionary",
                        mode="overwrite")
    b = brands.select(F.lit("brand").alias("dictionary"),
                      F.to_json(F.struct("brand_key")).alias("entry_key"),
                      F.to_json(F.struct(*L.BRAND_LABELS)).alias("labels"), "createtime")
    r = rules.select(F.lit("rule").alias("dictionary"),
                     F.to_json(F.struct(*L.RULE_KEY)).alias("entry_key"),
                     F.to_json(F.struct("ym_begin", "ym_end", *L.CATEGORY_LABELS,
                                        *L.BRAND_LABELS)).alias("labels"), "createtime")
    return b.unionByName(r)


def brand_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard brands on the fact from the brand dictionary (source4, then LDL; DY for Douyin)."""
    dictionary = L.brand_dictionary(read_table(spark, data_dir, "brand_log"))
    return L.brand_cascade(_market(spark, data_dir), dictionary)


def category_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard categories on the fact from path and name rules, first tier that hits."""
    out = L.category_cascade(_market(spark, data_dir), read_table(spark, data_dir, "label_rules"))
    return out.select("pt_ym", "channel", "itemid", "s4_rootcategoryname", "s4_categoryname",
                      "s4_subcategoryname", "ldl_categoryname1", "ldl_categoryname2",
                      *L.CATEGORY_LABELS, "tier")


ITEM_OVERRIDE_SQL = """
WITH r AS (SELECT * FROM label_rules WHERE rule_kind IN ('item_brand', 'item_category')
  QUALIFY row_number() OVER (PARTITION BY rule_kind, channel, itemid ORDER BY createtime DESC,
    sp_brand_cnen DESC NULLS LAST, sp_brand_cn DESC NULLS LAST, sp_brand_en DESC NULLS LAST,
    sp_category_i DESC NULLS LAST, sp_category_ii DESC NULLS LAST, sp_category_iii DESC NULLS LAST) = 1)
SELECT m.pt_ym, m.channel, m.itemid,
  CASE WHEN c.itemid IS NULL THEN m.sp_category_i ELSE c.sp_category_i END AS sp_category_i,
  CASE WHEN c.itemid IS NULL THEN m.sp_category_ii ELSE c.sp_category_ii END AS sp_category_ii,
  CASE WHEN c.itemid IS NULL THEN m.sp_category_iii ELSE c.sp_category_iii END AS sp_category_iii,
  CASE WHEN b.itemid IS NULL THEN m.sp_brand_cnen ELSE b.sp_brand_cnen END AS sp_brand_cnen,
  CASE WHEN b.itemid IS NULL THEN m.sp_brand_cn ELSE b.sp_brand_cn END AS sp_brand_cn,
  CASE WHEN b.itemid IS NULL THEN m.sp_brand_en ELSE b.sp_brand_en END AS sp_brand_en
FROM market_items m
LEFT JOIN r b ON b.rule_kind = 'item_brand' AND b.channel = m.channel AND b.itemid = m.itemid
  AND m.pt_ym BETWEEN b.ym_begin AND b.ym_end
LEFT JOIN r c ON c.rule_kind = 'item_category' AND c.channel = m.channel AND c.itemid = m.itemid
  AND m.pt_ym BETWEEN c.ym_begin AND c.ym_end
"""


def item_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-level brand and category overrides within the rules' month range."""
    out = L.item_override(_market(spark, data_dir), read_table(spark, data_dir, "label_rules"))
    return out.select("pt_ym", "channel", "itemid", *L.CATEGORY_LABELS, *L.BRAND_LABELS)


def jd_category_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """JD rows take categories from the JD path dictionary; other rows unchanged."""
    out = L.jd_category_update(_market(spark, data_dir), read_table(spark, data_dir, "label_rules"))
    return out.select("pt_ym", "channel", "itemid", "s4_rootcategoryname", "s4_categoryname",
                      "s4_subcategoryname", *L.CATEGORY_LABELS)


def heal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank category, brand and shop filled from sibling rows of the same item."""
    out = L.heal_labels(_market(spark, data_dir))
    return out.select("pt_ym", "channel", "itemid", "shop", *L.CATEGORY_LABELS, *L.BRAND_LABELS)


def mixed_label_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with both blank and filled standard categories within a channel."""
    return L.mixed_label_keys(_market(spark, data_dir))


def unmapped_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source brand keys the brand dictionary does not know."""
    return L.unmapped_brands(_market(spark, data_dir), read_table(spark, data_dir, "brand_log"))


def image_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One image link per month and item from the crawler feed, added to the fact."""
    fact = _market(spark, data_dir).select("pt_ym", "channel", "itemid", "itemname")
    return L.enrich_any(fact, read_table(spark, data_dir, "feed_rows"), ["pt_ym", "itemid"],
                        "images", "image").select("pt_ym", "channel", "itemid", "itemname",
                                                  "image")


def brand_shop_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dictionary brand name, the first shop (code-point order) containing it."""
    brands = (read_table(spark, data_dir, "brand_log").select("brandname")
              .where(F.trim(F.col("brandname")) != "").distinct())
    shops = _market(spark, data_dir).select("shop").where(F.col("shop").isNotNull()).distinct()
    return contains_join(brands, "brandname", shops, "shop")


def label_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label-correction flow: brand and category cascades, item overrides, healing from
    sibling rows, then the corrected fact written partitioned by month."""
    folder = run_dir(spark, "label_correction")
    out = correct_labels(_market(spark, data_dir), read_table(spark, data_dir, "brand_log"),
                         read_table(spark, data_dir, "label_rules"), folder)
    return write_table(out, f"{folder}/market_items", partition_by=["pt_ym"], mode="overwrite")
