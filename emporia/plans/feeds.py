"""Crawler-feed jobs: merge into the wide fact, clean text, parse dates and links, number rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import all_digits, item_id, lenient_date
from emporia.operators.feeds import clean_table, merge_feeds
from emporia.operators.sets import number_rows
from emporia.session import run_dir
from emporia.sources.sinks import replace_partitions
from emporia.sources.tables import read_table

FEED_COLUMNS = ["source", "pt_ym", "pt_channel", "itemid", "title", "shopname", "brandname",
                "rootcategoryname", "categoryname", "subcategoryname", "categoryname1",
                "categoryname2", "grand", "salesamount", "sellcount", "pricetext", "province",
                "images", "url", "crawl_date"]

_N = ("coalesce(CASE WHEN regexp_full_match(replace(trim({c}), ',', ''), "
      "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
      "THEN TRY_CAST(replace(trim({c}), ',', '') AS DOUBLE) END, 0)")

FEED_MERGE_MONTHLY_SQL = f"""
WITH a AS (SELECT * FROM feed_rows WHERE source = 'source4' AND pt_channel IN ('taobao', 'tmall')),
b AS (SELECT * FROM feed_rows WHERE source = 'ldl')
SELECT a.pt_ym, a.pt_channel, a.itemid, a.title, a.shopname AS shop, a.brandname AS s4_brandname,
       a.rootcategoryname AS s4_rootcategoryname, a.categoryname AS s4_categoryname,
       a.subcategoryname AS s4_subcategoryname, b.brandname AS ldl_brand,
       b.categoryname1 AS ldl_categoryname1, b.categoryname2 AS ldl_categoryname2,
       CASE a.pt_channel WHEN 'tmall' THEN '天猫' WHEN 'taobao' THEN '淘宝' END AS channel,
       CASE WHEN b.grand = 'true' THEN '天猫' WHEN b.grand = 'false' THEN '淘宝' ELSE '' END
         AS ldl_channel,
       substr(a.pt_ym, 1, 4) AS year,
       substr(a.pt_ym, 1, 4) || '0' ||
         CAST((CAST(substr(a.pt_ym, 5, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR) AS yq,
       {_N.format(c='a.sellcount')} AS volume_pack, {_N.format(c='a.pricetext')} AS price,
       CASE WHEN {_N.format(c='a.salesamount')} = 0
            THEN {_N.format(c='a.pricetext')} * {_N.format(c='a.sellcount')}
            ELSE {_N.format(c='a.salesamount')} END AS value_rmb,
       CASE WHEN b.source IS NOT NULL THEN 'LDL' ELSE 'source4' END AS ser_num
FROM a LEFT JOIN b ON a.pt_ym = b.pt_ym AND a.itemid = b.itemid
"""

CLEAN_TEXT_FIELDS_SQL = "SELECT " + ", ".join(
    f"nullif(trim(regexp_replace({c}, '[\\r\\n\\t]', '', 'g'), ' '), '') AS {c}"
    for c in FEED_COLUMNS) + " FROM feed_rows"

LENIENT_DATES_SQL = r"""
WITH d AS (SELECT DISTINCT crawl_date, trim(crawl_date) AS t FROM feed_rows
           WHERE crawl_date IS NOT NULL),
p AS (SELECT crawl_date, regexp_extract(t,
        '^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})( ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([.][0-9]+)?)?$',
        ['y', 'm', 'd', 'time', 'hh', 'mi', 'ss', 'f']) AS g,
        regexp_full_match(t,
        '([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})( ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([.][0-9]+)?)?')
        AS ok FROM d)
SELECT crawl_date,
  CASE WHEN ok THEN try_strptime(g.y || '-' || g.m || '-' || g.d || ' ' ||
      coalesce(nullif(g.hh, ''), '0') || ':' || coalesce(nullif(g.mi, ''), '0') || ':' ||
      coalesce(nullif(g.ss, ''), '0'), '%Y-%m-%d %H:%M:%S') END AS parsed
FROM p
"""

URL_ITEM_IDS_SQL = r"""
SELECT DISTINCT url,
  CASE WHEN strpos(url, 'id=') > 0
       THEN nullif(regexp_extract(substr(url, strpos(url, 'id=') + 3), '^[0-9]+'), '') END
    AS item_id,
  nullif(regexp_replace(url, '[^0-9]', '', 'g'), '') AS all_digits
FROM feed_rows WHERE url IS NOT NULL AND url <> ''
"""

SEQUENTIAL_ROW_IDS_SQL = ("SELECT row_number() OVER (ORDER BY "
                          + ", ".join(f"{c} ASC NULLS FIRST" for c in FEED_COLUMNS)
                          + ") AS row_no, * FROM feed_rows")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_rows")


def feed_merge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source4 and LDL feeds into the wide fact, written as month partitions.

    Each month present is replaced on a rerun; other months stay as they are.
    """
    merged = merge_feeds(_feed(spark, data_dir))
    folder = run_dir(spark, "feed_merge_monthly")
    return replace_partitions(merged, f"{folder}/market_fact", ["pt_ym"])


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text field of the raw feed without line breaks and tabs, trimmed, blanks as NULL."""
    return clean_table(_feed(spark, data_dir))


def lenient_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct crawl date text with its parsed timestamp (NULL if not a date)."""
    dates = _feed(spark, data_dir).select("crawl_date").where(F.col("crawl_date").isNotNull())
    return dates.distinct().select("crawl_date", lenient_date("crawl_date").alias("parsed"))


def url_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids from the distinct item page links of the feed."""
    urls = _feed(spark, data_dir).select("url").where(F.col("url").isNotNull() & (F.col("url") != ""))
    return urls.distinct().select("url", item_id("url").alias("item_id"),
                                  all_digits("url").alias("all_digits"))


def sequential_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the feed rows 1 to n in the order of all their columns."""
    return number_rows(_feed(spark, data_dir), FEED_COLUMNS)
