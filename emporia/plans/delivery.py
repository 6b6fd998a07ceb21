"""Delivery-platform listing jobs: keyword tagging with sales measures, month backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.backfill import backfill_step, sales_measures
from emporia.operators.tagging import keyword_tag
from emporia.session import run_dir
from emporia.sources.sinks import read_back, write_table
from emporia.sources.tables import read_table

# Default backfill plan: (target month, source month, quantity coefficient), run in order.
BACKFILL_PLAN = [("202407", "202406", 1.05), ("202408", "202407", 0.9), ("202312", "202311", 1.2)]

# A listing is the same product when these match.
LISTING_KEY = ["industry_id", "mark", "goods_id"]

TAGGED_COLUMNS = ["category", "pt_ym", "mark", "province", "city", "shop_id", "shopname",
                  "goods_id", "goods_name", "industry_id", "price", "price_original", "monthqty",
                  "sale_value", "sale_value000"]

DELIVERY_KEYWORD_TAGGING_SQL = """
WITH r AS (SELECT DISTINCT category, keyword1, keyword2 FROM keyword_rules),
hits AS (
  SELECT DISTINCT d.goods_name, r.category
  FROM (SELECT DISTINCT goods_name FROM delivery_items WHERE goods_name IS NOT NULL) d
  JOIN r ON strpos(d.goods_name, r.keyword1) > 0
        AND (r.keyword2 = '' OR strpos(d.goods_name, r.keyword2) > 0)
)
SELECT h.category, d.pt_ym, d.mark, d.province, d.city, d.shop_id, d.shopname, d.goods_id,
       d.goods_name, d.industry_id, d.current_price AS price, d.original_price AS price_original,
       d.monthqty, d.current_price * d.monthqty AS sale_value,
       d.current_price * d.monthqty / 1000 AS sale_value000
FROM delivery_items d JOIN hits h ON h.goods_name = d.goods_name
"""


def tag_listings(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Keyword categories plus sales measures for each listing (one row per match)."""
    tagged = keyword_tag(listings, rules, "goods_name")
    return sales_measures(tagged).select(*TAGGED_COLUMNS)


def delivery_keyword_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag all delivery listings by keyword category and write one table per category."""
    tagged = tag_listings(read_table(spark, data_dir, "delivery_items"),
                          read_table(spark, data_dir, "keyword_rules"))
    folder = run_dir(spark, "delivery_keyword_tagging")
    return write_table(tagged, f"{folder}/tagged", partition_by=["category"], mode="overwrite")


def backfill_table(listings: DataFrame, path: str, plan=BACKFILL_PLAN,
                   keys=LISTING_KEY) -> DataFrame:
    """Store the listings by month at ``path``, then append each plan step's copies in order.

    Every step reads the stored table as it stands, so it sees the copies of
    the steps before it, and its plan stays short however long the plan is.
    """
    base = listings.withColumn("ser_num", F.lit(""))
    table = write_table(base, path, partition_by=["pt_ym"], mode="overwrite")
    for target, source, coefficient in plan:
        copies = backfill_step(table, target, source, coefficient, keys)
        copies.write.mode("append").partitionBy("pt_ym").parquet(path)
        table = read_back(base, path)
    return table


def delivery_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing listing months by the default plan; returns the table after all steps."""
    folder = run_dir(spark, "delivery_backfill")
    return backfill_table(read_table(spark, data_dir, "delivery_items"), f"{folder}/listings")


def _backfill_sql() -> str:
    """The default plan as SQL: each step reads the table that the step before has left."""
    steps = ["s0 AS (SELECT *, '' AS ser_num FROM delivery_items)"]
    for k, (target, source, coefficient) in enumerate(BACKFILL_PLAN, 1):
        same = " AND ".join(f"t.{c} = s.{c}" for c in LISTING_KEY)
        steps.append(f"""s{k} AS (SELECT * FROM s{k - 1} UNION ALL
          SELECT * REPLACE ('{target}' AS pt_ym, monthqty * {coefficient}::DOUBLE AS monthqty, 'backfill' AS ser_num)
          FROM s{k - 1} s WHERE pt_ym = '{source}'
            AND NOT EXISTS (SELECT 1 FROM s{k - 1} t WHERE t.pt_ym = '{target}' AND {same}))""")
    return "WITH " + ", ".join(steps)


DELIVERY_BACKFILL_SQL = f"{_backfill_sql()} SELECT * FROM s{len(BACKFILL_PLAN)}"

DELIVERY_CATEGORY_REPORT_SQL = f"""
{_backfill_sql()}, r AS (SELECT DISTINCT category, keyword1, keyword2 FROM keyword_rules),
h AS (SELECT DISTINCT n.goods_name, r.category
      FROM (SELECT DISTINCT goods_name FROM delivery_items WHERE goods_name IS NOT NULL) n
      JOIN r ON contains(n.goods_name, r.keyword1) AND (r.keyword2 = '' OR contains(n.goods_name, r.keyword2)))
SELECT pt_ym, mark, province, category, count(*) AS listings, count(*) FILTER (WHERE ser_num = 'backfill') AS backfilled,
       count(DISTINCT goods_id) AS goods, sum(monthqty) AS volume, sum(current_price * monthqty) AS sale_value,
       sum(current_price * monthqty) / 1000 AS sale_value000, sum(original_price * monthqty) AS sale_value_original
FROM s{len(BACKFILL_PLAN)} JOIN h USING (goods_name) GROUP BY ALL
"""


def delivery_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per platform, province and keyword category, missing months filled first.

    A listing in two categories counts in both.
    """
    tagged = sales_measures(keyword_tag(delivery_backfill(spark, data_dir), read_table(spark, data_dir, "keyword_rules"), "goods_name"))
    total = lambda name: F.sum(name).alias(name)
    return tagged.groupBy("pt_ym", "mark", "province", "category").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("ser_num") == "backfill").alias("backfilled"),
        F.count_distinct("goods_id").alias("goods"), F.sum("monthqty").alias("volume"), total("sale_value"),
        (F.sum("sale_value") / 1000).alias("sale_value000"), total("sale_value_original"))


DELIVERY_PROMOTION_REPORT_SQL = """
SELECT pt_ym, mark, province, city, categoryfirst, count(*) AS listings, sum(monthqty) AS volume,
       sum(original_price * monthqty) AS sale_value, sum(original_price * monthqty) / 1000 AS sale_value000,
       sum(current_price * monthqty) AS sale_value_promotion,
       sum(current_price * monthqty) / 1000 AS sale_value_promotion000,
       sum(current_price * monthqty) / nullif(sum(original_price * monthqty)
         FILTER (WHERE current_price IS NOT NULL), 0) AS promotion_level
FROM delivery_items GROUP BY pt_ym, mark, province, city, categoryfirst
"""


def delivery_promotion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per city and category at the list and at the promotion price.

    The promotion level compares both over the listings that have a promotion price.
    """
    listed = F.col("original_price") * F.col("monthqty")
    promoted = F.sum(F.col("current_price") * F.col("monthqty"))
    both = F.sum(F.when(F.col("current_price").isNotNull(), listed))
    return (read_table(spark, data_dir, "delivery_items")
            .groupBy("pt_ym", "mark", "province", "city", "categoryfirst")
            .agg(F.count(F.lit(1)).alias("listings"), F.sum("monthqty").alias("volume"),
                 F.sum(listed).alias("sale_value"), (F.sum(listed) / 1000).alias("sale_value000"),
                 promoted.alias("sale_value_promotion"), (promoted / 1000).alias("sale_value_promotion000"),
                 F.try_divide(promoted, both).alias("promotion_level")))
