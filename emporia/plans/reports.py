"""Report jobs: read the sales detail and dimensions, aggregate, publish and export.

Each job writes its report once as Parquet into a run folder of the shared
working folder, exports CSV from that written table and returns the table read
back, so the sales detail is scanned once however often the result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators.reports import monthly_sales, seller_sales, table_totals, weighted_sales
from emporia.session import run_dir
from emporia.sources.sinks import csv_export, write_table
from emporia.sources.tables import read_table

# N(text) in DuckDB: trim spaces, drop commas, read a signed decimal with exponent, else 0.
_N = ("coalesce(CASE WHEN regexp_full_match(replace(trim({c}), ',', ''), "
      "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
      "THEN TRY_CAST(replace(trim({c}), ',', '') AS DOUBLE) END, 0)")

MONTHLY_SALES_SQL = f"""
WITH s AS (
  SELECT r.*, strftime(adddate, '%Y%m') AS ym,
         coalesce(price, 0) AS p0, coalesce(qty, 0) AS q0,
         {_N.format(c='zk_price')} AS zk, {_N.format(c='vol2')} AS v2
  FROM sale_records r
  WHERE categoryid IS DISTINCT FROM 999999999
), j AS (
  SELECT s.*, i.name AS industry_name, c.sp_id AS industrysub_id, t.name AS industrysub_name
  FROM s
  LEFT JOIN (SELECT DISTINCT id, industry_id, sp_id FROM category_map) c
    ON c.id = s.categoryid AND c.industry_id = s.industry_id
  LEFT JOIN industry_tree i ON i.id = s.industry_id AND i.pid IS NULL
  LEFT JOIN industry_tree t ON t.id = c.sp_id AND t.pid = s.industry_id
)
SELECT industry_id, industry_name, industrysub_id, industrysub_name, ym,
       count(*) AS cnt, count(DISTINCT lower(trim(shop))) AS shopcnt,
       CAST(sum(p0 * q0) AS DOUBLE) AS val, CAST(sum(q0) AS DOUBLE) AS vol,
       CAST(sum(p0 * q0) AS DOUBLE) / 1000 AS val000, CAST(sum(q0) AS DOUBLE) / 1000 AS vol000,
       sum(zk * q0) AS zkval, sum(zk * q0) / 1000 AS zkval000,
       sum(p0 * v2) AS preval, sum(v2) AS prevol, sum(zk * v2) AS zkvalue
FROM j
GROUP BY industry_id, industry_name, industrysub_id, industrysub_name, ym
"""

WEIGHTED_SALES_SQL = f"""
WITH s AS (
  SELECT r.*, strftime(adddate, '%Y%m') AS ym,
         CASE grand WHEN 'false' THEN '淘宝' WHEN 'true' THEN '天猫' ELSE '' END AS channel,
         CASE WHEN regexp_full_match(grand_new, '[0-9]+') THEN TRY_CAST(grand_new AS INTEGER) END
           AS grandnew,
         CAST(year(adddate) AS VARCHAR) || '-' || CAST(month(adddate) AS VARCHAR) AS month_new,
         coalesce(price, 0) AS p0, coalesce(qty, 0) AS q0, {_N.format(c='zk_price')} AS zk
  FROM sale_records r
  WHERE categoryid IS DISTINCT FROM 999999999
), coefs AS (
  SELECT DISTINCT spid, grandnew, month_new,
    CASE WHEN regexp_full_match(replace(trim(coef), ',', ''),
                                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(replace(trim(coef), ',', '') AS DOUBLE) END AS c
  FROM shop_coefs
  WHERE site IN ('c','m','q','h','s','w','z','a','l','e','k','n','t','y','aa')
), j AS (
  SELECT s.*, i.name AS industry_name, c.sp_id AS industrysub_id, t.name AS industrysub_name,
         coalesce(k.c, 1.0) AS c
  FROM s
  LEFT JOIN (SELECT DISTINCT id, industry_id, sp_id FROM category_map) c
    ON c.id = s.categoryid AND c.industry_id = s.industry_id
  LEFT JOIN industry_tree i ON i.id = s.industry_id AND i.pid IS NULL
  LEFT JOIN industry_tree t ON t.id = c.sp_id AND t.pid = s.industry_id
  LEFT JOIN coefs k ON k.spid = c.sp_id AND k.grandnew = s.grandnew AND k.month_new = s.month_new
)
SELECT industry_id, industry_name, industrysub_id, industrysub_name, channel, ym,
       count(*) AS cnt, count(DISTINCT sellerid) AS shopcnt,
       sum(CAST(p0 * q0 AS DOUBLE) * c) AS valcoef, sum(CAST(q0 AS DOUBLE) * c) AS volcoef,
       sum(CAST(p0 * q0 AS DOUBLE) * c) / 1000 AS valcoef000,
       sum(CAST(q0 AS DOUBLE) * c) / 1000 AS volcoef000,
       sum(zk * q0 * c) AS zkvalcoef, sum(zk * q0 * c) / 1000 AS zkvalcoef000,
       CAST(sum(p0 * q0) AS DOUBLE) AS val, CAST(sum(q0) AS DOUBLE) AS vol, sum(zk * q0) AS zkval
FROM j
GROUP BY industry_id, industry_name, industrysub_id, industrysub_name, channel, ym
"""

SELLER_SALES_SQL = """
SELECT s.industry_id, i.name AS industry_name, c.sp_id AS industrysub_id,
       t.name AS industrysub_name, s.sellerid, strftime(s.adddate, '%Y%m') AS ym,
       count(*) AS cnt, count(DISTINCT s.shop) AS shopcnt,
       CAST(sum(s.price * s.qty) AS DOUBLE) AS val, CAST(sum(s.qty) AS DOUBLE) AS vol,
       CAST(sum(s.price * s.qty) AS DOUBLE) / 1000 AS val000,
       CAST(sum(s.qty) AS DOUBLE) / 1000 AS vol000
FROM sale_records s
JOIN (SELECT DISTINCT id, industry_id, sp_id FROM category_map) c
  ON c.id = s.categoryid AND c.industry_id = s.industry_id
JOIN industry_tree i ON i.id = s.industry_id AND i.pid IS NULL
JOIN industry_tree t ON t.id = c.sp_id AND t.pid = s.industry_id
GROUP BY ALL
"""

TABLE_TOTALS_SQL = """
SELECT shard, count(*) AS rows, CAST(sum(price) AS DECIMAL(22,2)) AS price_sum,
       CAST(sum(qty) AS DECIMAL(22,2)) AS qty_sum
FROM sale_records GROUP BY shard
"""


def _publish_report(spark: SparkSession, report: DataFrame, job: str) -> DataFrame:
    folder = run_dir(spark, job)
    table = write_table(report, f"{folder}/report", mode="overwrite")
    csv_export(table, f"{folder}/csv")
    return table


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship monthly sales report per industry, sub-industry and month, exported as CSV."""
    report = monthly_sales(read_table(spark, data_dir, "sale_records"),
                           read_table(spark, data_dir, "industry_tree"),
                           read_table(spark, data_dir, "category_map"))
    return _publish_report(spark, report, "monthly_sales_report")


def weighted_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report per Taobao/Tmall channel, weighted by shop-type coefficients."""
    report = weighted_sales(read_table(spark, data_dir, "sale_records"),
                            read_table(spark, data_dir, "industry_tree"),
                            read_table(spark, data_dir, "category_map"),
                            read_table(spark, data_dir, "shop_coefs"))
    return _publish_report(spark, report, "weighted_sales_report")


def seller_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seller monthly report over fully mapped categories."""
    return seller_sales(read_table(spark, data_dir, "sale_records"),
                        read_table(spark, data_dir, "industry_tree"),
                        read_table(spark, data_dir, "category_map"))


def table_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact price and quantity sums per source shard table."""
    return table_totals(read_table(spark, data_dir, "sale_records"))
