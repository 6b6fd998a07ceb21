"""Jobs on workbook files and on cells extracted from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import lenient_number
from emporia.operators import sheets as S
from emporia.operators.lineage import path_columns
from emporia.operators.quality import write_units
from emporia.session import run_dir
from emporia.sources import workbooks
from emporia.sources.sinks import write_table
from emporia.sources.tables import read_table

SHOP_ITEM_SALES_SQL = r"""
WITH c AS (SELECT path, sheet, row_no, col_no, coalesce(trim(text, ' '), '') AS text, link FROM sheet_cells
           WHERE contains(path, '/shops/') AND row_no >= 2),
h AS (SELECT path, sheet, CASE WHEN bool_or(row_no = 2 AND col_no = 1 AND text <> '') THEN 1 ELSE 3 END AS h
      FROM c GROUP BY path, sheet),
i AS (SELECT c.path, c.sheet, (row_no - 2) // h AS item,
             coalesce(max(text) FILTER (WHERE (row_no - 2) % h = 0 AND col_no = 1), '') AS top,
             coalesce(max(text) FILTER (WHERE (row_no - 2) % h = h - 1 AND col_no = 1), '') AS name,
             max(link) FILTER (WHERE (row_no - 2) % h = h - 1 AND col_no = 1) AS link,
             max(replace(text, ',', '')) FILTER (WHERE (row_no - 2) % h = 0 AND col_no = 7) AS volume,
             max(replace(text, ',', '')) FILTER (WHERE (row_no - 2) % h = 0 AND col_no = 8) AS amount
      FROM c JOIN h USING (path, sheet) GROUP BY ALL)
SELECT sheet AS shop, coalesce(regexp_extract(link, 'id=([0-9]+)', 1), '') AS itemid, count(*) AS items,
       sum(coalesce(try_cast(volume AS DOUBLE), 0)) AS volume, sum(coalesce(try_cast(amount AS DOUBLE), 0)) AS amount
FROM i WHERE top NOT IN ('本页合计', '全部合计') AND name NOT IN ('本页合计', '全部合计')
  AND NOT contains(name, '条/页') AND NOT regexp_full_match(name, '[0-9]*') AND length(name) >= 2
GROUP BY ALL
"""

SHEET_RECORDS_SQL = """
WITH c AS (SELECT DISTINCT path, row_no, col_no, trim(text, ' ') AS text FROM sheet_cells
           WHERE sheet = '明细' AND trim(text, ' ') <> ''),
h AS (SELECT path, col_no, text AS header FROM c WHERE row_no = 1),
r AS (SELECT DISTINCT path, row_no FROM c JOIN h USING (path, col_no) WHERE row_no > 1),
f AS (SELECT path, header, min(col_no) AS col_no FROM h GROUP BY ALL)
SELECT r.path, r.row_no, u.header, coalesce(c.text, '') AS value
FROM r CROSS JOIN (SELECT DISTINCT header FROM h) u LEFT JOIN f ON f.path = r.path AND f.header = u.header
LEFT JOIN c ON c.path = r.path AND c.row_no = r.row_no AND c.col_no = f.col_no
"""


def _cells(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells").where(F.col("path").contains(f"/{folder}/"))


def _insight(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return _cells(spark, data_dir, "insight").where(F.col("sheet").isin(*names))


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the stored workbook files; a file that can't be read gives one row with its error."""
    return workbooks.workbook_cells(read_table(spark, data_dir, "workbook_files"))


def workbook_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pictures embedded in the stored workbook files."""
    return workbooks.workbook_images(read_table(spark, data_dir, "picture_workbooks"))


def sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item records of all detail sheets under the headers of all of them together.

    Besides the result, a table with a column per header is written.
    """
    cells = read_table(spark, data_dir, "sheet_cells").where("sheet = '明细'")
    folder = run_dir(spark, "sheet_records")
    records = write_table(S.sheet_records(cells), f"{folder}/records")
    headers = S.all_headers(records)
    wide = [F.coalesce(F.try_element_at("fields", F.lit(name)), F.lit("")).alias(name) for name in headers]
    write_table(records.select("path", "row_no", F.struct(*wide).alias("record")), f"{folder}/wide")
    return S.header_values(records, headers).drop("sheet")


def shop_sheet_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of all shop sheets as they stand there."""
    return S.shop_items(_cells(spark, data_dir, "shops"))


def workbook_shop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of all shop sheets with typed measures, written as a table beside an audit per sheet.

    The audit counts the item records read, dropped and loaded, with a reason if none was loaded.
    """
    measures = ["ref_price", "avg_price", "volume", "amount"]
    units = S.shop_item_units(_cells(spark, data_dir, "shops")).withColumns(
        {c: lenient_number(c, default=None) for c in measures})
    folder = run_dir(spark, "workbook_shop_load")
    stored, totals = write_units(units, f"{folder}/shop_items")
    write_table(totals, f"{folder}/totals")
    write_table(sheet_report(stored.select(*S.SHEET, "dropped"), F.lit("items")), f"{folder}/sheet_audit")
    return S.loaded(stored)


def shop_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each item of each shop over all shop workbooks."""
    items = workbook_shop_load(spark, data_dir)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0.0))).alias(c)
    return items.groupBy("shop", "itemid").agg(F.count(F.lit(1)).alias("items"), total("volume"), total("amount"))


def industry_platform_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and volume of every category by platform, written as one table a measure."""
    folder = run_dir(spark, "industry_platform_blocks")
    return write_table(S.platform_blocks(_insight(spark, data_dir, "行业")), f"{folder}/blocks",
                       partition_by=["measure"], mode="overwrite")


def brand_ranking_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand rankings of all insight workbooks with a valid header."""
    return S.brand_ranking(_insight(spark, data_dir, "品牌", "Sheet2"))


def sheet_report(units: DataFrame, layout) -> DataFrame:
    """Per sheet the units (path, sheet, dropped) read, loaded and dropped."""
    count = lambda condition, name: F.count_if(condition).alias(name)
    return units.groupBy(*S.SHEET).agg(
        F.first(layout).alias("layout"), F.count(F.lit(1)).alias("units_read"),
        count(F.col("dropped").isNull(), "units_loaded"),
        count(F.col("dropped").eqNullSafe("total"), "dropped_totals"),
        count(F.col("dropped").eqNullSafe("other"), "dropped_other")).withColumn(
            "status", F.when(F.col("units_loaded") > 0, "loaded").otherwise("nothing loaded"))


def workbook_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every sheet of the workbook archive by its layout and account for each sheet.

    Item, block, ranking and record sheets go to a table each, dropped units beside them with
    their reason. Totals per layout are counted while the tables are written. Returns one
    row per sheet: layout, units read, loaded and dropped, and a status.
    """
    cells = read_table(spark, data_dir, "sheet_cells")
    name = F.col("sheet")
    layout = (F.when(F.col("path").contains("/shops/"), "items").when(name == "行业", "blocks")
              .when((name == "品牌") | (F.lower(name) == "sheet2"), "ranking").when(name == "明细", "records")
              .otherwise("unknown"))
    of = lambda kind: cells.where(layout == kind)
    units = {"items": S.shop_item_units(of("items")), "blocks": S.platform_block_units(of("blocks")),
             "ranking": S.brand_ranking_units(of("ranking")),
             "records": S.sheet_records(of("records")).withColumn("dropped", F.lit(None).cast("string"))}
    folder = run_dir(spark, "workbook_folder_load")
    reports, totals = [], []
    for kind, found in units.items():
        stored, counted = write_units(found, f"{folder}/{kind}")
        reports.append(sheet_report(stored.select(*S.SHEET, "dropped"), F.lit(kind)))
        totals.append(counted.select(F.lit(kind).alias("layout"), "*"))
    write_table(reduce(DataFrame.unionByName, totals), f"{folder}/totals")
    report = reduce(DataFrame.unionByName, reports).drop("layout")
    nothing = (F.when(F.col("layout") == "unknown", "unknown layout").when(F.col("layout") == "ranking", "no header")
               .otherwise("nothing loaded"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("units_read", "units_loaded", "dropped_totals", "dropped_other")]
    sheets = cells.select(*S.SHEET, layout.alias("layout")).distinct()
    return sheets.join(report, S.SHEET, "left").select(*S.SHEET, "layout", *counts, F.coalesce("status", nothing).alias("status"))


def insight_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly market size per category and platform, with share, average price and last month's sales.

    Month and categories come from the folder and file names. Of several files for the
    same month and categories, the one with the greatest path counts.
    """
    values = industry_platform_blocks(spark, data_dir)
    placed = values.withColumns(path_columns("{ym}/{category_i}/{category_ii}.xlsx"))
    file = ["ym", "category_i", "category_ii"]
    category = [*file, F.col("category").alias("category_iii")]
    newest = F.max("path").over(Window.partitionBy(*file))
    measure = lambda name: F.sum(F.when(F.col("measure") == name, F.col("value"))).alias(name)
    sizes = write_table(placed.withColumn("newest", newest).where("path = newest").groupBy(*category, "platform").agg(
        measure("sales"), measure("volume")), f"{run_dir(spark, 'insight_market_report')}/sizes")
    key = [*file, "category_iii"]
    whole = F.max(F.when(F.col("platform") == S.PLATFORMS[0], F.col("sales"))).over(Window.partitionBy(*key))
    next_month = F.date_format(F.add_months(F.try_to_date("ym", "yyyyMM"), 1), "yyyyMM")
    before = sizes.select(next_month.alias("ym"), *key[1:], "platform", F.col("sales").alias("prev_sales"))
    ratio = lambda a, b: F.when(b != 0, a / b)
    return (sizes.withColumn("share", ratio(F.col("sales"), whole))
            .withColumn("avg_price", ratio(F.col("sales"), F.col("volume")))
            .join(before, [*key, "platform"], "left")
            .select(*key, "platform", "sales", "volume", "share", "avg_price", "prev_sales"))
