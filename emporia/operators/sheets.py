"""Sheet layouts over a long cell table ``(path, sheet, row_no, col_no, text, link)``.

Rows of a sheet are found by joins and aggregates on their numbers, so a folder of
workbooks is one table and no sheet has to fit in a task.

A layout first finds its units: item records, four-row blocks, brand rows. Each unit that is
no data keeps a reason in ``dropped``, ``total`` or ``other``, so that a load can account for all
it has read. The data are the units without a reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import lenient_number

SHEET = ["path", "sheet"]

# Shop-sheet columns in order: item name, category, sales status, brand, reference price,
# average price, volume, amount and first day on sale.
SHOP_SHEET_FIELDS = ["itemname", "category", "status", "brand", "ref_price", "avg_price",
                     "volume", "amount", "first_sale"]

# Totals of a page and of all pages in shop sheets; total, subtotal and sum elsewhere.
PAGE_TOTALS = ["本页合计", "全部合计"]
TOTALS = ["总计", "小计", "合计"]

# Platforms of the industry sheets in column order: the whole category, then each platform.
PLATFORMS = ["所选类目整体", "天猫", "淘宝", "京东", "抖音", "得物", "小红书", "拼多多"]
SALES_COLUMN, VOLUME_COLUMN = 2, 12
HEADER_WITHIN, ROWS_WITHOUT_HEADER = 15, 3
BLOCK_ROWS = 4


def _filled(cells: DataFrame) -> DataFrame:
    """Cells with trimmed text, without blank ones and repeated rows."""
    return cells.withColumn("text", F.trim("text")).where(F.col("text") != "").dropDuplicates([*SHEET, "row_no", "col_no"])


def _is_total(name: Column) -> Column:
    """Whether a name has a word for totals in it."""
    return F.coalesce(name.rlike("|".join(TOTALS)), F.lit(False))


def loaded(units: DataFrame) -> DataFrame:
    """The units that are data."""
    return units.where("dropped is null").drop("dropped")


def sheet_records(cells: DataFrame, layout: Mapping[int, str] | None = None) -> DataFrame:
    """Cells to records: (path, sheet, row_no, fields), fields being a map of header to text.

    Row 1 holds the headers, and each row below it with a text under a header is a record.
    Columns without a header are ignored; of equal headers the leftmost counts. A
    ``layout`` of column numbers to names replaces the headers; then row 1 is a record too.
    A map only has the headers under which the row has a text.
    """
    filled = _filled(cells)
    if layout is not None:
        name = F.create_map(*[F.lit(part) for item in layout.items() for part in item])
        named = filled.withColumn("header", F.try_element_at(name, "col_no")).where("header is not null").withColumn("first", F.lit(True))
    else:
        header = filled.where("row_no = 1").select(*SHEET, "col_no", F.col("text").alias("header"))
        first = F.col("col_no") == F.min("col_no").over(Window.partitionBy(*SHEET, "header"))
        named = filled.where("row_no > 1").join(header.withColumn("first", first), [*SHEET, "col_no"])
    entry = F.when(F.col("first"), F.struct("header", "text"))
    return named.groupBy(*SHEET, "row_no").agg(F.map_from_entries(F.collect_list(entry)).alias("fields"))


def all_headers(records: DataFrame) -> list[str]:
    """Every header of a table of records, in order: the columns of the table they make together."""
    return [r[0] for r in records.select(F.explode(F.map_keys("fields"))).distinct().orderBy("col").collect()]


def header_values(records: DataFrame, headers: Sequence[str]) -> DataFrame:
    """One row per record and header: (path, sheet, row_no, header, value); a missing value is blank."""
    names = F.explode(F.array(*[F.lit(name) for name in headers])).alias("header")
    value = F.coalesce(F.try_element_at("fields", F.col("header")), F.lit("")).alias("value")
    return records.select(*SHEET, "row_no", "fields", names).select(*SHEET, "row_no", "header", value)


def shop_item_units(cells: DataFrame, fields: Sequence[str] = tuple(SHOP_SHEET_FIELDS)) -> DataFrame:
    """Item records of shop sheets, dropped ones included; the sheet name is the shop.

    If row 2 has its first cell filled, each row is an item. Otherwise three rows are:
    measures in the first, name and link in the third. Totals, pager text, names of
    digits only and names of one character are no items. ``itemid`` comes from the link.
    """
    data = cells.withColumn("text", F.trim("text")).where("row_no >= 2")
    single = F.max(F.when((F.col("row_no") == 2) & (F.col("col_no") == 1) & (F.col("text") != ""), 1))
    height = data.groupBy(*SHEET).agg(F.when(single == 1, 1).otherwise(3).alias("height"))
    placed = (data.join(height, SHEET)
              .withColumn("first_row", F.expr("row_no - (row_no - 2) % height").cast("int"))
              .withColumn("place", F.col("row_no") - F.col("first_row")))
    top, bottom = F.col("place") == 0, F.col("place") == F.col("height") - 1
    pick = lambda row, col, what="text": F.max(F.when(row & (F.col("col_no") == col), F.col(what)))
    items = placed.groupBy(*SHEET, "first_row", "height").agg(
        pick(top, 1).alias("top_name"), pick(bottom, 1).alias(fields[0]), pick(bottom, 1, "link").alias("link"),
        *[pick(top, k).alias(name) for k, name in enumerate(fields[1:], start=2)],
        F.count_if(F.col("text") != "").alias("texts")).where("texts > 0")
    top_name, name = (F.coalesce(c, F.lit("")) for c in ("top_name", fields[0]))
    no_item = name.contains("条/页") | name.rlike(r"^[0-9]+\z") | (F.length(name) < 2)
    dropped = F.when(top_name.isin(PAGE_TOTALS) | name.isin(PAGE_TOTALS), "total").when(no_item, "other")
    return items.select(
        *SHEET, F.col("sheet").alias("shop"), "first_row", *fields,
        F.regexp_extract(F.coalesce("link", F.lit("")), "id=([0-9]+)", 1).alias("itemid"), "link",
        dropped.alias("dropped"))


def shop_items(cells: DataFrame, fields: Sequence[str] = tuple(SHOP_SHEET_FIELDS)) -> DataFrame:
    """The items of :func:`shop_item_units`."""
    return loaded(shop_item_units(cells, fields))


def platform_block_units(cells: DataFrame) -> DataFrame:
    """Four-row blocks of industry sheets, dropped ones included: (path, sheet, first_row, category, texts).

    A block holds a category's values, a spare row, the change and the change in percent.
    Blocks start below the header (``类目`` in column 1 of the first 15 rows) and a row for
    the platform (``平台``) that can follow it. Without a header they start in row 3.
    ``texts`` maps 100 times the row in the block (from 0) plus the column to the text.
    """
    filled = _filled(cells)
    name = F.when(F.col("col_no") == 1, F.col("text"))
    header = F.min(F.when(name.contains("类目") & ~name.contains(PLATFORMS[0]) & (F.col("row_no") <= HEADER_WITHIN), F.col("row_no")))
    top = filled.groupBy(*SHEET).agg(header.alias("top"), F.collect_set(F.when(name.contains("平台"), F.col("row_no"))).alias("spare"))
    below = F.col("top") + 1 + F.array_contains("spare", F.col("top") + 1).cast("int")
    start = top.select(*SHEET, F.coalesce(below, F.lit(ROWS_WITHOUT_HEADER)).alias("start"))
    rows = filled.join(start, SHEET).where("row_no >= start").withColumn("place", (F.col("row_no") - F.col("start")) % BLOCK_ROWS)
    blocks = rows.groupBy(*SHEET, (F.col("row_no") - F.col("place")).alias("first_row")).agg(
        F.max(F.when((F.col("place") == 0) & (F.col("col_no") == 1), F.col("text"))).alias("category"),
        F.map_from_entries(F.collect_list(F.struct(F.col("place") * 100 + F.col("col_no"), "text"))).alias("texts"))
    dropped = F.when(_is_total(F.col("category")), "total").when(F.col("category").isNull(), "other")
    return blocks.withColumn("dropped", dropped)


def platform_values(blocks: DataFrame) -> DataFrame:
    """(path, category, platform, measure, value, change, change_percent) of blocks, for all eight platforms.

    Columns 2 to 9 are the platforms' sales, 12 to 19 their volume. What is missing or no number is null.
    """
    columns = [F.struct(F.lit(name).alias("platform"), F.lit(measure).alias("measure"), F.lit(first + k).alias("col_no"))
               for measure, first in (("sales", SALES_COLUMN), ("volume", VOLUME_COLUMN)) for k, name in enumerate(PLATFORMS)]
    each = blocks.select("path", "category", "texts", F.explode(F.array(*columns)).alias("of"))
    text = lambda row: F.try_element_at("texts", F.col("of.col_no") + 100 * row)
    number = lambda row: lenient_number(F.regexp_replace(text(row), "%$", ""), default=None)
    return each.select("path", "category", "of.platform", "of.measure", number(0).alias("value"),
                       number(2).alias("change"), number(3).alias("change_percent"))


def platform_blocks(cells: DataFrame) -> DataFrame:
    """Sales and volume per category and platform from the blocks of industry sheets, without totals."""
    return platform_values(loaded(platform_block_units(cells)))


def brand_ranking_units(cells: DataFrame) -> DataFrame:
    """Brand rows of ranking sheets, totals included, under a checked header of two rows.

    In one of the first three rows the header has to read rank, brand name, previous rank and
    a month, and in the next one volume and amount below the month; other sheets have no units.
    A value missing in a brand's row is taken from the next row if that names no brand.
    Returns (path, sheet, ym, brand, rank, previous_rank, volume, amount, dropped).
    """
    cell = lambda k: F.max(F.when(F.col("col_no") == k, F.col("text"))).alias(f"c{k}")
    rows = _filled(cells).groupBy(*SHEET, "row_no").agg(*[cell(k) for k in range(1, 6)])
    first = rows.where("row_no <= 3 and c1 = '排名' and c2 = '品牌名称' and c3 = '上轮排名'").where(
        F.col("c4").rlike(r"^[0-9]{6}\z")).select(*SHEET, (F.col("row_no") + 1).alias("row_no"), F.col("c4").alias("ym"))
    second = rows.where("c4 = '销量' and c5 = '销售额'").select(*SHEET, "row_no")
    header = first.join(second, [*SHEET, "row_no"]).groupBy(*SHEET).agg(
        F.min("row_no").alias("header"), F.min_by("ym", "row_no").alias("ym"))
    data = rows.join(header, SHEET).where("row_no > header")
    below = data.where("c2 is null").where(~_is_total(F.col("c1"))).select(
        *SHEET, (F.col("row_no") - 1).alias("row_no"), *[F.col(f"c{k}").alias(f"n{k}") for k in (1, 3, 4, 5)])
    value = lambda k: lenient_number(F.coalesce(f"c{k}", f"n{k}"), default=None)
    dropped = F.when(_is_total(F.col("c1")) | _is_total(F.col("c2")), "total")
    return data.where("c2 is not null").join(below, [*SHEET, "row_no"], "left").select(
        *SHEET, "ym", F.col("c2").alias("brand"), value(1).cast("int").alias("rank"),
        value(3).cast("int").alias("previous_rank"), value(4).alias("volume"), value(5).alias("amount"),
        dropped.alias("dropped"))


def brand_ranking(cells: DataFrame) -> DataFrame:
    """Brand rankings without totals: (path, ym, brand, rank, previous_rank, volume, amount)."""
    return loaded(brand_ranking_units(cells)).drop("sheet")
