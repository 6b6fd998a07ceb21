"""Monthly sales reports over the marketplace sales detail.

All reports are one hash aggregate on the report keys. Spark runs it in two
phases (partial aggregation on the map side, final after the shuffle), so the
shuffle carries one row per key and map task, not one per sale. The category
and industry dimensions are small fixed tables, which Spark broadcasts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import lenient_number, strict_int, unpadded_month
from emporia.functions.labels import GRAND_CHANNELS, decode_labels

# categoryid of a sale whose marketplace category is unknown.
UNKNOWN_CATEGORY = 999999999

# Coefficient sites the weighted report accepts.
COEF_SITES = ["c", "m", "q", "h", "s", "w", "z", "a", "l", "e", "k", "n", "t", "y", "aa"]


def industry_dims(industry_tree: DataFrame, category_map: DataFrame
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the dimension tables into industries, sub-industries and category mapping.

    Returns ``(industries, subs, categories)`` with columns
    ``(industry_id, industry_name)``, ``(industrysub_id, industry_id, industrysub_name)``
    and ``(categoryid, industry_id, industrysub_id)``.
    """
    industries = (industry_tree.where(F.col("pid").isNull())
                  .select(F.col("id").alias("industry_id"), F.col("name").alias("industry_name"))
                  .dropDuplicates(["industry_id"]))
    subs = (industry_tree.where(F.col("pid").isNotNull())
            .select(F.col("id").alias("industrysub_id"), F.col("pid").alias("industry_id"),
                    F.col("name").alias("industrysub_name"))
            .dropDuplicates(["industrysub_id", "industry_id"]))
    categories = (category_map
                  .select(F.col("id").alias("categoryid"), "industry_id",
                          F.col("sp_id").alias("industrysub_id"))
                  .dropDuplicates(["categoryid", "industry_id"]))
    return industries, subs, categories


def with_hierarchy(sales: DataFrame, industry_tree: DataFrame, category_map: DataFrame,
                   how: str = "left") -> DataFrame:
    """Attach industry name, sub-industry id and sub-industry name to each sale.

    ``how='left'`` keeps every sale (unmatched levels are NULL); ``how='inner'``
    keeps only sales whose category maps fully up the hierarchy.
    """
    industries, subs, categories = industry_dims(industry_tree, category_map)
    out = sales.join(categories, ["categoryid", "industry_id"], how)
    out = out.join(industries, ["industry_id"], how)
    return out.join(subs, ["industrysub_id", "industry_id"], how)


def _known_category(col: str = "categoryid") -> Column:
    return ~F.col(col).eqNullSafe(F.lit(UNKNOWN_CATEGORY))


def _money(price: Column, qty: Column) -> Column:
    """Exact decimal product of two measures."""
    return price * qty


def monthly_sales(sales: DataFrame, industry_tree: DataFrame, category_map: DataFrame,
                  out_of_scope_category: int = UNKNOWN_CATEGORY) -> DataFrame:
    """Rows, distinct shops and sales sums per industry, sub-industry and sale month.

    Bad or missing numbers count as 0. Shops are counted after lower-casing and
    trimming. Value and volume are summed exactly in decimal and turned into
    doubles at the end.
    """
    price = F.coalesce(F.col("price"), F.lit(0))
    qty = F.coalesce(F.col("qty"), F.lit(0))
    zk = lenient_number("zk_price")
    v2 = lenient_number("vol2")
    rows = (sales
            .where(~F.col("categoryid").eqNullSafe(F.lit(out_of_scope_category)))
            .select("industry_id", "categoryid", "shop",
                    F.date_format("adddate", "yyyyMM").alias("ym"),
                    _money(price, qty).alias("_val"), qty.alias("_qty"),
                    (zk * qty.cast("double")).alias("_zkval"),
                    (price.cast("double") * v2).alias("_preval"),
                    v2.alias("_v2"), (zk * v2).alias("_zkvalue")))
    rows = with_hierarchy(rows, industry_tree, category_map, "left")
    agg = (rows.groupBy("industry_id", "industry_name", "industrysub_id", "industrysub_name", "ym")
           .agg(F.count(F.lit(1)).alias("cnt"),
                F.countDistinct(F.lower(F.trim(F.col("shop")))).alias("shopcnt"),
                F.sum("_val").cast("double").alias("val"),
                F.sum("_qty").cast("double").alias("vol"),
                F.sum("_zkval").alias("zkval"),
                F.sum("_preval").alias("preval"),
                F.sum("_v2").alias("prevol"),
                F.sum("_zkvalue").alias("zkvalue")))
    return agg.select(
        F.col("industry_id").cast("int"), "industry_name",
        F.col("industrysub_id").cast("int"), "industrysub_name", "ym", "cnt", "shopcnt",
        "val", "vol", (F.col("val") / 1000).alias("val000"), (F.col("vol") / 1000).alias("vol000"),
        "zkval", (F.col("zkval") / 1000).alias("zkval000"), "preval", "prevol", "zkvalue")


def weighted_sales(sales: DataFrame, industry_tree: DataFrame, category_map: DataFrame,
                   shop_coefs: DataFrame, sites: Sequence[str] = tuple(COEF_SITES),
                   out_of_scope_category: int = UNKNOWN_CATEGORY) -> DataFrame:
    """Monthly report per channel, with distinct sellers and coefficient-weighted sums.

    The coefficient is looked up by (sub-industry, shop type, ``yyyy-M``) among
    rows of the accepted sites; a missing or non-numeric coefficient weighs 1.
    """
    price = F.coalesce(F.col("price"), F.lit(0))
    qty = F.coalesce(F.col("qty"), F.lit(0))
    rows = (sales
            .where(~F.col("categoryid").eqNullSafe(F.lit(out_of_scope_category)))
            .select("industry_id", "categoryid", "sellerid",
                    F.date_format("adddate", "yyyyMM").alias("ym"),
                    decode_labels("grand", GRAND_CHANNELS, "").alias("channel"),
                    strict_int("grand_new").alias("grandnew"),
                    unpadded_month("adddate").alias("month_new"),
                    _money(price, qty).alias("_val"), qty.alias("_qty"),
                    (lenient_number("zk_price") * qty.cast("double")).alias("_zkval")))
    rows = with_hierarchy(rows, industry_tree, category_map, "left")
    coefs = (shop_coefs.where(F.col("site").isin(list(sites)))
             .select(F.col("spid").alias("industrysub_id"), "grandnew", "month_new",
                     lenient_number("coef", default=None).alias("_coef"))
             .dropDuplicates(["industrysub_id", "grandnew", "month_new"]))
    rows = rows.join(coefs, ["industrysub_id", "grandnew", "month_new"], "left")
    c = F.coalesce(F.col("_coef"), F.lit(1.0))
    agg = (rows.groupBy("industry_id", "industry_name", "industrysub_id", "industrysub_name",
                        "channel", "ym")
           .agg(F.count(F.lit(1)).alias("cnt"),
                F.countDistinct("sellerid").alias("shopcnt"),
                F.sum(F.col("_val").cast("double") * c).alias("valcoef"),
                F.sum(F.col("_qty").cast("double") * c).alias("volcoef"),
                F.sum(F.col("_zkval") * c).alias("zkvalcoef"),
                F.sum("_val").cast("double").alias("val"),
                F.sum("_qty").cast("double").alias("vol"),
                F.sum("_zkval").alias("zkval")))
    return agg.select(
        F.col("industry_id").cast("int"), "industry_name",
        F.col("industrysub_id").cast("int"), "industrysub_name", "channel", "ym", "cnt", "shopcnt",
        "valcoef", "volcoef", (F.col("valcoef") / 1000).alias("valcoef000"),
        (F.col("volcoef") / 1000).alias("volcoef000"), "zkvalcoef",
        (F.col("zkvalcoef") / 1000).alias("zkvalcoef000"), "val", "vol", "zkval")


def seller_sales(sales: DataFrame, industry_tree: DataFrame, category_map: DataFrame) -> DataFrame:
    """Per industry, sub-industry, seller and month: rows, distinct raw shops, value, volume.

    Only sales whose category maps fully up the hierarchy are kept (inner
    joins). NULL terms are skipped, so a group with none has NULL sums.
    """
    rows = sales.select("industry_id", "categoryid", "sellerid", "shop",
                        F.date_format("adddate", "yyyyMM").alias("ym"),
                        _money(F.col("price"), F.col("qty")).alias("_val"),
                        F.col("qty").alias("_qty"))
    rows = with_hierarchy(rows, industry_tree, category_map, "inner")
    agg = (rows.groupBy("industry_id", "industry_name", "industrysub_id", "industrysub_name",
                        "sellerid", "ym")
           .agg(F.count(F.lit(1)).alias("cnt"),
                F.countDistinct("shop").alias("shopcnt"),
                F.sum("_val").cast("double").alias("val"),
                F.sum("_qty").cast("double").alias("vol")))
    return agg.select(
        F.col("industry_id").cast("int"), "industry_name",
        F.col("industrysub_id").cast("int"), "industrysub_name", "sellerid", "ym", "cnt",
        "shopcnt", "val", "vol", (F.col("val") / 1000).alias("val000"),
        (F.col("vol") / 1000).alias("vol000"))


def table_totals(df: DataFrame, table_col: str = "shard", price: str = "price",
                 qty: str = "qty") -> DataFrame:
    """Row count and exact sums of price and quantity per source table."""
    return (df.groupBy(F.col(table_col).alias("shard"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(price).cast("decimal(22,2)").alias("price_sum"),
                 F.sum(qty).cast("decimal(22,2)").alias("qty_sum")))
