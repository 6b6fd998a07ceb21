"""Building the labelled item-month fact from the crawler feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import labels as L
from emporia.operators.feeds import merge_feeds
from emporia.session import run_dir
from emporia.sources.sinks import replace_partitions, write_table
from emporia.sources.tables import read_table

FACT_TEXT = ["pt_ym", "pt_channel", "channel", "itemid", "itemname", "shop", "s4_brandname", "ldl_brand",
             "dy_brandname", "s4_rootcategoryname", "s4_categoryname", "s4_subcategoryname",
             "ldl_categoryname1", "ldl_categoryname2", "dy_categoryname", "sp_category_i", "sp_category_ii",
             "sp_category_iii", "sp_brand_cnen", "sp_brand_cn", "sp_brand_en", "ser_num"]
FACT_NUMBERS = ["value_rmb", "volume_pack", "price"]


def unlabelled_fact(feed: DataFrame) -> DataFrame:
    """The merged feeds in the layout of the fact; missing text and all labels are blank."""
    merged = merge_feeds(feed).withColumnRenamed("title", "itemname")
    text = [F.coalesce(name, F.lit("")).alias(name) if name in merged.columns else F.lit("").alias(name) for name in FACT_TEXT]
    return merged.select(*text, *FACT_NUMBERS)


def correct_labels(fact: DataFrame, brand_log: DataFrame, rules: DataFrame, folder: str) -> DataFrame:
    """Brands, categories and item overrides set in this order, then blanks healed from sibling rows.

    The brand dictionary is written once for its three lookups. So is the fact before healing,
    which reads it twice: for the donors and for the rows. No step adds or drops rows.
    """
    brands = write_table(L.brand_dictionary(brand_log), f"{folder}/brand_dictionary", mode="overwrite")
    out = L.category_cascade(L.brand_cascade(fact, brands), rules).drop("tier")
    staged = write_table(L.item_override(out, rules), f"{folder}/before_healing", mode="overwrite")
    return L.heal_labels(staged)


def labelled_fact_build(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the feeds, label every row and add an image by month and item.

    The fact is written to ``path`` (default: the run's own folder) by month, replacing the
    months that the feeds cover. Item rules have to share one month range; else the job fails.
    """
    folder = run_dir(spark, "labelled_fact_build")
    feed = read_table(spark, data_dir, "feed_rows")
    labelled = correct_labels(unlabelled_fact(feed), read_table(spark, data_dir, "brand_log"),
                              read_table(spark, data_dir, "label_rules"), folder)
    with_image = L.enrich_any(labelled, feed, ["pt_ym", "itemid"], "images", "image")
    return replace_partitions(with_image.select(*FACT_TEXT, *FACT_NUMBERS, "image"), path or f"{folder}/market_items", ["pt_ym"])
