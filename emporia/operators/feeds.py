"""Crawler feeds: cleaning raw text, safe headers and merging two feeds into the wide fact."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import clean_text, lenient_number
from emporia.functions.labels import CHANNEL_NAMES, GRAND_CHANNELS, decode_labels


def clean_table(df: DataFrame, columns: Sequence[str] | None = None,
                blank_to_null: bool = True) -> DataFrame:
    """Strip CR, LF and tab from every text column, trim spaces, optionally blank to NULL."""
    text_cols = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[clean_text(c, blank_to_null).alias(c) if c in text_cols else F.col(c)
                       for c in df.columns])


def safe_headers(names: Sequence[str], keep_chinese: bool = True) -> list[str]:
    """Column names safe for any target: bad characters to ``_``, ``c_`` before a leading
    digit, ``col_N`` for an empty name and ``_1``, ``_2`` on repeats, whatever their case."""
    allowed = "[^0-9A-Za-z_\\u4e00-\\u9fff]" if keep_chinese else r"[^0-9A-Za-z_]"
    out: list[str] = []
    used: set[str] = set()
    for i, raw in enumerate(names, start=1):
        name = re.sub(allowed, "_", (raw or "").strip().lstrip("\ufeff"))
        if not name.strip("_"):
            name = f"col_{i}"
        if name[0].isdigit():
            name = "c_" + name
        free = (f"{name}_{k}" for k in range(1, len(names) + 1))
        out.append(name if name.lower() not in used else next(n for n in free if n.lower() not in used))
        used.add(out[-1].lower())
    return out


def merge_feeds(feed: DataFrame, s4_source: str = "source4", ldl_source: str = "ldl",
                channels: Sequence[str] = ("taobao", "tmall")) -> DataFrame:
    """Left join the source4 feed to the LDL feed on (month, item) into the wide fact.

    Every LDL row of the same month and item pairs with the source4 row, so
    repeated LDL rows multiply rows; an unpaired source4 row keeps NULL LDL
    fields. The amount falls back to price x volume when it reads as 0.
    """
    a = feed.where((F.col("source") == s4_source) & F.col("pt_channel").isin(list(channels)))
    b = feed.where(F.col("source") == ldl_source).select(
        "pt_ym", "itemid", F.col("brandname").alias("ldl_brand"),
        F.col("categoryname1").alias("ldl_categoryname1"),
        F.col("categoryname2").alias("ldl_categoryname2"),
        F.col("grand").alias("_ldl_grand"), F.lit(True).alias("_paired"))
    joined = a.join(b, ["pt_ym", "itemid"], "left")
    volume = lenient_number("sellcount")
    price = lenient_number("pricetext")
    amount = lenient_number("salesamount")
    month = F.substring("pt_ym", 5, 2).try_cast("int")
    year = F.substring("pt_ym", 1, 4)
    return joined.select(
        "pt_ym", "pt_channel", "itemid", "title", F.col("shopname").alias("shop"),
        F.col("brandname").alias("s4_brandname"),
        F.col("rootcategoryname").alias("s4_rootcategoryname"),
        F.col("categoryname").alias("s4_categoryname"),
        F.col("subcategoryname").alias("s4_subcategoryname"),
        "ldl_brand", "ldl_categoryname1", "ldl_categoryname2",
        decode_labels("pt_channel", {k: CHANNEL_NAMES[k] for k in channels}).alias("channel"),
        decode_labels("_ldl_grand", GRAND_CHANNELS, "").alias("ldl_channel"),
        year.alias("year"),
        F.concat(year, F.lit("0"), (F.floor((month - 1) / 3) + 1).cast("string")).alias("yq"),
        volume.alias("volume_pack"), price.alias("price"),
        F.when(amount == 0, price * volume).otherwise(amount).alias("value_rmb"),
        F.when(F.col("_paired"), F.lit("LDL")).otherwise(F.lit("source4")).alias("ser_num"))
