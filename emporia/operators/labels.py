"""Label dictionaries and label repair on the labelled item-month fact.

Dictionaries are append-only logs reduced to the newest row per key. The
reduction is a hash aggregate of ``max(struct(order..., payload...))``, which
Spark combines on the map side, so a key with millions of log rows never lands
in one task the way a ``row_number`` window would. Lookups join the fact to a
key-unique side, so they never multiply fact rows. Spark broadcasts that side or
shuffles both by their sizes in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import brand_key

BRAND_LABELS = ["sp_brand_cnen", "sp_brand_cn", "sp_brand_en"]
CATEGORY_LABELS = ["sp_category_i", "sp_category_ii", "sp_category_iii"]

# The rule-log key and the tie-break order among rules restated at the same time.
RULE_KEY = ["rule_kind", "channel", "s4_rootcategoryname", "s4_categoryname",
            "s4_subcategoryname", "ldl_categoryname2", "itemid"]
RULE_TIE_BREAK = ["sp_category_i", "sp_category_ii", "sp_category_iii", "sp_brand_cn",
                  "sp_brand_cnen", "sp_brand_en", "ym_begin", "ym_end"]

# Channel groups within which an item's rows may lend labels to each other.
HEAL_GROUPS = {"淘宝": "tmall_taobao", "天猫": "tmall_taobao", "京东": "jd", "抖音": "douyin"}

# Category markers of delisted and deleted items, and the catch-all brand; none can donate.
DELISTED, DELETED, OTHER_BRANDS = "NULL-下架", "NULL-删", "Other Brands"


def latest_per_key(log: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """Newest row per key: greatest ``order`` columns, compared left to right, NULL lowest.

    ``payload`` are further columns carried from the winning row (default:
    every other column). Ties on all of ``order`` go to the greatest payload,
    so the result never depends on scan order. NULL keys are equal to each other.
    """
    keys, order = list(keys), list(order)
    if payload is None:
        payload = [c for c in log.columns if c not in keys and c not in order]
    carried = order + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(carried)]))
    reduced = log.groupBy(*keys).agg(best.alias("_best"))
    return reduced.select(*keys, *[F.col(f"_best._{i}").alias(c) for i, c in enumerate(carried)])


def brand_dictionary(brand_log: DataFrame) -> DataFrame:
    """Newest standard brand per normalised brand name (``brand_key``).

    Columns: brand_key, sp_brand_cnen, sp_brand_cn, sp_brand_en, createtime.
    """
    keyed = (brand_log.select(brand_key("brandname").alias("brand_key"), "createtime",
                              "sp_brand_cn", "sp_brand_cnen", "sp_brand_en")
             .where(F.col("brand_key") != ""))
    latest = latest_per_key(keyed, ["brand_key"],
                            ["createtime", "sp_brand_cn", "sp_brand_cnen", "sp_brand_en"])
    return latest.select("brand_key", *BRAND_LABELS, "createtime")


def rule_dictionary(label_rules: DataFrame) -> DataFrame:
    """Newest rule per rule kind and key; ties go to the greatest labels and month range."""
    latest = latest_per_key(label_rules, RULE_KEY, ["createtime", *RULE_TIE_BREAK])
    return latest.select(*RULE_KEY, "ym_begin", "ym_end", *CATEGORY_LABELS, *BRAND_LABELS,
                         "createtime")


def _newest_rules(label_rules: DataFrame, kind: str, keys: Sequence[str]) -> DataFrame:
    rules = label_rules.where(F.col("rule_kind") == kind)
    return latest_per_key(rules, keys, ["createtime", *RULE_TIE_BREAK],
                          ["ym_begin", "ym_end", *CATEGORY_LABELS, *BRAND_LABELS])


def _filled(c: str) -> Column:
    """The fact value as a lookup key: blank text matches nothing."""
    return F.when(F.col(c) != "", F.col(c))


def lookup_update(fact: DataFrame, dictionary: DataFrame, fact_keys: Sequence[Column],
                  dict_keys: Sequence[str], cols: Sequence[str], where: Column | None = None,
                  hit_col: str | None = None) -> DataFrame:
    """Overwrite ``cols`` where the fact key is in a key-unique dictionary.

    ``fact_keys`` are expressions over the fact matched against ``dict_keys``.
    Rows outside ``where`` or without a hit are unchanged. With ``hit_col`` a
    boolean column records whether the row was updated.
    """
    tag = "_lu"
    side = dictionary.select(*[F.col(k).alias(f"{tag}_k{i}") for i, k in enumerate(dict_keys)],
                             *[F.col(c).alias(f"{tag}_{c}") for c in cols],
                             F.lit(True).alias(f"{tag}_hit"))
    left = fact.select("*", *[k.alias(f"{tag}_f{i}") for i, k in enumerate(fact_keys)])
    if where is not None:
        left = left.withColumn(f"{tag}_f0", F.when(where, F.col(f"{tag}_f0")))
    cond = [left[f"{tag}_f{i}"] == side[f"{tag}_k{i}"] for i in range(len(dict_keys))]
    joined = left.join(side, cond, "left")
    hit = F.coalesce(F.col(f"{tag}_hit"), F.lit(False))
    out = joined.select(
        *[F.when(hit, F.col(f"{tag}_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
          for c in fact.columns],
        *([hit.alias(hit_col)] if hit_col else []))
    return out


def brand_cascade(fact: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Standard brand from the source4 name, else the LDL name; Douyin rows use the DY name.

    ``dictionary`` is :func:`brand_dictionary`. A hit sets the three brand labels
    together; a miss leaves the row as it is.
    """
    feeds = F.col("ser_num").isin("source4", "LDL")
    douyin = F.col("ser_num") == "DY"

    def key(c: str, scope: Column) -> Column:
        k = brand_key(c)
        return F.when(scope & (k != ""), k)

    out = fact.select("*", key("s4_brandname", feeds).alias("_k1"),
                      key("ldl_brand", feeds).alias("_k2"), key("dy_brandname", douyin).alias("_k3"))
    for i in (1, 2, 3):
        tier = dictionary.select(F.col("brand_key").alias(f"_k{i}"),
                            F.struct(*BRAND_LABELS).alias(f"_b{i}"))
        out = out.join(tier, f"_k{i}", "left")
    best = F.coalesce(F.col("_b1"), F.col("_b2"), F.col("_b3"))
    return out.select(*[F.when(best.isNotNull(), best[c]).otherwise(F.col(c)).alias(c)
                        if c in BRAND_LABELS else F.col(c) for c in fact.columns])


def category_cascade(fact: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Standard categories by rule tiers; the first tier that hits wins.

    1. channel plus the three source4 category names equal a path rule;
    2. on 淘宝 and 天猫, (channel, LDL level 2) equals a name rule;
    3. (channel, LDL level 1) equals a name rule key.

    Adds ``tier`` (1 to 3, NULL without a hit); unmatched rows keep their labels.
    """
    path_keys = ["channel", "s4_rootcategoryname", "s4_categoryname", "s4_subcategoryname"]
    path = _newest_rules(label_rules, "category_path", path_keys).select(
        *[F.col(k).alias(f"_p{i}") for i, k in enumerate(path_keys)],
        F.struct(*CATEGORY_LABELS).alias("_c1"))
    names = _newest_rules(label_rules, "category_name", ["channel", "ldl_categoryname2"]).select(
        F.col("channel").alias("_nch"), F.col("ldl_categoryname2").alias("_nkey"),
        F.struct(*CATEGORY_LABELS).alias("_c"))
    tb_tm = F.col("channel").isin("淘宝", "天猫")
    out = fact.select("*", *[_filled(k).alias(f"_f{i}") for i, k in enumerate(path_keys)],
                      F.when(tb_tm, _filled("ldl_categoryname2")).alias("_l2"),
                      _filled("ldl_categoryname1").alias("_l1"))
    out = out.join(path, [out[f"_f{i}"] == path[f"_p{i}"] for i in range(4)], "left")
    n2 = names.select(F.col("_nch").alias("_n2ch"), F.col("_nkey").alias("_n2key"),
                      F.col("_c").alias("_c2"))
    out = out.join(n2, (out["_f0"] == n2["_n2ch"]) & (out["_l2"] == n2["_n2key"]), "left")
    n3 = names.select(F.col("_nch").alias("_n3ch"), F.col("_nkey").alias("_n3key"),
                      F.col("_c").alias("_c3"))
    out = out.join(n3, (out["_f0"] == n3["_n3ch"]) & (out["_l1"] == n3["_n3key"]), "left")
    tier = (F.when(F.col("_c1").isNotNull(), 1).when(F.col("_c2").isNotNull(), 2)
            .when(F.col("_c3").isNotNull(), 3))
    best = F.coalesce(F.col("_c1"), F.col("_c2"), F.col("_c3"))
    cols = [F.when(tier.isNotNull(), best[c]).otherwise(F.col(c)).alias(c)
            if c in CATEGORY_LABELS else F.col(c) for c in fact.columns]
    return out.select(*cols, tier.cast("int").alias("tier"))


def item_rules(label_rules: DataFrame) -> tuple[DataFrame, DataFrame, tuple[str, str] | None]:
    """Newest item rules per (channel, itemid), and the one month range they share.

    Returns ``(brand_rules, category_rules, (ym_begin, ym_end))``; the range is
    None when there are no item rules. Raises ``ValueError`` when the rules do
    not share one range, since a correction sheet covers exactly one period.
    """
    keys = ["rule_kind", "channel", "itemid"]
    rules = latest_per_key(label_rules.where(F.col("rule_kind").isin("item_brand", "item_category")),
                           keys, ["createtime", *RULE_TIE_BREAK],
                           ["ym_begin", "ym_end", *CATEGORY_LABELS, *BRAND_LABELS])
    ranges = rules.select("ym_begin", "ym_end").distinct().limit(2).collect()
    if len(ranges) > 1:
        raise ValueError("item rules must share one (ym_begin, ym_end) month range")
    span = (ranges[0]["ym_begin"], ranges[0]["ym_end"]) if ranges else None
    return (rules.where(F.col("rule_kind") == "item_brand"),
            rules.where(F.col("rule_kind") == "item_category"), span)


def item_override(fact: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Override brand or category of single items by (channel, itemid) within the rules' months."""
    brand_rules, category_rules, span = item_rules(label_rules)
    if span is None:
        return fact
    in_span = F.col("pt_ym").between(F.lit(span[0]), F.lit(span[1]))
    out = lookup_update(fact, brand_rules, [F.col("channel"), F.col("itemid")],
                        ["channel", "itemid"], BRAND_LABELS, where=in_span)
    return lookup_update(out, category_rules, [F.col("channel"), F.col("itemid")],
                         ["channel", "itemid"], CATEGORY_LABELS, where=in_span)


def jd_category_update(fact: DataFrame, label_rules: DataFrame, channel: str = "京东") -> DataFrame:
    """Overwrite categories of one channel's rows whose source4 path is in the path dictionary."""
    path_keys = ["s4_rootcategoryname", "s4_categoryname", "s4_subcategoryname"]
    rules = _newest_rules(label_rules.where(F.col("channel") == channel), "category_path", path_keys)
    return lookup_update(fact, rules, [F.col(k) for k in path_keys], path_keys, CATEGORY_LABELS,
                         where=F.col("channel") == channel)


def heal_labels(fact: DataFrame, item: str = "itemid") -> DataFrame:
    """Fill blank category, brand and shop of an item from its other rows in the channel group.

    Donors are the greatest valid label triple (or shop) per channel group and
    item, taken from the input. Delisted, deleted, blank and catch-all labels
    never donate; a row without a donor stays unchanged. Donors are one hash
    aggregate per (group, item) joined back, so a popular item is combined on
    the map side rather than gathered into one window partition.
    """
    group = F.try_element_at(F.create_map(*[x for kv in HEAL_GROUPS.items() for x in map(F.lit, kv)]),
                             F.col("channel"))
    keyed = fact.withColumn("_grp", group)
    cat_ok = ~F.col("sp_category_i").isin("", DELISTED, DELETED)
    brand_ok = ~F.col("sp_brand_cn").isin("", OTHER_BRANDS)
    shop_ok = F.trim(F.col("shop")) != ""
    donors = (keyed.where(F.col("_grp").isNotNull() & (F.trim(F.col(item)) != ""))
              .groupBy("_grp", item)
              .agg(F.max(F.when(cat_ok, F.struct(*CATEGORY_LABELS))).alias("_cat"),
                   F.max(F.when(brand_ok, F.struct("sp_brand_cn", "sp_brand_cnen",
                                                   "sp_brand_en"))).alias("_brand"),
                   F.max(F.when(shop_ok, F.col("shop"))).alias("_shop")))
    joined = keyed.join(donors, ["_grp", item], "left")
    take_cat = (F.col("sp_category_i") == "") & F.col("_cat").isNotNull()
    take_brand = F.col("sp_brand_cn").isin("", OTHER_BRANDS) & F.col("_brand").isNotNull()
    take_shop = F.coalesce(F.trim(F.col("shop")) == "", F.lit(True)) & F.col("_shop").isNotNull()
    cols = []
    for c in fact.columns:
        if c in CATEGORY_LABELS:
            cols.append(F.when(take_cat, F.col("_cat")[c]).otherwise(F.col(c)).alias(c))
        elif c in BRAND_LABELS:
            cols.append(F.when(take_brand, F.col("_brand")[c]).otherwise(F.col(c)).alias(c))
        elif c == "shop":
            cols.append(F.when(take_shop, F.col("_shop")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def mixed_label_keys(fact: DataFrame, keys: Sequence[str] = ("channel", "itemid"),
                     label: str = "sp_category_i") -> DataFrame:
    """Keys with both blank and filled labels: the candidates for healing."""
    counts = (fact.where(F.col(keys[-1]) != "")
              .groupBy(*keys)
              .agg(F.count_if(F.col(label) == "").alias("blank_rows"),
                   F.count_if(F.col(label) != "").alias("filled_rows")))
    return counts.where((F.col("blank_rows") > 0) & (F.col("filled_rows") > 0))


def key_membership(df: DataFrame, members: DataFrame, keys: Sequence[str], negate: bool = False) -> DataFrame:
    """The rows of ``df`` whose keys are in ``members``, or with ``negate`` those whose keys are not.

    Repeated members don't multiply rows. A key with a null is a member of nothing.
    """
    return df.join(members.select(*keys).distinct(), list(keys), "left_anti" if negate else "left_semi")


def unmapped_brands(fact: DataFrame, brand_log: DataFrame, name_col: str = "s4_brandname"
                    ) -> DataFrame:
    """Source brand keys the dictionary does not know, with row counts and the smallest raw name."""
    known = brand_log.select(brand_key("brandname").alias("brand_key"))
    names = fact.select(brand_key(name_col).alias("brand_key"), F.col(name_col).alias("_raw"))
    unknown = key_membership(names.where(F.col("brand_key") != ""), known, ["brand_key"], negate=True)
    return unknown.groupBy("brand_key").agg(F.count(F.lit(1)).alias("rows"),
                                            F.min("_raw").alias("example"))


def append_rules(log: DataFrame, rules: DataFrame, at: str | None = None) -> DataFrame:
    """Append new mapping rules to the dictionary history; ``at`` stamps their createtime."""
    new = rules if at is None else rules.withColumn("createtime",
                                                    F.lit(at).cast("timestamp_ntz"))
    return log.unionByName(new.select(*log.columns))


def enrich_any(left: DataFrame, right: DataFrame, keys: Sequence[str], col: str,
               out_col: str) -> DataFrame:
    """Add one value of ``right.col`` per key (the greatest non-empty one) without multiplying rows."""
    one = (right.where(F.col(col).isNotNull() & (F.col(col) != ""))
           .groupBy(*keys).agg(F.max(col).alias(out_col)))
    return left.join(one, list(keys), "left")
