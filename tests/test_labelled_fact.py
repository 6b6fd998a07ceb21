"""The labelled fact, step by step, on a few feed rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from emporia.plans.fact import labelled_fact_build

FEED = ("source string, pt_ym string, pt_channel string, itemid string, title string, shopname string, brandname string, "
        "rootcategoryname string, categoryname string, subcategoryname string, categoryname1 string, categoryname2 string, "
        "grand string, salesamount string, sellcount string, pricetext string, images string")
RULES = ("rule_kind string, channel string, s4_rootcategoryname string, s4_categoryname string, s4_subcategoryname string, "
         "ldl_categoryname2 string, itemid string, ym_begin string, ym_end string, sp_category_i string, sp_category_ii string, "
         "sp_category_iii string, sp_brand_cnen string, sp_brand_cn string, sp_brand_en string, createtime timestamp_ntz")
AT = dt.datetime(2024, 1, 1)


def feed_row(item, brand="", sub="", images=None, month="202401", shop="s", source="source4"):
    return (source, month, "tmall", item, None, shop, brand, "food", "drink", sub, "", "", "true", "0", "2", "1,000.5", images)


def item_rule(item, begin="202401", brand="Fix"):
    return ("item_brand", "天猫", None, None, None, None, item, begin, "202402", None, None, None, brand, brand, brand, AT)


def write(spark, folder, rows, rules):
    log = [("Acme", "Acme艾", "艾", "Acme", AT)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{folder}/feed_rows.parquet")
    spark.createDataFrame(rules, RULES).write.parquet(f"{folder}/label_rules.parquet")
    spark.createDataFrame(log, "brandname string, sp_brand_cnen string, sp_brand_cn string, sp_brand_en string, "
                               "createtime timestamp_ntz").write.parquet(f"{folder}/brand_log.parquet")


def test_every_step_works_on_the_one_before(spark, tmp_path):
    path = ("category_path", "天猫", "food", "drink", "tea", "NULL", "NULL", None, None, "Food", "Drink", "Tea", None, None, None, AT)
    rows = [feed_row("1", brand="a CME", sub="tea", images="b.png"), feed_row("1", shop=" ", images="a.png"),
            feed_row("2", brand="acme"), feed_row("2", month="202403"), feed_row("3", brand="other", month="202403"),
            feed_row("3", brand="other", month="202403")]
    write(spark, tmp_path, rows, [path, item_rule("2")])
    found = labelled_fact_build(spark, str(tmp_path))
    key = ["itemid", "pt_ym", "sp_brand_cn", "sp_category_iii", "shop", "image", "value_rmb", "itemname"]
    assert sorted(map(tuple, found.select(*key).collect()), key=str) == sorted([
        ("1", "202401", "艾", "Tea", "s", "b.png", 2001.0, ""),   # brand and category from the rules
        ("1", "202401", "艾", "Tea", "s", "b.png", 2001.0, ""),   # all healed from the row above
        ("2", "202401", "Fix", "", "s", None, 2001.0, ""),        # override after the dictionary
        ("2", "202403", "Fix", "", "s", None, 2001.0, ""),        # outside the rule's months, healed from the override
        ("3", "202403", "", "", "s", None, 2001.0, ""), ("3", "202403", "", "", "s", None, 2001.0, "")], key=str)


def test_a_rerun_replaces_only_its_months(spark, tmp_path):
    target = f"{tmp_path}/fact"
    for run, month in enumerate(("202401", "202402", "202402")):
        write(spark, tmp_path / str(run), [feed_row("1", month=month)], [item_rule("9")])
        found = labelled_fact_build(spark, str(tmp_path / str(run)), target)
    assert sorted(r.pt_ym for r in found.collect()) == ["202401", "202402"]


def test_item_rules_of_different_months_are_refused(spark, tmp_path):
    write(spark, tmp_path, [feed_row("1")], [item_rule("1"), item_rule("2", begin="202312")])
    with pytest.raises(ValueError, match="month range"):
        labelled_fact_build(spark, str(tmp_path))
