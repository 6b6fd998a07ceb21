"""Edge cases on small rows built here: cascades, healing, keywords, backfill, series, reconcile."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporia.functions import brand_key, half_up, item_id, lenient_date, lenient_number, truthy
from emporia.functions.numbers import lenient_decimal
from emporia.operators import labels as L
from emporia.operators import series as S
from emporia.operators.backfill import backfill_months
from emporia.operators.feeds import safe_headers
from emporia.operators.quality import conform
from emporia.operators.reconcile import reconcile_amounts
from emporia.operators.sets import number_rows
from emporia.operators.tagging import contains_join, keyword_tag
from emporia.operators.text import ranking_lines
from emporia.plans.market import rank_brands
from emporia.sources.files import count_fields

FACT_COLS = ["pt_ym", "channel", "itemid", "shop", "s4_brandname", "ldl_brand", "dy_brandname",
             "ser_num", "s4_rootcategoryname", "s4_categoryname", "s4_subcategoryname",
             "ldl_categoryname1", "ldl_categoryname2", "sp_category_i", "sp_category_ii",
             "sp_category_iii", "sp_brand_cnen", "sp_brand_cn", "sp_brand_en"]


def fact_row(**kw):
    base = {c: "" for c in FACT_COLS}
    base.update(pt_ym="202401", channel="天猫", itemid="1", ser_num="source4")
    base.update(kw)
    return tuple(base[c] for c in FACT_COLS)


def test_lenient_number_and_truthy(spark):
    df = spark.createDataFrame([(" 1,200.5",), ("1.2E5",), ("abc",), ("NULL",), ("--",), (None,),
                                ("-3",)], "t string")
    got = [r[0] for r in df.select(lenient_number("t")).collect()]
    assert got == [1200.5, 120000.0, 0.0, 0.0, 0.0, 0.0, -3.0]
    flags = spark.createDataFrame([("yes",), (" TRUE ",), ("0",), ("2",), ("no",), (None,)], "t string")
    assert [r[0] for r in flags.select(truthy("t")).collect()] == [True, True, False, True, False, False]


def test_conform_defaults(spark):
    from pyspark.sql.types import IntegerType, StructField, StructType
    df = spark.createDataFrame([("12.7",), ("NULL",), ("abc",), (None,)], "v string")
    schema = StructType([StructField("v", IntegerType())])
    assert [r[0] for r in conform(df, schema).collect()] == [12, 0, 0, 0]


def test_brand_key_removes_all_white_space(spark):
    df = spark.createDataFrame([("A b C\t",), (" ab c",)], "n string")
    assert {r[0] for r in df.select(brand_key("n")).collect()} == {"abc"}


def test_lenient_dates(spark):
    df = spark.createDataFrame([("2024/3/5",), (" 2024-03-05 7:8:9.123 ",), ("2024-02-30",),
                                ("n/a",)], "t string")
    got = [r[0] for r in df.select(lenient_date("t")).collect()]
    assert got == [dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 7, 8, 9), None, None]


def test_item_id_from_links(spark):
    df = spark.createDataFrame([("https://x/item.htm?id=123&b=4",), ("https://x/?goods_id=77",),
                                ("https://x/p/999.html",)], "u string")
    assert [r[0] for r in df.select(item_id("u")).collect()] == ["123", "77", None]


def test_latest_per_key_ties_are_stable(spark):
    t = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([("Ab", "x", "X", "x", t), ("a b", "y", "Y", "y", t),
                                 ("AB", "z", "Z", "z", dt.datetime(2023, 1, 1))],
                                "brandname string, sp_brand_cnen string, sp_brand_cn string, "
                                "sp_brand_en string, createtime timestamp_ntz")
    rows = L.brand_dictionary(log).collect()
    assert len(rows) == 1 and rows[0]["sp_brand_cn"] == "Y"


def test_category_cascade_first_tier_wins_and_keys_do_not_collide(spark):
    fact = spark.createDataFrame(
        [fact_row(s4_rootcategoryname="ab", s4_categoryname="c", s4_subcategoryname="d",
                  ldl_categoryname2="n2"),
         fact_row(s4_rootcategoryname="a", s4_categoryname="bc", s4_subcategoryname="d")],
        ", ".join(f"{c} string" for c in FACT_COLS))
    t = dt.datetime(2024, 1, 1)
    rules = spark.createDataFrame(
        [("category_path", "天猫", "ab", "c", "d", "NULL", "NULL", None, None, "P1", "P2", "P3",
          None, None, None, t),
         ("category_name", "天猫", None, None, None, "n2", "NULL", None, None, "N1", "N2", "N3",
          None, None, None, t)],
        "rule_kind string, channel string, s4_rootcategoryname string, s4_categoryname string, "
        "s4_subcategoryname string, ldl_categoryname2 string, itemid string, ym_begin string, "
        "ym_end string, sp_category_i string, sp_category_ii string, sp_category_iii string, "
        "sp_brand_cnen string, sp_brand_cn string, sp_brand_en string, createtime timestamp_ntz")
    out = L.category_cascade(fact, rules).select("s4_rootcategoryname", "sp_category_i",
                                                 "tier").collect()
    got = {r[0]: (r[1], r[2]) for r in out}
    assert got == {"ab": ("P1", 1), "a": ("", None)}


def test_heal_labels_takes_greatest_valid_donor(spark):
    rows = [fact_row(itemid="9", sp_category_i=""), fact_row(itemid="9", sp_category_i="A"),
            fact_row(itemid="9", sp_category_i="B", channel="淘宝"),
            fact_row(itemid="8", sp_category_i=""), fact_row(itemid="8", sp_category_i="NULL-删")]
    fact = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FACT_COLS))
    out = sorted((r["itemid"], r["sp_category_i"]) for r in L.heal_labels(fact).collect())
    assert out == [("8", ""), ("8", "NULL-删"), ("9", "A"), ("9", "B"), ("9", "B")]


def test_keyword_tag_rows_per_category(spark):
    items = spark.createDataFrame([("红茶 奶茶",), ("红茶 奶茶",), ("绿豆",), (None,)], "goods_name string")
    rules = spark.createDataFrame([("drink", "奶茶", ""), ("drink", "红茶", ""), ("tea", "红茶", "奶"),
                                   ("bean", "绿", "红")], "category string, keyword1 string, "
                                  "keyword2 string")
    out = sorted((r[0], r[1]) for r in keyword_tag(items, rules, "goods_name").collect())
    assert out == [("drink", "红茶 奶茶")] * 2 + [("tea", "红茶 奶茶")] * 2


def test_contains_join_takes_first_b(spark):
    a = spark.createDataFrame([("Ab",), ("zz",)], "brandname string")
    b = spark.createDataFrame([("xABy",), ("aab",), ("none",)], "shop string")
    assert contains_join(a, "brandname", b, "shop").collect()[0].asDict() == {"brandname": "Ab",
                                                                              "shop": "aab"}


def test_backfill_steps_chain(spark):
    t = spark.createDataFrame([("202401", "i", 10.0, ""), ("202402", "j", 1.0, "")],
                              "pt_ym string, goods_id string, monthqty double, ser_num string")
    out = backfill_months(t, [("202402", "202401", 2.0), ("202403", "202402", 3.0)], ["goods_id"])
    got = sorted((r[0], r[1], r[2]) for r in out.collect())
    assert got == [("202401", "i", 10.0), ("202402", "i", 20.0), ("202402", "j", 1.0),
                   ("202403", "i", 60.0), ("202403", "j", 3.0)]


def series_frame(spark, rows):
    return spark.createDataFrame(rows, "indicator string, ymd date, value double")


def test_period_factor_lookback_and_zero(spark):
    d0 = dt.date(2022, 1, 1)
    rows = [("A", d0, 2.0), ("A", d0 + dt.timedelta(days=400), 3.0),
            ("B", d0, 2.0), ("B", d0 + dt.timedelta(days=401), 3.0),
            ("C", d0, 0.0), ("C", d0 + dt.timedelta(days=1), 1.0)]
    out = S.period_factor(series_frame(spark, rows), "2022-01-01", "2024-12-31")
    got = {(r[1], r[0]): r[2] for r in out.collect()}
    assert got[("A_chg", d0 + dt.timedelta(days=400))] == 0.5
    assert got[("B_chg", d0 + dt.timedelta(days=401))] is None
    assert got[("C_chg", d0 + dt.timedelta(days=1))] is None
    assert got[("A_chg", d0)] is None


def test_yoy_uses_first_valid_day_of_month_and_feb29(spark):
    rows = [("A", dt.date(2023, 3, 3), 2.0), ("A", dt.date(2023, 3, 20), 4.0),
            ("A", dt.date(2024, 3, 10), 3.0), ("A", dt.date(2023, 2, 28), 1.0),
            ("A", dt.date(2024, 2, 29), 2.0)]
    out = S.yoy_factor(series_frame(spark, rows), "2022-01-01", "2024-12-31")
    got = {r[0]: r[2] for r in out.collect()}
    assert got[dt.date(2024, 3, 10)] == 0.5
    assert got[dt.date(2024, 2, 29)] == 1.0


def test_forward_fill_leading_gap(spark):
    rows = [("A", dt.date(2022, 1, 2), 0.0)]
    dense = S.densify(series_frame(spark, rows), "2022-01-01", "2022-01-04")
    got = [(r[1].day, r[2], r[3]) for r in S.forward_fill(dense).orderBy("ymd").collect()]
    assert got == [(1, None, False), (2, 0.0, False), (3, 0.0, True), (4, 0.0, True)]


def test_half_up_rounding_of_negative_halves(spark):
    df = spark.createDataFrame([(-0.0000005,), (0.0000005,)], "x double")
    assert [r[0] for r in df.select(half_up("x")).collect()] == [0.0, 1e-06]


def test_reconcile_one_side_and_small_difference(spark):
    left = spark.createDataFrame([("202401", Decimal("1.0000")), ("202402", Decimal("1.0001"))],
                                 "ym string, v decimal(12,4)")
    right = spark.createDataFrame([("202402", Decimal("1.0000"))], "ym string, v decimal(12,4)")
    out = {r["ym"]: r["pass"] for r in reconcile_amounts(left, right, "ym", F.col("v")).collect()}
    assert out == {"202401": False, "202402": False}


def test_number_rows_gapless_with_repeats(spark):
    df = spark.createDataFrame([("b",)] * 5 + [("a",), (None,)], "k string")
    out = number_rows(df, ["k"], partitions=3).orderBy("row_no").collect()
    assert [r[0] for r in out] == list(range(1, 8))
    assert [r[1] for r in out] == [None, "a", "b", "b", "b", "b", "b"]


@pytest.mark.parametrize("line,n", [('a,b,,d,e', 5), ('a,"b,c",d', 3), ('', 1)])
def test_count_fields(line, n):
    assert count_fields(line) == n


def test_safe_headers():
    assert safe_headers(["\ufeffName", "1abc", "", "a b", "a_b"]) == ["Name", "c_1abc", "col_3",
                                                                     "a_b", "a_b_1"]


def test_safe_headers_are_unique():
    names = safe_headers(["a_b", "a b", "a_b_1", "a b 1", ""])
    assert len(set(names)) == 5 and names[0] == "a_b"


def test_large_factors_are_not_capped(spark):
    df = spark.createDataFrame([(1.2e14,), (-1.2e14,), (1e300,), (2.0000005,), (None,)], "x double")
    assert [r[0] for r in df.select(half_up("x")).collect()] == [1.2e14, -1.2e14, 1e300, 2.000001, None]


def test_numbers_and_dates_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12\n", "2024-01-02\n", "1d"), ("12", "2024-01-02", "nan")], "n string, d string, t string")
    rows = df.select(lenient_number("n"), lenient_date("d"), truthy("t")).collect()
    assert [tuple(r) for r in rows] == [(0.0, None, False), (12.0, dt.datetime(2024, 1, 2), False)]


def test_decimals_are_rounded_once(spark):
    df = spark.createDataFrame([("0.00499999999996",), ("0.005",), ("1,234.565",)], "x string")
    assert [str(r[0]) for r in df.select(lenient_decimal("x")).collect()] == ["0.00", "0.01", "1234.57"]


def test_item_id_is_the_first_one(spark):
    df = spark.createDataFrame([("https://x/?id=123&spu_id=456",), ("https://x/?id=&b_id=4",)], "u string")
    assert [r[0] for r in df.select(item_id("u")).collect()] == ["123", None]


def test_values_from_before_the_calendar_are_carried_in(spark):
    day = dt.date
    daily = spark.createDataFrame([("a", day(2021, 12, 1), 5.0), ("a", day(2022, 1, 2), None), ("b", day(2022, 1, 2), 1.0)],
                                  "indicator string, ymd date, value double")
    rows = S.filled_calendar(daily, "2022-01-01", "2022-01-02").orderBy("indicator", "ymd").collect()
    assert [(r.value, r.filled) for r in rows] == [(5.0, True), (5.0, True), (None, False), (1.0, False)]


def test_ranking_lines_read_every_part(spark):
    text = "9 (0) early 1万 1%\n天猫\n1 (+2) Two Words 3.5万 -4.0%\n2 brand\nnote\n京东\n3 (-1) 360 12亿\n4"
    rows = ranking_lines(spark.createDataFrame([("m", text)], "ym string, text string"), ["ym"], ["天猫", "京东"])
    assert [tuple(r)[2:] for r in rows.orderBy("line_no").collect()] == [
        ("天猫", "9", "0", "early", "1万", "1%"), ("天猫", "1", "+2", "Two Words", "3.5万", "-4.0%"),
        ("天猫", "2", None, "brand", None, None), ("京东", "3", "-1", "360", "12亿", None)]


def test_brand_ranks_share_ties_and_look_back_a_month(spark):
    fact = spark.createDataFrame(
        [("202312", "天猫", "c", "x", 9.0), ("202312", "天猫", "c", "y", 3.0), ("202401", "天猫", "c", "x", 5.0),
         ("202401", "天猫", "c", "y", 5.0), ("202401", "天猫", "c", "z", None), ("202401", "天猫", "NULL-x", "z", 1.0)],
        "pt_ym string, channel string, sp_category_i string, sp_brand_cnen string, value_rmb double"
    ).withColumn("volume_pack", F.lit(1.0))
    rows = {(r.ym, r.brand): (r.share, r["rank"], r.prev_rank) for r in rank_brands(fact).collect()}
    assert rows == {("202312", "x"): (0.75, 1, None), ("202312", "y"): (0.25, 2, None), ("202401", "x"): (0.5, 1, 1),
                    ("202401", "y"): (0.5, 1, 2), ("202401", "z"): (0.0, 3, None)}
