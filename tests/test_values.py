"""Jobs without reference SQL, compared with values worked out by hand on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporia.operators.backfill import sales_measures
from emporia.operators.documents import derive_partition, route_by_name
from emporia.operators.labels import key_membership
from emporia.operators.search import number_indexes, route_documents, search_documents
from emporia.plans.files import ohlc_series
from emporia.sources.files import csv_scan
from emporia.sources.sinks import csv_export


def test_month_of_a_document_comes_from_its_first_date(spark):
    docs = [("goods_20230102", '{"tdate": {"$date": 1706745600000}, "createdate": "2022/1/1"}'),
            ("goods_20230102", '{"createdate": "2022/3/1 10:00:00", "create_time": 0}'), ("goods_20230102", '{"create_time": 1709251199000}'),
            ("goods_20230102", '{"createdate": "n/a"}'), ("goods_20230102_x", "{}"), ("goods_20230199", "{}")]
    df = spark.createDataFrame(docs, "collection string, doc string")
    month = derive_partition(F.try_parse_json("doc"), F.col("collection"))
    assert [r[0] for r in df.select(month).collect()] == ["202402", "202203", "202402", "202301", None, None]


def test_the_first_substring_found_names_the_target(spark):
    df = spark.createDataFrame([("dy_video_goods_1",), ("dy_goods_1",), ("Goods",), (None,)], "name string")
    target = route_by_name(F.col("name"), [("video", "videos"), ("goods", "goods")], "rest")
    assert [r[0] for r in df.select(target).collect()] == ["videos", "goods", "rest", "rest"]


def test_search_documents_and_their_indexes(spark):
    rows = spark.createDataFrame([("Tea", "Green", "天猫", None), ("Jam", None, None, 2.0), ("", "x", "y", 1.0), ("NULL-删", "x", "y", 1.0)],
                                 "cat string, segment string, channel string, value double")
    docs = search_documents(rows, {"cat": "category"}, ["value"])
    first = docs.where("category = 'Tea'").first()
    assert (first.value, first.parm_category, first.parm_segment, first.parm_channelandsubchannel) == (
        0.0, "Tea__1", "Tea__Green", "天猫____")
    assert docs.where("category = 'Jam'").first().parm_segment == "Jam__"
    routed = route_documents(docs, number_indexes(docs, "category", "fact", "sku", "2024"), "category")
    assert {(r.category, r.index_name) for r in routed.collect()} == {("Jam", "fact_sku_1_Jam_2024"), ("Tea", "fact_sku_2_Tea_2024")}


def test_an_export_can_be_read_back(spark, tmp_path):
    rows = [("a", 1, 'says "hi", twice'), ("a", 2, "two\nlines"), ("b", 3, "back\\slash"), ("b", 4, None)]
    csv_export(spark.createDataFrame(rows, "part string, n int, text string"), f"{tmp_path}/out", by=["part"])
    found = {(r.file.split("part=")[1][0], int(r.n), r.text) for r in csv_scan(spark, f"{tmp_path}/out/*").collect()}
    assert found == set(rows)


def test_prices_per_code_and_day(spark, tmp_path):
    (tmp_path / "EUR.csv").write_text("ymd,open,high,low,close,pct_chg\n2024/1/1,\"1,000.5\",2,x,4,5\n2024-01-03,1,,3,4,-0.5\n"
                                      "2024-01-03,9,2,3,4,5\nn/a,1,2,3,4,5\n")
    rows = ohlc_series(spark, str(tmp_path), "2024-01-01", "2024-01-03").orderBy("ymd").collect()
    assert [tuple(r) for r in rows] == [
        ("EUR", dt.date(2024, 1, 1), 1000.5, 2.0, None, 4.0, 5.0), ("EUR", dt.date(2024, 1, 2), None, None, None, None, None),
        ("EUR", dt.date(2024, 1, 3), 9.0, 2.0, 3.0, 4.0, 5.0)]
    assert ohlc_series(spark, str(tmp_path)).count() == 2


def test_key_membership_ignores_null_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "a")], "id long, name string")
    keys = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "id long, name string")
    assert sorted(map(tuple, key_membership(rows, keys, ["id", "name"]).collect())) == [(1, "a")]
    assert {tuple(r) for r in key_membership(rows, keys, ["id", "name"], negate=True).collect()} == {(1, "b"), (2, "a"), (None, "a")}
    assert key_membership(rows, keys, ["name"], negate=True).count() == 1


def test_listings_are_valued_at_both_prices(spark):
    rows = spark.createDataFrame([(8.0, 10.0, 100.0), (None, 10.0, 1.0)], "current_price double, original_price double, monthqty double")
    found = sales_measures(rows).select("sale_value", "sale_value000", "sale_value_original", "sale_value_original000").collect()
    assert [tuple(r) for r in found] == [(800.0, 0.8, 1000.0, 1.0), (None, None, 10.0, 0.01)]
