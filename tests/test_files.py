"""File loads on small files made up for the tests."""

import os

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from emporia.plans.files import csv_file_load, melt_indicator_files
from emporia.sources.files import csv_scan


def write_files(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return str(folder)


def test_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    path = write_files(tmp_path / "in", {
        "a b.csv": "\ufeffid,item name,price\n1,\"x, \n1\",2.5\n2,y\n", "b.csv": "price,id\n7,3,extra\n",
        "c.csv": "id,item name,price\n"})
    schema = StructType([StructField("id", LongType()), StructField("item_name", StringType()),
                         StructField("price", DoubleType())])
    target, audit = csv_file_load(spark, path, schema)
    assert sorted(map(tuple, target.collect())) == [(1, "x, 1", 2.5), (2, "y", None), (3, None, 7.0)]
    found = {os.path.basename(r["file"]): tuple(r)[1:] for r in audit.collect()}
    assert found == {"a%20b.csv": (2, 2, "ok"), "b.csv": (1, 1, "ok"), "c.csv": (0, 0, "empty")}


def test_repeated_headers_get_their_position(spark, tmp_path):
    path = write_files(tmp_path / "in", {"a.csv": "n,n,,m\n1,2,3,4\n"})
    assert csv_scan(spark, path, safe_names=False).columns == ["n_1", "n_2", "_3", "m", "file"]
    assert csv_scan(spark, path).columns == ["n", "n_1", "col_3", "m", "file"]


def test_the_last_line_of_a_date_wins_across_files(spark, tmp_path):
    path = write_files(tmp_path / "in", {
        "1.csv": "day,a,b\n2024-01-01,\"1,000.5\",2\n2024-01-01,3,2\n2024-01-02,5,\n",
        "2.csv": "b,day\n9,2024-01-02\n"})
    rows = melt_indicator_files(spark, path, "day").collect()
    found = {(r.indicator, r.ymd.day): r.value for r in rows}
    assert (found["a", 1], found["b", 1], found["b", 2]) == (3.0, 2.0, 9.0)


def test_scan_has_no_columns_from_folder_names(spark, tmp_path):
    path = f"{tmp_path}/files"
    spark.sql("select 'x' as name, '1' as n, 7 as part").write.partitionBy("part").option("header", True).csv(path)
    assert csv_scan(spark, path).columns == ["name", "n", "file"]
    assert csv_scan(spark, path, line_order=True).columns == ["name", "n", "file", "_block", "_pos"]
