"""Sheet layouts on small sheets made up for the tests, and reports over whole archives."""

from __future__ import annotations

import pytest

from emporia.operators import sheets as S
from emporia.operators.lineage import add_path_lineage, path_columns
from emporia.operators.quality import write_units
from emporia.plans.sheets import insight_market_report, workbook_folder_load

HEAD = {1: {1: "排名", 2: "品牌名称", 3: "上轮排名", 4: "202401"}, 2: {4: "销量", 5: "销售额"}}


def cells(spark, sheets):
    rows = [(path, sheet, row, col, text, None) for (path, sheet), content in sheets.items()
            for row, line in content.items() for col, text in line.items()]
    return spark.createDataFrame(rows, "path string, sheet string, row_no int, col_no int, text string, link string")


def moved(content, by):
    return {row + by: line for row, line in content.items()}


@pytest.mark.parametrize("head", [{}, {1: {1: "title"}}, {1: {1: " 类目 ", 2: "天猫销售额"}}, {2: {1: "类目名称"}, 3: {1: "平台"}}])
def test_blocks_start_below_the_header_or_in_row_3(spark, head):
    block = {0: {1: "tea", 3: "1,200.5", 12: "-"}, 1: {1: "同比"}, 2: {3: "-3"}, 3: {3: "5.0%", 12: "1%"},
             4: {1: "总计", 3: "7"}, 9: {3: "8"}}
    start = max(head) + 1 if "类目" in str(head) else 3
    units = S.platform_block_units(cells(spark, {("p", "s"): head | moved(block, start)})).orderBy("first_row").collect()
    assert [(u.first_row, u.category, u.dropped) for u in units] == [
        (start, "tea", None), (start + 4, "总计", "total"), (start + 8, None, "other")]
    found = S.platform_blocks(cells(spark, {("p", "s"): head | moved(block, start)})).collect()
    assert len(found) == 16
    filled = {tuple(r)[1:] for r in found if any(v is not None for v in tuple(r)[4:])}
    assert filled == {("tea", "天猫", "sales", 1200.5, -3.0, 5.0), ("tea", "所选类目整体", "volume", None, None, 1.0)}


@pytest.mark.parametrize("row", [0, 1, 2, 3])
def test_ranking_headers_count_in_the_first_three_rows(spark, row):
    good = {**HEAD, 3: {2: "a", 3: "4", 4: "10"}, 4: {1: "1", 5: "2,5"}, 5: {1: "2", 2: "b"}, 6: {1: "3", 2: "c", 5: "1"},
            7: {1: "总计", 5: "9"}, 8: {2: "品牌总计", 5: "9"}}
    bad = {**good, 2: {4: "销售额", 5: "销量"}}
    sheets = cells(spark, {("p", "s"): moved(good, row), ("q", "s"): moved(bad, row)})
    want = [("p", "202401", "a", 1, 4, 10.0, 25.0), ("p", "202401", "b", 2, None, None, None),
            ("p", "202401", "c", 3, None, None, 1.0)]
    assert sorted(map(tuple, S.brand_ranking(sheets).collect())) == (want if row < 3 else [])
    assert S.brand_ranking_units(sheets).where("dropped = 'total'").count() == (row < 3)


def test_records_by_header_or_by_position(spark):
    sheet = {1: {1: "x", 2: " x", 4: "y"}, 2: {1: "1", 2: "2", 3: "3"}, 3: {2: "only right"}, 4: {1: " "}, 5: {3: "no header"},
             6: {4: "5"}}
    given = cells(spark, {("p", "s"): sheet, ("q", "s"): {1: {1: "z"}}})
    records = S.sheet_records(given.union(given))
    assert {r.row_no: r.fields for r in records.collect()} == {2: {"x": "1"}, 3: {}, 6: {"y": "5"}}
    headers = S.all_headers(records)
    assert headers == ["x", "y"]
    assert S.header_values(records, headers).where("value = ''").count() == 4
    placed = S.sheet_records(given.where("path = 'p' and row_no in (1, 5)"), {3: "third", 1: "first"})
    assert {r.row_no: r.fields for r in placed.collect()} == {1: {"first": "x"}, 5: {"third": "no header"}}


def test_every_sheet_is_accounted_for(spark, tmp_path):
    shop = {1: {1: "name"}, 2: {1: "green tea", 7: "3"}, 3: {1: "77"}, 4: {1: "本页合计"}}
    table = {("a/insight/1.xlsx", "行业"): {1: {1: "类目"}, 2: {1: "tea"}, 6: {1: "合计"}}, ("a/insight/1.xlsx", "品牌"): HEAD,
             ("a/insight/1.xlsx", "sheet2"): {1: {1: "x"}}, ("a/insight/1.xlsx", "明细"): {1: {1: "h"}, 2: {1: "v"}, 3: {1: "w"}},
             ("a/insight/1.xlsx", "品牌榜"): {1: {1: "x"}}, ("a/shops/2.xlsx", "行业"): shop}
    cells(spark, table).write.parquet(f"{tmp_path}/sheet_cells.parquet")
    found = {(r.path[2:6], r.sheet): tuple(r)[2:] for r in workbook_folder_load(spark, str(tmp_path)).collect()}
    assert found == {
        ("insi", "行业"): ("blocks", 2, 1, 1, 0, "loaded"), ("insi", "品牌"): ("ranking", 0, 0, 0, 0, "no header"),
        ("insi", "sheet2"): ("ranking", 0, 0, 0, 0, "no header"), ("insi", "明细"): ("records", 2, 2, 0, 0, "loaded"),
        ("insi", "品牌榜"): ("unknown", 0, 0, 0, 0, "unknown layout"), ("shop", "行业"): ("items", 3, 1, 1, 1, "loaded")}


def test_a_load_is_counted_while_it_is_written(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def once(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    units = spark.createDataFrame([(1, None), (2, "total"), (3, "other"), (4, None), (5, None)], "id long, dropped string")
    stored, totals = write_units(units.mapInArrow(once, units.schema), f"{tmp_path}/units")
    assert totals.first().asDict() == {"units_read": 5, "units_loaded": 3, "dropped_total": 1, "dropped_other": 1}
    assert read.value == 5
    assert sorted(r.id for r in S.loaded(stored).collect()) == [1, 4, 5]


def test_columns_from_nested_folders(spark, tmp_path):
    paths = ["in/x/202402/Food/Tea (green).xlsx", "202413/Food/Tea.xlsx", "a/202401/Tea.xlsx", "b/202402/Food/Tea.csv", None]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    found = df.select(*[c.alias(n) for n, c in path_columns("{ym:month}/{level_1}/{level_2}.xlsx").items()]).collect()
    assert [tuple(r) for r in found] == [("202402", "Food", "Tea (green)"), (None, "Food", "Tea"), (None,) * 3,
                                         (None,) * 3, (None,) * 3]
    with pytest.raises(ValueError, match="colour"):
        path_columns("{x:colour}.csv")
    # Shop and day are in the names of the files that the rows come from.
    for shop, day in (("Tea + Co", "2024-01-05"), ("other", "20240230")):
        spark.range(2).write.json(f"{tmp_path}/{shop}/{day}")
    rows = add_path_lineage(spark.read.option("recursiveFileLookup", True).schema("id long").json(str(tmp_path)), "{shop}/{day:date}/{part}.json")
    assert {(r.shop, str(r.day)) for r in rows.collect()} == {("Tea + Co", "2024-01-05"), ("other", "None")}


def test_market_sizes_by_month_and_platform(spark, tmp_path):
    def sheet(whole, tmall, volume, extra=()):
        rows = {1: {1: "类目"}, 2: {1: "tea", 2: whole, 3: tmall, 13: volume}}
        return rows | {6 + 4 * k: {1: "tea", 3: value} for k, value in enumerate(extra)}

    table = {("a/insight/000/202312/F/F-1.xlsx", "行业"): sheet("10", "1,0", "0"), ("a/insight/000/202401/F/F-1.xlsx", "行业"): sheet("9", "9", "9"),
             ("a/insight/001/202401/F/F-1.xlsx", "行业"): sheet("40", "5", "2", extra=["5", "-"])}
    cells(spark, table).write.parquet(f"{tmp_path}/sheet_cells.parquet")
    found = insight_market_report(spark, str(tmp_path)).collect()
    assert len(found) == 16 and {(r.category_i, r.category_ii, r.category_iii) for r in found} == {("F", "F-1", "tea")}
    values = {(r.ym, r.platform): tuple(r)[5:] for r in found}
    assert values["202312", "天猫"] == (10.0, 0.0, 1.0, None, None)
    assert values["202401", "天猫"] == (10.0, 2.0, 0.25, 5.0, 10.0)
    assert values["202401", "所选类目整体"] == (40.0, None, 1.0, None, 10.0)
    assert values["202401", "淘宝"] == (None,) * 5
