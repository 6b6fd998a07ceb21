"""What users hand in as text: filters, months, factor formulas, document files and ranking texts."""

from __future__ import annotations

import datetime as dt

import pytest

from emporia.operators.documents import flatten_documents
from emporia.operators.filters import filter_rows, month_range
from emporia.operators.formulas import read_formula, run_definitions
from emporia.operators.text import markdown_rows, ranking_lines
from emporia.plans.documents import load_document_files


def test_month_ranges_reach_the_files(spark, tmp_path, capsys):
    days = [dt.datetime(2023, 10, 31, 23, 59), dt.datetime(2023, 11, 1), dt.datetime(2023, 12, 31, 23, 59), dt.datetime(2024, 1, 1), None]
    spark.createDataFrame([(d,) for d in days], "at timestamp_ntz").write.parquet(f"{tmp_path}/t")
    found = spark.read.parquet(f"{tmp_path}/t").where(month_range("at", "202311", "202312"))
    assert sorted(r.at for r in found.collect()) == days[1:3]
    found.explain()
    pushed = capsys.readouterr().out.partition("PushedFilters: ")[2]
    assert "GreaterThanOrEqual(at,2023-11-01" in pushed and "LessThan(at,2024-01-01" in pushed


@pytest.mark.parametrize("first,last", [("202313", "202401"), ("2023-1", "202401"), ("202401", "202312"), ("２０２３01", "202401")])
def test_wrong_months_are_refused(first, last):
    with pytest.raises(ValueError):
        month_range("at", first, last)


def test_a_condition_is_one_condition_over_known_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "o'b")], "id long, shop string")
    assert [r.id for r in filter_rows(df, "not shop = :shop -- as given", {"shop": "o'b"}).collect()] == [1]
    with pytest.raises(ValueError, match="colour"):
        filter_rows(df, "colour = 'red'")
    for text in ("id = ", "1 = 1) union select 1, 'x' from range(5) where (1 = 1", "id = 1; select 1"):
        for values in (None, {"shop": "x"}):
            with pytest.raises(ValueError):
                filter_rows(df, text, values)


def test_formulas_over_the_day_and_earlier_periods(spark):
    day = lambda text: dt.date.fromisoformat(text)
    daily = spark.createDataFrame(
        [(day("2023-03-02"), "A", 4.0), (day("2024-02-27"), "A", 2.0), (day("2024-03-01"), "A", 6.0), (day("2024-03-02"), "A", 5.0),
         (day("2024-03-01"), "B", 0.0), (day("2024-03-02"), "B", 4.0)], "ymd date, indicator string, value double")
    definitions = [("ratio", "(A – 1) ÷ B * -2"), ("step", "A（本期）-A (上期)"), ("year", "A(本月) / A(上年同月)"), ("absent", "A + C"),
                   ("half", "A (本期) / 2"), ("open", "(A + 1"), ("power", "A ** 2"), ("call", "abs(A)"), ("none", "1 + 1"),
                   ("empty", None), ("twice", "A"), ("twice", "B")]
    found = run_definitions(daily, spark.createDataFrame(definitions, "name string, formula string"), "2024-03-01", "2024-03-02")
    rows = found.collect()
    values = {(r.factor, r.ymd.day): r.calculated_value for r in rows if not r.faulty}
    assert values == {("ratio", 1): None, ("ratio", 2): -2.0, ("step", 1): 4.0, ("step", 2): -1.0, ("year", 1): 1.5,
                      ("year", 2): 1.25, ("absent", 1): None, ("absent", 2): None}
    faults = {r.factor: r.reason for r in rows if r.faulty}
    assert set(faults) == {"half", "open", "power", "call", "none", "empty", "twice"} and all(faults.values())
    assert "上期" in faults["half"] and len([r for r in rows if r.faulty]) == 7


def test_formula_terms_keep_their_order():
    assert read_formula("B(上期) + A - B(本期)").inputs == [("B", "prev"), ("A", "cur"), ("B", "cur")]


def test_numbers_in_documents_keep_all_digits(spark):
    numbers = {"a": ("123456789012345678901234567890123456789012",) * 2, "b": ("1.5e-20", "0.000000000000000000015"),
               "c": ("0.1234567890123456789012",) * 2, "d": ("12500000.0", "12500000"), "e": ("-42.50", "-42.5"), "f": ("0.0", "0"),
               "g": ("-1.25E+3", "-1250"), "h": ("1e0", "1"), "i": ("-7", "-7"), "it's": ("2E30", "2" + "0" * 30)}
    text = "{" + ", ".join(f'"{name}": {given}' for name, (given, _) in numbers.items()) + ', "list": [1e3, 0.50, null, "x"]}'
    found = flatten_documents(spark.createDataFrame([("c", text)], "collection string, doc string"))
    want = {name: shown for name, (_, shown) in numbers.items()} | {"list": "[1000, 0.5, null, x]"}
    assert {r.field: r.value for r in found.collect()} == want


def test_broken_lines_do_not_affect_others(spark, tmp_path):
    (tmp_path / "dy_goods_20240101").mkdir()
    lines = ['{"_id": {"$oid": "' + "a" * 24 + '"}, "price": 12.50, "tags": ["x", 1]}', '{"title": "cut', "", '{"title": "next"}']
    (tmp_path / "dy_goods_20240101" / "part.json").write_text("\n".join(lines))
    rows = load_document_files(spark, str(tmp_path / "*")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, [
        spark.createDataFrame([r], "collection string, broken boolean, oid string, itemid string, title string, price string, "
                                   "sales string, tags string").first() for r in [
            ("dy_goods_20240101", False, "a" * 24, None, None, "12.5", None, "[x, 1]"), ("dy_goods_20240101", True) + (None,) * 6,
            ("dy_goods_20240101", False, None, None, "next", None, None, None)]]))


def test_lines_before_a_platform_belong_to_the_one_named_in_the_text(spark):
    texts = spark.createDataFrame([("a", "1 tea 5万\n京东\n2 jam 4万\n天猫"), ("b", "1 tea 5万")], "id string, text string")
    found = ranking_lines(texts, ["id"], ["整体", "天猫", "京东"])
    assert {(r.id, r.brand): r.platform for r in found.collect()} == {("a", "tea"): "天猫", ("a", "jam"): "京东", ("b", "tea"): "整体"}


def test_markdown_tables_under_headings(spark):
    text = "\n".join(["| x | y |", "### Tea ", "words", "| n | a | b | c |", "|---|:-:|--|---|", "| 1 | --new | b | c |", "| 2 | | b | c |",
                      "|-1|a|b|c|", "", "| second | table | is | skipped |", "| 1 | 2 | 3 | 4 |", "### Jam", "|a|b|c|d|", "|1|2|3|4"])
    found = markdown_rows(spark.createDataFrame([("d", text)], "id string, text string"), ["id"]).orderBy("heading", "row_no")
    assert [(r.heading, r.row_no, r.cells) for r in found.collect()] == [
        ("Jam", 1, ["1", "2", "3", "4"]), ("Tea", 1, ["1", "--new", "b", "c"]), ("Tea", 2, ["-1", "a", "b", "c"])]
