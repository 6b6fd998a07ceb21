"""Tables with a unique key: appending, updating, copying in pages and reading one page."""

from __future__ import annotations

import hashlib
import os
import random
from decimal import Decimal
from pathlib import Path

import pytest

from emporia.operators import paging
from emporia.plans import sales
from emporia.sources.keyed import KeyedTable, upsert_partitions
from emporia.sources.sinks import write_table


def digests(path: Path) -> dict[str, str]:
    return {str(f.relative_to(path)): hashlib.sha256(f.read_bytes()).hexdigest() for f in path.rglob("part-*.parquet")}


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    keys = random.Random(1).sample(range(10 ** 12), 400)
    rows = spark.createDataFrame([(k, f"v{k}") for k in keys], "id long, v string")
    path = tmp_path / "keyed"
    KeyedTable(spark, str(path), rows.schema, "id", buckets=50).append_missing(rows)
    table = KeyedTable(spark, str(path), rows.schema, "id")
    assert table.buckets == 50
    batch = rows.where(rows.id.isin(keys[:3])).union(spark.createDataFrame([(-1, "new"), (-1, "new")], rows.schema))
    own = {r[0] for r in batch.select(table._bucket()).distinct().collect()}
    for file in path.rglob("part-*.parquet"):
        if int(file.parent.name.partition("=")[2]) not in own:
            os.truncate(file, 20)  # any read of these files fails from here on
    before = digests(path)
    table.append_missing(batch)
    table.append_missing(batch)
    added = set(digests(path)) - set(before)
    assert len(added) == 1 and before.items() <= digests(path).items()
    assert table.read(sorted(own)).where("id < 0").collect() == [(-1, "new")]


def test_an_upsert_rewrites_only_partitions_with_changed_keys(spark, tmp_path):
    schema = "id long, v string, month string"
    path = tmp_path / "target"
    start = [(1, "a", "01"), (2, "a", "01"), (3, "a", "0 2+"), (4, "a", "03"), (5, "a", None), (6, "a", "04")]
    write_table(spark.createDataFrame(start, schema), str(path), partition_by=["month"])
    before = digests(path)
    # 1 changes in place, 3 moves and leaves its partition empty, 7 and 8 are new.
    rows = spark.createDataFrame([(1, "b", "01"), (3, "b", "05"), (7, "b", "05"), (8, "b", None)], schema)
    for _ in range(2):
        table = upsert_partitions(rows, str(path), ["id"], "month")
        assert sorted(map(tuple, table.collect())) == [
            (1, "b", "01"), (2, "a", "01"), (3, "b", "05"), (4, "a", "03"), (5, "a", None), (6, "a", "04"), (7, "b", "05"),
            (8, "b", None)]
    kept = {name: digest for name, digest in before.items() if "month=03" in name or "month=04" in name}
    assert len(kept) == 2 and kept.items() <= digests(path).items()


@pytest.mark.parametrize("keys_at_once", [5, 50_000])
def test_every_page_equals_the_sorted_table(spark, monkeypatch, keys_at_once):
    monkeypatch.setattr(paging, "KEYS_AT_ONCE", keys_at_once)
    rng = random.Random(keys_at_once)
    # A third of the rows share one key; equal keys belong to equal rows.
    rows = [(rng.choice((None, "a", "b", "ü")), Decimal(rng.randrange(40)) / 4) for _ in range(200)] + [("b", Decimal("2.5"))] * 100
    df = spark.createDataFrame(rows, "name string, price decimal(9,2)").repartition(5)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    for page in (1, 2, 4, 8, 9):
        got = paging.ordered_page(df, ["name", "price"], page, 37)
        own = want[(page - 1) * 37:page * 37]
        assert [tuple(r)[:2] for r in sorted(got.collect(), key=lambda r: r.pos)] == own
        assert sorted(r.pos for r in got.collect()) == list(range((page - 1) * 37 + 1, (page - 1) * 37 + 1 + len(own)))


def test_a_copy_in_pages_resumes_after_its_last_whole_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales, "PAGES_IN_RUN", 2)
    rows = spark.createDataFrame([(k, 1.0, 2.0) for k in range(1, 18) for _ in range(1 + k % 2)],
                                 "record_id long, price double, qty double")
    path = tmp_path / "pages"
    sales.copy_pages(rows.where("record_id <= 10"), str(path), 3)
    before = digests(path)
    found = sales.page_ledger(sales.copy_pages(rows, str(path), 3)).orderBy("page").collect()
    whole = sales.page_ledger(sales.copy_pages(rows, str(tmp_path / "at_once"), 3)).orderBy("page").collect()
    assert found == whole
    assert [(r.page, r.after_key, r.last_key, r.keys, r.rows) for r in found][-2:] == [(5, 12, 15, 3, 5), (6, 15, 17, 2, 3)]
    first = {name: digest for name, digest in before.items() if "run=0" in name}
    assert first and first.items() <= digests(path).items()
