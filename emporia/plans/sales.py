"""Sales-detail jobs: checks with quarantine, configured table copy, paging, period keys,
source coverage, shard consolidation and reconciliation of copies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from emporia.functions import period_keys
from emporia.functions.labels import GRAND_CHANNELS, decode_labels
from emporia.operators.filters import filter_rows, month_range
from emporia.operators.paging import ordered_page as page_of
from emporia.operators.quality import conform, quarantine
from emporia.operators.reconcile import (
    empty_sources,
    reconcile_amounts,
    reconcile_counts,
    reconcile_shards,
    shard_names,
    shard_tags,
)
from emporia.operators.reports import UNKNOWN_CATEGORY
from emporia.operators.sets import number_rows, union_family
from emporia.session import run_dir
from emporia.sources.sinks import replace_partitions, write_table
from emporia.sources.tables import read_or_empty, read_table, table_path

# The declared schema of the consolidated sales detail.
SALE_RECORDS_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("shard", StringType()),
    StructField("industry_id", IntegerType()), StructField("itemid", StringType()),
    StructField("itemname", StringType()), StructField("adddate", TimestampNTZType()),
    StructField("price", DecimalType(12, 2)), StructField("qty", DecimalType(12, 2)),
    StructField("zk_price", StringType()), StructField("vol2", StringType()),
    StructField("shop", StringType()), StructField("categoryid", IntegerType()),
    StructField("sellerid", StringType()), StructField("grand", StringType()),
    StructField("grand_new", StringType()), StructField("images_url", StringType()),
    StructField("synced_at", TimestampNTZType())])

# The target layout of the configured copy.
DETAIL_TARGET_SCHEMA = StructType([
    StructField("id", LongType()), StructField("shard", StringType()),
    StructField("itemid", StringType()), StructField("itemname", StringType()),
    StructField("adddate", TimestampNTZType()), StructField("price", DecimalType(12, 2)),
    StructField("qty", DecimalType(12, 2)), StructField("zkprice", DecimalType(12, 2)),
    StructField("shop", StringType()), StructField("categoryid", IntegerType()),
    StructField("sellerid", StringType()), StructField("is_tmall", BooleanType()),
    StructField("images_url", StringType())])

PAGES_IN_RUN = 100
PAGE_COLUMNS = [StructField("page", IntegerType()), StructField("run", IntegerType())]

# Shard tables every consolidation expects: industries 01-12, years 2022-2024.
EXPECTED_SHARDS = shard_names(range(1, 13), range(2022, 2025))

# Columns a shard table must have to be consolidated.
REQUIRED_SHARD_COLUMNS = ["itemid", "adddate", "price", "qty"]

QUARANTINE_SQL = """
SELECT record_id, shard,
  list_filter([
    CASE WHEN coalesce(trim(itemid), '') = '' THEN 'blank_itemid' END,
    CASE WHEN length(trim(itemid)) >= 43 THEN 'long_itemid' END,
    CASE WHEN price IS NULL THEN 'null_price' END,
    CASE WHEN qty IS NULL OR qty < 0 THEN 'bad_qty' END,
    CASE WHEN categoryid = 999999999 THEN 'unknown_category' END,
    CASE WHEN shop IS NULL OR trim(shop) = '' THEN 'no_shop' END], lambda x: x IS NOT NULL) AS reasons,
  len(list_filter([
    CASE WHEN coalesce(trim(itemid), '') = '' THEN 1 END,
    CASE WHEN length(trim(itemid)) >= 43 THEN 1 END,
    CASE WHEN price IS NULL THEN 1 END,
    CASE WHEN qty IS NULL OR qty < 0 THEN 1 END,
    CASE WHEN categoryid = 999999999 THEN 1 END,
    CASE WHEN shop IS NULL OR trim(shop) = '' THEN 1 END], lambda x: x IS NOT NULL)) = 0 AS good
FROM sale_records
"""

DETAIL_TABLE_SYNC_SQL = r"""
SELECT record_id AS id, coalesce(shard, '') AS shard, coalesce(itemid, '') AS itemid,
  coalesce(itemname, '') AS itemname, coalesce(adddate, TIMESTAMP '1970-01-01 00:00:00') AS adddate,
  coalesce(price, 0) AS price, coalesce(qty, 0) AS qty,
  coalesce(CASE WHEN regexp_full_match(replace(trim(zk_price), ',', ''),
                      '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(round(CAST(replace(trim(zk_price), ',', '') AS DECIMAL(38,10)), 2)
                              AS DECIMAL(12,2)) END, 0) AS zkprice,
  coalesce(shop, '') AS shop, coalesce(categoryid, 0) AS categoryid,
  coalesce(sellerid, '') AS sellerid,
  coalesce(lower(trim(grand)) IN ('true', '1', 'yes')
           OR coalesce(TRY_CAST(lower(trim(grand)) AS DOUBLE) <> 0, false), false) AS is_tmall,
  coalesce(images_url, '') AS images_url
FROM sale_records
"""

ORDERED_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY record_id) AS pos, record_id, shard, itemid, adddate, price, qty
  FROM sale_records) WHERE pos BETWEEN 5001 AND 6000
"""

PERIOD_KEYS_SQL = """
SELECT DISTINCT CAST(adddate AS DATE) AS day, strftime(adddate, '%Y') AS year,
  strftime(adddate, '%Y%m') AS ym, strftime(adddate, '%Y%m%d') AS ymd,
  CAST(year(adddate) AS VARCHAR) || '-' || CAST(month(adddate) AS VARCHAR) AS ym_dash,
  CAST(year(adddate) AS VARCHAR) || '0' || CAST(quarter(adddate) AS VARCHAR) AS yq
FROM sale_records WHERE adddate IS NOT NULL
"""

EMPTY_SOURCE_CHECK_SQL = """
WITH expected AS (
  SELECT t.id AS industrysub_id, t.name AS industrysub_name, c.channel
  FROM industry_tree t, (VALUES ('天猫'), ('淘宝')) c(channel) WHERE t.pid IS NOT NULL),
fed AS (
  SELECT DISTINCT m.sp_id, CASE s.grand WHEN 'true' THEN '天猫' ELSE '淘宝' END AS channel
  FROM sale_records s JOIN category_map m ON m.id = s.categoryid AND m.industry_id = s.industry_id
  WHERE s.grand IN ('true', 'false'))
SELECT e.* FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM fed f WHERE f.sp_id = e.industrysub_id AND f.channel = e.channel)
"""


@dataclass(frozen=True)
class SyncTask:
    """A configured copy: source table, target location and write mode.

    ``mode='overwrite'`` empties the target before loading; ``append`` adds to it.
    """

    source: str = "sale_records"
    target: str = "sales_detail"
    mode: str = "overwrite"
    count_by: str = "shard"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SALE_RECORDS_SCHEMA).parquet(table_path(data_dir, "sale_records"))


def sale_checks(df: DataFrame):
    """The checks of a sales detail row, in report order."""
    item = F.trim(F.col("itemid"))
    return [("blank_itemid", F.coalesce(item, F.lit("")) == ""),
            ("long_itemid", F.length(item) >= 43),
            ("null_price", F.col("price").isNull()),
            ("bad_qty", F.col("qty").isNull() | (F.col("qty") < 0)),
            ("unknown_category", F.col("categoryid") == UNKNOWN_CATEGORY),
            ("no_shop", F.col("shop").isNull() | (F.trim(F.col("shop")) == ""))]


def sale_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every sales row; good rows go to the target, failing rows (with reasons) aside.

    One write partitioned by ``good``: the ``good=true`` folder is the target
    table and ``good=false`` the quarantine table.
    """
    sales = _sales(spark, data_dir)
    checked = quarantine(sales, sale_checks(sales))
    folder = run_dir(spark, "sale_record_quarantine")
    stored = write_table(checked, f"{folder}/checked", partition_by=["good"], mode="overwrite")
    return stored.select("record_id", "shard", "reasons", "good")


def detail_table_sync(spark: SparkSession, data_dir: str, task: SyncTask = SyncTask()
                      ) -> DataFrame:
    """Configured copy of the sales detail: read with the declared schema, map and conform
    fields, empty and load the target, then compare row counts per shard.

    Returns the target table; the count comparison is written beside it.
    """
    source = spark.read.schema(SALE_RECORDS_SCHEMA).parquet(table_path(data_dir, task.source))
    rows = conform(source, DETAIL_TARGET_SCHEMA,
                   {"id": "record_id", "zkprice": "zk_price", "is_tmall": "grand"})
    folder = run_dir(spark, "detail_table_sync")
    target = write_table(rows, f"{folder}/{task.target}", mode=task.mode)
    counts = reconcile_counts(source, target, [task.count_by])
    write_table(counts, f"{folder}/{task.target}_counts", mode="overwrite")
    return target


def ordered_page(spark: SparkSession, data_dir: str, page: int = 6, size: int = 1000) -> DataFrame:
    """One page of the sales detail in record order."""
    rows = _sales(spark, data_dir).select("record_id", "shard", "itemid", "adddate", "price", "qty")
    out = page_of(rows, ["record_id"], page, size)
    return out.select("pos", "record_id", "shard", "itemid", "adddate", "price", "qty")


def period_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report period keys of every distinct sale day."""
    days = (_sales(spark, data_dir).select(F.to_date("adddate").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    keys = period_keys(F.col("day"))
    return days.select("day", *[v.alias(k) for k, v in keys.items()])


def empty_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-industry and channel sources that deliver no sales rows."""
    tree = read_table(spark, data_dir, "industry_tree")
    cmap = read_table(spark, data_dir, "category_map")
    channels = F.array(*[F.lit(v) for v in GRAND_CHANNELS.values()])
    expected = (tree.where(F.col("pid").isNotNull())
                .select(F.col("id").alias("industrysub_id"), F.col("name").alias("industrysub_name"),
                        F.explode(channels).alias("channel")))
    sales = (_sales(spark, data_dir).where(F.col("grand").isin(list(GRAND_CHANNELS)))
             .select(F.col("categoryid").alias("id"), "industry_id",
                     decode_labels("grand", GRAND_CHANNELS).alias("channel")))
    fed = sales.join(cmap.select("id", "industry_id", "sp_id").distinct(),
                     ["id", "industry_id"]).select(F.col("sp_id").alias("industrysub_id"), "channel")
    return empty_sources(expected, fed, ["industrysub_id", "channel"])


def consolidate_shards(shards: Mapping[str, DataFrame | None], expected=EXPECTED_SHARDS,
                       required=REQUIRED_SHARD_COLUMNS, path: str | None = None
                       ) -> tuple[DataFrame, DataFrame]:
    """Append every present shard table to one family table tagged with shard and industry.

    ``shards`` maps expected shard names to their tables (None if absent); a
    shard missing a required column is skipped. With ``path`` the family table
    is written there and read back. Returns the family table and the load
    report: status, source rows, target rows and match per expected shard.
    """
    names = dict(expected)
    family, status = union_family({n: shards.get(n) for n in names}, shard_tags(names), required)
    spark = next(df for df in shards.values() if df is not None).sparkSession
    if family is not None and path is not None:
        family = write_table(family, path, partition_by=["industry_id"], mode="overwrite")
    counts = None
    for name, df in shards.items():
        if df is None or status.get(name) != "loaded":
            continue
        c = df.groupBy().agg(F.count(F.lit(1)).alias("source_rows")).select(
            F.lit(name).alias("shard"), "source_rows")
        counts = c if counts is None else counts.unionByName(c)
    report = spark.createDataFrame([(n, i, status.get(n, "absent")) for n, i in names.items()],
                                   "shard string, industry_id int, status string")
    if counts is not None:
        report = report.join(counts, "shard", "left")
    else:
        report = report.withColumn("source_rows", F.lit(None).cast("long"))
    if family is not None:
        loaded = family.groupBy("shard").agg(F.count(F.lit(1)).alias("target_rows"))
        report = report.join(loaded, "shard", "left")
    else:
        report = report.withColumn("target_rows", F.lit(None).cast("long"))
    report = report.select("shard", F.col("industry_id").cast("int"), "status",
                           F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
                           F.coalesce("target_rows", F.lit(0)).cast("long").alias("target_rows"))
    return family, report.withColumn("match", F.col("source_rows") == F.col("target_rows"))


def industry_counts(source: DataFrame, target: DataFrame, folder: str,
                    expected=EXPECTED_SHARDS) -> DataFrame:
    """Per industry: expected and missing shards, summed shard rows against target rows.

    ``source`` holds the rows of all shard tables, tagged with ``shard``, and is
    counted in one pass. The missing shards and the numbers of matching and
    mismatching industries are written to ``folder`` as ``missing_shards`` and
    ``status_totals``.
    """
    names = source.sparkSession.createDataFrame(list(expected), "shard string, industry_id int")
    counts = source.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    report = reconcile_shards(counts, target, names, "industry_id").select(
        F.col("industry_id").cast("int"), "shards_expected", "shards_missing",
        "source_rows", "target_rows", "status")
    report = write_table(report, f"{folder}/industries", mode="overwrite")
    write_table(names.join(counts, "shard", "left_anti"), f"{folder}/missing_shards", mode="overwrite")
    write_table(report.groupBy("status").agg(F.count(F.lit(1)).alias("industries")),
                f"{folder}/status_totals", mode="overwrite")
    return report


def copy_reconciliation_report(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per sale month: counts and exact price x quantity sums of two copies, with pass flags."""
    def monthly(df: DataFrame) -> DataFrame:
        return df.select(F.date_format("adddate", "yyyyMM").alias("ym"), "price", "qty")

    return reconcile_amounts(monthly(left), monthly(right), "ym", F.col("price") * F.col("qty"))


def shard_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts per shard on a source and a target copy, with difference and match."""
    return reconcile_counts(source, target, ["shard"])


PAGED_COPY_LEDGER_SQL = """
WITH k AS (SELECT record_id, (row_number() OVER (ORDER BY record_id) - 1) // 5000 + 1 AS page
           FROM (SELECT DISTINCT record_id FROM sale_records WHERE length(itemid) < 43)),
p AS (SELECT page, max(record_id) AS last_key, count(DISTINCT record_id) AS keys, count(*) AS rows,
             sum(coalesce(price, 0) * coalesce(qty, 0)) AS amount
      FROM sale_records JOIN k USING (record_id) WHERE length(itemid) < 43 GROUP BY page)
SELECT CAST(page AS INTEGER) AS page, lag(last_key) OVER (ORDER BY page) AS after_key, last_key, keys, rows,
       CAST(amount AS DECIMAL(38,4)) AS amount FROM p
"""


def _last_whole_run(target: DataFrame, size: int, key: str) -> Row | None:
    """The last run up to which every run of pages is whole, with its greatest key."""
    runs = target.groupBy("run").agg(F.countDistinct(key).alias("keys"), F.max(key).alias("last_key"))
    gap = F.col("run") - F.row_number().over(Window.orderBy("run")) + 1
    whole = runs.where(F.col("keys") == size * PAGES_IN_RUN).withColumn("gap", gap).where("gap = 0")
    return whole.orderBy(F.desc("run")).first()


def copy_pages(rows: DataFrame, path: str, size: int, key: str = "record_id") -> DataFrame:
    """Copy ``rows`` to ``path`` in pages of ``size`` distinct keys and return the target.

    Pages are written in runs of up to 100, one folder a run, which is replaced as a
    whole. A copy that was stopped goes on after the last whole run it finds in the
    target, so no page is lost or repeated; only keys beyond that run are read again.
    """
    spark, schema = rows.sparkSession, StructType([*rows.schema, *PAGE_COLUMNS])
    done = _last_whole_run(read_or_empty(spark, path, schema), size, key)
    left, before = (rows, 0) if done is None else (rows.where(F.col(key) > done["last_key"]), done["run"] + 1)
    numbered = number_rows(left.select(key).distinct(), [key], "n")
    page = (F.expr(f"(n - 1) div {size}") + 1 + before * PAGES_IN_RUN).cast("int")
    paged = left.join(numbered.select(key, page.alias("page")), key).select(*rows.columns, "page")
    placed = paged.withColumn("run", F.expr(f"(page - 1) div {PAGES_IN_RUN}").cast("int"))
    replace_partitions(placed.hint("rebalance", "run"), path, ["run"])
    return spark.read.schema(schema).parquet(path)


def page_ledger(copied: DataFrame, key: str = "record_id") -> DataFrame:
    """Control totals of each page: keys, rows and exact amount, with the key it starts after."""
    amount = F.coalesce("price", F.lit(0)) * F.coalesce("qty", F.lit(0))
    pages = copied.groupBy("page").agg(
        F.max(key).alias("last_key"), F.countDistinct(key).alias("keys"), F.count(F.lit(1)).alias("rows"),
        F.sum(amount).cast("decimal(38,4)").alias("amount"))
    before = pages.select((F.col("page") + 1).alias("page"), F.col("last_key").alias("after_key"))
    return pages.join(before, "page", "left").select("page", "after_key", "last_key", "keys", "rows", "amount")


def paged_copy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the sales detail with short item ids in pages of 5,000 keys and account for each."""
    rows = read_table(spark, data_dir, "sale_records").where(F.length("itemid") < 43)
    return page_ledger(copy_pages(rows, f"{run_dir(spark, 'paged_copy')}/records", 5_000))


FILTERED_DETAIL_COPY_SQL = """
SELECT * FROM sale_records
WHERE adddate >= TIMESTAMP '2023-11-01' AND adddate < TIMESTAMP '2024-03-01'
  AND length(itemid) < 43 AND (grand = 'true' OR shop LIKE '%Store%') AND NOT price > 500
"""


def filtered_detail_copy(spark: SparkSession, data_dir: str, months: tuple[str, str] = ("202311", "202402"),
                         condition: str = "length(itemid) < 43 and (grand = 'true' or shop like '%Store%') "
                                          "and not price > :most",
                         values: Mapping[str, object] | None = None) -> DataFrame:
    """Copy the sales detail of a range of months that meets a user's condition into a table.

    ``values`` are those of the condition's parameters.
    """
    chosen = filter_rows(_sales(spark, data_dir).where(month_range("adddate", *months)), condition,
                         {"most": 500} if values is None else values)
    return write_table(chosen, f"{run_dir(spark, 'filtered_detail_copy')}/records")
