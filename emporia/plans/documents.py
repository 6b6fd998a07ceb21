"""Nested-document jobs over dated document collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import documents as D
from emporia.operators.lineage import add_path_lineage
from emporia.session import run_dir
from emporia.sources.files import document_scan
from emporia.sources.sinks import write_table
from emporia.sources.tables import read_table

# Collections to load and where their documents go: the first substring found wins.
DOUYIN_ROUTES = [("video_goods", "dy_video_goods"), ("live", "dy_live"),
                 ("shop_rank", "dy_shop_rank"), ("goods", "dy_goods")]
LOAD_START, LOAD_END = "2022-01-01", "2024-12-31"

DATED_COLLECTION_SCAN_SQL = """
SELECT collection, doc FROM douyin_docs
WHERE regexp_matches(collection, '^dy_goods_[0-9]{8}')
  AND try_strptime(substr(collection, 10, 8), '%Y%m%d')
      BETWEEN TIMESTAMP '2023-03-01' AND TIMESTAMP '2023-06-30'
"""

HARVEST_ITEM_IDS_SQL = """
SELECT 'dy' AS tag, collection, trim(json_extract_string(doc, '$.itemid')) AS itemid
FROM douyin_docs
WHERE trim(json_extract_string(doc, '$.itemid')) <> ''
"""

DOCUMENT_FIELD_CENSUS_SQL = """
SELECT collection, field, count(*) AS docs
FROM (SELECT collection, unnest(json_keys(doc)) AS field FROM douyin_docs)
GROUP BY collection, field
"""


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "douyin_docs")


def dated_collection_scan(spark: SparkSession, data_dir: str, prefix: str = "dy_goods",
                          start: str = "2023-03-01", end: str = "2023-06-30") -> DataFrame:
    """Documents of the ``prefix_yyyyMMdd`` collections dated within [start, end]."""
    return D.dated_scan(_docs(spark, data_dir), prefix, start, end)


def harvest_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tag, collection, itemid) for every document with a non-empty item id."""
    return D.harvest_field(_docs(spark, data_dir), "itemid", "dy")


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level field names per collection with the number of documents carrying each."""
    return D.field_census(_docs(spark, data_dir))


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level field of every document as readable text."""
    return D.flatten_documents(_docs(spark, data_dir))


def document_columns(v: Column) -> dict[str, Column]:
    """The typed fields of a parsed document, as text."""
    tags = F.try_variant_get(v, "$.tags", "variant")
    return {"oid": D.object_id(v),
            "itemid": F.nullif(F.trim(F.try_variant_get(v, "$.itemid", "string")), F.lit("")),
            "title": F.try_variant_get(v, "$.title", "string"),
            "price": D.scalar_text(F.try_variant_get(v, "$.price", "variant")),
            "sales": F.try_variant_get(v, "$.sales", "bigint").cast("string"),
            "tags": F.when(F.schema_of_variant(tags).startswith("ARRAY"), D.array_text(tags))}


def load_documents(docs: DataFrame, start: str = LOAD_START, end: str = LOAD_END,
                   routes=DOUYIN_ROUTES) -> DataFrame:
    """Documents of collections dated within [start, end] as routed text records."""
    read = D.dated_scan(docs, None, start, end)
    v, coll = F.try_parse_json(F.col("doc")), F.col("collection")
    fields = {name: column.alias(name) for name, column in document_columns(v).items()}
    return read.select(D.route_by_name(coll, routes).alias("target"), "collection", fields.pop("oid"),
                       D.derive_partition(v, coll).alias("pt_ym"), *fields.values())


def load_document_files(spark: SparkSession, path: str, pattern: str = "{collection}/{part}") -> DataFrame:
    """Load exported document files into typed columns, and set broken lines aside.

    The collection comes from the file's path by ``pattern``. Broken lines are written to a
    quarantine table with their file, and a report counts the lines of each file that were
    read, loaded and set aside. Returns a row per line; a broken one has no fields.
    """
    folder = run_dir(spark, "document_files")
    lines = add_path_lineage(document_scan(spark, path), pattern, "file")
    fields = [column.alias(name) for name, column in document_columns(F.col("doc")).items()]
    rows = write_table(lines.select("file", "collection", F.col("broken").alias("line"), *fields), f"{folder}/lines")
    write_table(rows.where("line is not null").select("file", "line"), f"{folder}/quarantine")
    write_table(rows.groupBy("file").agg(F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("line").isNull()).alias("lines_loaded"),
                                         F.count("line").alias("lines_set_aside")), f"{folder}/file_report")
    return rows.select("collection", F.col("line").isNotNull().alias("broken"), "oid", "itemid", "title", "price", "sales", "tags")


def douyin_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dated document collections into routed tables partitioned by month.

    Documents without a month are set aside with the reason, each target table
    is written partitioned by ``pt_ym``, and the field names found per
    collection are reported next to the tables. Returns every document read.
    """
    docs = _docs(spark, data_dir)
    folder = run_dir(spark, "douyin_document_load")
    loaded = write_table(load_documents(docs), f"{folder}/staged", mode="overwrite")
    good = loaded.where(F.col("pt_ym").isNotNull())
    good.write.mode("overwrite").partitionBy("target", "pt_ym").parquet(f"{folder}/targets")
    (loaded.where(F.col("pt_ym").isNull())
     .withColumn("reason", F.lit("no date field and no date in the collection name"))
     .write.mode("overwrite").parquet(f"{folder}/set_aside"))
    D.field_census(D.dated_scan(docs, None, LOAD_START, LOAD_END)).write.mode("overwrite") \
        .parquet(f"{folder}/field_census")
    return loaded
