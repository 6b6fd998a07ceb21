"""Growing tables with a unique key, laid out so that a batch only touches its own part."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from emporia.session import run_dir
from emporia.sources.sinks import read_back, replace_partitions, upsert, write_table
from emporia.sources.tables import read_or_empty, table_columns

BUCKETS = 64


class KeyedTable:
    """A Parquet table in folders by hash bucket of its key, holding each key once.

    The buckets a batch can meet follow from its keys, so all others are neither listed
    nor read, in whatever order keys arrive. The folder column is named after the number
    of buckets (``bucket_of_64``). An existing table keeps its own number; ``buckets`` is for
    a new one: about a bucket a gigabyte that the table is going to have.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        found = [m[1] for name in table_columns(spark, path) if (m := re.fullmatch(r"bucket_of_([0-9]+)", name))]
        self.buckets = int(found[0]) if found else buckets
        self.folder = f"bucket_of_{self.buckets}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The table, or only the given buckets of it."""
        whole = StructType([*self.schema, StructField(self.folder, IntegerType())])
        table = read_or_empty(self.spark, self.path, whole)
        return (table if buckets is None else table.where(F.col(self.folder).isin(buckets))).select(*self.schema.names)

    def append_missing(self, rows: DataFrame) -> None:
        """Append the rows whose key the table doesn't have yet, one row per key.

        Doing it again adds nothing. Of ``rows``, only bucket numbers reach the driver.
        """
        placed = rows.dropDuplicates([self.key]).withColumn(self.folder, self._bucket())
        touched = [r[0] for r in rows.select(self._bucket()).distinct().collect()]
        fresh = placed.join(self.read(touched).select(self.key), self.key, "left_anti")
        # Gathers each bucket's rows in as few files as their size asks for.
        fresh.hint("rebalance", self.folder).write.mode("append").partitionBy(self.folder).parquet(self.path)


def upsert_partitions(rows: DataFrame, path: str, keys: list[str], partition: str) -> DataFrame:
    """Upsert ``rows`` into the table at ``path``, rewriting only the partitions that hold their keys.

    The table is partitioned by the column ``partition`` and has the columns of ``rows``, which
    hold each key once. Keys are looked up in the key columns alone. A key may move to
    another partition; one left without rows keeps an empty file. New partitions are
    complete in the working folder before any old one is replaced, so a run that was
    stopped can be repeated. Returns the table.
    """
    spark = rows.sparkSession
    target = spark.read.schema(rows.schema).parquet(path).select(*rows.columns, "_metadata.file_path")
    changed = rows.select(*keys).distinct()
    file = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    held = target.join(changed, keys, "left_semi").groupBy(partition).agg(
        F.min(F.regexp_extract(file, r"(.*)/[^/]*\z", 1)).alias("folder"))
    folders = {r[partition]: r["folder"] for r in held.collect()}
    touched = {r[0] for r in rows.select(partition).distinct().collect()} | set(folders)
    affected = F.col(partition).isin([v for v in touched if v is not None])
    if None in touched:
        affected = affected | F.col(partition).isNull()
    old = target.where(F.coalesce(affected, F.lit(False))).select(*rows.columns)
    staged = write_table(upsert(old, rows, keys), run_dir(spark, "upsert"), partition_by=[partition])
    filled = {r[0] for r in staged.select(partition).distinct().collect()}
    replace_partitions(staged, path, [partition])
    nothing = spark.createDataFrame([], rows.drop(partition).schema)
    for value in set(folders) - filled:
        nothing.write.mode("overwrite").parquet(folders[value])
    return read_back(rows, path)
