"""Writing results: tables, partition replacement, CSV exports, search-index files, upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "append") -> DataFrame:
    """Write ``df`` as a Parquet table (created if absent) and return the table read back.

    ``mode`` is a Spark save mode: ``append`` adds rows, ``overwrite`` replaces
    the table, ``errorifexists`` refuses an existing one.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df, path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read a table written from ``df`` with ``df``'s schema and column order.

    Giving the schema keeps partition columns such as ``pt_ym`` as text instead
    of letting Spark infer them as numbers.
    """
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Idempotent reload: replace exactly the partitions present in ``df``, keep all others.

    Uses dynamic partition overwrite, so a month not in ``df`` is never touched
    and running the same reload twice leaves the same table.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return read_back(df, path)


def csv_export(df: DataFrame, path: str, by: Sequence[str] = ()) -> str:
    """Export ``df`` as header CSV files; with ``by``, one folder per value of those columns.

    A quote inside a text is doubled, as most readers expect.
    """
    writer = df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").option("escape", '"')
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)
    return path


def index_export(docs: DataFrame, path: str, index_col: str = "index_name",
                 doc_cols: Sequence[str] | None = None) -> str:
    """Write search documents as newline-delimited JSON, one folder per index.

    Each row becomes one JSON document; rows are routed by ``index_col``. The
    indexes present in ``docs`` are replaced, other indexes are left as they are.
    """
    cols = list(doc_cols) if doc_cols is not None else [c for c in docs.columns if c != index_col]
    body = docs.select(F.col(index_col), F.to_json(F.struct(*cols)).alias("value"))
    (body.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(index_col).text(path))
    return path


def read_index(spark: SparkSession, path: str, index_col: str = "index_name") -> DataFrame:
    """Read an exported search-index folder back as ``(index_col, value)`` rows."""
    return (spark.read.option("basePath", path).text(path)
            .select(F.col(index_col).cast("string").alias(index_col), "value"))


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows with new keys and overwrite every other column of existing keys.

    The update side must hold one row per key. Target rows whose key is in
    ``rows`` are dropped by an anti join and ``rows`` is appended, so applying
    the same rows again changes nothing.
    """
    kept = target.join(rows.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(rows.select(*target.columns))
