"""Reading the warehouse tables: whole tables, chosen partitions, dated families."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the warehouse folder."""
    return spark.read.parquet(table_path(data_dir, name))


# What Spark reports for a table that hasn't been written yet.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns of the Parquet table at ``path``, none if there is no table yet."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as missing:
        if missing.getCondition() in NO_TABLE:
            return []
        raise


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, without rows if there is no table yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in NO_TABLE:
            return spark.createDataFrame([], schema)
        raise


def partition_scan(df: DataFrame, months: tuple[str, str] | Iterable[str] | None = None,
                   channels: Iterable[str] | None = None, month_col: str = "pt_ym",
                   channel_col: str = "pt_channel") -> DataFrame:
    """Keep chosen months and channels of a partitioned table.

    ``months`` is either an inclusive ``(first, last)`` pair of ``yyyyMM`` keys or
    a list of keys. The predicates are plain comparisons on the partition
    columns, so Spark prunes partition folders, or pushes them to the Parquet
    reader when the table is not partitioned.
    """
    out = df
    if months is not None:
        if isinstance(months, tuple) and len(months) == 2:
            first, last = months
            out = out.where((F.col(month_col) >= first) & (F.col(month_col) <= last))
        else:
            out = out.where(F.col(month_col).isin(list(months)))
    if channels is not None:
        out = out.where(F.col(channel_col).isin(list(channels)))
    return out
