"""File loads: typed CSV loads with per-file audit, broken-record repair, wide indicator files
and per-code OHLC files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporia.functions import lenient_date
from emporia.operators.feeds import clean_table
from emporia.operators.labels import latest_per_key
from emporia.operators.quality import conform
from emporia.operators.reconcile import load_audit
from emporia.operators.series import calendar_grid, melt_wide
from emporia.session import run_dir
from emporia.sources.files import csv_repair, csv_scan, list_files, parse_records, read_lines
from emporia.sources.sinks import write_table


def csv_file_load(spark: SparkSession, path: str, schema: StructType, job: str = "csv_file_load"
                  ) -> tuple[DataFrame, DataFrame]:
    """Load header CSV files into a typed table and audit each file.

    Values are read as text, cleaned of CR, LF and tab, trimmed, blanks turned
    into NULL, then cast to ``schema`` (bad values NULL). Header names are made
    safe. Returns the written target table and the per-file audit, which lists files
    without rows too.
    """
    raw = csv_scan(spark, path)
    with_file = StructType(schema.fields + [StructField("file", StringType())])
    typed = conform(clean_table(raw), with_file, fill_defaults=False)
    folder = run_dir(spark, job)
    staged = write_table(typed, f"{folder}/staged", mode="overwrite")
    target = write_table(staged.drop("file"), f"{folder}/target", mode="overwrite")
    audit = load_audit(raw, staged, "file", list_files(spark, path))
    write_table(audit, f"{folder}/audit", mode="overwrite")
    return target, audit


def repair_csv_files(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rejoin broken records of header CSV files and split the accepted ones into columns."""
    repaired = csv_repair(read_lines(spark, path), len(columns))
    return parse_records(repaired, columns)


def melt_indicator_files(spark: SparkSession, path: str, date_col: str, places: int = 10
                         ) -> DataFrame:
    """Wide indicator CSV files (a date column, one text column per indicator) to long rows.

    For a date given on several lines, the last line wins; files follow each other by name.
    """
    wide = csv_scan(spark, path, safe_names=False, line_order=True)
    wide = wide.withColumn(date_col, lenient_date(date_col).cast("date"))
    ordered = wide.withColumn("_line", F.struct("file", "_block", "_pos")).drop("file", "_block", "_pos")
    return melt_wide(ordered, date_col, "_line", places)


OHLC_FIELDS = ["open", "high", "low", "close", "pct_chg"]


def ohlc_series(spark: SparkSession, path: str, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Typed open, high, low, close and change per code and day from CSV files (one per code).

    The code comes from a ``code=`` folder in the path, else the file name. A repeated day keeps its last line.
    With ``start`` and ``end`` every calendar day is present (gaps NULL);
    otherwise only observed days.
    """
    raw = csv_scan(spark, path, safe_names=False, line_order=True)
    folder_code = F.nullif(F.regexp_extract(F.col("file"), r"code=([^/]+)/", 1), F.lit(""))
    code = F.coalesce(folder_code, F.regexp_extract(F.col("file"), r"([^/]+?)(\.csv)?$", 1))
    typed = raw.select(code.alias("code"), lenient_date("ymd").cast("date").alias("ymd"),
                       *[F.regexp_replace(F.trim(F.col(c)), ",", "").try_cast("double").alias(c)
                         for c in OHLC_FIELDS], "_block", "_pos")
    latest = latest_per_key(typed.where(F.col("ymd").isNotNull()), ["code", "ymd"],
                            ["_block", "_pos"], payload=OHLC_FIELDS)
    out = latest.select("code", "ymd", *OHLC_FIELDS)
    if start is None or end is None:
        return out
    grid = calendar_grid(out, start, end, key="code", day="ymd")
    return grid.join(out, ["code", "ymd"], "left")
