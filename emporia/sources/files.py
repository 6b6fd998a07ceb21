"""Delimited text files: header CSV scans, line-ordered reads and repair of broken records."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporia.operators.feeds import safe_headers


def _layouts(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The distinct header lines below ``path``, split into names, each with its files."""
    lines = read_lines(spark, path).where(F.trim("value") != "")
    first = lines.groupBy("file").agg(F.min_by("value", F.struct("_block", "_pos")).alias("header"))
    found = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [(next(csv.reader([r["header"].lstrip("\ufeff")])), r["files"])
            for r in found.orderBy("files").collect()]


def csv_scan(spark: SparkSession, path: str, on_ragged: str = "pad", safe_names: bool = True,
             line_order: bool = False) -> DataFrame:
    """Read header CSV files as text: quotes, quoted newlines and byte-order marks.

    Columns are matched by name, so files may order them differently or lack some
    (NULL). A header is one line. ``on_ragged='pad'`` pads short rows with NULL and
    cuts long ones; ``'drop'`` drops them. Every column is a string; with
    ``safe_names`` the header names are made safe, else only repeated and blank ones
    get their position. Adds ``file`` with the source file path and, with
    ``line_order``, the columns of :func:`with_line_order`.
    """
    mode = {"pad": "PERMISSIVE", "drop": "DROPMALFORMED"}[on_ragged]
    layouts = _layouts(spark, path)
    parts = []
    for header, files in layouts:
        names = safe_headers(header) if safe_names else [
            n if n.strip() and header.count(n) == 1 else f"{n}_{i}" for i, n in enumerate(header, start=1)]
        schema = StructType([StructField(f"_f{i}", StringType()) for i in range(len(names))])
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("mode", mode).option("encoding", "UTF-8").schema(schema).csv(path))
        if len(layouts) > 1:
            df = df.where(F.col("_metadata.file_path").isin(files))
        if line_order:
            df = with_line_order(df)
        order = ["_block", "_pos"] if line_order else []
        parts.append(df.select(*schema.names, F.col("_metadata.file_path").alias("file"), *order)
                     .toDF(*names, "file", *order))
    if not parts:
        raise ValueError(f"no file with a header in {path}")
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path`` (column ``file``), those without rows included; none is opened."""
    return spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file"))


def with_line_order(df: DataFrame) -> DataFrame:
    """Add ``_block`` and ``_pos``, which order the rows of each file as they stand in it.

    A file split's rows keep their order inside a task, and splits are ordered
    by their start offset, so ``(file, _block, _pos)`` is the file's line order.
    """
    return df.select("*", F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_pos"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their file and an order key ``(file, _block, _pos)``."""
    lines = spark.read.text(path)
    return with_line_order(lines.select("value", F.col("_metadata.file_path").alias("file")))


def count_fields(line: str, sep: str = ",", quote: str = '"') -> int:
    """Fields of one CSV line, separators inside quotes not counted."""
    fields, quoted = 1, False
    for ch in line:
        if ch == quote:
            quoted = not quoted
        elif ch == sep and not quoted:
            fields += 1
    return fields


REPAIR_SCHEMA = ("file string, record_no long, first_line long, last_line long, "
                 "record string, status string")


def _repair_file(n_fields: int, skip_header: bool):
    def repair(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_block", "_pos"])
        out, buf, first, count, rec = [], None, 0, 0, 0
        lines = pdf["value"].tolist()
        start = 1 if skip_header else 0
        for i in range(start, len(lines)):
            line = lines[i] if lines[i] is not None else ""
            if buf is None:
                buf, first, count = line, i + 1, count_fields(line)
            else:
                glue = "" if buf.endswith(",") or line.startswith(",") else " "
                buf = buf + glue + line
                count = count_fields(buf)
            if count >= n_fields:
                rec += 1
                out.append((pdf["file"].iloc[0], rec, first, i + 1, buf,
                            "ok" if count == n_fields else "rejected"))
                buf = None
        if buf is not None:
            rec += 1
            out.append((pdf["file"].iloc[0], rec, first, len(lines), buf, "incomplete"))
        return pd.DataFrame(out, columns=["file", "record_no", "first_line", "last_line",
                                          "record", "status"])
    return repair


def csv_repair(lines: DataFrame, n_fields: int, skip_header: bool = True) -> DataFrame:
    """Rejoin records broken by unquoted newlines.

    Lines of each file are merged in order until the record has ``n_fields``
    fields: joined with a space unless a comma is at the seam. A record that
    overshoots is ``rejected``; a file ending mid-record gives ``incomplete``.
    The merge is sequential within a file, so it runs per file
    (``groupBy(file).applyInPandas``); files are processed in parallel.
    """
    return (lines.select("file", "value", "_block", "_pos")
            .groupBy("file").applyInPandas(_repair_file(n_fields, skip_header), REPAIR_SCHEMA))


def parse_records(records: DataFrame, columns: Sequence[str], record_col: str = "record"
                  ) -> DataFrame:
    """Split repaired CSV record text into string columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    parsed = F.from_csv(F.col(record_col), schema, {"escape": '"'})
    return records.select("*", parsed.alias("_r")).select(
        *[c for c in records.columns if c != record_col], "_r.*")


def document_scan(spark: SparkSession, path: str) -> DataFrame:
    """Exported document files with one JSON document a line: (file, doc, broken).

    ``doc`` is a VARIANT, so documents may have any fields. A line that is no complete
    document has none, and its text is in ``broken``; the lines around it aren't affected.
    Blank lines are skipped.
    """
    broken = spark.conf.get("spark.sql.columnNameOfCorruptRecord")
    rows = spark.read.schema(f"doc variant, `{broken}` string").option("singleVariantColumn", "doc").json(path)
    return rows.select(F.col("_metadata.file_path").alias("file"), "doc", F.col(f"`{broken}`").alias("broken"))
