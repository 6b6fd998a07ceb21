"""Columns that say where rows come from, read from folder, file and sheet names."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a placeholder can be followed by: its type, and how the text becomes a value of it.
TYPES = {
    "text": ("[^/]*?", lambda text: text),
    "int": ("[0-9]+", lambda text: text.try_cast("int")),
    "month": ("[0-9]{6}", lambda text: F.when(F.try_to_date(text, "yyyyMM").isNotNull(), text)),
    "date": ("[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", lambda text: F.try_to_date(F.replace(text, F.lit("-")), "yyyyMMdd")),
}
PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)(?::([a-z]+))?\}")


def path_columns(pattern: str, path: str | Column = "path") -> dict[str, Column]:
    """Typed columns from the end of a path, by a pattern such as ``{ym:month}/{level_1}/{shop}.xlsx``.

    A placeholder takes text within one folder or file name; ``int``, ``month`` (yyyyMM kept as
    text) and ``date`` check and convert it. All else in the pattern stands for itself. All
    columns are null for a path that doesn't end like the pattern, and one is if its
    text is no such value. An unknown type raises ValueError.
    """
    names, parts, end = [], [], 0
    for found in PLACEHOLDER.finditer(pattern):
        name, kind = found[1], found[2] or "text"
        if kind not in TYPES:
            raise ValueError(f"unknown type {kind} of {name} in {pattern}")
        parts += [re.escape(pattern[end:found.start()]), f"({TYPES[kind][0]})"]
        names.append((name, kind))
        end = found.end()
    whole = "(?:^|/)" + "".join(parts) + re.escape(pattern[end:]) + r"\z"
    column = F.col(path) if isinstance(path, str) else path
    return {name: TYPES[kind][1](F.when(column.rlike(whole), F.regexp_extract(column, whole, k)))
            for k, (name, kind) in enumerate(names, 1)}


def add_path_lineage(df: DataFrame, pattern: str, path: str | Column | None = None) -> DataFrame:
    """``df`` with the columns of :func:`path_columns`; without ``path``, from the files it was read from."""
    if path is None:
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.select("*", *[column.alias(name) for name, column in path_columns(pattern, path).items()])
