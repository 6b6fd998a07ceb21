"""Filters given by a user: SQL conditions as text, and ranges of months."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH = re.compile(r"([0-9]{4})(0[1-9]|1[0-2])")


def month_range(column: str, first: str, last: str) -> Column:
    """Whether a time lies in the months ``first`` to ``last`` (yyyyMM), both included.

    The condition is a half-open range on the column itself, which Spark pushes down to the
    files. Malformed or reversed months raise ValueError.
    """
    months = []
    for text in (first, last):
        found = MONTH.fullmatch(text)
        if not found:
            raise ValueError(f"not a month: {text!r}")
        months.append(date(int(found[1]), int(found[2]), 1))
    since, until = months
    if since > until:
        raise ValueError(f"{first} comes after {last}")
    end = date(until.year + until.month // 12, until.month % 12 + 1, 1)
    day = lambda value: F.lit(value.isoformat()).cast("timestamp_ntz")
    return (F.col(column) >= day(since)) & (F.col(column) < day(end))


def filter_rows(df: DataFrame, condition: str, values: Mapping[str, object] | None = None) -> DataFrame:
    """The rows of ``df`` for which a condition in SQL is true; unknown ones are left out.

    ``values`` fills parameters such as ``:shop``, so that a value never becomes part of the
    SQL. Text that isn't one condition, and columns that ``df`` lacks, raise ValueError.
    """
    try:
        if not values:
            return df.where(condition)
        _one_condition(df, condition)
        return df.sparkSession.sql(f"SELECT * FROM {{rows}} WHERE ({condition}\n)", args=dict(values), rows=df)
    except ParseException as wrong:
        raise ValueError(f"not a condition: {condition!r}") from wrong
    except AnalysisException as wrong:
        if (wrong.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise ValueError(f"unknown column {wrong.getMessageParameters()['objectName']} in {condition!r}") from wrong
        raise


def _one_condition(df: DataFrame, condition: str) -> None:
    """Have Spark parse a condition by itself; only its parameters may still be open."""
    try:
        df.where(condition)
    except AnalysisException as wrong:
        if wrong.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
