"""Item ids from item page links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_id(url: str | Column) -> Column:
    """Digits right after the first ``id=`` (which also covers ``goods_id=``); NULL if none."""
    col = _col(url)
    after = F.substr(col, F.instr(col, "id=") + 3)
    digits = F.regexp_extract(after, r"^([0-9]+)", 1)
    return F.when(F.instr(col, "id=") > 0, F.nullif(digits, F.lit("")))


def all_digits(url: str | Column) -> Column:
    """Every ASCII digit of the text in order, concatenated; NULL if there is none."""
    return F.nullif(F.regexp_replace(_col(url), r"[^0-9]", ""), F.lit(""))
