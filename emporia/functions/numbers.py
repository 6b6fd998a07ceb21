"""Lenient number parsing and the rounding and division rules of the factor jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent, e.g. "-12", "3.", ".5", "1.2E5".
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_text(c: str | Column) -> Column:
    """Text trimmed of spaces with thousands separators removed."""
    return F.regexp_replace(F.trim(_col(c)), ",", "")


def lenient_number(c: str | Column, default: float | None = 0.0) -> Column:
    """Read text as a double: trim, drop commas, accept a signed decimal with exponent.

    Anything else (``''``, ``NULL``, ``abc``, ``--``) gives ``default``.
    """
    text = _number_text(c)
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))


def lenient_decimal(c: str | Column, precision: int = 12, scale: int = 2,
                    default: float | None = 0) -> Column:
    """Read text as ``decimal(precision, scale)``, rounding half up; bad text gives ``default``.

    The cast from text rounds once, so a long fraction can't be rounded up twice.
    """
    text = _number_text(c)
    rounded = F.when(text.rlike(NUMBER_PATTERN), text.try_cast(f"decimal({precision},{scale})"))
    if default is None:
        return rounded
    return F.coalesce(rounded, F.lit(default).cast(f"decimal({precision},{scale})"))


def strict_int(c: str | Column) -> Column:
    """Text that is only ASCII digits, as an int; anything else is NULL (' 2' and '7x' too)."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("int"))


def half_up(c: str | Column, places: int = 6) -> Column:
    """Round as ``floor(x * 10^places + 0.5) / 10^places`` (Java ``Math.round`` style).

    Spark's ``round`` rounds negative halves away from zero; this rounds them up.
    ``floor`` gives a 64-bit integer, so doubles that are whole anyway skip it.
    """
    scale = float(10 ** places)
    raised = _col(c) * scale + 0.5
    whole = F.when(F.abs(raised) < 2.0 ** 53, F.floor(raised).cast("double")).otherwise(raised - 0.5)
    return whole / scale


def safe_divide(num: Column, den: Column, eps: float = 1e-10) -> Column:
    """``num / den``, NULL when either side is NULL or ``|den| < eps``."""
    return F.when(F.abs(den) >= eps, num / den)
