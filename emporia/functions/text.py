"""Text normalisation: matching keys for brands and shops, cleaning of raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white-space character a key must lose: the ASCII blanks, the no-break
# space U+00A0 (which the regex class \s does not cover) and the other Unicode
# space separators.
_WHITE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def brand_key(c: str | Column) -> Column:
    """Brand matching key: lower case, every white-space character removed."""
    return F.regexp_replace(F.lower(_col(c)), _WHITE_SPACE, "")


def shop_key(c: str | Column) -> Column:
    """Shop matching key: lower case, full-width brackets turned into ASCII ones."""
    return F.translate(F.lower(_col(c)), "（）", "()")


def strip_controls(c: str | Column) -> Column:
    """Remove carriage returns, line feeds and tabs."""
    return F.regexp_replace(_col(c), r"[\r\n\t]", "")


def clean_text(c: str | Column, blank_to_null: bool = True) -> Column:
    """Strip CR, LF and tab, trim spaces and optionally turn an empty result into NULL."""
    cleaned = F.trim(strip_controls(c))
    return F.nullif(cleaned, F.lit("")) if blank_to_null else cleaned


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == "")
