"""Code-to-label decoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporia.functions.numbers import NUMBER_PATTERN

# Marketplace channel codes and their display names (Taobao, Tmall, JD, Douyin).
CHANNEL_NAMES = {"taobao": "淘宝", "tmall": "天猫", "jd": "京东", "douyin": "抖音"}

# Shop flag `grand`: 'true' marks a Tmall shop, 'false' a Taobao shop.
GRAND_CHANNELS = {"true": "天猫", "false": "淘宝"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_labels(c: str | Column, mapping: Mapping[str, str],
                  default: str | Column | None = None) -> Column:
    """Map a code to its label through a literal map; unknown codes give ``default``.

    ``default=None`` keeps unknown codes unchanged.
    """
    col = _col(c)
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    looked_up = F.try_element_at(F.create_map(*pairs), col)
    fallback = col if default is None else (default if isinstance(default, Column) else F.lit(default))
    return F.coalesce(looked_up, fallback)


def channel_name(c: str | Column) -> Column:
    """Channel code (``taobao``, ``tmall``, ``jd``, ``douyin``) to its display name."""
    return decode_labels(c, CHANNEL_NAMES)


def truthy(c: str | Column) -> Column:
    """``true`` for 'true', '1', 'yes' (trimmed, any case) or a non-zero number; else false."""
    text = F.lower(F.trim(_col(c)))
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.coalesce(
        text.isin("true", "1", "yes") | (number.isNotNull() & (number != 0)),
        F.lit(False),
    )
