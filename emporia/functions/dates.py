"""Period keys and lenient date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year, month and day separated by '/' or '-', then optionally H:m:s with a fraction.
_LOOSE_DATE = (
    r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})"
    r"(?: ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:[.][0-9]+)?)?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c: str | Column) -> Column:
    """Parse ``yyyy/M/d`` or ``yyyy-M-d`` (padded or not) with optional ``H:m:s[.f]``.

    The result is a ``timestamp_ntz`` cut to whole seconds, midnight when no time
    is given, and NULL for any other text or an impossible date.
    """
    text = F.trim(_col(c))

    def part(i: int) -> Column:
        return F.regexp_extract(text, _LOOSE_DATE, i)

    has_time = part(4) != ""
    hour = F.when(has_time, part(4).try_cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, part(5).try_cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, part(6).try_cast("int")).otherwise(F.lit(0))
    year, month, day = part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int")
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute,
                                     second.cast("decimal(16,6)"))
    valid = text.rlike(_LOOSE_DATE) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, stamp)


def unpadded_month(c: str | Column) -> Column:
    """``yyyy-M`` with the month unpadded, e.g. ``2024-3``."""
    col = _col(c)
    return F.concat_ws("-", F.year(col).cast("string"), F.month(col).cast("string"))


def quarter_key(c: str | Column) -> Column:
    """Quarter as ``yyyy0Q`` (2024 Q3 is ``202403``)."""
    col = _col(c)
    return F.concat(F.year(col).cast("string"), F.lit("0"), F.quarter(col).cast("string"))


def period_keys(c: str | Column) -> dict[str, Column]:
    """The period keys the reports use, for a date or timestamp column."""
    col = _col(c)
    return {
        "year": F.date_format(col, "yyyy"),
        "ym": F.date_format(col, "yyyyMM"),
        "ymd": F.date_format(col, "yyyyMMdd"),
        "ym_dash": unpadded_month(col),
        "yq": quarter_key(col),
    }


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to a zone-free timestamp in UTC, independent of the session zone."""
    col = _col(c).cast("long")
    return F.timestamp_add("MILLISECOND", col, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
