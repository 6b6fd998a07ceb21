"""Filling missing months by copying an earlier month's products, and sales measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def backfill_step(table: DataFrame, target: str, source: str, coefficient: float,
                  keys: Sequence[str], month_col: str = "pt_ym", qty_col: str = "monthqty",
                  tag_col: str = "ser_num", tag: str = "backfill") -> DataFrame:
    """The copies one plan step adds: source-month rows whose key has no target-month row.

    Copies move to the target month, their quantity is multiplied by
    ``coefficient`` and they are tagged. Repeated source rows are copied each
    time. Both month filters are plain equalities, so a month-partitioned
    table reads only the two partitions involved.
    """
    present = table.where(F.col(month_col) == target).select(*keys).distinct()
    copies = table.where(F.col(month_col) == source).join(present, list(keys), "left_anti")
    return (copies.withColumn(month_col, F.lit(target))
            .withColumn(qty_col, F.col(qty_col) * F.lit(float(coefficient)))
            .withColumn(tag_col, F.lit(tag))
            .select(*table.columns))


def backfill_months(table: DataFrame, plan: Sequence[tuple[str, str, float]],
                    keys: Sequence[str], **options) -> DataFrame:
    """Run plan steps ``(target, source, coefficient)`` in order, each seeing earlier copies.

    This lazy form chains unions; for long plans on large tables prefer
    appending each step's copies to a stored table (as the delivery backfill
    job does), which keeps every step's plan short.
    """
    out = table
    for target, source, coefficient in plan:
        out = out.unionByName(backfill_step(out, target, source, coefficient, keys, **options))
    return out


def sales_measures(df: DataFrame, price: str = "current_price", original: str = "original_price",
                   qty: str = "monthqty") -> DataFrame:
    """Standard measures of listings: both prices, and the value at each, also in thousands.

    ``sale_value`` and ``sale_value000`` are at the price asked, which may be a promotion;
    ``sale_value_original`` and ``sale_value_original000`` are at the original price. A value is
    null if its price is.
    """
    value, listed = F.col(price) * F.col(qty), F.col(original) * F.col(qty)
    return df.withColumns({"price": F.col(price), "price_original": F.col(original),
                           "sale_value": value, "sale_value000": value / 1000,
                           "sale_value_original": listed, "sale_value_original000": listed / 1000})
