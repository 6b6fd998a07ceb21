"""Daily indicator series and factors computed from them.

Loaded rows are first reduced to one value per (indicator, day) with a hash
aggregate, so the series windows below run over at most one row per calendar
day and indicator, however many loads restated a value. Windows partition by
indicator; an indicator's partition is bounded by the calendar length, not by
the data volume.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import half_up
from emporia.operators.labels import latest_per_key

# Divisors smaller than this in size make a factor value missing.
DIVISOR_EPS = 1e-10


@dataclass(frozen=True)
class Factor:
    """A factor definition: a Spark SQL expression over input aliases.

    ``inputs`` maps each alias in ``expression`` to an indicator name (for
    same-day factors) or is empty for the ``cur``/``prev`` forms of period and
    year-on-year factors. ``divisors`` are SQL expressions whose absolute value
    must reach ``DIVISOR_EPS``, else the value is missing.
    """

    name: str
    expression: str
    inputs: Mapping[str, str] = field(default_factory=dict)
    divisors: Sequence[str] = ()

    def column(self) -> Column:
        value = F.expr(self.expression)
        if self.divisors:
            ok = F.lit(True)
            for d in self.divisors:
                ok = ok & (F.abs(F.expr(d)) >= DIVISOR_EPS)
            value = F.when(ok, value)
        return value


# The change of the current value against a base value.
CHANGE = Factor("change", "cur / prev - 1", divisors=["prev"])


def daily_values(values: DataFrame, key: str = "indicator", day: str = "ymd",
                 value: str = "value", loaded: str = "loaded_at") -> DataFrame:
    """One value per (indicator, day): the newest load wins, ties to the greater value, NULL lowest."""
    latest = latest_per_key(values.select(key, day, loaded, value), [key, day], [loaded, value],
                            payload=[])
    return latest.select(key, day, value)


def calendar_grid(keys: DataFrame, start: str, end: str, key: str = "indicator",
                  day: str = "ymd") -> DataFrame:
    """Every calendar day from ``start`` to ``end`` (inclusive) for each distinct key.

    Generated with ``explode(sequence(...))`` per key, not a cross join.
    """
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                      F.expr("INTERVAL 1 DAY"))
    return keys.select(key).distinct().select(key, F.explode(days).alias(day))


def densify(daily: DataFrame, start: str, end: str, key: str = "indicator", day: str = "ymd",
            value: str = "value") -> DataFrame:
    """Lay each indicator on the full daily calendar; ``observed`` marks days with a row."""
    grid = calendar_grid(daily, start, end, key, day)
    seen = daily.select(key, day, value, F.lit(True).alias("observed"))
    out = grid.join(seen, [key, day], "left")
    return out.select(key, day, value, F.coalesce("observed", F.lit(False)).alias("observed"))


def forward_fill(dense: DataFrame, key: str = "indicator", day: str = "ymd",
                 value: str = "value") -> DataFrame:
    """Carry the last non-NULL value forward without limit; leading gaps stay NULL.

    ``filled`` is true where the value came from an earlier day.
    """
    w = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last(F.col(value), ignorenulls=True).over(w)
    return dense.select(key, day, F.coalesce(F.col(value), carried).alias(value),
                        (F.col(value).isNull() & carried.isNotNull()).alias("filled"))


def filled_calendar(daily: DataFrame, start: str, end: str, key: str = "indicator",
                    day: str = "ymd", value: str = "value") -> DataFrame:
    """:func:`forward_fill` over the days from ``start`` to ``end``.

    Values from before ``start`` are carried into the calendar.
    """
    first = F.lit(start).cast("date")
    earlier = daily.where((F.col(day) < first) & F.col(value).isNotNull()).select(
        key, day, value, F.lit(True).alias("observed"))
    series = densify(daily, start, end, key, day, value).unionByName(earlier)
    return forward_fill(series, key, day, value).where(F.col(day) >= first)


def period_values(daily: DataFrame, start: str, end: str, lookback: int = 400, key: str = "indicator",
                  day: str = "ymd", value: str = "value") -> DataFrame:
    """Per indicator and calendar day: the day's value (``cur``) and the last valid value 1 to
    ``lookback`` days earlier (``prev``).

    ``prev`` is ``last(value, ignorenulls)`` over a range window on day numbers,
    computed over a calendar that starts ``lookback`` days early so earlier
    values are seen.
    """
    first = F.date_sub(F.lit(start).cast("date"), lookback)
    keys = daily.select(key).distinct()
    days = F.sequence(first, F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY"))
    grid = keys.select(key, F.explode(days).alias(day))
    series = grid.join(daily.select(key, day, value), [key, day], "left")
    dayno = F.datediff(F.col(day), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(key).orderBy(dayno).rangeBetween(-lookback, -1)
    prev = F.last(F.col(value), ignorenulls=True).over(w)
    framed = series.select(key, day, F.col(value).alias("cur"), prev.alias("prev"))
    return framed.where(F.col(day) >= F.lit(start).cast("date"))


def _factor_rows(values: DataFrame, factor: Factor, suffix: str, key: str, day: str) -> DataFrame:
    """``factor`` over ``cur`` and ``prev``, rounded half up to 6 places and named after its indicator."""
    return values.select(F.col(day).alias("ymd"), F.concat(F.col(key), F.lit(suffix)).alias("factor"),
                         half_up(factor.column()).alias("calculated_value"))


def period_factor(daily: DataFrame, start: str, end: str, lookback: int = 400,
                  factor: Factor = CHANGE, suffix: str = "_chg", key: str = "indicator",
                  day: str = "ymd", value: str = "value") -> DataFrame:
    """``factor`` over the values of :func:`period_values`, per indicator and calendar day."""
    return _factor_rows(period_values(daily, start, end, lookback, key, day, value), factor, suffix, key, day)


def yoy_values(daily: DataFrame, start: str, end: str, key: str = "indicator", day: str = "ymd",
               value: str = "value") -> DataFrame:
    """Per indicator and calendar day: the day's value (``cur``) and the value a year earlier
    (``prev``); if that is missing, the one of the first valid day of that month.

    ``add_months(d, -12)`` maps 29 February to 28 February. Both lookups are
    equi-joins on (indicator, date) and (indicator, month).
    """
    grid = calendar_grid(daily, start, end, key, day)
    vals = daily.select(key, day, value)
    first_valid = (vals.where(F.col(value).isNotNull())
                   .groupBy(key, F.trunc(day, "month").alias("_month"))
                   .agg(F.min_by(value, day).alias("_first")))
    cur = vals.select(key, day, F.col(value).alias("cur"))
    base = vals.select(key, F.col(day).alias("_base_day"), F.col(value).alias("_exact"))
    out = (grid.withColumn("_base_day", F.add_months(F.col(day), -12))
           .withColumn("_month", F.trunc("_base_day", "month"))
           .join(cur, [key, day], "left")
           .join(base, [key, "_base_day"], "left")
           .join(first_valid, [key, "_month"], "left"))
    return out.select(day, key, "cur", F.coalesce("_exact", "_first").alias("prev"))


def yoy_factor(daily: DataFrame, start: str, end: str, factor: Factor = CHANGE,
               suffix: str = "_yoy", key: str = "indicator", day: str = "ymd",
               value: str = "value") -> DataFrame:
    """``factor`` over the values of :func:`yoy_values`, per indicator and calendar day."""
    return _factor_rows(yoy_values(daily, start, end, key, day, value), factor, suffix, key, day)


def arithmetic_factors(daily: DataFrame, factors: Sequence[Factor], start: str, end: str,
                       key: str = "indicator", day: str = "ymd", value: str = "value"
                       ) -> DataFrame:
    """Same-day factors over several indicators, for every calendar day.

    The needed indicators are pivoted into one column per alias (an indicator
    absent from the data gives a NULL column), each factor is one expression,
    and the results are unpivoted to (ymd, factor, calculated_value).
    """
    needed = sorted({ind for f in factors for ind in f.inputs.values()})
    days = (daily.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                                         F.expr("INTERVAL 1 DAY"))).alias(day)))
    wide = (daily.where(F.col(key).isin(needed)).groupBy(day)
            .pivot(key, needed).agg(F.first(value)))
    frame = days.join(wide, day, "left")
    results = []
    for f in factors:
        bound = frame.select(day, *[F.col(f"`{ind}`").alias(alias) for alias, ind in f.inputs.items()])
        results.append(bound.select(F.col(day).alias("ymd"), F.lit(f.name).alias("factor"),
                                    half_up(f.column()).alias("calculated_value")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def melt_wide(wide: DataFrame, date_col: str, order_col: str, places: int = 10,
              key: str = "indicator", day: str = "ymd", value: str = "value") -> DataFrame:
    """Wide (date, one text column per indicator) rows to long (day, indicator, value) rows.

    Commas and quotes are removed before reading a number, values are rounded
    to ``places`` decimals, and for a repeated date the row with the greatest
    ``order_col`` (the line number) wins.
    """
    names = [c for c in wide.columns if c not in (date_col, order_col)]
    # Rows stay whole until the last one of each date is known: unpivot would plan every column by itself.
    quoted = ", ".join("`" + name.replace("`", "``") + "`" for name in names)
    cells = F.expr(f"array({quoted})").alias("_cells")
    latest = latest_per_key(wide.select(F.col(date_col).alias(day), order_col, cells), [day], [order_col])
    long = latest.select(day, F.posexplode("_cells").alias("_at", "_text"))
    text = F.regexp_replace(F.trim("_text"), "[,\"]", "")
    return long.select(day, F.from_json(F.lit(json.dumps(names)), "array<string>")[F.col("_at")].alias(key),
                       F.round(text.try_cast("double"), places).alias(value))
