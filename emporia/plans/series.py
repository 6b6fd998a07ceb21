"""Indicator series jobs: daily table, forward fill and the factor calculations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import series as S
from emporia.operators.formulas import run_definitions
from emporia.session import run_dir
from emporia.sources.sinks import write_table
from emporia.sources.tables import read_table

# The calendar the series are laid on.
CALENDAR_START, CALENDAR_END = "2022-01-01", "2024-12-31"

# Same-day factor definitions: Spark SQL over aliases bound to indicators.
ARITHMETIC_FACTORS = [
    S.Factor("spread", "(a - b) / b", {"a": "IND_00_0001", "b": "IND_00_0002"}, divisors=["b"]),
    S.Factor("blend", "(m + a) * 0.5", {"m": "MACRO_CORE", "a": "IND_00_0001"}),
]

_DAILY_SQL = """
dv AS (
  SELECT indicator, ymd, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, ymd
                                 ORDER BY loaded_at DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM indicator_values) WHERE rn = 1),
g AS (
  SELECT i.indicator, CAST(d.ymd AS DATE) AS ymd
  FROM (SELECT DISTINCT indicator FROM indicator_values) i
  CROSS JOIN (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31',
                                            INTERVAL 1 DAY)) AS ymd) d)
"""

INDICATOR_SERIES_BUILD_SQL = f"""
WITH {_DAILY_SQL}
SELECT g.indicator, g.ymd, dv.value, dv.ymd IS NOT NULL AS observed
FROM g LEFT JOIN dv ON dv.indicator = g.indicator AND dv.ymd = g.ymd
"""

INDICATOR_FORWARD_FILL_SQL = f"""
WITH {_DAILY_SQL}, s AS (
  SELECT g.indicator, g.ymd, dv.value AS v FROM g
  LEFT JOIN dv ON dv.indicator = g.indicator AND dv.ymd = g.ymd)
SELECT indicator, ymd, coalesce(v, last_value(v IGNORE NULLS) OVER w) AS value,
       v IS NULL AND last_value(v IGNORE NULLS) OVER w IS NOT NULL AS filled
FROM s
WINDOW w AS (PARTITION BY indicator ORDER BY ymd ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PERIOD_CHANGE_FACTOR_SQL = f"""
WITH {_DAILY_SQL}, s AS (
  SELECT g.indicator, g.ymd, cur.value AS cur,
         (SELECT arg_max(p.value, p.ymd) FROM dv p
          WHERE p.indicator = g.indicator AND p.value IS NOT NULL
            AND p.ymd BETWEEN g.ymd - INTERVAL 400 DAY AND g.ymd - INTERVAL 1 DAY) AS prev
  FROM g LEFT JOIN dv cur ON cur.indicator = g.indicator AND cur.ymd = g.ymd)
SELECT ymd, indicator || '_chg' AS factor,
       CASE WHEN abs(prev) >= 1e-10 THEN floor((cur / prev - 1) * 1e6 + 0.5) / 1e6 END
         AS calculated_value
FROM s
"""

YEAR_ON_YEAR_FACTOR_SQL = f"""
WITH {_DAILY_SQL}, s AS (
  SELECT g.indicator, g.ymd, cur.value AS cur,
         coalesce(b.value,
                  (SELECT arg_min(f.value, f.ymd) FROM dv f
                   WHERE f.indicator = g.indicator AND f.value IS NOT NULL
                     AND date_trunc('month', f.ymd)
                         = date_trunc('month', CAST(g.ymd - INTERVAL 1 YEAR AS DATE)))) AS prev
  FROM g
  LEFT JOIN dv cur ON cur.indicator = g.indicator AND cur.ymd = g.ymd
  LEFT JOIN dv b ON b.indicator = g.indicator AND b.ymd = CAST(g.ymd - INTERVAL 1 YEAR AS DATE))
SELECT ymd, indicator || '_yoy' AS factor,
       CASE WHEN abs(prev) >= 1e-10 THEN floor((cur / prev - 1) * 1e6 + 0.5) / 1e6 END
         AS calculated_value
FROM s
"""

ARITHMETIC_FACTOR_SQL = f"""
WITH {_DAILY_SQL}, d AS (
  SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY))
              AS DATE) AS ymd),
w AS (
  SELECT d.ymd,
         (SELECT value FROM dv WHERE dv.ymd = d.ymd AND indicator = 'IND_00_0001') AS a,
         (SELECT value FROM dv WHERE dv.ymd = d.ymd AND indicator = 'IND_00_0002') AS b,
         (SELECT value FROM dv WHERE dv.ymd = d.ymd AND indicator = 'MACRO_CORE') AS m
  FROM d)
SELECT ymd, 'spread' AS factor,
       CASE WHEN abs(b) >= 1e-10 THEN floor(((a - b) / b) * 1e6 + 0.5) / 1e6 END AS calculated_value
FROM w
UNION ALL
SELECT ymd, 'blend', floor(((m + a) * 0.5) * 1e6 + 0.5) / 1e6 FROM w
"""


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_values(read_table(spark, data_dir, "indicator_values"))


def indicator_series_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per indicator and calendar day (gaps marked), written as the long daily table."""
    dense = S.densify(_daily(spark, data_dir), CALENDAR_START, CALENDAR_END)
    folder = run_dir(spark, "indicator_series_build")
    return write_table(dense, f"{folder}/indicator_daily", mode="overwrite")


def indicator_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indicator's last valid value carried forward over the calendar, also from before it."""
    return S.filled_calendar(_daily(spark, data_dir), CALENDAR_START, CALENDAR_END)


def period_change_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change against the last valid value 1 to 400 days earlier, per indicator and day."""
    return S.period_factor(_daily(spark, data_dir), CALENDAR_START, CALENDAR_END)


def year_on_year_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change against the same date a year earlier (or that month's first valid day)."""
    return S.yoy_factor(_daily(spark, data_dir), CALENDAR_START, CALENDAR_END)


def arithmetic_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured same-day arithmetic factors for every calendar day."""
    return S.arithmetic_factors(_daily(spark, data_dir), ARITHMETIC_FACTORS,
                                CALENDAR_START, CALENDAR_END)


def factor_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured factor in one run (period change, year on year, arithmetic),
    written as (ymd, factor, calculated_value) rows."""
    daily = _daily(spark, data_dir)
    out = (S.period_factor(daily, CALENDAR_START, CALENDAR_END)
           .unionByName(S.yoy_factor(daily, CALENDAR_START, CALENDAR_END))
           .unionByName(S.arithmetic_factors(daily, ARITHMETIC_FACTORS, CALENDAR_START,
                                             CALENDAR_END)))
    folder = run_dir(spark, "factor_calculation")
    return write_table(out, f"{folder}/factor_values", mode="overwrite")


def factor_definition_run(spark: SparkSession, data_dir: str, definitions: DataFrame) -> DataFrame:
    """Run factor definitions (name, formula) over the daily indicators and write all values.

    Faulty definitions are reported by name and don't stop the others.
    """
    found = run_definitions(_daily(spark, data_dir), definitions, CALENDAR_START, CALENDAR_END)
    return write_table(found, f"{run_dir(spark, 'factor_definition_run')}/factor_values")
