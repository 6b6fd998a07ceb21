"""Factor definitions held as rows of (name, formula), run over the daily indicators in one plan.

A formula is arithmetic over indicator names. A name stands for the day's value, and can be
followed by a period in brackets: ``本期`` and ``上期`` are the day's value and the last one
before it, ``本月`` and ``上年同月`` the day's value and the one a year earlier.
"""

from __future__ import annotations

import ast
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import half_up, safe_divide
from emporia.operators.series import period_values, yoy_values

# The periods that belong together, with the value that each stands for.
PERIODS = ({"本期": "cur", "上期": "prev"}, {"本月": "cur", "上年同月": "base"})
TERM = re.compile(r"(?<![\w.])([^\W\d]\w*)\s*(?:\(\s*(" + "|".join(p for pair in PERIODS for p in pair) + r")\s*\))?")
# Signs that people write, and what they mean.
SIGNS = str.maketrans("（）–−×÷", "()--*/")
OPERATIONS = {ast.Add: lambda a, b: a + b, ast.Sub: lambda a, b: a - b, ast.Mult: lambda a, b: a * b, ast.Div: safe_divide}


@dataclass
class Formula:
    """A checked formula; ``inputs`` are the (indicator, value) pairs that it needs."""

    tree: ast.expr
    inputs: list[tuple[str, str]] = field(default_factory=list)

    def column(self, value_of) -> Column:
        """The formula's value, where ``value_of`` gives the column of an input."""
        def build(node: ast.expr) -> Column:
            if isinstance(node, ast.BinOp):
                return OPERATIONS[type(node.op)](build(node.left), build(node.right))
            if isinstance(node, ast.UnaryOp):
                return -build(node.operand) if isinstance(node.op, ast.USub) else build(node.operand)
            return value_of(*self.inputs[int(node.id[1:])]) if isinstance(node, ast.Name) else F.lit(float(node.value))

        return build(self.tree)


def read_formula(text: str | None) -> Formula:
    """Check a formula; ValueError says what is wrong with it."""
    inputs, periods = [], set()

    def term(found: re.Match) -> str:
        pair = next((p for p in PERIODS if found[2] in p), {})
        inputs.append((found[1], pair.get(found[2], "cur")))
        periods.add(found[2])
        return f" x{len(inputs) - 1} "

    try:
        tree = ast.parse(TERM.sub(term, (text or "").translate(SIGNS)).strip(), mode="eval").body
    except SyntaxError as wrong:
        raise ValueError(f"not a formula: {wrong.msg}") from wrong
    for node in ast.walk(tree):
        number = isinstance(node, ast.Constant) and type(node.value) in (int, float)
        known = isinstance(node, ast.BinOp) and type(node.op) in OPERATIONS
        signed = isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd))
        if not (number or known or signed or isinstance(node, (ast.Name, ast.operator, ast.unaryop, ast.expr_context))):
            raise ValueError("only + - * / and brackets can join indicators and numbers")
    if not inputs:
        raise ValueError("no indicator is named")
    for pair in PERIODS:
        missing = set(pair) - periods
        if len(missing) == 1:
            raise ValueError(f"{(set(pair) & periods).pop()} is used without {missing.pop()}")
    return Formula(tree, inputs)


def run_definitions(daily: DataFrame, definitions: DataFrame, start: str, end: str) -> DataFrame:
    """Every defined factor for each day from ``start`` to ``end``: (factor, ymd, calculated_value, faulty, reason).

    ``definitions`` has the columns name and formula and is small enough for the driver. All
    formulas share the same values of earlier periods, worked out once and only for the
    indicators they name. A value is rounded to 6 places, and null if an input is missing or
    a divisor is next to 0. A faulty definition gives one row with the reason and doesn't stop the others;
    so does a name that is defined more than once.
    """
    good, faulty = {}, []
    given = definitions.select("name", "formula").collect()
    times = Counter(row["name"] for row in given)
    for name, formula in given:
        try:
            if times[name] > 1:
                raise ValueError(f"defined {times[name]} times")
            good[name] = read_formula(formula)
        except ValueError as wrong:
            faulty.append((name, str(wrong)))
    spark = daily.sparkSession
    report = spark.createDataFrame(sorted(set(faulty), key=str), "factor string, reason string").select(
        "factor", F.lit(None).cast("date").alias("ymd"), F.lit(None).cast("double").alias("calculated_value"),
        F.lit(True).alias("faulty"), "reason")
    if not good:
        return report
    needed = {value: sorted({i for f in good.values() for i, v in f.inputs if v == value}) for value in ("cur", "prev", "base")}
    entry = lambda value, column: F.struct(F.concat("indicator", F.lit(f"/{value}")).alias("key"), F.col(column).alias("value"))
    only = lambda value: daily.where(F.col("indicator").isin(needed[value]))
    values = [only("cur").select("ymd", entry("cur", "value").alias("of"))]
    if needed["prev"]:
        values.append(period_values(only("prev"), start, end).select("ymd", entry("prev", "prev").alias("of")))
    if needed["base"]:
        values.append(yoy_values(only("base"), start, end).select("ymd", entry("base", "prev").alias("of")))
    known = values[0]
    for more in values[1:]:
        known = known.unionByName(more)
    known = known.groupBy("ymd").agg(F.map_from_entries(F.collect_list("of")).alias("known"))
    day = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY"))).alias("ymd")
    value_of = lambda indicator, value: F.try_element_at("known", F.lit(f"{indicator}/{value}"))
    factors = [F.struct(F.lit(name).alias("factor"), half_up(formula.column(value_of)).alias("calculated_value"))
               for name, formula in good.items()]
    found = (spark.range(1).select(day).join(known, "ymd", "left").select("ymd", F.explode(F.array(*factors)).alias("of"))
             .select("of.factor", "ymd", "of.calculated_value", F.lit(False).alias("faulty"), F.lit(None).cast("string").alias("reason")))
    return found.unionByName(report)
