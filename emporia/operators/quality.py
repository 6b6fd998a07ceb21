"""Field mapping, conforming to a target schema, and row checks with quarantine."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from emporia.functions import lenient_decimal, truthy
from emporia.sources.sinks import write_table


def header_key(name: str) -> str:
    """A header compared loosely: trimmed, lower case, one trailing ``(%)`` and spaces removed."""
    return re.sub(r"\s*\(%\)$", "", name.strip().lower())


def map_fields(df: DataFrame, fields: Sequence[str], defaults: Mapping[str, object] | None = None,
               aliases: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Select and rename source columns to ``fields`` by loose header matching.

    A source header matches a field when :func:`header_key` of both agree, or
    when it is one of the field's ``aliases``. A field nothing matches takes
    its default (``''`` unless given). Values are not changed.
    """
    defaults = dict(defaults or {})
    aliases = {k: [header_key(a) for a in v] for k, v in (aliases or {}).items()}
    by_key = {}
    for c in df.columns:
        by_key.setdefault(header_key(c), c)
    cols = []
    for field in fields:
        keys = [header_key(field)] + aliases.get(field, [])
        source = next((by_key[k] for k in keys if k in by_key), None)
        if source is not None:
            cols.append(F.col(f"`{source}`").alias(field))
        else:
            cols.append(F.lit(defaults.get(field, "")).alias(field))
    return df.select(*cols)


def default_for(data_type: DataType) -> Column:
    """The blank value of a type: '', 0, the epoch or false."""
    if isinstance(data_type, StringType):
        return F.lit("")
    if isinstance(data_type, BooleanType):
        return F.lit(False)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(data_type)
    if isinstance(data_type, DateType):
        return F.lit("1970-01-01").cast(data_type)
    return F.lit(0).cast(data_type)


def conform_value(col: Column, source_type: DataType | None, target: DataType) -> Column:
    """Cast one value to ``target`` without failing: bad values become NULL.

    Text to a number goes through a wide decimal, so ``'12.7'`` becomes 12 for
    an integer and is rounded half up for a decimal; text to boolean is true
    for 'true', '1', 'yes' or a non-zero number.
    """
    text = isinstance(source_type, StringType)
    if text and isinstance(target, BooleanType):
        return truthy(col)
    if text and isinstance(target, DecimalType):
        return lenient_decimal(col, target.precision, target.scale, default=None)
    if text and target.typeName() in ("integer", "long", "short", "byte"):
        return lenient_decimal(col, 38, 10, default=None).try_cast(target)
    return col.try_cast(target)


def conform(df: DataFrame, schema: StructType, sources: Mapping[str, str | Column] | None = None,
            fill_defaults: bool = True) -> DataFrame:
    """Cast ``df`` to ``schema`` field by field, adding absent fields.

    ``sources`` maps a target field to a source column name or expression
    (default: the column of the same name). With ``fill_defaults`` NULL and bad
    values become the type's blank value, as row-oriented targets without NULL
    expect; otherwise they stay NULL.
    """
    sources = dict(sources or {})
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = sources.get(field.name, field.name)
        if isinstance(src, Column):
            value = src.try_cast(field.dataType)
        elif src in types:
            value = conform_value(F.col(src), types[src], field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        if fill_defaults:
            value = F.coalesce(value, default_for(field.dataType))
        cols.append(value.alias(field.name))
    return df.select(*cols)


def check_reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reasons of the failing checks, in check order (empty array when all pass)."""
    flagged = F.array(*[F.when(failed, F.lit(reason)) for reason, failed in checks])
    return F.filter(flagged, lambda r: r.isNotNull())


def quarantine(df: DataFrame, checks: Sequence[tuple[str, Column]],
               reasons_col: str = "reasons") -> DataFrame:
    """Add every failing check's reason and a ``good`` flag to each row.

    Checks are ``(reason, failed)`` pairs; a NULL ``failed`` counts as passing.
    Split the result with ``good`` into the target and the quarantine table.
    """
    safe = [(r, F.coalesce(c, F.lit(False))) for r, c in checks]
    return (df.withColumn(reasons_col, check_reasons(safe))
            .withColumn("good", F.size(F.col(reasons_col)) == 0))


def write_units(units: DataFrame, path: str, reasons: Sequence[str] = ("total", "other")) -> tuple[DataFrame, DataFrame]:
    """Write all units of a load, those with a reason in ``dropped`` aside, and count them meanwhile.

    The table is partitioned by ``dropped``, so reading the loaded units skips the others. The
    counts are metrics that Spark observes while it writes; nothing is read again for them.
    Returns the stored units and one row with ``units_read``, ``units_loaded`` and a column
    ``dropped_...`` for each reason.
    """
    seen = Observation()
    counted = {"units_read": F.count(F.lit(1)), "units_loaded": F.count_if(F.col("dropped").isNull())} | {
        f"dropped_{reason}": F.count_if(F.col("dropped").eqNullSafe(reason)) for reason in reasons}
    stored = write_table(units.observe(seen, *[count.alias(name) for name, count in counted.items()]), path,
                         partition_by=["dropped"])
    schema = ", ".join(f"{name} long" for name in counted)
    return stored, units.sparkSession.createDataFrame([tuple(seen.get[name] for name in counted)], schema)
