"""Nested documents: parse once into VARIANT, then flatten, harvest, census and route.

Documents arrive as JSON text. ``try_parse_json`` turns each into a VARIANT
value in the JVM, and the top-level fields are exploded with the
``variant_explode`` table function, so every step stays in native Spark
expressions with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import epoch_ms_to_timestamp, lenient_date


def parse_documents(df: DataFrame, doc_col: str = "doc", out_col: str = "v") -> DataFrame:
    """Add the parsed document as a VARIANT column (NULL for malformed JSON)."""
    return df.withColumn(out_col, F.try_parse_json(F.col(doc_col)))


def top_level_fields(df: DataFrame, variant_col: str = "v") -> DataFrame:
    """One row per input row and top-level field: adds ``field`` and ``value`` (VARIANT)."""
    spark = df.sparkSession
    exploded = df.lateralJoin(spark.tvf.variant_explode(F.col(variant_col).outer()))
    return exploded.withColumnRenamed("key", "field").drop("pos")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def plain_number(v: Column) -> Column:
    """A number of any size and precision as decimal text without exponent or trailing zeros.

    The point is moved by the exponent inside the number's own digits.
    """
    text = v.cast("string")
    part = lambda k: F.regexp_extract(text, r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:E([-+]?[0-9]+))?\z", k)
    digits = F.concat(part(2), part(3))
    whole = F.length(part(2)) + F.coalesce(part(4).try_cast("int"), F.lit(0))
    before = F.when(whole > 0, F.rpad(F.left(digits, whole), whole, "0")).otherwise("0")
    after = F.when(whole > 0, F.substr(digits, whole + 1)).otherwise(
        F.concat(F.repeat(F.lit("0"), -whole), digits))
    fraction = F.regexp_replace(after, "0+$", "")
    number = F.concat(F.regexp_replace(before, "^0+(?=[0-9])", ""), F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""))
    return F.when(digits == "", text).otherwise(F.concat(F.when(number != "0", part(1)).otherwise(""), number))


def scalar_text(v: Column) -> Column:
    """A scalar VARIANT as text: strings as they are, numbers plainly, booleans as words."""
    t = _type(v)
    is_float = t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(t == "VOID", F.lit(None).cast("string")).when(is_float, plain_number(v)) \
        .otherwise(v.cast("string"))


def _is_date_object(v: Column) -> Column:
    t = _type(v)
    return t.startswith("OBJECT<`$date`: ") & ~t.contains(",")


def date_object_text(v: Column) -> Column:
    """``{"$date": ms}`` as the UTC time ``yyyy-MM-dd HH:mm:ss.SSS``."""
    ms = F.try_variant_get(v, '$["$date"]', "bigint")
    return F.date_format(epoch_ms_to_timestamp(ms), "yyyy-MM-dd HH:mm:ss.SSS")


def array_text(v: Column) -> Column:
    """An array of scalars as ``[a, b]`` with items as text; other arrays as JSON text."""
    items = F.try_variant_get(v, "$", "array<variant>")
    nested = F.exists(items, lambda x: _type(x).startswith("OBJECT") | _type(x).startswith("ARRAY"))
    joined = F.concat(F.lit("["), F.array_join(F.transform(items, scalar_text), ", ", "null"),
                      F.lit("]"))
    return F.when(nested, v.cast("string")).otherwise(joined)


def value_text(field: Column, v: Column) -> Column:
    """Any top-level value as readable text, by its JSON type."""
    t = _type(v)
    oid = F.try_variant_get(v, '$["$oid"]', "string")
    return (F.when(t == "VOID", F.lit(None).cast("string"))
            .when((field == "_id") & oid.isNotNull(), oid)
            .when(_is_date_object(v), date_object_text(v))
            .when(t.startswith("ARRAY"), array_text(v))
            .when(t.startswith("OBJECT"), v.cast("string"))
            .otherwise(scalar_text(v)))


def object_id(v: Column) -> Column:
    """The 24 hex characters of ``_id.$oid``."""
    return F.regexp_extract(F.try_variant_get(v, '$._id["$oid"]', "string"), "([0-9a-fA-F]{24})", 1)


def flatten_documents(docs: DataFrame, doc_col: str = "doc",
                      keep: Sequence[str] = ("collection",)) -> DataFrame:
    """Every top-level field of every document as text: ``keep`` columns, oid, field, value.

    Whole numbers too long for a VARIANT keep their digits: they are read from the document's text.
    """
    parsed = parse_documents(docs, doc_col)
    fields = top_level_fields(parsed.select(*keep, "v", F.col(doc_col).alias("_text")))
    path = F.concat(F.lit("$['"), F.col("field"), F.lit("']"))
    digits = F.when(_type(F.col("value")) == "DOUBLE", F.call_function("get_json_object", F.col("_text"), path))
    value = F.when(digits.rlike(r"^-?[0-9]+\z"), digits).otherwise(value_text(F.col("field"), F.col("value")))
    return fields.select(*keep, object_id(F.col("v")).alias("oid"), "field", value.alias("value"))


def harvest_field(docs: DataFrame, path: str, tag: str, doc_col: str = "doc",
                  out_col: str = "itemid", keep: Sequence[str] = ("collection",)) -> DataFrame:
    """Pull one dotted path as trimmed text, skipping absent, NULL and empty values.

    No de-duplication: every document with a value gives one row (tag, keep..., value).
    """
    v = F.try_parse_json(F.col(doc_col))
    value = F.trim(F.try_variant_get(v, "$." + path, "string"))
    out = docs.select(F.lit(tag).alias("tag"), *keep, value.alias(out_col))
    return out.where(F.col(out_col).isNotNull() & (F.col(out_col) != ""))


def field_census(docs: DataFrame, group: str = "collection", doc_col: str = "doc") -> DataFrame:
    """Per group and top-level field name, the number of documents carrying the field."""
    parsed = parse_documents(docs.select(group, doc_col), doc_col)
    fields = top_level_fields(parsed.select(group, "v"))
    return fields.groupBy(group, "field").agg(F.count(F.lit(1)).alias("docs"))


def collection_date(collection: Column, prefix: str | None = None) -> Column:
    """The date in a collection name: after ``prefix_`` if given, else the first 8 digits."""
    if prefix is None:
        digits = F.regexp_extract(collection, r"([0-9]{8})", 1)
    else:
        pattern = "^" + prefix.replace(".", r"\.") + r"_([0-9]{8})"
        digits = F.regexp_extract(collection, pattern, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def dated_scan(docs: DataFrame, prefix: str | None, start: str, end: str,
               name_col: str = "collection") -> DataFrame:
    """Rows of the collections named ``prefix_yyyyMMdd...`` whose date is within [start, end]."""
    day = collection_date(F.col(name_col), prefix)
    return docs.where(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def derive_partition(v: Column, collection: Column,
                     candidates: Sequence[tuple[str, str]] = (("tdate", "date_object"),
                                                             ("createdate", "text"),
                                                             ("create_time", "epoch_ms"))
                     ) -> Column:
    """``pt_ym`` (yyyyMM) from the first present date field, else the name's trailing 8 digits.

    Each candidate is ``(field, kind)`` with kind ``date_object`` (``{"$date": ms}``),
    ``text`` (a loose date text) or ``epoch_ms``. Times are read in UTC. NULL when
    nothing gives a date.
    """
    options = []
    for name, kind in candidates:
        if kind == "date_object":
            ms = F.try_variant_get(v, f'$.{name}["$date"]', "bigint")
            options.append(epoch_ms_to_timestamp(ms))
        elif kind == "epoch_ms":
            options.append(epoch_ms_to_timestamp(F.try_variant_get(v, f"$.{name}", "bigint")))
        else:
            options.append(lenient_date(F.try_variant_get(v, f"$.{name}", "string")))
    trailing = F.regexp_extract(collection, r"([0-9]{8})$", 1)
    options.append(F.when(trailing != "", F.try_to_date(trailing, "yyyyMMdd"))
                   .cast("timestamp_ntz"))
    return F.date_format(F.coalesce(*options), "yyyyMM")


def route_by_name(name: Column, routes: Sequence[tuple[str, str]], default: str = "unrouted"
                  ) -> Column:
    """The target of the first ``(substring, target)`` whose substring occurs in ``name``."""
    out = None
    for needle, target in routes:
        cond = F.instr(name, needle) > 0
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
