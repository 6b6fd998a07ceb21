"""Reconciling copies of a dataset: counts, amounts, shard families, empty sources, load audits.

Each side is aggregated to one row per grouping key first (a map-side
combined hash aggregate), and only those small results are full-outer joined,
so comparing two 100 TB copies shuffles a few rows per key, not the copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reconcile_counts(left: DataFrame, right: DataFrame, by: Sequence[str | Column],
                     names: tuple[str, str] = ("source_cnt", "target_cnt"),
                     diff: str = "diff", match: str = "match") -> DataFrame:
    """Row counts per key on both sides (0 where absent), their difference and a match flag."""
    keys = [c if isinstance(c, str) else None for c in by]
    if any(k is None for k in keys):
        raise ValueError("pass grouping keys as column names; derive expressions first")
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias(names[0]))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias(names[1]))
    out = lc.join(rc, keys, "full_outer").select(
        *keys, F.coalesce(names[0], F.lit(0)).alias(names[0]),
        F.coalesce(names[1], F.lit(0)).alias(names[1]))
    out = out.withColumn(diff, F.col(names[0]) - F.col(names[1]))
    return out.withColumn(match, F.col(diff) == 0)


def reconcile_amounts(left: DataFrame, right: DataFrame, by: str, amount: Column,
                      places: int = 4) -> DataFrame:
    """Per key: counts and exact decimal sums of ``amount`` on both sides, and a pass flag.

    Sums skip NULL terms, a side without terms counts 0, and sums are rounded
    half up to ``places`` decimals. ``pass`` needs both differences to be 0.
    """
    dec = f"decimal(38,{places})"

    def side(df: DataFrame, p: str) -> DataFrame:
        return df.groupBy(by).agg(F.count(F.lit(1)).alias(f"{p}_cnt"),
                                  F.round(F.sum(amount), places).cast(dec).alias(f"{p}_val"))

    out = side(left, "left").join(side(right, "right"), by, "full_outer")
    zero = F.lit(0).cast(dec)
    out = out.select(by, F.coalesce("left_cnt", F.lit(0)).alias("left_cnt"),
                     F.coalesce("right_cnt", F.lit(0)).alias("right_cnt"),
                     F.coalesce("left_val", zero).alias("left_val"),
                     F.coalesce("right_val", zero).alias("right_val"))
    out = out.select(by, "left_cnt", "right_cnt",
                     (F.col("left_cnt") - F.col("right_cnt")).alias("cnt_diff"),
                     "left_val", "right_val",
                     (F.col("left_val") - F.col("right_val")).cast(dec).alias("val_diff"))
    return out.withColumn("pass", (F.col("cnt_diff") == 0) & (F.col("val_diff") == 0))


def reconcile_shards(source_counts: DataFrame, target: DataFrame, expected: DataFrame,
                     group: str, shard: str = "shard") -> DataFrame:
    """Compare shard families with a consolidated target, per group.

    ``source_counts`` holds ``(shard, rows)`` for the present source tables,
    ``expected`` holds ``(shard, group)`` for every shard that should exist,
    and ``target`` holds the consolidated rows with a ``group`` column. One row
    per group: shards expected and missing, source and target rows and status.
    """
    per_shard = expected.join(source_counts, shard, "left")
    src = per_shard.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("shards_expected"),
        F.count_if(F.col("rows").isNull()).cast("int").alias("shards_missing"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("source_rows"))
    tgt = target.groupBy(group).agg(F.count(F.lit(1)).alias("target_rows"))
    out = src.join(tgt, group, "left").withColumn(
        "target_rows", F.coalesce("target_rows", F.lit(0)).cast("long"))
    return out.withColumn("status", F.when(F.col("source_rows") == F.col("target_rows"),
                                           "match").otherwise("mismatch"))


def empty_sources(expected: DataFrame, delivered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Configured sources (rows of ``expected``) for which ``delivered`` has no row."""
    return expected.join(delivered.select(*keys).distinct(), list(keys), "left_anti")


def load_audit(parsed: DataFrame, loaded: DataFrame, unit: str,
               expected_units: DataFrame | None = None) -> DataFrame:
    """Per file or sheet: rows read, rows loaded and a status with its reason.

    Status is ``ok`` when every read row was loaded, ``empty`` when nothing was
    read, ``nothing loaded`` when rows were read but none loaded, else
    ``mismatch``. ``expected_units`` (one column ``unit``) adds units that
    produced no rows at all.
    """
    read = parsed.groupBy(unit).agg(F.count(F.lit(1)).alias("rows_read"))
    done = loaded.groupBy(unit).agg(F.count(F.lit(1)).alias("rows_loaded"))
    units = read.select(unit).unionByName(done.select(unit))
    if expected_units is not None:
        units = units.unionByName(expected_units.select(unit))
    out = (units.distinct().join(read, unit, "left").join(done, unit, "left")
           .select(unit, F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                   F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded")))
    status = (F.when(F.col("rows_read") == 0, "empty")
              .when(F.col("rows_loaded") == 0, "nothing loaded")
              .when(F.col("rows_read") == F.col("rows_loaded"), "ok")
              .otherwise("mismatch"))
    return out.withColumn("status", status)


def shard_names(industries: Sequence[int], years: Sequence[int],
                pattern: str = "dwd_b2c_{ii:02d}_{yyyy}") -> list[tuple[str, int]]:
    """Expected shard table names with their industry, e.g. ``dwd_b2c_01_2022``."""
    return [(pattern.format(ii=i, yyyy=y), i) for i in industries for y in years]


def shard_tags(names: Mapping[str, int]) -> dict[str, dict[str, object]]:
    """Lineage values per shard: its name and its industry."""
    return {n: {"shard": n, "industry_id": i} for n, i in names.items()}
