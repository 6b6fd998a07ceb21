"""Unions, distinct values and sequential row numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import ensure_checkpoint_dir

# Row position inside a partition occupies the low 33 bits of monotonically_increasing_id.
_POSITION_BITS = 33


def union_family(tables: Mapping[str, DataFrame | None], tags: Mapping[str, Mapping[str, object]],
                 required: Sequence[str] = ()) -> tuple[DataFrame | None, dict[str, str]]:
    """Consolidate sharded tables into one, tagged with lineage columns.

    ``tables`` maps a table name to its DataFrame (None when the table is
    absent); ``tags`` gives each name its lineage values. A table missing one
    of ``required`` columns is skipped. Returns the union and a status per
    name: ``loaded``, ``absent`` or ``missing columns: ...``.
    """
    status: dict[str, str] = {}
    parts = []
    for name, df in tables.items():
        if df is None:
            status[name] = "absent"
            continue
        missing = [c for c in required if c not in df.columns]
        if missing:
            status[name] = "missing columns: " + ", ".join(missing)
            continue
        tagged = df.select("*", *[F.lit(v).alias(k) for k, v in tags.get(name, {}).items()])
        parts.append(tagged)
        status[name] = "loaded"
    if not parts:
        return None, status
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts), status


def union_evolving(frames: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Append frames whose column sets differ, matching by name; absent columns are NULL.

    ``columns`` fixes the output column order (default: first appearance).
    """
    out = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), frames)
    return out.select(*columns) if columns is not None else out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order: Sequence[str | Column], out_col: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Number rows 1 to n without gaps in the total order ``order`` (ties numbered consecutively).

    No single-partition window: rows are range-partitioned and sorted, each
    partition numbers its rows locally, and a per-partition offset (one row
    per partition, summed over a tiny window) is added. Identical rows carry a
    scan-order tie-breaker, so a heavily repeated value is spread over several
    range partitions instead of landing in one task. The stamped rows are
    checkpointed so the counts and the numbers come from the same layout.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ordering = _order(order) + [F.col("_tie")]
    stamped = (keyed.repartitionByRange(n, *ordering).sortWithinPartitions(*ordering)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = stamped.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    numbered = stamped.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_off") + pos + 1).alias(out_col), *df.columns)
