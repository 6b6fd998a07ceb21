"""Intermediate tables in the shared folder, and small tables given as values."""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.session import run_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later stages read the files, so nothing is computed twice and a lost
    executor costs no earlier stage. Texts are long, so Python gets fewer rows at a time
    than Spark would send it. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path, rows = run_dir(spark, name), spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(int(rows), TEXTS_AT_ONCE))
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, rows)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each query as soon as it has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


class Packed:
    """A value that is compressed when sent, as each machine keeps a broadcast on disk."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        raw = pickle.dumps(self.value, protocol=5)
        return _unpack, (pa.compress(raw, codec="zstd", asbytes=True), len(raw))


def _unpack(data: bytes, size: int) -> Packed:
    return Packed(pickle.loads(pa.decompress(data, size, codec="zstd", asbytes=True)))


def value_table(spark: SparkSession, rows: Sequence[Sequence[object]], schema: str) -> DataFrame:
    """A DataFrame of a few given rows, built from a literal inside the plan."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    one = spark.range(1).select(F.from_json(F.lit(text), f"array<struct<{schema}>>").alias("rows"))
    return one.select(F.inline("rows"))
