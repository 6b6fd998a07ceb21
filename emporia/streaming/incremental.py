"""Restartable incremental copy of a growing table read as a stream.

The source folder receives new Parquet files as rows are loaded. A Structured
Streaming query reads them in arrival order and, in ``foreachBatch``, appends
only rows whose key the target does not hold yet. Progress is recorded in the
streaming checkpoint after each batch; a batch replayed after a failure finds
its keys already in the target and appends nothing, so a stop at any point
neither loses nor repeats records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporia.sources.keyed import BUCKETS, KeyedTable


def append_unseen(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: append the batch's rows with keys new to ``table``."""
    return lambda batch, batch_id: table.append_missing(batch)


def incremental_sync(spark: SparkSession, source_dir: str, schema: StructType, target: str,
                     checkpoint: str, key: str, files_per_batch: int | None = None,
                     buckets: int = BUCKETS) -> DataFrame:
    """Process every file that has arrived in ``source_dir`` since the last run, then stop.

    Run it again (after a stop, a failure or new files) with the same
    ``checkpoint`` and ``target`` to resume. Without ``files_per_batch`` all new files
    are one batch. Returns the target table, which is laid out as a :class:`KeyedTable`.
    """
    table = KeyedTable(spark, target, schema, key, buckets)
    stream = spark.readStream.schema(schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    query = (stream.parquet(source_dir).writeStream
             .foreachBatch(append_unseen(table))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table.read()
