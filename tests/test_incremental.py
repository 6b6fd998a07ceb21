"""The incremental copy after a stop in the middle of a batch."""

import pytest

from emporia.streaming import incremental


def test_a_batch_that_was_written_but_not_recorded_is_not_repeated(spark, tmp_path, monkeypatch):
    source, target, progress = (f"{tmp_path}/{name}" for name in ("source", "target", "progress"))
    rows = spark.createDataFrame([(k, f"v{k}") for k in (1, 2, 2, 3)], "id long, v string")
    rows.coalesce(1).write.parquet(source)
    plain = incremental.append_unseen

    def stops_after_writing(table):
        def run(batch, batch_id):
            plain(table)(batch, batch_id)
            raise RuntimeError("stopped before the progress is recorded")
        return run

    monkeypatch.setattr(incremental, "append_unseen", stops_after_writing)
    with pytest.raises(Exception, match="stopped before"):
        incremental.incremental_sync(spark, source, rows.schema, target, progress, "id")
    assert spark.read.parquet(target).count() == 3

    monkeypatch.setattr(incremental, "append_unseen", plain)
    more = spark.createDataFrame([(3, "v3"), (0, "v0"), (9, "v9")], rows.schema)
    more.coalesce(1).write.mode("append").parquet(source)
    copied = incremental.incremental_sync(spark, source, rows.schema, target, progress, "id")
    assert sorted(map(tuple, copied.collect())) == [(k, f"v{k}") for k in (0, 1, 2, 3, 9)]
