"""Streams equal their batch counterparts, also across a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from voltwell.streaming import changelog, orders_stream


def _split(spark, source: str, name: str, parts: int) -> tuple[str, list]:
    """Copy a table into ``parts`` files under a fresh folder, in row order."""
    folder = tempfile.mkdtemp(prefix="voltwell-stream-")
    df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    pdf = df.toPandas()
    chunks = [pdf.iloc[i::parts] for i in range(parts)] if name == "request_log" else \
        [pdf.iloc[len(pdf) * i // parts: len(pdf) * (i + 1) // parts] for i in range(parts)]
    return folder, [spark.createDataFrame(c, df.schema) for c in chunks]


def _land(folder: str, name: str, chunk, k: int) -> None:
    chunk.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_a_folded_log_keeps_the_last_row_of_each_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "COMPACT_EVERY", 3)
    log, schema, want = str(tmp_path), "k long, v string", {}
    assert changelog.latest_rows(spark, log, "k", schema).collect() == []
    for n in range(8):
        rows = {k: f"{k}-{n}" for k in (n, n + 1, 0)}
        want |= rows
        for _ in range(1 + (n in (2, 4))):  # some batches run twice
            changelog.write_batch(spark.createDataFrame(list(rows.items()), schema), log, n, "k", schema)
    found = changelog.latest_rows(spark, log, "k", schema)
    assert {r["k"]: r["v"] for r in found.collect()} == want and found.count() == len(want)
    assert spark.read.parquet(f"{log}/bases").agg(F.max("upto")).first()[0] == 5


def test_larger_tables_are_shared_by_more_tasks(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "TASK_BYTES", os.path.getsize(f"{small_dir}/charge_orders.parquet") // 11)
    orders_stream.stream_hourly_load(spark, small_dir, str(tmp_path))
    assert len([p for p in os.listdir(tmp_path / "checkpoint" / "state" / "0") if p.isdigit()]) >= 11
