"""What a stream knows of each key: a log of changes, folded into one row per key from time to time.

``foreachBatch`` may run a batch twice after a failure.  Each batch writes the rows of the keys it changed to a folder of
its own, with overwrite, so a replay takes the place of its own earlier output.  Every COMPACT_EVERY batches the log is
folded into a new base; readers take the last base and the changes after it, so what they read stays in proportion to the
number of keys.  Older folders are not read again and may be removed by the storage's own retention rule.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltwell import session

#: Batches between two bases.
COMPACT_EVERY = 20
#: Bytes of stored input for each task.  Streams and logs of one large file are not split further later on.
TASK_BYTES = 8 << 20
_BASES = "upto long, folder string"
_STATE = {"spark.sql.streaming.stateStore.providerClass":
          "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def run_folder(spark: SparkSession, name: str, work: str | None = None) -> str:
    """A folder for one stream's checkpoint and log; fresh unless ``work`` is given."""
    if work:
        return work
    return os.path.join(session.checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def tasks_for(spark: SparkSession, source: str) -> int:
    """How many tasks should share what the files in ``source`` hold, by their size; at least as many as the session has."""
    size = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).agg(F.sum("length")).first()[0]
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(size or 0) // TASK_BYTES))


@contextmanager
def state_on_disk(spark: SparkSession, tasks: int | None = None) -> Iterator[None]:
    """Streams that start here keep their state in files on the executors instead of in memory, dealt out to ``tasks``.

    A stream keeps the number of tasks it first started with.
    """
    settings = _STATE | ({"spark.sql.shuffle.partitions": str(tasks)} if tasks else {})
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_rows(spark: SparkSession, log: str, key: str, schema: str, tasks: int | None = None) -> DataFrame:
    """The last row of every key in the log, found by ``tasks``; ``schema`` names the columns, ``key`` first."""
    base = _read(spark, f"{log}/bases", _BASES).orderBy(F.desc("upto")).first()
    changes = _read(spark, f"{log}/changes", f"{schema}, batch_id long")
    if base:
        known = spark.read.schema(schema).parquet(base["folder"]).withColumn("batch_id", F.lit(base["upto"]))
        changes = changes.where(F.col("batch_id") > base["upto"]).unionByName(known)
    row = F.struct(*[c for c in changes.columns if c not in (key, "batch_id")])
    changes = changes.repartition(tasks, key) if tasks else changes
    return changes.groupBy(key).agg(F.max_by(row, "batch_id").alias("row")).select(key, "row.*")


def write_batch(df: DataFrame, log: str, batch_id: int, key: str, schema: str) -> None:
    """Add the changed rows of one micro-batch, each key once, and fold the log when it is time."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{log}/changes/batch_id={int(batch_id)}")
    if (batch_id + 1) % COMPACT_EVERY == 0:
        folder = f"{log}/folded/{uuid.uuid4().hex}"
        latest_rows(spark, log, key, schema).write.parquet(folder)
        spark.createDataFrame([(int(batch_id), folder)], _BASES).coalesce(1).write.mode("append").parquet(f"{log}/bases")


def follow(changed: DataFrame, work: str, name: str, key: str, schema: str, result: Callable[[DataFrame], DataFrame] = lambda df: df) -> StreamingQuery:
    """Start to write ``result`` of the keys that each micro-batch of an aggregation changed to the log ``<work>/<name>``."""
    sink = lambda batch, batch_id: write_batch(result(batch), f"{work}/{name}", batch_id, key, schema)
    return (changed.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint-{name}")
            .trigger(availableNow=True).start())
