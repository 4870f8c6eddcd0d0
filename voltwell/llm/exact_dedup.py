"""Exact deduplication of texts with a stateful stream, in DataFrame operations only.

Every document is reduced to its digest, id and the place of its content (file and row).  A stream folds these rows
into keyed state that lives in RocksDB on disk and never expires: per digest the smallest id with its place, and a
count.  Digests that were met before are hits, and the full texts behind them are compared byte by byte.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from voltwell.llm.shared import new_folder, stored

_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Space for logs is not taken in advance: with many partitions that alone would outweigh the state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _disk_state(spark: SparkSession):
    before = {k: spark.conf.get(k, None) for k in _STATE}
    for k, v in _STATE.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def normalised(text: Column) -> Column:
    """The text with every run of blanks, tabs and line ends as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _located(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of files, so that each row has a place that can be named."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        return stored(docs, "documents")


def fold_digests(keys: DataFrame) -> DataFrame:
    """``digest``, ``id``, ``file``, ``row`` -> per digest its first row (``first``) and ``group_size``."""
    spark = keys.sparkSession
    folder = new_folder(spark, "digests")
    keys.write.parquet(f"{folder}/keys")
    groups = (spark.readStream.schema(keys.schema).parquet(f"{folder}/keys").groupBy("digest")
              .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "file", "row")).alias("first"),
                   F.count("*").alias("group_size")))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/groups/batch={number}")

    spark.createDataFrame([], groups.schema).write.parquet(f"{folder}/groups/batch=-1")
    with _disk_state(spark):
        (groups.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
         .option("checkpointLocation", f"{folder}/state").start().awaitTermination())
    changes = spark.read.schema(StructType([*groups.schema, StructField("batch", IntegerType())])).parquet(f"{folder}/groups")
    # A digest is written again in every batch that meets it; the last one counts.
    latest = F.max_by(F.struct("first", "group_size"), "batch").alias("x")
    return changes.groupBy("digest").agg(latest).select("digest", "x.first", "x.group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``file``, ``row``.

    Of equal texts the row with the smallest id stays, whatever order they arrive in; if that row is repeated, its
    first place in the files stays, and a null id comes last.  A null text is an empty one.  Should two different
    texts ever share a digest, the job fails instead of dropping a document.
    """
    docs = _located(docs).select(
        F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("text"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    docs = docs.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    keys = stored(docs.drop("text"), "keys")
    groups = stored(fold_digests(keys), "groups")
    hits = groups.where("group_size > 1").select("digest")
    # All texts of a group are equal if its smallest and largest are; copies collapse before the shuffle.
    checked = (docs.join(hits, "digest", "left_semi").groupBy("digest")
               .agg((F.min("text") == F.max("text")).alias("equal")))
    first = F.col("first")
    checked_id = F.when(F.coalesce("equal", F.lit(True)), first["id"]).otherwise(
        F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest"))).cast("long"))
    return keys.join(groups.join(checked, "digest", "left"), "digest").select(
        F.col("id").alias("doc_id"), checked_id.alias("keep_id"), "group_size",
        ((F.col("file") == first["file"]) & (F.col("row") == first["row"])).alias("kept"),
        F.col("digest").alias("text_sha256"), "file", "row")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    docs = _located(docs)
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col("file").alias("kept_file"), F.col("row").alias("kept_row"))
    place = (docs["_metadata.file_path"] == kept["kept_file"]) & (docs["_metadata.row_index"] == kept["kept_row"])
    return docs.join(kept, place, "left_semi")
