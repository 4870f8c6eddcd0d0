"""Global positions of sorted rows without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each partition's
row count is taken (one row per partition), and a partition's offset is the
sum of the counts before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwell.session import checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order)."""
    checkpoint_dir(df.sparkSession)
    # Range borders are drawn from a sample, so the partitions are stored once: counting and joining see the same ones.
    tagged = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")).checkpoint()
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # One row per partition: the window below is bounded by the partition count.
    offsets = per_part.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    return tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_before") + F.col("_mono") - F.col("_first") + 1).cast("int")
    ).drop("_part", "_mono", "_first", "_before")


def with_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Competition rank of ``value`` (ties share the smallest rank, the next rank skips).

    The rank of a row is the position of the first row with its value, so it
    is computed from a distributed sort and a grouped minimum rather than a
    window over the whole table.
    """
    key = F.col(value).desc() if descending else F.col(value).asc()
    positioned = with_position(df, [key], "_pos")
    first = positioned.groupBy(value).agg(F.min("_pos").alias(name))
    return positioned.join(first, value).drop("_pos")
