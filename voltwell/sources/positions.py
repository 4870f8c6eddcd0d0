"""Stable row positions for file-backed tables.

Parquet scans expose each row's file and its index within that file through
the hidden ``_metadata`` column.  Numbering rows from those two values needs
no global sort: only the per-file row counts (one row per file) are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_position(scan: DataFrame, name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1-based position of each row in file order (files by path).

    ``scan`` must be a plain Parquet read so that ``_metadata`` is available.
    """
    located = scan.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_row_index"))
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per input file: the window below is bounded by the file count.
    offsets = per_file.select(
        "_file",
        (F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    return (
        located.join(F.broadcast(offsets), "_file")
        .withColumn(name, (F.col("_before") + F.col("_row_index") + 1).cast("bigint"))
        .drop("_file", "_row_index", "_before")
    )
