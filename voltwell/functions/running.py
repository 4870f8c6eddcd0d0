"""Running totals and gap filling per key that do not bring all rows of a key into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, key: str, block: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` summed over the rows of the same ``key`` up to each row in ``order``.

    ``block`` cuts the rows of a key into stretches and must never fall along ``order``.  Each stretch is summed in a
    task of its own, starting from the total of the stretches before it, of which only one row each is gathered.  Null
    keys and blocks count as values; null blocks come first, as null sort keys do.
    """
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(F.col(key).alias("_key"), F.col(block).alias("_block")).agg(F.sum("_value").alias("_sum"))
    starts = starts.select("_key", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    here = Window.partitionBy(key, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(starts, F.col(key).eqNullSafe(F.col("_key")) & F.col(block).eqNullSafe(F.col("_block")))
    total = F.col("_start") + F.coalesce(F.sum("_value").over(here), F.lit(0))
    return joined.withColumn(name, total).drop("_value", "_key", "_block", "_start")


def filled(rows: DataFrame, key: str, time: str, values: list[str], block: Column, default: float | None = 0.0) -> DataFrame:
    """``rows`` with each null in ``values`` replaced by the last earlier value of its key, else the next later one, else
    ``default``.

    ``block`` cuts the times of a key into stretches and must never fall along ``time``.  Each stretch is filled in a
    task of its own; what crosses its borders comes from one row per stretch.  Times are not repeated within a key.
    """
    # One column for both, in which nulls are equal, so that rows are shuffled and sorted by it once.
    rows = rows.withColumn("_place", F.struct(F.col(key).alias("key"), block.alias("at")))
    at = lambda v: F.when(F.col(v).isNotNull(), F.col(time))
    ends = rows.groupBy("_place").agg(*[f(v, at(v)).alias(f"{name}_{v}") for v in values for name, f in (("_first", F.min_by), ("_last", F.max_by))])
    order = Window.partitionBy("_place.key").orderBy("_place.at")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    # Where a stretch has no earlier value, the next later one in it is its first.
    ends = ends.select("_place", *[c for v in values for c in (
        F.last(f"_last_{v}", ignorenulls=True).over(before).alias(f"_before_{v}"),
        F.coalesce(f"_first_{v}", F.first(f"_first_{v}", ignorenulls=True).over(after)).alias(f"_after_{v}"))])
    here = Window.partitionBy("_place").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.select("*", *[F.last(v, ignorenulls=True).over(here).alias(f"_here_{v}") for v in values]).join(ends, "_place")
    fill = {v: F.coalesce(f"_here_{v}", f"_before_{v}", f"_after_{v}", F.lit(default)) for v in values}
    return joined.select(*[fill[c].alias(c) if c in fill else F.col(c) for c in rows.columns if c != "_place"])


def in_force(moments: DataFrame, changes: DataFrame, key: str, time: str, values: list[str], block: Column) -> DataFrame:
    """``moments`` with ``values``, each as last set in ``changes`` for the same ``key`` before the moment; else null.

    A null in ``changes`` leaves a value as it was.  ``block`` is as in ``filled``.  No time is in both tables for one key.
    """
    set_at = [F.when(F.col(v).isNotNull(), F.struct(F.col(time).alias("since"), F.col(v).alias("value"))).alias(v) for v in values]
    rows = moments.withColumn("_asked", F.lit(True)).unionByName(changes.select(key, time, *set_at), allowMissingColumns=True)
    known = filled(rows, key, time, values, block, None).filter("_asked")
    return known.select(*moments.columns, *[F.when(F.col(v)["since"] < F.col(time), F.col(v)["value"]).alias(v) for v in values])
