"""Free piles per station for the live map, kept current from the request log as a stream.

Which piles are held follows from the order states; where piles stand and whether they work follows from the admin changes,
of which the stream keeps every pile's own, so that late ones find their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell import session
from voltwell.operators.changes import merge_piles
from voltwell.operators.orders import ACTIVE_STATUSES
from voltwell.sources.event_log import parse_event_log
from voltwell.streaming.changelog import follow, latest_rows, run_folder, state_on_disk
from voltwell.streaming.order_state import run_order_state
from voltwell.streaming.orders_stream import table_stream

PILE_CHANGES = "pile_id long, events array<struct<seq:long,msg_id:string,type:string,at:timestamp,payload:string>>"


def current_piles(spark: SparkSession, raw_log: DataFrame, piles: DataFrame, work: str) -> DataFrame:
    """Read the log to its end and return the piles after all admin changes."""
    # Few lines are about piles, and only they are parsed; a line with a backslash may spell its type in another way.
    likely = F.contains("line", F.lit("admin.pile.")) | F.contains("line", F.lit("\\"))
    events = parse_event_log(raw_log.filter(likely)).filter(F.col("type").isin("admin.pile.update", "admin.pile.status") & F.col("pile_id").isNotNull())
    changed = events.groupBy("pile_id").agg(F.collect_set(F.struct("seq", "msg_id", "type", "at", "payload")).alias("events"))
    with state_on_disk(spark):
        follow(changed, work, "piles", "pile_id", PILE_CHANGES).awaitTermination()
    return merge_piles(piles, latest_rows(spark, f"{work}/piles", "pile_id", PILE_CHANGES).select("pile_id", F.inline("events")))


def pile_map(stations: DataFrame, piles: DataFrame, orders: DataFrame) -> DataFrame:
    """Per station: its piles, and how many are free, held by an open order, or out of service; a pile counts once in each."""
    held = orders.filter(F.col("status").isin(*ACTIVE_STATUSES)).select(F.col("pile_id").alias("id"), F.lit(True).alias("held")).distinct()
    t = piles.select("id", "station_id", "status").join(held, "id", "left").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("pile_count"), F.count_if((F.col("status") == "idle") & F.col("held").isNull()).alias("free_count"),
        F.count_if("held").alias("held_count"), F.count_if(F.col("status").isin("fault", "offline")).alias("out_count"))
    counts = ["pile_count", "free_count", "held_count", "out_count"]
    return stations.select(F.col("id").alias("station_id")).join(t, "station_id", "left").fillna(0, counts).select("station_id", *counts)


def stream_free_piles(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Free, held and broken piles of every station from the request log read as a stream."""
    session.prepare(spark)
    work, log = run_folder(spark, "free_piles", work), table_stream(spark, folder, "request_log", files_per_batch)
    piles = current_piles(spark, log, spark.read.parquet(f"{folder}/piles.parquet"), work)
    return pile_map(spark.read.parquet(f"{folder}/stations.parquet"), piles, run_order_state(spark, log, work))
