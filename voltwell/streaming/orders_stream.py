"""Live reports over the raw order export read as a stream.

Rows arrive in file order, and an order may come back later (a copy, or a re-export with a later ``created_at``).  A
stateful aggregation keeps the row that counts of each order, by the same rule as the batch clean, and the orders that
a micro-batch changed go to a change log.  That log is the current order table, and the reports are the batch ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell import session
from voltwell.operators import loadgrid, reports
from voltwell.operators.orders import latest_per_id, parse_orders, reject_reason
from voltwell.streaming.changelog import latest_rows, run_folder, state_on_disk, tasks_for, write_batch

#: What the reports need of an order.
ORDER_SCHEMA = ("id long, pile_id long, status string, created_at timestamp, started_at timestamp, ended_at timestamp, "
                "energy_kwh decimal(18,3), amount decimal(18,2), occupancy_fee decimal(18,2)")
ORDER_COLUMNS = [c.split(" ")[0] for c in ORDER_SCHEMA.split(", ")]


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of the folder read as a file stream; each batch takes all new files unless ``files_per_batch`` is set.

    A table may be one Parquet file or a folder of part files; both are
    matched by the same glob so new part files are picked up as they land.
    """
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{name}.parquet*")


def follow_orders(spark: SparkSession, raw: DataFrame, work: str, tasks: int | None = None) -> DataFrame:
    """Read the stream of raw order rows to its end and return the current orders, each step shared by ``tasks``."""
    valid = parse_orders(raw).filter(reject_reason().isNull()).select(*ORDER_COLUMNS, "fingerprint")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ORDER_COLUMNS), f"{work}/orders", batch_id, "id", ORDER_SCHEMA)

    with state_on_disk(spark, tasks):
        (latest_per_id(valid).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    return latest_rows(spark, f"{work}/orders", "id", ORDER_SCHEMA, tasks)


def stream_live_dashboard(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Order status counts, energy and revenue kept current from the raw export stream."""
    session.prepare(spark)
    raw = table_stream(spark, folder, "charge_orders", files_per_batch)
    tasks = tasks_for(spark, f"{folder}/charge_orders.parquet*")
    return reports.order_status_summary(follow_orders(spark, raw, run_folder(spark, "live_dashboard", work), tasks))


def stream_hourly_load(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Hourly energy and pile-hours per station, maintained from the raw export stream.

    Charges that have not ended count up to the latest ``created_at`` read.
    """
    session.prepare(spark)
    raw = table_stream(spark, folder, "charge_orders", files_per_batch)
    tasks = tasks_for(spark, f"{folder}/charge_orders.parquet*")
    current = follow_orders(spark, raw, run_folder(spark, "hourly_load", work), tasks)
    now = current.agg(F.max("created_at")).first()[0]
    charges = loadgrid.order_intervals(current, spark.read.parquet(f"{folder}/piles.parquet"), F.lit(now).cast("timestamp"))
    cells = loadgrid.interval_hours(charges).filter((F.col("energy_kwh") != 0) | (F.col("pile_hours") != 0))
    return cells.select("station_id", F.timestamp_seconds("h").alias("hour"), "energy_kwh", "pile_hours")
