"""Order lifecycle state kept current from the request log as a stream.

A stateful aggregation holds the few lifecycle events of each order.  The orders that a micro-batch touched are folded
again from their first event on, so late events find their place and repeated messages count once.  Whether a reservation
timed out depends on how far the log has come, so each state carries its deadline and the latest time among its messages;
the deadline is applied when the states are read.  Messages that change no order share one row without an order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell import session
from voltwell.operators.changes import ORDER_EVENTS, RESERVATION_TIMEOUT_MINUTES
from voltwell.sources.event_log import parse_event_log
from voltwell.streaming.changelog import follow, latest_rows, run_folder, state_on_disk
from voltwell.streaming.orders_stream import table_stream

STATES = "order_id long, status string, rejected long, pile_id long, deadline_us long, events long, latest_us long"

#: Accepted transitions: current status, event type, next status.
TRANSITIONS = (
    (None, "order.reserve", "reserved"),
    ("reserved", "order.start", "charging"),
    ("reserved", "order.cancel", "cancelled"),
    ("charging", "order.stop", "awaiting_payment"),
    ("awaiting_payment", "order.settle", "completed"),
)


def _apply(state: Column, event: Column) -> Column:
    """The state after one more event; an event that the status does not allow is rejected."""
    following = F.coalesce(*[F.when(state["status"].eqNullSafe(F.lit(now)) & (event["type"] == kind), F.lit(then)) for now, kind, then in TRANSITIONS])
    accepted = following.isNotNull()
    return F.struct(
        F.coalesce(following, state["status"]).alias("status"),
        (state["rejected"] + F.when(accepted, 0).otherwise(1)).alias("rejected"),
        F.when(accepted & state["status"].isNull(), event["pile_id"]).otherwise(state["pile_id"]).alias("pile_id"),
        F.when(accepted & state["status"].isNull(), event["at_us"]).otherwise(state["reserved_us"]).alias("reserved_us"),
        F.when(accepted & (state["status"] == "reserved"), event["at_us"]).otherwise(state["moved_us"]).alias("moved_us"))


def folded(orders: DataFrame) -> DataFrame:
    """``order_id`` and its ``events`` in any order -> status, rejected events, reserved pile, open deadline and number of events.

    ``latest_us`` is kept.
    """
    by_message = orders.select("order_id", "latest_us", F.array_sort("events").alias("events"))
    first = lambda e, i: (i == 0) | (F.get("events", i - 1)["msg_id"] != e["msg_id"])
    once = by_message.select("order_id", "latest_us", F.array_sort(F.transform(F.filter("events", first), lambda e: F.struct(e["at_us"], e["seq"], e["type"], e["pile_id"]))).alias("events"))
    start = F.struct(F.lit(None).cast("string").alias("status"), F.lit(0).cast("long").alias("rejected"),
                     F.lit(None).cast("long").alias("pile_id"), F.lit(None).cast("long").alias("reserved_us"), F.lit(None).cast("long").alias("moved_us"))
    last = once.select("order_id", "latest_us", F.aggregate("events", start, _apply).alias("s"), F.size("events").cast("long").alias("events"))
    limit = F.col("s.reserved_us") + RESERVATION_TIMEOUT_MINUTES * 60 * 1_000_000
    late = F.col("s.moved_us").isNull() | (F.col("s.moved_us") > limit)
    return last.select("order_id", "s.status", "s.rejected", "s.pile_id", F.when(late, limit).alias("deadline_us"), "events", "latest_us")


def current_states(states: DataFrame) -> DataFrame:
    """The state and reserved pile of every order, with timeouts as of the latest time that was read."""
    latest = states.agg(F.max("latest_us").alias("latest_us"))  # one row
    t = states.filter("order_id IS NOT NULL").drop("latest_us").join(F.broadcast(latest))
    expired = F.coalesce(F.col("latest_us") > F.col("deadline_us"), F.lit(False))
    return t.select(
        "order_id",
        F.when(expired, F.lit("cancelled")).otherwise(F.col("status")).alias("status"),
        expired.alias("timed_out"),
        F.when(expired, F.col("events") - 1).otherwise(F.col("rejected")).alias("rejected"),
        "pile_id",
    )


def run_order_state(spark: SparkSession, raw_log: DataFrame, work: str) -> DataFrame:
    """Read the log to its end and return the current states."""
    parsed = parse_event_log(raw_log).withColumn("at_us", F.unix_micros("at"))
    moves = F.col("type").isin(*ORDER_EVENTS) & F.col("order_id").isNotNull() & F.col("at").isNotNull()
    event = F.when(moves, F.struct("msg_id", "seq", "at_us", "type", "pile_id"))
    orders = parsed.groupBy(F.when(moves, F.col("order_id")).alias("order_id")).agg(F.collect_set(event).alias("events"), F.max("at_us").alias("latest_us"))

    with state_on_disk(spark):
        follow(orders, work, "states", "order_id", STATES, folded).awaitTermination()
    return current_states(latest_rows(spark, f"{work}/states", "order_id", STATES))


def stream_order_state(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Lifecycle state of every order from the request log read as a stream."""
    session.prepare(spark)
    return run_order_state(spark, table_stream(spark, folder, "request_log", files_per_batch), run_folder(spark, "order_state", work)).drop("pile_id")
