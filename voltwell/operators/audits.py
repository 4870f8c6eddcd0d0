"""Audits of the operational tables: constraints, references, tariffs, diffs.

Every audit returns a table of violations; the caller decides whether to
raise.  Rules are columns evaluated in one pass per table and exploded to
one row per broken rule; uniqueness rules are grouped counts joined back to
list every row that shares a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwell.operators.orders import ACTIVE_STATUSES

#: Mobile numbers: 1, then 3-9, then nine digits.
PHONE_SHAPE = r"^1[3-9][0-9]{9}$"
#: Tariff period types, exactly as stored.
PERIOD_TYPES = ("peak", "flat", "valley")
#: Minutes in a day, the end of the last tariff period.
DAY_MINUTES = 1440


def _broken(df: DataFrame, table: str, id_col: str, rules: dict[str, Column]) -> DataFrame:
    """One row per (row id, rule) where the rule's predicate is true."""
    flagged = df.select(
        F.col(id_col).cast("bigint").alias("row_id"),
        F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]).alias("_rules"),
    )
    return flagged.select(
        F.lit(table).alias("table_name"), "row_id", F.explode(F.array_compact("_rules")).alias("rule")
    )


def _repeated(df: DataFrame, table: str, id_col: str, value: str, rule: str) -> DataFrame:
    """Every row whose ``value`` is shared with another row."""
    shared = df.groupBy(value).count().filter(F.col("count") > 1).select(value)
    return df.join(shared, value, "left_semi").select(
        F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"), F.lit(rule).alias("rule")
    )


def tariff_violations(periods: DataFrame) -> DataFrame:
    """(period_id, station_id, rule) for bad range, type, price and overlap."""
    w = Window.partitionBy("station_id").orderBy("start_minute", "id")
    prev_end = F.lag("end_minute").over(w)
    flagged = periods.select(
        F.col("id").alias("period_id"),
        "station_id",
        F.array(
            F.when(~((F.col("start_minute") >= 0) & (F.col("start_minute") < F.col("end_minute"))
                     & (F.col("end_minute") <= DAY_MINUTES)) | F.col("start_minute").isNull()
                   | F.col("end_minute").isNull(), F.lit("range")),
            F.when(~F.coalesce(F.col("period_type").isin(*PERIOD_TYPES), F.lit(False)), F.lit("type")),
            F.when(F.col("price_per_kwh") < 0, F.lit("price")),
            F.when(F.col("start_minute") < prev_end, F.lit("overlap")),
        ).alias("_rules"),
    )
    return flagged.select("period_id", "station_id", F.explode(F.array_compact("_rules")).alias("rule"))


def audit_constraints(users: DataFrame, stations: DataFrame, piles: DataFrame, recharges: DataFrame,
                      rules: DataFrame, periods: DataFrame) -> DataFrame:
    """(table_name, row_id, rule) for every broken schema or business constraint."""
    parts = [
        _broken(users, "app_users", "id", {
            "phone_format": ~F.coalesce(F.col("phone").rlike(PHONE_SHAPE), F.lit(False)),
            "wallet_negative": F.col("wallet_balance") < 0,
            "status_value": ~F.coalesce(F.col("status").isin("active", "frozen"), F.lit(False)),
        }),
        _repeated(users, "app_users", "id", "phone", "phone_unique"),
        _broken(stations, "stations", "id", {
            "latitude_range": ~F.coalesce(F.col("latitude").between(-90, 90), F.lit(False)),
            "longitude_range": ~F.coalesce(F.col("longitude").between(-180, 180), F.lit(False)),
            "price_negative": F.col("price_per_kwh") < 0,
            "status_value": ~F.coalesce(F.col("status").isin("active", "disabled"), F.lit(False)),
        }),
        _repeated(piles, "piles", "id", "code", "code_unique"),
        _broken(piles, "piles", "id", {
            "type_value": ~F.coalesce(F.col("type").isin("fast", "slow"), F.lit(False)),
            "power_range": ~F.coalesce((F.col("power_kw") > 0) & (F.col("power_kw") <= 1000), F.lit(False)),
            "status_value": ~F.coalesce(F.col("status").isin("idle", "charging", "fault", "offline"), F.lit(False)),
            "counter_negative": (F.col("charge_count") < 0) | (F.col("total_charge_minutes") < 0),
        }),
        _broken(recharges, "recharges", "id", {
            "amount_range": ~F.coalesce((F.col("amount") > 0) & (F.col("amount") <= 100000), F.lit(False)),
            "balance_mismatch": ~F.coalesce(
                F.col("balance_after") == F.col("balance_before") + F.col("amount"), F.lit(False)),
        }),
        _broken(rules, "pricing_rules", "station_id", {
            "free_minutes_negative": F.col("free_move_minutes") < 0,
            "fee_negative": (F.col("occupancy_fee_per_minute") < 0) | (F.col("occupancy_fee_cap") < 0),
        }),
        tariff_violations(periods).select(
            F.lit("pricing_periods").alias("table_name"), F.col("period_id").alias("row_id"), "rule"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def audit_foreign_keys(piles: DataFrame, stations: DataFrame, recharges: DataFrame, users: DataFrame,
                       rules: DataFrame, periods: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(relationship, child_id, parent_id) for child rows with no parent."""
    station_ids = stations.select(F.col("id").alias("_pid"))
    user_ids = users.select(F.col("id").alias("_pid"))
    pile_ids = piles.select(F.col("id").alias("_pid"))

    def orphans(child: DataFrame, name: str, child_id: str, ref: str, parents: DataFrame) -> DataFrame:
        return (
            child.filter(F.col(ref).isNotNull())
            .join(parents, F.col(ref) == F.col("_pid"), "left_anti")
            .select(F.lit(name).alias("relationship"), F.col(child_id).cast("bigint").alias("child_id"),
                    F.col(ref).cast("bigint").alias("parent_id"))
        )

    parts = [
        orphans(piles, "piles.station_id", "id", "station_id", station_ids),
        orphans(recharges, "recharges.user_id", "id", "user_id", user_ids),
        orphans(rules, "pricing_rules.station_id", "station_id", "station_id", station_ids),
        orphans(periods, "pricing_periods.station_id", "id", "station_id", station_ids),
        orphans(snapshot, "charge_orders.user_id", "id", "user_id", user_ids),
        orphans(snapshot, "charge_orders.pile_id", "id", "pile_id", pile_ids),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_active_orders(snapshot: DataFrame) -> DataFrame:
    """Users and piles holding more than one active order."""
    active = snapshot.filter(F.col("status").isin(*ACTIVE_STATUSES))

    def per(kind: str, col: str) -> DataFrame:
        return active.groupBy(F.col(col).alias("entity_id")).agg(
            F.count(F.lit(1)).cast("bigint").alias("active_count"),
            F.min("id").alias("min_order_id"),
            F.max("id").alias("max_order_id"),
        ).filter(F.col("active_count") > 1).select(F.lit(kind).alias("kind"), "*")

    return per("user", "user_id").unionByName(per("pile", "pile_id"))


def diff_tables(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Order-free multiset difference: rows only in one side, with their multiplicity.

    ``actual`` is cast to ``expected``'s column types so numbers compare by
    value; NULLs compare equal in ``exceptAll``.
    """
    cols = expected.columns
    typed = actual.select(*[F.col(c).cast(expected.schema[c].dataType).alias(c) for c in cols])

    def counted(df: DataFrame) -> DataFrame:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))

    e, a = counted(expected), counted(typed)
    joined = e.alias("e").join(a.alias("a"), [F.col(f"e.`{c}`").eqNullSafe(F.col(f"a.`{c}`")) for c in cols], "full")
    diff = F.coalesce(F.col("e._n"), F.lit(0)) - F.coalesce(F.col("a._n"), F.lit(0))
    return joined.select(
        *[F.coalesce(F.col(f"e.`{c}`"), F.col(f"a.`{c}`")).alias(c) for c in cols],
        F.when(diff > 0, F.lit("missing")).otherwise(F.lit("unexpected")).alias("side"),
        F.abs(diff).cast("bigint").alias("copies"),
    ).filter(diff != 0)


def log_differences(replayed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Orders that only one side has, that end in another state, or whose times differ.

    Exported orders from before the log's first reservation are left out: the log does not reach them.
    """
    log = replayed.filter(F.col("status").isNotNull()).select(
        "order_id", F.col("status").alias("log_status"), "reserved_at", F.col("started_at").alias("log_start"), "stopped_at")
    first = log.agg(F.min("reserved_at").alias("first"))
    export = snapshot.select(F.col("id").alias("order_id"), F.col("status").alias("export_status"), "created_at", "started_at", "ended_at")
    times_agree = F.col("log_start").eqNullSafe(F.col("started_at")) & F.col("stopped_at").eqNullSafe(F.col("ended_at"))
    difference = (
        F.when(F.col("export_status").isNull(), "not_in_export")
        .when(F.col("log_status").isNull(), F.when(F.col("created_at") >= F.col("first"), "not_in_log"))
        .when(F.col("log_status") != F.col("export_status"), "status")
        .when(~times_agree, "times")
    )
    return (log.join(export, "order_id", "full").crossJoin(F.broadcast(first)).withColumn("difference", difference)
            .filter(F.col("difference").isNotNull()).select("order_id", "difference", "log_status", "export_status"))
