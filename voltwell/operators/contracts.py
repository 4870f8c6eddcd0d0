"""Typed contracts of the ten dashboard marts, their checks and reconciliation.

Each mart is checked by one aggregate that counts the rows breaking every
(column, rule) pair; the results are stacked into a violations table.  The
reconciliation compares one-row aggregates of different marts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    nullable: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class MartContract:
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    min_rows: int = 0
    max_rows: int | None = None
    percents: tuple[str, ...] = ()
    signed: tuple[str, ...] = ()
    hours: tuple[str, ...] = ()
    flags: tuple[str, ...] = field(default_factory=tuple)

    def schema(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


#: Column types, keys and row bounds of the ten marts.
MART_CONTRACTS: dict[str, MartContract] = {
    "kpi_overview": MartContract(
        (Col("sessions", "bigint"), Col("total_kwh", "decimal(18,3)"), Col("total_fee", "decimal(18,2)"),
         Col("station_count", "bigint"), Col("abnormal_rate", "decimal(8,3)")),
        (), 1, 1, percents=("abnormal_rate",)),
    "user_level_dist": MartContract(
        (Col("user_level", "string", max_len=20), Col("user_count", "bigint")), ("user_level",)),
    "user_radar": MartContract(
        (Col("user_level", "string", max_len=20), Col("dim_name", "string", max_len=20),
         Col("dim_value", "decimal(8,3)", nullable=True)), ("user_level", "dim_name"), percents=("dim_value",)),
    "platform_dist": MartContract(
        (Col("phone_type", "string", max_len=20), Col("user_count", "bigint")), ("phone_type",)),
    "hour_trend": MartContract(
        (Col("hour", "tinyint"), Col("sessions", "bigint"), Col("total_kwh", "decimal(18,3)"),
         Col("is_peak", "tinyint")), ("hour",), 24, 24, hours=("hour",), flags=("is_peak",)),
    "pile_type_efficiency": MartContract(
        (Col("gun_type", "string", max_len=20), Col("utilization_rate", "decimal(8,3)"),
         Col("daily_kwh", "decimal(18,3)", nullable=True), Col("avg_fee_per_kwh", "decimal(18,4)", nullable=True)),
        ("gun_type",), percents=("utilization_rate",)),
    "week_compare": MartContract(
        (Col("day_type", "string", max_len=10), Col("sessions", "bigint"), Col("total_kwh", "decimal(18,3)"),
         Col("pct", "decimal(8,3)")), ("day_type",), 2, 2, percents=("pct",)),
    "soc_distribution": MartContract(
        (Col("health_level", "string", max_len=30), Col("sess_count", "bigint"), Col("ratio", "decimal(8,3)")),
        ("health_level",), percents=("ratio",)),
    "area_profit": MartContract(
        (Col("station_area", "string", max_len=50), Col("revenue", "decimal(18,2)"), Col("cost", "decimal(18,2)"),
         Col("profit", "decimal(18,2)"), Col("profit_rate", "decimal(8,3)", nullable=True)),
        ("station_area",), signed=("profit", "profit_rate")),
    "station_topn": MartContract(
        (Col("rn", "int"), Col("station_name", "string", max_len=100), Col("station_area", "string", max_len=50),
         Col("total_sessions", "bigint"), Col("total_kwh", "decimal(18,3)"), Col("total_fee", "decimal(18,2)"),
         Col("utilization_rate", "decimal(8,3)")), ("rn",), 0, 10, percents=("utilization_rate",)),
}

_INT_RANGES = {"tinyint": (-128, 127), "smallint": (-32768, 32767), "int": (-(2 ** 31), 2 ** 31 - 1),
               "bigint": (-(2 ** 63), 2 ** 63 - 1)}


def _column_rules(c: Col, contract: MartContract) -> dict[str, Column]:
    v = F.col(c.name)
    rules: dict[str, Column] = {}
    if not c.nullable:
        rules["not_null"] = v.isNull()
    if c.type == "string":
        if c.max_len is not None:
            rules["length"] = F.char_length(v) > c.max_len
        rules["nul_char"] = F.coalesce(F.instr(v, "\u0000") > 0, F.lit(False))
        return rules
    as_double = v.cast("double")
    rules["finite"] = F.isnan(as_double) | (F.abs(as_double) == float("inf"))
    if c.type.startswith("decimal"):
        rules["precision"] = v.isNotNull() & (v.try_cast(c.type).isNull() | (v.try_cast(c.type) != v))
    elif c.type in _INT_RANGES:
        lo, hi = _INT_RANGES[c.type]
        as_dec = v.cast("decimal(38,6)")
        rules["integer"] = v.isNotNull() & ((as_dec != F.floor(as_dec)) | (as_dec < lo) | (as_dec > hi))
    if c.name not in contract.signed:
        rules["non_negative"] = as_double < 0
    if c.name in contract.percents:
        rules["percent"] = (as_double < 0) | (as_double > 100)
    if c.name in contract.hours:
        rules["hour"] = (as_double < 0) | (as_double > 23)
    if c.name in contract.flags:
        rules["flag"] = ~as_double.isin(0, 1)
    return rules


def check_mart(name: str, df: DataFrame, contract: MartContract) -> DataFrame:
    """(mart, column, rule, violations) for every broken rule of one mart."""
    checks = []
    for c in contract.columns:
        if c.name not in df.columns:
            checks.append((c.name, "missing_column", F.lit(1)))
            continue
        for rule, pred in _column_rules(c, contract).items():
            checks.append((c.name, rule, F.count_if(F.coalesce(pred, F.lit(False)))))
    checks.append(("", "row_count", F.when(
        (F.count(F.lit(1)) < contract.min_rows)
        | (F.lit(contract.max_rows is not None) & (F.count(F.lit(1)) > F.lit(contract.max_rows or 0))), 1).otherwise(0)))
    one = df.agg(*[expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)])
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule"), F.col(f"_{i}").cast("bigint").alias("violations"))
        for i, (col, rule, _) in enumerate(checks)])).alias("c")).select("c.*")
    out = stacked
    if contract.key:
        dup = df.groupBy(*contract.key).count().filter(F.col("count") > 1).agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(",".join(contract.key)).alias("column"), F.lit("key_unique").alias("rule"), "violations")
        out = out.unionByName(dup)
    return out.filter(F.col("violations") > 0).select(F.lit(name).alias("mart"), "column", "rule", "violations")


def contract_checks(marts: dict[str, DataFrame], contracts: dict[str, MartContract] = MART_CONTRACTS) -> DataFrame:
    """Violations of every mart; empty means the batch passes."""
    parts = [check_mart(n, marts[n], contracts[n]) for n in contracts if n in marts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_marts(marts: dict[str, DataFrame], quality: DataFrame, users: DataFrame) -> DataFrame:
    """The eight named cross-checks, each with passed true or false."""
    kpi = marts["kpi_overview"].select("sessions", "abnormal_rate")
    q = quality.select("raw_count", "valid_count", "rejected_count", "platform_rows", "soc_rows")
    hours = marts["hour_trend"].agg(
        F.count(F.lit(1)).alias("h_rows"), F.countDistinct("hour").alias("h_distinct"),
        F.min("hour").alias("h_min"), F.max("hour").alias("h_max"), F.sum("sessions").alias("h_sessions"))
    days = marts["week_compare"].agg(
        F.countDistinct("day_type").alias("d_types"), F.count_if(F.col("day_type").isin("weekday", "weekend")).alias(
            "d_known"), F.sum("sessions").alias("d_sessions"))
    top = marts["station_topn"].agg(F.max("total_sessions").alias("t_max"))
    soc = marts["soc_distribution"].agg(F.coalesce(F.sum("sess_count"), F.lit(0)).alias("s_sum"))
    plat = marts["platform_dist"].agg(F.count(F.lit(1)).alias("p_rows"))
    levels = marts["user_level_dist"].agg(F.coalesce(F.sum("user_count"), F.lit(0)).alias("u_sum"))
    n_users = users.agg(F.count(F.lit(1)).alias("u_n"))
    row = (kpi.crossJoin(q).crossJoin(hours).crossJoin(days).crossJoin(top).crossJoin(soc).crossJoin(plat)
           .crossJoin(levels).crossJoin(n_users))
    rate = F.round(F.col("rejected_count").cast("decimal(38,6)") * 100 / F.col("raw_count").cast("decimal(38,6)"), 3)
    checks = {
        "counts": F.col("valid_count") + F.col("rejected_count") == F.col("raw_count"),
        "reject_rate": F.col("abnormal_rate") == rate,
        "hours": (F.col("h_rows") == 24) & (F.col("h_distinct") == 24) & (F.col("h_min") == 0) & (F.col("h_max") == 23)
        & (F.col("h_sessions") == F.col("sessions")),
        "day_types": (F.col("d_types") == 2) & (F.col("d_known") == 2) & (F.col("d_sessions") == F.col("sessions")),
        "topn": F.coalesce(F.col("t_max") <= F.col("sessions"), F.lit(True)),
        "soc": F.col("s_sum") == F.col("soc_rows"),
        "platform": (F.col("p_rows") == 0) == (F.col("platform_rows") == 0),
        "users": F.col("u_sum") == F.col("u_n"),
    }
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("check"), F.coalesce(v, F.lit(False)).alias("passed")) for k, v in checks.items()
    ])).alias("c")).select("c.*")
