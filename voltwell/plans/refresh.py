"""The whole warehouse batch: land, clean, summarise, build marts, check, publish.

Every layer is written as Parquet and read back before the next one, so each stage starts from stored files and a lost
executor only repeats its own stage.  The marts become visible only when the contract checks and the reconciliation pass
and the inputs did not change during the run; the journal keeps a record of every run, failed ones included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell import session
from voltwell.functions.timeparse import REPORT_ZONE
from voltwell.operators import contracts, marts, orders
from voltwell.sources import batch
from voltwell.sources.positions import with_file_position
from voltwell.sources.raw_csv import read_versions
from voltwell.sources.tables import Tables, read_table, table_path

#: The tables the warehouse reads.
WAREHOUSE_INPUTS = ("charge_orders", "app_users", "stations", "piles")
#: Mart keys used to order exported rows.
MART_KEYS = {name: list(c.key) for name, c in contracts.MART_CONTRACTS.items()}


def build_marts(detail: DataFrame, users: DataFrame, stations: DataFrame, piles: DataFrame, quality: DataFrame,
                cost_per_kwh: str = marts.DEFAULT_COST_PER_KWH) -> dict[str, DataFrame]:
    """The ten dashboard marts from the cleaned detail and dimensions."""
    sessions = orders.sessions_of(detail)
    stations_clean = orders.clean_stations(stations)
    summary = marts.user_summary(users, sessions)
    return {
        "kpi_overview": marts.kpi_overview(sessions, stations_clean, quality),
        "user_level_dist": marts.user_level_dist(summary),
        "user_radar": marts.user_radar(summary),
        "platform_dist": marts.platform_dist(sessions),
        "hour_trend": marts.hour_trend(marts.hour_summary(sessions)),
        "pile_type_efficiency": marts.pile_type_efficiency(orders.clean_piles(piles), sessions),
        "week_compare": marts.week_compare(sessions),
        "soc_distribution": marts.soc_distribution(sessions),
        "area_profit": marts.area_profit(sessions, cost_per_kwh),
        "station_topn": marts.station_topn(marts.station_summary(stations_clean, sessions)),
    }


def _root(spark: SparkSession) -> str:
    return session.checkpoint_dir(spark).rstrip("/") + "/warehouse"


def run_batch(spark: SparkSession, load: Callable[[], dict[str, DataFrame]], root: str) -> str:
    """Run the batch over the tables that ``load`` returns by name, and return the id of the run.

    BatchRejected is raised, and nothing is published, when there are no orders or none is valid, when a dimension
    rule, a contract check or a reconciliation check fails, or when an input changed during the run.
    """
    session.prepare(spark)
    with batch.journaled_run(spark, root, load) as run:
        def layer(name: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
            return {n: spark.read.parquet(path) for n, path in batch.write_layers(frames, run.folder(name)).items()}

        raw = layer("raw", {n: df for n, df in load().items() if n in WAREHOUSE_INPUTS})
        users, stations, piles = (raw[n] for n in ("app_users", "stations", "piles"))
        orders.require_sound_dimensions(stations, piles, users)
        detail = layer("cleaned", {
            "charge_detail": orders.order_detail(raw["charge_orders"], users, piles, stations), **orders.clean_dimensions(stations, piles, users),
        })["charge_detail"]
        quality = layer("cleaned", {"quality": orders.quality_counters(raw["charge_orders"], detail)})["quality"]
        sessions = orders.sessions_of(detail)
        layer("summary", {
            "user_summary": marts.user_summary(users, sessions),
            "hour_summary": marts.hour_summary(sessions),
            "station_summary": marts.station_summary(orders.clean_stations(stations), sessions),
        })
        built = layer("marts", build_marts(detail, users, stations, piles, quality))
        if violations := contracts.contract_checks(built).collect():
            raise batch.BatchRejected(f"contract checks failed: {[(r.mart, r.column, r.rule) for r in violations]}")
        if failed := contracts.reconcile_marts(built, quality, users).filter(~F.col("passed")).collect():
            raise batch.BatchRejected(f"reconciliation failed: {[r.check for r in failed]}")
    return run.run_id


def warehouse_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the batch over the tables of ``folder`` and return its manifest (mart, row_count).

    For readers of ``root`` all layers of this run take the place of those of the run before, in one step.
    """
    root = root or _root(spark)
    batch_tables = lambda: {n: read_table(spark, folder, n) for n in WAREHOUSE_INPUTS}
    run_batch(spark, batch_tables, root)
    counts = None
    for name in contracts.MART_CONTRACTS:
        c = batch.read_published(spark, root, name).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _marts(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The ten marts and the counters.  The cleaned detail is written once and read by every mart."""
    session.prepare(spark)
    t = Tables(spark, folder)
    detail = batch.written(spark, "detail", {"detail": orders.order_detail(t.charge_orders, t.app_users, t.piles, t.stations)})["detail"]
    quality = batch.written(spark, "detail", {"quality": orders.quality_counters(t.charge_orders, detail)})["quality"]
    return build_marts(detail, t.app_users, t.stations, t.piles, quality), quality


def contract_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed-contract and business-rule violations of the ten marts (empty = pass)."""
    return contracts.contract_checks(_marts(spark, folder)[0])


def reconcile_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-checks of the marts against each other and the quality counters."""
    built, quality = _marts(spark, folder)
    return contracts.reconcile_marts(built, quality, read_table(spark, folder, "app_users"))


def export_batch(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the marts as delimited text with a manifest; returns the manifest."""
    built, quality = _marts(spark, folder)
    return batch.export_batch(built, MART_KEYS, target or batch.output_folder(spark, "exports"), quality)


def read_exported(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The marts of an exported batch, typed and checked."""
    return batch.read_batch(spark, source, {n: c.schema() for n, c in contracts.MART_CONTRACTS.items()}, MART_KEYS)


def values_by_key(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """All tables as one: ``mart``, ``row_key`` (its key values joined by '|'), ``column_name`` and ``value``, all text."""
    out = None
    for name, df in tables.items():
        row_key = F.concat_ws("|", *[F.col(c).cast("string") for c in keys[name]]) if keys[name] else F.lit("")
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns if c not in keys[name]])
        rows = df.select(F.lit(name).alias("mart"), row_key.alias("row_key"), F.inline(cells))
        out = rows if out is None else out.unionByName(rows)
    return out


def published_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the marts, read them back with every check, and return each value as a reader of the files gets it."""
    target = batch.output_folder(spark, "exports")
    export_batch(spark, folder, target)
    return values_by_key(read_exported(spark, target), MART_KEYS)


def read_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Export the marts, read them back with every check, and return one row per row of a mart, as JSON."""
    target = batch.output_folder(spark, "exports")
    export_batch(spark, folder, target)
    out = None
    for name, df in read_exported(spark, target).items():
        rows = df.select(F.lit(name).alias("mart"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def source_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Size, modification time and checksum of the warehouse input files."""
    session.prepare(spark)
    return batch.source_snapshot(spark, [table_path(folder, n) for n in WAREHOUSE_INPUTS])


#: What the extracts hold of each table; no column of ``app_users`` that identifies a person is listed.
EXTRACTS = {"orders": ("charge_orders", "*"), "stations": ("stations", "*"), "piles": ("piles", "*"),
            "users": ("app_users", "id", "status", "created_at")}
#: Text files in which any value survives: quotes are doubled, line breaks stay inside quotes, blanks are kept.
EXTRACT_FORMAT = {"header": True, "quoteAll": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
                  "ignoreTrailingWhiteSpace": False}


def write_extracts(spark: SparkSession, folder: str, target: str) -> None:
    """Write the order, station, pile and de-identified user extracts as text files with a header."""
    session.prepare(spark)
    for name, (table, *columns) in EXTRACTS.items():
        read_table(spark, folder, table).select(*columns).write.options(**EXTRACT_FORMAT).csv(f"{target}/{name}")


def deidentified_extract(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Users without phone, nickname, avatar or wallet; all four extracts are written below ``target``."""
    write_extracts(spark, folder, target or batch.output_folder(spark, "extracts"))
    return Tables(spark, folder).app_users.select("id", "status", "created_at")


def extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, filled values and distinct values per column of the extracts, as a reader of the files gets them."""
    target = batch.output_folder(spark, "extracts")
    write_extracts(spark, folder, target)
    out = None
    for name, (table, *columns) in EXTRACTS.items():
        fields = read_table(spark, folder, table).select(*columns).columns
        rows = spark.read.schema(", ".join(f"`{c}` string" for c in fields)).options(**EXTRACT_FORMAT).csv(f"{target}/{name}")
        values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c), F.lit("")).alias("v")) for c in fields])).alias("x"))
        one = values.groupBy("x.column_name").agg(F.count("*").alias("row_count"), F.count("x.v").alias("filled"), F.countDistinct("x.v").alias("distinct_values"))
        one = one.select(F.lit(name).alias("extract"), "column_name", "row_count", "filled", "distinct_values")
        out = one if out is None else out.union(one)
    return out


DEIDENTIFIED_EXTRACT_SQL = "SELECT id, status, timezone('UTC', created_at) AS created_at FROM app_users"


def localize_timestamps(spark: SparkSession, folder: str, zone: str = REPORT_ZONE) -> DataFrame:
    """Every raw order row's three times as UTC+8 wall clock, by file position."""
    session.prepare(spark)
    positioned = with_file_position(read_table(spark, folder, "charge_orders"))
    return orders.localize_timestamps(positioned, zone)


def live_dashboard(spark: SparkSession, folder: str, cost_per_kwh: str | None = None) -> DataFrame:
    """The dashboard's figures straight from the current tables, unrounded, UTC+8; no dimension gate."""
    session.prepare(spark)
    t = Tables(spark, folder)
    return marts.live_marts(orders.order_snapshot(t.charge_orders), t.app_users, t.piles, t.stations, cost_per_kwh)


def live_marts(spark: SparkSession, folder: str, cost_per_kwh: str | None = None) -> DataFrame:
    """All dashboard marts straight from the current tables, unrounded, one row per figure."""
    session.prepare(spark)
    t = Tables(spark, folder)
    detail = batch.written(spark, "live", {"detail": orders.order_detail(t.charge_orders, t.app_users, t.piles, t.stations)})["detail"]
    return marts.unrounded_marts(detail, t.app_users, t.piles, t.stations, cost_per_kwh)


def import_exports(spark: SparkSession, order_paths: list[str], station_paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Write and return the raw orders and the stations of export files of several program versions."""
    session.prepare(spark)
    needed = [c for c in orders.RAW_ORDER_COLUMNS if c not in orders.OPTIONAL_RAW_DEFAULTS]
    tables = batch.written(spark, "imports", {
        "orders": read_versions(spark, order_paths, needed, orders.OPTIONAL_RAW_DEFAULTS),
        "stations": read_versions(spark, station_paths, list(orders.STATION_COLUMNS), orders.OPTIONAL_STATION_DEFAULTS, line_breaks=True),
    })
    return tables["orders"], tables["stations"].withColumn("id", F.trim("id").cast("bigint"))
