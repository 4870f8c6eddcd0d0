"""The warehouse batch: its journal, publishing, refusal of bad batches, export and verified read-back."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from voltwell.operators import contracts
from voltwell.plans import refresh
from voltwell.sources import batch
from voltwell.sources.tables import read_table


def test_a_failed_run_keeps_the_published_batch(spark, small_dir, tmp_path):
    root = str(tmp_path)
    tables = {n: read_table(spark, small_dir, n) for n in refresh.WAREHOUSE_INPUTS}
    refunded = tables | {"charge_orders": tables["charge_orders"].withColumn("status", F.lit("refunded"))}
    with pytest.raises(batch.BatchRejected, match="no valid order"):
        refresh.run_batch(spark, lambda: refunded, root)
    assert batch.visible_run(spark, root) is None
    manifest = {r.mart: r.row_count for r in refresh.warehouse_refresh(spark, small_dir, root).collect()}
    assert manifest["hour_trend"] == 24 and manifest["week_compare"] == 2 and manifest["kpi_overview"] == 1
    first = batch.visible_run(spark, root)
    with pytest.raises(batch.BatchRejected, match="station_name_empty"):
        refresh.run_batch(spark, lambda: tables | {"stations": tables["stations"].withColumn("name", F.lit(" "))}, root)
    assert batch.visible_run(spark, root) == first
    assert batch.read_published(spark, root, "hour_trend").count() == 24
    log = {(r.run_no, r.table_name): (r.input_rows, r.status, r.visible_run) for r in batch.run_log(spark, root).collect()}
    seen = {1: ("failed", None), 2: ("success", 2), 3: ("failed", 2)}
    assert log == {(n, t): (df.count(), *seen[n]) for n in seen for t, df in tables.items()}


def numbers(spark, n):
    return lambda: {"numbers": spark.range(n)}


def test_runs_are_recorded_before_they_work(spark, tmp_path):
    root = str(tmp_path)
    with batch.journaled_run(spark, root, numbers(spark, 3)) as run:
        now = batch.journal(spark, root).collect()
        assert [(r["run_id"], r["status"], r["ended"]) for r in now] == [(run.run_id, "running", None)]
        assert now[0]["inputs"][0]["rows"] == 3
        batch.write_layers({"t": spark.range(1)}, run.folder("marts"))
        assert batch.visible_run(spark, root) is None
    assert batch.read_published(spark, root, "t").count() == 1


def test_a_lost_run_is_closed_by_the_next_one(spark, tmp_path):
    root = str(tmp_path)
    lost = batch.journaled_run(spark, root, numbers(spark, 1))
    lost.__enter__()  # its driver dies here
    with batch.journaled_run(spark, root, numbers(spark, 2)):
        pass
    found = batch.run_log(spark, root).orderBy("run_no").collect()
    assert [(r["status"], r["input_rows"], r["reason"]) for r in found] == [("failed", 1, "it never ended"), ("success", 2, None)]


def test_an_input_that_changes_rejects_the_run(spark, tmp_path):
    sizes = iter([3, 4])
    with pytest.raises(batch.BatchRejected, match="changed"), batch.journaled_run(spark, str(tmp_path), lambda: {"t": spark.range(next(sizes))}):
        pass
    assert batch.visible_run(spark, str(tmp_path)) is None


def test_a_replaced_input_of_equal_size_and_time_is_noticed(spark, tmp_path):
    path = str(tmp_path / "table.parquet")

    def write(values):
        pq.write_table(pa.table({"a": pa.array(values, pa.int64()), "b": pa.array(values[::-1], pa.int64())}), path, compression="none")
        os.utime(path, (1_700_000_000, 1_700_000_000))
        return batch.source_snapshot(spark, [path]).checkpoint()

    before, same, other = write([1, None, 3]), write([1, None, 3]), write([1, None, 4])
    assert before.select("size", "modified").collect() == other.select("size", "modified").collect()
    assert batch.snapshot_changes(before, same).isEmpty()
    assert [r["change"] for r in batch.snapshot_changes(before, other).collect()] == ["changed"]


ROWS = "name string, n bigint, price decimal(8,3)"
KEYS = {"odd": ["name"], "empty": ["name"]}


@pytest.fixture
def exported(spark, tmp_path):
    """A batch with every kind of awkward text, and its folder."""
    texts = ["North\nHub", "a|b", "\\N", "\\n", "\\", "\r\n", "", " blank ", '"q"', "é", "\\p|\\b", ","]
    rows = [(t, i, None if i % 3 else i / 8) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(t, n, p) for t, n, p in rows], "name string, n bigint, p double").select("name", "n", F.col("p").cast("decimal(8,3)").alias("price"))
    batch.export_batch({"odd": df, "empty": df.limit(0)}, KEYS, str(tmp_path / "out"), rows_per_file=5)
    return df, tmp_path / "out"


def read(spark, folder):
    return batch.read_batch(spark, str(folder), {"odd": ROWS, "empty": ROWS}, KEYS)


def test_every_text_survives_an_export(spark, exported):
    df, folder = exported
    back = read(spark, folder)
    assert back["odd"].dtypes == df.dtypes and back["empty"].count() == 0
    assert sorted(back["odd"].collect()) == sorted(df.collect())
    assert len(list((folder / "odd").glob("part-*"))) > 1


@pytest.mark.parametrize("line, problem", [
    ("x|1", "column count"), ("x|1|1.5", "value of price"), ("x|1.0|1.500", "value of n"), ("x| 1|1.500", "value of n"),
    ("a\\pb|1|1.500", "repeated key"), ("x|1|1.500", "row count")])
def test_one_bad_line_fails_the_batch(spark, exported, line, problem):
    _, folder = exported
    lines = spark.read.option("lineSep", "\n").text(f"{folder}/odd").union(spark.createDataFrame([(line,)], "value string"))
    found = batch._mart_problems("odd", lines, [tuple(c.split(" ")) for c in ROWS.split(", ")], ["name"], 13 - (problem == "row count"))
    assert [r["problem"] for r in found.collect()] == [problem]


@pytest.mark.parametrize("change", ["edit", "add", "lose"])
def test_changed_files_fail_the_batch(spark, exported, change):
    _, folder = exported
    part = sorted((folder / "odd").glob("part-*"))[0]
    if change == "add":
        (part.parent / "part-99999.txt").write_text("z|1|1.500\n")
    elif change == "lose":
        part.rename(folder / "elsewhere")
    else:
        part.write_text(part.read_text().replace("1", "2") + "z|1|1.500\n")
        crc = part.with_name(f".{part.name}.crc")  # the local file system keeps a checksum of its own
        crc.rename(folder / "elsewhere")
    with pytest.raises(batch.BatchRejected, match="odd"):
        read(spark, folder)


def test_exported_marts_come_back(spark, small_dir):
    rows = {(r.mart, r.row_key, r.column_name): r.value for r in refresh.published_marts(spark, small_dir).collect()}
    assert sum(m == "hour_trend" for m, _, _ in rows) == 24 * 3
    assert rows["kpi_overview", "", "total_kwh"].count(".") == 1 and ("user_radar", "low|kwh", "dim_value") in rows


def test_contract_checks_flag_bad_rows(spark):
    bad = spark.createDataFrame([(25, 1, 0.0, 2), (1, -1, 0.0, 0), (1, 3, 0.0, 0)],
                                "hour int, sessions long, total_kwh double, is_peak int")
    bad = bad.select(F.col("hour").cast("tinyint").alias("hour"), "sessions",
                     F.col("total_kwh").cast("decimal(18,3)").alias("total_kwh"),
                     F.col("is_peak").cast("tinyint").alias("is_peak"))
    rules = {(r.column, r.rule) for r in contracts.check_mart("hour_trend", bad,
                                                              contracts.MART_CONTRACTS["hour_trend"]).collect()}
    assert {("hour", "hour"), ("sessions", "non_negative"), ("is_peak", "flag"), ("hour", "key_unique"),
            ("", "row_count")} <= rules
