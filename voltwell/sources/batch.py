"""Writing, fingerprinting, exporting and publishing batches of tables.

A batch is visible once the journal says that its run succeeded; that record is written last.  Exported batches are text
files with one row per line, whatever the values hold, so that tasks can read a large file in splits.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltwell.session import checkpoint_dir

#: Version written into every manifest.
MANIFEST_VERSION = 2
PRODUCER = "voltwell.warehouse"
#: Separator of exported values, and what stands for NULL.
EXPORT_SEP, EXPORT_NULL = "|", r"\N"
#: Characters that would end a value or a line, and how they are written.  The backslash comes first when writing.
ESCAPES = {"\\": r"\b", "|": r"\p", "\n": r"\n", "\r": r"\r"}


class BatchRejected(RuntimeError):
    """A batch that was not published or cannot be trusted; the message says why."""


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the tables that ``job`` writes, in the shared folder of the cluster."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def write_layers(frames: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Overwrite ``root/<name>`` with each frame as Parquet; returns the written paths."""
    paths = {}
    for name, df in frames.items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def written(spark: SparkSession, job: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``frames`` as the tables of a job, each in a new folder, and read them back."""
    return {name: spark.read.parquet(path) for name, path in write_layers(frames, output_folder(spark, job)).items()}


# ---------------------------------------------------------------------------
# Fingerprints


def _row_hash(df: DataFrame) -> Column:
    """The hash of a row as a number whose sum over many rows does not overflow; where nulls stand is hashed too."""
    columns = [df[f"`{c}`"] for c in df.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")


def fingerprint(tables: dict[str, DataFrame]) -> list[dict]:
    """``table_name``, ``rows`` and ``checksum`` of each table; the order of its rows and files does not matter."""
    found = None
    for name, df in tables.items():
        one = df.select(_row_hash(df).alias("hash")).agg(F.count(F.lit(1)).alias("rows"), F.sum("hash").cast("string").alias("checksum"))
        one = one.select(F.lit(name).alias("table_name"), "rows", "checksum")
        found = one if found is None else found.unionByName(one)
    return sorted((r.asDict() for r in found.collect()), key=lambda r: r["table_name"])


def source_snapshot(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, size, modified, rows, checksum) of every Parquet file under ``paths``.

    The checksum is the sum of the hashes of a file's rows: tasks read a large file in splits, in any order.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"), F.col("_metadata.file_path").alias("file")))
    contents = None
    for path in paths:
        rows = spark.read.option("recursiveFileLookup", "true").parquet(path)
        own = (rows.select(F.col("_metadata.file_path").alias("file"), _row_hash(rows).alias("hash"))
               .groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.sum("hash").alias("checksum")))
        contents = own if contents is None else contents.unionByName(own)
    return files.join(contents, "file", "left").select("path", "size", "modified", F.coalesce("rows", F.lit(0)).alias("rows"), "checksum")


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files added, removed or changed between two snapshots."""
    b, a = before.alias("b"), after.alias("a")
    j = b.join(a, "path", "full")
    changed = (F.col("b.size").isNull() | F.col("a.size").isNull() | (F.col("b.size") != F.col("a.size"))
               | (F.col("b.modified") != F.col("a.modified")) | (F.col("b.rows") != F.col("a.rows"))
               | ~F.col("b.checksum").eqNullSafe(F.col("a.checksum")))
    return j.filter(changed).select(
        "path",
        F.when(F.col("b.size").isNull(), "added").when(F.col("a.size").isNull(), "removed")
        .otherwise("changed").alias("change"))


# ---------------------------------------------------------------------------
# Text exports


def _written(value: Column) -> Column:
    text = value.cast("string")
    for raw, shown in ESCAPES.items():
        text = F.replace(text, F.lit(raw), F.lit(shown))
    return F.coalesce(text, F.lit(EXPORT_NULL))


def _text(field: Column) -> Column:
    text = field
    for raw, shown in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(shown), F.lit(raw))
    return F.when(field != EXPORT_NULL, text)


def _export_files(spark: SparkSession, root: str, marts: list[str]) -> DataFrame:
    """``mart``, ``file`` and ``sha256`` of the exported files."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load([f"{root}/{n}" for n in marts]).select(
        F.regexp_extract("path", r"/([^/]+)/part-[^/]+$", 1).alias("mart"),
        F.regexp_extract("path", r"(part-[^/]+)$", 1).alias("file"),
        F.sha2("content", 256).alias("sha256")))


def export_batch(marts: dict[str, DataFrame], keys: dict[str, list[str]], target: str,
                 quality: DataFrame | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write each mart as text in key order, plus a manifest, which comes last.

    A line holds the values of one row, separated by EXPORT_SEP, with ESCAPES in place of characters that would end a
    value or a line and EXPORT_NULL for NULL.  The manifest has one row per file with the mart's columns and row count,
    the file's SHA-256, and the quality counters when given.  It is returned.
    """
    spark = next(iter(marts.values())).sparkSession
    counts = None
    for name, df in marts.items():
        order = keys.get(name) or df.columns
        line = F.concat_ws(EXPORT_SEP, *[_written(F.col(c)) for c in df.columns])
        (df.orderBy(*order).select(line.alias("value")).write.option("lineSep", "\n").option("maxRecordsPerFile", rows_per_file)
         .text(f"{target}/{name}"))
        lines = spark.read.option("lineSep", "\n").text(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        one = lines.select(F.lit(name).alias("mart"), F.lit(",".join(df.columns)).alias("columns"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    manifest = counts.join(_export_files(spark, target, list(marts)), "mart", "left").select(
        F.lit(MANIFEST_VERSION).alias("version"), F.lit(PRODUCER).alias("producer"), "mart", "columns", "rows", "file", "sha256")
    if quality is not None:
        manifest = manifest.crossJoin(F.broadcast(quality))
    manifest.coalesce(1).write.json(f"{target}/_manifest")
    return spark.read.schema(manifest.schema).json(f"{target}/_manifest")


def _mart_problems(name: str, lines: DataFrame, columns: list[tuple[str, str]], key: list[str], rows: int) -> DataFrame:
    """``mart`` and ``problem`` for each check that the lines of a mart do not pass."""
    fields = lines.select(F.split("value", r"\|", -1).alias("fields"))
    texts = fields.select(F.size("fields").alias("width"), *[_text(F.get("fields", F.lit(i))).alias(c) for i, (c, _) in enumerate(columns)])
    # A value must be written just as its type writes it: 1.50 is no decimal(8,3) and 007 no number.
    untyped = [F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(c).try_cast(kind).cast("string")) for c, kind in columns]
    same_key = F.count(F.lit(1)) - F.count_distinct(F.struct(*key)) if key else F.lit(0)
    found = texts.agg(
        (F.count(F.lit(1)) != rows).alias("row count"), (F.count_if(F.col("width") != len(columns)) > 0).alias("column count"),
        *[(F.count_if(bad) > 0).alias(f"value of {c}") for bad, (c, _) in zip(untyped, columns, strict=True)],
        (same_key > 0).alias("repeated key"))
    return found.select(F.lit(name).alias("mart"), F.explode(F.array(*[F.when(F.col(f"`{c}`"), F.lit(c)) for c in found.columns])).alias("problem")).where("problem is not null")


def read_batch(spark: SparkSession, source: str, schemas: dict[str, str], keys: dict[str, list[str]]) -> dict[str, DataFrame]:
    """The typed marts of an exported batch, after every check; BatchRejected lists what does not hold.

    Checked are the manifest's version and marts, the set of files and their checksums, each mart's columns and row
    count, that every value has its column's type, and that no key is repeated.  Files that cannot be read because of
    something else, such as a lost connection, raise their own error.
    """
    try:
        manifest = spark.read.json(f"{source}/_manifest").collect()
    except AnalysisException as e:
        raise BatchRejected(f"no manifest in {source}") from e
    if any((r["version"], r["producer"]) != (MANIFEST_VERSION, PRODUCER) for r in manifest):
        raise BatchRejected("the manifest is of another version or producer")
    listed = {r["mart"]: r for r in manifest}
    columns = {name: [tuple(c.split(" ", 1)) for c in schema.split(", ")] for name, schema in schemas.items()}
    problems = [(name, "not in the manifest") for name in schemas if name not in listed]
    problems += [(name, "columns") for name, own in columns.items() if name in listed and listed[name]["columns"] != ",".join(c for c, _ in own)]
    try:
        there = {(r["mart"], r["file"], r["sha256"]) for r in _export_files(spark, source, list(schemas)).collect()}
    except AnalysisException as e:
        raise BatchRejected(f"a mart is missing in {source}") from e
    expected = {(r["mart"], r["file"], r["sha256"]) for r in manifest if r["file"] and r["mart"] in schemas}
    problems += [(mart, f"file {file}") for mart, file, _ in there ^ expected]
    if problems:
        raise BatchRejected(f"unusable batch: {sorted(set(problems))}")
    lines = {name: spark.read.option("lineSep", "\n").text(f"{source}/{name}") for name in schemas}
    found = None
    for name, own in columns.items():
        one = _mart_problems(name, lines[name], own, keys[name], listed[name]["rows"])
        found = one if found is None else found.unionByName(one)
    problems = [tuple(r) for r in found.collect()]
    if problems:
        raise BatchRejected(f"unusable batch: {sorted(problems)}")
    return {name: lines[name].select(F.split("value", r"\|", -1).alias("fields")).select(
        *[_text(F.get("fields", F.lit(i))).cast(kind).alias(c) for i, (c, kind) in enumerate(own)]) for name, own in columns.items()}


# ---------------------------------------------------------------------------
# Runs and what they publish

_RECORD = ("run_id string, at timestamp, status string, reason string, "
           "inputs array<struct<table_name: string, rows: long, checksum: string>>")


@dataclass(frozen=True)
class Run:
    """A run that writes its tables below ``root``."""

    run_id: str
    root: str
    inputs: list[dict]

    def folder(self, layer: str) -> str:
        return f"{self.root}/runs/{self.run_id}/{layer}"


def _record(spark: SparkSession, root: str, run_id: str, status: str, inputs: list[dict], reason: str | None = None) -> None:
    """Add one record to the journal of ``root``, which appears at once or not at all."""
    row = (run_id, dt.datetime.now(dt.timezone.utc), status, reason, [(i["table_name"], i["rows"], i["checksum"]) for i in inputs])
    spark.createDataFrame([row], _RECORD).coalesce(1).write.mode("append").parquet(f"{root}/journal")


def journal(spark: SparkSession, root: str) -> DataFrame:
    """One row per run below ``root``: ``run_id, started, ended, status, reason, inputs``.

    ``status`` is running, success or failed; the last record of a run counts.
    """
    try:
        records = spark.read.schema(_RECORD).parquet(f"{root}/journal")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        records = spark.createDataFrame([], _RECORD)
    last = F.max_by(F.struct("status", "reason"), F.struct("at", F.col("status") != "running")).alias("last")
    runs = records.groupBy("run_id").agg(F.min("at").alias("started"), F.max(F.when(F.col("status") != "running", F.col("at"))).alias("ended"),
                                         last, F.first("inputs").alias("inputs"))
    return runs.select("run_id", "started", "ended", "last.status", "last.reason", "inputs")


@contextmanager
def journaled_run(spark: SparkSession, root: str, load: Callable[[], dict[str, DataFrame]]) -> Iterator[Run]:
    """A run over the tables that ``load`` returns, with its records in the journal of ``root``.

    The run is recorded as running, with a fingerprint of each input, before any of its work starts.  If the work ends
    well and the inputs are still the same, the run becomes the visible one.  Otherwise it is recorded as failed with
    the reason, and BatchRejected is raised.  A run whose driver died stays recorded as running until the next one
    starts, which records it as failed; so only one run at a time may use a root.
    """
    for lost in journal(spark, root).where("status = 'running'").collect():
        _record(spark, root, lost["run_id"], "failed", lost["inputs"], "it never ended")
    inputs = fingerprint(load())
    run = Run(f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}", root, inputs)
    _record(spark, root, run.run_id, "running", inputs)
    try:
        yield run
        if fingerprint(load()) != inputs:
            raise BatchRejected("an input changed during the run")
    except Exception as e:
        _record(spark, root, run.run_id, "failed", inputs, f"{type(e).__name__}: {e}"[:2000])
        raise e if isinstance(e, BatchRejected) else BatchRejected(f"run {run.run_id} failed: {e}") from e
    _record(spark, root, run.run_id, "success", inputs)


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and input table: ``run_no, table_name, input_rows, status, visible_run, reason``.

    Runs are numbered from 1 in the order they started.  ``visible_run`` is the run whose tables readers saw once this
    one had ended, NULL if there was none.
    """
    # A journal holds two or three records per run, so one task can number them.
    numbered = journal(spark, root).withColumn("run_no", F.row_number().over(Window.orderBy("started", "run_id")))
    succeeded = F.when(F.col("status") == "success", F.col("run_no"))
    seen = F.last(succeeded, ignorenulls=True).over(Window.orderBy(F.col("ended").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    return numbered.withColumn("visible_run", seen).select("run_no", F.inline("inputs"), "status", "visible_run", "reason").select(
        "run_no", "table_name", F.col("rows").alias("input_rows"), "status", "visible_run", "reason")


def visible_run(spark: SparkSession, root: str) -> str | None:
    """The id of the last run that succeeded under ``root`` (None when there is none)."""
    row = journal(spark, root).where("status = 'success'").agg(F.max_by("run_id", "ended").alias("run_id")).first()
    return row["run_id"]


def read_published(spark: SparkSession, root: str, name: str, layer: str = "marts") -> DataFrame:
    """A table of the visible run.  Each run's tables take the place of those of the run before in one step."""
    run_id = visible_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no successful run under {root}")
    return spark.read.parquet(f"{root}/runs/{run_id}/{layer}/{name}")
