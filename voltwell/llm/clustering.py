"""Lloyd's algorithm with the dimensions of the vectors dealt over tasks, in exact integers.

The vectors are cut into blocks: some rows by some columns.  In each round a task compares a block with the same columns
of the centroids only; the partial distances of a row's blocks are added up and give its nearest centroid.  That goes
back to the blocks, where every group of columns works out its own part of the new centroids.  The driver holds the
centroids, whose size is fixed by their number and the number of columns, and nothing that grows with the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwell.llm.shared import stored
from voltwell.llm.vectors import matrix, on_grid
from voltwell.session import ship_package

#: Numbers in the table of distances of one group of rows, which bounds the memory of a task.
DISTANCES = 2**17


def _blocks(rows: int, width: int):
    """Cut Arrow batches of ``id`` and ``x`` into blocks of ``rows`` by ``width``, with the ids beside the first columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids, cells = part.column("id"), matrix(part.column("x"))
                for first in range(0, cells.shape[1], width):
                    block = np.ascontiguousarray(cells[:, first : first + width], np.int32)
                    beside = pa.nulls(1, pa.list_(pa.int64())) if first else pa.ListArray.from_arrays([0, len(ids)], ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([group]), pa.array([first // width]), pa.array([len(ids)]), beside, pa.array([block.tobytes()])],
                        ["rows", "columns", "n", "ids", "cells"])
                group += 1
    return run


def _start(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests; equal ids are told apart by their components."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = vectors.select("x", digest.alias("digest")).orderBy("digest", "x").limit(clusters).collect()
    return np.array([r["x"] for r in first], np.int64)


def _near(blocks: RDD, centroids: np.ndarray, width: int, parts: int) -> RDD:
    """Group of rows -> the nearest centroid of each row and the squared distance to it; ties go to the smaller number."""
    slices = blocks.context.broadcast([centroids[:, i : i + width] for i in range(0, centroids.shape[1], width)])

    def partial(item):
        (rows, columns), cells = item
        return rows, np.stack([np.square(cells - c).sum(axis=1) for c in slices.value[columns]], axis=1)

    def nearest(distances):
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(cluster)), cluster]

    return blocks.map(partial).reduceByKey(np.add, parts).mapValues(nearest)


def _moved(blocks: RDD, near: RDD, centroids: np.ndarray, width: int, parts: int) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; each group of columns works out its own part."""
    clusters, groups = len(centroids), range(-(-centroids.shape[1] // width))

    def totals(item):
        (_, columns), (cells, cluster) = item
        sums = np.zeros((clusters, cells.shape[1] + 1), np.int64)
        np.add.at(sums, cluster, np.column_stack([cells, np.ones(len(cells), np.int64)]))
        return columns, sums

    def part(item):
        columns, sums = item
        old, count = centroids[:, columns * width : (columns + 1) * width], sums[:, -1:]
        return columns, np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), old)

    back = near.flatMap(lambda x: [((x[0], columns), x[1][0]) for columns in groups])
    new = blocks.join(back.partitionBy(parts), parts).map(totals).reduceByKey(np.add, len(groups)).map(part).collectAsMap()
    return np.concatenate([new[columns] for columns in groups], axis=1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open the groups of rows again, one Arrow batch each."""
    for batch in batches:
        for ids, cluster, distance in zip(*(batch.column(c) for c in ("ids", "cluster", "distance")), strict=True):
            found = [np.frombuffer(v.as_py(), np.int64) for v in (cluster, distance)]
            yield pa.RecordBatch.from_arrays([ids.values, *map(pa.array, found)], ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, seed: int = 1, width: int = 16,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Only vectors with exactly ``size`` finite components take part, as integers floor(64 * component).  The first
    centroids are the ``clusters`` vectors whose ids have the smallest digests, or all if there are fewer; an empty
    table gives an empty result.  Each round assigns every vector to its nearest centroid and moves the centroids to
    the floor of their vectors' means; one without vectors stays.  Repeated rows count each time.  ``width`` columns
    go to a task together.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    grid = on_grid(vectors, id_col, vector_col, size)
    kind = "rows long, columns long, n long, ids array<long>, cells binary"
    table = stored(grid.mapInArrow(_blocks(max(1, DISTANCES // clusters), width), kind), "vector-blocks")
    centroids = _start(grid, clusters, seed)
    schema = "vec_id long, cluster long, distance long"
    found = spark.createDataFrame([], schema)
    if len(centroids):
        def cells(r):
            return (r["rows"], r["columns"]), np.frombuffer(r["cells"], np.int32).reshape(r["n"], -1)

        plain = table.select("rows", "columns", "n", "cells").rdd
        parts = plain.getNumPartitions() * -(-size // width)
        blocks = plain.map(cells).partitionBy(parts).persist(StorageLevel.MEMORY_AND_DISK)
        for _ in range(rounds):
            centroids = _moved(blocks, _near(blocks, centroids, width, parts), centroids, width, parts)
        ids = table.where("columns = 0").select("rows", "ids").rdd.map(lambda r: (r["rows"], r["ids"]))
        near = ids.join(_near(blocks, centroids, width, parts), parts)
        packed = near.map(lambda x: (x[1][0], *(v.astype(np.int64).tobytes() for v in x[1][1])))
        packed = spark.createDataFrame(packed, "ids array<long>, cluster binary, distance binary")
        found = stored(packed.mapInArrow(_rows, schema), "clusters")
        blocks.unpersist()
    # One row per centroid at most.
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = spark.createDataFrame([(c, int(c), inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
                                       "number long, cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("cluster", "number").join(F.broadcast(of_cluster), "number").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
