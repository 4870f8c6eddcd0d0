"""Passages of ``PASSAGE`` words or more that occur in several documents, by sparse suffix arrays.

Of all suffixes of all documents only those are retained that start at a minimiser: the run of ``GRAM`` words with the
smallest hash within any stretch of a passage's length.  A repeated passage has the same minimisers in every document, so
its suffixes begin alike and stand side by side once all suffixes are sorted by that run; each is compared with its
neighbours.  A match is then extended to the left and right: every window of a passage's length around it is compared in
full, and windows that repeat are joined to spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltwell.llm.shared import stored, texts
from voltwell.llm.words import mix, shingles, word_hashes

GRAM = 25
PASSAGE = 2 * GRAM
#: Runs of GRAM words that start within a passage.
RUNS = PASSAGE - GRAM + 1


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` values in a row."""
    done, step = values, 1
    while 2 * step <= size:
        done = pick(done[:-step], done[step:])
        step *= 2
    return pick(done[: len(values) - size + 1], done[size - step : size - step + len(values) - size + 1])


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the retained suffixes of one text; none if it is shorter than a passage."""
    if len(words) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = shingles(words, GRAM)
    least = _sliding(grams, RUNS, np.minimum)
    edge = np.zeros(RUNS - 1, np.uint64)
    at = np.flatnonzero(grams == _sliding(np.concatenate([edge, least, edge]), RUNS, np.maximum))
    return at, grams[at]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, starts = word_hashes(batch.column(1))
        found = [minimisers(words[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        keys = np.repeat(batch.column(0).to_numpy(), [len(at) for at, _ in found])
        at, grams = (np.concatenate(x) if found else np.zeros(0, np.uint64) for x in (zip(*found, strict=True) if found else ((), ())))
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(keys, pa.int64()), pa.array(at.astype(np.int32)),
                                              pa.array(np.arange(len(at), dtype=np.int32))], ["gram", "key", "at", "tie"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one sorted part of all suffixes, those with a neighbour in another text that begins alike.

    A stretch of equal runs may go on in the part before or behind.  So the first and the last stretch also give their
    smallest and largest key, without a place, and their suffixes are ``settled`` only if this part holds both texts.
    Suffixes that wait for a neighbour all belong to one text.
    """
    def rows(gram, key, at, settled: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(gram), pa.array(key), at if isinstance(at, pa.Array) else pa.array(at), pa.array(np.full(len(gram), settled))],
                                          ["gram", "key", "at", "settled"])

    waiting, first = None, None  # suffixes of the stretch that is still open; the part's first run, with its keys
    for batch in batches:
        gram, key, at = (batch.column(i).to_numpy() for i in range(3))
        if not len(gram):
            continue
        done = np.zeros(len(gram), bool)
        if waiting is not None:
            gram, key, at, done = (np.concatenate(x) for x in zip(waiting, (gram, key, at, done), strict=True))
        new = np.ones(len(gram), bool)  # copies of a text give the same suffix several times
        new[1:] = (gram[1:] != gram[:-1]) | (key[1:] != key[:-1]) | (at[1:] != at[:-1])
        gram, key, at, done = gram[new], key[new], at[new], done[new]
        heads = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        ends = np.append(heads[1:], len(gram))
        several = key[heads] != key[ends - 1]
        if first is None:
            first = [gram[0], key[0], key[0]]
        if first[0] == gram[0]:
            first[2] = max(first[2], key[ends[0] - 1])
            if not several[0] and len(heads) > 1:
                yield rows(gram[: ends[0]], key[: ends[0]], at[: ends[0]], False)
        found = np.repeat(several, ends - heads) & ~done
        yield rows(gram[found], key[found], at[found], True)
        keep = slice(heads[-1], heads[-1] + 1 if several[-1] else None)
        waiting = gram[keep], key[keep], at[keep], np.full(len(gram[keep]), several[-1])
        last = [gram[-1], key[heads[-1]], key[-1]]
    if waiting is not None:
        gram, key, at, done = waiting
        yield rows(gram[~done], key[~done], at[~done], False)
        yield rows(np.repeat([first[0], last[0]], 2), np.array(first[1:] + last[1:]), pa.nulls(4, pa.int32()), False)


def matching(suffixes: DataFrame) -> DataFrame:
    """``key`` and ``at`` of the suffixes that begin like one of another text: all are sorted and neighbours compared.

    The order goes on below equal runs, by text, place and ``tie``, so a very frequent run is spread over many parts.
    """
    order = ["gram", "key", "at", "tie"]
    parts = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).select("gram", "key", "at")
    compared = stored(parts.mapInArrow(_neighbours, "gram long, key long, at int, settled boolean"), "neighbours")
    across = compared.where("at is null").groupBy("gram").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    open_ends = compared.where("at is not null and not settled").join(across, "gram", "left_semi")
    return compared.where("settled").union(open_ends.select(compared.columns)).select("key", "at")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of a passage's length that hold a matched run; for a copied text also its length."""
    for batch in batches:
        words, starts = word_hashes(batch.column(1))
        for key, places, copied, low, high in zip(batch.column(0), batch.column(2), batch.column(3), starts[:-1], starts[1:], strict=True):
            if high - low < PASSAGE:
                continue
            if copied.as_py():
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([key.as_py()]), pa.array([high - low], pa.int32())], ["window", "key", "at"])
            grams = shingles(words[low:high], GRAM)
            full = mix(grams[:-GRAM] * np.uint64(3) + grams[GRAM:])
            near = np.zeros(len(full) + 1, np.int32)
            at = places.values.to_numpy()
            np.add.at(near, np.maximum(at - RUNS + 1, 0), 1)
            np.add.at(near, np.minimum(at + 1, len(full)), -1)
            at = np.flatnonzero(np.cumsum(near[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(full[at].view(np.int64)), pa.array(np.full(len(at), key.as_py())), pa.array(at.astype(np.int32))], ["window", "key", "at"])


def _shared(rows: DataFrame, by: str) -> DataFrame:
    """The rows whose value of ``by`` occurs under several keys.

    The values are stored first: a join of two plain tables is one that Spark can split where one value has very many rows.
    """
    several = rows.groupBy(by).agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select(by)
    return rows.join(stored(several, "shared"), by)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per repeated span: ``doc_id``, ``first_word``, ``last_word`` (from 0) and ``n_words``.

    A span is as long as the windows of PASSAGE words in it each occur in another document.  Of equal texts one is
    compared with the rest, and all of them repeat from end to end.  Null texts and texts shorter than a passage have no
    span; rows that repeat an id and its text count as one document.
    """
    docs = texts(docs, id_col, text_col).where("text is not null").withColumn("key", F.xxhash64("text"))
    ids = stored(docs.select("id", "key").distinct(), "keys")
    suffixes = stored(docs.select("key", "text").mapInArrow(_suffixes, "gram long, key long, at int, tie int"), "suffixes")
    matches = matching(suffixes).groupBy("key").agg(F.collect_set("at").alias("places"))
    first = ids.groupBy("key").agg(F.min("id").alias("id"), (F.count("*") > 1).alias("copied")).join(matches, "key", "left")
    first = first.where("copied or places is not null")
    matched = docs.join(first, (docs["key"] == first["key"]) & docs["id"].eqNullSafe(first["id"]))
    matched = matched.select(docs["key"], "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"), "copied")
    windows = stored(matched.mapInArrow(_windows, "window long, key long, at int"), "windows")
    whole = windows.where("window is null").select("key", F.lit(0).alias("first"), (F.col("at") - 1).alias("last"))
    repeated = _shared(windows, "window").select("key", "at").distinct().join(whole, "key", "left_anti")
    run = F.col("at") - F.row_number().over(Window.partitionBy("key").orderBy("at"))
    runs = repeated.withColumn("run", run).groupBy("key", "run").agg(F.min("at").alias("first"), (F.max("at") + PASSAGE - 1).alias("last"))
    spans = runs.drop("run").union(whole)
    return ids.join(spans, "key").select(
        F.col("id").alias("doc_id"), F.col("first").cast("long").alias("first_word"), F.col("last").cast("long").alias("last_word"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("n_words"))
