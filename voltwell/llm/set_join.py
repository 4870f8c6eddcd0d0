"""Near-duplicate join: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths.  Every distinct shingle set is first summed up by ``TOKENS`` minimum hashes, which stand
for tokens drawn from the set.  A run starts with all sets in one bucket and splits a bucket by the value of one sampled
token, again and again, until the bucket is small; similar sets share a sampled token with the probability of their
similarity and so tend to stay together.  Small buckets are compared by brute force, and runs repeat until a pair at
the threshold is missed with a probability below ``MISS``.

Buckets propose links between sets; exact similarities are then taken in blocks among the sets that hang together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwell.llm.components import connected_components
from voltwell.llm.shared import stored, texts, without_texts
from voltwell.llm.words import mix, shingles, word_hashes

WORDS, THRESHOLD = 5, 0.8
TOKENS, DEPTH, SMALL, MISS = 64, 4, 32, 1e-4
#: Runs after which a pair at the threshold has been together in a deepest bucket, but for a chance of MISS.
RUNS = math.ceil(math.log(MISS) / math.log(1 - THRESHOLD**DEPTH))
#: A proposed link may fall short of the threshold by three standard errors of the estimate and a tenth beyond it.
PROPOSE, COVERED = 0.55, 0.9
#: Sets that are compared with as many others in one step.
BLOCK = 128

_DRAWS = np.random.default_rng(7).integers(1, 2**63, (2, TOKENS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of one to four words is one shingle."""
    hashes, starts = word_hashes(texts)
    for low, high in zip(starts[:-1], starts[1:], strict=True):
        words = hashes[low:high]
        yield np.unique(shingles(words, min(WORDS, len(words)) or 1))


def set_key(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a set."""
    both = np.bitwise_xor.reduce(hashes, keepdims=True) + np.uint64(3) * hashes.sum(dtype=np.uint64, keepdims=True)
    return int(mix(both).view(np.int64)[0])


def least_hashes(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of TOKENS hash functions, cut to 32 bits."""
    least = np.full(TOKENS, 2**64 - 1, np.uint64)
    for low in range(0, len(hashes), 4096):
        part = hashes[low : low + 4096, None]
        np.minimum(least, ((part ^ _DRAWS[0]) * _DRAWS[1]).min(axis=0), out=least)
    return (least >> np.uint64(16)).astype(np.uint32).view(np.int32)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, tokens = [], [], []
        for hashes in shingle_sets(batch.column(1)):
            keys.append(set_key(hashes))
            sizes.append(len(hashes))
            tokens.append(least_hashes(hashes))
        flat = pa.array(np.concatenate(tokens) if tokens else np.zeros(0, np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, TOKENS, dtype=np.int32)), flat)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()), lists], ["id", "text_key", "key", "size", "tokens"])


def _child(path: F.Column) -> F.Column:
    """The bucket below ``path``: one token is sampled by the path itself, and its value decides."""
    at = F.pmod(F.xxhash64(path), F.lit(TOKENS)).cast("int")
    return F.xxhash64(path, F.get("tokens", at))


def small_buckets(sets: DataFrame) -> DataFrame:
    """``key``, ``tokens`` -> ``bucket``, ``key``: the buckets, of all runs, that are compared."""
    rows = sets.select("key", "tokens", F.explode(F.expr(f"sequence(1L, {RUNS}L)")).alias("p0"))
    for depth in range(1, DEPTH + 1):
        rows = rows.withColumn(f"p{depth}", _child(F.col(f"p{depth - 1}")))
    rows = stored(rows.drop("tokens", "p0"))
    found = None
    for depth in range(1, DEPTH + 1):
        sizes = rows.groupBy(f"p{depth}").agg(F.count("*").alias("n")).where("n > 1")
        rows = rows.join(sizes, f"p{depth}")
        done = rows if depth == DEPTH else rows.where(F.col("n") <= SMALL)
        done = done.select(F.col(f"p{depth}").alias("bucket"), "key")
        found = done if found is None else found.union(done)
        if depth < DEPTH:
            rows = stored(rows.where(F.col("n") > SMALL).drop("n", f"p{depth}"))
    return found


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within buckets that arrive sorted by bucket.

    A set that is very close to a leader of its bucket needs no comparison with the rest: by the triangle inequality
    whatever is similar to it is also linked to the leader.  All others become leaders.  A set is linked once to all
    leaders that hang together already, so a bucket gives no more links than it has sets.
    """
    bucket, leaders, keys, n = None, np.zeros((SMALL, TOKENS), np.int32), [], 0
    tied = np.zeros(SMALL, np.int64)
    for batch in batches:
        a, b = [], []
        tokens = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, TOKENS)
        for at, key, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), tokens, strict=True):
            if at != bucket:
                bucket, keys, n = at, [], 0
            alike = (leaders[:n] == own).sum(axis=1)
            near = np.flatnonzero(alike >= PROPOSE * TOKENS)
            ties, one_of_each = np.unique(tied[near], return_index=True)
            a.extend([key] * len(ties))
            b.extend(keys[i] for i in near[one_of_each])
            if len(ties) > 1:
                tied[:n][np.isin(tied[:n], ties)] = ties[0]
            if not len(near) or alike.max() < COVERED * TOKENS:
                if n == len(leaders):
                    leaders, tied = (np.concatenate([x, np.zeros_like(x)]) for x in (leaders, tied))
                leaders[n], tied[n] = own, ties[0] if len(ties) else n
                keys.append(key)
                n += 1
        links = pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)}).drop_duplicates()
        yield pa.RecordBatch.from_pandas(links, preserve_index=False)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        keep, sets = [], []
        for i, (hashes, key) in enumerate(zip(shingle_sets(batch.column(names.index("text"))), batch.column(names.index("key")).to_pylist(), strict=True)):
            if set_key(hashes) == key:  # rows with a repeated id may hold another text
                keep.append(i)
                sets.append(hashes.tobytes())
        kept = batch.select(["group", "part", "parts", "key", "copies"]).take(pa.array(keep, pa.int32()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sets, pa.binary())], [*kept.schema.names, "hashes"])


def _compare(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Exact similarities between two blocks of one group (or within one block)."""
    _, left, right = pair
    rows = rows.drop_duplicates("key")
    sets = [np.frombuffer(x, np.uint64) for x in rows["hashes"]]
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(owner) else owner
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    width = 1 << 14
    for low in range(0, int(tokens[-1]) + 1 if len(tokens) else 0, width):
        a, b = np.searchsorted(tokens, (low, low + width))
        seen = np.zeros((len(sets), width), np.float32)
        seen[owner[a:b], tokens[a:b] - low] = 1
        shared += seen @ seen.T
    linked = shared >= THRESHOLD * (size[:, None] + size[None, :] - shared) - 1e-3
    linked &= (size[:, None] > 0) & (size[None, :] > 0)
    np.fill_diagonal(linked, False)
    if left != right:
        part = rows["part"].to_numpy()
        linked &= part[:, None] != part[None, :]
    key, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
    root = np.arange(len(sets))
    while True:  # the smallest index that links lead to; keys are joined to it
        low = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root)))
        low = low[low]
        if (low == root).all():
            break
        root = low
    return pd.DataFrame({"key": key, "linked": linked @ copies, "other": key[root]})[linked.any(axis=1)]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links``, ``text_key`` and ``kept``.

    ``n_links`` counts the other documents whose similarity reaches the threshold, and ``class_id`` is the smallest
    id that can be reached over such links (the document's own id if it has none).  Documents with equal shingle sets
    are handled as one set with a count, so copies never meet each other.  ``kept`` marks the first document of a class.  Texts without a word have no links.
    Rows without an id keep a null class and no links.  Other columns are ignored.
    """
    docs = texts(docs, id_col, text_col)
    seen = stored(docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(_sketches, "id long, text_key long, key long, size int, tokens array<int>"))
    real = seen.where("id is not null and size > 0")
    own = F.struct("id", "text_key")
    sets = stored(real.groupBy("key").agg(F.count("*").alias("copies"), F.min(F.struct("id", "text_key", "tokens")).alias("x"))
                  .select("key", "copies", "x.id", "x.text_key", "x.tokens"))
    buckets = small_buckets(sets).join(sets.select("key", "tokens"), "key").select("bucket", "key", "tokens")
    links = buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_propose, "a long, b long")
    groups = stored(connected_components(links))

    parts = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    members = (groups.join(parts, "root").join(sets.select("key", "copies", "id"), F.col("node") == F.col("key"))
               .select("id", "key", "copies", F.col("root").alias("group"), "parts",
                       F.pmod(F.xxhash64("key"), F.col("parts")).cast("int").alias("part")))
    shingled = docs.join(members, "id").mapInArrow(
        _members, "group long, part int, parts int, key long, copies long, hashes binary")
    blocks = (shingled.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("group", F.least("part", "with").alias("left"), F.greatest("part", "with").alias("right"), "part", "key", "copies", "hashes"))
    near = stored(blocks.groupBy("group", "left", "right").applyInPandas(_compare, "key long, linked long, other long"))
    classes = connected_components(near.select(F.col("key").alias("a"), F.col("other").alias("b")))

    linked = near.groupBy("key").agg(F.sum("linked").alias("linked"))
    known = (sets.select("key", "copies", own.alias("least")).join(linked, "key", "left")
             .join(classes.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    firsts = known.groupBy("root").agg(F.min("least").alias("first"))
    known = known.join(firsts, "root").select(
        "key", "first", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = real.select("key", own.alias("own")).join(known, "key").select(
        "own.id", "first.id", "n_links", "own.text_key", (F.col("own") == F.col("first")).alias("kept"))
    alone = seen.where("id is null or size = 0").select("id", "id", F.lit(0).cast("long"), "text_key", F.lit(True))
    return out.union(alone).toDF("doc_id", "class_id", "n_links", "text_key", "kept")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, less all but the first document (by id, then text) of each class."""
    gone = near_duplicates(docs, id_col, text_col).where("not kept").select("doc_id", "text_key")
    return without_texts(docs, gone, id_col, text_col)
