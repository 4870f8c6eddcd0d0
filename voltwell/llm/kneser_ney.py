"""Text scoring with an interpolated modified Kneser-Ney bigram model that is counted in Spark.

Tasks reduce texts to sorted arrays of hashed words and word pairs with counts; a shuffle by key range merges them into
tables of sorted hash arrays, written to the folder that all machines share.  Scoring tasks map these files into memory
and find counts by binary search, so neither the driver nor a worker ever holds the model, and it may grow with the
corpus.  Pairs are keyed by 32 bits of each word's hash, single words by 64 bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwell.llm.shared import new_folder, stored, texts
from voltwell.llm.words import UNSPACED, word_hashes

BEGIN, END = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)
_HALF = np.uint64(32)
#: Tokens that one part of the pair table takes up, more or less.
PART = 4_000_000
#: Documents from which the borders between parts are taken.  They balance the parts and change no count.
BORDER_DOCS = 1000
#: What the tables count: pairs seen once (no value), other pairs, words, contexts (tokens; words that follow once,
#: twice, more often), and in how many contexts a word follows.
VALUES = {"once": 0, "pairs": 1, "words": 1, "contexts": 4, "follows": 1}
DEALT = pa.schema([("name", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
MERGED = "name string, part int, first string, file string, size string, keys binary, counts binary, seen array<double>"


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, an end after each, and where the texts start."""
    words, starts = word_hashes(column, UNSPACED)
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts))


def pairs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    before = np.concatenate([[BEGIN], words[:-1]]).astype(np.uint64)
    before[starts[:-1][starts[:-1] < len(words)]] = BEGIN
    return before >> _HALF << _HALF | words >> _HALF


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(values, first, axis=0) if len(keys) else values


def _dealt(name: str, keys: np.ndarray, values: np.ndarray, borders: np.ndarray) -> Iterator[tuple]:
    """Sorted keys with their values as one row per part."""
    at = np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])
    for part, (low, high) in enumerate(zip(at[:-1], at[1:], strict=True)):
        if high > low:
            yield name, part, keys[low:high].tobytes(), values[low:high].astype("<f4").tobytes()


def _even(parts: int) -> np.ndarray:
    """Borders for keys that are spread evenly over 64 bits."""
    return (np.arange(1, parts, dtype=np.float64) / parts * 2.0**64).astype(np.uint64)


def _count(borders: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            words, starts = tokens(batch.column(1))
            for name, keys, own in (("pairs", pairs(words, starts), borders), ("words", words, _even(len(borders) + 1))):
                keys, n = np.unique(keys, return_counts=True)
                rows += _dealt(name, keys, n[:, None], own)
            yield pa.RecordBatch.from_pylist([dict(zip(DEALT.names, row, strict=True)) for row in rows], DEALT)
    return run


def _store(folder: str, keys: np.ndarray, values: np.ndarray, name: str, part: int) -> tuple:
    files, root = fs.FileSystem.from_uri(folder)
    file = f"{name}-{uuid.uuid4().hex}"  # each attempt has a file of its own; the table lists those that count
    with files.open_output_stream(f"{root}/{file}", compression=None) as out:
        out.write(np.ascontiguousarray(keys, "<u8").tobytes())
        out.write(np.ascontiguousarray(values, "<f8" if name == "words" else "<f4").tobytes())
    return name, part, str(keys[0]), f"{folder}/{file}", str(len(keys)), None, None


def _merge(folder: str, parts: int):
    """Sum the counts of one part and write it; a part of the pair table also counts contexts and followers."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        name, part = key
        keys = np.concatenate([np.frombuffer(x, "<u8") for x in rows["keys"]])
        values = np.concatenate([np.frombuffer(x, "<f4").reshape(-1, VALUES[name]) for x in rows["counts"]]).astype(np.float64)
        keys, values = _summed(keys, values)
        n = values[:, 0]
        seen = [float(x) for x in ((n == 1).sum(), (n == 2).sum(), (n == 3).sum(), (n == 4).sum(), (n >= 3).sum(), n.sum(), len(n))]
        out = []
        if name == "pairs":
            for table, own in (("once", n == 1), ("pairs", n > 1)):
                if own.any():
                    out.append((*_store(folder, keys[own], values[own][:, : VALUES[table]], table, part), seen if not out else [0.0] * 7))
            context = np.stack([n, n == 1, n == 2, n > 2], axis=1).astype(np.float64)
            spread = lambda k: k << _HALF  # so that keys of 32 bits are dealt out evenly too
            for table, ids, counts in (("contexts", spread(keys >> _HALF), context), ("follows", spread(keys), np.ones((len(keys), 1)))):
                out += [(t, p, None, None, None, k, v, None) for t, p, k, v in _dealt(table, *_summed(ids, counts), _even(parts))]
        else:
            out.append((*_store(folder, keys, values, name, part), seen))
        out = pd.DataFrame(out, columns=["name", "part", "first", "file", "size", "keys", "counts", "seen"])
        return out
    return run


class HashArray:
    """Sorted keys with values in several files, which are mapped into memory where the file system allows it."""

    def __init__(self, name: str, files: list[tuple[int, str, int]]):
        self.width, self.kind = VALUES[name], "<f8" if name == "words" else "<f4"
        self.files = sorted(files)
        self.firsts = np.array([x[0] for x in self.files], np.uint64)

    def _open(self, file: str, size: int) -> tuple[np.ndarray, np.ndarray]:
        files, path = fs.FileSystem.from_uri(file)
        data = np.memmap(path, np.uint8, "r") if isinstance(files, fs.LocalFileSystem) else np.frombuffer(files.open_input_file(path).read(), np.uint8)
        return data[: 8 * size].view("<u8"), data[8 * size :].view(self.kind).reshape(size, self.width)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of sorted ``keys`` (one column of ones if the table has no values); 0 for keys it lacks."""
        out = np.zeros((len(keys), max(1, self.width)))
        at = np.append(np.searchsorted(keys, self.firsts), len(keys))
        for (_, file, size), low, high in zip(self.files, at[:-1], at[1:], strict=True):
            if high > low:
                own, values = self._open(file, size)
                place = np.minimum(np.searchsorted(own, keys[low:high]), size - 1)
                there = own[place] == keys[low:high]
                out[low:high][there] = values[place[there]] if self.width else 1
        return out


def discounts(seen: list[float]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many entries were seen 1, 2, 3 and 4 times."""
    y = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
    off = [i - (i + 1) * y * seen[i] / seen[i - 1] if seen[i - 1] else i / 2 for i in (1, 2, 3)]
    return np.array([0.0, *(min(max(x, 0.1), i - 0.1) for i, x in zip((1, 2, 3), off, strict=True))])


class Model:
    """The tables' files and a few totals: small enough to go to every task."""

    def __init__(self, rows: list, sums: dict[str, list[float]]):
        self.tables = {name: HashArray(name, [(int(r["first"]), r["file"], int(r["size"])) for r in rows if r["name"] == name]) for name in VALUES}
        self.pair_off, self.follow_off = discounts(sums["pairs"]), discounts(sums["follows"])
        self.tokens, self.distinct = sums["words"][5], sums["words"][6]
        one, two, more, total = *sums["follows"][:2], *sums["follows"][4:6]
        self.follows = max(total, 1.0)
        self.spare = float(self.follow_off[1:] @ [one, two, more]) / self.follows if total else 1.0

    def _counts(self, name: str, keys: np.ndarray) -> np.ndarray:
        own, at = np.unique(keys, return_inverse=True)
        found = self.tables[name].find(own)
        if name == "pairs":
            found += self.tables["once"].find(own)
        return found[at]

    def _less(self, counts: np.ndarray, off: np.ndarray) -> np.ndarray:
        return np.maximum(counts - off[np.minimum(counts, 3).astype(int)], 0)

    def logs(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every token its training count, its smoothed unigram and its Kneser-Ney log10 probability."""
        both = pairs(words, starts)
        n = self._counts("words", words)[:, 0]
        follows = self._counts("follows", both << _HALF)[:, 0]
        lower = self._less(follows, self.follow_off) / self.follows + self.spare / (self.distinct + 1)
        context = self._counts("contexts", both >> _HALF << _HALF)
        seen = np.maximum(context[:, 0], 1)
        weight = np.where(context[:, 0] > 0, context[:, 1:] @ self.pair_off[1:] / seen, 1.0)
        higher = self._less(self._counts("pairs", both)[:, 0], self.pair_off) / seen
        base = np.log10((n + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))
        return n, base, np.log10(higher + weight * lower)


def _borders(docs: DataFrame) -> np.ndarray:
    """Keys that cut the pair table into parts of about PART tokens, frequent contexts included."""
    n = docs.count()
    share = min(1.0, BORDER_DOCS / max(n, 1))

    def run(batches):
        for batch in batches:
            keys = np.sort(pairs(*tokens(batch.column(1))))
            few = keys[:: max(1, len(keys) // 1000)]
            yield pa.RecordBatch.from_pydict({"key": pa.array(few.view(np.int64)), "n": pa.array(np.full(len(few), len(keys) / len(few)))})

    rows = docs.sample(share, seed=1).mapInArrow(run, "key long, n double").toPandas()
    parts = int(rows["n"].sum() / share / PART) + 1
    keys, weight = np.sort(rows["key"].to_numpy().view(np.uint64)), len(rows) / parts
    return np.unique(keys[[int(i * weight) for i in range(1, parts)]]) if len(keys) else np.zeros(0, np.uint64)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Count all texts of ``docs``; null texts count as empty ones."""
    docs = texts(docs, id_col, text_col)
    folder = new_folder(docs.sparkSession, "model")
    borders = _borders(docs)
    parts = len(borders) + 1
    merge = _merge(folder, parts)
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    counted = docs.mapInArrow(_count(borders), "name string, part int, keys binary, counts binary")
    first = stored(counted.groupBy("name", "part").applyInPandas(merge, MERGED), "counts")
    second = stored(first.where("keys is not null").select("name", "part", "keys", "counts")
                    .groupBy("name", "part").applyInPandas(merge, MERGED), "counts")
    rows = first.where("file is not null").drop("keys", "counts").union(second.drop("keys", "counts")).collect()
    sums = {name: [0.0] * 7 for name in VALUES}
    for r in rows:
        name = "pairs" if r["name"] == "once" else r["name"]
        sums[name] = [a + b for a, b in zip(sums[name], r["seen"], strict=True)]
    return Model(rows, sums)


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = tokens(batch.column(1))
            per_token = np.zeros((len(words), 3))
            for low in range(0, len(starts) - 1, 256):
                at = starts[low : low + 257]
                n, base, score = model.logs(words[at[0] : at[-1]], at - at[0])
                per_token[at[0] : at[-1]] = np.stack([n > 0, base, score], axis=1)
            sums = np.add.reduceat(per_token, starts[:-1], axis=0) if len(starts) > 1 else per_token[:0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1]), pa.array(sums[:, 2])],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens, n_known, base_score, score, perplexity``.

    ``score`` is the model's log10 probability of the text and its end, ``base_score`` that of single words with half
    a count added.  A null text is scored as an empty one, which has an end only.
    """
    rows = texts(docs, id_col, text_col).mapInArrow(_score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return rows.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
