"""Benchmark passages in documents, copied or paraphrased, by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with document frequencies from the whole corpus, and a randomised singular value
decomposition, computed over partitions of passages, gives their latent space.  Every window of every document is
projected into it; windows with a high cosine to a passage are candidates, and so are those that hold much of its weight,
however short it is and whatever stands around it.  A candidate counts if enough of the passage's
words stand in it in order (longest common subsequence), and if in addition, where the wording differs more, the words of
the passage's last sentence, which holds the answer, are there.

The benchmark is worked through in blocks of ``BLOCK`` passages, so what goes to each task has a fixed bound.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwell.llm.shared import stored, texts, without_texts
from voltwell.llm.words import word_hashes

BLOCK = 400
#: Words of a window, and words between the starts of windows.
WINDOW, STEP = 64, 16
#: Benchmark items are cut into passages of at most so many words; shorter ones than LEAST are common phrases.
PASSAGE, LEAST = 64, 8
COSINE = 0.35
#: Share of a passage's own weight that makes a window a candidate at any cosine.
HELD = 0.35
#: Windows of a document that are compared together.
SPAN = 256
#: Shares of a passage's words that must follow in order: for a copy, and for a paraphrase that has the answer too.
COPIED, PARAPHRASED, ANSWERED = 0.75, 0.55, 0.8


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sentences = [s for s in re.split(r"(?<=[.!?])\s+", (text or "").strip()) if s]
            words, _ = word_hashes(pa.array([text or "", sentences[-1] if sentences else ""]))
            answer = len(word_hashes(pa.array(sentences[-1:], pa.string()))[0])
            words, answer = words[: len(words) - answer], words[len(words) - answer :]
            cuts = list(range(0, max(1, len(words) - LEAST), PASSAGE))
            for low, high in zip(cuts, [*cuts[1:], len(words)], strict=True):
                if high - low >= LEAST:
                    rows.append((item, words[low:high].tobytes(), np.unique(answer).tobytes()))
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["item", "words", "answer"])


def _document_counts(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            words, starts = word_hashes(batch.column(1))
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[at] == words
            doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[known]
            counts += np.bincount(np.unique(doc * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
            docs += len(starts) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(vocabulary))), pa.array(np.append(docs, counts))], ["term", "n"])
    return run


def _rows(batch: pa.RecordBatch, vocabulary: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of passages, of length 1."""
    out = np.zeros((batch.num_rows, len(vocabulary)))
    for i, words in enumerate(batch.column(batch.schema.get_field_index("words")).to_pylist()):
        np.add.at(out[i], np.searchsorted(vocabulary, np.frombuffer(words, np.uint64)), 1)
    out *= weight
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def latent_space(passages: DataFrame, vocabulary: np.ndarray, weight: np.ndarray, rank: int, rounds: int = 3) -> np.ndarray:
    """An orthonormal basis (terms by dimensions) of the leading right singular vectors of the passages' TF-IDF matrix.

    With as many dimensions as passages no passage loses a part of its vector.

    Each round multiplies a random start by the matrix and its transpose, which every partition does for its own rows.
    """
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((len(vocabulary), min(rank, len(vocabulary)))))[0]
    for _ in range(rounds):
        def multiply(batches, basis=basis):
            total = np.zeros(basis.shape)
            for batch in batches:
                own = _rows(batch, vocabulary, weight)
                total += own.T @ (own @ basis)
            yield pa.RecordBatch.from_pydict({"product": [total.astype(np.float32).tobytes()]})

        parts = passages.mapInArrow(multiply, "product binary").toLocalIterator()
        total = sum(np.frombuffer(r["product"], np.float32).reshape(basis.shape).astype(np.float64) for r in parts)
        basis = np.linalg.qr(total + 1e-12 * basis)[0]
    return basis.astype(np.float32)


def common_subsequence(passage: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, 64 and more positions at a time in the bits of one number."""
    places: dict[int, int] = {}
    for i, w in enumerate(passage):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for w in words:
        if match := row & places.get(w, 0):
            row = (row + match | row - match) & full
    return len(passage) - row.bit_count()


def _search(vocabulary: np.ndarray, weight: np.ndarray, rare: float, basis: np.ndarray, items: list):
    passages = [np.frombuffer(r["words"], np.uint64) for r in items]
    answers = [frozenset(np.frombuffer(r["answer"], np.uint64).tolist()) for r in items]
    vectors = _rows(pa.RecordBatch.from_pydict({"words": [r["words"] for r in items]}), vocabulary, weight).astype(np.float32) @ basis
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # What each term adds to a window's product with each passage; then a row for all other words, and one for no word.
    adds = np.vstack([basis * weight[:, None].astype(np.float32) @ vectors.T, np.zeros((2, len(items)), np.float32)])
    mass = np.concatenate([weight**2, [rare**2, 0]])
    terms = [np.unique(np.searchsorted(vocabulary, p), return_counts=True) for p in passages]
    held = np.array([HELD * np.linalg.norm(n * weight[t]) for t, n in terms])

    def found(words: np.ndarray) -> Iterator[tuple[int, float, float]]:
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        at = np.where(vocabulary[at] == words, at, len(vocabulary))
        count, more = -(-max(1, len(words) - WINDOW + STEP) // STEP), WINDOW // STEP - 1
        steps = np.full((count + more, STEP), len(vocabulary) + 1)
        steps.flat[: len(at)] = at
        for first in range(0, count, SPAN):
            own = steps[first : first + SPAN + more]
            products, total = (sum(x[own[:, k]] for k in range(STEP)) for x in (adds, mass))
            products, total = (sum(x[k : len(own) - more + k] for k in range(more + 1)) for x in (products, total))
            size = np.sqrt(np.maximum(total, 1e-9))[:, None]
            for i, j in zip(*np.nonzero(products >= np.minimum(COSINE * size, held)), strict=True):
                low = (first + i) * STEP
                near = words[max(0, low - STEP) : low + WINDOW + STEP].tolist()
                share = common_subsequence(passages[j].tolist(), near) / len(passages[j])
                if share >= COPIED or share >= PARAPHRASED and len(answers[j].intersection(near)) >= ANSWERED * len(answers[j]):
                    yield j, float(products[i, j] / size[i, 0]), share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            words, starts = word_hashes(batch.column(1))
            for doc, key, low, high in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), starts[:-1], starts[1:], strict=True):
                if high > low:
                    rows += [(doc, key, items[j]["item"], cosine, share) for j, cosine, share in found(words[low:high])]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "text_key", "item_id", "cosine", "overlap"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, text_key, item_id, cosine, overlap``.

    ``overlap`` is the largest share of a passage's words that follow in order, ``text_key`` the xxhash64 of the text.
    Null and empty texts hold nothing, and items of fewer than LEAST words are not looked for.
    """
    docs = texts(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    passages = stored(texts(benchmark, "item_id", "text").mapInArrow(_passages, "item long, words binary, answer binary"), "passages")
    blocks = -(-passages.count() // BLOCK)
    out = "doc_id long, text_key long, item_id long, cosine double, overlap double"
    found = docs.sparkSession.createDataFrame([], out)
    for block in range(blocks):
        own = passages.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        items = own.collect()  # about BLOCK passages of two PASSAGE words at most
        if not items:
            continue
        vocabulary = np.unique(np.concatenate([np.frombuffer(r["words"], np.uint64) for r in items]))
        rows = docs.mapInArrow(_document_counts(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
        counts = np.zeros(len(vocabulary) + 1)
        for r in rows:
            counts[r["term"]] = r["n"]
        n, seen = max(counts[-1], 1), counts[:-1]
        weight = np.log((n + 1) / (seen + 1)) + 1e-3
        basis = latent_space(own, vocabulary, weight, len(items))
        found = found.union(docs.mapInArrow(_search(vocabulary, weight, float(np.log((n + 1) / 2)), basis, items), out))
    return found.groupBy("doc_id", "text_key", "item_id").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark."""
    return without_texts(docs, benchmark_leaks(docs, benchmark, id_col, text_col), id_col, text_col)
