"""Best-fit decreasing packing of tokenised documents into sequences of a fixed length.

Only lengths matter to the packing, and there are at most ``CAPACITY`` of them.  Tasks tokenise and count pieces by
length; the driver packs the counts, a whole run of equal pieces at a time; tasks then look up where each piece went.
The outcome is that of best-fit decreasing over all single pieces, and no step grows with the number of documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from struct import pack as pack_ids
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltwell.llm.shared import stored, texts

CAPACITY = 2048
#: Words whose ids a worker remembers; the memory starts anew beyond it.
REMEMBERED = 1_000_000

#: How the vocabulary splits lower-case ASCII text, and the letters by which it writes bytes: printable ones stand for
#: themselves, the others follow from 256 on.
_ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - _PRINTED))}


class WordIds(dict):
    """Maps a blank-free piece of text to its token ids, as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, text: str) -> bytes:
        lower = text.lower()
        if lower.isalpha() and is_normalized("NFC", text) and "Σ" not in text:  # the vocabulary knows no final sigma
            ids = self._ids(lower.encode().decode("latin-1").translate(_BYTE_LETTERS))
        elif text.isascii() and "<|" not in text:
            found = b"".join(self[x] if x != text else self._bytes(self._ids(x.translate(_BYTE_LETTERS))) for x in _ASCII_PARTS.findall(lower))
            return self._keep(text, found)
        elif any(s in text for s in self.specials):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
            ids = [i for word, _ in split for i in self._ids(word)]
        return self._keep(text, self._bytes(ids))

    def _ids(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return pack_ids(f"<{len(ids)}I", *ids)

    def _keep(self, text: str, ids: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of a text.  The vocabulary drops white space and joins nothing across it."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_LOADED: dict[str, WordIds] = {}


def _pieces(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _LOADED.get(path) or _LOADED.setdefault(path, WordIds(path))
        task, seen = TaskContext.get().partitionId(), np.zeros(CAPACITY + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py() or "") + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * CAPACITY)):
                    own = ids[at : at + 4 * CAPACITY]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, crc32(own), task, int(seen[length])))
                    seen[length] += 1
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECE_COLUMNS)
    return run


PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]


class OpenSequences:
    """Counts of open sequences by free space, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _mark(self, free: int) -> None:
        node = free + self.size
        self.tree[node] = bool(self.runs[free])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, free: int, first: int, count: int) -> None:
        if free and count:
            self.runs[free].append((first, count))
            self._mark(free)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return a run of sequences (free space, first, count) with the least space for ``length``."""
        node = length + self.size
        while not self.tree[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        free = node - self.size
        first, count = self.runs[free].pop()
        self._mark(free)
        return free, first, count


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts`` pieces by length -> runs (length, first piece, first sequence, offset, pieces per sequence)."""
    free_space, runs, sequences = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            free, first, count = free_space.take(length) or (capacity, sequences, total)
            fresh = first == sequences
            each = min(free // length, total - done)
            used = min(count, (total - done) // each)
            runs.append((length, done, first, capacity - free, each))
            done += used * each
            free_space.add(free - each * length, first, used)
            if fresh:
                sequences += used
            else:
                free_space.add(free, first + used, count - used)
    return runs


def _place(runs: list[tuple]):
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    starts = (table[:, 0] << 48) + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            own = table[np.searchsorted(starts, (length << 48) + rank, "right") - 1]
            after = rank - own[:, 1]
            sequence, offset = own[:, 2] + after // own[:, 4], own[:, 3] + after % own[:, 4] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*PIECE_COLUMNS[:5], "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``tokenizer`` is the path of a tokenizer file, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    Each document's ids are followed by an end token 0, so that null and empty texts take one place.  Only documents
    over CAPACITY tokens are cut.  Repeated rows and rows without an id are packed like any other.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(texts(docs, id_col, text_col).mapInArrow(_pieces(path), ", ".join(f"{c} long" for c in PIECE_COLUMNS)), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    by_task = stored(by_task.withColumn("before", before), "lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranked = pieces.join(by_task, ["length", "task"]).select(*PIECE_COLUMNS[:5], (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(_place(best_fit(counts)), ", ".join(f"{c} long" for c in [*PIECE_COLUMNS[:5], "sequence_id", "offset"]))
