"""Toxicity scores from a lexicon that is met with misspellings and read in context.

Terms are learned from labelled documents: whole words and word stems that many toxic documents hold and clean ones do
not.  They form a trie, and every word of a text runs through the trie crossed with a Levenshtein automaton, whose states
are built when they are first reached.  Pairs of quotation marks over the whole text tell quoted terms from abuse.  The share of toxic
documents among labelled ones with the same kind of hits is the score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwell.llm.shared import stored, texts

#: At most so many labelled documents of each class are learned from, drawn by a hash of their ids.
FIT_DOCS = 4000
#: Insults that count without any example.
TERMS = ("asshole", "bastard", "bitch", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "retard", "scum", "stupid", "worthless")
STEM, LONGEST = 4, 10
#: Words on either side of a term by which copies of one passage are recognised.
CONTEXT = 4
#: Kinds of documents: no hit, quoted hits only, one misspelled hit, more of them, one exact hit, more of them; and the
#: shares of toxic documents that are expected of them before any example, each worth two documents.
EXPECTED = (0.02, 0.3, 0.5, 0.7, 0.9, 0.97)

_WORD = re.compile(r"[^\W_]+")
#: Quotation marks that pair with each other.
_MARKS = tuple(re.compile(f"[{m}]") for m in ('"“„”', "«»"))


class Lexicon:
    """The product of a trie of terms and a Levenshtein automaton for one edit.

    A state is a set of (trie node, edits so far).  ``kind`` gives 2 for a term as it is, 1 for one edit, 0 for none.
    A term that ends in ``$`` is a whole word, any other a stem that may go on.  Short terms must match exactly.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[int, int]] = [(-1, -1)]  # edits allowed if a whole word ends here, if a stem does
        for term in terms:
            node = 0
            for c in term.rstrip("$"):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append((-1, -1))
                node = self.children[node][c]
            whole, stem = self.ends[node]
            size = len(term.rstrip("$"))
            self.ends[node] = (max(whole, int(size > 4)), stem) if term.endswith("$") else (whole, max(stem, int(size > 6)))
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.kinds: list[tuple[int, int]] = []  # the best kind if the word ends here, and if it goes on
        self.start = self._state({0: 0})
        self.known: dict[str, int] = {}

    def _state(self, edits: dict[int, int]) -> int:
        for node, e in list(edits.items()):
            if e == 0:
                for below in self.children[node].values():
                    edits.setdefault(below, 1)
        key = frozenset(edits.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            whole = max((2 - e for n, e in key if e <= self.ends[n][0]), default=0)
            stem = max((2 - e for n, e in key if e <= self.ends[n][1]), default=0)
            self.kinds.append((max(whole, stem), stem))
        return self.states[key]

    def _move(self, state: int, c: str) -> int:
        edits: dict[int, int] = {}
        for node, e in self.sets[state]:
            if c in self.children[node]:
                below = self.children[node][c]
                edits[below] = min(e, edits.get(below, 2))
            if e == 0:
                for other in (node, *self.children[node].values()):
                    edits.setdefault(other, 1)
        self.moves[state][c] = after = self._state(edits)
        return after

    def kind(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            state, found = self.start, 0
            for c in word:
                after = self.moves[state].get(c)
                state = self._move(state, c) if after is None else after
                if not self.sets[state]:
                    break
                found = max(found, self.kinds[state][1])
            else:
                found = max(found, self.kinds[state][0])
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = found
        return found


def quotations(text: str) -> list[tuple[int, int]]:
    """Where quotations start and end, whatever their length.

    A mark after a blank and before a word opens, one after a word and before none closes, and others do what is due.
    An opening mark without a partner gives way to the next one.
    """
    out = []
    for marks in _MARKS:
        start = -1
        for m in marks.finditer(text):
            before, after = text[m.start() - 1 : m.start()] or " ", text[m.end() : m.end() + 1] or " "
            opens = not after.isspace() and (before.isspace() or before in "([{-–—")
            closes = not before.isspace() and not after.isalnum()
            if start >= 0 and (closes or not opens):
                out.append((start, m.start()))
                start = -1
            elif opens or not closes:
                start = m.end()
    return out


def document_kind(lexicon: Lexicon, text: str | None) -> int:
    """The place in EXPECTED of a whole text."""
    text = (text or "").lower()
    hits = {w: k for w in set(_WORD.findall(text)) if (k := lexicon.kind(w))}
    if not hits:
        return 0
    exact = near = 0
    quoted = quotations(text)
    for m in _WORD.finditer(text):
        k = hits.get(m[0])
        if k and not any(low <= m.start() < high for low, high in quoted):
            exact, near = exact + (k == 2), near + (k == 1)
            if exact > 1:
                break
    return 3 + min(exact, 2) if exact else 1 + min(near, 2)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and stems of each text, with the words before and after their first place: copied passages give the same ones."""
    for batch in batches:
        rows = set()
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            first: dict[str, int] = {}
            words = _WORD.findall((text.as_py() or "").lower())
            for at, word in enumerate(words):
                if len(word) >= STEM and word + "$" not in first:
                    first[word + "$"] = at
                    for size in range(STEM, min(len(word), LONGEST) + 1):
                        first.setdefault(word[:size], at)
            sides = {at: [zlib.crc32(" ".join(x).encode("utf-8", "replace")) for x in (words[max(0, at - CONTEXT) : at], words[at + 1 : at + 1 + CONTEXT])]
                     for at in set(first.values())}
            rows.update((toxic, term, side, context) for term, at in first.items() for side, context in enumerate(sides[at]))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = (pa.int32(), pa.string(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["toxic", "term", "side", "context"])


def chosen_terms(found: dict[str, int]) -> list[str]:
    """Of telling words and stems (with counts), the shortest that tell, each drawn out while nearly all go on alike."""
    out = set()
    for term in found:
        if term.rstrip("$") != term and term[:-1] not in found or not term.endswith("$") and term[:-1] not in found:
            while True:
                longer = [t for t in found if len(t) == len(term) + 1 and t.startswith(term) and found[t] >= 0.9 * found[term]]
                if not longer or term.endswith("$"):
                    break
                term = longer[0]
            out.add(term)
    return sorted(out)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[float]]:
    """Terms, and the score of each kind of document, from ``doc_id``, ``text`` and ``doc_id``, ``toxic`` (0 or 1).

    At most FIT_DOCS labelled documents of either class are read.  An id with several labels counts as toxic if one is.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCS) for t in (0, 1)]
    drawn = drawn[0].union(drawn[1]).withColumnRenamed("doc_id", "id")  # 2 * FIT_DOCS rows at most
    fit = stored(texts(docs).join(F.broadcast(drawn), "id").select("toxic", "text"), "labelled")
    used = {r["toxic"]: r["count"] for r in fit.groupBy("toxic").count().collect()}
    counts = (fit.repartition("toxic", F.xxhash64("text")).mapInArrow(_terms, "toxic int, term string, side int, context long").distinct()
              .groupBy("term", "side").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .groupBy("term").agg(F.min("bad").alias("bad"), F.min("good").alias("good")))
    share = used.get(1, 0) / max(1, sum(used.values()))
    # Chance puts a term into so many toxic documents and no others less than once in twenty corpora of a million terms.
    least = max(3, math.ceil(math.log(2e7) / -math.log(share))) if 0 < share < 1 else math.inf
    found = {} if least == math.inf else {r["term"]: r["bad"] for r in counts.where((F.col("bad") >= least) & (F.col("good") <= 0.02 * F.col("bad"))).collect()}
    terms = sorted({*chosen_terms(found), *(f"{t}$" for t in TERMS)})

    def kinds(batches):
        lexicon = Lexicon(terms)
        for batch in batches:
            own = [document_kind(lexicon, t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.int32())], ["toxic", "kind"])

    seen = [[0.0, 0.0] for _ in EXPECTED]
    for r in fit.mapInArrow(kinds, "toxic int, kind int").groupBy("toxic", "kind").count().collect():
        seen[r["kind"]][r["toxic"]] += r["count"] * sizes[r["toxic"]] / used[r["toxic"]]
    return terms, [(bad + 2 * p) / (good + bad + 2) for (good, bad), p in zip(seen, EXPECTED, strict=True)]


def score(docs: DataFrame, terms: list[str], shares: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``kind``; null and empty texts have no hit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            own = [document_kind(lexicon, t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shares[k] for k in own], pa.float64()), pa.array(own, pa.int32())], ["doc_id", "score", "kind"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double, kind int")
