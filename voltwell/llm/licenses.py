"""License notices in texts: known phrases, and an exact containment join with notice templates.

A template is met where a stretch of text, a quarter longer than the template, holds at least ``CONTAINED`` of its
distinct words.  Words are ordered by how many documents of the corpus hold them, rarest first.  To reach the threshold a
stretch must hold one of a template's first few words (prefix filter), lie near it (positional filter) and have enough
words left (length filter); only such stretches are counted, and none that meets the threshold is missed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwell.llm.shared import texts

CONTAINED = 0.8

#: Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening words of common license notices, with the label that they give.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}

_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z as a-z."""
    return (text or "").encode("utf-8", "replace").translate(_SPACED).split()


def _frequencies(known: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(1):
                counts.update(known.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})
    return run


class Template:
    def __init__(self, text: str, label: str, frequency: dict[bytes, int]):
        ordered = sorted(set(words_of(text)), key=lambda w: (frequency.get(w, 0), w))
        self.label, self.words = label, frozenset(ordered)
        self.least = math.ceil(CONTAINED * len(ordered))
        self.prefix = frozenset(ordered[: len(ordered) - self.least + 1])
        self.reach = math.ceil(len(words_of(text)) / CONTAINED)

    def best(self, words: list[bytes]) -> int:
        """The most distinct template words within ``reach`` words that include a prefix word."""
        return self.blocks(words)[0]

    def blocks(self, words: list[bytes]) -> tuple[int, list[tuple[int, int, int]]]:
        """The result of ``best``, and every block of text that meets the threshold.

        A block is its first word, its last word and its number of distinct template words.  Blocks do not overlap:
        their squared numbers add up to the most, so notices in a row are neither merged nor cut anew across their borders.
        """
        if len(words) < self.least:
            return 0, []
        most, near, upto = 0, [], 0
        for at in (i for i, w in enumerate(words) if w in self.prefix):
            for i in range(max(upto, at - self.reach + 1), min(len(words), at + self.reach)):
                if words[i] in self.words:
                    near.append(i)
            upto = max(upto, min(len(words), at + self.reach))
        held: Counter = Counter()
        low, met = 0, []
        for high, i in enumerate(near):
            held[words[i]] += 1
            while near[low] <= i - self.reach or held[words[near[low]]] > 1:
                held[words[near[low]]] -= 1
                if not held[words[near[low]]]:
                    del held[words[near[low]]]
                low += 1
            most = max(most, len(held))
            if len(held) >= self.least:
                seen: set[bytes] = set()
                for k in range(high, low - 1, -1):
                    if words[near[k]] not in seen:
                        seen.add(words[near[k]])
                        if len(seen) >= self.least:
                            met.append((near[k], i, len(seen)))
        # The best choice among the blocks up to each one, in order of their ends.
        ends, value, chosen = [last for _, last, _ in met], [0], [(0, -1)]
        for k, (first, _, n) in enumerate(met):
            before = bisect_left(ends, first, 0, k)
            own = value[before] + n * n
            value.append(max(value[-1], own))
            chosen.append((before, k) if own > value[-2] else chosen[-1])
        out = []
        before, k = chosen[-1]
        while k >= 0:
            out.append(met[k])
            before, k = chosen[before]
        return most, out[::-1]


def _places(words: list[bytes], phrase: bytes) -> list[int]:
    joined, found, at = b" " + b" ".join(words) + b" ", [], -1
    while (at := joined.find(b" " + phrase + b" ", at + 1)) >= 0:
        found.append(joined.count(b" ", 0, at))
    return found


_NOTICE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])


def _scan(phrases: dict[str, str], templates: list[Template]):
    known = {p.encode(): label for p, label in phrases.items()}
    parts = {p: frozenset(p.split()) for p in known}
    of_interest = frozenset().union(*parts.values(), *(t.words for t in templates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                there = of_interest.intersection(words)
                places = {label: at for p, label in known.items() if parts[p] <= there and (at := _places(words, p))}
                starts = [i for at in places.values() for i in at]
                labels, score = set(places), 1.0 if places else 0.0
                notices = []
                for t in templates:
                    if len(t.words & there) >= t.least and t.prefix & there:
                        most, blocks = t.blocks(words)
                        score = max(score, most / len(t.words))
                        if blocks:
                            labels.add(t.label)
                        notices += [(t.label, first, last, n / len(t.words)) for first, last, n in blocks]
                for p, label in known.items():
                    spans = [(at, at + len(p.split()) - 1) for at in places.get(label, ())]
                    own = [n for n in notices if n[0] == label]
                    notices += [(label, low, high, 1.0) for low, high in spans if not any(n[1] <= low and high <= n[2] for n in own)]
                rows.append((len(words), len(starts), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(places)), ",".join(sorted(labels)), score,
                             [dict(zip(_NOTICE.names, n, strict=True)) for n in sorted(notices, key=lambda n: n[1:3])]))
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(_NOTICE)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                             ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"])
    return run


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, notices``.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word`` are their smallest and largest start.
    ``labels`` adds those of the templates that are met, and ``score`` is the largest share of a template found (1 for
    a phrase).  ``notices`` lists every block of text that gives a label, with its place.  A null text is an empty one; a document without a notice has empty labels.  Two phrases must not share
    a label.
    """
    docs = texts(docs, id_col, text_col)
    known = frozenset(w for t in templates for w in words_of(t))
    counts = docs.mapInArrow(_frequencies(known), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {r["word"].encode(): r["n"] for r in counts.collect()}  # one row per template word at most
    found = _scan(phrases, [Template(t, label, frequency) for t, label in templates.items()])
    return docs.mapInArrow(found, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double, "
                                  "notices array<struct<label: string, first_word: long, last_word: long, share: double>>")


def license_blocks(scanned: DataFrame) -> DataFrame:
    """``scan_licenses`` -> one row per notice: ``doc_id, label, first_word, last_word, share``.

    Words are numbered from 0.  A phrase inside a longer notice with the same label is a part of it.
    """
    return scanned.select("doc_id", F.inline("notices"))
