"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its ``TOP`` most frequent n-grams of one to three characters in order.  A document gets such
a list of its own, and goes to the language whose ranks differ least from it: an n-gram counts the distance between its
two ranks, or ``TOP`` if the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltwell.llm.shared import texts
from voltwell.session import ship_package

TOP = 300
UNKNOWN = "und"
#: Texts that score less are in none of the languages of the profiles: least scores by the number of distinct n-grams, with
#: straight lines between.  A few words of any language in the same script can score like a known one, so those stay.
FOREIGN = ((20, 0.1), (60, 0.3))
BLOCK = 1 << 20


def _letters(text: str) -> np.ndarray:
    """Lower-case letters as numbers from 1 to 1023 and one 0 for all that stands between words.

    Latin, Greek and Cyrillic letters keep their code points; letters of further scripts share numbers with them.
    """
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    known = code < len(_IS_LETTER)
    letter = np.where(known, _IS_LETTER[np.where(known, code, 0)], True)
    out = np.where(letter, np.where(code < 1024, code, code % 1023 + 1), 0).astype(np.uint32)
    return out


_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x30000)])


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text and their counts.  Blanks count at the edge of a word only."""
    keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for low in range(0, len(text), BLOCK):  # two characters of overlap keep n-grams across blocks
        c = np.concatenate([np.zeros(int(low == 0), np.uint32), _letters(text[max(0, low - 2) : low + BLOCK]), np.zeros(1, np.uint32)])
        c = c[np.concatenate([[True], (c[1:] > 0) | (c[:-1] > 0)])]
        pairs, threes = c[:-1] << 10 | c[1:], c[:-2] << 20 | c[1:-1] << 10 | c[2:]
        threes = threes[c[1:-1] > 0]
        own, n = np.unique(np.concatenate([c[c > 0], pairs[pairs > 1023], threes]), return_counts=True)
        keys, counts = (own, n) if not len(keys) else _add(np.concatenate([keys, own]), np.concatenate([counts, n]))
    return keys, counts


def _add(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own, at = np.unique(keys, return_inverse=True)
    return own, np.bincount(at, counts, len(own)).astype(np.int64)


def _ranked(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The TOP most frequent n-grams in order; ties by the n-gram itself."""
    if len(keys) > TOP:
        least = np.partition(counts, -TOP)[-TOP]
        keys, counts = keys[counts >= least], counts[counts >= least]
    return keys[np.lexsort((keys, -counts))][:TOP]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language of a whole task, so that few rows are shuffled."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        own: dict[str, list] = {}
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            own.setdefault(lang, []).append(ngrams(text.as_py() or ""))
        for lang, parts in own.items():
            parts.append(held.get(lang, (np.zeros(0, np.uint32), np.zeros(0, np.int64))))
            held[lang] = _add(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    for lang, (keys, counts) in held.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """``text``, ``lang`` -> the ranked n-grams of every language (TOP numbers each)."""
    ship_package(labelled.sparkSession)
    counts = (labelled.where("lang is not null").select("text", "lang").mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= TOP).collect()
    out: dict[str, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        out.setdefault(r["lang"], []).append(r["gram"])
    return out


def _predict(known: dict[str, list[int]]):
    langs = sorted(known)
    order = {lang: np.argsort(np.array(known[lang], np.uint32)) for lang in langs}
    sorted_keys = {lang: np.array(known[lang], np.uint32)[order[lang]] for lang in langs}

    def distance(grams: np.ndarray, lang: str) -> float:
        at = np.minimum(np.searchsorted(sorted_keys[lang], grams), len(order[lang]) - 1)
        apart = np.abs(order[lang][at] - np.arange(len(grams)))
        return float(np.where(sorted_keys[lang][at] == grams, apart, TOP).mean()) / TOP

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores, sizes = [], [], []
            for text in batch.column(1):
                grams = _ranked(*ngrams(text.as_py() or ""))
                sizes.append(len(grams))
                if not len(grams) or not langs:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                apart = sorted((distance(grams, lang), lang) for lang in langs)
                found.append(apart[0][1])
                scores.append(1 - apart[0][0])
            known_language = np.array(scores) >= np.interp(sizes, *zip(*FOREIGN, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(known_language, pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "known"])
    return run


def identify(docs: DataFrame, known: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score`` (1: ranks as in the profile, 0: no n-gram shared).

    Null texts and texts without a letter are ``und`` with score 0; equal distances go to the first code in order.
    """
    return texts(docs, id_col, text_col).mapInArrow(_predict(known), "doc_id long, lang_pred string, score double, known boolean").drop("known")


def in_known_language(docs: DataFrame, known: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the profiles; those without a letter go."""
    ship_package(docs.sparkSession)
    predict = _predict(known)

    @F.pandas_udf("boolean")
    def is_known(text: pd.Series) -> pd.Series:
        column = pa.array(text, pa.string())
        return next(predict([pa.RecordBatch.from_arrays([column, column], ["id", "text"])])).column("known").to_pandas()

    return docs.where(is_known(text_col))
