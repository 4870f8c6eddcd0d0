"""Whitening, clustering and line removal against brute force and odd rows.  All vectors and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from voltwell.llm import clustering, line_dedup, queries, whitening

VECTORS = "vec_id long, embedding array<float>, x int, id string, cluster string, text_key string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "i", "c", "k") for i, v in vectors], VECTORS)


def grid(vector):
    return [math.floor(64 * c) for c in vector]


@pytest.fixture(scope="module")
def vectors():
    """Vectors of six components with repeated rows and ids, ties, and rows that can't be used."""
    rng = random.Random(5)
    near = lambda: [float(np.float32(rng.gauss(3 * (j % 2), 1 + j))) for j in range(6)]
    rows = [(i, near()) for i in range(300)]
    rows += [rows[3], rows[3], (3, near()), (400, rows[7][1]), (None, near())]
    rows += [(500, None), (501, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (502, [float("nan")] * 6), (503, [float("-inf")] * 6), (504, []), (505, [1.0])]
    return rows


def usable(vectors, size):
    return [(i, v) for i, v in vectors if v and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]


def test_whitening_matches_a_decomposition_of_the_covariance(spark, vectors):
    got = defaultdict(list)
    for r in whitening.whiten(table(spark, vectors), components=4).collect():
        got[r["vec_id"], r["component"]].append(r)
    rows = [(i, [c + whitening.SHIFT for c in grid(v)]) for i, v in usable(vectors, 6)]
    fit = sorted({tuple(x) for _, x in rows})
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    mean = np.array(sums) / n
    covariance = np.cov(np.array(fit).T, bias=True)
    values, parts = np.linalg.eigh(covariance)
    assert sum(map(len, got.values())) == 4 * len(rows)
    signs = {}
    for i, x in rows:
        deviation = sum((n * c - s) ** 2 for c, s in zip(x, sums, strict=True))
        for k in range(1, 5):
            value = values[-k]
            white = (np.array(x) - mean) @ parts[:, -k] / math.sqrt(value)
            same = [r for r in got[i, k] if r["deviation"] == deviation]
            assert same
            for r in same:
                sign = signs.setdefault(k, 1 if r["whitened"] * white > 0 else -1)
                assert r["whitened"] == pytest.approx(sign * white, abs=1e-9)
                assert (r["n"], r["explained"]) == (n, pytest.approx(value / np.trace(covariance)))
                assert r["identity_error"] < 1e-9


def test_whitening_finds_dependent_columns_and_small_variances():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(500, 5)) * [1e4, 10, 1, 1e-2, 1e-3]
    data = np.column_stack([base, base[:, 0] * 2, np.zeros(500)])
    factor = whitening.pivoted_cholesky(data.T @ data)
    assert np.allclose(factor @ factor.T, data.T @ data) and factor.shape[1] in (5, 6)
    values, directions = whitening.rotate_apart(whitening.pivoted_cholesky(base.T @ base))
    assert np.allclose(values, np.linalg.svd(base, compute_uv=False) ** 2, rtol=1e-9)
    assert np.allclose(directions.T @ directions, np.eye(5), atol=1e-12)
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_whitening_without_variance_gives_no_rows(spark, rows):
    assert whitening.whiten(table(spark, rows)).collect() == []


def lloyd(rows, clusters, rounds):
    """(id, vector) -> cluster, distance and the final centroids, one vector at a time."""
    key = lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centroids = [x for _, x in sorted(rows, key=key)[:clusters]]
    apart = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b, strict=True))
    for step in range(rounds + 1):
        nearest = [min((apart(x, c), k) for k, c in enumerate(centroids)) for _, x in rows]
        for k in range(len(centroids) if step < rounds else 0):
            own = [x for (_, x), (_, c) in zip(rows, nearest, strict=True) if c == k]
            if own:
                centroids[k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    return nearest, centroids


@pytest.mark.parametrize("width, clusters", [(4, 5), (6, 400), (1, 1)])
def test_clusters_match_one_vector_at_a_time(spark, vectors, width, clusters):
    rows = [(i, grid(v)) for i, v in usable(vectors, 6)]
    nearest, centroids = lloyd(rows, clusters, 3)
    inertia = defaultdict(int)
    for distance, c in nearest:
        inertia[c] += distance
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    want = sorted((i is None, i or 0, c, d, inertia[c], sum(inertia.values()), digest(c)) for (i, _), (d, c) in zip(rows, nearest, strict=True))
    found = clustering.cluster_vectors(table(spark, vectors).repartition(3), clusters=clusters, size=6, width=width)
    assert sorted((r[0] is None, r[0] or 0, *r[1:]) for r in found.collect()) == want


def test_clusters_of_nothing_and_of_copies(spark):
    assert clustering.cluster_vectors(table(spark, [(1, None), (2, [1.0])]), size=6).collect() == []
    found = clustering.cluster_vectors(table(spark, [(i, [1.0, 2.0]) for i in range(20)]), clusters=3, size=2).collect()
    assert {tuple(r)[1:5] for r in found} == {(0, 0, 0, 0)} and len(found) == 20


def brute_lines(rows, min_docs, min_length):
    """Per row: text that stays, number of lines, number of dropped ones."""
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    keyed = [(i, [(lower(x.strip(" \t\n\v\f\r")), x) for x in (t or "").split("\n")]) for i, t in rows]
    holders = defaultdict(set)
    for i, lines in keyed:
        for key, _ in lines:
            holders[key].add(i)
    gone = lambda key: len(key) >= min_length and len(holders[key]) >= min_docs
    kept = [(i, [x for key, x in lines if not gone(key)], len(lines)) for i, lines in keyed]
    return [(i, "\n".join(x), n, n - len(x)) for i, x, n in kept]


@pytest.mark.parametrize("min_docs, min_length", [(3, 1), (2, 0), (4, 5)])
def test_frequent_lines_match_brute_force(spark, min_docs, min_length):
    rng = random.Random(2)
    pool = ["Menu", " menu\t", "MENU\r", "École", "école", "ÉCOLE", "", "  ", "a ", "a", "Straße 1", "x, y", " ", "İ", "Next page", "next  page"]
    rows = [(i, "\n".join(rng.choice([*pool, f"own {rng.random()}"]) for _ in range(rng.randint(1, 9)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n"), (53, "\n\n"), (4, rows[4][1]), (4, rows[4][1]), (5, "Menu\nother"), (None, "Menu\n1"), (None, None)]
    rows.append((60, "\n".join(f"line {i % 7000}" if i % 3 else "Menu" for i in range(30_000))))
    docs = spark.createDataFrame([(i, t, "k", 1, "l") for i, t in rows], "doc_id long, text string, text_key string, id int, lines string")
    got = line_dedup.without_frequent_lines(docs, min_docs, min_length).select("doc_id", "text", "n_lines", "n_dropped").collect()
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(order, got)) == sorted(map(order, brute_lines(rows, min_docs, min_length)))
    assert line_dedup.without_frequent_lines(docs.limit(0)).collect() == []


def test_jobs_over_a_folder(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "text").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(i, n, gone, digest(text)) for i, text, n, gone in brute_lines([tuple(r) for r in docs], 10, 1)]
    assert sorted(map(tuple, queries.documents_without_frequent_lines(spark, mid_dir).collect())) == sorted(want)
    vectors = {r["vec_id"]: grid(r["embedding"]) for r in spark.read.parquet(os.path.join(mid_dir, "embeddings.parquet")).collect()}
    rows = list(vectors.items())
    nearest, _ = lloyd(rows, 16, 3)
    got = {r["vec_id"]: (r["distance"], r["cluster"]) for r in queries.vector_clusters(spark, mid_dir).collect()}
    assert got == {i: near for (i, _), near in zip(rows, nearest, strict=True)}
    white = queries.whitened_vectors(spark, mid_dir)
    assert white.count() == 16 * len(rows) and dict(white.dtypes)["deviation"] == "bigint"
    assert white.where("deviation is null or identity_error > 1e-9").count() == 0
