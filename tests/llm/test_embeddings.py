"""Embedding operators against brute force over small tables made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paygrid.llm import hard_negatives, vector_dedup, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n string, component string, score string"
ODD = [None, [], [float("nan")] * 8, [1.0] * 7 + [None], [float("inf")] + [0.0] * 7, [0.0] * 8, [0.5, 0.25]]


def table(spark, vectors, labels=None, odd=True):
    """Made-up vectors with odd ones after them, and columns that clash with the results'."""
    rows = [[float(x) for x in v] for v in vectors] + (ODD if odd else [])
    labels = list(labels if labels is not None else np.arange(len(vectors)) % 3) + [1] * (len(ODD) if odd else 0)
    return spark.createDataFrame([(i, v, None if label is None else int(label), "n", "c", "s")
                                  for i, (v, label) in enumerate(zip(rows, labels))], SCHEMA).repartition(5)


def usable(rows, dims=8):
    """Ids and vectors that count, shorter ones filled up with zeros."""
    kept = [(r["vec_id"], r["embedding"]) for r in rows if r["embedding"] is not None
            and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    return [i for i, _ in kept], np.array([list(v) + [0.0] * (dims - len(v)) for _, v in kept])


@pytest.fixture(scope="module")
def clustered():
    """Vectors around a few directions, some of them copies of each other."""
    rng = np.random.default_rng(3)
    near = rng.standard_normal((12, 8))[rng.integers(0, 12, 260)] + 0.25 * rng.standard_normal((260, 8))
    near /= np.linalg.norm(near, axis=1)[:, None]
    return np.concatenate([near, near[:20], np.tile(near[0], (40, 1))]).astype(np.float32)


def test_whitening_equals_a_dense_decomposition(spark, clustered):
    df = table(spark, clustered)
    ids, x = usable(df.collect())
    x = np.floor(256 * x)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whitening.whiten(df).toPandas()
    assert len(got) == 4 * len(ids) and (got["n"] == len(fit)).all() and (got["identity_error"] < 1e-10).all()
    away = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).astype(int)
    for component in range(1, 5):
        own = got[got["component"] == component].set_index("vec_id").loc[ids]
        expected = (x - fit.mean(axis=0)) @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected @ own["whitened"])
        assert np.allclose(sign * own["whitened"], expected, atol=1e-9)
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-10)
        assert (own["deviation"] == away).all()


def test_whitening_with_little_or_no_variance(spark):
    assert whitening.whiten(table(spark, [], odd=False)).count() == 0
    assert whitening.whiten(table(spark, [[1, 2]] * 3, odd=False)).count() == 0
    line = whitening.whiten(table(spark, [[0, 0], [1, 1], [2, 2]], odd=False)).toPandas()
    assert line["component"].tolist() == [1, 1, 1] and np.allclose(line["explained"], 1)
    assert sorted(abs(line["whitened"].round(6))) == [0, 1.224745, 1.224745]


def test_deviation_beyond_a_long_is_null(spark):
    rows = whitening.whiten(table(spark, [[1e9, 0], [0, 1e7], [5, 5]], odd=False)).collect()
    assert {r["deviation"] for r in rows} == {None}


def test_eigenpairs_when_the_search_space_restarts():
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    matrix = (basis * np.linspace(1, 2, 200) ** 4) @ basis.T
    values, axes, _ = whitening.leading_eigenpairs(lambda w: matrix @ w, 200, 4)
    assert np.allclose(values, np.linspace(1, 2, 200)[:-5:-1] ** 4, rtol=1e-13)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12


def links(ids, x, least=0.95):
    ids, x = zip(*[(i, v / np.linalg.norm(v)) for i, v in zip(ids, x) if v.any()])
    near = np.array(x) @ np.array(x).T >= least
    groups = {i: {i} for i in ids}
    for a, b in zip(*np.nonzero(near)):
        if groups[ids[a]] is not groups[ids[b]]:
            groups[ids[a]] |= groups[ids[b]]
            for member in groups[ids[a]]:
                groups[member] = groups[ids[a]]
    return {i: (int(n) - 1, min(groups[i])) for i, n in zip(ids, near.sum(axis=1))}


def test_near_vectors_equal_all_pairs(spark, clustered, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_BLOCK", 16)  # a cell takes many blocks
    df = table(spark, clustered)
    expected = links(*usable(df.collect()))
    got = vector_dedup.near_vectors(df.unionByName(df.filter("vec_id < 9"))).collect()
    assert sorted(r["vec_id"] for r in got) == sorted(r["vec_id"] for r in df.collect())
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got}
    assert found == {r["vec_id"]: expected.get(r["vec_id"], (0, r["vec_id"])) for r in got}
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_pairs_at_the_threshold_are_mostly_found(spark):
    """Pairs far from all others at a cosine just above the threshold: the hardest ones for cells."""
    rng = np.random.default_rng(5)
    x, z = rng.standard_normal((2, 1500, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    z -= (z * x).sum(axis=1)[:, None] * x
    z /= np.linalg.norm(z, axis=1)[:, None]
    got = vector_dedup.near_vectors(table(spark, np.concatenate([x, 0.951 * x + np.sqrt(1 - 0.951 ** 2) * z]), odd=False))
    assert got.filter("n_links > 0").count() >= 0.97 * 3000


def test_near_vectors_of_an_empty_table(spark):
    assert vector_dedup.near_vectors(table(spark, [], odd=False)).count() == 0


def mined(ids, x, labels, is_anchor):
    x, out = np.floor(256 * x).astype(int), set()
    for i in range(len(ids)):
        if not is_anchor(ids[i]):
            continue
        score = x @ x[i]
        order = [k for k in sorted(range(len(ids)), key=lambda k: (-score[k], ids[k])) if k != i]
        for p in [k for k in order if labels[k] == labels[i]][:5]:
            fits = [k for k in order if labels[k] != labels[i] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            out |= {(ids[i], ids[p], rank, ids[k], score[p], score[k]) for rank, k in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("looks", [1, 4])
def test_hard_negatives_equal_all_scores(spark, clustered, monkeypatch, looks):
    monkeypatch.setattr(hard_negatives, "SENT_AT_ONCE", 100)  # several batches of anchors
    monkeypatch.setattr(hard_negatives, "FIRST_LOOK", 0.05)  # thresholds that start too high
    monkeypatch.setattr(hard_negatives, "LOOKS", looks)
    labels = np.random.default_rng(1).integers(0, 4, len(clustered)).tolist()
    labels[7] = None
    labels[20] = 99  # the only one of its label
    df = table(spark, clustered, labels)
    rows = [r for r in df.collect() if r["label"] is not None]
    ids, x = usable(rows)
    label = {r["vec_id"]: r["label"] for r in rows}
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == mined(ids, x, [label[i] for i in ids], lambda i: i % 10 == 0)


def test_hard_negatives_without_anchors(spark, clustered):
    assert hard_negatives.mine(table(spark, clustered), F.lit(False)).count() == 0
    assert hard_negatives.mine(table(spark, [], odd=False), F.lit(True)).count() == 0


def test_candidates_leave_out_no_pair_that_reaches_its_threshold():
    rng = np.random.default_rng(2)
    rows, anchors = rng.standard_normal((400, 24)) * np.linspace(0.1, 3, 24), rng.standard_normal((30, 24))
    least = rng.uniform(4, 20, 30)
    a, r = hard_negatives.candidates(rows, anchors, least)
    found = set(zip(a.tolist(), r.tolist()))
    needed = set(zip(*(x.tolist() for x in np.nonzero(anchors @ rows.T >= least[:, None]))))
    assert needed <= found and len(found) < 2 * len(needed) + 400
