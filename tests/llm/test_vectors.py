"""Whitening and hard negatives against direct computation over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives as hn
from strata.llm import whitening
from strata.llm.vectors import is_finite


def table(spark, x: np.ndarray, labels=None):
    labels = labels if labels is not None else [0] * len(x)
    return spark.createDataFrame([(i, lab, row.tolist(), "clash") for i, (lab, row) in enumerate(zip(labels, x))],
                                 "id long, label long, vector array<long>, best string").repartition(3)


@pytest.mark.parametrize("shape,count", [((400, 30), 5), ((300, 6), 32), ((5, 12), 8)])
def test_components_equal_a_direct_decomposition(spark, shape, count):
    x = np.random.default_rng(3).normal(1000, 50, shape).astype(np.int64)
    x = np.concatenate([x, np.repeat(x[:1], shape[0] // 3, axis=0)])  # a third of all rows are copies
    away = x - x.mean(axis=0)
    values, ways = np.linalg.eigh(away.T @ away / len(x))
    values, ways = values[::-1][:count], ways[:, ::-1][:, :count]
    rank = int((values > 1e-9 * values[0]).sum())
    rows = table(spark, x)
    model = whitening.fit(rows, "vector", count)
    assert len(model.explained) == rank and model.identity_error < 1e-9
    assert np.allclose(model.explained, (values / np.square(away).sum() * len(x))[:rank], rtol=1e-10)
    found = {r.id: r.out for r in rows.select("id", model.apply(F.col("vector")).alias("out")).collect()}
    white = np.array([found[i].whitened for i in range(len(x))])
    expected = away @ ways[:, :rank] / np.sqrt(values[:rank])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-7)
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert [found[i].deviation for i in range(len(x))] == exact


def test_vectors_that_do_not_vary_have_no_components(spark):
    for x in (np.ones((4, 3), np.int64), np.ones((1, 3), np.int64), np.ones((0, 3), np.int64)):
        rows = table(spark, x)
        model = whitening.fit(rows, "vector")
        assert model.n == len(x) and model.explained == []
        assert all(r.out.whitened == [] and r.out.deviation == 0
                   for r in rows.select(model.apply(F.col("vector")).alias("out")).collect())


def test_only_whole_vectors_are_finite(spark):
    rows = [([1.0, 2.0],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],)]
    found = spark.createDataFrame(rows, "x array<float>").select(is_finite(F.col("x")).alias("ok")).collect()
    assert [r.ok for r in found] == [True, False, False, False, False, True]


@pytest.mark.parametrize("length,most", [(3, 5), (64, 200), (64, 100_000), (1000, 3000)])
def test_products_from_remainders_are_exact(length, most):
    random = np.random.default_rng(5)
    a, b = (random.integers(-most, most + 1, (n, length)) for n in (7, 9))
    a[0], b[0], b[1] = most, most, -most  # the largest products there are
    primes = hn.primes_for(length, most)
    assert (hn.inner_products(hn.remainders(a, primes), hn.remainders(b, primes), primes) == a @ b.T).all()


def test_products_that_would_not_be_exact_are_refused():
    with pytest.raises(ValueError):
        hn.primes_for(64, 10**8)


def brute(x, labels, anchors, positives, negatives):
    out = []
    for a in anchors:
        score = x @ x[a]
        order = np.lexsort((np.arange(len(x)), -score))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:positives]:
            fits = [j for j in order if labels[j] != labels[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out += [(a, p, k + 1, j, score[p], score[j]) for k, j in enumerate(fits[:negatives])]
    return sorted(map(tuple, np.array(out).tolist()))


@pytest.mark.parametrize("group_bytes", [1000, 10**9])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(hn, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(hn, "TILE_ROWS", 64)
    random = np.random.default_rng(9)
    x = random.integers(-9, 30, (400, 5))
    x[100:230] = x[100]  # copies, so that most scores are tied
    labels = random.integers(0, 3, 400)
    labels[7] = 99  # an anchor without positives
    rows = table(spark, x, labels.tolist())
    rows = rows.unionByName(spark.createDataFrame([(None, 1, [1] * 5, ""), (999, None, [1] * 5, "")], rows.schema))
    found = hn.hard_negatives(rows, F.col("id") % 7 == 0, 3, 4).collect()
    assert sorted(map(tuple, found)) == brute(x, labels, range(0, 400, 7), 3, 4)


def test_without_rows_there_are_no_negatives(spark):
    assert hn.hard_negatives(table(spark, np.ones((0, 3), np.int64)), F.lit(True)).collect() == []
