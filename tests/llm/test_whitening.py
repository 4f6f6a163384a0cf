"""Whitening of made-up vectors, compared with a dense eigendecomposition."""

import numpy as np
import pytest

from clicklens.llm import whitening
from clicklens.llm.whitening import principal_axes, whiten

VECTORS = "vec_id long, embedding array<float>, n string"


def dense(rows):
    x = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    return x, fit, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("width", [3, 60])
def test_equals_a_dense_decomposition(spark, width):
    rng = np.random.default_rng(width)
    vectors = (rng.standard_normal((400, width)) * np.linspace(1, 1.3, width)).tolist()
    rows = [(i, v, "made up") for i, v in enumerate(vectors + vectors[:50] + [vectors[0]] * 300)]
    odd = [(-1, None, None), (-2, [float("nan")] * width, None), (-3, [None] * width, None), (-4, [float("inf")] * width, None)]
    found = whiten(spark.createDataFrame(rows + odd, VECTORS)).toPandas().sort_values(["vec_id", "component"])
    x, fit, values, axes = dense(rows)
    size, k = len(fit), min(4, width)
    assert len(found) == k * len(rows) and set(found.n) == {size}
    whitened = (x - fit.mean(axis=0)) @ axes[:, :k] / np.sqrt(values[:k])
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(-1, k)), np.abs(whitened), atol=1e-9)
    assert np.allclose(found.explained[:k], values[:k] / values.sum(), rtol=1e-10)
    exact = [sum((size * int(c) - int(s)) ** 2 for c, s in zip(row, fit.sum(axis=0))) for row in x]
    assert found.deviation.tolist() == np.repeat(exact, k).tolist()
    assert found.identity_error.max() < 1e-9


def test_close_and_equal_variances():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    values = np.concatenate([[5.0, 5.0, 4.999, 4.998], np.linspace(4.99, 4, 86)])
    matrix = turn * values @ turn.T
    found, axes = principal_axes(lambda q: matrix @ q, 90, 4)
    assert np.allclose(found, values[:4], rtol=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-9


def test_passes_take_as_many_tasks_as_the_data_needs(spark, monkeypatch):
    tasks, summed = [], whitening._summed
    monkeypatch.setattr(whitening, "_summed", lambda fit, *rest: tasks.append(fit.rdd.getNumPartitions()) or summed(fit, *rest))
    rows = spark.range(300).selectExpr("id as vec_id", "array(rand(1), rand(2)) as embedding").repartition(40)
    monkeypatch.setattr(whitening, "TASK_BYTES", 2400)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert whiten(rows).count() == 600
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(tasks) == {2}


def test_odd_tables(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, None), (2, [], None)], VECTORS)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (2, [1.0, 2.0], None)], VECTORS)).collect()
    assert len(same) == 6 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same} == {(1, 0, None, None, 0.0)}
    # A shorter vector is filled with zeros; distances beyond a long are null.
    mixed = whiten(spark.createDataFrame([(1, [1.0], None), (2, [1.0, 2.0], None), (3, [1e30, 0.0], None)], VECTORS)).collect()
    assert {r.n for r in mixed} == {3} and {r.deviation for r in mixed} == {None}
