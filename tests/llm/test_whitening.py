"""Whitening against a dense eigendecomposition, on small rows made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.llm import whitening
from moodmill.llm.whitening import fit_whitening

SCHEMA = "vec_id long, v array<double>, vector string, rows string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", "y") for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def check(spark, vectors, fit):
    fit = np.unique(np.array(fit), axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, parts = values[::-1], parts[:, ::-1]
    model = fit_whitening(table(spark, vectors), "v")
    assert model.count == len(fit)
    assert np.allclose(model.variances, values[:4], rtol=1e-9)
    assert np.allclose(np.abs((model.components * parts[:, :4]).sum(0)), 1, atol=1e-9)
    assert model.identity_error < 1e-9 and math.isclose(model.total_variance, values.sum(), rel_tol=1e-9)
    got = table(spark, vectors).select("vec_id", model.whiten(F.col("v")).alias("w")).where("vec_id < 5").collect()
    for row in got:
        want = (np.array(vectors[row["vec_id"]]) - fit.mean(0)) @ parts[:, :4] / np.sqrt(values[:4])
        assert np.allclose(np.abs(row["w"]), np.abs(want), atol=1e-7)


@pytest.mark.parametrize("directions", [1, 3, 16])
def test_components_match_dense_decomposition(spark, monkeypatch, directions):
    monkeypatch.setattr(whitening, "DIRECTIONS", directions)
    rng = np.random.default_rng(directions)
    good = (rng.standard_normal((300, 9)) * np.geomspace(1, 1000, 9)).tolist()
    odd = [[1.0] * 8 + [None], [1.0] * 8 + [math.nan], [1.0] * 8 + [math.inf], [1.0, 2.0], []]
    check(spark, good + good[:40] + odd, good)


def test_wide_vectors_stop_before_all_directions(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((400, 60)) * np.r_[90, 50, 30, 20, np.full(56, 0.01)]).tolist()
    check(spark, good, good)


def test_tables_without_variance_or_vectors(spark):
    assert fit_whitening(table(spark, [None, [], [None]]), "v") is None
    assert fit_whitening(table(spark, []), "v") is None
    same = table(spark, [[1.0, 2.0, 3.0]] * 5 + [None])
    model = fit_whitening(same, "v")
    assert (model.count, model.total_variance, model.identity_error) == (1, 0, 0)
    got = [r["w"] for r in same.select(model.whiten(F.col("v")).alias("w")).collect()]
    assert got.count([None] * 3) == 5 and got.count(None) == 1
    line = fit_whitening(table(spark, [[float(k), 2.0 * k, 0.0] for k in range(9)]), "v")
    assert [v > 0 for v in line.variances] == [True, False, False]
    assert np.allclose(line.components.T @ line.components, np.eye(3))
