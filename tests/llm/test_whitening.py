"""Whitened vectors against numpy, with odd rows."""

import numpy as np

from tagseries.llm.whitening import identity_error, whiten


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) + 50
    odd = [(-1, None, 1), (-2, [float("nan")] * 6, 1), (-3, [None] * 6, 1), (-4, [float("inf")] * 6, 1), (-5, [], 1), (-6, [1.0, 2.0], 1)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>, n int")
    found = whiten(table, components=4)
    rows = {r["vec_id"]: r for r in found.collect()}
    assert set(rows) == {*range(3000), -6} and rows[-6]["whitened"] == [None, None]
    centred = vectors - vectors.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 3000)
    expected = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :4]
    whitened = np.array([rows[i]["whitened"] for i in range(3000)])
    assert np.allclose(whitened * np.sign(whitened[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert np.allclose(rows[0]["explained"], (variances / variances.sum())[::-1][:4])
    assert found.where("vec_id >= 0").agg(identity_error(found, 4)).first()[0] < 1e-9


def test_vectors_that_do_not_differ(spark):
    same = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (2, [1, 4])], "vec_id long, embedding array<long>")
    assert sorted((r["vec_id"], r["n"], r["sums"], abs(r["whitened"][0]) > 0.7, r["whitened"][1]) for r in whiten(same).collect()) == [
        (1, 3, [3, 8], True, None), (1, 3, [3, 8], True, None), (2, 3, [3, 8], True, None)]
    assert whiten(same.limit(0)).collect() == []
