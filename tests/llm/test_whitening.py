"""Whitening against numpy's own decomposition, on small vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from cablake.llm import jobs, whitening


def test_updates_of_rank_one_match_a_full_decomposition():
    rng = np.random.default_rng(1)
    for d in (1, 2, 7, 30):
        rows = np.vstack((rng.normal(size=(3 * d, d)) * 10.0 ** rng.integers(-6, 3, d), np.zeros(d), np.eye(d), np.eye(d)[:1] * 5))
        found = whitening.Spectrum.of(rows, len(rows), np.zeros(d))
        scatter = rows.T @ rows
        largest = np.abs(scatter).max()
        assert np.allclose(found.axes.T @ found.axes, np.eye(d), atol=1e-11)
        assert np.allclose(found.values, np.linalg.eigvalsh(scatter), atol=1e-12 * largest)
        assert np.allclose((found.axes * found.values) @ found.axes.T, scatter, atol=1e-11 * largest)


@pytest.mark.parametrize("partitions", [1, 20])
def test_whitened_vectors_are_uncorrelated(spark, partitions):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 1e6
    x[:, 3] = x[:, 4]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "id long, embedding array<double>")
    found = whitening.fit(frame.repartition(partitions), components=20)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert found.n == 500 and len(found.variances) == 11
    assert np.allclose(found.variances, values[:11], rtol=1e-7) and np.isclose(found.trace, values.sum())
    assert np.allclose(found.mean, x.mean(0), rtol=1e-12)
    rows = np.array([r.whitened for r in found.apply(frame).orderBy("id").collect()])
    error = np.abs(np.cov(rows.T, bias=True) - np.eye(11)).max()
    assert error < 1e-6 and found.identity_error(frame) < 1e-6


def test_job_on_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = rng.normal(size=(60, 5))
    rows = [(k, v.tolist()) for k, v in enumerate(good)]
    rows += [(100, None), (101, [1.0, None, 1.0, 1.0, 1.0]), (102, [float("nan")] * 5), (103, [float("inf")] * 5), (104, [])]
    rows += [(200, [1.0, 2.0]), (201, [1.0, 2.0]), (202, [3.0, 2.0]), (300, [4.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * good.astype(np.float32).astype(float)).astype(int) + 1_000_000
    main = found[found.vec_id < 100]
    assert len(main) == 300 and set(main.n) == {60} and main.identity_error.max() < 1e-9
    deviations = ((60 * x - x.sum(0)) ** 2).sum(1)
    assert dict(zip(main.vec_id, main.deviation)) == dict(enumerate(deviations.tolist()))
    shares = np.linalg.eigvalsh(np.cov(x.T))[::-1]
    assert np.allclose(main.groupby("component").explained.first(), shares / shares.sum())
    assert sorted(found.vec_id[found.vec_id >= 100]) == [200, 201, 202]
