"""Whitened vectors against exact fractions, with odd rows. All vectors are made up for the tests."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from dedupkit.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, deviation string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)


def exact_covariance(x):
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = [[n * v - s for v, s in zip(row, sums)] for row in x]
    return np.array([[float(Fraction(sum(r[i] * r[j] for r in centred), n**3)) for j in range(len(sums))] for i in range(len(sums))]), [sum(v * v for v in r) for r in centred]


def test_whitened_as_exact_fractions_say(spark, tmp_path):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 7).astype(np.float32).tolist()
    bad = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [1.0, float("-inf"), 0.0, 0.0, 0.0]]
    rows = good + good[:3] + bad
    frame(spark, rows).drop("deviation").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    x = [[int(np.floor(64 * v)) + 1_000_000 for v in r] for r in good + good[:3]]
    covariance, deviations = exact_covariance(x)
    values, axes = np.linalg.eigh(covariance)
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 303 * 5 and {r["n"] for r in found} == {303}
    mean = np.mean(x, axis=0)
    for r in found:
        i, k = r["vec_id"], 5 - r["component"]
        assert r["deviation"] == deviations[i]
        assert abs(r["whitened"]) == pytest.approx(abs((np.array(x[i]) - mean) @ axes[:, k]) / values[k] ** 0.5, rel=1e-6, abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / np.trace(covariance), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_covariance_is_exact_for_far_and_large_values(spark):
    vectors = [[1e9 + 64.0 * i, float(i % 3), -3e10] for i in range(50)]
    rows = frame(spark, vectors)
    model = whitening.fit(rows)
    covariance, _ = exact_covariance([[int(64 * np.float32(v)) for v in r] for r in vectors])
    assert len(model.variances) == 2  # the third dimension is constant
    assert np.allclose(model.axes * model.variances @ model.axes.T, covariance, rtol=1e-12, atol=1e-12 * covariance.max())
    whitened = whitening.whiten(rows, model)
    assert whitened.columns == ["vec_id", "embedding", "deviation", "whitened"] and whitened.count() == 50


def test_nothing_to_whiten(spark, tmp_path):
    same = frame(spark, [[1.0, 2.0]] * 3)
    assert whitening.fit(same).axes.shape == (2, 0)
    assert [r["whitened"] for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[]] * 3
    frame(spark, [None]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError):
        whitening.fit(frame(spark, [[1.0], [1.0, 2.0]]))
