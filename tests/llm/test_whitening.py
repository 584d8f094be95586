"""Whitening against NumPy's eigenvalues on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import jobs, whitening

VECTORS = "vec_id long, embedding array<float>, x string, n int"


def whole(vector):
    return [int(np.floor(np.float64(np.float32(c)) * 64)) + 1_000_000 for c in vector]


def test_components_match_numpy(spark, workdir):
    rng = np.random.default_rng(6)
    sound = (rng.standard_normal((400, 20)) @ rng.standard_normal((20, 20))).tolist()
    rows = [(i, v) for i, v in enumerate(sound + sound[:90] + [[0.0] * 20] * 200)]
    odd = [None, [], [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0]]
    table = [(*r, "mine", 1) for r in rows + [(1000 + i, v) for i, v in enumerate(odd)]]
    spark.createDataFrame(table, VECTORS).repartition(5).write.parquet(f"{workdir}/embeddings.parquet")
    found = jobs.whiten_embeddings(spark, workdir).toPandas().sort_values(["vec_id", "component"])
    assert list(found.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(found) == 16 * len(rows) and (found["identity_error"] < 1e-9).all() and found["identity_error"].nunique() == 1

    fit = sorted({tuple(whole(v)) for _, v in rows})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    assert (found["n"] == n).all()
    deviation = {i: sum((n * x - s) ** 2 for x, s in zip(whole(v), sums)) for i, v in rows}
    assert all(deviation[i] == d for i, d in zip(found["vec_id"], found["deviation"]))
    moved = np.array(fit, float) - np.array(sums) / n
    values, axes = np.linalg.eigh(moved.T @ moved / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert np.allclose(found["explained"].to_numpy().reshape(-1, 16), values / (moved**2).sum() * n, rtol=1e-9)
    want = (np.array([whole(v) for _, v in rows], float) - np.array(sums) / n) @ axes / np.sqrt(values)
    got = found["whitened"].to_numpy().reshape(-1, 16)
    assert np.allclose(got, want * np.sign((got * want).sum(axis=0)), atol=1e-7)


def test_flat_directions_and_empty_tables(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], None, 0) for i in range(9)], VECTORS)
    rows = whitening.whiten(line).collect()
    assert all(len(r["whitened"]) == 1 and r["explained"][0] == pytest.approx(1) for r in rows)
    one = whitening.whiten(line.limit(1)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["identity_error"]) for r in one] == [(1, 0, [], None)]
    empty = whitening.whiten(line.limit(0))
    assert empty.count() == 0 and empty.columns == whitening.whiten(line).columns


@pytest.mark.parametrize("size", [1, 2, 5, 64, 129])
def test_factor_and_rotations(size):
    rng = np.random.default_rng(size)
    data = rng.standard_normal((3 * size, size)) * np.logspace(0, -4, size)
    matrix = data.T @ data
    factor, order = whitening.pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix[order][:, order])
    turned = whitening.one_sided_jacobi(factor) if size > 1 else factor
    lengths = np.sort((turned**2).sum(axis=0))
    assert np.allclose(lengths, np.linalg.eigvalsh(matrix), rtol=1e-8)
