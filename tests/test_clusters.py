"""Groups of near points across block borders, and dense points of crowded and of sparse blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tessera.plans import clusters, places


@pytest.mark.parametrize("disc", [False, True])
def test_groups_cross_the_borders_of_blocks(spark, disc):
    # Made-up points, with a chain of steps of exactly the radius.
    at = np.random.default_rng(2).integers(-120, 120, (700, 2)).tolist() + [[500 + 7 * i, -3] for i in range(60)]
    rows = [(i * 31 % 1009, i % 2 if i < 700 else 5, *p) for i, p in enumerate(at)]
    points = spark.createDataFrame(rows, "id long, kind long, y long, x long")
    found = clusters.near_groups(points, "id", {"y": 7, "x": 7}, {"y": 3, "x": 3}, apart="kind", disc=disc)
    places_, kinds = np.array(at), np.array([r[1] for r in rows])
    apart = np.abs(places_[:, None] - places_)
    near = (apart ** 2).sum(axis=2) <= 49 if disc else (apart <= 7).all(axis=2)
    root = clusters.connect(len(rows), *np.nonzero(near & (kinds[:, None] == kinds)))
    ids = np.array([r[0] for r in rows])
    expected = {int(ids[i]): int(ids[root == root[i]].min()) for i in range(len(rows))}
    got = [(r["id"], r["group"]) for r in found.collect()]
    assert len(got) == len(rows) and dict(got) == expected
    assert 20 < len(set(expected.values())) < 700


def test_crowded_blocks_have_the_dense_points_of_sparse_ones(monkeypatch):
    at = np.unique(np.random.default_rng(4).integers(-40, 40, (1500, 2)), axis=0)
    rows = [(y, x, 1 + (y * x) % 3, by, bx) for y, x in at.tolist() for by in range((y - 3) // 16, (y + 3) // 16 + 1)
            for bx in range((x - 3) // 16, (x + 3) // 16 + 1)]
    batch = pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["lat_e4", "lon_e4", "n", "by", "bx"])
    found = []
    for crowded in (0, 10_000):
        monkeypatch.setattr(places, "CROWDED", crowded)
        found.append(sorted(tuple(r.values()) for b in places._dense_in_blocks(3, 14, 16)([batch]) for r in b.to_pylist()))
    weight = 1 + (at[:, 0] * at[:, 1]) % 3
    around = [int(weight[((at - p) ** 2).sum(axis=1) <= 9].sum()) for p in at]
    assert found[0] == found[1] == [tuple(p) for p, n in zip(at.tolist(), around) if n >= 14]
    assert 50 < len(found[0]) < len(at)
