"""Laws of the seeded samplers, and SMOTE checked against brute-force neighbours."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.operators import sampling


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(11)
    rows = [(int(i), int(rng.random() < 0.07)) for i in range(1, 2001)]
    return spark.createDataFrame(rows, "abon_id long, target int")


def _as_dict(df, col):
    return {r["abon_id"]: r[col] for r in df.collect()}


def test_stratified_split_quotas_and_repeatability(labelled):
    out = sampling.stratified_split(labelled, 0.2, seed=42)
    parts = _as_dict(out, "part")
    assert len(parts) == labelled.count()
    n = labelled.count()
    counts = {r["target"]: r["count"] for r in labelled.groupBy("target").count().collect()}
    hold = {r["target"]: r["count"] for r in out.filter("part = 'holdout'").groupBy("target").count().collect()}
    assert sum(hold.values()) == math.ceil(0.2 * n)
    for c, n_c in counts.items():
        assert abs(hold.get(c, 0) - 0.2 * n_c) < 1
    shuffled = labelled.repartition(7).orderBy(F.rand(5))
    assert _as_dict(sampling.stratified_split(shuffled, 0.2, seed=42), "part") == parts


def test_kfold_sizes_and_repeatability(labelled):
    out = sampling.kfold_assign(labelled, 5, seed=42)
    folds = _as_dict(out, "fold")
    n = len(folds)
    sizes = [list(folds.values()).count(k) for k in range(5)]
    assert sizes == [n // 5 + (1 if k < n % 5 else 0) for k in range(5)]
    assert _as_dict(sampling.kfold_assign(labelled.repartition(3), 5, seed=42), "fold") == folds


def test_undersample_exact_count(labelled):
    out = sampling.undersample(labelled, 0.75, seed=42)
    n0 = labelled.filter("target = 0").count()
    assert out.filter("target = 0").count() == math.floor(n0 * 0.75)
    assert out.filter("target = 1").count() == labelled.filter("target = 1").count()
    assert out.select("abon_id").distinct().count() == out.count()
    again = sampling.undersample(labelled.repartition(5), 0.75, seed=42)
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in out.collect())


def test_class_weights(labelled):
    out = sampling.class_weights(labelled)
    n0 = labelled.filter("target = 0").count()
    n1 = labelled.filter("target = 1").count()
    w = {r["target"]: r["weight"] for r in out.select("target", "weight").distinct().collect()}
    assert w == {0: 1.0, 1: pytest.approx(n0 / n1)}


def _knn_sets(points: np.ndarray, k: int) -> list[set[int]]:
    """For each point, every other point whose distance is within its k-th smallest distance."""
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    out = []
    for i in range(len(points)):
        kth = np.sort(d[i])[k - 1]
        out.append(set(np.where(d[i] <= kth + 1e-9)[0]))
    return out


def _check_interpolation(synth: np.ndarray, positives: np.ndarray, allowed: list[set[int]]) -> None:
    for s in synth:
        ok = False
        for i, x in enumerate(positives):
            for j in allowed[i]:
                step = positives[j] - x
                moving = np.abs(step) > 1e-12
                if not moving.any():
                    ok = np.allclose(s, x)
                else:
                    u = (s[moving] - x[moving]) / step[moving]
                    ok = np.allclose(u, u[0], atol=1e-9) and -1e-12 <= u[0] < 1 and np.allclose(
                        s, x + u[0] * step, atol=1e-9)
                if ok:
                    break
            if ok:
                break
        assert ok, f"synthetic row {s} is not between a point and one of its neighbours"


@pytest.mark.parametrize("exact,rank_limit", [(True, 5), (False, 20)])
def test_smote_rows_lie_between_neighbours(spark, exact, rank_limit):
    rng = np.random.default_rng(7)
    pos = np.round(rng.normal(size=(15, 3)) * [1.0, 10.0, 0.1], 3)
    pos[3] = pos[4]  # a repeated point
    rows = [(i, 1, *map(float, p)) for i, p in enumerate(pos)]
    rows += [(100 + i, 0, *map(float, rng.normal(size=3))) for i in range(40)]
    df = spark.createDataFrame(rows, "abon_id long, target int, a double, b double, c double")
    out = sampling.oversample(df, ["a", "b", "c"], k=5, seed=42, exact=exact, candidates=20)
    synth = out.filter("is_synthetic")
    assert synth.count() == 40 - 15
    assert synth.filter(F.col("abon_id").isNotNull()).count() == 0
    assert out.filter("NOT is_synthetic").count() == 55
    values = np.array([[r["a"], r["b"], r["c"]] for r in synth.collect()])
    _check_interpolation(values, pos, _knn_sets(pos, min(rank_limit, len(pos) - 1)))


def test_smote_with_few_positives_uses_all_of_them(spark):
    rows = [(1, 1, 0.0), (2, 1, 1.0), (3, 1, 3.0)] + [(10 + i, 0, float(i)) for i in range(8)]
    df = spark.createDataFrame(rows, "abon_id long, target int, a double")
    out = sampling.oversample(df, ["a"], k=5, seed=1)
    synth = [r["a"] for r in out.filter("is_synthetic").collect()]
    assert len(synth) == 5 and all(0.0 <= s <= 3.0 for s in synth)
