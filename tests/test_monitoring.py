"""Lift by decile against a pandas computation; drift on stable and shifted data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnkit.operators import monitoring


def test_deciles_match_pandas(spark):
    rng = np.random.default_rng(4)
    n = 537
    score = np.round(rng.random(n), 2)          # rounded so that scores tie
    target = (rng.random(n) < score * 0.3).astype(float)
    target[:5] = np.nan                          # unlabelled rows are left out
    pdf = pd.DataFrame({"g": "a", "abon_id": np.arange(n), "target": target, "probability": score})
    rows = [("a", int(i), None if np.isnan(t) else int(t), float(p))
            for i, t, p in zip(pdf["abon_id"], pdf["target"], pdf["probability"])]
    df = spark.createDataFrame(rows, "g string, abon_id long, target int, probability double")
    got = monitoring.score_deciles(df, ["g"]).toPandas().sort_values("bin").reset_index(drop=True)

    lab = pdf.dropna(subset=["target"]).sort_values(["probability", "abon_id"], ascending=[False, True])
    lab = lab.reset_index(drop=True)
    lab["bin"] = (np.arange(len(lab)) * 10 // len(lab)) + 1
    want = lab.groupby("bin").agg(subscribers=("target", "size"), churners=("target", "sum")).reset_index()
    assert got["bin"].tolist() == want["bin"].tolist()
    assert got["subscribers"].tolist() == want["subscribers"].tolist()
    assert got["churners"].tolist() == want["churners"].astype(int).tolist()
    base = lab["target"].mean()
    assert np.allclose(got["lift"], (want["churners"] / want["subscribers"]) / base)
    assert got["cumulative_gain"].iloc[-1] == pytest.approx(1.0)


def test_drift_is_small_when_stable_and_large_when_shifted(spark):
    rng = np.random.default_rng(8)
    ref = spark.createDataFrame(pd.DataFrame({"x": rng.normal(size=4000), "y": rng.normal(size=4000)}))
    cur = spark.createDataFrame(pd.DataFrame({"x": rng.normal(size=4000), "y": rng.normal(1.0, size=4000)}))
    out = {r["feature"]: r["psi"] for r in monitoring.population_stability(ref, cur, ["x", "y"]).collect()}
    assert out["x"] < 0.05
    assert out["y"] > 0.25
