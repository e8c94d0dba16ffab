"""Reasons, calibration and readiness of churn scores, against plain versions on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.operators import boosting, contacts
from churnkit.plans import features, models, training
from churnkit.sources import storage


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def forest(spark, root):
    settings = boosting.Settings(trees=8, depth=4, positive_weight=40.0)
    return boosting.fit_forests(training.training_rows(spark, root), training.FEATURES, [settings], "abon_id", "target")[0]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(900, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=900) > 1).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i]), 1.0) for i in range(900)]
    return spark.createDataFrame(rows, "abon_id long, target int, strong double, weak double, n1 double, n2 double, same double")


def test_features_are_chosen_by_rows_outside_the_fit(planted):
    chosen = {r.feature: r for r in training.choose_features(planted, ["strong", "weak", "n1", "n2", "same"]).collect()}
    assert chosen["strong"].importance > chosen["weak"].importance > max(chosen["n1"].importance, chosen["n2"].importance)
    assert chosen["strong"].kept and chosen["weak"].kept and not chosen["same"].kept and chosen["same"].importance == 0


def test_calibrated_rates_fit_the_holdout(spark, planted, monkeypatch):
    names = ["strong", "weak", "n1", "n2"]
    monkeypatch.setattr(training, "training_rows", lambda *args: planted)
    monkeypatch.setattr(training, "scoring_rows", lambda *args: planted)
    monkeypatch.setattr(training, "FEATURES", names)
    monkeypatch.setattr(models, "RELEASE_SETTINGS", boosting.Settings(trees=20, depth=3, min_rows=20))
    rows = training.calibrate_scores(spark, "planted").orderBy("probability").collect()
    rates = [r.churn_rate for r in rows]
    assert len(rows) == 900 and all(0 <= a <= b + 1e-12 <= 1 + 1e-12 for a, b in zip(rates, rates[1:]))
    held = spark.read.parquet(storage.table_location(spark, storage.dataset_key("planted"), "scores", "calibrated_holdout"))
    mean = held.agg(F.avg("churn_rate").alias("rate"), F.avg("target").alias("share")).first()
    assert mean.rate == pytest.approx(mean.share)
