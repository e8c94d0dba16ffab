"""Saving and loading models with their feature list; thresholds; the model registry."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.plans import models, training

FEATURES = ["x1", "x2"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] - x[:, 1] + rng.normal(scale=0.3, size=400) > 0).astype(int)
    rows = [(i, int(y[i]), float(x[i, 0]), float(x[i, 1])) for i in range(400)]
    return spark.createDataFrame(rows, "abon_id long, target int, x1 double, x2 double")


def test_roundtrip_scores_identically(spark, table):
    model = models.fit(models.boosted_trees(maxIter=5, maxDepth=3, seed=1), table, FEATURES)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    models.save_model(spark, model, path)
    loaded, features = models.load_model(spark, path)
    assert features == FEATURES
    a = models.score(model, table, keep=["abon_id"], prob="p1").drop("prediction")
    b = models.score(loaded, table, keep=["abon_id"], prob="p2").drop("prediction")
    assert a.join(b, "abon_id").filter(F.col("p1") != F.col("p2")).count() == 0


def test_scoring_projects_features_by_name(spark, table):
    model = models.fit(models.boosted_trees(maxIter=3, maxDepth=2, seed=1), table, FEATURES)
    reordered = table.select("x2", "abon_id", "x1", "target")
    a = models.score(model, table).orderBy("abon_id").collect()
    b = models.score(model, reordered).orderBy("abon_id").collect()
    assert a == b
    assert all(r["prediction"] == int(r["probability"] >= 0.5) for r in a)


def test_model_learns_planted_label(spark, table):
    from churnkit.operators import metrics
    model = models.fit(models.boosted_trees(maxIter=20, maxDepth=3, seed=1), table, FEATURES)
    scored = models.score(model, table).withColumnRenamed("probability", "score").withColumn("g", F.lit(1))
    assert metrics.roc_auc(scored, ["g"]).first()["auc"] > 0.9


def test_trial_settings_are_repeatable():
    assert training.draw_settings(42, "gbt", 3) == training.draw_settings(42, "gbt", 3)
    s = training.draw_settings(42, "gbt", 0)
    assert 100 <= s.trees <= 350 and (s.trees - 100) % 25 == 0
    assert 0.01 <= s.rate <= 0.06 and 9 <= s.depth <= 15
    assert 10 <= s.min_rows <= 150 and s.min_rows % 10 == 0
    assert 0.2 <= s.row_fraction <= 1.0 and 0.2 <= s.feature_fraction <= 1.0
