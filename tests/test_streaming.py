"""Tables kept current from arriving rows: snapshots, and scores after a stop and a restart."""

from __future__ import annotations

import pytest

from churnkit.operators import metrics
from churnkit.plans import features, training


def test_models_are_ranked_by_auc(spark):
    labels = [1, 0, 1, 0, 0, None]
    scores = {"b": [0.9, 0.1, 0.8, 0.2, 0.6, 0.9], "a": [0.9, 0.1, 0.8, 0.2, 0.6, 0.1], "c": [0.1, 0.2, 0.3, 0.4, 0.4, 0.4]}
    rows = [(name, i, y, p, int(p >= 0.5)) for name, ps in scores.items() for i, (y, p) in enumerate(zip(labels, ps))]
    table = spark.createDataFrame(rows, "model string, abon_id long, target int, probability double, prediction int")
    ranked = training.rank_models(table).orderBy("rank").collect()
    assert [r.model for r in ranked] == ["a", "b", "c"]
    assert (ranked[0].auc, ranked[0].precision_1, ranked[0].recall_1) == (1.0, pytest.approx(2 / 3), 1.0)
    assert ranked[0].f05_1 == pytest.approx(1.25 * 2 / 3 / (0.25 * 2 / 3 + 1)) and ranked[2].f1_1 == 0.0
    assert {(r.support_0, r.support_1) for r in ranked} == {(3, 2)}
    assert metrics.roc_auc(table, ["model"], score="probability").count() == 3
