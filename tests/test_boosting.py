"""Boosted trees grown together, against plain versions on small tables made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.operators import boosting, metrics, sampling
from churnkit.operators.boosting import Settings
from churnkit.plans import models, training

FEATURES = training.FEATURES


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(600, len(FEATURES))), 2)
    y = (x[:, 0] - x[:, 1] + rng.normal(scale=0.7, size=600) > 0.8).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(600)]
    schema = ", ".join(["abon_id long", "target int", *(f"{f} double" for f in FEATURES)])
    return spark.createDataFrame(rows, schema).repartition(3)


def test_best_split_equals_trying_all():
    rng = np.random.default_rng(4)
    s = Settings(min_rows=7, l1=0.3, l2=2.0, rate=1.0)
    for _ in range(20):
        bins = rng.integers(0, 6, (60, 3)).astype(np.uint8)
        slopes = np.stack([rng.normal(size=60), rng.random(60)], 1)

        def worth(rows):
            slope, bend = slopes[rows].sum(0)
            return max(abs(slope) - s.l1, 0) ** 2 / (bend + s.l2)

        tried = [(worth(left) + worth(~left) - worth(left | True), -f, -c)
                 for f in range(3) for c in range(5) for left in [bins[:, f] <= c] if 7 <= left.sum() <= 53]
        gain, feature, cut = max(tried)
        tree = boosting.grow(bins, slopes, s, np.arange(3), 1)
        if gain > 1e-9:
            assert (tree.feature[0], tree.cut[0]) == (-feature, -cut) and abs(tree.gain[0] - gain) < 1e-9
        else:
            assert len(tree.left) == 1


def test_large_nodes_are_split_as_small_ones(spark, table, monkeypatch):
    settings = [Settings(trees=4, depth=4, min_rows=5), Settings(trees=3, depth=6, row_fraction=0.7, leaves=5, seed=1)]
    whole = boosting.fit_forests(table, FEATURES, settings, "abon_id", "target")
    monkeypatch.setattr(boosting, "LOCAL_ROWS", 60)
    monkeypatch.setattr(boosting, "WRITTEN_TREES", 2)
    parts = boosting.fit_forests(table.repartition(5), FEATURES, settings, "abon_id", "target")
    values = np.array([r[2:] for r in table.collect()])
    for a, b in zip(whole, parts):
        assert [len(t.left) for t in a.trees] == [len(t.left) for t in b.trees]
        assert np.allclose(a.margins(values), b.margins(values))
    assert max((t.left == 0).sum() for t in whole[1].trees) == 5
    assert all(t.rows[t.left == 0].min() >= 5 for t in whole[0].trees)


def test_few_rows_need_few_jobs(spark, table):
    spark.sparkContext.setJobGroup("few rows", "")
    settings = [Settings(trees=40, depth=3), Settings(trees=25, depth=2, seed=1)]
    forests = boosting.fit_forests(table, FEATURES, settings, "abon_id", "target")
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("few rows"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [len(f.trees) for f in forests] == [40, 25] and jobs < 25


def test_each_model_is_reported_with_its_final_margins(spark, table):
    ended = []
    settings = [Settings(trees=n, depth=2, seed=n) for n in (4, 9, 6)]
    together = boosting.fit_forests(table, FEATURES, settings, "abon_id", "target", finished=lambda done, forests, blocks: ended.append(
        (sorted(done), {(r.model, r.key): r.margin for r in boosting.row_margins(blocks, done, len(FEATURES)).collect()})))
    assert [done for done, _ in ended] == [[0], [2], [1]] and [len(f.trees) for f in together] == [4, 9, 6]
    rows = table.collect()
    for (model,), margins in ended:
        assert np.allclose(together[model].margins(np.array([r[2:] for r in rows])), [margins[model, r[0]] for r in rows])


def test_nodes_too_small_to_split_are_summed_over_one_feature(monkeypatch):
    rng = np.random.default_rng(6)
    bins, summed, histogram = rng.integers(0, 64, (4000, 3)).astype(np.uint8), [], boosting.histogram
    slopes = np.stack([rng.normal(size=4000), np.ones(4000)], 1)
    monkeypatch.setattr(boosting, "histogram", lambda b, node, nodes, s: summed.append(nodes * (b.shape[1] > 1)) or histogram(b, node, nodes, s))
    tree = boosting.grow(bins, slopes, Settings(min_rows=50), np.arange(3), 40)
    pairs = tree.left[tree.left > 0]
    assert sum(summed) == 1 + (np.maximum(tree.rows[pairs], tree.rows[pairs + 1]) >= 100).sum()


def test_few_wide_rows_need_few_jobs(spark, monkeypatch):
    rng = np.random.default_rng(7)
    names = [f"c{i}" for i in range(40)]
    rows = spark.createDataFrame([(i, i % 2, *map(float, x)) for i, x in enumerate(rng.normal(size=(300, 40)))],
                                 ", ".join(["id long", "y int", *(f"{c} double" for c in names)]))
    monkeypatch.setattr(boosting, "LOCAL_ROWS", 300)
    spark.sparkContext.setJobGroup("wide rows", "")
    forest, = boosting.fit_forests(rows, names, [Settings(trees=30, depth=2)], "id", "y")
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("wide rows"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(forest.trees) == 30 and jobs < 25


def test_no_rows_give_single_leaves(spark, table):
    forest, = boosting.fit_forests(table.limit(0), FEATURES, [Settings(trees=2)], "abon_id", "target")
    assert [len(t.left) for t in forest.trees] == [1, 1]


def test_only_nodes_that_the_leaf_limit_can_reach_are_split():
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 64, (3000, 4)).astype(np.uint8)
    slopes = np.stack([rng.normal(size=3000) - (bins[:, 0] > 50), np.ones(3000)], 1)
    whole = boosting.grow(bins, slopes, Settings(min_rows=5), np.arange(4), 8)
    limited = boosting.grow(bins, slopes, Settings(min_rows=5, leaves=6), np.arange(4), 8)
    assert len(limited.left) < len(whole.left) / 4
    first, second = (boosting.keep_leaves(tree, 6) for tree in (whole, limited))
    assert (first.left == second.left).all() and (first.values(bins) == second.values(bins)).all()


def test_saved_model_scores_identically(spark, table, tmp_path):
    forest = boosting.fit_forests(table, FEATURES, [Settings(trees=12, depth=3, positive_weight=2.0)], "abon_id", "target")[0]
    boosting.save_forest(spark, forest, str(tmp_path))
    loaded = boosting.load_forest(spark, str(tmp_path))
    assert loaded.features == FEATURES and loaded.settings == forest.settings
    first = models.score(forest, table).orderBy("abon_id").collect()
    assert first == models.score(loaded, table.select(*reversed(table.columns))).orderBy("abon_id").collect()
    assert all(r.prediction == (r.probability >= 0.5) for r in first)
    scored = models.score(loaded, table).withColumn("g", F.lit(1))
    assert metrics.roc_auc(scored, ["g"], score="probability").first()["auc"] > 0.9


def test_stages_equal_scoring_each_prefix(spark, table):
    forest = boosting.fit_forests(table, FEATURES, [Settings(trees=6, depth=2)], "abon_id", "target")[0]
    stages = {r.trees_used: r.auc for r in training.staged_auc(forest, table).collect()}
    assert sorted(stages) == [1, 2, 3, 4, 5, 6]
    for used, auc in stages.items():
        part = boosting.Forest(forest.features, forest.bounds, forest.base, forest.settings, forest.trees[:used])
        scored = models.score(part, table).withColumn("g", F.lit(1))
        assert metrics.roc_auc(scored, ["g"], score="probability").first()["auc"] == pytest.approx(auc, abs=1e-12)


def test_stopped_study_resumes(spark, table, monkeypatch, tmp_path):
    monkeypatch.setattr(training, "training_rows", lambda spark, root: table)
    monkeypatch.setattr(training, "draw_settings", lambda seed, study, trial: Settings(trees=2 + 2 * (trial % 2), depth=2 + trial))
    grown, fit = [], boosting.fit_forests

    def stopping(rows, features, settings, key, label, fitted=None, finished=None):
        grown.append(len(settings))

        def stop_after(*args):
            finished(*args)
            if len(grown) == 1:
                raise KeyboardInterrupt
        return fit(rows, features, settings, key, label, fitted, finished and stop_after)

    monkeypatch.setattr(boosting, "fit_forests", stopping)
    root = str(tmp_path)
    with pytest.raises(KeyboardInterrupt):
        training.tune_model(spark, root, "stopped", n_trials=4)
    study = training.tune_model(spark, root, "stopped", n_trials=4).collect()
    assert grown == [4, 2, 1]           # two trials were kept, two grown again, then the best one refitted
    assert sorted(r.trial for r in study) == [0, 1, 2, 3]
    best = max(study, key=lambda r: (r.objective, -r.trial))
    assert [r.trial for r in study if r.is_best] == [best.trial]
    assert len(training.tune_model(spark, root, "stopped", n_trials=4).collect()) == 4 and grown[3:] == [1]


def test_every_cross_validation_run_fits_balanced_rows(spark, table, monkeypatch):
    fitted = {}

    def record(spark, name, make, settings, rows, features, fresh=False):
        fitted[name] = sampling.class_counts(rows)
    monkeypatch.setattr(training, "training_rows", lambda spark, root: table)
    monkeypatch.setattr(training, "scoring_rows", lambda spark, root: table)
    monkeypatch.setattr(models, "fit_or_load", record)
    runs = training.cross_validation_runs(spark, "any")
    assert [name for name, _, _ in runs] == ["fold_0", "fold_1", "fold_2", "fold_3", "fold_4", "holdout"]
    assert len(fitted) == 6 and all(c[0] == c[1] for c in fitted.values())
    assert runs[-1][2].count() == 600   # evaluated rows stay as they are
