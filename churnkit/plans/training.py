"""Model jobs: fit, save, reload, score, cross-validate, tune and compare.

All of them start from the prepared tables of :mod:`churnkit.plans.features`
(labelled training rows; the whole scoring table).  Evaluation uses the
exact metrics of :mod:`churnkit.operators.metrics` on Spark; only a handful
of numbers per fit (AUC, F-scores, tree counts) reach the driver.
"""

from __future__ import annotations

import math
import random
from dataclasses import asdict, replace
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.operators import boosting, cleaning, explain, metrics, sampling
from churnkit.operators.boosting import Forest, Settings
from churnkit.plans import features as prepared
from churnkit.plans import models
from churnkit.sources import storage
from churnkit.sources.tables import ID, LABEL, load_split
from churnkit.session import work_path

FEATURES = prepared.RELEASE_FEATURES


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return prepared.build_training_table(spark, root).filter(F.col(LABEL).isNotNull())


def scoring_rows(spark: SparkSession, root: str) -> DataFrame:
    return prepared.build_scoring_table(spark, root)


# --- single models ---------------------------------------------------------------

def boosted_trees_model(spark: SparkSession, train: DataFrame, fresh: bool = False) -> PipelineModel:
    return models.fit_or_load(spark, "boosted_trees", lambda: models.boosted_trees(**models.BASIC_SETTINGS),
                              models.BASIC_SETTINGS, train, FEATURES, fresh=fresh)


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (100 trees, depth 5, rate 0.1) fitted on the training
    table, saved with their feature list, scoring the test split."""
    model = boosted_trees_model(spark, training_rows(spark, root), fresh=True)
    return models.score(model, scoring_rows(spark, root))


def final_model(spark: SparkSession, root: str, train: DataFrame | None = None, fresh: bool = False) -> Forest:
    """The released model as saved, fitted on the labelled rows of ``train`` (by default the training table)."""
    rows = training_rows(spark, root) if train is None else train.filter(F.col(LABEL).isNotNull())
    return boosting.load_forest(spark, models.release_forest(spark, rows, FEATURES, fresh))


def train_final_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the released model, then score the test split with the reloaded copy."""
    return models.score(final_model(spark, root, fresh=True), scoring_rows(spark, root))


def score_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Score the prepared test split with the saved released model and write the scores."""
    scores = models.score(final_model(spark, root), scoring_rows(spark, root))
    return storage.save_table(spark, scores, storage.table_location(spark, storage.dataset_key(root), "scores",
                                                                   "latest", "test"))


def release_report(scored: DataFrame) -> DataFrame:
    """AUC and churn-class metrics per split over labelled rows."""
    labelled = scored.filter(F.col(LABEL).isNotNull()).withColumnRenamed("probability", "score")
    auc = metrics.roc_auc(labelled, ["split"]).select("split", "auc")
    counts = metrics.confusion_counts(labelled, ["split"])
    rates = counts.select("split", metrics.precision().alias("precision_1"), metrics.recall().alias("recall_1"),
                          metrics.f_beta(1.0).alias("f1_1"), metrics.accuracy().alias("accuracy"),
                          (F.col("tn") + F.col("fp")).cast("bigint").alias("support_0"),
                          (F.col("tp") + F.col("fn")).cast("bigint").alias("support_1"))
    return auc.join(rates, "split", "inner").select(
        "split", "auc", "precision_1", "recall_1", "f1_1", "accuracy", "support_0", "support_1")


def churn_model_release(spark: SparkSession, root: str) -> DataFrame:
    """Prepare both splits, fit the released model, score both splits and report metrics per split."""
    train = prepared.build_training_table(spark, root)
    test = prepared.build_scoring_table(spark, root)
    model = final_model(spark, root, train, fresh=True)
    scored = []
    for split, table in (("train", train), ("test", test)):
        scores = models.score(model, table).withColumn("split", F.lit(split))
        scored.append(storage.save_table(
            spark, scores, storage.table_location(spark, storage.dataset_key(root), "scores", "release", split)))
    report = release_report(scored[0].unionByName(scored[1]))
    return storage.save_table(spark, report,
                              storage.table_location(spark, storage.dataset_key(root), "reports", "release"))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit boosted trees, save them with the feature list, load them back and score with both."""
    settings = {"maxIter": 20, "maxDepth": 4, "stepSize": 0.1, "seed": 42}
    model = models.fit(models.boosted_trees(**settings), training_rows(spark, root), FEATURES)
    path = models.model_path(spark, "roundtrip")
    models.save_model(spark, model, path)
    loaded, loaded_features = models.load_model(spark, path)
    if loaded_features != models.model_features(model):
        raise ValueError("reloaded model lists different features")
    test = scoring_rows(spark, root)
    saved = models.score(model, test, keep=[ID], prob="probability_saved").drop("prediction")
    again = models.score(loaded, test, keep=[ID], prob="probability_loaded").drop("prediction")
    return saved.join(again, ID, "inner")


FOREST_SETTINGS = {"numTrees": 200, "maxDepth": 12, "featureSubsetStrategy": "sqrt", "minInstancesPerNode": 5,
                   "seed": 42}


def random_forest_model(spark: SparkSession, train: DataFrame, fresh: bool = False) -> PipelineModel:
    return models.fit_or_load(spark, "random_forest", lambda: models.random_forest(**FOREST_SETTINGS), FOREST_SETTINGS,
                              train, FEATURES, fresh=fresh)


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """A random forest (200 trees, depth 12, square-root features, 5 rows per leaf)."""
    return models.score(random_forest_model(spark, training_rows(spark, root), fresh=True), scoring_rows(spark, root))


# Three boosted-tree members of the soft vote.
SOFT_VOTE_MEMBERS = [Settings(trees=100, rate=0.05, depth=depth, min_rows=30, row_fraction=0.7, feature_fraction=0.7,
                              l2=5.0, seed=seed) for seed, depth in enumerate((3, 5, 7), start=1)]


def vote(spark: SparkSession, train: DataFrame, test: DataFrame) -> DataFrame:
    """Mean churn probability of three boosted-tree models, grown together; churn when the mean is above 0.5."""
    columns = [ID, LABEL, *FEATURES]
    out = test.select(*columns)
    for i, forest in enumerate(boosting.fit_forests(train, FEATURES, SOFT_VOTE_MEMBERS, ID, LABEL), start=1):
        out = boosting.score_forest(forest, out, columns, f"p{i}")
        columns.append(f"p{i}")
    mean = (F.col("p1") + F.col("p2") + F.col("p3")) / 3.0
    return out.select(ID, LABEL, mean.alias("probability"), (mean > 0.5).cast("int").alias("prediction"),
                      "p1", "p2", "p3")


def soft_vote(spark: SparkSession, root: str) -> DataFrame:
    """Test subscribers scored by the mean of three boosted-tree models."""
    return vote(spark, training_rows(spark, root), scoring_rows(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """The candidate models on the same test subscribers, best AUC first.

    Each candidate is fitted unless it is saved for the same rows.  All scores are kept as one
    table (``tables/<dataset>/scores/candidates``), a row per subscriber and model.
    """
    train, test = prepared.build_training_table(spark, root), scoring_rows(spark, root)
    rows = train.filter(F.col(LABEL).isNotNull())
    scored = {
        "train_final_model": models.score(final_model(spark, root, train), test),
        "train_boosted_trees": models.score(boosted_trees_model(spark, rows), test),
        "train_random_forest": models.score(random_forest_model(spark, rows), test),
        "soft_vote": vote(spark, rows, test).select(ID, LABEL, "probability", "prediction"),
    }
    scores = reduce(DataFrame.unionByName, [df.withColumn("model", F.lit(name)) for name, df in scored.items()])
    scores = storage.save_table(spark, scores, storage.table_location(
        spark, storage.dataset_key(root), "scores", "candidates"))
    return rank_models(scores)


def rank_models(scores: DataFrame) -> DataFrame:
    """Churn-class metrics of each ``model`` over labelled scores, ranked by AUC, ties by name."""
    auc = metrics.roc_auc(scores, ["model"], score="probability").select("model", "auc")
    rates = metrics.confusion_counts(scores, ["model"]).select(
        "model", metrics.precision().alias("precision_1"), metrics.recall().alias("recall_1"),
        metrics.f_beta(1.0).alias("f1_1"), metrics.f_beta(0.5).alias("f05_1"),
        (F.col("tn") + F.col("fp")).cast("bigint").alias("support_0"),
        (F.col("tp") + F.col("fn")).cast("bigint").alias("support_1"))
    # One row per model, so the window over the whole result stays small.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc"), "model")).cast("int")
    return auc.join(rates, "model").select("model", rank.alias("rank"), "auc", "precision_1", "recall_1", "f1_1", "f05_1",
                                           "support_0", "support_1")


# The first model on record: a missed churner weighs as much as 94 false alarms.
BASELINE = Settings(trees=100, rate=0.1, depth=12, min_rows=20, leaves=110, l2=0.0, positive_weight=94.0, seed=42)


def train_baseline_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees on the cleaned subscriber columns alone, and their errors on both splits."""
    splits = {}
    for split in ("train", "test"):
        cleaned = cleaning.clean_subscribers(load_split(spark, root, split).subscribers)
        splits[split] = storage.save_table(spark, cleaned.filter(F.col(LABEL).isNotNull()),
                                           storage.scratch_location(spark, "baseline", split))
    features = [c for c in splits["train"].columns if c not in (ID, LABEL, "split")]
    path = f"{models.model_path(spark, 'baseline')}/{storage.dataset_key(root)}"
    boosting.save_forest(spark, boosting.fit_forests(splits["train"], features, [BASELINE], ID, LABEL)[0], path)
    model = boosting.load_forest(spark, path)
    scored = reduce(DataFrame.unionByName, [models.score(model, rows).withColumn("split", F.lit(split))
                                            for split, rows in splits.items()])
    auc = metrics.roc_auc(scored, ["split"], score="probability").select("split", "auc")
    counts = metrics.confusion_counts(scored, ["split"]).select(
        "split", *(F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")), metrics.accuracy().alias("accuracy"),
        metrics.precision().alias("precision"), metrics.ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"))
    return counts.join(auc, "split")


EARLY_STOPPING = Settings(trees=350, rate=0.05, depth=5, min_rows=30, l2=5.0, seed=42)


def staged_auc(forest: Forest, rows: DataFrame) -> DataFrame:
    """AUC of every number of first trees (``trees_used``) on the labelled ``rows``, from one pass over them."""
    return metrics.roc_auc(boosting.staged_margins(forest, rows, [LABEL]), ["trees_used"], score="margin")


def train_early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (up to 350, rate 0.05, depth 5), cut after the tree with the highest AUC
    on the holdout part of a stratified split; AUC on that part and on test."""
    split = sampling.stratified_split(training_rows(spark, root), 0.2, seed=42)
    split = storage.save_table(spark, split, storage.scratch_location(spark, "early_stopping", "split"))
    forest = boosting.fit_forests(split.filter("part = 'fit'"), FEATURES, [EARLY_STOPPING], ID, LABEL)[0]
    stages = staged_auc(forest, split.filter("part = 'holdout'"))
    best = stages.orderBy(F.desc_nulls_last("auc"), "trees_used").first()
    kept = replace(forest, trees=forest.trees[:best["trees_used"]])
    boosting.save_forest(spark, kept, models.model_path(spark, "early_stopping"))
    test = models.score(kept, scoring_rows(spark, root)).withColumn("part", F.lit("test"))
    return metrics.roc_auc(test, ["part"], score="probability").select(
        F.lit(best["trees_used"]).cast("int").alias("trees_used"), F.lit(best["auc"]).cast("double").alias("validation_auc"),
        F.col("auc").alias("test_auc"))


IMPORTANCE_SETTINGS = Settings(trees=100, rate=0.1, depth=5, seed=42)


def choose_features(train: DataFrame, features: list[str], folds: int = 5, seed: int = 42, least: float = 0.02) -> DataFrame:
    """``feature``, its ``importance`` and whether it is ``kept``.

    The importance is the mean absolute contribution to the log-odds over rows that the model was
    not fitted on, averaged over the folds, whose models grow together.
    """
    spark = train.sparkSession
    parts = sampling.kfold_assign(train, folds, seed)
    outside = [f"outside_{i}" for i in range(folds)]
    parts = storage.save_table(spark, parts.select("*", *((F.col("fold") != i).alias(c) for i, c in enumerate(outside))),
                               storage.scratch_location(spark, "wide", "folds"))
    settings = replace(IMPORTANCE_SETTINGS, positive_weight=models.positive_weight(train))
    forests = boosting.fit_forests(parts, features, [settings] * folds, ID, LABEL, outside)
    found = reduce(DataFrame.unionByName, [
        explain.mean_contributions(parts.filter(F.col("fold") == i), features, explain.forest_ensemble(forest))
        for i, forest in enumerate(forests)])
    varies = train.agg(*((F.min(c) < F.max(c)).alias(c) for c in features)).select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("varies")) for c in features))))
    return found.groupBy("feature").agg(F.avg("importance").alias("importance")).join(F.broadcast(varies), "feature").select(
        "feature", "importance", ((F.col("importance") > least) & F.col("varies")).alias("kept"))


def train_wide_model(spark: SparkSession, root: str) -> DataFrame:
    """A candidate for the next release: the released settings on features chosen from the wide table.

    Every feature's importance and whether it is kept are written to ``tables/<dataset>/importances/wide``.
    """
    train = prepared.build_wide_table(spark, root, "train").filter(F.col(LABEL).isNotNull())
    features = [c for c in train.columns if c not in (ID, LABEL)]
    chosen = storage.save_table(spark, choose_features(train, features), storage.table_location(
        spark, storage.dataset_key(root), "importances", "wide"))
    kept = {r["feature"] for r in chosen.filter("kept").collect()}
    path = models.release_forest(spark, train, [f for f in features if f in kept] or features, fresh=True, name="wide")
    return models.score(boosting.load_forest(spark, path), prepared.build_wide_table(spark, root, "test"))


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Churn rates for the scores of the weighted model, which overstate the risk.

    The model is fitted without the holdout part; there an isotonic regression of the label on the
    probability gives the rates.  Both are saved, as are the calibrated holdout rows.
    """
    split = storage.save_table(spark, sampling.stratified_split(training_rows(spark, root), 0.2, seed=42),
                               storage.scratch_location(spark, "calibration", "split"))
    path = models.release_forest(spark, split.filter("part = 'fit'"), FEATURES, fresh=True, name="calibrated")
    model = boosting.load_forest(spark, path)
    held = models.score(model, split.filter("part = 'holdout'"))
    held = storage.save_table(spark, held, storage.scratch_location(spark, "calibration", "scored"))
    rates = IsotonicRegression(featuresCol="probability", labelCol=LABEL, predictionCol="churn_rate").fit(
        held.select("probability", F.col(LABEL).cast("double").alias(LABEL)))
    rates.write().overwrite().save(f"{path}/calibration")
    storage.save_table(spark, rates.transform(held).select(ID, LABEL, "probability", "churn_rate"), storage.table_location(
        spark, storage.dataset_key(root), "scores", "calibrated_holdout"))
    return rates.transform(models.score(model, scoring_rows(spark, root))).select(ID, LABEL, "probability", "churn_rate")


# --- cross-validation ---------------------------------------------------------------

CV_SETTINGS = {"maxIter": 100, "maxDepth": 5, "stepSize": 0.1, "seed": 42}


def cross_validation_runs(spark: SparkSession, root: str, k: int = 5, seed: int = 42,
                          rebalance_size: float = 1.0, fresh: bool = False) -> list[tuple[str, PipelineModel, DataFrame]]:
    """Fit the six runs: one per fold on the other folds and a holdout
    run on all training rows, evaluated on the test split.  The rows being fitted,
    and only those, are rebalanced.  Returns (run, model, evaluation rows)."""
    rows = training_rows(spark, root)
    scratch = storage.scratch_location(spark, "cv")
    folds = storage.save_table(spark, sampling.kfold_assign(rows, k, seed), f"{scratch}/folds")
    plans = []
    for fold in range(k):
        fit_rows = sampling.rebalance(folds.filter(F.col("fold") != fold), FEATURES, rebalance_size, seed=seed)
        plans.append((f"fold_{fold}", fit_rows, folds.filter(F.col("fold") == fold)))
    whole = sampling.rebalance(folds, FEATURES, rebalance_size, seed=seed)
    plans.append(("holdout", whole, scoring_rows(spark, root).filter(F.col(LABEL).isNotNull())))

    def fit_run(name: str, fit_rows: DataFrame):
        table = storage.save_table(spark, fit_rows, f"{scratch}/{name}/rows")
        return models.fit_or_load(spark, f"cv_{name}", lambda: models.boosted_trees(**CV_SETTINGS),
                                  CV_SETTINGS, table, FEATURES, fresh=fresh)

    fitted = models.run_parallel([(lambda n=n, r=r: fit_run(n, r)) for n, r, _ in plans], models.cpu_workers())
    return [(name, model, evaluation) for (name, _, evaluation), model in zip(plans, fitted)]


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """AUC and F1 of each of the six cross-validation runs."""
    runs = cross_validation_runs(spark, root, fresh=True)
    scored = None
    for name, model, evaluation in runs:
        part = models.score(model, evaluation).withColumn("run", F.lit(name))
        scored = part if scored is None else scored.unionByName(part)
    scored = scored.withColumnRenamed("probability", "score")
    auc = metrics.roc_auc(scored, ["run"]).select("run", "auc")
    f1 = metrics.confusion_counts(scored, ["run"]).select("run", metrics.f_beta(1.0).alias("f1"))
    return auc.join(f1, "run", "inner")


# --- tuning --------------------------------------------------------------------------

DRAWN = ("trees", "rate", "depth", "min_rows", "row_fraction", "feature_fraction")


def draw_settings(seed: int, study: str, trial: int) -> Settings:
    """A trial's boosted-tree settings; the same (seed, study, trial) always
    draws the same settings, so a resumed study repeats nothing."""
    rng = random.Random(f"{seed}:{study}:{trial}")
    return Settings(
        trees=rng.randrange(100, 351, 25), rate=round(math.exp(rng.uniform(math.log(0.01), math.log(0.06))), 6),
        depth=rng.randint(9, 15), min_rows=rng.randrange(10, 151, 10), row_fraction=round(rng.uniform(0.2, 1.0), 4),
        feature_fraction=round(rng.uniform(0.2, 1.0), 4), seed=seed)


def trial_objectives(scored: DataFrame) -> DataFrame:
    """``trial`` and its ``objective`` over the fit and holdout ``part`` of scored rows."""
    evaluated = metrics.evaluate_scores(scored, ["trial", "part"])

    def of(column: str) -> tuple[Column, Column]:
        return tuple(F.max(F.when(F.col("part") == part, F.col(column))) for part in ("fit", "holdout"))

    parts = evaluated.groupBy("trial").agg(*(c.alias(f"{name}{i}") for name in ("auc", "f05")
                                             for i, c in enumerate(of(name))))
    objective = metrics.tuning_objective((F.col("auc0"), F.col("auc1")), (F.col("f050"), F.col("f051")))
    return parts.select("trial", F.coalesce(objective, F.lit(float("-inf"))).alias("objective"))


def _trial_numbers(spark: SparkSession, trials_dir: str) -> set[int]:
    if not storage.exists(spark, trials_dir):
        return set()
    return {r["trial"] for r in spark.read.parquet(trials_dir).select("trial").distinct().collect()}


def tune_model(spark: SparkSession, root: str, study: str = "gbt", n_trials: int = 20,
               seed: int = 42) -> DataFrame:
    """Seeded random search over boosted-tree settings, resumable by study name.

    All trials grow together, tree by tree, over the same passes.  A trial is scored when its
    last tree is grown and written to its own folder of the study's trials table, so a stopped
    study resumes with the trials it lacks and a trial run again replaces, never duplicates, its
    row.  The best trial (largest objective, lowest number on ties) is refitted on all training
    rows, and its settings are written as JSON.
    """
    base = work_path(spark, "studies", storage.dataset_key(root), study)
    rows = training_rows(spark, root)
    trials_dir = f"{base}/trials"
    todo = sorted(set(range(n_trials)) - _trial_numbers(spark, trials_dir))
    if todo:
        split = sampling.stratified_split(rows, 0.2, seed=seed).withColumn("fitted", F.col("part") == "fit")
        split = storage.save_table(spark, split, storage.scratch_location(spark, "studies", study, "split"))
        settings = [draw_settings(seed, study, t) for t in todo]

        def record(done: list[int], forests: list[Forest], blocks: DataFrame) -> None:
            chance = 1 / (1 + F.exp(-F.col("margin")))
            scored = boosting.row_margins(blocks, done, len(FEATURES)).select(
                F.col("model").alias("trial"), F.when(F.col("fitted"), "fit").otherwise("holdout").alias("part"),
                F.col("label").alias(LABEL), chance.alias("score"), (chance >= 0.5).cast("int").alias("prediction"))
            for r in trial_objectives(scored).collect():
                params = {name: str(getattr(settings[r["trial"]], name)) for name in DRAWN}
                row = spark.createDataFrame([(study, todo[r["trial"]], params, r["objective"])],
                                            "study string, trial int, params map<string,string>, objective double")
                storage.write_table(row.coalesce(1), f"{trials_dir}/trial={todo[r['trial']]}")

        boosting.fit_forests(split, FEATURES, settings, ID, LABEL, ["fitted"] * len(settings), record)
    trials = (spark.read.parquet(trials_dir).filter((F.col("study") == study) & (F.col("trial") < n_trials))
              .select("study", F.col("trial").cast("int"), "params", "objective"))
    order = Window.partitionBy("study").orderBy(F.desc("objective"), F.asc("trial"))
    ranked = trials.withColumn("is_best", F.row_number().over(order) == 1)
    ranked = storage.save_table(spark, ranked, storage.scratch_location(spark, "studies", study, "ranked"))
    best = ranked.filter("is_best").first()
    settings = draw_settings(seed, study, best["trial"])
    boosting.save_forest(spark, boosting.fit_forests(rows, FEATURES, [settings], ID, LABEL)[0], f"{base}/best_model")
    storage.write_json(spark, f"{base}/best_settings", {"study": study, "trial": best["trial"],
                                                        "objective": best["objective"], "settings": asdict(settings)})
    return ranked


# --- feed-forward network --------------------------------------------------------------

NETWORK_LAYERS = [len(FEATURES), 16, 8, 2]
EPOCH_STEPS = 5             # passes over the rows in one epoch


def network_epochs(rows: DataFrame, epochs: int, seed: int) -> list[PipelineModel]:
    """The network after each epoch, on features standardised by the means and deviations of ``rows``.

    An epoch is a short full-batch fit that starts from the weights of the one before.
    """
    data = models.model_input(rows, FEATURES)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw_features")
    scaler = StandardScaler(inputCol="_raw_features", outputCol=models.FEATURES_COL, withMean=True, withStd=True)
    prepared_rows = Pipeline(stages=[assembler, scaler]).fit(data)
    data = prepared_rows.transform(data).select(models.FEATURES_COL, models.ML_LABEL).persist()
    network = MultilayerPerceptronClassifier(featuresCol=models.FEATURES_COL, labelCol=models.ML_LABEL,
                                             layers=NETWORK_LAYERS, maxIter=EPOCH_STEPS, tol=1e-9, seed=seed)
    found = []
    for _ in range(epochs):
        fitted = network.fit(data)
        network = network.setInitialWeights(fitted.weights)
        found.append(PipelineModel(stages=[*prepared_rows.stages, fitted]))
    data.unpersist()
    return found


def network_scores(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    out = model.transform(df)
    return out.select(*keep, vector_to_array(F.col("probability"))[1].alias("probability"))


def train_neural(spark: SparkSession, root: str, epochs: int = 20, seed: int = 42) -> DataFrame:
    """A small feed-forward network on standardised features.

    Loss and accuracy after each epoch, on the fit and held-out parts, are written beside the
    model.  Labels round the probability (0.5 gives 0).
    """
    base = work_path(spark, "models", "neural")
    split = storage.save_table(spark, sampling.stratified_split(training_rows(spark, root), 0.2, seed=seed),
                               storage.scratch_location(spark, "neural", "split"))
    fitted = network_epochs(split.filter("part = 'fit'"), epochs, seed)
    keep = [ID, LABEL, "part"]
    scored = reduce(DataFrame.unionByName, [network_scores(model, split, keep).withColumn("epoch", F.lit(epoch))
                                            for epoch, model in enumerate(fitted, start=1)])
    clipped = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    history = metrics.log_loss_accuracy(scored.withColumn("logit", F.log(clipped / (1 - clipped))), ["epoch", "part"])
    storage.write_table(history.select("epoch", "part", "loss", "accuracy", "rows"), f"{base}/history")
    models.save_model(spark, fitted[-1], f"{base}/model_final")
    probs = network_scores(fitted[-1], scoring_rows(spark, root), [ID, LABEL])
    return probs.select(ID, LABEL, "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))
