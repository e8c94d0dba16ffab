"""Training, saving, loading and scoring churn models with Spark MLlib.

A model is a ``PipelineModel`` (``VectorAssembler`` then the classifier)
saved together with its ordered feature list, so scoring projects exactly
the training columns in the training order.  Probabilities come from the
model; the 0/1 label is applied here (``p >= 0.5`` for trees, ``p > 0.5`` for
the network and the soft vote, whose exact ties go to 0), never taken from
MLlib's own ``prediction``.

Jobs that fit several models (folds, trials, ensemble members) submit the
fits from a small thread pool: each fit is a chain of small Spark jobs, and
running a few chains side by side keeps the cluster busy.

``fit_or_load`` keeps a model with a fingerprint of its training rows and
settings; jobs that use a model load it if rows and settings are the same, and
jobs whose purpose is the fit pass ``fresh``.
"""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from typing import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import boosting, sampling
from churnkit.operators.boosting import Forest, Settings
from churnkit.sources import storage
from churnkit.sources.tables import ID, LABEL
from churnkit.session import work_path

FEATURES_COL = "features"
ML_LABEL = "label"

# The released model's settings: 350 trees, learning rate 0.018, at most 14 leaves and
# depth 11, at least 30 rows per leaf, row fraction 0.67, feature fraction 0.68, L1 penalty 8,
# L2 penalty 5, seed 42.  Positives are weighted by negatives / positives when it is fitted.
RELEASE_SETTINGS = Settings(trees=350, rate=0.018, depth=11, min_rows=30, row_fraction=0.67, feature_fraction=0.68,
                            leaves=14, l1=8.0, l2=5.0, seed=42)

# Plain boosted trees used for comparisons, folds and explanations.
BASIC_SETTINGS = {"maxIter": 100, "maxDepth": 5, "stepSize": 0.1, "seed": 42}

MAX_PARALLEL_FITS = 8


def boosted_trees(**settings) -> GBTClassifier:
    return GBTClassifier(featuresCol=FEATURES_COL, labelCol=ML_LABEL, **settings)


def random_forest(**settings) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=ML_LABEL, **settings)


def model_input(df: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """Feature columns as doubles plus the label MLlib expects."""
    return df.select(*[F.col(f).cast("double").alias(f) for f in features],
                     F.col(label).cast("double").alias(ML_LABEL))


def fit(estimator, df: DataFrame, features: list[str], label: str = LABEL) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol=FEATURES_COL, handleInvalid="error")
    return Pipeline(stages=[assembler, estimator]).fit(model_input(df, features, label))


def model_features(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def score(model: PipelineModel | Forest, df: DataFrame, keep: list[str] | None = None, threshold: float = 0.5,
          inclusive: bool = True, prob: str = "probability", pred: str = "prediction") -> DataFrame:
    """Project the model's features in order, add the churn probability and a 0/1 label."""
    keep = keep if keep is not None else [ID, LABEL]
    if isinstance(model, Forest):
        scored = boosting.score_forest(model, df, keep, prob)
        reached = F.col(prob) >= threshold if inclusive else F.col(prob) > threshold
        return scored.withColumn(pred, reached.cast("int"))
    features = model_features(model)
    inputs = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    scored = model.transform(inputs)
    p = vector_to_array(F.col("probability"))[1]
    label = (p >= threshold) if inclusive else (p > threshold)
    return scored.select(*keep, p.alias(prob), label.cast("int").alias(pred))


# --- saving and loading --------------------------------------------------------

def save_model(spark: SparkSession, model: PipelineModel, path: str, meta: dict | None = None) -> None:
    """Save the pipeline and, beside it, its ordered feature list (and any metadata)."""
    model.write().overwrite().save(f"{path}/model")
    storage.write_json(spark, f"{path}/features", {"features": model_features(model), **(meta or {})})


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """Load a saved model and its feature list, checking that they agree."""
    model = PipelineModel.load(f"{path}/model")
    features = storage.read_json(spark, f"{path}/features")["features"]
    if features != model_features(model):
        raise ValueError(f"feature list stored at {path} does not match the model")
    return model, features


def fingerprint(df: DataFrame, settings: dict) -> str:
    """Digest of a table's rows (order-free) and of the fit settings."""
    row = df.agg(F.count("*").alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    text = json.dumps({"n": row["n"], "h": str(row["h"]), "cols": df.columns, "settings": settings},
                      sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()


def model_path(spark: SparkSession, name: str) -> str:
    return work_path(spark, "models", name)


def fit_or_load(spark: SparkSession, name: str, make: Callable[[], object], settings: dict, df: DataFrame,
                features: list[str], fresh: bool = False) -> PipelineModel:
    """Fit ``make()`` on ``df`` and save it, unless a model fitted on identical rows with identical
    settings is already saved.  Models lie in ``models/<name>/<fingerprint>``, so those fitted on
    different data keep their own folders.  ``fresh`` fits in any case."""
    digest = fingerprint(df.select(*features, LABEL), settings)
    path = f"{model_path(spark, name)}/{digest[:16]}"
    if not fresh and storage.exists(spark, f"{path}/features"):
        meta = storage.read_json(spark, f"{path}/features")
        if meta.get("fingerprint") == digest and meta.get("features") == features:
            return load_model(spark, path)[0]
    model = fit(make(), df, features)
    save_model(spark, model, path, {"fingerprint": digest, "settings": settings})
    return model


def positive_weight(rows: DataFrame) -> float:
    """Negatives for each positive."""
    counts = sampling.class_counts(rows)
    return counts.get(0, 0) / counts[1] if counts.get(1) else 1.0


def release_forest(spark: SparkSession, rows: DataFrame, features: list[str], fresh: bool = False,
                   name: str = "release") -> str:
    """Fit a model with the released settings on labelled ``rows`` and save it; returns the folder.

    Without ``fresh`` a model that was fitted on identical rows with the same settings is kept.
    """
    settings = replace(RELEASE_SETTINGS, positive_weight=positive_weight(rows))
    path = f"{model_path(spark, name)}/{fingerprint(rows.select(ID, LABEL, *features), asdict(settings))[:16]}"
    if fresh or not storage.exists(spark, f"{path}/features/_SUCCESS"):
        boosting.save_forest(spark, boosting.fit_forests(rows, features, [settings], ID, LABEL)[0], path)
    return path


def run_parallel(tasks: list[Callable[[], object]], workers: int = MAX_PARALLEL_FITS) -> list:
    """Run independent Spark fits side by side; results keep the task order."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda task: task(), tasks))


def cpu_workers() -> int:
    """Fits to run side by side: each fit is a chain of small jobs that leaves
    most cores idle between tasks, so one per core is a good default."""
    return max(1, min(MAX_PARALLEL_FITS, os.cpu_count() or 2))
