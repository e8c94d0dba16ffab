"""Splits, folds, class rebalancing and synthetic minority oversampling.

Every random choice is a seeded hash of the row key (never ``rand``), so the
same seed picks the same rows however the table is partitioned or ordered,
and a retried task reproduces its rows exactly.  Exact quotas come from exact
ranks computed with bucketed running totals
(:func:`churnkit.operators.ordering.hashed_rank`), never from a window over a
whole class.

SMOTE finds the nearest minority neighbours with
:func:`churnkit.operators.neighbours.nearest_neighbours`, without comparing all pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.neighbours import nearest_neighbours
from churnkit.operators.ordering import hashed_rank
from churnkit.sources.tables import ID, LABEL

SYNTHETIC = "is_synthetic"


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class (a handful of numbers reach the driver)."""
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def _class_literal(values: dict[int, int], label: str, default: int = 0) -> Column:
    expr = F.lit(default)
    for cls, value in sorted(values.items()):
        expr = F.when(F.col(label) == cls, F.lit(value)).otherwise(expr)
    return expr


def stratified_quotas(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Per-class holdout sizes: each is floor or ceil of fraction * n_c and
    they add up to ceil(fraction * n); the largest remainders round up."""
    frac = Fraction(str(fraction))
    total = math.ceil(frac * sum(counts.values()))
    quotas = {c: math.floor(frac * n) for c, n in counts.items()}
    remainders = sorted(counts, key=lambda c: (-(frac * counts[c] - quotas[c]), c))
    for c in remainders[: total - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, fraction: float = 0.2, seed: int = 42, label: str = LABEL,
                     key: str = ID, part: str = "part") -> DataFrame:
    """Add ``part`` = 'holdout' for a class-proportional seeded fraction of rows, else 'fit'."""
    quotas = stratified_quotas(class_counts(df, label), fraction)
    ranked = hashed_rank(df, [label], key, seed, "holdout")
    is_holdout = F.col("_rank") < _class_literal(quotas, label)
    return ranked.withColumn(part, F.when(is_holdout, F.lit("holdout")).otherwise(F.lit("fit"))).drop("_rank")


def kfold_assign(df: DataFrame, k: int = 5, seed: int = 42, key: str = ID, fold: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1: rows in seeded-hash order dealt round-robin, so
    fold sizes are n div k or one more, the larger ones being the lowest folds."""
    ranked = hashed_rank(df, [], key, seed, "fold")
    return ranked.withColumn(fold, (F.col("_rank") % k).cast("int")).drop("_rank")


def undersample(df: DataFrame, size: float = 0.75, seed: int = 42, label: str = LABEL, key: str = ID,
                majority: int = 0) -> DataFrame:
    """Keep exactly floor(n_majority * size) seeded majority rows and every other row."""
    n_major = class_counts(df, label).get(majority, 0)
    keep = math.floor(Fraction(str(size)) * n_major)
    major = hashed_rank(df.filter(F.col(label) == majority), [], key, seed, "undersample")
    kept = major.filter(F.col("_rank") < keep).drop("_rank")
    return kept.unionByName(df.filter(F.col(label) != majority))


def class_weights(df: DataFrame, label: str = LABEL, weight: str = "weight") -> DataFrame:
    """weight 1.0 for negatives and n0 / n1 for positives."""
    counts = class_counts(df, label)
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    pos_weight = n0 / n1 if n1 else 1.0
    return df.withColumn(weight, F.when(F.col(label) == 1, F.lit(pos_weight)).otherwise(F.lit(1.0)))


# --- synthetic minority oversampling ---------------------------------------------

def _vector(features: list[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def _unit_draw(seed: int, purpose: str, *cols: Column) -> Column:
    """A uniform draw in [0, 1) from a seeded hash (53 random bits)."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def smote(minority: DataFrame, features: list[str], n_synthetic: int, k: int = 5, seed: int = 42,
          exact: bool = True, candidates: int = 20, key: str = ID, label: str = LABEL,
          label_value: int = 1) -> DataFrame:
    """``n_synthetic`` new rows, each x + u * (y - x) for a minority row x, one
    of its k nearest minority neighbours y and one u in [0, 1).

    Without ``exact``, y is one of the ``candidates`` nearest, of which only the first must be
    searched for, so that fewer cells are visited.  Rows are dealt to x in hashed order (n div m
    each, one more for the first n mod m), so the count is exact; the neighbour and u are seeded
    hash draws of (x, j).  Synthetic rows have a null key.
    """
    cols = [F.lit(None).cast("long").alias(key), F.lit(label_value).cast("int").alias(label),
            F.lit(True).alias(SYNTHETIC), *[F.lit(None).cast("double").alias(f) for f in features]]
    m = minority.count()
    if n_synthetic <= 0 or m < 2:
        return minority.sparkSession.createDataFrame([], minority.select(*cols).schema)
    rows = hashed_rank(minority.select(F.col(key).alias("_pid"), _vector(features).alias("_vec")), [], "_pid", seed, "smote")
    near = nearest_neighbours(rows, "_vec", min(k if exact else candidates, m - 1), None if exact else 1)
    nbrs = rows.join(near.select(F.col("vector").alias("_vec"), F.col("neighbours").alias("_nbrs")), "_vec")
    per, extra = divmod(n_synthetic, m)
    copies = F.lit(per) + F.when(F.col("_rank") < extra, F.lit(1)).otherwise(F.lit(0))
    expanded = nbrs.filter(copies > 0).select("*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("_j"))
    pick = (F.xxhash64(F.lit(seed), F.lit("neighbour"), F.col("_pid"), F.col("_j")).bitwiseAND(F.lit(0x7FFFFFFF))
            % F.size("_nbrs"))
    u = _unit_draw(seed, "gap", F.col("_pid"), F.col("_j"))
    chosen = expanded.select("_vec", F.element_at("_nbrs", (pick + 1).cast("int")).alias("_y"), u.alias("_u"))
    synth = chosen.select(F.zip_with("_vec", "_y", lambda a, b: a + F.col("_u") * (b - a)).alias("_s"))
    return synth.select(*cols[:3], *[F.col("_s")[i].alias(f) for i, f in enumerate(features)])


def with_original_flag(df: DataFrame, features: list[str], key: str = ID, label: str = LABEL) -> DataFrame:
    return df.select(key, F.col(label).cast("int").alias(label), F.lit(False).alias(SYNTHETIC),
                     *[F.col(f).cast("double").alias(f) for f in features])


def oversample(df: DataFrame, features: list[str], k: int = 5, seed: int = 42, exact: bool = True,
               candidates: int = 20, key: str = ID, label: str = LABEL) -> DataFrame:
    """Every input row plus n0 - n1 synthetic positives, so the classes are even."""
    counts = class_counts(df, label)
    n_synth = counts.get(0, 0) - counts.get(1, 0)
    positives = df.filter(F.col(label) == 1)
    synth = smote(positives, features, n_synth, k, seed, exact, candidates, key, label)
    return with_original_flag(df, features, key, label).unionByName(synth)


def rebalance(df: DataFrame, features: list[str], size: float = 0.75, k: int = 5, seed: int = 42,
              exact: bool = True, key: str = ID, label: str = LABEL) -> DataFrame:
    """Undersample negatives to floor(n0 * size), then add synthetic positives
    up to the same count (none when positives already reach it)."""
    counts = class_counts(df, label)
    target_n = math.floor(Fraction(str(size)) * counts.get(0, 0))
    negatives = undersample(df.filter(F.col(label) == 0), size, seed, label, key)
    positives = df.filter(F.col(label) == 1)
    synth = smote(positives, features, target_n - counts.get(1, 0), k, seed, exact, key=key, label=label)
    return (with_original_flag(negatives, features, key, label)
            .unionByName(with_original_flag(positives, features, key, label))
            .unionByName(synth))


CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT abon_id, target FROM subscribers WHERE split = 'train' AND target IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE target = 0) AS n0, count(*) FILTER (WHERE target = 1) AS n1 FROM t)
SELECT abon_id, target, CASE WHEN target = 1 THEN n0 / n1::DOUBLE ELSE 1.0 END AS weight FROM t, c"""
