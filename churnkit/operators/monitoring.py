"""Monitoring a churn model: lift by score decile and feature drift between tables.

Deciles use exact ranks from bucketed running totals (no window over a whole
split); drift bins features at quantiles of the reference table, so only the
bin boundaries (features x bins numbers) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.ordering import quantile_bucket, running_totals
from churnkit.sources.tables import ID, LABEL


def score_deciles(scored: DataFrame, groups: list[str], score: str = "probability", label: str = LABEL,
                  key: str = ID, bins: int = 10) -> DataFrame:
    """Per group and score bin (1 = highest scores): subscribers, churners,
    churn rate, lift over the group's base rate and cumulative share of churners.

    Rows are ranked by score descending (ties by key) and bin b holds ranks
    with floor(rank * bins / n) = b - 1, so bin sizes differ by at most one.
    """
    rows = scored.filter(F.col(label).isNotNull()).select(*groups, key, label, F.col(score).alias("_s"),
                                                          (-F.col(score)).alias("_neg"))
    ranked = running_totals(quantile_bucket(rows, "_neg", 256), groups, [F.col("_neg"), F.col(key)],
                            {"_r": F.lit(1)})
    totals = rows.groupBy(*groups).agg(F.count("*").alias("_n"), F.count_if(F.col(label) == 1).alias("_p"))
    binned = ranked.join(F.broadcast(totals), groups, "inner").withColumn(
        "bin", (F.floor(F.col("_r_before") * bins / F.col("_n")) + 1).cast("int"))
    per_bin = binned.groupBy(*groups, "bin").agg(
        F.count("*").alias("subscribers"), F.count_if(F.col(label) == 1).alias("churners"),
        F.min("_s").alias("min_score"), F.max("_s").alias("max_score"),
        F.first("_n").alias("_n"), F.first("_p").alias("_p"))
    # At most `bins` rows per group: the running sum is over a tiny table.
    upto = Window.partitionBy(*groups).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("churners") / F.col("subscribers")
    base = F.col("_p") / F.col("_n")
    return per_bin.select(
        *groups, "bin", F.col("subscribers").cast("bigint"), F.col("churners").cast("bigint"),
        "min_score", "max_score", rate.alias("churn_rate"),
        F.when(base > 0, rate / base).alias("lift"),
        F.when(F.col("_p") > 0, F.sum("churners").over(upto) / F.col("_p")).alias("cumulative_gain"))


def population_stability(reference: DataFrame, current: DataFrame, features: list[str], bins: int = 10,
                         floor: float = 1e-4) -> DataFrame:
    """Population stability index of each feature: bins at the reference
    table's quantiles (missing values get their own bin), shares per bin in
    both tables, and PSI = sum (c - r) * ln(c / r) with shares floored at
    ``floor``.  Conventional reading: < 0.1 stable, 0.1-0.25 moderate, > 0.25 shifted."""
    probs = [i / bins for i in range(1, bins)]
    bounds = reference.approxQuantile(features, probs, 0.001)
    splits = [[-math.inf, *sorted(set(b)), math.inf] for b in bounds]
    splits = [s if len(s) > 2 else [-math.inf, 0.0, math.inf] for s in splits]
    outs = [f"_bin_{i}" for i in range(len(features))]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=[f"_x_{i}" for i in range(len(features))],
                            outputCols=outs, handleInvalid="keep")

    def prepared(df: DataFrame, side: str) -> DataFrame:
        cols = [F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))).alias(f"_x_{i}")
                for i, f in enumerate(features)]
        return bucketizer.transform(df.select(*cols)).select(F.lit(side).alias("_side"), *outs)

    both = prepared(reference, "reference").unionByName(prepared(current, "current"))
    long = both.select("_side", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(o).cast("int").alias("bin")) for f, o in zip(features, outs)])))
    counts = long.groupBy("feature", "bin").agg(
        F.count_if(F.col("_side") == "reference").alias("_r"), F.count_if(F.col("_side") == "current").alias("_c"))
    # One row per (feature, bin): the per-feature totals are over a tiny table.
    per_feature = Window.partitionBy("feature")
    r = F.greatest(F.col("_r") / F.sum("_r").over(per_feature), F.lit(floor))
    c = F.greatest(F.col("_c") / F.sum("_c").over(per_feature), F.lit(floor))
    shares = counts.select("feature", "bin", r.alias("r"), c.alias("c"))
    return shares.groupBy("feature").agg(
        F.sum((F.col("c") - F.col("r")) * F.log(F.col("c") / F.col("r"))).alias("psi"),
        F.count("*").cast("int").alias("bins"),
        F.max(F.abs(F.col("c") - F.col("r"))).alias("max_share_change"))
