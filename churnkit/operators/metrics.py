"""Evaluation of a churn score against the label, per group (split, fold, run).

Inputs are tables of ``(group..., label, score)`` or ``(group..., label,
prediction)``.  Counts are single aggregates; the exact AUC and the ROC curve
need running totals over scores, which use the bucketed prefix sums of
:mod:`churnkit.operators.ordering` instead of a window over a whole split.
Every ratio with a zero denominator is 0; ANSI division errors are avoided
with ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ordering import BUCKET, quantile_bucket, running_totals

LABEL = "target"
SCORE = "score"
PRED = "prediction"


def ratio(num: Column, den: Column) -> Column:
    """num / den in doubles, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def threshold_prediction(score: Column, threshold: float = 0.5, inclusive: bool = True) -> Column:
    """1 when the score reaches the threshold (``>=``; ``>`` if not inclusive), else 0."""
    return (score >= threshold if inclusive else score > threshold).cast("int")


def score_counts(df: DataFrame, groups: list[str], label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Positives and negatives per group and distinct score (map-side combined)."""
    return (df.filter(F.col(label).isNotNull())
            .groupBy(*groups, score)
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))


def _with_prefix(counts: DataFrame, groups: list[str], score: str, buckets: int) -> DataFrame:
    bucketed = quantile_bucket(counts, score, buckets)
    return running_totals(bucketed, groups, [F.col(score)], {"neg": F.col("neg"), "pos": F.col("pos")})


def roc_auc(df: DataFrame, groups: list[str], label: str = LABEL, score: str = SCORE,
            buckets: int = 256) -> DataFrame:
    """Exact AUC per group: sum over distinct scores v of
    pos_v * (negatives below v + neg_v / 2) / (P * N); null when a class is absent."""
    counts = score_counts(df, groups, label, score)
    prefixed = _with_prefix(counts, groups, score, buckets)
    agg = prefixed.groupBy(*groups).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.try_divide(F.col("_u"), F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*groups, auc.alias("auc"), F.col("positives").cast("bigint"),
                      F.col("negatives").cast("bigint"))


def approx_roc_auc(df: DataFrame, groups: list[str], label: str = LABEL, score: str = SCORE,
                   max_error: float = 0.005, bins: int = 1024) -> DataFrame:
    """AUC from scores binned at approximate quantiles, within ``max_error``.

    Pairs in the same bin count half, so the error is at most
    sum_b pos_b * neg_b / (2 P N) over bins holding more than one distinct
    score; that bound is computed and the bins are doubled until it holds.
    Only bin-level rows (groups x bins) are aggregated after the first pass.
    """
    labelled = df.filter(F.col(label).isNotNull()).select(*groups, label, score)
    while True:
        binned = quantile_bucket(labelled, score, bins, rel_error=0.25 / bins, own_bounds=True)
        counts = binned.groupBy(*groups, BUCKET).agg(
            F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
            (F.min(score) < F.max(score)).alias("_mixed"))
        prefixed = running_totals(counts, groups, [F.col(BUCKET)], {"neg": F.col("neg")}, bucket=F.col(BUCKET))
        agg = prefixed.groupBy(*groups).agg(
            F.sum(F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg") / 2.0)).alias("_u"),
            F.sum(F.when(F.col("_mixed"), F.col("pos").cast("double") * F.col("neg"))).alias("_within"),
            F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
        pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
        result = agg.select(
            *groups,
            F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.try_divide(F.col("_u"), pn)).alias("auc"),
            F.coalesce(F.try_divide(F.col("_within"), 2.0 * pn), F.lit(0.0)).alias("_bound"),
            F.col("positives").cast("bigint"), F.col("negatives").cast("bigint")).cache()
        worst = result.agg(F.max("_bound")).first()[0] or 0.0
        if worst <= max_error:
            return result.drop("_bound")
        result.unpersist()
        bins *= 4


def roc_curve(df: DataFrame, groups: list[str], label: str = LABEL, score: str = SCORE,
              buckets: int = 256) -> DataFrame:
    """For every group and distinct score t: share of negatives and of positives with score >= t."""
    counts = score_counts(df, groups, label, score)
    prefixed = _with_prefix(counts, groups, score, buckets)
    # One row per group: a small table joined back instead of a window over a whole group.
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    with_totals = prefixed.join(F.broadcast(totals), groups, "inner")
    fpr = F.when(F.col("_n") > 0, F.try_divide((F.col("_n") - F.col("neg_before")).cast("double"), F.col("_n")))
    tpr = F.when(F.col("_p") > 0, F.try_divide((F.col("_p") - F.col("pos_before")).cast("double"), F.col("_p")))
    return with_totals.select(*groups, F.col(score).alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))


def confusion_counts(df: DataFrame, groups: list[str], label: str = LABEL, pred: str = PRED) -> DataFrame:
    """TN, FP, FN and TP per group (rows with a label only)."""
    y, p = F.col(label), F.col(pred)
    return (df.filter(y.isNotNull()).groupBy(*groups).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")))


def _c(name: str) -> Column:
    return F.col(name).cast("double")


def precision() -> Column:
    return ratio(_c("tp"), _c("tp") + _c("fp"))


def recall() -> Column:
    return ratio(_c("tp"), _c("tp") + _c("fn"))


def f_beta(beta: float) -> Column:
    b2 = beta * beta
    return ratio((1 + b2) * precision() * recall(), b2 * precision() + recall())


def accuracy() -> Column:
    return ratio(_c("tp") + _c("tn"), _c("tp") + _c("tn") + _c("fp") + _c("fn"))


def mcc() -> Column:
    """Matthews correlation in doubles (no integer overflow); 0 on a zero denominator."""
    num = _c("tp") * _c("tn") - _c("fp") * _c("fn")
    den = F.sqrt((_c("tp") + _c("fp")) * (_c("tp") + _c("fn")) * (_c("tn") + _c("fp")) * (_c("tn") + _c("fn")))
    return ratio(num, den)


def confusion_rates(counts: DataFrame, groups: list[str]) -> DataFrame:
    return counts.select(*groups, "tn", "fp", "fn", "tp", accuracy().alias("accuracy"),
                         precision().alias("precision"),
                         ratio(_c("tn"), _c("tn") + _c("fp")).alias("specificity"),
                         ratio(_c("fp"), _c("fp") + _c("tn")).alias("fpr"))


def classification_report(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    p1, r1 = precision(), recall()
    p0 = ratio(_c("tn"), _c("tn") + _c("fn"))
    r0 = ratio(_c("tn"), _c("tn") + _c("fp"))
    f1_1 = ratio(2 * p1 * r1, p1 + r1)
    f1_0 = ratio(2 * p0 * r0, p0 + r0)
    s0 = F.col("tn") + F.col("fp")
    s1 = F.col("tp") + F.col("fn")
    n = s0 + s1

    def w(a: Column, b: Column) -> Column:
        return ratio(a * s0.cast("double") + b * s1.cast("double"), n)

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), accuracy(), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n))
    return counts.select(*groups, F.inline(rows))


def report_columns() -> list[Column]:
    """Churn-class report columns over confusion counts."""
    return [accuracy().alias("accuracy"), precision().alias("precision_1"), recall().alias("recall_1"),
            f_beta(1.0).alias("f1_1"), (F.col("tn") + F.col("fp")).cast("bigint").alias("support_0"),
            (F.col("tp") + F.col("fn")).cast("bigint").alias("support_1")]


def evaluate_scores(scored: DataFrame, groups: list[str], label: str = LABEL, score: str = SCORE,
                    pred: str = PRED) -> DataFrame:
    """AUC, F0.5, MCC and the churn-class report per group, each under its own name."""
    auc = roc_auc(scored, groups, label, score).select(*groups, "auc")
    counts = confusion_counts(scored, groups, label, pred)
    rates = counts.select(*groups, f_beta(0.5).alias("f05"), mcc().alias("mcc"), *report_columns())
    return auc.join(rates, groups, "full")


def log_loss_accuracy(df: DataFrame, groups: list[str], logit: str = "logit", label: str = LABEL) -> DataFrame:
    """Mean log loss over rows (stable softplus form) and accuracy with class 1 when logit > 0."""
    z = F.when(F.col(label) == 1, -F.col(logit)).otherwise(F.col(logit))
    softplus = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    correct = ((F.col(logit) > 0).cast("int") == F.col(label)).cast("double")
    return (df.filter(F.col(label).isNotNull()).groupBy(*groups)
            .agg(F.avg(softplus).alias("loss"), F.avg(correct).alias("accuracy"), F.count("*").alias("rows")))


def tuning_objective(auc: tuple[Column, Column], f05: tuple[Column, Column],
                     weights: tuple[float, float] = (0.6, 0.4), spread_penalty: float = 10.0,
                     floor: float = 0.9, floor_penalty: float = 10.0) -> Column:
    """Weighted mean of AUC and F0.5 over two parts, less their population
    deviations and a penalty when the second (validation) AUC is under the floor."""
    a1, a2 = auc
    f1, f2 = f05
    mean_auc, mean_f = (a1 + a2) / 2, (f1 + f2) / 2
    sd_auc, sd_f = F.abs(a1 - a2) / 2, F.abs(f1 - f2) / 2
    value = weights[0] * mean_auc + weights[1] * mean_f - spread_penalty * sd_auc - spread_penalty * sd_f
    return value - F.when(a2 < floor, F.lit(floor_penalty)).otherwise(F.lit(0.0))


# DuckDB statements of the metrics over a fixed formula score of the raw
# subscriber table: s = 10 / (10 + x), x = num_act_days_mea_mnt1, 0.5 when x is
# missing or negative; predicted churn when s >= 0.5.
_STAND_IN_SQL = """scored AS (
  SELECT abon_id, split, target,
         CASE WHEN num_act_days_mea_mnt1 >= 0 THEN 10.0 / (10.0 + num_act_days_mea_mnt1) ELSE 0.5 END AS score,
         CASE WHEN num_act_days_mea_mnt1 >= 0 THEN (10.0 - num_act_days_mea_mnt1) / 10.0 ELSE 0.0 END AS logit
  FROM subscribers WHERE target IS NOT NULL),
counts AS (
  SELECT split,
         count(*) FILTER (WHERE target = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE target = 0 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE target = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE target = 1 AND score >= 0.5) AS tp
  FROM scored GROUP BY split),
rates AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0 END AS p1,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0 END AS r1,
            CASE WHEN tn + fn > 0 THEN tn / (tn + fn)::DOUBLE ELSE 0 END AS p0,
            CASE WHEN tn + fp > 0 THEN tn / (tn + fp)::DOUBLE ELSE 0 END AS r0,
            (tp + tn) / (tp + tn + fp + fn)::DOUBLE AS acc
  FROM counts),
fs AS (
  SELECT *, CASE WHEN 0.25 * p1 + r1 > 0 THEN 1.25 * p1 * r1 / (0.25 * p1 + r1) ELSE 0 END AS f05,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0
  FROM rates),
score_counts AS (
  SELECT split, score, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
  FROM scored GROUP BY split, score),
prefixed AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY split ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before,
            coalesce(sum(pos) OVER (PARTITION BY split ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_before,
            sum(pos) OVER (PARTITION BY split) AS p_all, sum(neg) OVER (PARTITION BY split) AS n_all
  FROM score_counts),
aucs AS (
  SELECT split, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                     THEN sum(pos * (neg_before + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc,
         CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
  FROM prefixed GROUP BY split)"""

ROC_AUC_SQL = f"WITH {_STAND_IN_SQL}\nSELECT split, auc, positives, negatives FROM aucs"

ROC_CURVE_SQL = f"""WITH {_STAND_IN_SQL}
SELECT split, score AS threshold,
       CASE WHEN n_all > 0 THEN (n_all - neg_before) / n_all::DOUBLE END AS fpr,
       CASE WHEN p_all > 0 THEN (p_all - pos_before) / p_all::DOUBLE END AS tpr
FROM prefixed"""

CONFUSION_RATES_SQL = f"""WITH {_STAND_IN_SQL}
SELECT split, tn, fp, fn, tp, acc AS accuracy, p1 AS precision, r0 AS specificity,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn)::DOUBLE ELSE 0 END AS fpr
FROM rates"""

F_BETA_SQL = f"WITH {_STAND_IN_SQL}\nSELECT split, f05, f1 FROM fs"

MATTHEWS_CORRELATION_SQL = f"""WITH {_STAND_IN_SQL}
SELECT split, CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
                   THEN (tp::DOUBLE * tn - fp::DOUBLE * fn)
                        / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc
FROM counts"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_STAND_IN_SQL}
SELECT split, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM fs
UNION ALL SELECT split, '1', p1, r1, f1, tp + fn FROM fs
UNION ALL SELECT split, 'accuracy', NULL, NULL, acc, tn + fp + fn + tp FROM fs
UNION ALL SELECT split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, tn + fp + fn + tp FROM fs
UNION ALL SELECT split, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / (tn + fp + fn + tp),
       (r0 * (tn + fp) + r1 * (tp + fn)) / (tn + fp + fn + tp),
       (f0 * (tn + fp) + f1 * (tp + fn)) / (tn + fp + fn + tp), tn + fp + fn + tp FROM fs"""

EVALUATE_SCORES_SQL = f"""WITH {_STAND_IN_SQL}
SELECT fs.split, aucs.auc, f05,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp::DOUBLE * tn - fp::DOUBLE * fn)
                 / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc,
       acc AS accuracy, p1 AS precision_1, r1 AS recall_1, f1 AS f1_1,
       CAST(tn + fp AS BIGINT) AS support_0, CAST(tp + fn AS BIGINT) AS support_1
FROM fs JOIN aucs USING (split)"""

LOSS_AND_ACCURACY_SQL = f"""WITH {_STAND_IN_SQL}
SELECT split,
       avg(CASE WHEN target = 1 THEN ln(1 + exp(-logit)) ELSE ln(1 + exp(logit)) END) AS loss,
       avg(CASE WHEN (logit > 0)::INT = target THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS rows
FROM scored GROUP BY split"""

TUNING_OBJECTIVE_SQL = f"""WITH {_STAND_IN_SQL},
parts AS (
  SELECT max(auc) FILTER (WHERE split = 'train') AS auc_train, max(auc) FILTER (WHERE split = 'test') AS auc_valid,
         max(f05) FILTER (WHERE split = 'train') AS f05_train, max(f05) FILTER (WHERE split = 'test') AS f05_valid
  FROM fs JOIN aucs USING (split))
SELECT *, 0.6 * (auc_train + auc_valid) / 2 + 0.4 * (f05_train + f05_valid) / 2
          - 10 * abs(auc_train - auc_valid) / 2 - 10 * abs(f05_train - f05_valid) / 2
          - CASE WHEN auc_valid < 0.9 THEN 10 ELSE 0 END AS objective
FROM parts"""
