"""Edge cases on small tables built by the tests, with literal expected values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.functions import periods
from churnkit.operators import apps, cleaning, contacts, lookups, metrics, profiling, sampling
from churnkit.operators.lookups import join_feature_blocks

NULL = None

PERIOD_CASES = [
    # values in order, diff, total, slope
    ((10, 20, 40), -75.0, 70.0, 15.0),
    ((10, NULL, 40), -75.0, 60.0, 15.0),
    ((10, 20, NULL), -50.0, 50.0, 5.0),
    ((NULL, 20, 40), NULL, NULL, NULL),
    ((NULL, 5, 0), 0.0, NULL, NULL),
    ((6, 3, 0), 0.0, 9.0, -3.0),
    ((1, 2, 3), -66.67, 6.0, 1.0),
    ((7, 7, 7), 0.0, 21.0, 0.0),
    ((NULL, NULL, NULL), NULL, NULL, NULL),
]


def test_period_features(spark):
    rows = [(i, *[None if v is None else float(v) for v in vals], 7.0) for i, (vals, *_r) in enumerate(PERIOD_CASES)]
    df = spark.createDataFrame(rows, "abon_id long, x_mea_mnt3 double, x_mea_mnt1 double, x_mea_wk1 double, "
                                     "y_mea_mnt3 double")
    out = {r["abon_id"]: r for r in periods.period_features(df, stats=("diff", "total", "slope")).collect()}
    for i, (_vals, diff, total, slope) in enumerate(PERIOD_CASES):
        assert out[i]["x_mea_diff"] == diff
        assert out[i]["x_mea_total"] == total
        assert out[i]["x_mea_slope"] == slope
        # A one-member family: diff 0, total its value, slope 0.
        assert (out[i]["y_mea_diff"], out[i]["y_mea_total"], out[i]["y_mea_slope"]) == (0.0, 7.0, 0.0)


def test_family_membership():
    cols = ["abon_id", "a_mea_mnt3", "a_mea_mnt1", "a_mea_wk1", "bs_count_ppm_mea_mn3", "lt"]
    assert periods.period_families(cols) == {"a_mea": ["a_mea_mnt3", "a_mea_mnt1", "a_mea_wk1"]}


def test_drop_flagged_rows_keeps_missing_flags(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, None), (4, 2.0)], "abon_id long, MV_FRAUD_BLOCK double")
    out = cleaning.drop_flagged_rows(df)
    assert out.columns == ["abon_id"]
    assert sorted(r[0] for r in out.collect()) == [2, 3, 4]


def _brands(spark, rows):
    named = [cleaning.BRAND_PREFIX + b for b in cleaning.NAMED_BRANDS]
    schema = "abon_id long, " + ", ".join(f"{c} double" for c in named) + f", {cleaning.BRAND_OTHER} double"
    return spark.createDataFrame(rows, schema)


def test_onehot_residual_and_decode(spark):
    none = (1, *[None] * 10, None)
    two = (2, 0.0, 1.0, 0.0, 1.0, *[0.0] * 6, 0.0)
    df = cleaning.onehot_decode(cleaning.onehot_residual(_brands(spark, [none, two])))
    out = {r["abon_id"]: r for r in df.collect()}
    assert (out[1]["device_brand_other"], out[1]["device_brand_nan"], out[1]["device_brand"]) == (1.0, 0.0, "other")
    assert out[1]["device_brand_samsung"] == 0.0
    assert (out[2]["device_brand_other"], out[2]["device_brand"]) == (0.0, "nokia")


def test_impute_group_median_then_zero_fill(spark):
    rows = [(1, "a", 1.0), (2, "a", 2.0), (3, "a", 3.0), (4, "a", 10.0), (5, "a", None), (6, "b", None)]
    df = spark.createDataFrame(rows, "abon_id long, device_brand string, device_price double")
    imputed = cleaning.impute_group_median(df, ["device_price"])
    got = {r["abon_id"]: r["device_price"] for r in imputed.collect()}
    assert got[5] == 2.5 and got[6] is None
    filled = {r["abon_id"]: r["device_price"] for r in cleaning.fill_numeric_zero(imputed).collect()}
    assert filled[6] == 0.0


def test_downcast_bounds_are_strict(spark):
    df = spark.createDataFrame([(1, 0, 0), (2, 126, 127)], "abon_id long, a long, b long")
    plan = {r["column_name"]: r["new_type"] for r in cleaning.downcast_plan(df).collect()}
    assert plan == {"a": "tinyint", "b": "smallint"}


def test_binary_columns_need_both_values_and_no_nulls(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0), (2, 1.0, 0.0, 1.0), (3, 1.0, 0.0, None)],
                               "abon_id long, both double, zeros double, gappy double")
    report = {r["column_name"]: r["is_binary"] for r in cleaning.binary_column_report(df).collect()}
    assert report == {"both": True, "zeros": False, "gappy": False}


@pytest.fixture()
def taxonomy(spark):
    # Made-up keys for the test: 'bank' is listed twice in one category and
    # 'dual' in two categories (the later order wins).
    cats = spark.createDataFrame([("bank", "bank_companies", 1), ("bank", "bank_companies", 1),
                                  ("dual", "bank_companies", 1), ("dual", "fraud_numbers", 19),
                                  ("fraudster", "fraud_numbers", 19)],
                                 "bnum string, category string, category_order int")
    topics = spark.createDataFrame([("bank_companies", "finance_topic", False, False),
                                    ("fraud_numbers", "casual_topic", False, False),
                                    ("other", "casual_topic", False, True)],
                                   "category string, topic string, carrier_flag boolean, casual_flag boolean")
    return cats, topics


def test_category_priority_and_unknown_keys(spark, taxonomy):
    cats, topics = taxonomy
    facts = spark.createDataFrame([(1, "dual"), (1, "nobody"), (1, None), (1, "BANK"), (1, "bank")],
                                  "abon_id long, bnum string")
    out = lookups.categorise_contacts(facts, cats, topics).collect()
    assert len(out) == 5
    by_key = {r["bnum"]: r for r in out}
    assert by_key["dual"]["category"] == "fraud_numbers"
    assert by_key["bank"]["category"] == "bank_companies"
    for key in ("nobody", None, "BANK"):
        r = by_key[key]
        assert (r["category"], r["topic"], r["casual_flag"], r["carrier_flag"]) == ("other", "casual_topic", True, False)


def test_incoming_sms_shares(spark, taxonomy):
    cats, topics = taxonomy
    facts = spark.createDataFrame([(1, "bank", 6), (1, "stranger", 3), (1, "fraudster", 1)],
                                  "abon_id long, bnum string, cnt_sms_in long")
    row = contacts.contact_features(facts, cats, topics, measures=["cnt_sms_in"]).first()
    assert row["finance_topic_cnt_sms_in_sum"] == 6 and row["finance_topic_cnt_sms_in_sum_share"] == 60
    assert row["other_cnt_sms_in_sum"] == 3 and row["other_cnt_sms_in_sum_share"] == 30
    assert row["casual_topic_cnt_sms_in_sum"] == 4 and row["casual_topic_cnt_sms_in_sum_share"] == 40
    assert row["casual_act_cnt_sms_in"] == 3


def test_share_is_zero_for_non_positive_totals(spark):
    from churnkit.functions.expressions import safe_share
    df = spark.createDataFrame([(5.0, 0.0), (5.0, -2.0), (1.0, 4.0)], "v double, t double")
    assert [r[0] for r in df.select(safe_share(F.col("v"), F.col("t"))).collect()] == [0.0, 0.0, 25.0]


def _app_sets(spark):
    return spark.createDataFrame([("suspicious", 7, "SUM_of_Count_events"), ("suspicious", 7, "MAX_of_day_cnt"),
                                  ("top", 8, None), ("high_churn", 9, None)],
                                 "set_name string, application long, measure string")


def test_app_block_without_suspicious_rows(spark):
    facts = spark.createDataFrame([(1, 8, 10.0, 5.0, 3, 2), (1, None, None, 1.0, 1, 1)],
                                  "abon_id long, Application long, SUM_of_Duration_sec double, "
                                  "SUM_of_Volume_kb double, SUM_of_Count_events long, MAX_of_day_cnt long")
    row = apps.app_features_full(facts, _app_sets(spark)).first()
    for m in ("SUM_of_Duration_sec", "SUM_of_Count_events"):
        assert (row[f"{m}_susp_app_sum"], row[f"{m}_susp_app_mean"], row[f"{m}_susp_app_share"]) == (0, 0, 0)
    assert row["SUM_of_Count_events_sum"] == 4 and row["SUM_of_Count_events_top_apps_sum"] == 3
    assert row["SUM_of_Duration_sec_mean"] == 10.0


def test_subscriber_without_facts_gets_zeros(spark):
    subs = spark.createDataFrame([(1, 0, 3.0), (2, None, None)], "abon_id long, target int, lt double")
    facts = spark.createDataFrame([(1, 7, 4, 2)], "abon_id long, Application long, SUM_of_Count_events long, "
                                                  "MAX_of_day_cnt long")
    block = apps.app_features(facts, _app_sets(spark))
    out = {r["abon_id"]: r for r in join_feature_blocks(subs, [block]).collect()}
    assert out[2]["SUM_of_Count_events_susp_app_sum"] == 0.0 and out[2]["target"] is None and out[2]["lt"] is None
    assert out[1]["SUM_of_Count_events_susp_app_sum"] == 4.0


def test_equal_class_counts_are_not_positive_dominant(spark):
    subs = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, None)], "abon_id long, target int")
    facts = spark.createDataFrame([(1, 5), (2, 5), (2, 6), (3, 6), (1, 6), (4, 6), (4, 6), (9, 6)],
                                  "abon_id long, Application long")
    out = profiling.positive_dominant_items(facts, subs).collect()
    assert [(r["Application"], r["rows_0"], r["rows_1"]) for r in out] == [(6, 1, 2)]


@pytest.fixture()
def tiny_scores(spark):
    return spark.createDataFrame([("s", 0, 0.1), ("s", 0, 0.5), ("s", 1, 0.5), ("s", 1, 0.9)],
                                 "split string, target int, score double").withColumn(
        "prediction", metrics.threshold_prediction(F.col("score")))


def test_metrics_on_tiny_scores(tiny_scores):
    assert metrics.roc_auc(tiny_scores, ["split"]).first()["auc"] == pytest.approx(0.875)
    counts = metrics.confusion_counts(tiny_scores, ["split"])
    c = counts.first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (1, 1, 0, 2)
    r = counts.select(metrics.f_beta(1.0).alias("f1"), metrics.f_beta(0.5).alias("f05"),
                      metrics.mcc().alias("mcc")).first()
    assert r["f1"] == pytest.approx(0.8)
    assert round(r["f05"], 4) == 0.7143 and round(r["mcc"], 4) == 0.5774
    approx = metrics.approx_roc_auc(tiny_scores, ["split"]).first()["auc"]
    assert abs(approx - 0.875) <= 0.005


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([("s", 1, 0.2), ("s", 1, 0.4)], "split string, target int, score double")
    assert metrics.roc_auc(df, ["split"]).first()["auc"] is None


def test_tuning_objective_example(spark):
    df = spark.createDataFrame([(0.92, 0.88, 0.5, 0.4)], "a1 double, a2 double, f1 double, f2 double")
    value = df.select(metrics.tuning_objective((F.col("a1"), F.col("a2")), (F.col("f1"), F.col("f2")))).first()[0]
    assert value == pytest.approx(-9.98)


def test_rebalance_example_counts(spark):
    rng = np.random.default_rng(3)
    rows = [(i, 0, float(rng.normal()), float(rng.normal())) for i in range(100)]
    rows += [(100 + i, 1, float(rng.normal() + 2), float(rng.normal())) for i in range(10)]
    df = spark.createDataFrame(rows, "abon_id long, target int, f1 double, f2 double")
    out = sampling.rebalance(df, ["f1", "f2"], size=0.75, seed=42)
    counts = {(r["target"], r["is_synthetic"]): r["count"] for r in out.groupBy("target", "is_synthetic").count().collect()}
    assert counts == {(0, False): 75, (1, False): 10, (1, True): 65}


@pytest.mark.parametrize("accuracy", [40, 10_000])
def test_quantiles_equal_numpy(spark, accuracy):
    from churnkit.operators.ordering import exact_quantiles
    rng = np.random.default_rng(8)
    columns = {"negative": -6e7 + np.arange(2001) * 25_000.0, "zeros": np.where(rng.random(3000) < 0.9, 0.0, rng.normal(size=3000)),
               "two": rng.integers(0, 2, 1000).astype(float), "spread": np.exp(rng.normal(size=2500) * 4),
               "three": np.array([3.0, 1.0, 2.0]), "one": np.array([7.0]), "edge": np.arange(accuracy + 1.0)}
    rows = [(name, float(v)) for name, values in columns.items() for v in values] + [("one", None), ("none", None)]
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    table = spark.createDataFrame(rows, "name string, v double").repartition(7)
    found = {(r["name"], r["_p"]): r["_q"] for r in exact_quantiles(table, ["name"], "v", probs, accuracy).collect()}
    assert found == {(name, p): pytest.approx(float(np.quantile(values, p)), rel=1e-12)
                     for name, values in columns.items() for p in probs}
    whole = exact_quantiles(table.filter("name = 'spread'"), [], "v", [0.5], accuracy).first()
    assert whole["_q"] == pytest.approx(float(np.median(columns["spread"])), rel=1e-12)


def test_binned_auc_keeps_its_bound_with_a_dominant_score(spark):
    from churnkit.operators import metrics
    rows = spark.range(4000).selectExpr("'a' as part", "cast(id % 3 = 0 as int) as target",
                                        "if(id % 2 = 0, 0.5, id / 4000) as score")
    exact = metrics.roc_auc(rows, ["part"]).first()["auc"]
    assert abs(metrics.approx_roc_auc(rows, ["part"], bins=16).first()["auc"] - exact) <= 0.005
