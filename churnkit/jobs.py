"""Ready-made jobs: each takes a session and the folder holding the raw tables.

Every job reads the raw Parquet tables under ``root`` (``<root>/<name>.parquet``)
and returns a DataFrame.  Parameters are the released defaults; the operators
they call take every parameter explicitly for other settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datetime import datetime, timezone

from churnkit.functions import periods
from churnkit.functions.expressions import numeric_columns
from churnkit.operators import apps, cleaning, integrity, lookups, metrics, profiling, ranking, sampling, upkeep
from churnkit.operators import contacts as contact_ops
from churnkit.plans import features
from churnkit.sources import storage
from churnkit.sources.tables import CONTACT_MEASURES, ID, LABEL, SPLIT, load_split, read_table


def _taxonomy(spark: SparkSession, root: str):
    return read_table(spark, root, "sender_categories"), read_table(spark, root, "category_topics")


def _contact_block(spark: SparkSession, root: str, measures: list[str] | None) -> DataFrame:
    sender_categories, category_topics = _taxonomy(spark, root)
    return contact_ops.contact_features(read_table(spark, root, "contacts"), sender_categories,
                                        category_topics, measures=measures)


def contact_sms_in(spark: SparkSession, root: str) -> DataFrame:
    """Incoming SMS per subscriber by kind of sender, with shares of the total."""
    return _contact_block(spark, root, ["cnt_sms_in"])


def contact_sms_out(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing SMS per subscriber to casual and uncategorised counterparties."""
    return _contact_block(spark, root, ["cnt_sms_out"])


def contact_calls_out(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing call counts per subscriber by topic, category and flag."""
    return _contact_block(spark, root, ["call_cnt_out"])


def contact_calls_in(spark: SparkSession, root: str) -> DataFrame:
    """Incoming call count per subscriber from casual-topic counterparties."""
    return _contact_block(spark, root, ["call_cnt_in"])


def contact_call_duration(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing call duration per subscriber by topic, fraud numbers and flag."""
    return _contact_block(spark, root, ["call_dur_out"])


def contact_features(spark: SparkSession, root: str) -> DataFrame:
    """The full 36-column contact block, one row per subscriber seen in contacts."""
    return _contact_block(spark, root, None)


def assign_category(spark: SparkSession, root: str) -> DataFrame:
    """Every contact row with its counterparty category."""
    sender_categories, _ = _taxonomy(spark, root)
    return lookups.assign_category(read_table(spark, root, "contacts"), sender_categories)


def assign_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every contact row with its category, topic and carrier and casual flags."""
    sender_categories, category_topics = _taxonomy(spark, root)
    contacts = read_table(spark, root, "contacts").select("abon_id", "bnum", "cnt_sms_in", "loaded_at")
    return lookups.categorise_contacts(contacts, sender_categories, category_topics)


def safe_share(spark: SparkSession, root: str) -> DataFrame:
    """Per subscriber, the balance-service share of incoming SMS."""
    return contact_ops.share_of_key(read_table(spark, root, "contacts"), "cnt_sms_in", "5050")


def category_usage_by_class(spark: SparkSession, root: str) -> DataFrame:
    """How churned and staying subscribers split incoming SMS across sender topics."""
    sender_categories, category_topics = _taxonomy(spark, root)
    contacts = read_table(spark, root, "contacts").select("abon_id", "bnum", "cnt_sms_in")
    categorised = lookups.categorise_contacts(contacts, sender_categories, category_topics)
    return contact_ops.topic_usage_by_class(categorised, _subscribers(spark, root), "cnt_sms_in")


# --- loading and the prepared tables -------------------------------------

def load_split_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contact rows of the train split's subscribers, read with declared schemas."""
    return load_split(spark, root, "train").contacts


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The model-ready training table with the released feature list."""
    return features.build_training_table(spark, root)


def build_scoring_table(spark: SparkSession, root: str) -> DataFrame:
    """The test split prepared like the training table, columns in the same order."""
    return features.build_scoring_table(spark, root)


def feature_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The training table written to storage under its split and read back."""
    table = features.build_training_table(spark, root)
    return storage.save_table(spark, table, storage.table_location(spark, storage.dataset_key(root), "saved", "train"))


# --- cleaning ----------------------------------------------------------------

def _subscribers(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    df = read_table(spark, root, "subscribers")
    return df if split is None else df.filter(F.col(SPLIT) == split)


def drop_blank_columns(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers without the wholly blank columns."""
    out = cleaning.drop_blank_columns(_subscribers(spark, root))
    return out.select(ID, SPLIT, LABEL, "device_brand_sony", "device_brand_other", "device_price",
                      "device_height_mm", "lt", "bs_count_ppm_mea_mn3")


def drop_flagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers not blocked for fraud, without the flag column."""
    return cleaning.drop_flagged_rows(_subscribers(spark, root)).select(ID, SPLIT, LABEL)


def onehot_residual(spark: SparkSession, root: str) -> DataFrame:
    """The completed device-brand one-hot group per subscriber."""
    out = cleaning.onehot_residual(_subscribers(spark, root))
    named = [cleaning.BRAND_PREFIX + b for b in cleaning.NAMED_BRANDS]
    return out.select(ID, *named, cleaning.BRAND_OTHER, cleaning.BRAND_NAN)


def onehot_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's device brand decoded from the completed group."""
    return cleaning.onehot_decode(cleaning.onehot_residual(_subscribers(spark, root))).select(ID, "device_brand")


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    """Train-split device measures filled with their brand's median."""
    decoded = cleaning.onehot_decode(cleaning.onehot_residual(_subscribers(spark, root, "train")))
    return cleaning.impute_group_median(decoded).select(ID, *cleaning.DEVICE_MEASURES)


def fill_numeric_zero(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with numeric gaps (outside id and label) zero-filled."""
    out = cleaning.fill_numeric_zero(_subscribers(spark, root))
    return out.select(ID, LABEL, SPLIT, "MV_FRAUD_BLOCK", "device_price", "device_has_gprs",
                      "all_cnt_mea_wk1", "Balance_uah")


def clean_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The train split cleaned for modelling."""
    out = cleaning.clean_subscribers(_subscribers(spark, root, "train"))
    return out.select(ID, LABEL, cleaning.BRAND_OTHER, cleaning.BRAND_NAN, *cleaning.DEVICE_MEASURES,
                      "MV_FRAUD_BLOCK", "all_cnt_mea_wk1")


def downcast_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest integer type for each numeric contact column."""
    return cleaning.downcast_plan(read_table(spark, root, "contacts"))


def cast_binary_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which subscriber columns hold exactly {0, 1} with nothing missing."""
    return cleaning.binary_column_report(_subscribers(spark, root))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """An ordered feature list projected from train, test aligned to the same columns."""
    wanted = ["lt", "Balance_uah", "num_act_days_mea_mnt3", "all_cnt_std_mnt1", "device_has_lte"]
    subscribers = _subscribers(spark, root)
    train = cleaning.select_features(subscribers.filter(F.col(SPLIT) == "train"), wanted, keep=(ID, SPLIT))
    test = cleaning.align_columns(subscribers.filter(F.col(SPLIT) == "test"), train.columns)
    return train.unionByName(test)


# --- period features ----------------------------------------------------------

def period_ffill(spark: SparkSession, root: str) -> DataFrame:
    """Forward-filled members of two period families."""
    return periods.period_ffill(_subscribers(spark, root), ["all_cnt_mea", "num_act_days_mea"])


def period_diff(spark: SparkSession, root: str) -> DataFrame:
    """Percent change between oldest and newest filled values of three families."""
    return periods.period_features(_subscribers(spark, root),
                                   ["all_cnt_mea", "num_act_days_mea", "voice_in_td_cnt_td"], stats=("diff",))


def period_total(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the forward-filled values of three families."""
    return periods.period_features(_subscribers(spark, root),
                                   ["all_cnt_mea", "num_act_days_mea", "internet_vol_max"], stats=("total",))


def period_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of every period family."""
    return periods.period_features(_subscribers(spark, root), stats=("slope",))


def period_slope_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded trend over three-month, one-month and one-week values, appended."""
    stems = ["all_cnt_mea", "voice_out_td_cnt_mea", "internet_vol_mea"]
    out = periods.period_slope_fixed(_subscribers(spark, root), stems)
    return out.select(ID, "lt", *[f"{s}_slope" for s in stems])


def period_features(spark: SparkSession, root: str) -> DataFrame:
    """Percent change and filled total for every period family."""
    return periods.period_features(_subscribers(spark, root))


# --- app usage ----------------------------------------------------------------

def _apps(spark: SparkSession, root: str):
    return read_table(spark, root, "app_usage"), read_table(spark, root, "app_sets")


def app_features(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious and high-churn app usage per subscriber."""
    return apps.app_features(*_apps(spark, root))


def app_features_full(spark: SparkSession, root: str) -> DataFrame:
    """The 28-column app usage block per subscriber."""
    return apps.app_features_full(*_apps(spark, root))


def app_features_short(spark: SparkSession, root: str) -> DataFrame:
    """The seven-column app usage block per subscriber."""
    return apps.app_features_short(*_apps(spark, root))


def entity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-subscriber usage totals with the churn label."""
    return apps.entity_totals(read_table(spark, root, "app_usage"), _subscribers(spark, root))


def flag_item_sets(spark: SparkSession, root: str) -> DataFrame:
    """App rows marked as suspicious and high-churn."""
    app_usage, app_sets = _apps(spark, root)
    rows = app_usage.select(ID, "Application", "SUM_of_Count_events", "loaded_at")
    return lookups.flag_item_sets(rows, app_sets)


def collapse_item_set(spark: SparkSession, root: str) -> DataFrame:
    """App rows with all suspicious applications relabelled as one item."""
    app_usage, app_sets = _apps(spark, root)
    rows = app_usage.select(ID, "Application", "SUM_of_Count_events", "loaded_at")
    return lookups.collapse_item_set(rows, app_sets)


def attach_label(spark: SparkSession, root: str) -> DataFrame:
    """App rows with their subscriber's churn label."""
    return lookups.attach_label(read_table(spark, root, "app_usage"), _subscribers(spark, root))


def filter_cohort(spark: SparkSession, root: str) -> DataFrame:
    """App rows of churned subscribers on the top applications."""
    app_usage, app_sets = _apps(spark, root)
    return lookups.filter_cohort(app_usage, _subscribers(spark, root), app_sets)


def join_feature_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with the app block joined on and zero-filled."""
    block = apps.app_features(*_apps(spark, root))
    subscribers = _subscribers(spark, root).select(ID, LABEL, "lt")
    return lookups.join_feature_blocks(subscribers, [block])


# --- profiling and cohort comparison -------------------------------------------

def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Exact profile of every numeric subscriber column with its description."""
    return profiling.describe_columns(_subscribers(spark, root), read_table(spark, root, "column_notes"))


def approx_describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """The column profile with approximate quartiles, for very large tables."""
    return profiling.describe_columns(_subscribers(spark, root), read_table(spark, root, "column_notes"),
                                      exact=False)


def missing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of missing values in every subscriber column."""
    return profiling.missing_rates(_subscribers(spark, root))


def column_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Described names with their descriptions, flagged when they are subscriber columns."""
    return profiling.column_dictionary(read_table(spark, root, "column_notes"), _subscribers(spark, root).columns)


def _labelled_apps(spark: SparkSession, root: str) -> DataFrame:
    return profiling.labelled_facts(read_table(spark, root, "app_usage"), _subscribers(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled app rows from churned and staying subscribers."""
    return profiling.class_balance(read_table(spark, root, "app_usage"), _subscribers(spark, root))


def describe_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each app measure within each class."""
    return profiling.describe_by_class(_labelled_apps(spark, root))


def entity_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows per subscriber and application, with the label."""
    return profiling.entity_item_counts(read_table(spark, root, "app_usage"), _subscribers(spark, root))


def box_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers per class for each subscriber's total app usage."""
    totals = apps.entity_totals(read_table(spark, root, "app_usage"), _subscribers(spark, root))
    return profiling.box_stats(totals.filter(F.col(LABEL).isNotNull()), [LABEL], apps.APP_MEASURES)


def positive_dominant_items(spark: SparkSession, root: str) -> DataFrame:
    """Applications used in more rows by churned than by staying subscribers."""
    return profiling.positive_dominant_items(read_table(spark, root, "app_usage"), _subscribers(spark, root))


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """Ten applications with the highest mean of each usage measure."""
    return ranking.top_items(read_table(spark, root, "app_usage"), k=10)


def top_items_by_class(spark: SparkSession, root: str) -> DataFrame:
    """25 applications with the highest mean of each measure, per class."""
    return ranking.top_items_by_class(read_table(spark, root, "app_usage"), _subscribers(spark, root), k=25)


def item_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """Distinct union of the top-ten lists of all measures."""
    return ranking.item_shortlist(ranking.top_items(read_table(spark, root, "app_usage"), k=10))


def item_share(spark: SparkSession, root: str) -> DataFrame:
    """Traffic volume per application and its share of all traffic."""
    return ranking.item_share(read_table(spark, root, "app_usage"))


def item_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per class, each top application's share of the class's events on the top list."""
    top = read_table(spark, root, "app_sets").filter(F.col("set_name") == "top").select(
        F.col("application").alias("Application"))
    return ranking.item_share_by_class(read_table(spark, root, "app_usage"), _subscribers(spark, root), top)


# --- data checks -----------------------------------------------------------------

LATE_ARRIVAL = datetime(2026, 5, 1, tzinfo=timezone.utc)


def check_fact_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Orphan, repeated, null-key, negative and late rows per fact table;
    orphan and negative rows are also written to a quarantine table."""
    subscribers = _subscribers(spark, root)
    reports = []
    for name, key, measures in (("contacts", "bnum", CONTACT_MEASURES),
                                ("app_usage", "Application", apps.APP_MEASURES)):
        facts = read_table(spark, root, name)
        quarantine = storage.table_location(spark, storage.dataset_key(root), "quarantine", name)
        reports.append(integrity.fact_integrity(facts, subscribers, name, key, measures, LATE_ARRIVAL, quarantine))
    return reports[0].unionByName(reports[1])


# --- metrics on a stand-in score ---------------------------------------------------

def stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    """A fixed formula score per labelled subscriber, for checking the metrics:
    s = 10 / (10 + x) with x = num_act_days_mea_mnt1 (0.5 when x is missing or
    negative); predicted churn when s >= 0.5; logit (10 - x) / 10 (0 likewise)."""
    x = F.col("num_act_days_mea_mnt1")
    valid = x.isNotNull() & (x >= 0)
    score = F.when(valid, F.lit(10.0) / (F.lit(10.0) + x)).otherwise(F.lit(0.5))
    logit = F.when(valid, (F.lit(10.0) - x) / F.lit(10.0)).otherwise(F.lit(0.0))
    return (_subscribers(spark, root).filter(F.col(LABEL).isNotNull())
            .select(ID, SPLIT, LABEL, score.alias("score"), logit.alias("logit"))
            .withColumn("prediction", metrics.threshold_prediction(F.col("score"))))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score per split."""
    return metrics.roc_auc(stand_in_scores(spark, root), [SPLIT])


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Binned ROC AUC of the stand-in score per split, within 0.005."""
    return metrics.approx_roc_auc(stand_in_scores(spark, root), [SPLIT])


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the stand-in score per split and distinct threshold."""
    return metrics.roc_curve(stand_in_scores(spark, root), [SPLIT])


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_counts(stand_in_scores(spark, root), [SPLIT])


def confusion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and derived rates of the thresholded stand-in score."""
    return metrics.confusion_rates(_counts(spark, root), [SPLIT])


def f_beta(spark: SparkSession, root: str) -> DataFrame:
    """F0.5 and F1 of the churn class per split."""
    return _counts(spark, root).select(SPLIT, metrics.f_beta(0.5).alias("f05"), metrics.f_beta(1.0).alias("f1"))


def matthews_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Matthews correlation per split."""
    return _counts(spark, root).select(SPLIT, metrics.mcc().alias("mcc"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class report with accuracy and averages per split."""
    return metrics.classification_report(_counts(spark, root), [SPLIT])


def evaluate_scores(spark: SparkSession, root: str) -> DataFrame:
    """AUC, F0.5, MCC and the churn-class report per split."""
    return metrics.evaluate_scores(stand_in_scores(spark, root), [SPLIT]).select(
        SPLIT, "auc", "f05", "mcc", "accuracy", "precision_1", "recall_1", "f1_1", "support_0", "support_1")


def loss_and_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Mean log loss and accuracy of the stand-in logit per split."""
    return metrics.log_loss_accuracy(stand_in_scores(spark, root), [SPLIT])


def tuning_objective(spark: SparkSession, root: str) -> DataFrame:
    """The tuning objective of the stand-in score over the train and test parts."""
    evaluated = metrics.evaluate_scores(stand_in_scores(spark, root), [SPLIT])
    parts = evaluated.groupBy().agg(
        F.max(F.when(F.col(SPLIT) == "train", F.col("auc"))).alias("auc_train"),
        F.max(F.when(F.col(SPLIT) == "test", F.col("auc"))).alias("auc_valid"),
        F.max(F.when(F.col(SPLIT) == "train", F.col("f05"))).alias("f05_train"),
        F.max(F.when(F.col(SPLIT) == "test", F.col("f05"))).alias("f05_valid"))
    objective = metrics.tuning_objective((F.col("auc_train"), F.col("auc_valid")),
                                         (F.col("f05_train"), F.col("f05_valid")))
    return parts.select("auc_train", "auc_valid", "f05_train", "f05_valid", objective.alias("objective"))


# --- splits, folds and class balance ------------------------------------------------

def _labelled_train(spark: SparkSession, root: str) -> DataFrame:
    return _subscribers(spark, root, "train").filter(F.col(LABEL).isNotNull()).select(ID, LABEL)


def contact_partner_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counterparties per subscriber and topic."""
    return contact_ops.partner_counts(read_table(spark, root, "contacts"), *_taxonomy(spark, root))


def taxonomy_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Counterparties that the sender taxonomy misses, with traffic and a suggested category."""
    return upkeep.taxonomy_gaps(read_table(spark, root, "contacts"), read_table(spark, root, "sender_categories"))


def top_app_totals(spark: SparkSession, root: str) -> DataFrame:
    """Usage totals per subscriber over the top applications, with the churn label."""
    return apps.top_app_totals(*(read_table(spark, root, t) for t in ("app_usage", "app_sets", "subscribers")))


def find_suspicious_apps(spark: SparkSession, root: str) -> DataFrame:
    """Leading applications with their share per class; the suspicious ones are saved as an application set."""
    train = read_table(spark, root, "subscribers").filter(F.col(SPLIT) == "train")
    key = storage.dataset_key(root)
    found = storage.save_table(spark, upkeep.suspicious_apps(spark, read_table(spark, root, "app_usage"), train),
                               storage.table_location(spark, "app_shares", key))
    storage.write_table(upkeep.as_item_set(found), storage.table_location(spark, "suspicious_apps", key))
    return found


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, class-proportional 80/20 split of the labelled training subscribers."""
    return sampling.stratified_split(_labelled_train(spark, root), 0.2, seed=42)


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Five seeded, unstratified folds over the labelled training subscribers."""
    return sampling.kfold_assign(_labelled_train(spark, root), 5, seed=42)


def undersample(spark: SparkSession, root: str) -> DataFrame:
    """Every churned subscriber plus a seeded 75% of the staying ones."""
    return sampling.undersample(_labelled_train(spark, root), 0.75, seed=42)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Row weights balancing the classes of the labelled training subscribers."""
    return sampling.class_weights(_labelled_train(spark, root))


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The prepared training table restricted to labelled rows."""
    return features.build_training_table(spark, root).filter(F.col(LABEL).isNotNull())


def smote(spark: SparkSession, root: str) -> DataFrame:
    """Training rows plus synthetic churners from exact 5 nearest neighbours, until classes are even."""
    return sampling.oversample(training_rows(spark, root), features.RELEASE_FEATURES, k=5, seed=42)


def smote_approximate(spark: SparkSession, root: str) -> DataFrame:
    """As smote, with neighbours searched among nearby rows in projection order only."""
    return sampling.oversample(training_rows(spark, root), features.RELEASE_FEATURES, k=5, seed=42,
                               exact=False, candidates=20)


def rebalance(spark: SparkSession, root: str) -> DataFrame:
    """Staying subscribers undersampled to 75%, churners oversampled to the same count."""
    return sampling.rebalance(training_rows(spark, root), features.RELEASE_FEATURES, size=0.75, seed=42)
