"""Model-ready tables: cleaned subscriber columns plus period, contact and app blocks.

For one split the job

1. reads the raw tables with declared schemas (subscribers filtered on the
   split, facts cut to its subscribers by a semi join),
2. builds the period block from the *raw* subscriber columns (forward fill
   needs the gaps), the contact block and the app block, writing each as a
   table keyed by ``abon_id``,
3. cleans the subscriber columns with medians of this split only,
4. left-joins the blocks on the id, zero-fills the features and projects the
   ordered feature list, and
5. writes the result, replacing any earlier copy, and returns it read back.

All joins are on the id, so after the first shuffle the remaining joins
reuse its hash partitioning; the blocks are aggregated before they are
joined, so the joins see one row per subscriber.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import periods
from churnkit.operators import apps, cleaning, contacts
from churnkit.operators.lookups import join_feature_blocks
from churnkit.sources import storage
from churnkit.sources.tables import ID, LABEL, load_split, read_table

# The released model's ordered feature list.
RELEASE_FEATURES = [
    "lt", "Balance_uah", "device_price", "num_act_days_mea_mnt1",
    "all_cnt_mea_diff", "all_cnt_mea_total",
    "casual_topic_cnt_sms_in_sum", "other_cnt_sms_in_sum", "casual_act_cnt_sms_in",
    "SUM_of_Count_events_susp_app_sum", "MAX_of_day_cnt_susp_app_sum",
]


class FeatureBlocks(NamedTuple):
    period: DataFrame
    contact: DataFrame
    app: DataFrame


def build_blocks(spark: SparkSession, root: str, split: str, out_dir: str) -> tuple[DataFrame, FeatureBlocks]:
    """Raw subscribers of the split and its three feature blocks, each written as a table."""
    tables = load_split(spark, root, split)
    sender_categories = read_table(spark, root, "sender_categories")
    category_topics = read_table(spark, root, "category_topics")
    app_sets = read_table(spark, root, "app_sets")
    period = periods.period_features(tables.subscribers)
    contact = contacts.contact_features(tables.contacts, sender_categories, category_topics)
    app = apps.app_features(tables.app_usage, app_sets)
    blocks = FeatureBlocks(
        storage.save_table(spark, period, f"{out_dir}/blocks/period"),
        storage.save_table(spark, contact, f"{out_dir}/blocks/contact"),
        storage.save_table(spark, app, f"{out_dir}/blocks/app"))
    return tables.subscribers, blocks


def assemble(cleaned: DataFrame, blocks: Iterable[DataFrame], features: list[str]) -> DataFrame:
    """Join the needed block columns onto the cleaned subscribers and project
    ``abon_id``, ``target`` and the features in order; features left null are 0."""
    subscriber_cols = [f for f in features if f in cleaned.columns]
    parts = []
    for block in blocks:
        wanted = [f for f in features if f in block.columns and f not in subscriber_cols]
        if wanted:
            parts.append(block.select(ID, *wanted))
    found = set(subscriber_cols) | {c for p in parts for c in p.columns}
    missing = [f for f in features if f not in found]
    if missing:
        raise ValueError(f"features in no table or block: {missing}")
    joined = join_feature_blocks(cleaned.select(ID, LABEL, *subscriber_cols), parts)
    return joined.select(ID, LABEL, *[F.col(f).cast("double").alias(f) for f in features]).fillna(0.0, subset=features)


def build_feature_table(spark: SparkSession, root: str, split: str, features: list[str] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Prepare one split as a model-ready table, written and read back.

    Every call builds the table from the rows as they are now.  With ``out_dir`` it replaces
    what an earlier call wrote there, and DataFrames from that call must not be used afterwards;
    without it each call writes to a folder of its own.
    """
    features = list(features or RELEASE_FEATURES)
    out_dir = out_dir or storage.scratch_location(spark, "prepared", split)
    raw, blocks = build_blocks(spark, root, split, out_dir)
    return storage.save_table(spark, assemble(cleaning.clean_subscribers(raw), blocks, features), f"{out_dir}/features")


def build_wide_table(spark: SparkSession, root: str, split: str) -> DataFrame:
    """Every cleaned subscriber column and every feature of one split, written and read back.

    Beside the blocks of the released features these are the slope of each period family and the
    full application block.  Missing features are 0.
    """
    tables = load_split(spark, root, split)
    read = {name: read_table(spark, root, name) for name in ("sender_categories", "category_topics", "app_sets")}
    blocks = [periods.period_features(tables.subscribers, stats=("diff", "total", "slope")),
              contacts.contact_features(tables.contacts, read["sender_categories"], read["category_topics"]),
              apps.app_features_full(tables.app_usage, read["app_sets"])]
    table = join_feature_blocks(cleaning.clean_subscribers(tables.subscribers), blocks)
    features = [c for c in table.columns if c not in (ID, LABEL, "split")]
    return storage.save_table(spark, table.select(ID, LABEL, *(F.col(c).cast("double").alias(c) for c in features)).fillna(
        0.0, subset=features), storage.scratch_location(spark, "wide", split))


def static_features(spark: SparkSession, root: str, split: str, features: list[str] | None = None) -> DataFrame:
    """Id, label and those of the ``features`` that do not come from contacts or app usage, as a written table."""
    raw = load_split(spark, root, split).subscribers
    cleaned, period = cleaning.clean_subscribers(raw), periods.period_features(raw)
    chosen = [f for f in features or RELEASE_FEATURES if f in {*cleaned.columns, *period.columns}]
    return storage.save_table(spark, assemble(cleaned, [period], chosen),
                              storage.scratch_location(spark, "prepared", split, "static"))


def build_training_table(spark: SparkSession, root: str, features: list[str] | None = None,
                         out_dir: str | None = None) -> DataFrame:
    return build_feature_table(spark, root, "train", features, out_dir)


def build_scoring_table(spark: SparkSession, root: str, features: list[str] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """The test split prepared exactly like the training table (its own medians)."""
    return build_feature_table(spark, root, "test", features, out_dir)


def feature_table_sql(split: str) -> str:
    """DuckDB statement of the released feature table for one split."""
    source = f"(SELECT * FROM subscribers WHERE split = '{split}')"
    period = periods.period_sql(["all_cnt_mea"], ("diff", "total")).replace(
        "FROM subscribers", f"FROM {source}")
    contact = contacts.contact_features_sql(measures=["cnt_sms_in"]).replace(
        "FROM contacts c", f"FROM (SELECT * FROM contacts WHERE abon_id IN (SELECT abon_id FROM {source})) c")
    app = apps.APP_FEATURES_SQL
    return f"""WITH {cleaning._imputed_sql(source)},
cleaned AS (
  SELECT abon_id, target, coalesce(lt, 0) AS lt, coalesce(Balance_uah, 0) AS Balance_uah,
         coalesce(i_device_price, 0) AS device_price,
         coalesce(num_act_days_mea_mnt1, 0) AS num_act_days_mea_mnt1 FROM imputed),
period AS ({period}),
contact AS ({contact}),
app AS ({app})
SELECT c.abon_id, c.target, c.lt, c.Balance_uah, c.device_price, c.num_act_days_mea_mnt1,
       coalesce(p.all_cnt_mea_diff, 0) AS all_cnt_mea_diff, coalesce(p.all_cnt_mea_total, 0) AS all_cnt_mea_total,
       coalesce(k.casual_topic_cnt_sms_in_sum, 0) AS casual_topic_cnt_sms_in_sum,
       coalesce(k.other_cnt_sms_in_sum, 0) AS other_cnt_sms_in_sum,
       coalesce(k.casual_act_cnt_sms_in, 0) AS casual_act_cnt_sms_in,
       coalesce(a.SUM_of_Count_events_susp_app_sum, 0) AS SUM_of_Count_events_susp_app_sum,
       coalesce(a.MAX_of_day_cnt_susp_app_sum, 0) AS MAX_of_day_cnt_susp_app_sum
FROM cleaned c LEFT JOIN period p USING (abon_id) LEFT JOIN contact k USING (abon_id)
LEFT JOIN app a USING (abon_id)"""


TRAINING_TABLE_SQL = feature_table_sql("train")
SCORING_TABLE_SQL = feature_table_sql("test")
