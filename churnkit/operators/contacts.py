"""Per-subscriber contact features: sums by topic, category and flag, with shares.

Every contact row is categorised by two broadcast lookups and then the whole
block is one hash aggregate on the subscriber id.  The aggregate is computed
partially on the map side, so a subscriber with hundreds of rows or a hot
counterparty key never lands whole in one task.

Output names follow the taxonomy: ``<topic>_<m>_sum``, ``<category>_<m>_sum``
and ``<flag>_act_<m>``; a ``_share`` suffix is the percentage of the
subscriber's total for measure ``m``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.expressions import safe_share, sum_or_zero, sum_where
from churnkit.operators.lookups import attach_label, categorise_contacts
from churnkit.sources.tables import ID


class Feature(NamedTuple):
    kind: str      # 'topic', 'category' or 'flag'
    key: str       # topic name, category name, or flag prefix ('carrier', 'casual')
    share: bool = False


# The released contact block: for each measure, the topics, categories and
# flags summed, in output order; share=True also emits the percentage column.
CONTACT_FEATURE_SPEC: dict[str, list[Feature]] = {
    "call_cnt_out": [
        Feature("topic", "carrier_topic", True),
        Feature("topic", "finance_topic"),
        Feature("category", "rescue_numbers"),
        Feature("category", "bank_numbers"),
        Feature("category", "fraud_numbers"),
        Feature("topic", "casual_topic"),
        Feature("flag", "carrier"),
        Feature("flag", "casual"),
    ],
    "call_cnt_in": [
        Feature("topic", "casual_topic"),
    ],
    "call_dur_out": [
        Feature("topic", "carrier_topic"),
        Feature("topic", "finance_topic"),
        Feature("topic", "casual_topic"),
        Feature("topic", "competitors_topic"),
        Feature("category", "fraud_numbers"),
        Feature("flag", "carrier"),
        Feature("flag", "casual"),
    ],
    "cnt_sms_out": [
        Feature("topic", "casual_topic", True),
        Feature("category", "other", True),
        Feature("flag", "carrier"),
        Feature("flag", "casual"),
    ],
    "cnt_sms_in": [
        Feature("topic", "casual_topic", True),
        Feature("topic", "finance_topic", True),
        Feature("category", "other", True),
        Feature("category", "bank_companies", True),
        Feature("category", "carrier_services", True),
        Feature("category", "carrier_survey"),
        Feature("flag", "carrier"),
        Feature("flag", "casual"),
    ],
}


def _feature_name(feature: Feature, measure: str) -> str:
    if feature.kind == "flag":
        return f"{feature.key}_act_{measure}"
    return f"{feature.key}_{measure}_sum"


def _condition(feature: Feature) -> Column:
    if feature.kind == "topic":
        return F.col("topic") == feature.key
    if feature.kind == "category":
        return F.col("category") == feature.key
    if feature.kind == "flag":
        return F.col(f"{feature.key}_flag")
    raise ValueError(f"unknown feature kind {feature.kind!r}")


def feature_columns(spec: dict[str, list[Feature]]) -> list[str]:
    """Output column names of a spec, in order."""
    names = []
    for measure, features in spec.items():
        for feature in features:
            name = _feature_name(feature, measure)
            names.append(name)
            if feature.share:
                names.append(f"{name}_share")
    return names


def aggregate_contacts(categorised: DataFrame, spec: dict[str, list[Feature]]) -> DataFrame:
    """One row per subscriber of already categorised contact rows.

    All sums of all measures are one ``groupBy(id).agg`` so the fact table is
    read once and shuffled once (after map-side partial aggregation).
    """
    aggs: list[Column] = []
    totals_needed = set()
    for measure, features in spec.items():
        for feature in features:
            aggs.append(sum_where(_condition(feature), F.col(measure)).alias(_feature_name(feature, measure)))
            if feature.share:
                totals_needed.add(measure)
    for measure in sorted(totals_needed):
        aggs.append(sum_or_zero(F.col(measure)).alias(f"_total_{measure}"))
    sums = categorised.groupBy(ID).agg(*aggs)
    out: list[Column] = [F.col(ID)]
    for measure, features in spec.items():
        for feature in features:
            name = _feature_name(feature, measure)
            out.append(F.col(name))
            if feature.share:
                out.append(safe_share(F.col(name), F.col(f"_total_{measure}")).alias(f"{name}_share"))
    return sums.select(*out)


def contact_features(contacts: DataFrame, sender_categories: DataFrame, category_topics: DataFrame,
                     measures: list[str] | None = None,
                     spec: dict[str, list[Feature]] | None = None) -> DataFrame:
    """The contact block for the chosen measures (all five by default)."""
    spec = spec or CONTACT_FEATURE_SPEC
    if measures is not None:
        spec = {m: spec[m] for m in measures}
    used = [ID, "bnum", *spec.keys()]
    categorised = categorise_contacts(contacts.select(*used), sender_categories, category_topics)
    return aggregate_contacts(categorised, spec)


def share_of_key(contacts: DataFrame, measure: str = "cnt_sms_in", key: str = "5050") -> DataFrame:
    """Per subscriber: the measure summed over rows of one counterparty key,
    the subscriber's total, and the key's percentage share of it."""
    sums = contacts.groupBy(ID).agg(
        sum_where(F.col("bnum") == key, F.col(measure)).alias("value"),
        sum_or_zero(F.col(measure)).alias("total"))
    return sums.select(ID, "value", "total", safe_share(F.col("value"), F.col("total")).alias("share"))


def topic_usage_by_class(categorised: DataFrame, subscribers: DataFrame, measure: str = "cnt_sms_in") -> DataFrame:
    """How each class splits a measure across topics, with distinct subscribers per topic.

    Contact rows are summed per (subscriber, topic) before the label join, so
    the join and the class totals see one row per pair.
    """
    pairs = categorised.groupBy(ID, "topic").agg(F.sum(F.col(measure).cast("double")).alias("_v"))
    labelled = attach_label(pairs, subscribers).filter(F.col("target").isNotNull())
    per_topic = labelled.groupBy("target", "topic").agg(
        F.coalesce(F.sum("_v"), F.lit(0.0)).alias(f"{measure}_sum"), F.count("*").alias("subscribers"))
    class_total = F.sum(f"{measure}_sum").over(Window.partitionBy("target"))
    return per_topic.select(
        "target", "topic", f"{measure}_sum",
        safe_share(F.col(f"{measure}_sum"), class_total).alias("share"),
        F.col("subscribers").cast("bigint"))


def partner_counts(contacts: DataFrame, sender_categories: DataFrame, category_topics: DataFrame) -> DataFrame:
    """Distinct counterparties per subscriber and topic; rows without a counterparty are left out.

    Each (subscriber, counterparty) pair is reduced to one row before the taxonomy joins.
    """
    pairs = contacts.filter(F.col("bnum").isNotNull()).select(ID, "bnum").distinct()
    return (categorise_contacts(pairs, sender_categories, category_topics)
            .groupBy(ID, "topic").agg(F.count("*").alias("partners")))


def _sql_taxonomy_ctes() -> str:
    return """
sender_dim AS (
  SELECT bnum, arg_max(category, category_order) AS category
  FROM sender_categories GROUP BY bnum),
categorised AS (
  SELECT c.*, coalesce(d.category, 'other') AS category,
         coalesce(t.topic, 'other') AS topic,
         coalesce(t.carrier_flag, false) AS carrier_flag,
         coalesce(t.casual_flag, false) AS casual_flag
  FROM contacts c
  LEFT JOIN sender_dim d ON c.bnum = d.bnum
  LEFT JOIN category_topics t ON coalesce(d.category, 'other') = t.category)"""


def contact_features_sql(spec: dict[str, list[Feature]] | None = None,
                         measures: list[str] | None = None) -> str:
    """DuckDB statement of the same block, used to test the Spark plan."""
    spec = spec or CONTACT_FEATURE_SPEC
    if measures is not None:
        spec = {m: spec[m] for m in measures}
    sums, outs = [], ["abon_id"]
    for measure, features in spec.items():
        sums.append(f"coalesce(sum(CAST({measure} AS DOUBLE)), 0) AS total_{measure}")
        for feature in features:
            name = _feature_name(feature, measure)
            if feature.kind == "flag":
                cond = f"{feature.key}_flag"
            else:
                cond = f"{feature.kind} = '{feature.key}'"
            sums.append(f"coalesce(sum(CASE WHEN {cond} THEN CAST({measure} AS DOUBLE) END), 0) AS {name}")
            outs.append(name)
            if feature.share:
                outs.append(f"CASE WHEN total_{measure} > 0 THEN {name} / total_{measure} * 100 ELSE 0 END"
                            f" AS {name}_share")
    return (f"WITH {_sql_taxonomy_ctes()},\nsums AS (SELECT abon_id, {', '.join(sums)}"
            f" FROM categorised GROUP BY abon_id)\nSELECT {', '.join(outs)} FROM sums")


CONTACT_SMS_IN_SQL = contact_features_sql(measures=["cnt_sms_in"])
CONTACT_SMS_OUT_SQL = contact_features_sql(measures=["cnt_sms_out"])
CONTACT_CALLS_OUT_SQL = contact_features_sql(measures=["call_cnt_out"])
CONTACT_CALLS_IN_SQL = contact_features_sql(measures=["call_cnt_in"])
CONTACT_CALL_DURATION_SQL = contact_features_sql(measures=["call_dur_out"])
CONTACT_FEATURES_SQL = contact_features_sql()

ASSIGN_CATEGORY_SQL = f"""WITH {_sql_taxonomy_ctes()}
SELECT abon_id, bnum, call_cnt_out, call_cnt_in, call_dur_out, cnt_sms_out, cnt_sms_in, loaded_at, category
FROM categorised"""

ASSIGN_TOPIC_SQL = f"""WITH {_sql_taxonomy_ctes()}
SELECT abon_id, bnum, cnt_sms_in, loaded_at, category, topic, carrier_flag, casual_flag
FROM categorised"""

PARTNER_COUNTS_SQL = f"""WITH {_sql_taxonomy_ctes()}
SELECT abon_id, topic, count(DISTINCT bnum) AS partners
FROM categorised WHERE bnum IS NOT NULL GROUP BY abon_id, topic"""

SAFE_SHARE_SQL = """
SELECT abon_id,
       coalesce(sum(CASE WHEN bnum = '5050' THEN CAST(cnt_sms_in AS DOUBLE) END), 0) AS value,
       coalesce(sum(CAST(cnt_sms_in AS DOUBLE)), 0) AS total,
       CASE WHEN coalesce(sum(CAST(cnt_sms_in AS DOUBLE)), 0) > 0
            THEN coalesce(sum(CASE WHEN bnum = '5050' THEN CAST(cnt_sms_in AS DOUBLE) END), 0)
                 / coalesce(sum(CAST(cnt_sms_in AS DOUBLE)), 0) * 100 ELSE 0 END AS share
FROM contacts GROUP BY abon_id"""

CATEGORY_USAGE_BY_CLASS_SQL = f"""WITH {_sql_taxonomy_ctes()},
labelled AS (
  SELECT c.*, s.target FROM categorised c LEFT JOIN subscribers s USING (abon_id)),
per_topic AS (
  SELECT target, topic, coalesce(sum(CAST(cnt_sms_in AS DOUBLE)), 0) AS cnt_sms_in_sum,
         count(DISTINCT abon_id) AS subscribers
  FROM labelled WHERE target IS NOT NULL GROUP BY target, topic)
SELECT target, topic, cnt_sms_in_sum,
       CASE WHEN sum(cnt_sms_in_sum) OVER (PARTITION BY target) > 0
            THEN cnt_sms_in_sum / sum(cnt_sms_in_sum) OVER (PARTITION BY target) * 100 ELSE 0 END AS share,
       subscribers
FROM per_topic"""
