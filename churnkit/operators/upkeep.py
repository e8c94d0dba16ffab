"""Keeping the lookup tables current: senders the taxonomy misses, applications of churners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.functions.expressions import safe_share
from churnkit.operators.apps import SUSPICIOUS
from churnkit.operators.lookups import bounded_broadcast
from churnkit.operators.ranking import class_totals, leading_items
from churnkit.sources.storage import save_table, scratch_location
from churnkit.sources.tables import APP_MEASURES, ID, LABEL


def _plain_key(key: str) -> Column:
    return F.lower(F.trim(F.col(key)))


def taxonomy_gaps(contacts: DataFrame, sender_categories: DataFrame) -> DataFrame:
    """Counterparties without an exact key in the taxonomy, with their traffic.

    ``suggested_category`` is that of a known key which differs only in case or outer
    spaces; of several the highest order wins, then the first category by name.
    """
    known = bounded_broadcast(sender_categories.select("bnum").distinct())
    gaps = (contacts.filter(F.col("bnum").isNotNull()).join(known, "bnum", "left_anti")
            .groupBy("bnum").agg(
                F.count("*").alias("rows"), F.count_distinct(ID).alias("subscribers"),
                *[F.coalesce(F.sum(m), F.lit(0)).alias(f"{m}_sum") for m in ("cnt_sms_in", "call_cnt_out")]))
    alike = sender_categories.groupBy(_plain_key("bnum").alias("_plain")).agg(
        F.min_by("category", F.struct(-F.col("category_order"), F.col("category"))).alias("suggested_category"))
    return (gaps.withColumn("_plain", _plain_key("bnum"))
            .join(bounded_broadcast(alike), "_plain", "left").drop("_plain"))


def suspicious_apps(spark: SparkSession, app_usage: DataFrame, subscribers: DataFrame, k: int = 25) -> DataFrame:
    """Leading applications of each class, with their shares of both classes' usage.

    For each measure the candidates are the ``k`` applications of either class with the
    highest mean; one is suspicious if its share among churned subscribers is the larger.
    """
    totals = save_table(spark, class_totals(app_usage, subscribers), scratch_location(spark, "class-totals"))
    candidates = leading_items(totals, k).select("measure", "Application").distinct()   # 2k rows per measure at most
    sums = totals.join(F.broadcast(candidates), ["measure", "Application"]).groupBy("measure", "Application").agg(
        *[F.coalesce(F.sum(F.when(F.col(LABEL) == label, F.col("total"))), F.lit(0.0)).alias(name)
          for label, name in ((1, "_churned"), (0, "_staying"))])
    everything = Window.partitionBy("measure")
    shares = sums.select("measure", "Application", *[
        safe_share(F.col(f"_{name}"), F.sum(f"_{name}").over(everything)).alias(f"share_{name}")
        for name in ("churned", "staying")])
    return shares.withColumn("suspicious", F.col("share_churned") > F.col("share_staying"))


def as_item_set(suspicious: DataFrame) -> DataFrame:
    """The suspicious applications in the form of the application-set table."""
    return suspicious.filter("suspicious").select(
        F.lit(SUSPICIOUS).alias("set_name"), F.col("Application").alias("application"), "measure")


TAXONOMY_GAPS_SQL = """
WITH alike AS (
  SELECT lower(trim(bnum)) AS plain, first(category ORDER BY category_order DESC, category) AS suggested_category
  FROM sender_categories GROUP BY 1),
gaps AS (
  SELECT bnum, count(*) AS rows, count(DISTINCT abon_id) AS subscribers,
         coalesce(sum(cnt_sms_in), 0) AS cnt_sms_in_sum, coalesce(sum(call_cnt_out), 0) AS call_cnt_out_sum
  FROM contacts WHERE bnum IS NOT NULL AND bnum NOT IN (SELECT bnum FROM sender_categories WHERE bnum IS NOT NULL)
  GROUP BY bnum)
SELECT gaps.*, suggested_category FROM gaps LEFT JOIN alike ON lower(trim(bnum)) = plain"""

SUSPICIOUS_APPS_SQL = f"""
WITH l AS (SELECT a.*, s.target FROM app_usage a JOIN subscribers s USING (abon_id)
           WHERE s.target IS NOT NULL AND s.split = 'train' AND Application IS NOT NULL),
totals AS ({' UNION ALL '.join(
    f"SELECT '{m}' AS measure, target, Application, sum(CAST({m} AS DOUBLE)) AS total, avg(CAST({m} AS DOUBLE)) AS mean "
    f"FROM l GROUP BY target, Application" for m in APP_MEASURES)}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY measure, target ORDER BY mean DESC, Application) AS rank
           FROM totals WHERE mean IS NOT NULL),
sums AS (SELECT measure, Application, coalesce(sum(total) FILTER (target = 1), 0) AS churned,
                coalesce(sum(total) FILTER (target = 0), 0) AS staying
         FROM totals WHERE (measure, Application) IN (SELECT (measure, Application) FROM ranked WHERE rank <= 25)
         GROUP BY measure, Application),
shares AS (SELECT measure, Application,
                  CASE WHEN sum(churned) OVER w > 0 THEN churned / sum(churned) OVER w * 100 ELSE 0 END AS share_churned,
                  CASE WHEN sum(staying) OVER w > 0 THEN staying / sum(staying) OVER w * 100 ELSE 0 END AS share_staying
           FROM sums WINDOW w AS (PARTITION BY measure))
SELECT *, share_churned > share_staying AS suspicious FROM shares"""
