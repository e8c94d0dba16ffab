"""Top-k items and item shares.

Top-k per group uses ``row_number`` filtered to ``<= k``; Spark plans this as
a window group limit that keeps only k rows per group in each partition
before the shuffle, so a group's candidates never all meet in one task.
Global totals for shares are a single aggregate whose one value is used as a
literal, so no window runs over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.expressions import sum_or_zero
from churnkit.operators.lookups import attach_label
from churnkit.operators.profiling import unpivot
from churnkit.sources.tables import APP_MEASURES, ID, LABEL


def item_means(facts: DataFrame, groups: list[str], item: str = "Application",
               measures: list[str] | None = None) -> DataFrame:
    """Mean of each measure per (groups, measure, item) over non-null values."""
    measures = measures or APP_MEASURES
    long = unpivot(facts.filter(F.col(item).isNotNull()), measures, [*groups, item], name="measure")
    return (long.groupBy(*groups, "measure", item).agg(F.avg("value").alias("mean_value"))
            .filter(F.col("mean_value").isNotNull()))


def top_items(facts: DataFrame, k: int = 10, groups: list[str] | None = None, item: str = "Application",
              measures: list[str] | None = None) -> DataFrame:
    """The k items with the highest mean of each measure; ties by smaller item id."""
    groups = groups or []
    means = item_means(facts, groups, item, measures)
    order = Window.partitionBy(*groups, "measure").orderBy(F.desc("mean_value"), F.asc(item))
    ranked = means.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(*groups, "measure", F.col("rank").cast("int"), item, "mean_value")


def item_shortlist(top: DataFrame, item: str = "Application") -> DataFrame:
    """Distinct union of top lists, with the number of lists holding each item."""
    return top.groupBy(item).agg(F.count_distinct("measure").cast("int").alias("n_lists"))


def item_share(facts: DataFrame, measure: str = "SUM_of_Volume_kb", item: str = "Application") -> DataFrame:
    """Per item: the measure's total and its percentage of the total over all items."""
    values = facts.filter(F.col(item).isNotNull()).groupBy(item).agg(sum_or_zero(F.col(measure)).alias("value"))
    total = values.agg(F.sum("value")).first()[0] or 0.0
    share = (F.col("value") / F.lit(total) * 100.0) if total != 0 else F.lit(None).cast("double")
    return values.select(item, "value", share.alias("share"))


def class_totals(facts: DataFrame, subscribers: DataFrame, item: str = "Application",
                 measures: list[str] | None = None) -> DataFrame:
    """Sum (``total``) and number of non-null values (``n``) per class, measure and item.

    Both are taken per (subscriber, item) first, so the label join sees one row per pair.
    """
    measures = measures or APP_MEASURES
    pairs = facts.filter(F.col(item).isNotNull()).groupBy(ID, item).agg(
        *[e for m in measures for e in (F.sum(F.col(m).cast("double")).alias(f"_s_{m}"),
                                        F.count(m).alias(f"_n_{m}"))])
    labelled = attach_label(pairs, subscribers).filter(F.col(LABEL).isNotNull())
    totals = labelled.groupBy(LABEL, item).agg(
        *[e for m in measures for e in (F.sum(f"_s_{m}").alias(f"_s_{m}"), F.sum(f"_n_{m}").alias(f"_n_{m}"))])
    return totals.select(LABEL, item, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_s_{m}").alias("total"), F.col(f"_n_{m}").alias("n"))
        for m in measures])))


def leading_items(totals: DataFrame, k: int, item: str = "Application") -> DataFrame:
    """The k items with the highest mean per class and measure of :func:`class_totals`; ties by smaller item."""
    means = totals.filter(F.col("n") > 0).withColumn("mean_value", F.col("total") / F.col("n"))
    order = Window.partitionBy(LABEL, "measure").orderBy(F.desc("mean_value"), F.asc(item))
    ranked = means.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(LABEL, "measure", F.col("rank").cast("int"), item, "mean_value")


def top_items_by_class(facts: DataFrame, subscribers: DataFrame, k: int = 25, item: str = "Application",
                       measures: list[str] | None = None) -> DataFrame:
    """Top-k items by mean of each measure within each class."""
    return leading_items(class_totals(facts, subscribers, item, measures), k, item)


def item_share_by_class(facts: DataFrame, subscribers: DataFrame, shortlist: DataFrame,
                        measure: str = "SUM_of_Count_events", item: str = "Application") -> DataFrame:
    """Per class and shortlisted item: the measure's total and its percentage of
    the class's total over the shortlist.  Facts are summed per (subscriber,
    item) before the label join; the window runs over the small per-(class,
    item) table, partitioned by class."""
    rows = facts.join(F.broadcast(shortlist.select(item).distinct()), item, "left_semi")
    pairs = rows.groupBy(ID, item).agg(F.sum(F.col(measure).cast("double")).alias("_v"))
    labelled = attach_label(pairs, subscribers).filter(F.col(LABEL).isNotNull())
    values = labelled.groupBy(LABEL, item).agg(F.coalesce(F.sum("_v"), F.lit(0.0)).alias("value"))
    class_total = F.sum("value").over(Window.partitionBy(LABEL))
    share = F.when(class_total != 0, F.col("value") / class_total * 100.0)
    return values.select(LABEL, item, "value", share.alias("share"))


def _means_sql(source: str, groups: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {groups}'{m}' AS measure, Application, avg(CAST({m} AS DOUBLE)) AS mean_value FROM {source} "
        f"WHERE Application IS NOT NULL GROUP BY {groups}Application HAVING count({m}) > 0"
        for m in APP_MEASURES)


TOP_ITEMS_SQL = f"""
WITH means AS ({_means_sql('app_usage', '')}),
ranked AS (SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY mean_value DESC, Application) AS INT) AS rank,
                  Application, mean_value FROM means)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_ITEMS_BY_CLASS_SQL = f"""
WITH l AS (SELECT a.*, s.target FROM app_usage a JOIN subscribers s USING (abon_id) WHERE s.target IS NOT NULL),
means AS ({_means_sql('l', 'target, ')}),
ranked AS (SELECT target, measure,
                  CAST(row_number() OVER (PARTITION BY target, measure ORDER BY mean_value DESC, Application) AS INT) AS rank,
                  Application, mean_value FROM means)
SELECT * FROM ranked WHERE rank <= 25"""

ITEM_SHORTLIST_SQL = f"""
WITH means AS ({_means_sql('app_usage', '')}),
ranked AS (SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY mean_value DESC, Application) AS rank,
                  Application FROM means)
SELECT Application, CAST(count(DISTINCT measure) AS INT) AS n_lists FROM ranked WHERE rank <= 10 GROUP BY Application"""

ITEM_SHARE_SQL = """
WITH v AS (SELECT Application, coalesce(sum(SUM_of_Volume_kb), 0) AS value FROM app_usage
           WHERE Application IS NOT NULL GROUP BY Application)
SELECT Application, value,
       CASE WHEN sum(value) OVER () <> 0 THEN value / sum(value) OVER () * 100 END AS share FROM v"""

ITEM_SHARE_BY_CLASS_SQL = """
WITH l AS (SELECT a.*, s.target FROM app_usage a JOIN subscribers s USING (abon_id)
           WHERE s.target IS NOT NULL
             AND a.Application IN (SELECT application FROM app_sets WHERE set_name = 'top')),
v AS (SELECT target, Application, coalesce(sum(CAST(SUM_of_Count_events AS DOUBLE)), 0) AS value
      FROM l GROUP BY target, Application)
SELECT target, Application, value,
       CASE WHEN sum(value) OVER (PARTITION BY target) <> 0
            THEN value / sum(value) OVER (PARTITION BY target) * 100 END AS share FROM v"""
