"""Per-subscriber app-usage features over flagged application sets.

Set membership is one broadcast lookup (the sets are a small, size-checked
dimension) and each block is a single ``groupBy(id).agg`` with map-side
partial aggregation, so the busiest application (about a quarter of rows)
creates no hot task: the grouping key is the subscriber, not the application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.expressions import safe_share, sum_or_zero, sum_where
from churnkit.operators.lookups import attach_label, bounded_broadcast, flag_sets
from churnkit.sources.tables import APP_MEASURES, ID, LABEL

SUSPICIOUS = "suspicious"
HIGH_CHURN = "high_churn"
TOP = "top"


def _segment_mean(flag: Column, measure: str) -> Column:
    """Mean over the segment's non-null values; 0 for an empty segment."""
    rows = F.count_if(flag)
    return F.when(rows == 0, F.lit(0.0)).otherwise(F.avg(F.when(flag, F.col(measure).cast("double"))))


def app_features(app_usage: DataFrame, app_sets: DataFrame) -> DataFrame:
    """Events and days on suspicious apps, events on high-churn apps."""
    flagged = flag_sets(app_usage.select(ID, "Application", "SUM_of_Count_events", "MAX_of_day_cnt"),
                        app_sets, {"_susp": SUSPICIOUS, "_high": HIGH_CHURN})
    return flagged.groupBy(ID).agg(
        sum_where(F.col("_susp"), F.col("SUM_of_Count_events")).alias("SUM_of_Count_events_susp_app_sum"),
        sum_where(F.col("_susp"), F.col("MAX_of_day_cnt")).alias("MAX_of_day_cnt_susp_app_sum"),
        sum_where(F.col("_high"), F.col("SUM_of_Count_events")).alias("SUM_of_Count_events_high_churn_app_sum"))


def app_features_full(app_usage: DataFrame, app_sets: DataFrame,
                      measures: list[str] | None = None) -> DataFrame:
    """For each measure: suspicious sum, mean and share; overall sum and mean; top-app sum and mean."""
    measures = measures or APP_MEASURES
    flagged = flag_sets(app_usage.select(ID, "Application", *measures), app_sets,
                        {"_susp": SUSPICIOUS, "_top": TOP})
    susp, top = F.col("_susp"), F.col("_top")
    aggs: list[Column] = []
    for m in measures:
        aggs += [
            sum_where(susp, F.col(m)).alias(f"{m}_susp_app_sum"),
            _segment_mean(susp, m).alias(f"{m}_susp_app_mean"),
            sum_or_zero(F.col(m)).alias(f"{m}_sum"),
            F.avg(F.col(m).cast("double")).alias(f"{m}_mean"),
            sum_where(top, F.col(m)).alias(f"{m}_top_apps_sum"),
            _segment_mean(top, m).alias(f"{m}_top_apps_mean"),
        ]
    sums = flagged.groupBy(ID).agg(*aggs)
    out: list[Column] = [F.col(ID)]
    for m in measures:
        out += [F.col(f"{m}_susp_app_sum"), F.col(f"{m}_susp_app_mean"),
                safe_share(F.col(f"{m}_susp_app_sum"), F.col(f"{m}_sum")).alias(f"{m}_susp_app_share"),
                F.col(f"{m}_sum"), F.col(f"{m}_mean"),
                F.col(f"{m}_top_apps_sum"), F.col(f"{m}_top_apps_mean")]
    return sums.select(*out)


def app_features_short(app_usage: DataFrame, app_sets: DataFrame) -> DataFrame:
    """Suspicious sums and shares plus overall event and day sums."""
    flagged = flag_sets(app_usage.select(ID, "Application", *APP_MEASURES), app_sets, {"_susp": SUSPICIOUS})
    susp = F.col("_susp")
    sums = flagged.groupBy(ID).agg(
        *[sum_where(susp, F.col(m)).alias(f"{m}_susp_app_sum") for m in APP_MEASURES],
        *[sum_or_zero(F.col(m)).alias(f"{m}_sum") for m in APP_MEASURES])

    def share(m: str) -> Column:
        return safe_share(F.col(f"{m}_susp_app_sum"), F.col(f"{m}_sum")).alias(f"{m}_susp_app_share")

    return sums.select(ID, "SUM_of_Count_events_susp_app_sum", "MAX_of_day_cnt_susp_app_sum",
                       share("SUM_of_Volume_kb"), share("MAX_of_day_cnt"), share("SUM_of_Duration_sec"),
                       "SUM_of_Count_events_sum", "MAX_of_day_cnt_sum")


def entity_totals(app_usage: DataFrame, subscribers: DataFrame,
                  measures: list[str] | None = None) -> DataFrame:
    """Per-subscriber sums of the usage measures, with the subscriber's label.

    Facts are summed first and the label joined after, so the join sees one
    row per subscriber instead of one per fact row.
    """
    measures = measures or APP_MEASURES
    sums = app_usage.groupBy(ID).agg(*[sum_or_zero(F.col(m)).alias(m) for m in measures])
    labelled = attach_label(sums, subscribers)
    return labelled.select(ID, LABEL, *measures)


def top_app_totals(app_usage: DataFrame, app_sets: DataFrame, subscribers: DataFrame) -> DataFrame:
    """:func:`entity_totals` over the top applications only; subscribers who use none have no row."""
    top = bounded_broadcast(app_sets.filter(F.col("set_name") == TOP)
                            .select(F.col("application").alias("Application")).distinct())
    return entity_totals(app_usage.join(top, "Application", "left_semi"), subscribers)


def _sets_sql() -> str:
    return """sets AS (
  SELECT application,
         bool_or(set_name = 'suspicious') AS s_susp,
         bool_or(set_name = 'high_churn') AS s_high,
         bool_or(set_name = 'top') AS s_top
  FROM app_sets GROUP BY application),
flagged AS (
  SELECT a.*, coalesce(s_susp, false) AS susp, coalesce(s_high, false) AS high, coalesce(s_top, false) AS top
  FROM app_usage a LEFT JOIN sets s ON a.Application = s.application)"""


def _sum_sql(cond: str | None, m: str) -> str:
    inner = f"CAST({m} AS DOUBLE)" if cond is None else f"CASE WHEN {cond} THEN CAST({m} AS DOUBLE) END"
    return f"coalesce(sum({inner}), 0)"


def _mean_sql(cond: str, m: str) -> str:
    return (f"CASE WHEN count(CASE WHEN {cond} THEN 1 END) = 0 THEN 0.0 "
            f"ELSE avg(CASE WHEN {cond} THEN CAST({m} AS DOUBLE) END) END")


def _share_sql(part: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN {part} / {total} * 100 ELSE 0 END"


APP_FEATURES_SQL = f"""WITH {_sets_sql()}
SELECT abon_id,
       {_sum_sql('susp', 'SUM_of_Count_events')} AS SUM_of_Count_events_susp_app_sum,
       {_sum_sql('susp', 'MAX_of_day_cnt')} AS MAX_of_day_cnt_susp_app_sum,
       {_sum_sql('high', 'SUM_of_Count_events')} AS SUM_of_Count_events_high_churn_app_sum
FROM flagged GROUP BY abon_id"""

APP_FEATURES_FULL_SQL = f"""WITH {_sets_sql()}
SELECT abon_id, {', '.join(
    f"{_sum_sql('susp', m)} AS {m}_susp_app_sum, {_mean_sql('susp', m)} AS {m}_susp_app_mean, "
    f"{_share_sql(_sum_sql('susp', m), _sum_sql(None, m))} AS {m}_susp_app_share, "
    f"{_sum_sql(None, m)} AS {m}_sum, avg(CAST({m} AS DOUBLE)) AS {m}_mean, "
    f"{_sum_sql('top', m)} AS {m}_top_apps_sum, {_mean_sql('top', m)} AS {m}_top_apps_mean"
    for m in APP_MEASURES)}
FROM flagged GROUP BY abon_id"""

APP_FEATURES_SHORT_SQL = f"""WITH {_sets_sql()}
SELECT abon_id,
       {_sum_sql('susp', 'SUM_of_Count_events')} AS SUM_of_Count_events_susp_app_sum,
       {_sum_sql('susp', 'MAX_of_day_cnt')} AS MAX_of_day_cnt_susp_app_sum,
       {_share_sql(_sum_sql('susp', 'SUM_of_Volume_kb'), _sum_sql(None, 'SUM_of_Volume_kb'))} AS SUM_of_Volume_kb_susp_app_share,
       {_share_sql(_sum_sql('susp', 'MAX_of_day_cnt'), _sum_sql(None, 'MAX_of_day_cnt'))} AS MAX_of_day_cnt_susp_app_share,
       {_share_sql(_sum_sql('susp', 'SUM_of_Duration_sec'), _sum_sql(None, 'SUM_of_Duration_sec'))} AS SUM_of_Duration_sec_susp_app_share,
       {_sum_sql(None, 'SUM_of_Count_events')} AS SUM_of_Count_events_sum,
       {_sum_sql(None, 'MAX_of_day_cnt')} AS MAX_of_day_cnt_sum
FROM flagged GROUP BY abon_id"""


def _totals_sql(condition: str) -> str:
    return f"""
WITH sums AS (
  SELECT abon_id, {', '.join(f'{_sum_sql(None, m)} AS {m}' for m in APP_MEASURES)}
  FROM app_usage WHERE {condition} GROUP BY abon_id)
SELECT abon_id, s.target, {', '.join(APP_MEASURES)}
FROM sums LEFT JOIN subscribers s USING (abon_id)"""


ENTITY_TOTALS_SQL = _totals_sql("true")
TOP_APP_TOTALS_SQL = _totals_sql("Application IN (SELECT application FROM app_sets WHERE set_name = 'top')")

FLAG_ITEM_SETS_SQL = f"""WITH {_sets_sql()}
SELECT abon_id, Application, SUM_of_Count_events, loaded_at, susp AS is_susp_app, high AS is_high_churn
FROM flagged"""

COLLAPSE_ITEM_SET_SQL = f"""WITH {_sets_sql()}
SELECT abon_id, Application, SUM_of_Count_events, loaded_at,
       CASE WHEN susp THEN 'SUSPICIOUS_APP' ELSE CAST(Application AS VARCHAR) END AS app_label
FROM flagged"""

ATTACH_LABEL_SQL = """
SELECT a.*, s.target FROM app_usage a LEFT JOIN subscribers s USING (abon_id)"""

FILTER_COHORT_SQL = """
SELECT a.* FROM app_usage a
WHERE a.Application IN (SELECT application FROM app_sets WHERE set_name = 'top')
  AND a.abon_id IN (SELECT abon_id FROM subscribers WHERE target = 1)"""
