"""Data checks on the long fact tables.

One report row per table with the rows a feature job would silently
mis-handle.  Every count is a conditional aggregate in one pass over the
table joined to the subscriber ids, except exact repeats, which need one
grouping on all columns.  Orphan and negative rows are written aside to a
quarantine table; nothing is removed from the inputs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.sources.storage import write_table
from churnkit.sources.tables import ID


def _any_negative(measures: list[str]) -> Column:
    cond = F.lit(False)
    for m in measures:
        cond = cond | F.coalesce(F.col(m) < 0, F.lit(False))
    return cond


def fact_integrity(facts: DataFrame, subscribers: DataFrame, name: str, key: str, measures: list[str],
                   late_from: datetime, quarantine_path: str | None = None) -> DataFrame:
    known = subscribers.select(ID).withColumn("_known", F.lit(True))
    flagged = (facts.join(known, ID, "left")
               .withColumn("_orphan", F.col("_known").isNull())
               .withColumn("_negative", _any_negative(measures)))
    if quarantine_path:
        write_table(flagged.filter(F.col("_orphan") | F.col("_negative"))
                    .select(*facts.columns, F.col("_orphan").alias("is_orphan"),
                            F.col("_negative").alias("is_negative")), quarantine_path)
    counts = flagged.agg(
        F.count("*").alias("rows"), F.count_if(F.col("_orphan")).alias("orphan_rows"),
        F.count_if(F.col(key).isNull()).alias("null_key_rows"),
        F.count_if(F.col("_negative")).alias("negative_rows"),
        F.count_if(F.col("loaded_at") >= F.lit(late_from)).alias("late_rows"))
    repeats = (facts.groupBy(*facts.columns).count()
               .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_rows")))
    return (counts.withColumn("table_name", F.lit(name))
            .join(repeats.withColumn("table_name", F.lit(name)), "table_name", "inner")
            .select("table_name", *[F.col(c).cast("bigint").alias(c) for c in
                                    ("rows", "orphan_rows", "repeated_rows", "null_key_rows", "negative_rows",
                                     "late_rows")]))


def _integrity_sql(table: str, key: str, measures: list[str]) -> str:
    neg = " OR ".join(f"coalesce({m} < 0, false)" for m in measures)
    return f"""SELECT '{table}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE abon_id NOT IN (SELECT abon_id FROM subscribers)) AS orphan_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE {neg}) AS negative_rows,
       count(*) FILTER (WHERE loaded_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00') AS late_rows
FROM {table}"""


CHECK_FACT_INTEGRITY_SQL = (
    _integrity_sql("contacts", "bnum", ["call_cnt_out", "call_cnt_in", "call_dur_out", "cnt_sms_out", "cnt_sms_in"])
    + "\nUNION ALL\n"
    + _integrity_sql("app_usage", "Application",
                     ["SUM_of_Duration_sec", "SUM_of_Volume_kb", "SUM_of_Count_events", "MAX_of_day_cnt"]))
