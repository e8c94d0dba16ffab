"""Readers for the raw tables, with declared schemas and NaN read as missing.

A table lives at ``<root>/<name>.parquet``.  The long fact tables and the
small reference tables have fixed schemas declared here.  The subscriber
table is wide and its measure columns vary between extracts, so its schema is
declared by rule from the column names in the Parquet footer: the id is a
long, ``split`` a string, ``target`` an int and every other column a double.
No column type is ever inferred from data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = "abon_id"
LABEL = "target"
SPLIT = "split"

CONTACTS_SCHEMA = T.StructType([
    T.StructField("abon_id", T.LongType()),
    T.StructField("bnum", T.StringType()),
    T.StructField("call_cnt_out", T.LongType()),
    T.StructField("call_cnt_in", T.LongType()),
    T.StructField("call_dur_out", T.DoubleType()),
    T.StructField("cnt_sms_out", T.LongType()),
    T.StructField("cnt_sms_in", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

APP_USAGE_SCHEMA = T.StructType([
    T.StructField("abon_id", T.LongType()),
    T.StructField("Application", T.LongType()),
    T.StructField("SUM_of_Duration_sec", T.DoubleType()),
    T.StructField("SUM_of_Volume_kb", T.DoubleType()),
    T.StructField("SUM_of_Count_events", T.LongType()),
    T.StructField("MAX_of_day_cnt", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SENDER_CATEGORIES_SCHEMA = T.StructType([
    T.StructField("bnum", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_order", T.IntegerType()),
])

CATEGORY_TOPICS_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("carrier_flag", T.BooleanType()),
    T.StructField("casual_flag", T.BooleanType()),
])

APP_SETS_SCHEMA = T.StructType([
    T.StructField("set_name", T.StringType()),
    T.StructField("application", T.LongType()),
    T.StructField("measure", T.StringType()),
])

COLUMN_NOTES_SCHEMA = T.StructType([
    T.StructField("feature_name", T.StringType()),
    T.StructField("feature_description", T.StringType()),
])

FIXED_SCHEMAS = {
    "contacts": CONTACTS_SCHEMA,
    "app_usage": APP_USAGE_SCHEMA,
    "sender_categories": SENDER_CATEGORIES_SCHEMA,
    "category_topics": CATEGORY_TOPICS_SCHEMA,
    "app_sets": APP_SETS_SCHEMA,
    "column_notes": COLUMN_NOTES_SCHEMA,
}

CONTACT_MEASURES = ["call_cnt_out", "call_cnt_in", "call_dur_out", "cnt_sms_out", "cnt_sms_in"]
APP_MEASURES = ["SUM_of_Duration_sec", "SUM_of_Volume_kb", "SUM_of_Count_events", "MAX_of_day_cnt"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _column_names(spark: SparkSession, path: str) -> list[str]:
    """Column names over all data files of a table, wherever Spark can read it."""
    return spark.read.option("mergeSchema", "true").parquet(path).columns


def subscribers_schema(names: list[str]) -> T.StructType:
    """Declared subscriber schema for the given column names."""
    fields = []
    for name in names:
        if name == ID:
            fields.append(T.StructField(name, T.LongType()))
        elif name == SPLIT:
            fields.append(T.StructField(name, T.StringType()))
        elif name == LABEL:
            fields.append(T.StructField(name, T.IntegerType()))
        else:
            fields.append(T.StructField(name, T.DoubleType()))
    return T.StructType(fields)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Read float NaN as a missing value: one projection, no shuffle."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; float NaN becomes null."""
    path = table_path(root, name)
    if name == "subscribers":
        schema = subscribers_schema(_column_names(spark, path))
    else:
        schema = FIXED_SCHEMAS[name]
    return nan_to_null(spark.read.schema(schema).parquet(path))


class SplitTables(NamedTuple):
    subscribers: DataFrame
    contacts: DataFrame
    app_usage: DataFrame


def restrict_to_split(subscribers: DataFrame, facts: DataFrame, split: str) -> DataFrame:
    """Fact rows of subscribers in one split; orphans drop out.

    A left-semi join on the id keeps every fact row (repeats too) exactly as
    often as it occurs, without adding subscriber columns.
    """
    ids = subscribers.filter(F.col(SPLIT) == split).select(ID)
    return facts.join(ids, ID, "left_semi")


def load_split(spark: SparkSession, root: str, split: str) -> SplitTables:
    """The subscriber, contact and app tables of one split.

    The split filter reaches the subscriber scan as a pushed filter; the fact
    tables are cut to the split's subscribers by a semi join.
    """
    subscribers = read_table(spark, root, "subscribers").filter(F.col(SPLIT) == split)
    contacts = restrict_to_split(subscribers, read_table(spark, root, "contacts"), split)
    app_usage = restrict_to_split(subscribers, read_table(spark, root, "app_usage"), split)
    return SplitTables(subscribers, contacts, app_usage)


# DuckDB statement of the train split's contact rows.
LOAD_SPLIT_CONTACTS_SQL = """
SELECT * FROM contacts WHERE abon_id IN (SELECT abon_id FROM subscribers WHERE split = 'train')"""
