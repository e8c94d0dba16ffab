"""Writing and reading prepared tables and models in the shared work folder.

Tables are Parquet written with ``mode('overwrite')``: a rerun replaces the
earlier copy instead of appending, so a job that stopped half-way and is run
again leaves exactly one complete table.  Reading the written table back also
cuts the lineage, so later stages and retries start from storage rather than
recomputing the whole plan after a lost executor.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from churnkit.session import work_path


def dataset_key(root: str) -> str:
    """Short digest naming the outputs derived from one raw-table folder."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def table_location(spark: SparkSession, *parts: str) -> str:
    return work_path(spark, "tables", *parts)


def scratch_location(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for intermediate tables of one call: a later call never
    overwrites files that a still-lazy DataFrame of an earlier call reads."""
    return work_path(spark, "scratch", *parts, uuid.uuid4().hex[:12])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (replacing) a Parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing) and return the table read back."""
    write_table(df, path)
    return spark.read.parquet(path)


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON document (settings, feature lists) as a one-line text table."""
    text = json.dumps(payload, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def _place(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place)


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables below ``folder`` that were written to their end."""
    if not exists(spark, folder):
        return []
    files, place = _place(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(place)]
    return [name for name in names if exists(spark, f"{folder}/{name}/_SUCCESS")]


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table.  Only for folders that the caller itself wrote in the same run."""
    files, place = _place(spark, path)
    files.delete(place, True)
