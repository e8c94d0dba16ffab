"""Exact deduplication of a growing corpus, one immutable snapshot after another.

An incoming batch first groups its own copies.  One digest of each group is then
screened by the static filters of every earlier snapshot; only positives are
joined with the snapshot's digests, and texts that share a digest are compared
byte by byte before they count as equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import stage
from churnkit.llm.fuse_filter import build_filter, may_contain
from churnkit.operators.lookups import bounded_broadcast

FILTER_KEYS = 1_000_000     # keys in one filter, so that its task's memory stays bounded


def normalise_spaces(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256_hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _bucket(digest: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("bucket"), digest), F.lit(buckets)).cast("int")


def build_snapshot(spark: SparkSession, entries: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Freeze distinct ``digest`` rows: (entries, filters, number of filters)."""
    buckets = entries.count() // FILTER_KEYS + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": group.bucket[:1], "filter": [build_filter(group.key.to_numpy())]})

    filters = (entries.select(_bucket("digest", buckets).alias("bucket"), F.xxhash64("digest").alias("key"))
               .groupBy("bucket").applyInPandas(build, "bucket int, filter binary"))
    return entries, stage(spark, filters, "dedup-filters"), buckets


def screen(digests: DataFrame, snapshot: tuple[DataFrame, DataFrame, int]) -> DataFrame:
    """The distinct ``digests`` (column ``digest``) that a snapshot may hold."""
    _, filters, buckets = snapshot

    def probe(batches):
        # Rows arrive sorted by bucket; the filter is the first row of each.
        data, bucket = None, None
        for batch in batches:
            hits = np.zeros(len(batch), bool)
            starts = np.flatnonzero(np.r_[True, np.diff(batch.bucket.to_numpy()) != 0]) if len(batch) else []
            for begin, end in zip(starts, [*starts[1:], len(batch)]):
                part = batch.iloc[begin:end]
                if part.bucket.iat[0] != bucket:
                    data, bucket = None, part.bucket.iat[0]
                if part["filter"].iat[0] is not None:
                    data, part, begin = part["filter"].iat[0], part.iloc[1:], begin + 1
                if data is not None and len(part):
                    hits[begin:end] = may_contain(data, part.key.to_numpy())
            yield batch.loc[hits, ["digest"]]

    rows = digests.select(_bucket("digest", buckets).alias("bucket"), "digest",
                          F.xxhash64("digest").alias("key"), F.lit(None).cast("binary").alias("filter"))
    both = filters.select("bucket", F.lit(None).cast("string").alias("digest"),
                          F.lit(None).cast("long").alias("key"), "filter").union(rows)
    return (both.repartition("bucket").sortWithinPartitions("bucket", F.col("filter").isNull())
            .mapInPandas(probe, "digest string"))


def deduplicate(spark: SparkSession, documents: DataFrame, batches: int = 2,
                digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Find equal texts in ``documents`` (``doc_id``, ``text``), taken in as ``batches`` by id.

    Texts are equal when identical after :func:`normalise_spaces`; null counts as
    empty.  Returns one row for each input row: ``doc_id``, ``keep_id`` (smallest id of
    its equals), ``group_size``, ``kept`` and ``text_sha256``.  Rows that repeat an id
    with equal texts get the same decision and count separately in ``group_size``; a null
    id is kept only where none of its equals has an id.  Other columns are ignored.
    ``digest`` only proposes equal texts, so a weak one costs time and changes nothing.
    """
    text = normalise_spaces(F.col("text"))
    rows = documents.select("doc_id", digest(text).alias("digest"), sha256_hex(text).alias("text_sha256"))
    rows = stage(spark, rows, "dedup-rows")
    cuts = rows.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.001)
    number = sum((F.coalesce(F.col("doc_id") > F.lit(c), F.lit(True)).cast("int") for c in cuts), F.lit(0))

    shared, snapshots = [], []
    for i in range(batches):
        groups = stage(spark, rows.filter(number == i).groupBy("digest").agg(F.count("*").alias("n")), "dedup-batch")
        shared.append(groups.filter("n > 1").select("digest"))
        known = None
        for snapshot in snapshots:
            found = screen(groups.select("digest"), snapshot).join(snapshot[0], "digest", "left_semi")
            known = found if known is None else known.union(found)
        if known is not None:
            known = stage(spark, known, "dedup-known")
            shared.append(known)
            groups = groups.join(known, "digest", "left_anti")
        if i + 1 < batches:
            snapshots.append(build_snapshot(spark, stage(spark, groups.select("digest"), "dedup-snapshot")))
    candidates = shared[0]
    for more in shared[1:]:
        candidates = candidates.union(more)

    unequal = _unequal_texts(spark, documents, rows, candidates.distinct(), digest)
    if not unequal.isEmpty():
        rows = rows.join(unequal.withColumnsRenamed({c: f"u_{c}" for c in rows.columns}), F.expr(
            "digest = u_digest and text_sha256 = u_text_sha256 and doc_id <=> u_doc_id"), "left").withColumn(
            "digest", F.concat_ws(":", "digest", "other"))
    classes = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(classes, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _unequal_texts(spark: SparkSession, documents: DataFrame, rows: DataFrame, candidates: DataFrame,
                   digest: Callable[[Column], Column]) -> DataFrame:
    """Compare the texts behind each shared digest byte by byte with the first of them.

    Returns the rows whose text differs (``doc_id``, ``digest``, ``text_sha256``), each
    with a second digest ``other`` that tells them apart.
    """
    text = normalise_spaces(F.col("text"))
    keys = bounded_broadcast(candidates.select(F.xxhash64("digest").alias("key")))
    texts = (documents.select("doc_id", digest(text).alias("digest"), text.alias("text"))
             .withColumn("key", F.xxhash64("digest")).join(keys, "key", "left_semi")
             .withColumn("text_sha256", sha256_hex(F.col("text"))).drop("key"))
    texts = stage(spark, texts, "dedup-texts")
    first = (texts.groupBy("digest").agg(F.min(F.struct("doc_id", "text_sha256")).alias("first"))
             .select("digest", "first.*").withColumnsRenamed({"digest": "d", "doc_id": "i", "text_sha256": "s"}))
    first = (texts.join(first, F.expr("digest = d and doc_id <=> i and text_sha256 = s"), "left_semi")
             .dropDuplicates(["digest"]).select("digest", F.col("text").alias("first")))
    return stage(spark, texts.join(first, "digest").filter("text <> first").select(
        "doc_id", "digest", "text_sha256", F.sha2(F.encode("text", "UTF-8"), 512).alias("other")).distinct(),
        "dedup-unequal")
