"""Preparing a text corpus for training: the stages and the run over all documents.

Every stage reads what its predecessor kept as a table, so a run that lost executors
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import exact, jobs, language, quality, simhash
from churnkit.llm.common import keep_documents, read_table, stage


def _aside(docs: DataFrame) -> DataFrame:
    """The text beside all other columns, so that none clashes with what an operator adds."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.learn_quality(docs, read_table(spark, root, "labels"))
    scored = quality.score_quality(_aside(docs), model)
    return scored.filter("predicted = 1").select("text", "rest.*").select(docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language is found, which are those without a letter.

    The score rejects nothing: it tells the learned languages apart, not prose from other text.
    """
    model = language.learn_language(docs)
    if not model.languages:     # no document says its language, so letters alone count
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    named = language.identify_languages(_aside(docs), model)
    return named.filter(F.col("lang_pred") != language.UNKNOWN).select("text", "rest.*").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return keep_documents(docs, exact.deduplicate(spark, docs).filter("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near fingerprints."""
    groups = simhash.near_duplicates(spark, docs)
    return keep_documents(docs, groups.filter("doc_id <=> component_id").select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.packed_pieces(spark, docs)


STAGES = [("quality", keep_good), ("language", keep_known_language), ("exact copies", drop_exact_copies),
          ("near copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, root), name.replace(" ", "-"))
    return docs
