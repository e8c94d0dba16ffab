"""The corpus operators applied to their tables with production parameters.

Each function takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` for
every corpus table, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import (
    alignment, bpe, chat, exact, infill, language, packing, personal, quality, simhash, url_rules, vectors, warc,
)
from churnkit.llm.common import read_table, stage

# Sites by language: Spanish and part of the English pages of one site, and German ones of
# commercial hosts, are left out.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def tokenizer_file(folder: str | None, name: str) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.apply_url_rules(spark, read_table(spark, root, "pages"), rules)


def drop_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact.deduplicate(spark, read_table(spark, root, "documents"))


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of one label, with their number of links and their group."""
    return vectors.near_duplicate_vectors(spark, read_table(spark, root, "embeddings"))


def group_near_texts(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints over three-word shingles, two bits apart at most."""
    return simhash.near_duplicates(spark, read_table(spark, root, "documents"))


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(spark, tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_texts(read_table(spark, root, "documents"), vocabulary)
    return bpe.round_trip_digests(encoded, vocabulary)


def pack_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents, packed into sequences of 1024 tokens by source."""
    return packed_pieces(spark, read_table(spark, root, "documents"), tokenizers)


def packed_pieces(spark: SparkSession, documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    vocabulary = bpe.read_vocabulary(spark, tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken"))
    return packing.pack(spark, documents, vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to dictionary-compressed WARC files and list the records read back from them."""
    files = warc.write_archives(spark, read_table(spark, root, "pages"), warc.new_folder(spark))
    return warc.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def format_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` for training and describe what is read back from the result."""
    read = chat.read_formatted(chat.format_branches(spark, stage(spark, chat.chain_turns(conversations), "turns")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        exact.sha256_hex(whole).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        exact.sha256_hex(F.col("loss_text")).alias("loss_sha256"), "formatted_chars")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from training."""
    rows = read_table(spark, root, "documents").withColumn("held_out", _fold(5) == 0)
    model = language.learn_language(rows.filter("not held_out"))
    return language.identify_languages(rows, model, ["doc_id", "held_out"])


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; a quarter of them is held out from training."""
    rows = read_table(spark, root, "documents").withColumn("held_out", _fold(4) == 2)
    model = quality.learn_quality(rows.filter("not held_out"), read_table(spark, root, "labels"))
    return quality.score_quality(rows, model, carry=["doc_id", "held_out"])


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    model = personal.learn_personal_data(spark.createDataFrame(personal.EXAMPLES, "text string"))
    found = personal.find_personal_data(read_table(spark, root, "documents"), model)
    certain = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal.KINDS), exact.sha256_hex(listed(certain)).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def align_tokenizers(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual these pairs are in the corpus."""
    aligned = alignment.describe_alignment(
        read_table(spark, root, "documents"),
        bpe.read_vocabulary(spark, tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken")),
        alignment.read_pieces(spark, tokenizer_file(tokenizers, "piece_bpe_32k.model")))
    aligned = stage(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    totals = alignment.link_totals(aligned, stage(spark, alignment.pair_counts(aligned), "pairs"), "row")
    return aligned.drop("links").join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def move_middles(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, its parts' lengths and digests of both texts."""
    moved = infill.move_middle(read_table(spark, root, "documents"))
    restored = infill.restored_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        exact.sha256_hex(F.col("output")).alias("output_sha256"),
                        exact.sha256_hex(restored).alias("restored_sha256"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds
