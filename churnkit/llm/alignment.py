"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers tile a text without gaps.  The token that covers a position is therefore the
last one that starts at or before it, which an as-of merge finds for all tokens of a batch at
once: the starts of one side look up the other side, and the other way round.  The pairs from
both directions are exactly the tokens that overlap.  Where tokens of both sides end at the
same byte, the text falls into groups that stand for the same characters.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.bpe import Vocabulary
from churnkit.llm.packing import TextEncoder
from churnkit.llm.tokens import text_slices

COMMON_PAIRS = 1_000_000    # id pairs that every task holds in memory, with their counts


def read_pieces(spark: SparkSession, path: str) -> bytes:
    """The content of a SentencePiece model file."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


class TokenSide:
    """One tokenizer: the ids of texts, and the bytes that each id stands for."""

    def __init__(self, encode, spellings: list[bytes]):
        self.encode, self.spellings = encode, pa.array(spellings, pa.binary())

    def tile(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, bytes]:
        """All ids in a row, where each of them starts in the bytes they stand for (and the end), and these bytes."""
        flat = np.concatenate([np.empty(0, np.int32), *ids])
        offsets, data = self.spellings.take(pa.array(flat)).buffers()[1:]
        bounds = np.frombuffer(offsets, np.int32)[:len(flat) + 1] if len(flat) else np.zeros(1, np.int32)
        return flat, bounds, data.to_pybytes()[:bounds[-1]] if data else b""


def _byte_level(vocabulary: Vocabulary) -> TokenSide:
    encoder = TextEncoder(vocabulary)
    return TokenSide(lambda texts: [np.frombuffer(encoder.encode(" " + t), np.int32) for t in texts],
                     vocabulary.spellings().to_pylist())


def _pieces(model: bytes) -> TokenSide:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spellings = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
                 for i, piece in enumerate(pieces.id_to_piece(list(range(pieces.get_piece_size()))))]
    return TokenSide(lambda texts: [np.array(x, np.int32) for x in pieces.encode(texts, num_threads=1)], spellings)


@lru_cache(maxsize=1)
def _sides(vocabulary: Vocabulary, model: bytes) -> tuple[TokenSide, TokenSide]:
    return _byte_level(vocabulary), _pieces(model)


def overlaps(documents: np.ndarray, a: np.ndarray, other_documents: np.ndarray, b: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens, given each token's document and start, in ascending order."""
    left = pd.DataFrame({"document": documents, "at": a, "a": np.arange(len(a)), "a_at": a})
    right = pd.DataFrame({"document": other_documents, "at": b, "b": np.arange(len(b))})
    over = pd.merge_asof(left, right, on="at", by="document")
    under = pd.merge_asof(right, left, on="at", by="document")
    under = under[under["a_at"] < under["at"]]      # tokens with the same start have met already
    return (np.concatenate([over["a"], under["a"]]).astype(np.int64),
            np.concatenate([over["b"], under["b"]]).astype(np.int64))


def align_tokens(documents: DataFrame, vocabulary: Vocabulary, pieces: bytes) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a) and a SentencePiece model (b) for every ``text``.

    A space is put before each text, which the second tokenizer does by itself.  Marks of special
    tokens are ordinary text.  A text that is null, empty, or that either side cannot spell again
    has no tokens.  Repeated rows are each aligned; other columns are ignored.

    Returns ``doc_id``, ``a_ids`` and ``b_ids``, the number of tokens of each group (``a_sizes``,
    ``b_sizes``), and ``links``: for each pair of overlapping tokens the id of a times 2^32 plus that of b.
    """
    return _map_aligned(documents, vocabulary, pieces, lambda aligned: aligned, {
        "a_ids": "array<int>", "b_ids": "array<int>", "a_sizes": "array<int>", "b_sizes": "array<int>",
        "links": "array<long>"})


def describe_alignment(documents: DataFrame, vocabulary: Vocabulary, pieces: bytes) -> DataFrame:
    """The alignment of :func:`align_tokens` as counts, a digest of its groups, and its links.

    The groups are written as ``a1,a2|b1;a3|b2,b3`` in decimal ids and hashed; without tokens the
    digest is empty.  Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``
    and ``links``.
    """
    return _map_aligned(documents, vocabulary, pieces, _describe, {
        "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "links": "array<long>"})


def _map_aligned(documents: DataFrame, vocabulary: Vocabulary, pieces: bytes,
                 finish: Callable[[list[pa.ListArray]], list[pa.Array]], columns: dict[str, str]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, pieces))

    def align(batches):
        sides = _sides(*shared.value)
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *finish(_align(texts, *sides))],
                                             ["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, ", ".join(f"{name} {kind}" for name, kind in {"doc_id": "long", **columns}.items()))


def _align(texts: list[str], *sides: TokenSide) -> list[pa.ListArray]:
    ids = [side.encode(texts) for side in sides]
    expected = [b" " + t.encode() if t else b"" for t in texts]
    tiled = [side.tile(found) for side, found in zip(sides, ids)]
    lost = set()
    for found, (_, bounds, data) in zip(ids, tiled):
        ends = bounds[np.cumsum([0, *map(len, found)])].tolist()
        lost.update(i for i, text in enumerate(expected) if data[ends[i]:ends[i + 1]] != text)
    if lost:
        expected = [b"" if i in lost else text for i, text in enumerate(expected)]
        ids = [[x[:0] if i in lost else x for i, x in enumerate(found)] for found in ids]
        tiled = [side.tile(found) for side, found in zip(sides, ids)]
    (a, a_bounds, _), (b, b_bounds, _) = tiled
    counts = [np.array([len(x) for x in found]) for found in ids]
    rows = np.arange(len(texts))
    of = [np.repeat(rows, n) for n in counts]
    first, second = overlaps(of[0], a_bounds[:-1], of[1], b_bounds[:-1])
    order = np.argsort(of[0][first], kind="stable")
    links = a[first[order]].astype(np.int64) << 32 | b[second[order]]

    shared = np.intersect1d(a_bounds[1:], b_bounds[1:], assume_unique=True)
    text_ends = np.cumsum([len(t) for t in expected])
    groups = np.diff(np.searchsorted(shared, text_ends, "right"), prepend=0)
    sizes = [np.diff(np.searchsorted(bounds[1:], shared, "right"), prepend=0) for bounds in (a_bounds, b_bounds)]
    return [_lists(a, counts[0]), _lists(b, counts[1]), _lists(sizes[0], groups), _lists(sizes[1], groups),
            _lists(links, np.bincount(of[0][first], minlength=len(texts)), pa.int64())]


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(values, kind))


@lru_cache(maxsize=1)
def _written_ids(known: int) -> pa.Array:
    """Every id in decimal, followed by a comma, a bar or a semicolon."""
    return pa.array([b"%d%c" % (i, mark) for i in range(known) for mark in b",|;"], pa.binary())


def _describe(aligned: list[pa.ListArray]) -> list[pa.Array]:
    a, b, a_sizes, b_sizes = (column.values.to_numpy() for column in aligned[:4])
    n_a, n_b, groups, _, links = (np.diff(column.offsets.to_numpy()) for column in aligned)
    # A bar follows the last id of a group's first side, a semicolon that of its second, and a comma any other.
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_places = np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)
    b_places = np.arange(len(b)) + np.repeat(a_ends, b_sizes)
    written = np.empty(len(a) + len(b), np.int64)
    written[a_places], written[b_places] = a * 3, b * 3
    written[a_places[a_ends - 1]] += 1
    written[b_places[b_ends - 1]] += 2
    known = 1 << int(max(a.max(initial=0), b.max(initial=0))).bit_length()
    _, bounds, data = pa.array(_written_ids(known).take(pa.array(written))).buffers()
    bounds = np.frombuffer(bounds, np.int32) if len(written) else np.zeros(1, np.int32)
    ends, data = bounds[np.r_[0, np.cumsum(n_a + n_b)]].tolist(), memoryview(data or b"")
    digests = [sha256(data[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])]
    return [*(pa.array(n, pa.int64()) for n in (n_a, n_b, groups, links)), pa.array(digests, pa.string()), aligned[4]]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each id pair (``link``): ``count`` and whether it
    is ``best``, the highest count of its id of b (ties included)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    counts = counts.withColumn("b", F.col("link").bitwiseAND(0xFFFFFFFF))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def link_totals(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """For each ``key`` of ``aligned`` with links: how many of them are ``best``, and the sum of their counts.

    The most frequent pairs, COMMON_PAIRS at most, go to every task, so that no frequent pair
    gathers in one.  Links with rarer pairs are summed up for each text and joined with the rest.
    """
    levels = {r.level: r.pairs for r in counts.groupBy(F.floor(F.log2("count")).alias("level"))
              .agg(F.count("*").alias("pairs")).collect()}
    least, held = 64, 0
    for level in sorted(levels, reverse=True):
        held += levels[level]
        if held > COMMON_PAIRS:
            break
        least = level
    common = F.floor(F.log2("count")) >= least
    links = aligned.select(key, F.explode("links").alias("link"))
    found = links.join(F.broadcast(counts.filter(common)), "link", "left")
    totals = found.filter("count is not null").groupBy(key).agg(
        F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    if held > COMMON_PAIRS:
        rare = (found.filter("count is null").groupBy(key, "link").agg(F.count("*").alias("times"))
                .join(counts.filter(~common), "link").groupBy(key)
                .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                     F.sum(F.col("times") * F.col("count")).alias("count_sum")))
        totals = totals.union(rare).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return totals
