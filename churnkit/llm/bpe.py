"""Byte-level BPE by replaying the merges over many words at once.

The distinct words of a slice of the corpus are laid out as one row of byte tokens.
An index lists, for every pair that can merge, its positions; the merges run in the
order of their ranks, each over all its positions, and only the neighbours of a merged
pair enter the index again.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.tokens import KNOWN_CHUNKS, ChunkEncoder, text_slices

# The published split pattern of GPT-2 vocabularies.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_END = -1               # stands between the words of a row
GONE = -2                   # the right half of a merged pair
DECODED_AT_ONCE = 100       # texts


@dataclass(eq=False)
class Vocabulary:
    """Tokens by id, and the pair of ids from which each longer token is merged."""

    tokens: dict[int, bytes]
    pairs: dict[int, tuple[int, int]]
    whole: dict[bytes, int]         # tokens that no pair leads to: only a whole word becomes one

    def spellings(self) -> pa.Array:
        """The bytes of every id, in the order of ids."""
        return pa.array([self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)], pa.binary())


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a file of base64 tokens and ranks, and recover each token's pair from the ranks."""
    lines = (row.value.split() for row in spark.read.text(path).filter("value <> ''").toLocalIterator())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    vocabulary = Vocabulary({rank: token for token, rank in ranks.items()}, {}, {})
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            if ranks.get(parts[best] + parts[best + 1], rank) >= rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            vocabulary.pairs[rank] = (ranks[parts[0]], ranks[parts[1]])
        elif len(parts) > 2:
            vocabulary.whole[token] = rank
    return vocabulary


class MergeReplay:
    """Encode distinct words with the merges of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.pairs, self.whole = vocabulary.pairs, vocabulary.whole
        self.merges = {left << 32 | right: rank for rank, (left, right) in vocabulary.pairs.items()}
        self.bytes = {token[0]: rank for rank, token in vocabulary.tokens.items() if len(token) == 1}
        self.words, self.known = regex.compile(WORDS), {}

    def encode(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as unsigned 32-bit numbers."""
        split = [self.words.findall(c) for c in chunks]
        if len(self.known) > KNOWN_CHUNKS:
            self.known = {}
        new = list(set().union(*split) - self.known.keys())
        self.known.update(zip(new, (array("I", ids).tobytes() for ids in self.merge([w.encode() for w in new]))))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def merge(self, words: list[bytes]) -> list[list[int]]:
        row = [WORD_END]
        for word in words:
            row.extend(map(self.bytes.__getitem__, word))
            row.append(WORD_END)
        after, before = list(range(1, len(row) + 1)), list(range(-1, len(row) - 1))
        merges, places = self.merges, defaultdict(list)
        for at in range(1, len(row) - 1):
            rank = merges.get(row[at] << 32 | row[at + 1])
            if rank is not None:
                places[rank].append(at)
        order = list(places)
        heapify(order)
        while order:
            # A merged token only takes part in later merges, so each rank comes up once.
            rank = heappop(order)
            left, right = self.pairs[rank]
            found = places.pop(rank)
            if left == right:
                found.sort()        # of overlapping pairs the first one merges
            for at in found:
                second = after[at]
                if row[at] != left or row[second] != right:
                    continue
                row[at], row[second] = rank, GONE
                third = after[at] = after[second]
                before[third] = at
                for start, pair in ((before[at], row[before[at]] << 32 | rank), (at, rank << 32 | row[third])):
                    later = merges.get(pair)
                    if later is not None:
                        if later not in places:
                            heappush(order, later)
                        places[later].append(start)
        done, ids = [], []
        for token in row[1:]:
            if token >= 0:
                ids.append(token)
            elif token == WORD_END:
                done.append(ids)
                ids = []
        if self.whole:
            done = [[self.whole[w]] if w in self.whole else ids for w, ids in zip(words, done)]
        return done


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> ChunkEncoder:
    """One encoder for all tasks of a worker, so that it meets each word once."""
    return ChunkEncoder(MergeReplay(vocabulary).encode)


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every ``text``: ``doc_id`` and ``ids`` (array<int>).

    Special tokens are ordinary text.  A null or empty text has no ids.  Repeated rows
    are each encoded; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        encoder = _encoder(shared.value)
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _id_lists(encoder.encode(texts))],
                                             ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def _spelled(ids: pa.ListArray, words: pa.Array) -> pa.Array:
    """For each list of ``ids`` the ``words`` of its ids, one behind the other."""
    ends = ids.offsets.to_numpy()
    flat = words.take(ids.values[ends[0]:ends[-1]])
    places = np.frombuffer(flat.buffers()[1], np.int32)[ends - ends[0]]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(places), flat.buffers()[2]])


def _lists_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, DECODED_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, DECODED_AT_ONCE))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the bytes that the ids stand for, as ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        tokens = shared.value.spellings()
        for batch in _lists_at_once(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, _spelled(batch.column("ids"), tokens)],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def round_trip_digests(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Digests that tell whether two encodings agree and whether they decode to the same text.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by spaces)
    and ``decoded_sha256`` (of the decoded bytes) for every row of ``encoded``.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches):
        tokens = shared.value.spellings()
        numbers = pa.array([b"%d " % i for i in range(len(tokens))], pa.binary())
        for batch in _lists_at_once(batches):
            ids = batch.column("ids")
            listed = [sha256(memoryview(x.as_buffer())[:-1]).hexdigest() for x in _spelled(ids, numbers)]
            decoded = [sha256(x.as_buffer()).hexdigest() for x in _spelled(ids, tokens)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ids.offsets.to_numpy()), pa.int64()), pa.array(listed),
                 pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
