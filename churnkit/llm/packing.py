"""Packing tokenised documents into training sequences with a controlled mixture.

Every source is a queue of tokens.  In each sequence a queue serves all whole tokens that its
share has earned; only the fraction of a token stays as a deficit for later sequences.  What
a queue has served before any sequence is therefore a formula of the sequence's number, so
every task places its own documents on the common stream, and the deficits carry over between
partitions without any task waiting for another.  The stream has no gaps: only its last
sequence is padded.

Beyond a number of sources the small ones share a queue, on which short runs of each are
spread evenly from its beginning to its end.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm import bpe
from churnkit.llm.common import stage
from churnkit.llm.tokens import ChunkEncoder, text_slices
from churnkit.operators.lookups import bounded_broadcast
from churnkit.operators.ordering import running_totals

END = 0                     # id that closes every document
MOST_QUEUES = 256           # named and the largest sources have a queue each, all others share one
RUN = 256                   # tokens that a source on the shared queue serves at a time
BUCKET_TOKENS = 1 << 20     # tokens of the shared queue that one task orders at a time
LONG_SPACE = re.compile(r"\s{1000}")
BLOCK = 1 << 18             # numbers in a table of sequences and queues


class TextEncoder:
    """Encode whole texts natively.

    The native split runs out of stack on very long white space, so texts with such a
    run are encoded by merge replay, which gives the same ids.
    """

    def __init__(self, vocabulary: bpe.Vocabulary):
        ranks = {token: rank for rank, token in vocabulary.tokens.items()}
        # Without any special token the native search for them would stop at every character.
        self.native = tiktoken.Encoding("packing", pat_str=bpe.WORDS, mergeable_ranks=ranks,
                                        special_tokens={"<|endoftext|>": max(vocabulary.tokens) + 1})
        self.replay = ChunkEncoder(bpe.MergeReplay(vocabulary).encode)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit numbers; marks of special tokens are ordinary text."""
        if LONG_SPACE.search(text):
            return self.replay.encode([text])[0]
        return self.native.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=1)
def _encoder(vocabulary: bpe.Vocabulary) -> TextEncoder:
    return TextEncoder(vocabulary)


def tokenise(documents: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` (bytes of unsigned 32-bit ids, closed by END) and the document's place.

    ``task`` and ``start`` say how many tokens of the same ``source`` the task had before.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([END], "<u4").tobytes()

    def encode(batches):
        encoder, task, served = _encoder(shared.value), TaskContext.get().partitionId(), {}
        for batch, texts in text_slices(batches):
            ids, starts = [encoder.encode(t) + end for t in texts], []
            for source, x in zip(batch.column("source").to_pylist(), ids):
                starts.append(served.get(source, 0))
                served[source] = starts[-1] + len(x) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(ids, pa.binary()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(starts, pa.int64()),
                 pa.array([task] * len(ids), pa.int32())],
                ["doc_id", "source", "ids", "tokens", "start", "task"])

    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    return documents.select(F.col("doc_id").cast("long"), source, "text").mapInArrow(
        encode, "doc_id long, source string, ids binary, tokens long, start long, task int")


class Mixture:
    """How many tokens of each queue every sequence of the common stream holds.

    ``sizes`` are the queues' tokens and ``shares`` their parts of a sequence of ``length``
    tokens.  A queue that has run dry leaves its part to the others, whose proportions stay.
    """

    def __init__(self, sizes: np.ndarray, shares: np.ndarray, length: int):
        self.sizes, self.length = np.asarray(sizes, np.int64), length
        self.total = int(self.sizes.sum())
        self.rates = np.asarray(shares, float) / np.sum(shares)
        # Queues of equal shares earn their tokens one after the other, not all at once.
        self.phases = (np.arange(len(self.sizes)) + 0.5) / len(self.sizes)
        # Queues run dry at these times; until the next time the others serve at one speed together.
        dry = self.sizes / self.rates
        order = np.argsort(dry, kind="stable")
        self.times = np.r_[0, dry[order]]
        self.speeds = np.r_[np.cumsum(self.rates[order][::-1])[::-1], 0]
        self.levels = np.maximum.accumulate(np.r_[0, np.cumsum(self.sizes[order])] + self.times * self.speeds)

    def _earned(self, level: np.ndarray) -> np.ndarray:
        """Whole tokens that each queue (column) has earned when all have about ``level`` (row) together."""
        step = np.minimum(np.searchsorted(self.levels, level, "right"), len(self.sizes)) - 1
        time = np.minimum(self.times[step] + (level - self.levels[step]) / self.speeds[step], self.times[step + 1])
        earned = np.minimum(np.floor(time[:, None] * self.rates + self.phases), self.sizes).astype(np.int64)
        return np.where(level[:, None] < self.total, earned, self.sizes)

    def served(self, sequences: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has served in the first ``sequences`` (row) of the stream."""
        place = np.minimum(sequences * self.length, self.total)
        # The least level at which the queues have earned that many; rounding moves it by a token for each queue.
        low = np.maximum(place - len(self.sizes), 0)
        high = np.minimum(place + len(self.sizes), self.total)
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._earned(middle).sum(1) >= place
            low, high = np.where(enough, low, middle + 1), np.where(enough, middle, high)
        before = self._earned(np.maximum(low - 1, 0))
        last = self._earned(low) - before
        missing = (place - before.sum(1))[:, None] - (np.cumsum(last, axis=1) - last)
        return before + np.clip(missing, 0, last)

    def near(self, queue: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last sequence that may hold the ``token`` of each ``queue``."""
        time = np.maximum(token + 1 - self.phases[queue], 0) / self.rates[queue]
        step = np.searchsorted(self.times, time, "right") - 1
        level = (self.levels[step] + (time - self.times[step]) * self.speeds[step]).astype(np.int64)
        slack = len(self.sizes) + 2
        return (np.maximum(level - slack, 0) // self.length,
                np.minimum(level + slack, self.total - 1) // self.length)


def cut(mixture: Mixture, queue: np.ndarray, start: np.ndarray, tokens: np.ndarray) -> pd.DataFrame:
    """Pieces of documents that take ``tokens`` of their ``queue`` from ``start`` on.

    Returns for each piece: ``row`` (of the document), ``start``, ``length``, ``sequence_id``, ``offset``.
    """
    first, last = mixture.near(queue, start)[0], mixture.near(queue, start + tokens - 1)[1]
    count = last - first + 1
    row = np.repeat(np.arange(len(count)), count)
    sequence = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
    before, after, offset = np.empty((3, len(row)), np.int64)
    order = np.argsort(sequence, kind="stable")
    block = max(BLOCK // len(mixture.sizes), 1)
    for begin in range(0, len(row), block):
        part = order[begin:begin + block]
        numbers, at = np.unique(sequence[part], return_inverse=True)
        edges = np.union1d(numbers, numbers + 1)
        served, here = mixture.served(edges), np.searchsorted(edges, numbers)
        dealt = served[here + 1] - served[here]
        own = at, queue[row[part]]
        before[part], after[part] = served[here][own], served[here + 1][own]
        offset[part] = (np.cumsum(dealt, axis=1) - dealt)[own]
    low, high = np.maximum(start[row], before), np.minimum((start + tokens)[row], after)
    pieces = pd.DataFrame({"row": row, "start": low - start[row], "length": high - low,
                           "sequence_id": sequence, "offset": offset + low - before})
    return pieces[high > low]


def interleave(rows: DataFrame, total: int) -> DataFrame:
    """Runs of the documents in ``rows``, in an order that spreads each source over all of it.

    ``start`` is the document's place among the ``size`` tokens of its ``source`` and becomes
    the run's place among all ``total`` tokens; ``skip`` counts the document's tokens before the run.
    """
    first, last = F.expr(f"start div {RUN}"), F.expr(f"(start + tokens - 1) div {RUN}")

    def run(number: Column) -> Column:
        skip = F.greatest(number * RUN - F.col("start"), F.lit(0))
        tokens = F.least((number + 1) * RUN - F.col("start"), F.col("tokens")) - skip
        ids = F.col("ids").substr((4 * skip + 1).cast("int"), (4 * tokens).cast("int"))
        return F.struct(number.alias("run"), skip.alias("skip"), tokens.alias("part"), ids.alias("ids"))

    # A source begins at a random point of its first step, or all single runs would meet in one place.
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 30)) / (1 << 30)
    runs = (rows.select("doc_id", "source", "size", "start", "tokens",
                        F.explode(F.transform(F.sequence(first, last), run)).alias("r"))
            .select("doc_id", "source", "tokens", "r.*", (F.col("start") + F.col("r.skip")).alias("begin"),
                    ((F.col("r.run") + phase) / F.ceil(F.col("size") / RUN)).alias("place")))
    placed = running_totals(runs, [], [F.col("place"), F.col("source"), F.col("begin")], {"tokens": F.col("part")},
                            bucket=F.floor(F.col("place") * (total // BUCKET_TOKENS + 1)))
    return placed.select("doc_id", F.col("tokens_before").alias("start"), "tokens", "ids", "skip")


def pack(spark: SparkSession, documents: DataFrame, vocabulary: bpe.Vocabulary, length: int = 1024,
         shares: dict[str, float] | None = None) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``, ``source``) into sequences of ``length`` tokens.

    ``shares`` gives the wanted
    proportion of sources in each sequence; sources that it leaves out share the rest by their size,
    and without it all take part by their size.  Returns one row for each piece: ``doc_id``,
    ``start``, ``length``, ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  A null or empty text is the closing id alone, a null source
    counts as an empty one, repeated rows are packed each; other columns are ignored.
    """
    rows = stage(spark, tokenise(documents, vocabulary), "packing-tokens")
    parts = stage(spark, rows.groupBy("source", "task").agg(F.sum("tokens").alias("tokens")), "packing-parts")
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    # Every named source and the largest others; the last queue takes all that are left.
    wanted = F.col("source").isin(list(shares or {}))
    most = max(MOST_QUEUES - 1, len(shares or {}))
    large = sources.orderBy(wanted.desc(), F.desc("tokens"), "source").limit(most).toPandas()
    total = parts.agg(F.sum("tokens")).first()[0] or 0
    sizes = np.array([*large["tokens"], total - large["tokens"].sum()], np.int64)
    mixture = Mixture(sizes, _targets([*large["source"], None], sizes, shares), length)

    queues = spark.createDataFrame([(s, i) for i, s in enumerate(large["source"])], "source string, queue int")
    own = Window.partitionBy("source")
    bases = (parts.join(F.broadcast(queues), "source", "left")
             .withColumn("base", F.sum("tokens").over(own.orderBy("task")) - F.col("tokens"))
             .withColumn("size", F.sum("tokens").over(own)).drop("tokens"))
    bases = bounded_broadcast(stage(spark, bases, "packing-bases"))

    def place(batches):
        for batch in batches:
            queue, start, skip = (batch.column(c).to_numpy().astype(np.int64) for c in ("queue", "start", "skip"))
            ids = batch.column("ids")
            pieces = cut(mixture, queue, start, pc.binary_length(ids).to_numpy().astype(np.int64) // 4)
            row = None
            data = []
            for i, begin, size in zip(pieces["row"], pieces["start"], pieces["length"]):
                if i != row:
                    row, text = i, ids[i].as_py()
                data.append(text[4 * begin:4 * (begin + size)])
            of = pa.array(pieces["row"])
            pieces["start"] += skip[pieces["row"]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), *(pa.array(pieces[c], pa.int64()) for c in ("start", "length")),
                 pa.array(data, pa.binary()), batch.column("tokens").take(of),
                 *(pa.array(pieces[c], pa.int64()) for c in ("sequence_id", "offset"))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    based = rows.join(bases, ["source", "task"]).withColumn("start", F.col("start") + F.col("base"))
    queued = based.filter("queue is not null").select(
        "doc_id", "queue", "start", "tokens", "ids", F.lit(0).alias("skip"))
    if sizes[-1]:
        shared = interleave(based.filter("queue is null"), int(sizes[-1])).withColumn("queue", F.lit(len(large)))
        queued = queued.unionByName(shared)
    return queued.mapInArrow(
        lambda batches: place(b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _targets(sources: list[str | None], sizes: np.ndarray, shares: dict[str, float] | None) -> np.ndarray:
    """The wanted shares, and for sources without one their part of what these leave."""
    given = np.array([(shares or {}).get(s, np.nan) for s in sources], float)
    free = np.isnan(given)
    left = max(1 - np.nansum(given), 0) if shares else 1.0
    given[free] = left * sizes[free] / max(sizes[free].sum(), 1)
    return np.maximum(given, 1e-9)
