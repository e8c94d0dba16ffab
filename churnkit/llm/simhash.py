"""SimHash fingerprints and their near-duplicates, searched in Gray-code order.

Sorted by Gray rank, neighbouring fingerprints differ in few bits.  Blocks of
neighbours share a masked bit pattern, which becomes their parent node, and so on
upwards.  A search walks down from the top and adds the bits in which the query
differs from each node's own pattern; once they exceed the radius, the whole block
is out.  The same index, built over the roots of all key ranges, tells which ranges a
fingerprint has to visit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import connected_components, stage, star_links

HASH_SEED = 42
RANGE_ROWS = 50_000         # fingerprints in one key range, the unit of a task
FANOUT = 8                  # children of an index node
QUERY_BLOCK = 2048          # queries that walk down an index together
BITS_BLOCK = 1 << 16        # hashes whose bits are counted together


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of UTF-8 ``text`` over lower-cased shingles of ``shingle`` words.

    A bit is set when it is set in over half of the shingles' hashes, repeats included.
    A text with fewer words has one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()        # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = max(len(words) - shingle, 0)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in zip(
        starts[:last + 1].tolist(), ends[-(last + 1):].tolist())), np.uint64, last + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BITS_BLOCK):
        bits = np.unpackbits(hashes[i:i + BITS_BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each unsigned fingerprint in the Gray-code order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over masked bit patterns that are sorted by Gray rank."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray):
        self.levels = [(patterns & masks, masks)]
        while len(self.levels[-1][0]) > FANOUT:
            below, fixed = self.levels[-1]
            at = np.arange(0, len(below), FANOUT)
            every, some = np.bitwise_and.reduceat(below, at), np.bitwise_or.reduceat(below, at)
            common = np.bitwise_and.reduceat(fixed, at) & ~(every ^ some)
            self.levels.append((every & common, common))

    def search(self, queries: np.ndarray, radius: int):
        """Yield (query positions, leaf positions) of all leaves within ``radius`` bits."""
        for begin in range(0, len(queries), QUERY_BLOCK):
            block = queries[begin:begin + QUERY_BLOCK]
            top = len(self.levels[-1][0])
            query, node = np.repeat(np.arange(len(block)), top), np.tile(np.arange(top), len(block))
            differ, known = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64)
            for depth in range(len(self.levels) - 1, -1, -1):
                patterns, masks = self.levels[depth]
                # Only bits that no upper node has compared yet.
                differ = differ + np.bitwise_count((block[query] ^ patterns[node]) & masks[node] & ~known)
                near = np.flatnonzero(differ <= radius)
                query, node, differ = query[near], node[near], differ[near]
                if depth:
                    known = np.repeat(masks[node], FANOUT)
                    query, differ = np.repeat(query, FANOUT), np.repeat(differ, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    there = node < len(self.levels[depth - 1][0])
                    query, node, differ, known = query[there], node[there], differ[there], known[there]
            yield query + begin, node


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``print`` (the fingerprint as a signed long) and ``rank`` (its Gray order) of every row."""

    def compute(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            rank = gray_rank(prints) ^ np.uint64(1 << 63)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64)), pa.array(rank.view(np.int64))],
                ["doc_id", "print", "rank"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute, "doc_id long, print long, rank long")


def link_prints(spark: SparkSession, prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``prints`` within ``radius`` bits."""
    ranges = prints.count() // RANGE_ROWS + 1
    prints = stage(spark, prints.select("print", "rank").repartitionByRange(ranges, "rank")
                   .withColumn("range", F.spark_partition_id()), "simhash-ranges")
    # One root pattern for each range of RANGE_ROWS fingerprints.
    roots = (prints.groupBy("range").agg(F.min("rank").alias("rank"), F.bit_and("print").alias("every"),
                                         F.bit_or("print").alias("some")).orderBy("rank").toPandas())
    every, some = (roots[c].to_numpy(np.int64).view(np.uint64) for c in ("every", "some"))
    numbers = roots["range"].to_numpy()

    def route(batches):
        upper = GrayIndex(every, ~(every ^ some))
        order = np.empty(numbers.max() + 1, np.int64) if len(numbers) else numbers
        order[numbers] = np.arange(len(numbers))
        for batch in batches:
            own = order[batch["range"].to_numpy()]
            values = batch["print"].to_numpy()
            for query, root in upper.search(values.view(np.uint64), radius):
                # Of two ranges, the fingerprints of the earlier one visit the later.
                to = root >= own[query]
                query, root = query[to], root[to]
                yield pd.DataFrame({"range": numbers[root], "print": values[query], "home": root == own[query]})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = np.ascontiguousarray(group["print"].to_numpy()).view(np.uint64)
        home = values[group["home"].to_numpy()]
        home = home[np.argsort(gray_rank(home))]
        index = GrayIndex(home, np.full(len(home), ~np.uint64(0)))
        links = [np.zeros((2, 0), np.int64)]
        for query, leaf in index.search(values, radius):
            pair = np.stack([values[query], home[leaf]]).view(np.int64)
            links.append(np.stack(star_links(*pair[:, pair[0] != pair[1]])))
        a, b = star_links(*np.concatenate(links, axis=1))
        return pd.DataFrame({"a": a, "b": b})

    return (prints.mapInPandas(route, "range int, print long, home boolean")
            .groupBy("range").applyInPandas(link, "a long, b long"))


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) whose fingerprints differ in at most ``radius`` bits.

    Returns one row for each input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over such links, its own included.  Null,
    empty and blank texts have fingerprint zero and are linked like any other; rows that
    repeat an id are linked through it only if their texts are; a null id is never a
    component's id unless the component has no other.  Other columns are ignored.
    """
    rows = stage(spark, fingerprints(documents, shingle), "simhash-rows")
    prints = stage(spark, rows.groupBy("print", "rank").agg(F.min("doc_id").alias("first")), "simhash-prints")
    components = connected_components(spark, link_prints(spark, prints, radius))
    prints = stage(spark, prints.join(components.withColumnRenamed("node", "print"), "print", "left")
                   .select("print", "first", F.coalesce("component", "print").alias("component")), "simhash-groups")
    smallest = prints.groupBy("component").agg(F.min("first").alias("component_id"))
    prints = prints.join(smallest, "component").select("print", "component_id")
    return rows.join(prints, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
