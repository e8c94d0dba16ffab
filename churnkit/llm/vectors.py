"""Near-duplicate embeddings, found with spherical-cap filters.

The directions of a filter are all sums of one code word from each half of the rotated
space, so a few code words make many directions and a vector's best ones are read off
two short lists.  A vector joins every direction on which its projection reaches a
set share of its own best one; vectors with a small angle between them share such a
direction almost surely.  Rows that meet on a direction are compared exactly, in blocks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import connected_components, stage, star_links
from churnkit.operators.lookups import bounded_broadcast

ROTATIONS = 2               # independent codes; each finds what the other may miss
CAP_SHARE = 0.85            # share of the best projection that a direction must reach
ROWS_PER_CAP = 500          # the code grows with the table to keep about so many rows on a direction
LEAST_WORDS = 24
BLOCK_ROWS = 2000           # rows compared at once; fuller directions are split into pairs of blocks
CAPS_PER_GROUP = 16         # directions of one block that share a call


@lru_cache(maxsize=8)
def _codes(size: int, words: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each rotation: an orthogonal matrix and the unit code words of both halves."""
    rng = np.random.default_rng(size)

    def unit(width: int) -> np.ndarray:
        x = rng.normal(size=(words, width))
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)

    return [(np.linalg.qr(rng.normal(size=(size, size)))[0], unit(size // 2), unit(size - size // 2))
            for _ in range(ROTATIONS)]


def decode_caps(vectors: np.ndarray, words: int) -> list[np.ndarray]:
    """Numbers of the directions that each unit vector (row) joins, in ascending order."""
    found = []
    half = vectors.shape[1] // 2
    for turn, (rotation, first, second) in enumerate(_codes(vectors.shape[1], words)):
        x = vectors @ rotation
        sums = (x[:, :half] @ first.T)[:, :, None] + (x[:, half:] @ second.T)[:, None, :]
        sums = sums.reshape(len(x), -1)
        row, cap = np.nonzero(sums >= CAP_SHARE * sums.max(1, keepdims=True))
        found.append((row, cap + turn * words * words))
    row, cap = (np.concatenate(parts) for parts in zip(*found))
    order = np.lexsort((cap, row))
    return np.split(cap[order], np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])


def _unit(data: pd.Series) -> np.ndarray:
    x = np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _decoded(embeddings: DataFrame, words: int) -> DataFrame:
    """Usable vectors as bytes with the directions they join; others join none."""

    def decode(batches):
        for batch in batches:
            vectors = [np.array([np.nan if x is None else x for x in v], np.float64) if v is not None
                       else np.zeros(0) for v in batch["embedding"]]
            # Scaled by the largest component, so that squares neither overflow nor vanish.
            peak = np.array([np.abs(v).max(initial=0.0) for v in vectors])
            good = np.isfinite(peak) & (peak > 0) & batch["label"].notna().to_numpy()
            size = np.array([len(v) for v in vectors])
            caps = np.full(len(batch), None, object)
            data = np.full(len(batch), None, object)
            for width in np.unique(size[good]):
                rows = np.flatnonzero(good & (size == width))
                x = np.stack([vectors[i] / peak[i] for i in rows])
                caps[rows] = pd.Series(decode_caps(x / np.linalg.norm(x, axis=1, keepdims=True), words)).to_numpy()
                data[rows] = [v.tobytes() for v in x]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "size": size,
                                "data": data, "caps": caps})

    # Few rows at a time: each one is compared with every direction.
    return (embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                              F.col("embedding").cast("array<double>"))
            .mapInPandas(lambda batches: decode(b.iloc[i:i + 1000] for b in batches for i in range(0, len(b), 1000)),
                         "vec_id long, label string, size int, data binary, caps array<int>"))


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Exact cosines among the rows that met on one direction.

    Rows of one block are compared with each other, those of two blocks across.  A pair
    counts only on the first direction it shares.
    """
    ids, vectors, cap = rows["vec_id"].to_numpy(), _unit(rows["data"]), rows["cap"].iat[0]
    earlier = [c[c < cap] for c in rows["caps"]]
    numbers, column = np.unique(np.concatenate(earlier), return_inverse=True)
    joined = np.zeros((len(ids), len(numbers)), np.float32)
    joined[np.repeat(np.arange(len(ids)), [len(c) for c in earlier]), column] = 1
    low, high = rows["low"].iat[0], rows["high"].iat[0]
    left, right = (np.flatnonzero(rows["block"].to_numpy() == block) for block in (low, high))
    links, a, b = np.zeros(len(ids), np.int64), [ids[:0]], [ids[:0]]
    for begin in range(0, len(left), 500):
        some = left[begin:begin + 500]
        near = vectors[some] @ vectors[right].T >= threshold
        near &= ids[some][:, None] != ids[right][None]
        i, j = np.nonzero(near)
        if len(i):
            first = near & (joined[some] @ joined[right].T == 0)
            links[some] += first.sum(1)
            if low != high:
                links[right] += first.sum(0)
            x, y = star_links(ids[some[i]], ids[right[j]])
            a.append(x)
            b.append(y)
    x, y = star_links(np.concatenate(a), np.concatenate(b))
    linked = links > 0
    return pd.DataFrame({"a": np.concatenate([ids[linked], x]), "b": np.concatenate([ids[linked], y]),
                         "links": np.concatenate([links[linked], np.zeros(len(x), np.int64)])})


def near_duplicate_vectors(spark: SparkSession, embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link ``embeddings`` (``vec_id``, ``embedding``, ``label``) of one label by cosine >= ``threshold``.

    Returns one row for each input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept``.  Vectors that are null,
    zero, or hold null or non-finite components, and those without a label, link with
    nothing; nor do vectors of different lengths.  Rows that repeat an id are one vector
    whose links add up.  Other columns are ignored.
    """
    words = max(LEAST_WORDS, int((embeddings.count() / ROWS_PER_CAP) ** 0.5))
    rows = stage(spark, _decoded(embeddings, words), "vector-caps")
    key = ["label", "size", "cap"]
    # Only directions with more than one block of rows, so at most rows x caps / BLOCK_ROWS.
    full = (rows.select("label", "size", F.explode("caps").alias("cap")).groupBy(*key).count()
            .filter(F.col("count") > BLOCK_ROWS)
            .select(*key, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    full = bounded_broadcast(stage(spark, full, "vector-full-caps"))
    blocks = F.coalesce("blocks", F.lit(1))
    met = (rows.select("vec_id", "label", "size", "data", "caps", F.explode("caps").alias("cap"))
           .join(full, key, "left")
           .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"),
                         "group": F.when(blocks > 1, -F.col("cap") - 1).otherwise(F.floor(F.col("cap") / CAPS_PER_GROUP))})
           .drop("blocks"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_compare(rows, threshold) for _, rows in group.groupby("cap")])

    links = stage(spark, met.groupBy("label", "size", "group", "low", "high").applyInPandas(
        compare, "a long, b long, links long"), "vector-links")
    numbers = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    components = connected_components(spark, links.select("a", "b")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(numbers, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))
