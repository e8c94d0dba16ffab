"""Exact running totals and ranks without a single-partition window.

A window partitioned by class or split would put most of the table in one
task (one class holds about 94% of rows).  Instead rows are cut into ordered
buckets: totals per bucket form a small table whose offsets are computed with
a window over that small table and broadcast back, and the running total
inside a bucket is a window over that bucket only.  Bucket ids must be
monotone in the sort order; for hashed draws they come straight from the high
bits of the hash, for scores from approximate quantiles.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.lookups import bounded_broadcast
from churnkit.sources.storage import save_table, scratch_location

BUCKET = "_bucket"
HASH_BUCKET_BITS = 10


def seeded_hash(seed: int, purpose: str, *cols: str) -> Column:
    """A repeatable 64-bit draw per row, independent of partitioning and order."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), *[F.col(c) for c in cols])


def hash_bucket(hash_col: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Bucket id monotone in a signed 64-bit hash: its top ``bits`` bits."""
    return F.shiftright(hash_col, 64 - bits) + F.lit(1 << (bits - 1))


def quantile_bucket(df: DataFrame, col: str, buckets: int = 256, rel_error: float = 0.001,
                    own_bounds: bool = False) -> DataFrame:
    """Add a bucket id monotone in ``col`` from approximate quantile boundaries.

    Only the ``buckets - 1`` boundary values reach the driver.  With ``own_bounds``
    each of them gets a bucket for itself, so that a frequent value shares it with no other.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in df.approxQuantile(col, probs, rel_error) if b is not None))
    if own_bounds:
        bounds = sorted({x for b in bounds for x in (b, math.nextafter(b, math.inf))})
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        return df.withColumn(BUCKET, F.lit(0))
    bucketizer = Bucketizer(splits=splits, inputCol=col, outputCol=BUCKET, handleInvalid="keep")
    return bucketizer.transform(df).withColumn(BUCKET, F.col(BUCKET).cast("int"))


def running_totals(df: DataFrame, groups: list[str], order: list[Column], values: dict[str, Column],
                   bucket: Column | None = None, offsets_broadcast: bool = True) -> DataFrame:
    """Add ``<name>_before``: the sum of ``values[name]`` over rows of the same
    group strictly earlier in ``order`` (which must be a total order).

    ``bucket`` (default: the existing ``_bucket`` column) must be monotone in
    ``order`` within a group.
    """
    b = df if bucket is None else df.withColumn(BUCKET, bucket)
    b = b.select("*", *[expr.alias(f"_v_{name}") for name, expr in values.items()])
    totals = b.groupBy(*groups, BUCKET).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    prior = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, BUCKET, *[
        F.coalesce(F.sum(f"_t_{n}").over(prior), F.lit(0)).alias(f"_o_{n}") for n in values])
    if offsets_broadcast:
        offsets = F.broadcast(offsets)
    joined = b.join(offsets, [*groups, BUCKET], "inner")
    local = Window.partitionBy(*groups, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select("*", *[
        (F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(local), F.lit(0))).alias(f"{n}_before")
        for n in values])
    return out.drop(BUCKET, *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])


def hashed_rank(df: DataFrame, groups: list[str], key: str, seed: int, purpose: str,
                bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """Add ``_rank`` (0-based) within each group, in seeded-hash order of ``key``.

    The order depends only on the seed and the key, so the same rows get the
    same ranks however the table is partitioned or ordered.  The number of
    buckets is ``2 ** bits``; the offsets table is groups x buckets rows.
    """
    h = seeded_hash(seed, purpose, key)
    with_hash = df.withColumn("_h", h)
    ranked = running_totals(with_hash, groups, [F.col("_h"), F.col(key)], {"_rank": F.lit(1)},
                            bucket=hash_bucket(F.col("_h"), bits))
    return ranked.withColumnRenamed("_rank_before", "_rank").drop("_h")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles with linear interpolation (position p * (n - 1) from 0)
    of ``value`` per combination of ``keys``, as ``(keys..., _p, _q)``.

    A first pass sketches a narrow bracket around each position.  The second
    counts what lies between the brackets as a whole and what lies inside them
    value by value, so frequent values cost one row and nothing is sorted but
    the few distinct values inside.  With at most ``accuracy`` rows every value counts
    as inside.  The keys' nulls and null values are left out.
    """
    spark = df.sparkSession
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    # The sketch is off by at most 1 / accuracy of the rows, so a bracket of three times that holds the position.
    edges = [min(max(p + side * 3 / accuracy, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketch = rows.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.percentile_approx("_v", F.array(*map(F.lit, edges)), accuracy).alias("_edges"))
    # One row per combination of keys, written because two sketches of the same rows may differ.
    sketch = save_table(spark, sketch, scratch_location(spark, "quantiles"))
    placed = rows.join(bounded_broadcast(sketch), keys) if keys else rows.crossJoin(F.broadcast(sketch))
    brackets = [(F.col("_edges")[i], F.col("_edges")[i + 1]) for i in range(0, len(edges), 2)]
    inside = reduce(Column.__or__, [F.col("_v").between(low, high) for low, high in brackets], F.col("_n") <= accuracy)
    passed = sum(((high < F.col("_v")).cast("int") for _, high in brackets), F.lit(0))
    counts = placed.groupBy(*keys, "_n", F.when(F.col("_n") <= accuracy, 0).otherwise(passed).alias("_passed"),
                            F.when(inside, F.col("_v")).alias("_v")).agg(F.count("*").alias("_rows"))
    order = Window.partitionBy(*keys).orderBy("_passed", F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(order), F.lit(0)))

    def ranked_at(place: Column) -> Column:
        here = (F.col("_before") <= place) & (place < F.col("_before") + F.col("_rows"))
        return F.max(F.when(here, F.col("_v")))

    found = []
    for p in probs:
        place = F.lit(float(p)) * (F.col("_n") - 1)
        found += [ranked_at(F.floor(place)), ranked_at(F.ceil(place)), F.max(place - F.floor(place))]
    ends = ranked.groupBy(*keys).agg(*(c.alias(f"_{i}") for i, c in enumerate(found)))
    return ends.select(*keys, F.inline(F.array(*(
        F.struct(F.lit(float(p)).alias("_p"),
                 (F.col(f"_{3 * i}") + F.col(f"_{3 * i + 2}") * (F.col(f"_{3 * i + 1}") - F.col(f"_{3 * i}"))).alias("_q"))
        for i, p in enumerate(probs)))))
