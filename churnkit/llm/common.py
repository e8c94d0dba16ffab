"""Helpers shared by the corpus operators: tables, staging and graph components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from churnkit.llm.tokens import text_slices
from churnkit.operators.lookups import bounded_broadcast
from churnkit.sources.storage import scratch_location


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back: later steps
    and retries after a lost executor start from storage."""
    path = scratch_location(spark, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (``a`` long, ``b`` long).

    Every node points at its smallest neighbour, pointers are doubled until they
    reach a root, and the edges are contracted to those roots; the rounds end when
    no edge joins two roots.  Nodes without an edge do not appear.  Returns
    ``node`` and ``component``.
    """
    edges = stage(spark, edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        roots = stage(spark, both.groupBy(F.col("a").alias("node"))
                      .agg(F.least("node", F.min("b")).alias("component")), "roots")
        while True:
            up = roots.select(F.col("node").alias("component"), F.col("component").alias("above"))
            jumped = stage(spark, roots.join(up, "component").select(
                "node", F.col("above").alias("component"), (F.col("above") < F.col("component")).alias("moved")),
                "roots")
            roots = jumped.drop("moved")
            if jumped.filter("moved").isEmpty():
                break
        if labels is None:
            labels = roots
        else:
            higher = roots.select(F.col("node").alias("component"), F.col("component").alias("above"))
            labels = stage(spark, labels.join(higher, "component", "left").select(
                "node", F.coalesce("above", "component").alias("component")), "labels")
        edges = stage(spark, edges
                      .join(roots.select(F.col("node").alias("a"), F.col("component").alias("x")), "a")
                      .join(roots.select(F.col("node").alias("b"), F.col("component").alias("y")), "b")
                      .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                      .distinct(), "edges")
    return labels


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a``-``b`` found within one task, cut down to one link for each node.

    Every node is linked to the smallest node it reaches, which keeps the components
    and makes the output as long as the nodes, not as the pairs.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def map_texts(documents: DataFrame, compute: Callable[[list[str]], list], added: str,
              carry: list[str] | None = None) -> DataFrame:
    """``documents`` with the columns ``added`` (a schema) that ``compute`` derives from lists of texts.

    ``carry`` names the columns to keep, by default all; one that clashes with an added column
    gives way to it.  Null texts are passed as empty.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in documents.schema if (carry is None or f.name in carry) and f.name not in new.names]

    sent = ["text" if f.name == "text" else f"c{i}" for i, f in enumerate(kept)]    # the text goes out once

    def run(batches):
        for batch, texts in text_slices(batches):
            columns = [pa.array(v, to_arrow_type(f.dataType)) for v, f in zip(compute(texts), new)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in sent] + columns,
                                             [f.name for f in kept] + new.names)

    rows = documents.select(*(F.col(f"`{f.name}`").alias(c) for f, c in zip(kept, sent) if c != "text"), "text")
    return rows.mapInArrow(run, StructType(kept + new.fields))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``documents`` whose ``doc_id`` (null included) is among ``ids``; of repeated rows one stays."""
    other = unused_name(documents, "id")
    same = F.col("doc_id").eqNullSafe(F.col(other))
    chosen = bounded_broadcast(ids.select(F.col("doc_id").alias(other)).distinct())
    kept = documents.join(chosen, same, "left_semi")
    again = documents.groupBy("doc_id").agg(F.count("*").alias(other)).filter(F.col(other) > 1).select(
        F.col("doc_id").alias(other))
    if again.isEmpty():
        return kept
    return kept.join(again, same, "left_anti").union(
        kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
