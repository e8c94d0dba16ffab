"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and a path prefix and covers the host with all its
subdomains.  Hosts are written back to front (``www.example.org`` becomes
``org.example.www.``) and joined with the path, so that everything a rule covers
on one host level is one interval of the key order.  URLs and rules are sorted
together; the last rule that starts at or before a URL carries the stack of rules
nested around it, and the innermost one that still covers the URL wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.common import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host (with any port): from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path: from the host's end to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _host_levels(host: Column) -> Column:
    """The host and its parent domains, each written back to front."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))


def _nested_rules(rules: DataFrame) -> DataFrame:
    """For each rule its key and the stack of rules around it, innermost first."""
    labels = F.reverse(F.split("host", r"\."))
    rules = (rules.filter("host <> '' and path is not null and verdict is not null")
             .withColumn("level", F.concat(F.array_join(labels, "."), F.lit(".")))
             .groupBy("level", "path")
             .agg(F.max(F.struct(F.length(F.concat("host", "path")).alias("size"), "verdict",
                                 F.concat("host", "path").alias("rule"))).alias("own")))
    prefixes = rules.select("level", F.col("path").alias("inner"), F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("path"))
    return (prefixes.join(rules, ["level", "path"]).groupBy("level", "inner")
            .agg(F.reverse(F.array_sort(F.collect_list(F.struct(
                F.length("path").alias("depth"), "path", "own")))).alias("stack"))
            .select("level", F.col("inner").alias("path"), "stack"))


def apply_url_rules(spark: SparkSession, pages: DataFrame, rules: DataFrame,
                    default_verdict: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by ``rules`` (``host``, ``path``, ``verdict``).

    The longest fitting rule (host and path together) wins; of rules that repeat one
    host and path, ``block`` wins.  A URL without a fitting rule gets a null ``rule`` and
    ``default_verdict``; so does a null URL or one without ``://``, whose host and path
    are empty.  Rules with an empty or null host, or a null path or verdict, fit nothing.
    Repeated pages are each judged; other columns are ignored.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` and ``verdict``.
    """
    rules = _nested_rules(rules.select("host", "path", "verdict"))
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # One probe for each distinct URL and each of its host levels that has a rule at all.
    probes = (parsed.select("host", "path").distinct()
              .select("host", "path", F.explode(_host_levels(F.col("host"))).alias("level"))
              .join(rules.select("level").distinct(), "level", "left_semi"))
    stack = rules.schema["stack"].dataType
    events = (rules.select("level", "path", F.lit(None).cast("string").alias("host"), "stack")
              .unionByName(probes.select("level", "path", "host", F.lit(None).cast(stack).alias("stack"))))
    events = stage(spark, events.repartitionByRange("level", "path")
                   .withColumn("part", F.spark_partition_id()), "url-events")
    # The rule that is still open where a range of keys begins: one row per range.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    opened = (events.groupBy("part")
              .agg(F.max(F.when(F.col("stack").isNotNull(), F.struct("level", "path", "stack"))).alias("open"))
              .select("part", F.last("open", ignorenulls=True).over(before).alias("open")))
    # A rule sorts before the URLs that share its key.
    sweep = (Window.partitionBy("part").orderBy("level", "path", F.col("stack").isNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = F.when(F.col("stack").isNotNull(), F.struct("level", "path", "stack"))
    fitting = (events.withColumn("rule", F.last(own, ignorenulls=True).over(sweep))
               .filter("stack is null").drop("stack")
               .join(F.broadcast(opened), "part")
               .withColumn("rule", F.coalesce("rule", "open"))
               .filter(F.col("rule.level") == F.col("level"))
               .withColumn("best", F.get(F.filter(
                   "rule.stack", lambda r: F.startswith("path", r["path"])), F.lit(0))["own"])
               .groupBy("host", "path").agg(F.max("best").alias("best")).filter("best is not null"))
    return (parsed.join(fitting, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default_verdict)).alias("verdict")))
