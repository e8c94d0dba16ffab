"""Column profiles and cohort comparisons.

Wide tables are profiled by unpivoting to ``(column_name, value)`` with
``inline`` and grouping by the column name: each column's moments are merged
after a map-side partial aggregate, and the long form is never stored.  Exact
quantiles come from narrowed brackets (:func:`churnkit.operators.ordering.exact_quantiles`),
so no task holds or sorts a column; the approximate profile uses
``percentile_approx`` with bounded memory instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.expressions import numeric_columns, sum_or_zero
from churnkit.operators.lookups import attach_label, bounded_broadcast
from churnkit.operators.ordering import exact_quantiles
from churnkit.sources.storage import save_table, scratch_location
from churnkit.sources.tables import APP_MEASURES, ID, LABEL

QUARTILES = [0.25, 0.5, 0.75]


def unpivot(df: DataFrame, columns: list[str], keep: list[str] | None = None,
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form ``(keep..., name, value)`` of the given columns, as doubles."""
    keep = keep or []
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])))


def _moments(value: str) -> list[Column]:
    v = F.col(value)
    return [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max")]


def describe(df: DataFrame, columns: list[str], groups: list[str] | None = None,
             exact: bool = True, accuracy: int = 10000, name: str = "column_name") -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max per column.

    Moments are one partial+final aggregate.  Exact quartiles come from
    :func:`exact_quantiles` in two further passes; ``exact=False`` uses ``percentile_approx`` in the same aggregate.
    """
    groups = groups or []
    keys = [*groups, name]
    long = unpivot(df, columns, groups, name=name)
    if not exact:
        q = F.percentile_approx("value", F.array(*[F.lit(p) for p in QUARTILES]), accuracy)
        stats = long.groupBy(*keys).agg(*_moments("value"), q.alias("_q"))
        quartiles = [F.col("_q")[i].cast("double").alias(a) for i, a in enumerate(("q25", "median", "q75"))]
    else:
        stats = long.groupBy(*keys).agg(*_moments("value"))
        q = exact_quantiles(long, keys, "value", QUARTILES).groupBy(*keys).agg(
            *[F.max(F.when(F.col("_p") == p, F.col("_q"))).alias(a)
              for p, a in zip(QUARTILES, ("q25", "median", "q75"))])
        stats = stats.join(q, keys, "left")
        quartiles = [F.col(a) for a in ("q25", "median", "q75")]
    return stats.select(*[F.col(k) for k in keys], F.col("count").cast("bigint").alias("count"),
                        "mean", "std", "min", *quartiles, "max")


def describe_columns(subscribers: DataFrame, column_notes: DataFrame, exact: bool = True) -> DataFrame:
    """Profile every numeric column (except the id) with its dictionary description."""
    stats = describe(subscribers, numeric_columns(subscribers, (ID,)), exact=exact)
    notes = bounded_broadcast(column_notes.select(F.col("feature_name").alias("column_name"),
                                                  F.col("feature_description").alias("description")))
    return stats.join(notes, "column_name", "left")


def missing_rates(df: DataFrame) -> DataFrame:
    """Percentage of nulls in every column, from one aggregate pass."""
    stats = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in df.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) * 100.0).alias("missing_pct"))
                     for c in df.columns])
    return stats.select(F.inline(rows))


def labelled_facts(facts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Fact rows with their subscriber's label, orphans and null labels removed."""
    return attach_label(facts, subscribers).filter(F.col(LABEL).isNotNull())


def labelled_counts(facts: DataFrame, subscribers: DataFrame, keys: list[str]) -> DataFrame:
    """Fact rows counted per (subscriber, keys...) with the label joined after
    counting: the join sees one row per pair instead of one per fact row."""
    counts = facts.groupBy(ID, *keys).agg(F.count("*").alias("rows"))
    return attach_label(counts, subscribers).filter(F.col(LABEL).isNotNull())


def class_balance(facts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Rows and fraction of labelled fact rows per label value."""
    counts = labelled_counts(facts, subscribers, []).groupBy(LABEL).agg(F.sum("rows").alias("rows"))
    # One row per label value, so a window over the whole result is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(LABEL, F.col("rows").cast("bigint").alias("rows"),
                         (F.col("rows") / total).alias("fraction"))


def describe_by_class(labelled: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """The column profile of each measure within each class."""
    measures = measures or APP_MEASURES
    spark = labelled.sparkSession
    # Labels meet the fact rows once, not in every pass.
    labelled = save_table(spark, labelled.select(LABEL, *measures), scratch_location(spark, "profile"))
    return describe(labelled, measures, groups=[LABEL], name="measure")


def entity_item_counts(facts: DataFrame, subscribers: DataFrame, item: str = "Application") -> DataFrame:
    """Rows per (subscriber, item), with the subscriber's label joined after counting."""
    counts = facts.filter(F.col(item).isNotNull()).groupBy(ID, item).agg(F.count("*").alias("rows"))
    return attach_label(counts, subscribers).select(ID, item, "rows", LABEL)


def box_stats(values: DataFrame, groups: list[str], measures: list[str]) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts per group and measure.

    Two passes: quartiles per (group, measure), then those few rows are
    broadcast back for one conditional aggregate of whiskers and outliers.
    """
    spark = values.sparkSession
    values = save_table(spark, values.select(*groups, *measures), scratch_location(spark, "profile"))
    long = unpivot(values, measures, groups, "measure").filter(F.col("value").isNotNull())
    keys = [*groups, "measure"]
    counts = long.groupBy(*keys).agg(F.count("*").alias("n"))
    q = exact_quantiles(long, keys, "value", QUARTILES).groupBy(*keys).agg(
        *[F.max(F.when(F.col("_p") == p, F.col("_q"))).alias(a) for p, a in zip(QUARTILES, ("q1", "median", "q3"))])
    quart = counts.join(q, keys, "inner")
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = long.join(F.broadcast(quart), keys, "inner")
    # The lower whisker is the smallest value at or above the lower fence, so a
    # value is below the whisker exactly when it is below the fence (same above).
    fences = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("outliers"))
    return (quart.join(fences, keys, "inner")
            .select(*keys, F.col("n").cast("bigint"), "q1", "median", "q3", "iqr", "lower_whisker",
                    "upper_whisker", F.col("outliers").cast("bigint")))


def positive_dominant_items(facts: DataFrame, subscribers: DataFrame, item: str = "Application") -> DataFrame:
    """Items with strictly more labelled rows from the positive class than the negative one."""
    pairs = labelled_counts(facts.filter(F.col(item).isNotNull()), subscribers, [item])
    counts = pairs.groupBy(item).agg(
        F.coalesce(F.sum(F.when(F.col(LABEL) == 0, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_0"),
        F.coalesce(F.sum(F.when(F.col(LABEL) == 1, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_1"))
    return counts.filter(F.col("rows_1") > F.col("rows_0"))


def totals_per_subscriber(facts: DataFrame, measures: list[str]) -> DataFrame:
    return facts.groupBy(ID).agg(*[sum_or_zero(F.col(m)).alias(m) for m in measures])


def column_dictionary(column_notes: DataFrame, table_columns: list[str]) -> DataFrame:
    """Each described name with its description and whether it is a column of the table.

    The table's column names are schema-sized; they are joined as a small
    broadcast table, compared exactly and case-sensitively.
    """
    spark = column_notes.sparkSession
    names = spark.createDataFrame([(c,) for c in table_columns], "feature_name string").withColumn("_col", F.lit(True))
    notes = column_notes.groupBy("feature_name").agg(F.first("feature_description").alias("description"))
    return (notes.join(F.broadcast(names), "feature_name", "left")
            .select("feature_name", "description", F.coalesce(F.col("_col"), F.lit(False)).alias("is_column")))


def _describe_sql(source: str, columns: list[str], groups: list[str], name: str) -> str:
    gsel = "".join(f"{g}, " for g in groups)
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT {gsel}'{c}' AS {name}, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS median, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM {source}"
            + (f" GROUP BY {', '.join(groups)}" if groups else ""))
    return "\nUNION ALL ".join(parts)


DESCRIBE_BY_CLASS_SQL = _describe_sql(
    "(SELECT a.*, s.target FROM app_usage a JOIN subscribers s USING (abon_id) WHERE s.target IS NOT NULL)",
    APP_MEASURES, ["target"], "measure")


def _long_subscribers(exclude: str, cast: str) -> str:
    return (f"(SELECT * FROM (SELECT COLUMNS(* EXCLUDE ({exclude}))::{cast} FROM subscribers) "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))")


def _stats_sql(source: str, value: str = "value", name: str = "column_name") -> str:
    return (f"SELECT {name}, count({value}) AS count, avg({value}) AS mean, stddev_samp({value}) AS std, "
            f"min({value}) AS min, quantile_cont({value}, 0.25) AS q25, quantile_cont({value}, 0.5) AS median, "
            f"quantile_cont({value}, 0.75) AS q75, max({value}) AS max FROM {source} GROUP BY {name}")


DESCRIBE_COLUMNS_SQL = f"""
WITH stats AS ({_stats_sql(_long_subscribers('abon_id, split', 'DOUBLE'))})
SELECT stats.*, n.feature_description AS description
FROM stats LEFT JOIN column_notes n ON n.feature_name = stats.column_name"""

MISSING_RATES_SQL = """
SELECT column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS missing_pct
FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM subscribers)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
GROUP BY column_name"""

CLASS_BALANCE_SQL = """
WITH l AS (SELECT s.target FROM app_usage a JOIN subscribers s USING (abon_id) WHERE s.target IS NOT NULL)
SELECT target, count(*) AS rows, count(*) / sum(count(*)) OVER () AS fraction FROM l GROUP BY target"""

ENTITY_ITEM_COUNTS_SQL = """
WITH c AS (SELECT abon_id, Application, count(*) AS rows FROM app_usage
           WHERE Application IS NOT NULL GROUP BY abon_id, Application)
SELECT c.abon_id, c.Application, c.rows, s.target FROM c LEFT JOIN subscribers s USING (abon_id)"""

POSITIVE_DOMINANT_ITEMS_SQL = """
WITH l AS (SELECT a.Application, s.target FROM app_usage a JOIN subscribers s USING (abon_id)
           WHERE s.target IS NOT NULL AND a.Application IS NOT NULL),
c AS (SELECT Application, count(*) FILTER (WHERE target = 0) AS rows_0,
             count(*) FILTER (WHERE target = 1) AS rows_1 FROM l GROUP BY Application)
SELECT * FROM c WHERE rows_1 > rows_0"""

BOX_STATS_BY_CLASS_SQL = f"""
WITH totals AS (
  SELECT abon_id, {', '.join(f'coalesce(sum(CAST({m} AS DOUBLE)), 0) AS {m}' for m in APP_MEASURES)}
  FROM app_usage GROUP BY abon_id),
labelled AS (SELECT t.*, s.target FROM totals t JOIN subscribers s USING (abon_id) WHERE s.target IS NOT NULL),
vals AS ({' UNION ALL '.join(f"SELECT target, '{m}' AS measure, {m} AS v FROM labelled" for m in APP_MEASURES)}),
q AS (SELECT target, measure, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY target, measure),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(v) FROM vals x WHERE x.target = q.target AND x.measure = q.measure
                AND x.v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(v) FROM vals x WHERE x.target = q.target AND x.measure = q.measure
                AND x.v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q)
SELECT target, measure, n, q1, median, q3, iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM vals x WHERE x.target = w.target AND x.measure = w.measure
          AND (x.v < lower_whisker OR x.v > upper_whisker)) AS outliers
FROM w"""

COLUMN_DICTIONARY_SQL = """
SELECT n.feature_name, n.feature_description AS description, c.column_name IS NOT NULL AS is_column
FROM column_notes n
LEFT JOIN (SELECT column_name FROM information_schema.columns WHERE table_name = 'subscribers') c
  ON c.column_name = n.feature_name"""
