"""Cleaning the wide subscriber table.

Every operator is one projection or filter over the table, plus at most one
aggregate whose result is schema-sized (a statistic per column) or
group-sized (a median per device brand, eleven brands).  Nothing fact-sized
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.expressions import numeric_columns
from churnkit.operators.lookups import bounded_broadcast
from churnkit.operators.ordering import exact_quantiles
from churnkit.sources.storage import save_table, scratch_location
from churnkit.sources.tables import ID, LABEL

# Subscriber columns known to be wholly blank in every extract.
BLANK_COLUMNS = [
    "device_has_gprs", "bs_of_succ_m1", "bs_drop_call_rate", "bs_succ_rate", "bs_drop_rate",
    "bs_of_recall_m1", "bs_of_attemps_all_m1", "bs_of_unsucc_low_balance_m1", "bs_recall_rate",
    "bs_of_unsucc_attemp_equip_m1", "bs_of_succ_but_drop_m1",
]

FRAUD_FLAG = "MV_FRAUD_BLOCK"

# Device-brand one-hot group: the named brands in column order, then the residual flags.
BRAND_PREFIX = "device_brand_"
NAMED_BRANDS = ["samsung", "nokia", "lenovo", "apple", "huawei", "lg", "xiaomi", "meizu",
                "prestigio", "sony"]
BRAND_OTHER = "device_brand_other"
BRAND_NAN = "device_brand_nan"

# Device measures filled with the median of the subscriber's brand.
DEVICE_MEASURES = ["device_price", "imei_mean_price", "imei_max_price", "device_height_mm"]


def drop_blank_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove the wholly blank columns; every row and other column stays, in order."""
    return df.drop(*(columns if columns is not None else BLANK_COLUMNS))


def drop_flagged_rows(df: DataFrame, flag: str = FRAUD_FLAG, value: float = 1.0) -> DataFrame:
    """Remove rows whose flag equals ``value`` (null flags stay), then the flag column."""
    return df.filter(~F.col(flag).eqNullSafe(F.lit(value))).drop(flag)


def _is_set(col: str) -> Column:
    return F.coalesce(F.col(col) != 0, F.lit(False))


def onehot_residual(df: DataFrame, named: list[str] | None = None, other: str = BRAND_OTHER,
                    missing: str = BRAND_NAN) -> DataFrame:
    """Complete a one-hot group.

    ``other`` becomes 1.0 when no named flag is set (a flag is set when it is
    non-null and non-zero) and 0.0 otherwise; ``missing`` is 1.0 only when
    neither a named flag nor ``other`` is set, which the line before rules
    out, so it is always 0.0.  Nulls in the named flags become 0.0.
    """
    named = named if named is not None else [BRAND_PREFIX + b for b in NAMED_BRANDS]
    any_named = F.lit(False)
    for col in named:
        any_named = any_named | _is_set(col)
    # The test is computed once in its own projection and then referenced.
    flagged = df.withColumn("_any_named", any_named)
    other_value = F.when(F.col("_any_named"), F.lit(0.0)).otherwise(F.lit(1.0))
    missing_value = F.when(~F.col("_any_named") & ~(other_value != 0), F.lit(1.0)).otherwise(F.lit(0.0))
    cols: list[Column] = []
    for name in df.columns:
        if name in named:
            cols.append(F.coalesce(F.col(name), F.lit(0.0)).alias(name))
        elif name == other:
            cols.append(other_value.alias(other))
            cols.append(missing_value.alias(missing))
        elif name != missing:
            cols.append(F.col(name))
    if other not in df.columns:
        cols += [other_value.alias(other), missing_value.alias(missing)]
    return flagged.select(*cols)


def decoded_brand(candidates: list[str] | None = None, prefix: str = BRAND_PREFIX) -> Column:
    """Name of the largest flag, prefix removed; the earliest column wins ties."""
    candidates = candidates if candidates is not None else [BRAND_PREFIX + b for b in NAMED_BRANDS] + [BRAND_OTHER]
    values = F.array(*[F.col(c).cast("double") for c in candidates])
    names = F.array(*[F.lit(c[len(prefix):] if c.startswith(prefix) else c) for c in candidates])
    first_largest = F.array_position(values, F.array_max(values))
    return F.element_at(names, first_largest.cast("int"))


def onehot_decode(df: DataFrame, out: str = "device_brand", candidates: list[str] | None = None) -> DataFrame:
    """Append the decoded brand of an already completed one-hot group."""
    return df.withColumn(out, decoded_brand(candidates))


def impute_group_median(df: DataFrame, columns: list[str] | None = None, group: str = "device_brand",
                        medians: DataFrame | None = None, exact: bool = True) -> DataFrame:
    """Fill nulls with the median of the row's group, computed over ``df`` itself.

    ``exact`` uses the interpolated median (1, 2, 3, 10 gives 2.5); set it to
    False for ``percentile_approx`` with bounded memory on very large groups.
    A precomputed ``medians`` table (group plus one column per measure) may be
    given instead, e.g. to apply training medians elsewhere.  A group with no
    value keeps its nulls.
    """
    columns = columns if columns is not None else DEVICE_MEASURES
    if medians is None and exact:
        long = df.select(group, F.inline(F.array(*[
            F.struct(F.lit(c).alias("_measure"), F.col(c).cast("double").alias("_value")) for c in columns])))
        q = exact_quantiles(long, [group, "_measure"], "_value", [0.5])
        medians = q.groupBy(group).agg(*[F.max(F.when(F.col("_measure") == c, F.col("_q"))).alias(f"_median_{c}")
                                         for c in columns])
        # A row per group, written so that the size check before the join does not compute it again.
        medians = save_table(df.sparkSession, medians, scratch_location(df.sparkSession, "medians"))
    elif medians is None:
        medians = df.groupBy(group).agg(*[F.percentile_approx(c, 0.5, 10000).cast("double").alias(f"_median_{c}")
                                          for c in columns])
    else:
        medians = medians.select(group, *[F.col(c).alias(f"_median_{c}") for c in columns])
    joined = df.join(bounded_broadcast(medians), group, "left")
    return joined.select(*[
        F.coalesce(F.col(name), F.col(f"_median_{name}")).alias(name) if name in columns else F.col(name)
        for name in df.columns])


def missing_fractions(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Percentage of nulls per column from one aggregate pass (schema-sized result)."""
    row = df.agg(*[(F.avg(F.col(c).isNull().cast("double")) * 100).alias(c) for c in columns]).first()
    return {c: (row[c] or 0.0) for c in columns}


def fill_numeric_zero(df: DataFrame, threshold: float = 0.0, exclude: tuple[str, ...] = (ID, LABEL)) -> DataFrame:
    """Zero-fill numeric columns whose missing percentage exceeds ``threshold``.

    With the default threshold 0 every column with a null qualifies, and
    filling a column without nulls changes nothing, so no statistics pass is
    needed; a positive threshold takes one aggregate pass.
    """
    candidates = numeric_columns(df, exclude)
    if threshold > 0:
        rates = missing_fractions(df, candidates)
        candidates = [c for c in candidates if rates[c] > threshold]
    return df.fillna(0.0, subset=candidates) if candidates else df


def downcast_plan(df: DataFrame, exclude: tuple[str, ...] = (ID,)) -> DataFrame:
    """Per numeric column: observed min and max and the narrowest type holding them.

    One aggregate pass; the single result row is turned into one row per
    column by Spark (``inline``), not on the driver.  Bounds are strict, so a
    maximum of 127 gives smallint.  Floating columns stay as they are; a
    column with no value keeps its type.
    """
    fields = [f for f in df.schema.fields
              if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    stats = df.agg(*[e for f in fields for e in (
        F.min(F.col(f.name)).cast("double").alias(f"min_{f.name}"),
        F.max(F.col(f.name)).cast("double").alias(f"max_{f.name}"))])
    rows = F.array(*[F.struct(
        F.lit(f.name).alias("column_name"),
        F.col(f"min_{f.name}").alias("min_value"),
        F.col(f"max_{f.name}").alias("max_value"),
        F.lit(isinstance(f.dataType, T.IntegralType)).alias("integral"),
        F.lit(f.dataType.simpleString()).alias("old_type")) for f in fields])
    lo, hi = F.col("min_value"), F.col("max_value")
    narrow = (F.when(lo.isNull(), F.col("old_type"))
              .when((lo > -128) & (hi < 127), F.lit("tinyint"))
              .when((lo > -32768) & (hi < 32767), F.lit("smallint"))
              .when((lo > -2147483648) & (hi < 2147483647), F.lit("int"))
              .otherwise(F.lit("bigint")))
    return (stats.select(F.inline(rows))
            .select("column_name", "min_value", "max_value",
                    F.when(F.col("integral"), narrow).otherwise(F.col("old_type")).alias("new_type")))


def downcast_numeric(df: DataFrame, exclude: tuple[str, ...] = (ID,)) -> DataFrame:
    """Cast each integer column to the narrowest type its observed range fits."""
    types = {r["column_name"]: r["new_type"] for r in downcast_plan(df, exclude).collect()}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def binary_column_report(df: DataFrame, exclude: tuple[str, ...] = (ID,)) -> DataFrame:
    """Per numeric column: distinct non-null values, whether any is null, and
    whether the values are exactly {0, 1} with nothing missing.

    The table is unpivoted and de-duplicated per (column, value) with a
    map-side partial aggregate, so only distinct values are shuffled.
    """
    cols = numeric_columns(df, exclude)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    null_rows = nulls.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(c) > 0).alias("has_null")) for c in cols])))
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])))
    distinct = (long.filter(F.col("value").isNotNull())
                .groupBy("column_name", "value").count()
                .groupBy("column_name")
                .agg(F.count("*").alias("distinct_count"),
                     F.min("value").alias("_lo"), F.max("value").alias("_hi")))
    report = null_rows.join(distinct, "column_name", "left")
    is_binary = (~F.col("has_null") & (F.coalesce(F.col("distinct_count"), F.lit(0)) == 2)
                 & (F.col("_lo") == 0) & (F.col("_hi") == 1))
    return report.select("column_name",
                         F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
                         "has_null", F.coalesce(is_binary, F.lit(False)).alias("is_binary"))


def cast_binary_columns(df: DataFrame, exclude: tuple[str, ...] = (ID,)) -> DataFrame:
    """Cast to int the columns whose values are exactly {0, 1} with nothing missing."""
    binary = {r["column_name"] for r in binary_column_report(df, exclude).filter("is_binary").collect()}
    return df.select(*[F.col(c).cast("int").alias(c) if c in binary else F.col(c) for c in df.columns])


def select_features(df: DataFrame, features: list[str], label: str = LABEL,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``keep`` columns, the ordered features, then the label.

    Asking for a column the table lacks is an error, not a null column.
    """
    missing = [c for c in [*keep, *features, label] if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return df.select(*keep, *features, label)


def align_columns(df: DataFrame, reference_columns: list[str]) -> DataFrame:
    """Project ``df`` onto exactly the columns (and order) of another table."""
    missing = [c for c in reference_columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return df.select(*reference_columns)


def clean_subscribers(df: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Clean one split: drop blank columns, complete the brand group, fill
    device measures by brand median, then zero-fill every other numeric gap.

    The id and the label are never filled.  The decoded brand is used for the
    medians and then dropped.
    """
    present_blank = [c for c in BLANK_COLUMNS if c in df.columns]
    out = onehot_residual(drop_blank_columns(df, present_blank))
    out = impute_group_median(onehot_decode(out), medians=medians).drop("device_brand")
    return fill_numeric_zero(out)


# DuckDB statements of the cleaning operators over the raw ``subscribers``
# view, used by the tests to check the Spark plans.

def _brand_sql(source: str) -> str:
    named = [BRAND_PREFIX + b for b in NAMED_BRANDS]
    any_named = " OR ".join(f"coalesce({c} <> 0, false)" for c in named)
    filled = [f"coalesce({c}, 0)" for c in named]
    top = f"greatest({', '.join(filled)}, CASE WHEN {any_named} THEN 0.0 ELSE 1.0 END)"
    decode = " ".join(f"WHEN {f} = {top} THEN '{b}'" for f, b in zip(filled, NAMED_BRANDS))
    return f"""SELECT *, CASE WHEN {any_named} THEN 0.0 ELSE 1.0 END AS other_v,
       CASE {decode} ELSE 'other' END AS brand
FROM {source}"""


def _imputed_sql(source: str) -> str:
    medians = ", ".join(f"median({c}) AS m_{c}" for c in DEVICE_MEASURES)
    return f"""branded AS ({_brand_sql(source)}),
medians AS (SELECT brand, {medians} FROM branded GROUP BY brand),
imputed AS (
  SELECT b.*, {', '.join(f'coalesce(b.{c}, m.m_{c}) AS i_{c}' for c in DEVICE_MEASURES)}
  FROM branded b LEFT JOIN medians m USING (brand))"""


DROP_BLANK_COLUMNS_SQL = """
SELECT abon_id, split, target, device_brand_sony, device_brand_other, device_price, device_height_mm,
       lt, bs_count_ppm_mea_mn3
FROM subscribers"""

DROP_FLAGGED_ROWS_SQL = """
SELECT abon_id, split, target FROM subscribers WHERE MV_FRAUD_BLOCK IS DISTINCT FROM 1"""

ONEHOT_RESIDUAL_SQL = f"""
WITH branded AS ({_brand_sql('subscribers')})
SELECT abon_id, {', '.join(f'coalesce({BRAND_PREFIX}{b}, 0.0) AS {BRAND_PREFIX}{b}' for b in NAMED_BRANDS)},
       other_v AS device_brand_other, 0.0 AS device_brand_nan
FROM branded"""

ONEHOT_DECODE_SQL = f"""
WITH branded AS ({_brand_sql('subscribers')})
SELECT abon_id, brand AS device_brand FROM branded"""

IMPUTE_GROUP_MEDIAN_SQL = f"""
WITH {_imputed_sql("(SELECT * FROM subscribers WHERE split = 'train')")}
SELECT abon_id, {', '.join(f'i_{c} AS {c}' for c in DEVICE_MEASURES)} FROM imputed"""

CLEAN_SUBSCRIBERS_SQL = f"""
WITH {_imputed_sql("(SELECT * FROM subscribers WHERE split = 'train')")}
SELECT abon_id, target, other_v AS device_brand_other, 0.0 AS device_brand_nan,
       {', '.join(f'coalesce(i_{c}, 0) AS {c}' for c in DEVICE_MEASURES)},
       coalesce(MV_FRAUD_BLOCK, 0) AS MV_FRAUD_BLOCK, coalesce(all_cnt_mea_wk1, 0) AS all_cnt_mea_wk1
FROM imputed"""

FILL_NUMERIC_ZERO_SQL = """
SELECT abon_id, target, split, coalesce(MV_FRAUD_BLOCK, 0) AS MV_FRAUD_BLOCK,
       coalesce(device_price, 0) AS device_price, coalesce(device_has_gprs, 0) AS device_has_gprs,
       coalesce(all_cnt_mea_wk1, 0) AS all_cnt_mea_wk1, coalesce(Balance_uah, 0) AS Balance_uah
FROM subscribers"""

DOWNCAST_NUMERIC_SQL = """
WITH stats AS (
  SELECT * FROM (VALUES
    ('call_cnt_out', (SELECT min(call_cnt_out) FROM contacts)::DOUBLE, (SELECT max(call_cnt_out) FROM contacts)::DOUBLE, true, 'bigint'),
    ('call_cnt_in', (SELECT min(call_cnt_in) FROM contacts)::DOUBLE, (SELECT max(call_cnt_in) FROM contacts)::DOUBLE, true, 'bigint'),
    ('call_dur_out', (SELECT min(call_dur_out) FROM contacts)::DOUBLE, (SELECT max(call_dur_out) FROM contacts)::DOUBLE, false, 'double'),
    ('cnt_sms_out', (SELECT min(cnt_sms_out) FROM contacts)::DOUBLE, (SELECT max(cnt_sms_out) FROM contacts)::DOUBLE, true, 'bigint'),
    ('cnt_sms_in', (SELECT min(cnt_sms_in) FROM contacts)::DOUBLE, (SELECT max(cnt_sms_in) FROM contacts)::DOUBLE, true, 'bigint')
  ) AS t(column_name, min_value, max_value, integral, old_type))
SELECT column_name, min_value, max_value,
       CASE WHEN NOT integral OR min_value IS NULL THEN old_type
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint' END AS new_type
FROM stats"""

SELECT_FEATURES_SQL = """
SELECT abon_id, split, lt, Balance_uah, num_act_days_mea_mnt3, all_cnt_std_mnt1, device_has_lte, target
FROM subscribers"""
