"""Column expressions shared by the operators.  All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_share(value: Column, total: Column) -> Column:
    """``value / total * 100`` when ``total > 0``, else 0.0."""
    return F.when(total > 0, F.try_divide(value, total) * F.lit(100.0)).otherwise(F.lit(0.0))


def round_half_even(x: Column, digits: int) -> Column:
    """Round the way NumPy does: ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` (half up) and ``bround`` (half even on the decimal
    value) both disagree with NumPy on values whose scaled form sits near a
    tie; ``rint`` of the scaled double matches it.  Adding 0.0 turns -0 into 0.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def sum_or_zero(x: Column) -> Column:
    """A sum that skips nulls and is 0.0 when nothing is summed."""
    return F.coalesce(F.sum(x.cast("double")), F.lit(0.0))


def sum_where(cond: Column, x: Column) -> Column:
    """Conditional sum, 0.0 when no row matches or all values are null."""
    return sum_or_zero(F.when(cond, x))


def null_safe_true(cond: Column) -> Column:
    """A predicate that is false, never null, on missing input."""
    return F.coalesce(cond, F.lit(False))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of numeric columns in schema order, minus ``exclude``."""
    from pyspark.sql.types import NumericType
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]
