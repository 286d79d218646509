"""Numeric expressions: missing values, flags and rounding of percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that missing-value tests and de-duplication see one kind of gap."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def is_missing(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """True for null, and for NaN when the column is floating point."""
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def label_flag(c: str | Column, label: str = "Sim") -> Column:
    """1 when the value is exactly ``label`` (case-sensitive), else 0; null counts as 0."""
    return _col(c).eqNullSafe(F.lit(label)).cast("long")


def round2(x: str | Column) -> Column:
    """Round to two decimals, ties to even, by scaling: rint(x * 100) / 100.

    This is the rounding of a double scaled by 100 (1/32 as a percentage gives 3.12, 23/4000
    gives 0.57); it differs from decimal rounding of the shortest printed value.
    """
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def percent_of(fraction: str | Column) -> Column:
    """A fraction as a percentage with two decimals: round2(100 * fraction)."""
    return round2(_col(fraction) * F.lit(100.0))


def percent_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """100 × numerator / denominator, multiplied before dividing, rounded to two decimals with
    ties to even; null when the denominator is 0 or null. For shares written as counts."""
    num = _col(numerator).cast("double") * F.lit(100.0)
    return round2(F.try_divide(num, _col(denominator).cast("double")))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
