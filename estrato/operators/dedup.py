"""De-duplication and duplicate counting.

Whole-row de-duplication hashes every column, so even a key that holds a third of the rows
spreads over all partitions; Spark also removes copies map-side before the shuffle. Duplicate
counts group by the compared columns with partial aggregation, so a hot key (a null student
id, a large municipality) is collapsed on each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrato.functions.numeric import nan_to_null
from estrato.operators.columns import quoted


def nan_columns_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column; other columns are untouched."""
    floats = [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    if not floats:
        return df
    return df.withColumns({c: nan_to_null(F.col(quoted(c))) for c in floats})


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column, null equal to null and NaN taken as null."""
    return nan_columns_to_null(df).dropDuplicates()


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row ``duplicates``: rows beyond the first among rows equal in ``columns``.

    ``columns`` defaults to all columns; nulls compare equal. An empty table gives 0.
    """
    cols = list(df.columns if columns is None else columns)
    grouped = df.groupBy(*[F.col(quoted(c)) for c in cols]).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicates")
    )


def rows_sharing_key(df: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Rows whose key, null equal to null, is shared by at least two rows, with the share count.

    The key counts are built by a partially aggregated group-by and joined back on the key
    with null-safe equality. A hot key appears once in the count table, and adaptive
    execution splits its side of the join when it is skewed.
    """
    key_cols = [F.col(quoted(k)) for k in keys]
    counts = (
        df.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) >= 2)
    )
    aliases = {k: f"__key_{i}" for i, k in enumerate(keys)}
    counts = counts.select(
        *[F.col(quoted(k)).alias(aliases[k]) for k in keys], F.col(count_name)
    )
    cond = None
    for k in keys:
        term = F.col(quoted(k)).eqNullSafe(F.col(aliases[k]))
        cond = term if cond is None else cond & term
    joined = df.join(counts, cond, "inner")
    return joined.select(*[quoted(c) for c in df.columns], count_name)
