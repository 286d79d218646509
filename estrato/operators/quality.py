"""Data-quality checks that return report rows instead of printing or raising.

Every check gives rows (table_name, check_name, columns, violations, passed); a failed check
never stops a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrato.functions.numeric import is_missing
from estrato.operators.columns import quoted
from estrato.operators.dedup import duplicate_rows
from estrato.operators.enrich import orphan_rows

REPORT_SCHEMA = "table_name string, check_name string, columns string, violations bigint, passed boolean"


def _report(df: DataFrame, table_name: str, check_name: str, columns: str) -> DataFrame:
    """Shape a one-row DataFrame with a ``violations`` column into a report row."""
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.lit(check_name).alias("check_name"),
        F.lit(columns).alias("columns"),
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def check_exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Rows beyond the first among rows equal in all columns."""
    return _report(
        duplicate_rows(df).withColumnRenamed("duplicates", "violations"),
        table_name,
        "exact_duplicates",
        "*",
    )


def check_key_duplicates(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame | None:
    """Rows beyond the first among rows equal in the key, null equal to null.

    Key columns absent from the table are left out; with none left there is no check.
    """
    present = [k for k in keys if k in df.columns]
    if not present:
        return None
    return _report(
        duplicate_rows(df, present).withColumnRenamed("duplicates", "violations"),
        table_name,
        "key_duplicates",
        ",".join(present),
    )


def check_critical_nulls(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame | None:
    """Missing values of each listed column (absent columns are skipped), one row per column,
    all counted in one scan."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return None
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = df.agg(
        *[
            F.count_if(is_missing(F.col(quoted(c)), types[c])).cast("long").alias(f"__n{i}")
            for i, c in enumerate(present)
        ]
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("columns"), F.col(f"__n{i}").alias("violations"))
            for i, c in enumerate(present)
        ]
    )
    return counts.select(F.inline(entries)).select(
        F.lit(table_name).alias("table_name"),
        F.lit("critical_nulls").alias("check_name"),
        "columns",
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def check_referential_integrity(
    df: DataFrame,
    reference: DataFrame,
    key: str,
    table_name: str,
    reference_key: str | None = None,
) -> DataFrame:
    """Orphan rows (not distinct keys) whose key is missing from the reference, null matching
    only null. A key column absent on either side fails with null violations."""
    ref_key = reference_key or key
    spark = df.sparkSession
    if key not in df.columns or ref_key not in reference.columns:
        return spark.createDataFrame(
            [(table_name, "referential_integrity", key, None, False)], REPORT_SCHEMA
        )
    orphans = orphan_rows(df.select(quoted(key)), reference, key, ref_key)
    return _report(
        orphans.agg(F.count(F.lit(1)).alias("violations")),
        table_name,
        "referential_integrity",
        key,
    )


def verdict(checks: DataFrame, table_name: str, verdict_name: str, columns: str) -> DataFrame:
    """One row summing the violations of ``checks``; passed when every check passed."""
    return checks.agg(
        F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("violations"),
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(verdict_name).alias("check_name"),
        F.lit(columns).alias("columns"),
        "violations",
        "passed",
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by name of report parts."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
