"""Profiles of tables: missing-value shares and volumes, each in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrato.functions.numeric import nan_to_null, percent_ratio
from estrato.operators.columns import quoted


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_counts(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """One row per column: (column_name, nulls, rows), NaN counting as null in float columns.

    All counts come from one aggregate over the table; the aggregate is written as SQL
    expressions so that building it costs one call per column.
    """
    fields = [f for f in df.schema.fields if f.name not in set(exclude)]
    aggs = ["count(1) AS __rows"]
    for i, f in enumerate(fields):
        c = quoted(f.name)
        missing = f"{c} IS NULL"
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = f"({c} IS NULL OR isnan({c}))"
        aggs.append(f"count_if({missing}) AS __m{i}")
    counts = df.agg(*[F.expr(a) for a in aggs])
    pairs = ", ".join(f"{_sql_string(f.name)}, __m{i}" for i, f in enumerate(fields))
    return counts.selectExpr(
        f"stack({len(fields)}, {pairs}) AS (column_name, nulls)", "__rows AS rows"
    )


def null_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Percentage of missing values per column, rounded half to even at two decimals, listing
    only columns whose rounded share is above 0. An empty table gives no rows."""
    if not [c for c in df.columns if c not in set(exclude)]:
        return df.sparkSession.createDataFrame([], "column_name string, null_pct double")
    counts = null_counts(df, exclude)
    return (
        counts.select(
            "column_name", percent_ratio("nulls", "rows").alias("null_pct")
        ).filter(F.col("null_pct") > 0)
    )


def column_values(tables: Mapping[str, DataFrame], exclude: Sequence[str] = ()) -> DataFrame:
    """One row per table (``entity``) and column: ``linhas`` (rows), ``valores`` (distinct non-null values) and
    ``null_pct``, the share of nulls, null for a table without rows. NaN counts as null.

    Every value becomes a row with its column's name, and equal ones are counted on each task before the one
    shuffle that all tables and columns share. That takes exact distinct counts of any number of columns at once."""
    named, parts = [], []
    for entity, df in tables.items():
        fields = [f for f in df.schema.fields if f.name not in set(exclude)]
        named += [(entity, f.name) for f in fields]
        values = []
        for f in fields:
            value = F.col(quoted(f.name))
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                # Adding 0 makes the two zeros one.
                value = nan_to_null(value) + F.lit(0.0)
            values.append(F.struct(F.lit(f.name).alias("column_name"), value.cast("string").alias("value")))
        parts.append(df.select(F.lit(entity).alias("entity"), F.inline(F.array(*values))))
    counted = reduce(DataFrame.unionByName, parts).groupBy("entity", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = counted.groupBy("entity", "column_name").agg(
        F.sum("n").alias("linhas"), F.count("value").alias("valores"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls")
    )
    columns = parts[0].sparkSession.createDataFrame(named, "entity string, column_name string")
    return columns.join(profile, ["entity", "column_name"], "left").select(
        "entity",
        "column_name",
        F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas"),
        F.coalesce("valores", F.lit(0)).cast("long").alias("valores"),
        percent_ratio(F.coalesce("nulls", F.lit(0)), "linhas").alias("null_pct"),
    )


def table_volumes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of each named table, as (table_name, linhas, colunas)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("linhas")).select(
            F.lit(name).alias("table_name"),
            F.col("linhas"),
            F.lit(len(df.columns)).cast("long").alias("colunas"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order: ``order_by`` (default all columns), nulls
    last. Spark plans this as a distributed top-k: each task keeps its own ``n`` best rows."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(quoted(c)).asc_nulls_last() for c in cols]).limit(n)
