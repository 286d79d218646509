"""Grouped rates and counts.

Every aggregate here is decomposable (sums and counts), so Spark combines rows map-side and
shuffles one partial row per group and task; a municipality holding a large share of the rows
costs no more shuffle than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrato.functions.numeric import label_flag, percent_of, percent_ratio
from estrato.operators.columns import quoted


def rate_by_group(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str = "alfabetizado",
    label: str = "Sim",
    rate_name: str = "taxa_alfabetizacao_calculada",
    id_col: str | None = "id_aluno",
    total_name: str | None = "total_alunos",
    rows_name: str | None = None,
) -> DataFrame:
    """Percentage of rows per group whose ``label_col`` is exactly ``label``.

    Null and other labels count as 0 and stay in the denominator. Null keys form their own
    groups. ``total_name`` counts rows with a non-null ``id_col`` (not distinct) and
    ``rows_name`` counts all rows. The rate is rounded to two decimals, ties to even.
    """
    aggs: list[Column] = [
        percent_of(F.avg(label_flag(F.col(quoted(label_col)), label))).alias(rate_name)
    ]
    if total_name is not None and id_col is not None:
        aggs.append(F.count(F.col(quoted(id_col))).cast("long").alias(total_name))
    if rows_name is not None:
        aggs.append(F.count(F.lit(1)).cast("long").alias(rows_name))
    return df.groupBy(*[F.col(quoted(k)) for k in keys]).agg(*aggs)


def pooled_rate_trend(
    df: DataFrame,
    period: str = "ano",
    label_col: str = "alfabetizado",
    label: str = "Sim",
    rate_name: str = "taxa_alfabetizacao_media",
) -> DataFrame:
    """Rate per period pooled over all rows (never an average of group rates), ordered by
    period ascending with a null period last."""
    return (
        df.groupBy(F.col(quoted(period)))
        .agg(percent_of(F.avg(label_flag(F.col(quoted(label_col)), label))).alias(rate_name))
        .orderBy(F.col(quoted(period)).asc_nulls_last())
    )


def weighted_rate_by_group(
    df: DataFrame,
    keys: Sequence[str],
    weight_col: str = "peso_aluno",
    label_col: str = "alfabetizado",
    label: str = "Sim",
    rate_name: str = "taxa_ponderada",
    total_name: str = "peso_total",
) -> DataFrame:
    """Weighted rate per group; rows with a null weight are left out of both sums."""
    w = F.col(quoted(weight_col))
    flagged = F.when(w.isNotNull(), w * label_flag(F.col(quoted(label_col)), label))
    grouped = df.groupBy(*[F.col(quoted(k)) for k in keys]).agg(
        F.sum(flagged).alias("__num"), F.sum(w).alias(total_name)
    )
    return grouped.select(
        *[quoted(k) for k in keys],
        percent_ratio("__num", total_name).alias(rate_name),
        F.col(total_name),
    )
