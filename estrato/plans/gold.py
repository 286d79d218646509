"""Gold tables: literacy rate per municipality and year, results against targets and the
yearly national trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.functions.text import zero_pad_key
from estrato.operators.aggregate import pooled_rate_trend, rate_by_group
from estrato.operators.columns import normalize_column_names, select_by_prefix
from estrato.operators.enrich import broadcast_if_small
from estrato.plans import oracle_sql, silver
from estrato.plans.schema import TARGET_PREFIX
from estrato.sources.tables import read_source

INDICATOR_KEYS = ["id_municipio", "ano"]


def municipal_indicator(students: DataFrame) -> DataFrame:
    """Rate and number of students per (id_municipio, ano) over Silver students."""
    return rate_by_group(students, INDICATOR_KEYS)


def prepare_targets(targets: DataFrame) -> DataFrame:
    """Municipal targets as the Gold job loads them: names trimmed and lower-cased and the
    municipality key normalised; nothing else is cleaned."""
    named = normalize_column_names(targets)
    return named.withColumn("id_municipio", zero_pad_key(F.col("id_municipio")))


def attach_targets(indicator: DataFrame, targets: DataFrame) -> DataFrame:
    """Left join of the indicator to the distinct (municipality, year, targets) rows.

    Both keys match with null equal to null. A result with k distinct target tuples appears
    k times; targets stay wide.
    """
    reduced = select_by_prefix(targets, INDICATOR_KEYS, TARGET_PREFIX).distinct()
    target_cols = [c for c in reduced.columns if c not in INDICATOR_KEYS]
    reduced = reduced.withColumnsRenamed({"id_municipio": "__t_mun", "ano": "__t_ano"})
    reduced = broadcast_if_small(reduced)
    cond = indicator["id_municipio"].eqNullSafe(reduced["__t_mun"]) & indicator["ano"].eqNullSafe(
        reduced["__t_ano"]
    )
    joined = indicator.join(reduced, cond, "left")
    return joined.select(*indicator.columns, *target_cols)


def rate_trend(students: DataFrame) -> DataFrame:
    """National rate per year pooled over student rows, ordered by year, null year last."""
    return pooled_rate_trend(students, "ano")


# Query entry points over a source folder.

def rate_by_municipality_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate and number of students per municipality and year (Gold
    ``indicador_por_municipio``)."""
    return municipal_indicator(silver.clean_students(spark, source_dir))


def targets_vs_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal results next to the published targets for 2024 to 2030 (Gold
    ``metas_vs_resultados``)."""
    indicator = municipal_indicator(silver.clean_students(spark, source_dir))
    targets = prepare_targets(read_source(spark, source_dir, "meta_alfabetizacao_municipio"))
    return attach_targets(indicator, targets)


def yearly_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """National literacy rate per year (Gold ``evolucao_temporal``)."""
    return rate_trend(silver.clean_students(spark, source_dir))


# DuckDB SQL over the source tables, stating what the Gold queries return.
RATE_BY_MUNICIPALITY_YEAR_SQL = oracle_sql.with_students(f"""
SELECT id_municipio, ano, {oracle_sql.rate_sql()} AS taxa_alfabetizacao_calculada,
       CAST(count(id_aluno) AS BIGINT) AS total_alunos
FROM clean_students GROUP BY id_municipio, ano
""")

TARGETS_VS_RESULTS_SQL = oracle_sql.with_students(f"""
, ind AS (
  SELECT id_municipio, ano, {oracle_sql.rate_sql()} AS taxa_alfabetizacao_calculada,
         CAST(count(id_aluno) AS BIGINT) AS total_alunos
  FROM clean_students GROUP BY id_municipio, ano
), t AS (
  SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS t_mun, ano AS t_ano,
         meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026,
         meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029,
         meta_alfabetizacao_2030
  FROM meta_alfabetizacao_municipio
)
SELECT ind.*, t.meta_alfabetizacao_2024, t.meta_alfabetizacao_2025, t.meta_alfabetizacao_2026,
       t.meta_alfabetizacao_2027, t.meta_alfabetizacao_2028, t.meta_alfabetizacao_2029,
       t.meta_alfabetizacao_2030
FROM ind LEFT JOIN t ON ind.id_municipio IS NOT DISTINCT FROM t.t_mun
                    AND ind.ano IS NOT DISTINCT FROM t.t_ano
""")

YEARLY_RATE_TREND_SQL = oracle_sql.with_students(f"""
SELECT ano, {oracle_sql.rate_sql()} AS taxa_alfabetizacao_media
FROM clean_students GROUP BY ano ORDER BY ano NULLS LAST
""")
