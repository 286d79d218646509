"""Gold tables that bring several sides of the lake together: each municipality's rate beside the targets of
its municipality, state and country, and each state's rate beside what the event feed last reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.functions.numeric import nan_to_null, round2
from estrato.functions.text import normalize_code, zero_pad_key
from estrato.operators.enrich import broadcast_if_small
from estrato.plans import events, gold, indicators, oracle_sql
from estrato.plans.schema import PUBLIC_NETWORK, TARGET_PREFIX, TARGET_YEARS
from estrato.session import work_dir
from estrato.sources import lake
from estrato.sources.tables import read_sources

SCORECARD, HYBRID = "painel_municipal", "indicador_estadual_hibrido"


def targets_of_the_year(targets: DataFrame, name: str, **keys: Column) -> DataFrame:
    """Per year and the given keys, the largest target that rows of that year set for it; missing ones and
    years without a target column give no row."""
    value = F.coalesce(*[F.when(F.col("ano") == year, nan_to_null(f"{TARGET_PREFIX}{year}")) for year in TARGET_YEARS])
    wanted = targets.select(F.col("ano"), *[key.alias(k) for k, key in keys.items()], value.alias(name))
    return wanted.filter(F.col(name).isNotNull()).groupBy("ano", *keys).agg(F.max(name).alias(name))


def scorecard(
    indicator: DataFrame, directory: DataFrame, municipal: DataFrame, state: DataFrame, national: DataFrame
) -> DataFrame:
    """Each row of the municipal indicator with its name, state and three targets, and whether it reached each.

    A municipality listed under k states gives k rows. Of several names the first by code point is taken. State
    and national targets are those of the public network. The indicator is already aggregated, and the
    directory and targets are broadcast once their size is known to be small."""
    public = F.col("rede") == F.lit(PUBLIC_NETWORK)
    named = directory.select(zero_pad_key("id_municipio").alias("id_municipio"), "nome").groupBy("id_municipio").agg(F.min("nome").alias("nome"))
    placed = indicators.with_state(indicator, directory).join(broadcast_if_small(named), "id_municipio", "left")
    sides = {
        "municipio": targets_of_the_year(municipal, "meta_municipio", id_municipio=zero_pad_key("id_municipio")),
        "uf": targets_of_the_year(state.filter(public), "meta_uf", sigla_uf=normalize_code("sigla_uf")),
        "brasil": targets_of_the_year(national.filter(public), "meta_brasil"),
    }
    for level, wanted in sides.items():
        placed = placed.join(broadcast_if_small(wanted), [c for c in wanted.columns if c != f"meta_{level}"], "left")
    rate = F.col("taxa_alfabetizacao_calculada")
    return placed.select(
        "id_municipio", "nome", "sigla_uf", "ano", rate, "total_alunos", *[f"meta_{level}" for level in sides],
        *[(rate >= F.col(f"meta_{level}")).alias(f"atingiu_{level}") for level in sides],
    )


def rates_beside_events(rates: DataFrame, state: DataFrame) -> DataFrame:
    """Every state and year of either side: the rate from student records and the latest event's values, with
    their difference. A null state or year matches nothing and keeps a row of its own."""
    batch = rates.select("sigla_uf", "ano", F.col("taxa_alfabetizacao_calculada").alias("taxa_calculada"), "total_alunos")
    fed = state.select(
        F.col("uf_sigla").alias("__uf"), F.col("ano").alias("__ano"), F.col("taxa_alfabetizacao").alias("taxa_evento"),
        F.col("meta_pactuada").alias("meta_evento"), "event_ts",
    )
    both = batch.join(fed, (F.col("sigla_uf") == F.col("__uf")) & (F.col("ano") == F.col("__ano")), "full")
    return both.select(
        F.coalesce("sigla_uf", "__uf").alias("sigla_uf"), F.coalesce("ano", "__ano").alias("ano"),
        "taxa_calculada", "total_alunos", "taxa_evento", "meta_evento", "event_ts",
        round2(F.col("taxa_evento") - F.col("taxa_calculada")).alias("diferenca"),
    )


def _stored(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Store a Gold table in a new lake and read it back."""
    path = f"{work_dir(spark, 'lake')}/gold/{table}"
    lake.write_table(df, path)
    return lake.read_table(spark, path)


def municipal_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipality's rate beside its own, its state's and the national target of the year (Gold
    ``painel_municipal``)."""
    t = read_sources(
        spark, source_dir, "diretorio_municipio", "meta_alfabetizacao_municipio", "meta_alfabetizacao_uf", "meta_alfabetizacao_brasil"
    )
    return _stored(spark, scorecard(gold.rate_by_municipality_year(spark, source_dir), *t.values()), SCORECARD)


def hybrid_state_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's rate from student records beside the latest measurement and target of the event feed,
    which is read as a stream (Gold ``indicador_estadual_hibrido``)."""
    rates, state = indicators.rate_by_state_year(spark, source_dir), events.event_state_upsert(spark, source_dir)
    return _stored(spark, rates_beside_events(rates, state), HYBRID)


# DuckDB SQL over the source tables, stating what these queries return.
def _target_sql(keys: str, table: str, where: str = "true") -> str:
    value = "CASE ano " + " ".join(f"WHEN {y} THEN {oracle_sql.nan_null_sql(f'{TARGET_PREFIX}{y}')}" for y in TARGET_YEARS) + " END"
    return f"SELECT ano AS a, {keys} AS k, max({value}) AS meta FROM {table} WHERE {where} GROUP BY 1, 2"


MUNICIPAL_SCORECARD_SQL = f"""
WITH r AS ({gold.RATE_BY_MUNICIPALITY_YEAR_SQL}),
n AS (SELECT {oracle_sql.pad_sql('id_municipio')} AS id, min(nome) AS nome FROM diretorio_municipio GROUP BY 1),
m AS ({_target_sql(oracle_sql.pad_sql('id_municipio'), 'meta_alfabetizacao_municipio')}),
u AS ({_target_sql(oracle_sql.code_sql('sigla_uf'), 'meta_alfabetizacao_uf', "rede = 'Pública'")}),
b AS ({_target_sql('1', 'meta_alfabetizacao_brasil', "rede = 'Pública'")})
SELECT r.id_municipio, n.nome, p.sigla_uf, r.ano, taxa_alfabetizacao_calculada, total_alunos, m.meta, u.meta, b.meta,
       taxa_alfabetizacao_calculada >= m.meta, taxa_alfabetizacao_calculada >= u.meta, taxa_alfabetizacao_calculada >= b.meta
FROM r LEFT JOIN {indicators.STATE_PAIRS_SQL} p ON r.id_municipio = p.dir_mun
LEFT JOIN n ON r.id_municipio = n.id
LEFT JOIN m ON r.id_municipio = m.k AND r.ano = m.a
LEFT JOIN u ON p.sigla_uf = u.k AND r.ano = u.a
LEFT JOIN b ON r.ano = b.a
"""

HYBRID_STATE_INDICATOR_SQL = f"""
SELECT coalesce(r.sigla_uf, e.uf_sigla) AS sigla_uf, coalesce(r.ano, e.ano) AS ano, r.taxa_alfabetizacao_calculada,
       r.total_alunos, e.taxa_alfabetizacao, e.meta_pactuada, e.event_ts,
       {oracle_sql.round2_sql('e.taxa_alfabetizacao - r.taxa_alfabetizacao_calculada')} AS diferenca
FROM ({indicators.RATE_BY_STATE_YEAR_SQL}) r FULL JOIN ({events.EVENT_STATE_UPSERT_SQL}) e
  ON r.sigla_uf = e.uf_sigla AND r.ano = e.ano
"""
