"""Results against targets: gaps, attainment, progress towards national and state targets,
year-over-year change, and target tables reshaped or checked.

Targets are wide, one column per year. The target of a given year is picked with a CASE
expression over those columns, so no reshaping or join by year is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrato.functions.numeric import label_flag, percent_of, percent_ratio, round2, safe_ratio
from estrato.functions.text import normalize_code, zero_pad_key
from estrato.operators.dedup import drop_exact_duplicates
from estrato.plans import gold, indicators, oracle_sql, silver
from estrato.plans.schema import (
    LEVELS, PUBLIC_NETWORK, PUBLIC_NETWORKS, TARGET_PREFIX, TARGET_YEARS, TARGETS, YES,
)
from estrato.sources.tables import read_source


def target_for_year(year: Column) -> Column:
    """The value of ``meta_alfabetizacao_<year>``; null outside 2024 to 2030."""
    expr = None
    for y in TARGET_YEARS:
        expr = (F.when(year == y, F.col(f"{TARGET_PREFIX}{y}")) if expr is None
                else expr.when(year == y, F.col(f"{TARGET_PREFIX}{y}")))
    return expr


def municipal_target_pairs(results_with_targets: DataFrame) -> DataFrame:
    """Per (id_municipio, ano) with a known municipality and a year from 2024 to 2030: the
    computed rate and the largest non-null target of that year; pairs without one are left out."""
    usable = results_with_targets.filter(
        F.col("id_municipio").isNotNull() & F.col("ano").between(TARGET_YEARS[0], TARGET_YEARS[-1])
    )
    pairs = usable.groupBy("id_municipio", "ano").agg(
        F.max("taxa_alfabetizacao_calculada").alias("taxa_alfabetizacao_calculada"),
        F.max(target_for_year(F.col("ano"))).alias("meta"),
    )
    return pairs.filter(F.col("meta").isNotNull())


def target_gap_ranking(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """Per year, the ``top`` municipalities furthest below their literacy target.

    The ranking is a report of bounded size; each window partition holds one year's
    municipality pairs, already aggregated.
    """
    pairs = municipal_target_pairs(gold.targets_vs_results(spark, source_dir))
    gaps = pairs.withColumn("gap", round2(F.col("meta") - F.col("taxa_alfabetizacao_calculada")))
    w = Window.partitionBy("ano").orderBy(F.col("gap").desc(), F.col("id_municipio").asc())
    ranked = gaps.withColumn("posicao", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("posicao") <= top).select(
        "ano", "posicao", "id_municipio", "taxa_alfabetizacao_calculada", "meta", "gap"
    )


def target_attainment_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and year, how many municipalities with a target reached it."""
    pairs = municipal_target_pairs(gold.targets_vs_results(spark, source_dir))
    located = indicators.with_state(pairs, read_source(spark, source_dir, "diretorio_municipio"))
    grouped = located.groupBy("sigla_uf", "ano").agg(
        F.count(F.lit(1)).cast("long").alias("municipios_com_meta"),
        F.count_if(F.col("taxa_alfabetizacao_calculada") >= F.col("meta")).cast("long").alias(
            "municipios_atingiram"
        ),
    )
    return grouped.withColumn(
        "pct_atingiram",
        percent_ratio("municipios_atingiram", "municipios_com_meta"),
    )


def year_over_year(indicator: DataFrame) -> DataFrame:
    """Each municipality's rate against its previous year's, both as stored (rounded)."""
    cur = indicator.filter(F.col("id_municipio").isNotNull() & F.col("ano").isNotNull()).select(
        "id_municipio", "ano", F.col("taxa_alfabetizacao_calculada").alias("taxa")
    )
    prev = cur.select(
        F.col("id_municipio").alias("__p_mun"),
        (F.col("ano") + 1).alias("__p_ano"),
        F.col("taxa").alias("taxa_anterior"),
    )
    joined = cur.join(
        prev, (cur["id_municipio"] == prev["__p_mun"]) & (cur["ano"] == prev["__p_ano"]), "inner"
    )
    return joined.select(
        "id_municipio", "ano", "taxa", "taxa_anterior",
        round2(F.col("taxa") - F.col("taxa_anterior")).alias("variacao"),
    )


def rate_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each municipality's literacy rate against the previous year."""
    return year_over_year(gold.rate_by_municipality_year(spark, source_dir))


def stagnation_detection(spark: SparkSession, source_dir: str, threshold: float = 1.0) -> DataFrame:
    """Each year-on-year change classified as regression, stagnation or progress, with a
    band of ``threshold`` percentage points."""
    yoy = rate_year_over_year(spark, source_dir)
    situacao = (
        F.when(F.col("variacao") < -threshold, "regressao")
        .when(F.col("variacao") > threshold, "avanco")
        .otherwise("estagnacao")
    )
    return yoy.select("id_municipio", "ano", "variacao", situacao.alias("situacao"))


def _covered_networks(target_rede: Column) -> Column:
    """Student network labels a target network covers: 'Pública' covers the public networks."""
    return F.when(
        target_rede == F.lit(PUBLIC_NETWORK), F.array(*[F.lit(n) for n in PUBLIC_NETWORKS])
    ).otherwise(F.array(target_rede))


def _progress(counts: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-(keys, year, network) literacy counts to target rows exploded by year and
    covered network, and compare the pooled rate with the year's target.

    ``counts`` is already aggregated (a few rows per state, year and network), so the join
    moves no student rows.
    """
    years = F.array(*[F.lit(y).cast("long") for y in TARGET_YEARS])
    # Each target row is compared on its own, even when two rows share a normalised key.
    spread = targets.withColumn("__target_row", F.monotonically_increasing_id()).select(
        "__target_row", *keys, F.col("ano").alias("ano_referencia"), F.col("rede"), *TARGETS,
        F.explode(years).alias("ano"),
    ).withColumn("__label", F.explode(_covered_networks(F.col("rede"))))
    join_keys = [*keys, "ano", "__label"]
    c = counts.withColumnRenamed("rede", "__label")
    joined = spread.join(c, join_keys, "inner")
    grouped = joined.groupBy("__target_row", *keys, "ano_referencia", "rede", "ano").agg(
        F.sum("__rows").alias("__rows"),
        F.sum("__yes").alias("__yes"),
        F.max(target_for_year(F.col("ano"))).alias("meta"),
    )
    taxa = percent_of(safe_ratio("__yes", "__rows"))
    return grouped.select(
        "ano_referencia", *keys, "rede", "ano",
        taxa.alias("taxa_calculada"),
        F.col("meta"),
        F.when(F.col("meta").isNotNull(), taxa >= F.col("meta")).alias("atingiu"),
    )


def _network_counts(students: DataFrame, keys: list[str]) -> DataFrame:
    return students.filter(F.col("ano").isNotNull() & F.col("rede").isNotNull()).groupBy(
        *keys, "ano", "rede"
    ).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum(label_flag(F.col("alfabetizado"), YES)).alias("__yes"),
    )


def national_target_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """The national rate computed from student records against each national target, per year."""
    counts = _network_counts(silver.clean_students(spark, source_dir), [])
    targets = read_source(spark, source_dir, "meta_alfabetizacao_brasil")
    return _progress(counts, targets, [])


def state_target_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's computed rate against its state target for the same year and network."""
    students = indicators.with_state(
        silver.clean_students(spark, source_dir), read_source(spark, source_dir, "diretorio_municipio")
    ).filter(F.col("sigla_uf").isNotNull())
    counts = _network_counts(students, ["sigla_uf"])
    targets = read_source(spark, source_dir, "meta_alfabetizacao_uf").withColumn(
        "sigla_uf", normalize_code(F.col("sigla_uf"))
    )
    return _progress(counts, targets, ["sigla_uf"])


def targets_unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal targets as one row per target year with a non-null target."""
    meta = read_source(spark, source_dir, "meta_alfabetizacao_municipio")
    cleaned = drop_exact_duplicates(meta.withColumn("id_municipio", zero_pad_key(F.col("id_municipio"))))
    entries = F.array(*[
        F.struct(F.lit(y).cast("long").alias("ano_meta"), F.col(f"{TARGET_PREFIX}{y}").alias("meta"))
        for y in TARGET_YEARS
    ])
    long = cleaned.select("id_municipio", "ano", "rede", F.inline(entries))
    return long.filter(F.col("meta").isNotNull())


def _first_drop() -> Column:
    """The first year from 2025 whose target is below the previous year's, both non-null."""
    expr = None
    for y in TARGET_YEARS[1:]:
        cur, prev = F.col(f"{TARGET_PREFIX}{y}"), F.col(f"{TARGET_PREFIX}{y - 1}")
        cond = cur.isNotNull() & prev.isNotNull() & (cur < prev)
        expr = F.when(cond, F.lit(y)) if expr is None else expr.when(cond, F.lit(y))
    return expr.cast("long")


def target_monotonicity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target rows of the three target tables whose yearly targets fall from one year to the
    next, with the first year of a drop; repeated rows each give a row."""
    parts = []
    for table, key in [
        ("meta_alfabetizacao_brasil", None),
        ("meta_alfabetizacao_uf", "sigla_uf"),
        ("meta_alfabetizacao_municipio", "id_municipio"),
    ]:
        t = read_source(spark, source_dir, table)
        parts.append(t.select(
            F.lit(table).alias("table_name"), "ano",
            (F.col(key) if key else F.lit(None)).cast("string").alias("chave"),
            "rede", _first_drop().alias("primeiro_ano_queda"),
        ))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("primeiro_ano_queda").isNotNull())


def level_share_check(spark: SparkSession, source_dir: str, tolerance: float = 0.5) -> DataFrame:
    """Published indicator rows whose nine level shares, all present, do not add up to 100
    within ``tolerance`` points."""
    parts = []
    for table, key in [("uf", "sigla_uf"), ("municipio", "id_municipio")]:
        t = read_source(spark, source_dir, table)
        present = None
        for c in LEVELS:
            present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
        soma = None
        for c in LEVELS:
            soma = F.col(c) if soma is None else soma + F.col(c)
        parts.append(t.filter(present).select(
            F.lit(table).alias("table_name"), "ano", F.col(key).alias("chave"), "serie", "rede",
            soma.alias("soma"),
        ))
    out = parts[0].unionByName(parts[1])
    return out.filter(F.abs(F.col("soma") - F.lit(100.0)) > tolerance)


def _raw_student_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw student records (codes, not labels) with normalised keys, NaN as null and exact
    duplicates removed."""
    alunos = read_source(spark, source_dir, "alunos")
    return drop_exact_duplicates(alunos.withColumn("id_municipio", zero_pad_key(F.col("id_municipio"))))


def _code_rate(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        percent_of(F.avg(label_flag(F.col("alfabetizado"), "1"))).alias("taxa_calculada")
    )


def computed_vs_published_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rate computed from student records against the published municipal rate, per
    municipality, year and network code."""
    keys = ["id_municipio", "ano", "rede"]
    students = _raw_student_codes(spark, source_dir).filter(
        F.col("id_municipio").isNotNull() & F.col("ano").isNotNull() & F.col("rede").isNotNull()
    )
    computed = _code_rate(students, keys)
    published = read_source(spark, source_dir, "municipio").select(
        *keys, F.col("taxa_alfabetizacao").alias("taxa_publicada")
    )
    joined = computed.join(published, keys, "inner")
    return joined.select(
        *keys, "taxa_calculada", "taxa_publicada",
        round2(F.col("taxa_calculada") - F.col("taxa_publicada")).alias("diferenca"),
    )


def state_computed_vs_published_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state rate computed from student records against the published state rate, per
    state, year and network code."""
    keys = ["sigla_uf", "ano", "rede"]
    students = indicators.with_state(
        _raw_student_codes(spark, source_dir), read_source(spark, source_dir, "diretorio_municipio")
    ).filter(F.col("sigla_uf").isNotNull() & F.col("ano").isNotNull() & F.col("rede").isNotNull())
    computed = _code_rate(students, keys)
    published = read_source(spark, source_dir, "uf").select(
        normalize_code(F.col("sigla_uf")).alias("sigla_uf"), "ano", "rede",
        F.col("taxa_alfabetizacao").alias("taxa_publicada"),
    )
    joined = computed.join(published, keys, "inner")
    return joined.select(
        *keys, "taxa_calculada", "taxa_publicada",
        round2(F.col("taxa_calculada") - F.col("taxa_publicada")).alias("diferenca"),
    )


# DuckDB SQL over the source tables, stating what the target queries return.
def _target_case(year_expr: str) -> str:
    whens = " ".join(f"WHEN {year_expr} = {y} THEN {TARGET_PREFIX}{y}" for y in TARGET_YEARS)
    return f"CASE {whens} END"


_TVR_PAIRS = f"""
WITH tvr AS ({gold.TARGETS_VS_RESULTS_SQL}
), pairs AS (
  SELECT id_municipio, ano, max(taxa_alfabetizacao_calculada) AS taxa_alfabetizacao_calculada,
         max({_target_case('ano')}) AS meta
  FROM tvr WHERE id_municipio IS NOT NULL AND ano BETWEEN 2024 AND 2030
  GROUP BY id_municipio, ano HAVING max({_target_case('ano')}) IS NOT NULL
)
"""

TARGET_GAP_RANKING_SQL = _TVR_PAIRS + f"""
SELECT * FROM (
  SELECT ano, CAST(row_number() OVER (PARTITION BY ano ORDER BY {oracle_sql.round2_sql('meta - taxa_alfabetizacao_calculada')} DESC, id_municipio ASC) AS BIGINT) AS posicao,
         id_municipio, taxa_alfabetizacao_calculada, meta,
         {oracle_sql.round2_sql('meta - taxa_alfabetizacao_calculada')} AS gap
  FROM pairs
) WHERE posicao <= 100
"""

TARGET_ATTAINMENT_BY_STATE_SQL = _TVR_PAIRS + f"""
, located AS (
  SELECT p.*, d.sigla_uf FROM pairs p
  LEFT JOIN (SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS dir_mun, sigla_uf FROM diretorio_municipio) d
    ON p.id_municipio = d.dir_mun
)
SELECT sigla_uf, ano, CAST(count(*) AS BIGINT) AS municipios_com_meta,
       CAST(count(*) FILTER (WHERE taxa_alfabetizacao_calculada >= meta) AS BIGINT) AS municipios_atingiram,
       {oracle_sql.pct_sql('count(*) FILTER (WHERE taxa_alfabetizacao_calculada >= meta)', 'count(*)')} AS pct_atingiram
FROM located GROUP BY sigla_uf, ano
"""

RATE_YEAR_OVER_YEAR_SQL = f"""
WITH ind AS ({gold.RATE_BY_MUNICIPALITY_YEAR_SQL})
SELECT c.id_municipio, c.ano, c.taxa_alfabetizacao_calculada AS taxa, p.taxa_alfabetizacao_calculada AS taxa_anterior,
       {oracle_sql.round2_sql('c.taxa_alfabetizacao_calculada - p.taxa_alfabetizacao_calculada')} AS variacao
FROM ind c JOIN ind p ON c.id_municipio = p.id_municipio AND c.ano = p.ano + 1
"""

STAGNATION_DETECTION_SQL = f"""
SELECT id_municipio, ano, variacao,
       CASE WHEN variacao < -1.0 THEN 'regressao' WHEN variacao > 1.0 THEN 'avanco' ELSE 'estagnacao' END AS situacao
FROM ({RATE_YEAR_OVER_YEAR_SQL}) yoy
"""


def _progress_sql(with_state: bool) -> str:
    state_join = ""
    keys = ""
    target_table = "meta_alfabetizacao_brasil"
    target_key = ""
    key_match = ""
    if with_state:
        state_join = (
            f"JOIN (SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS dir_mun, sigla_uf FROM diretorio_municipio) d "
            "ON s.id_municipio = d.dir_mun"
        )
        keys = "d.sigla_uf, "
        target_table = f"(SELECT * REPLACE ({oracle_sql.code_sql('sigla_uf')} AS sigla_uf) FROM meta_alfabetizacao_uf)"
        target_key = "t.sigla_uf, "
        key_match = "AND c.sigla_uf = t.sigla_uf"
    years = ", ".join(str(y) for y in TARGET_YEARS)
    return oracle_sql.with_students(f"""
, counts AS (
  SELECT {keys}s.ano, s.rede, count(*) AS n, sum(CASE WHEN s.alfabetizado = 'Sim' THEN 1 ELSE 0 END) AS yes
  FROM clean_students s {state_join}
  WHERE s.ano IS NOT NULL AND s.rede IS NOT NULL GROUP BY ALL
), t AS (SELECT *, row_number() OVER () AS target_row FROM {target_table})
, spread AS (
  SELECT t.*, y.ano_y, lab.label
  FROM t, (SELECT unnest([{years}]) AS ano_y) y,
       (SELECT unnest(['Federal', 'Estadual', 'Municipal']) AS label, 'Pública' AS cover
        UNION ALL SELECT NULL, NULL) lab
  WHERE (t.rede = 'Pública' AND lab.cover = 'Pública') OR (t.rede <> 'Pública' AND lab.label IS NULL)
), matched AS (
  SELECT sp.target_row, {target_key.replace('t.', 'sp.')}sp.ano AS ano_referencia, sp.rede, sp.ano_y AS ano,
         {_target_case('sp.ano_y').replace(TARGET_PREFIX, 'sp.' + TARGET_PREFIX)} AS meta, c.n, c.yes
  FROM spread sp JOIN counts c
    ON c.ano = sp.ano_y AND c.rede = coalesce(sp.label, sp.rede) {key_match.replace('t.', 'sp.')}
)
SELECT ano_referencia, {target_key.replace('t.', '')}rede, CAST(ano AS BIGINT) AS ano,
       {oracle_sql.pct_sql('sum(yes)', 'sum(n)')} AS taxa_calculada, max(meta) AS meta,
       CASE WHEN max(meta) IS NULL THEN NULL ELSE {oracle_sql.pct_sql('sum(yes)', 'sum(n)')} >= max(meta) END AS atingiu
FROM matched GROUP BY target_row, ano_referencia, {target_key.replace('t.', '')}rede, ano
""")


NATIONAL_TARGET_PROGRESS_SQL = _progress_sql(False)
STATE_TARGET_PROGRESS_SQL = _progress_sql(True)

TARGETS_UNPIVOT_SQL = f"""
WITH t AS (
  SELECT DISTINCT ano, {oracle_sql.pad_sql('id_municipio')} AS id_municipio, rede,
         {oracle_sql.nan_null_sql('taxa_alfabetizacao')} AS taxa_alfabetizacao,
         {", ".join(oracle_sql.nan_null_sql(t) + " AS " + t for t in TARGETS)}, nivel_alfabetizacao,
         {oracle_sql.nan_null_sql('percentual_participacao')} AS percentual_participacao
  FROM meta_alfabetizacao_municipio
)
""" + " UNION ALL ".join(
    f"SELECT id_municipio, ano, rede, CAST({y} AS BIGINT) AS ano_meta, {TARGET_PREFIX}{y} AS meta FROM t WHERE {TARGET_PREFIX}{y} IS NOT NULL"
    for y in TARGET_YEARS
)


def _first_drop_sql() -> str:
    whens = " ".join(
        f"WHEN {TARGET_PREFIX}{y} < {TARGET_PREFIX}{y - 1} THEN {y}" for y in TARGET_YEARS[1:]
    )
    return f"CAST(CASE {whens} END AS BIGINT)"


TARGET_MONOTONICITY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{table}' AS table_name, ano, {key} AS chave, rede, {_first_drop_sql()} AS primeiro_ano_queda FROM {table}) WHERE primeiro_ano_queda IS NOT NULL"
    for table, key in [
        ("meta_alfabetizacao_brasil", "CAST(NULL AS VARCHAR)"),
        ("meta_alfabetizacao_uf", "sigla_uf"),
        ("meta_alfabetizacao_municipio", "id_municipio"),
    ]
)

LEVEL_SHARE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{table}' AS table_name, ano, {key} AS chave, serie, rede, {' + '.join(LEVELS)} AS soma "
    f"FROM {table} WHERE {' AND '.join(c + ' IS NOT NULL' for c in LEVELS)}) WHERE abs(soma - 100) > 0.5"
    for table, key in [("uf", "sigla_uf"), ("municipio", "id_municipio")]
)

_RAW_CODES = f"""
WITH raw AS (
  SELECT DISTINCT ano, {oracle_sql.pad_sql('id_municipio')} AS id_municipio, id_escola, id_aluno, caderno, serie, rede,
         presenca, preenchimento_caderno, alfabetizado, {oracle_sql.nan_null_sql('proficiencia')} AS proficiencia,
         {oracle_sql.nan_null_sql('peso_aluno')} AS peso_aluno
  FROM alunos
)
"""

COMPUTED_VS_PUBLISHED_RATE_SQL = _RAW_CODES + f"""
, c AS (
  SELECT id_municipio, ano, rede, {oracle_sql.rate_sql('alfabetizado', '1')} AS taxa_calculada
  FROM raw WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND rede IS NOT NULL
  GROUP BY id_municipio, ano, rede
)
SELECT c.id_municipio, c.ano, c.rede, c.taxa_calculada, m.taxa_alfabetizacao AS taxa_publicada,
       {oracle_sql.round2_sql('c.taxa_calculada - m.taxa_alfabetizacao')} AS diferenca
FROM c JOIN municipio m ON c.id_municipio = m.id_municipio AND c.ano = m.ano AND c.rede = m.rede
"""

STATE_COMPUTED_VS_PUBLISHED_RATE_SQL = _RAW_CODES + f"""
, c AS (
  SELECT d.sigla_uf, r.ano, r.rede, {oracle_sql.rate_sql('r.alfabetizado', '1')} AS taxa_calculada
  FROM raw r JOIN (SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS dir_mun, sigla_uf FROM diretorio_municipio) d
    ON r.id_municipio = d.dir_mun
  WHERE d.sigla_uf IS NOT NULL AND r.ano IS NOT NULL AND r.rede IS NOT NULL
  GROUP BY d.sigla_uf, r.ano, r.rede
)
SELECT c.sigla_uf, c.ano, c.rede, c.taxa_calculada, u.taxa_alfabetizacao AS taxa_publicada,
       {oracle_sql.round2_sql('c.taxa_calculada - u.taxa_alfabetizacao')} AS diferenca
FROM c JOIN uf u ON c.sigla_uf = {oracle_sql.code_sql('u.sigla_uf')} AND c.ano = u.ano AND c.rede = u.rede
"""
