"""Proficiency scores: agreement of the literacy label with the score cut-off, the cut-off that
best reproduces the labels, quantiles per state and mean scores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrato.functions.numeric import label_flag, percent_ratio
from estrato.operators.enrich import join_null_safe
from estrato.operators.scan import prefix_sum_before
from estrato.plans import indicators, oracle_sql, silver
from estrato.plans.schema import NO, YES
from estrato.session import work_dir
from estrato.sources.tables import read_source

# Score at or above which a student is literate.
LITERACY_CUTOFF = 743.0


def assessed_students(students: DataFrame) -> DataFrame:
    """Rows with a year, present at the assessment, with a score and a yes/no literacy label."""
    return students.filter(
        F.col("ano").isNotNull()
        & (F.col("presenca") == F.lit(YES))
        & F.col("proficiencia").isNotNull()
        & ~F.isnan(F.col("proficiencia"))
        & F.col("alfabetizado").isin(YES, NO)
    )


def label_cutoff_consistency(spark: SparkSession, source_dir: str, cutoff: float = LITERACY_CUTOFF) -> DataFrame:
    """Per year, how often the literacy label agrees with the score cut-off that defines it."""
    rows = assessed_students(silver.clean_students(spark, source_dir))
    agrees = (F.col("proficiencia") >= F.lit(cutoff)) == (F.col("alfabetizado") == F.lit(YES))
    grouped = rows.groupBy("ano").agg(
        F.count(F.lit(1)).cast("long").alias("linhas"),
        F.count_if(agrees).cast("long").alias("concordantes"),
    )
    return grouped.withColumn("concordancia_pct", percent_ratio("concordantes", "linhas"))


def best_cutoff(rows: DataFrame, period: str = "ano", score: str = "proficiencia", label: str = "alfabetizado") -> DataFrame:
    """Per period, the score cut-off c among the observed scores that maximises the rows where
    (score >= c) holds exactly when the label is 'Sim'; the smallest c on ties.

    For a cut-off c, hits(c) = literate rows scoring >= c + other rows scoring < c
    = all literate rows + sum over scores below c of (other - literate). Rows are first
    counted per distinct score, then that sum is a prefix sum over the ordered scores,
    computed in blocks so that no task holds a whole period.
    """
    yes = label_flag(F.col(label), YES)
    per_score = rows.groupBy(period, score).agg(
        F.sum(yes).alias("__yes"), F.count(F.lit(1)).alias("__rows")
    ).withColumn("__gain", F.col("__rows") - 2 * F.col("__yes"))
    # The scan stores the scores, so the totals come from there and not from the students again.
    scanned = prefix_sum_before(per_score, [period], score, "__gain", "__before")
    totals = scanned.groupBy(period).agg(
        F.sum("__yes").alias("__all_yes"), F.sum("__rows").cast("long").alias("linhas")
    )
    hits = join_null_safe(scanned, totals, [period]).withColumn(
        "__hits", F.col("__all_yes") + F.col("__before")
    )
    best = hits.groupBy(period).agg(
        F.max(F.struct(F.col("__hits"), (-F.col(score)).alias("__neg"))).alias("__best"),
        F.first("linhas").alias("linhas"),
    )
    return best.select(
        period,
        (-F.col("__best.__neg")).alias("corte"),
        F.col("__best.__hits").cast("long").alias("acertos"),
        "linhas",
        percent_ratio(F.col("__best.__hits"), F.col("linhas")).alias("concordancia_pct"),
    )


def proficiency_cutoff_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the proficiency cut-off that best reproduces the labels of assessed students."""
    return best_cutoff(assessed_students(silver.clean_students(spark, source_dir)))


def proficiency_quantiles_by_state(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of scores per state and year (mergeable
    quantile sketches, rank error about 1 / ``accuracy``), with the exact row count."""
    students = indicators.with_state(
        silver.clean_students(spark, source_dir), read_source(spark, source_dir, "diretorio_municipio")
    ).filter(F.col("proficiencia").isNotNull() & ~F.isnan(F.col("proficiencia")))
    grouped = students.groupBy("sigla_uf", "ano").agg(
        F.count(F.lit(1)).cast("long").alias("linhas"),
        F.percentile_approx("proficiencia", [0.5, 0.9], accuracy).alias("__q"),
    )
    return grouped.select(
        "sigla_uf", "ano", "linhas", F.col("__q")[0].alias("mediana"), F.col("__q")[1].alias("p90")
    )


def nested_spread(groups: DataFrame, levels: Sequence[str], period: str = "ano") -> DataFrame:
    """Per period and level, the number of groups and the sum over all rows of (mean of the row's group -
    mean of the group around it) squared, plus the rows' own spread as the last level ``aluno``.

    ``groups`` has one row per innermost group with ``n`` rows, their ``mean`` and ``spread``, the sum of
    their squared distances from it. ``levels`` names the nesting columns from the outermost. Means are
    merged level by level and distances taken from them, never from differences of large sums, so
    the result does not depend on how high the scores are."""
    def counted(level: str, df: DataFrame, count: Column, spread: str) -> DataFrame:
        return df.groupBy(period).agg(count.cast("long").alias("grupos"), F.sum(spread).alias("dispersao")).withColumn(
            "nivel", F.lit(level)
        )

    parts, names = [counted("aluno", groups, F.sum("n"), "spread")], list(levels)
    while names:
        level = names.pop()
        around = Window.partitionBy(period, *names)
        mean = F.sum(F.col("n") * F.col("mean")).over(around) / F.sum("n").over(around)
        placed = groups.withColumn("outer", mean).withColumn("between", F.col("n") * F.pow(F.col("mean") - F.col("outer"), F.lit(2)))
        parts.append(counted(level, placed, F.count(F.lit(1)), "between"))
        groups = placed.groupBy(period, *names).agg(F.sum("n").alias("n"), F.first("outer").alias("mean"))
    return reduce(DataFrame.unionByName, parts)


def proficiency_inequality_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each year's spread in proficiency lies between states, between the municipalities of a
    state, between the schools of a municipality and between the students of a school, in percent."""
    scored = silver.clean_students(spark, source_dir).filter(F.col("proficiencia").isNotNull())
    schools = scored.groupBy("ano", "id_municipio", "id_escola").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("proficiencia").alias("mean"),
        (F.var_pop("proficiencia") * F.count(F.lit(1))).alias("spread"),
        F.min("proficiencia").alias("least"),
        F.max("proficiencia").alias("most"),
    )
    placed = indicators.with_state(schools, read_source(spark, source_dir, "diretorio_municipio"))
    # The schools are few next to the students; every level reads them from the shared folder.
    path = f"{work_dir(spark, 'inequality')}/schools"
    placed.write.parquet(path)
    groups = spark.read.parquet(path)
    nesting = {"sigla_uf": "uf", "id_municipio": "municipio", "id_escola": "escola"}
    spread = nested_spread(groups, list(nesting)).replace(nesting, subset=["nivel"])
    years = groups.groupBy("ano").agg((F.min("least") < F.max("most")).alias("differ"))
    total = spread.groupBy("ano").agg(F.sum("dispersao").alias("total"))
    joined = join_null_safe(join_null_safe(spread, total, ["ano"]), years, ["ano"])
    return joined.select(
        "ano", "nivel", "grupos", F.when(F.col("differ"), percent_ratio("dispersao", "total")).alias("parte_pct")
    )


# DuckDB SQL over the source tables, stating what these queries return.
_ASSESSED = """
, assessed AS (
  SELECT * FROM clean_students
  WHERE ano IS NOT NULL AND presenca = 'Sim' AND proficiencia IS NOT NULL AND NOT isnan(proficiencia)
    AND alfabetizado IN ('Sim', 'Não')
)
"""

LABEL_CUTOFF_CONSISTENCY_SQL = oracle_sql.with_students(_ASSESSED + f"""
SELECT ano, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(*) FILTER (WHERE (proficiencia >= 743) = (alfabetizado = 'Sim')) AS BIGINT) AS concordantes,
       {oracle_sql.pct_sql("count(*) FILTER (WHERE (proficiencia >= 743) = (alfabetizado = 'Sim'))", "count(*)")} AS concordancia_pct
FROM assessed GROUP BY ano
""")

PROFICIENCY_CUTOFF_ESTIMATE_SQL = oracle_sql.with_students(_ASSESSED + f"""
, cand AS (SELECT DISTINCT ano, proficiencia AS c FROM assessed)
, hits AS (
  SELECT cand.ano, cand.c,
         CAST(count(*) FILTER (WHERE (a.proficiencia >= cand.c) = (a.alfabetizado = 'Sim')) AS BIGINT) AS acertos,
         CAST(count(*) AS BIGINT) AS linhas
  FROM cand JOIN assessed a ON a.ano = cand.ano
  GROUP BY cand.ano, cand.c
)
SELECT ano, arg_max(c, acertos * 1e12 - c) AS corte, max(acertos) AS acertos, max(linhas) AS linhas,
       {oracle_sql.pct_sql('max(acertos)', 'max(linhas)')} AS concordancia_pct
FROM hits GROUP BY ano
""")

PROFICIENCY_INEQUALITY_BY_LEVEL_SQL = oracle_sql.with_students(f"""
, scored AS (
  SELECT s.ano, p.sigla_uf, s.id_municipio, s.id_escola, s.proficiencia AS x
  FROM clean_students s LEFT JOIN {indicators.STATE_PAIRS_SQL} p ON s.id_municipio = p.dir_mun
  WHERE proficiencia IS NOT NULL
), means AS (
  SELECT *, avg(x) OVER (PARTITION BY ano) AS m0, avg(x) OVER (PARTITION BY ano, sigla_uf) AS m1,
         avg(x) OVER (PARTITION BY ano, sigla_uf, id_municipio) AS m2,
         avg(x) OVER (PARTITION BY ano, sigla_uf, id_municipio, id_escola) AS m3
  FROM scored
), years AS (
  SELECT ano, sum((m1 - m0) ** 2) AS uf, sum((m2 - m1) ** 2) AS municipio, sum((m3 - m2) ** 2) AS escola,
         sum((x - m3) ** 2) AS aluno, min(x) < max(x) AS differ,
         count(DISTINCT (sigla_uf, 0)) AS n_uf, count(DISTINCT (sigla_uf, id_municipio)) AS n_municipio,
         count(DISTINCT (sigla_uf, id_municipio, id_escola)) AS n_escola, count(*) AS n_aluno
  FROM means GROUP BY ano
)
SELECT ano, nivel, CAST(grupos AS BIGINT) AS grupos,
       CASE WHEN differ THEN {oracle_sql.pct_sql('v', '(uf + municipio + escola + aluno)')} END AS parte_pct
FROM years, LATERAL (VALUES ('uf', n_uf, uf), ('municipio', n_municipio, municipio), ('escola', n_escola, escola),
                            ('aluno', n_aluno, aluno)) l(nivel, grupos, v)
""")
