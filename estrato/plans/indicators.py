"""Indicators over the Silver students: rates by state, network, school and level of
aggregation, weighted and attendance-based rates, coverage and repeat students.

All group-bys aggregate partially on each task before the shuffle. The municipality directory
enters only as distinct (municipality, state) pairs, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.functions.numeric import label_flag, percent_of
from estrato.functions.text import zero_pad_key
from estrato.operators.aggregate import rate_by_group, weighted_rate_by_group
from estrato.operators.enrich import broadcast_if_small
from estrato.plans import oracle_sql, silver
from estrato.plans.schema import YES
from estrato.sources.tables import read_source

MUNICIPALITY_YEAR = ["id_municipio", "ano"]


def state_pairs(diretorio_municipio: DataFrame) -> DataFrame:
    """Distinct (normalised municipality key, state) pairs of the municipality directory."""
    return diretorio_municipio.select(
        zero_pad_key(F.col("id_municipio")).alias("__dir_mun"), F.col("sigla_uf")
    ).distinct()


def with_state(df: DataFrame, diretorio_municipio: DataFrame) -> DataFrame:
    """Add ``sigla_uf`` to each row by its municipality key; a key in k states yields k rows,
    no match or a null key gives null."""
    pairs = broadcast_if_small(state_pairs(diretorio_municipio))
    return df.join(pairs, df["id_municipio"] == pairs["__dir_mun"], "left").drop("__dir_mun")


def _students(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_students(spark, source_dir)


def _students_with_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_state(_students(spark, source_dir), read_source(spark, source_dir, "diretorio_municipio"))


def rate_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate and number of students per state and year, states from the directory."""
    students = _students_with_state(spark, source_dir)
    return rate_by_group(students, ["sigla_uf", "ano"])


def rate_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate per year rolled up from municipality to state, country and overall.

    Students are counted per municipality and year first, so only those counts get their states and go
    through the grouping sets (state, municipality, year), (state, year), (year) and ().
    The grouping id, not a null value, tells the levels apart, so null keys inside a level
    still form their own groups.
    """
    municipalities = _students(spark, source_dir).groupBy("id_municipio", "ano").agg(
        F.sum(label_flag("alfabetizado", YES)).alias("yes"), F.count(F.lit(1)).alias("rows"), F.count("id_aluno").alias("students")
    )
    placed = with_state(municipalities, read_source(spark, source_dir, "diretorio_municipio"))
    grouped = placed.groupingSets(
        [["sigla_uf", "id_municipio", "ano"], ["sigla_uf", "ano"], ["ano"], []],
        "sigla_uf", "id_municipio", "ano",
    ).agg(
        percent_of(F.sum("yes") / F.sum("rows")).alias("taxa_alfabetizacao_calculada"),
        F.coalesce(F.sum("students"), F.lit(0)).cast("long").alias("total_alunos"),
        F.grouping_id().alias("__level"),
    )
    nivel = (
        F.when(F.col("__level") == 0, "municipio")
        .when(F.col("__level") == 2, "uf")
        .when(F.col("__level") == 6, "brasil")
        .otherwise("total")
    )
    return grouped.select(
        nivel.alias("nivel"), "sigla_uf", "id_municipio", "ano",
        "taxa_alfabetizacao_calculada", "total_alunos",
    )


def rate_by_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate per school network label and year, with students and rows."""
    return rate_by_group(_students(spark, source_dir), ["ano", "rede"], rows_name="linhas")


def rate_by_network_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate per state, school network label and year, for comparing the networks of a state."""
    return rate_by_group(_students_with_state(spark, source_dir), ["sigla_uf", "rede", "ano"])


def rate_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate and number of students per school, municipality and year."""
    return rate_by_group(_students(spark, source_dir), ["id_municipio", "ano", "id_escola"])


def weighted_rate_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate per municipality and year weighted by the student sampling weight."""
    return weighted_rate_by_group(_students(spark, source_dir), MUNICIPALITY_YEAR)


def weighted_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate per state and year weighted by the student sampling weight, states taken
    from the municipality directory (a municipality listed under k states counts under each);
    rows without a weight are left out of both sums."""
    return weighted_rate_by_group(_students_with_state(spark, source_dir), ["sigla_uf", "ano"])


def attendance_rate_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of students present at the assessment per municipality and year."""
    students = _students(spark, source_dir)
    return students.groupBy(*MUNICIPALITY_YEAR).agg(
        percent_of(F.avg(label_flag(F.col("presenca"), YES))).alias("taxa_presenca"),
        F.count(F.lit(1)).cast("long").alias("linhas"),
    )


def present_only_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate per municipality and year among students present at the assessment."""
    present = _students(spark, source_dir).filter(F.col("presenca") == F.lit(YES))
    return present.groupBy(*MUNICIPALITY_YEAR).agg(
        percent_of(F.avg(label_flag(F.col("alfabetizado"), YES))).alias("taxa_presentes"),
        F.count(F.lit(1)).cast("long").alias("presentes"),
    )


def mean_proficiency_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean proficiency score per municipality and year over rows with a score."""
    students = _students(spark, source_dir)
    return students.groupBy(*MUNICIPALITY_YEAR).agg(
        F.count("proficiencia").cast("long").alias("linhas_com_nota"),
        F.avg("proficiencia").alias("media_proficiencia"),
    )


def school_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct schools, distinct students and rows per municipality and year."""
    students = _students(spark, source_dir)
    return students.groupBy(*MUNICIPALITY_YEAR).agg(
        F.count_distinct("id_escola").cast("long").alias("escolas"),
        F.count_distinct("id_aluno").cast("long").alias("alunos"),
        F.count(F.lit(1)).cast("long").alias("linhas"),
    )


def approx_distinct_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct students per municipality and year (HyperLogLog++, 1% standard
    error), with the exact row count. Sketches merge map-side, so no id set is shuffled."""
    students = _students(spark, source_dir)
    return students.groupBy(*MUNICIPALITY_YEAR).agg(
        F.count(F.lit(1)).cast("long").alias("linhas"),
        F.approx_count_distinct("id_aluno", rsd=0.01).cast("double").alias("alunos_aprox"),
    )


def repeat_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students assessed in more than one year, with their first and last year."""
    students = _students(spark, source_dir).filter(
        F.col("id_aluno").isNotNull() & F.col("ano").isNotNull()
    )
    grouped = students.groupBy("id_aluno").agg(
        F.count_distinct("ano").cast("long").alias("anos"),
        F.count(F.lit(1)).cast("long").alias("linhas"),
        F.min("ano").alias("primeiro_ano"),
        F.max("ano").alias("ultimo_ano"),
    )
    return grouped.filter(F.col("anos") > 1)


def top_schools_by_rate(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` schools with the highest literacy rate in each municipality and year.

    Schools are aggregated first, so each window partition holds one municipality-year's
    schools, not its student rows.
    """
    from pyspark.sql import Window

    students = _students(spark, source_dir).filter(
        F.col("id_municipio").isNotNull() & F.col("ano").isNotNull() & F.col("id_escola").isNotNull()
    )
    schools = rate_by_group(
        students, ["id_municipio", "ano", "id_escola"], id_col=None, total_name=None, rows_name="linhas"
    )
    w = Window.partitionBy("id_municipio", "ano").orderBy(
        F.col("taxa_alfabetizacao_calculada").desc(), F.col("linhas").desc(), F.col("id_escola").asc()
    )
    ranked = schools.withColumn("posicao", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("posicao") <= top).select(
        "id_municipio", "ano", "posicao", "id_escola", "taxa_alfabetizacao_calculada", "linhas"
    )


# DuckDB SQL over the source tables, stating what these queries return.
STATE_PAIRS_SQL = (
    f"(SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS dir_mun, sigla_uf FROM diretorio_municipio)"
)
_STUDENTS_WITH_STATE = f"""
, sw AS (SELECT s.*, p.sigla_uf FROM clean_students s LEFT JOIN {STATE_PAIRS_SQL} p ON s.id_municipio = p.dir_mun)
"""

RATE_BY_STATE_YEAR_SQL = oracle_sql.with_students(_STUDENTS_WITH_STATE + f"""
SELECT sigla_uf, ano, {oracle_sql.rate_sql()} AS taxa_alfabetizacao_calculada,
       CAST(count(id_aluno) AS BIGINT) AS total_alunos
FROM sw GROUP BY sigla_uf, ano
""")

RATE_BY_NETWORK_STATE_SQL = oracle_sql.with_students(_STUDENTS_WITH_STATE + f"""
SELECT sigla_uf, rede, ano, {oracle_sql.rate_sql()} AS taxa_alfabetizacao_calculada,
       CAST(count(id_aluno) AS BIGINT) AS total_alunos
FROM sw GROUP BY sigla_uf, rede, ano
""")

RATE_ROLLUP_SQL = oracle_sql.with_students(_STUDENTS_WITH_STATE + f"""
SELECT CASE grouping(sigla_uf, id_municipio, ano) WHEN 0 THEN 'municipio' WHEN 2 THEN 'uf'
            WHEN 6 THEN 'brasil' ELSE 'total' END AS nivel,
       sigla_uf, id_municipio, ano, {oracle_sql.rate_sql()} AS taxa_alfabetizacao_calculada,
       CAST(count(id_aluno) AS BIGINT) AS total_alunos
FROM sw GROUP BY GROUPING SETS ((sigla_uf, id_municipio, ano), (sigla_uf, ano), (ano), ())
""")

RATE_BY_NETWORK_SQL = oracle_sql.with_students(f"""
SELECT ano, rede, {oracle_sql.rate_sql()} AS taxa_alfabetizacao_calculada,
       CAST(count(id_aluno) AS BIGINT) AS total_alunos, CAST(count(*) AS BIGINT) AS linhas
FROM clean_students GROUP BY ano, rede
""")

RATE_BY_SCHOOL_SQL = oracle_sql.with_students(f"""
SELECT id_municipio, ano, id_escola, {oracle_sql.rate_sql()} AS taxa_alfabetizacao_calculada,
       CAST(count(id_aluno) AS BIGINT) AS total_alunos
FROM clean_students GROUP BY id_municipio, ano, id_escola
""")

WEIGHTED_RATE_BY_MUNICIPALITY_SQL = oracle_sql.with_students(f"""
SELECT id_municipio, ano,
       {oracle_sql.round2_sql("100.0 * sum(CASE WHEN peso_aluno IS NOT NULL AND alfabetizado = 'Sim' THEN peso_aluno ELSE 0 END) / nullif(sum(peso_aluno), 0)")} AS taxa_ponderada,
       sum(peso_aluno) AS peso_total
FROM clean_students GROUP BY id_municipio, ano
""")

WEIGHTED_RATE_BY_STATE_SQL = oracle_sql.with_students(_STUDENTS_WITH_STATE + f"""
SELECT sigla_uf, ano,
       {oracle_sql.round2_sql("100.0 * sum(CASE WHEN peso_aluno IS NOT NULL AND alfabetizado = 'Sim' THEN peso_aluno ELSE 0 END) / nullif(sum(peso_aluno), 0)")} AS taxa_ponderada,
       sum(peso_aluno) AS peso_total
FROM sw GROUP BY sigla_uf, ano
""")

ATTENDANCE_RATE_BY_MUNICIPALITY_SQL = oracle_sql.with_students(f"""
SELECT id_municipio, ano, {oracle_sql.rate_sql('presenca')} AS taxa_presenca, CAST(count(*) AS BIGINT) AS linhas
FROM clean_students GROUP BY id_municipio, ano
""")

PRESENT_ONLY_RATE_SQL = oracle_sql.with_students(f"""
SELECT id_municipio, ano, {oracle_sql.rate_sql()} AS taxa_presentes, CAST(count(*) AS BIGINT) AS presentes
FROM clean_students WHERE presenca = 'Sim' GROUP BY id_municipio, ano
""")

MEAN_PROFICIENCY_BY_MUNICIPALITY_SQL = oracle_sql.with_students("""
SELECT id_municipio, ano, CAST(count(proficiencia) AS BIGINT) AS linhas_com_nota,
       avg(proficiencia) AS media_proficiencia
FROM clean_students GROUP BY id_municipio, ano
""")

SCHOOL_COVERAGE_SQL = oracle_sql.with_students("""
SELECT id_municipio, ano, CAST(count(DISTINCT id_escola) AS BIGINT) AS escolas,
       CAST(count(DISTINCT id_aluno) AS BIGINT) AS alunos, CAST(count(*) AS BIGINT) AS linhas
FROM clean_students GROUP BY id_municipio, ano
""")

REPEAT_STUDENTS_SQL = oracle_sql.with_students("""
SELECT id_aluno, CAST(count(DISTINCT ano) AS BIGINT) AS anos, CAST(count(*) AS BIGINT) AS linhas,
       min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
FROM clean_students WHERE id_aluno IS NOT NULL AND ano IS NOT NULL
GROUP BY id_aluno HAVING count(DISTINCT ano) > 1
""")

TOP_SCHOOLS_BY_RATE_SQL = oracle_sql.with_students(f"""
, sch AS (
  SELECT id_municipio, ano, id_escola, {oracle_sql.rate_sql()} AS taxa_alfabetizacao_calculada,
         CAST(count(*) AS BIGINT) AS linhas
  FROM clean_students
  WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND id_escola IS NOT NULL
  GROUP BY id_municipio, ano, id_escola
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id_municipio, ano
         ORDER BY taxa_alfabetizacao_calculada DESC, linhas DESC, id_escola ASC) AS BIGINT) AS posicao
  FROM sch
)
SELECT id_municipio, ano, posicao, id_escola, taxa_alfabetizacao_calculada, linhas FROM r WHERE posicao <= 3
""")
