"""Recovery of municipality codes in student records.

Codes arrive damaged (blanks, a trailing ``.0``), outdated (six digits) or not at all. The first rule that
fits gives a record its municipality: its own code once repaired, the only directory code an outdated
one abbreviates, or the only municipality that the other records of its school lead to. Records that no
rule fits go to a quarantine with the code they came with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.functions.numeric import label_flag, percent_of
from estrato.functions.text import strip_unicode, zero_pad_key
from estrato.operators.dedup import nan_columns_to_null
from estrato.operators.enrich import broadcast_if_small
from estrato.plans import oracle_sql
from estrato.session import work_dir
from estrato.sources import lake
from estrato.sources.tables import read_sources

#: Digits of an outdated code, which lacks the check digit at the end.
OLD_CODE_DIGITS = 6
#: The code of a literate student in the source table.
LITERATE = "1"


def municipality_by_code(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``municipio``, the directory code that a record's own code stands for, null if there is none."""
    codes = directory.select(zero_pad_key("id_municipio").alias("__id")).filter("__id is not null").distinct()
    short = codes.groupBy(F.substring("__id", 1, OLD_CODE_DIGITS).alias("__short")).agg(
        F.when(F.count("__id") == 1, F.first("__id")).alias("__full")
    )
    text = F.regexp_replace(strip_unicode("id_municipio"), r"\.0\z", "")
    old = F.when(F.rlike(text, F.lit(rf"\A[0-9]{{{OLD_CODE_DIGITS}}}\z")), text)
    return (
        students.withColumns({"__own": zero_pad_key(text), "__old": old})
        .join(broadcast_if_small(codes), F.col("__own") == F.col("__id"), "left")
        .join(broadcast_if_small(short), F.col("__old") == F.col("__short"), "left")
        .withColumn("municipio", F.coalesce("__id", "__full"))
        .drop("__own", "__old", "__id", "__short", "__full")
    )


def municipality_by_school(coded: DataFrame) -> DataFrame:
    """Fill a null ``municipio`` with the only one that other records of the same school have.

    Only the schools, already counted, and the records without a municipality are shuffled."""
    known = coded.filter("municipio is not null")
    schools = known.groupBy(F.col("id_escola").alias("__school")).agg(
        F.min("municipio").alias("__first"), F.max("municipio").alias("__last")
    ).filter("__first = __last")
    lost = coded.filter("municipio is null").drop("municipio")
    found = lost.join(schools, F.col("id_escola") == F.col("__school"), "left").withColumn("municipio", F.col("__first"))
    return known.unionByName(found.select(*known.columns))


def recover_municipalities(spark: SparkSession, students: DataFrame, directory: DataFrame, out_dir: str) -> DataFrame:
    """Repair student records, store them, and return the literacy rate of each municipality and year.

    ``alunos_recuperados`` holds each distinct repaired record, and in ``recuperadas`` how many source rows
    came to it under another code or none. ``alunos_sem_municipio`` holds the records left without a
    municipality, as they came; the rate counts them, repaired copies once, under a null municipality."""
    columns = students.columns
    placed = nan_columns_to_null(municipality_by_school(municipality_by_code(students, directory)))
    moved = ~zero_pad_key("id_municipio").eqNullSafe(F.col("municipio"))
    others = [c for c in columns if c != "id_municipio"]
    repaired = placed.filter("municipio is not null").withColumn("moved", moved.cast("long"))
    repaired_path, lost_path = f"{out_dir}/silver/alunos_recuperados", f"{out_dir}/quarantine/alunos_sem_municipio"
    lake.write_table(
        repaired.groupBy(F.col("municipio").alias("id_municipio"), *others).agg(F.sum("moved").alias("recuperadas")),
        repaired_path,
    )
    lake.write_table(placed.filter("municipio is null").select(*columns), lost_path)
    lost = lake.read_table(spark, lost_path).withColumn("id_municipio", F.lit(None).cast("string")).distinct()
    records = lake.read_table(spark, repaired_path).unionByName(lost.withColumn("recuperadas", F.lit(0).cast("long")))
    return records.groupBy("id_municipio", "ano").agg(
        percent_of(F.avg(label_flag("alfabetizado", LITERATE))).alias("taxa_alfabetizacao_calculada"),
        F.count(F.lit(1)).cast("long").alias("linhas"),
        F.sum("recuperadas").alias("recuperadas"),
    )


def municipality_code_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy rate per municipality and year after returning student records with damaged, outdated or
    missing codes to their municipality."""
    t = read_sources(spark, source_dir, "alunos", "diretorio_municipio")
    return recover_municipalities(spark, t["alunos"], t["diretorio_municipio"], work_dir(spark, "recovery"))


# DuckDB SQL over the source tables, stating what municipality_code_recovery returns.
MUNICIPALITY_CODE_RECOVERY_SQL = f"""
WITH ids AS (SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS id FROM diretorio_municipio),
t AS (SELECT *, regexp_replace({oracle_sql.strip_sql('id_municipio')}, '\\.0$', '') AS t FROM alunos),
coded AS (
  SELECT *, CASE WHEN {oracle_sql.pad_sql('t')} IN (SELECT id FROM ids WHERE id IS NOT NULL) THEN {oracle_sql.pad_sql('t')}
                 WHEN regexp_full_match(t, '[0-9]{{6}}') THEN
                   (SELECT CASE WHEN count(*) = 1 THEN min(id) END FROM ids WHERE starts_with(id, t.t)) END AS m
  FROM t
), schools AS (SELECT id_escola AS e, min(m) AS m FROM coded WHERE m IS NOT NULL GROUP BY 1 HAVING count(DISTINCT m) = 1),
placed AS (SELECT c.* REPLACE (coalesce(c.m, s.m) AS m) FROM coded c LEFT JOIN schools s ON c.id_escola = s.e),
records AS (
  SELECT DISTINCT m, ano, id_escola, id_aluno, caderno, serie, rede, presenca, preenchimento_caderno, alfabetizado,
         {oracle_sql.nan_null_sql('proficiencia')} AS p, {oracle_sql.nan_null_sql('peso_aluno')} AS w FROM placed
), moved AS (
  SELECT m, ano, count(*) AS n FROM placed WHERE m IS NOT NULL AND {oracle_sql.pad_sql('id_municipio')} IS DISTINCT FROM m GROUP BY 1, 2
)
SELECT r.m AS id_municipio, r.ano, {oracle_sql.rate_sql(label='1')} AS taxa_alfabetizacao_calculada,
       CAST(count(*) AS BIGINT) AS linhas, CAST(coalesce(any_value(n), 0) AS BIGINT) AS recuperadas
FROM records r LEFT JOIN moved v ON r.m = v.m AND r.ano = v.ano
GROUP BY r.m, r.ano
"""
