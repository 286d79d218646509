"""The quality gate before Gold: student records that keep every rule are trusted, the others are quarantined
with the rules they break."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.functions.text import zero_pad_key
from estrato.operators.cleaning import clean_table
from estrato.operators.enrich import broadcast_if_small
from estrato.plans import oracle_sql
from estrato.plans.schema import STUDENT_CRITICAL, STUDENT_KEY
from estrato.session import work_dir
from estrato.sources.tables import read_sources

JUDGED, OUTCOME = "alunos_avaliados", "situacao"
TRUSTED, QUARANTINED = "confiavel", "quarentena"
REPEATED_KEY, UNKNOWN_MUNICIPALITY, MISSING_VALUE = "chave_duplicada", "municipio_orfao", "nulo_critico"


def broken_rules(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Distinct student records with ``motivos``, the rules each breaks in alphabetical order, empty if none.

    ``chave_duplicada``: another record has the same student and year, null equal to null; none of them is picked as
    right. ``municipio_orfao``: the municipality is missing or unknown. ``nulo_critico``: a critical column is null.
    The keys that repeat are few next to the records, so only they are joined back."""
    records = clean_table(students)
    repeated = records.groupBy(*[F.col(k).alias(f"__{k}") for k in STUDENT_KEY]).count().filter("count > 1").drop("count")
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in STUDENT_KEY])
    known = municipalities.select(zero_pad_key("id_municipio").alias("__known")).filter("__known is not null").distinct()
    marked = records.join(repeated.withColumn("__repeated", F.lit(True)), same_key, "left").join(
        broadcast_if_small(known), F.col("id_municipio") == F.col("__known"), "left"
    )
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in STUDENT_CRITICAL])
    reasons = F.concat_ws(
        ",",
        F.when(F.col("__repeated"), REPEATED_KEY),
        F.when(F.col("__known").isNull(), UNKNOWN_MUNICIPALITY),
        F.when(missing, MISSING_VALUE),
    )
    return marked.select(*records.columns, reasons.alias("motivos"))


def apply_gate(spark: SparkSession, students: DataFrame, municipalities: DataFrame, lake_root: str) -> dict[str, DataFrame]:
    """Store the judged records and return the stored ``confiavel`` (trusted) and ``quarentena`` ones.

    Each outcome is a partition of the Silver table ``alunos_avaliados``, so all records are written once and a
    reader of either scans only its own. A rerun replaces both."""
    path = f"{lake_root}/silver/{JUDGED}"
    judged = broken_rules(students, municipalities)
    outcome = F.when(F.col("motivos") == "", TRUSTED).otherwise(QUARANTINED)
    judged.withColumn(OUTCOME, outcome).write.mode("overwrite").partitionBy(OUTCOME).parquet(path)
    stored = spark.read.schema(judged.schema.add(OUTCOME, "string")).parquet(path)
    return {o: stored.filter(F.col(OUTCOME) == o).drop(OUTCOME) for o in (TRUSTED, QUARANTINED)}


def student_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student records that break a quality rule, with the rules they break; the others are stored as trusted."""
    t = read_sources(spark, source_dir, "alunos", "municipio")
    return apply_gate(spark, t["alunos"], t["municipio"], work_dir(spark, "lake"))[QUARANTINED]


# DuckDB SQL over the source tables, stating what student_quality_gate returns.
STUDENT_QUALITY_GATE_SQL = f"""
WITH s AS (
  SELECT DISTINCT * REPLACE ({oracle_sql.pad_sql('id_municipio')} AS id_municipio, {oracle_sql.nan_null_sql('proficiencia')} AS proficiencia,
                             {oracle_sql.nan_null_sql('peso_aluno')} AS peso_aluno) FROM alunos
), r AS (
  SELECT *, concat_ws(',', CASE WHEN count(*) OVER (PARTITION BY id_aluno, ano) > 1 THEN 'chave_duplicada' END,
    CASE WHEN id_municipio IS NULL OR id_municipio NOT IN (SELECT {oracle_sql.pad_sql('id_municipio')} FROM municipio) THEN 'municipio_orfao' END,
    CASE WHEN id_municipio IS NULL OR ano IS NULL OR id_aluno IS NULL THEN 'nulo_critico' END) AS motivos
  FROM s
)
SELECT * FROM r WHERE motivos <> ''
"""
