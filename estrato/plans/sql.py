"""SQL over the source tables: a caller's text, with common table expressions and
subqueries, run by Spark SQL against the source tables registered as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estrato.sources.tables import SOURCE_TABLES, read_source


def register_sources(spark: SparkSession, source_dir: str) -> None:
    """Make every source table of ``source_dir`` a temporary view under its own name."""
    for name in SOURCE_TABLES:
        read_source(spark, source_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, source_dir: str, text: str) -> DataFrame:
    """Run SQL text over the source tables; Catalyst plans it like any DataFrame query."""
    register_sources(spark, source_dir)
    return spark.sql(text)


# Municipalities whose attending students read better than the mean municipality of the year.
ABOVE_MEAN_MUNICIPALITIES_SQL = """
WITH rates AS (
    SELECT id_municipio, ano, COUNT(*) AS students,
           AVG(CAST(CASE WHEN alfabetizado = '1' THEN 100 ELSE 0 END AS DOUBLE)) AS rate
    FROM alunos
    WHERE presenca = '1'
    GROUP BY id_municipio, ano
)
SELECT r.ano, r.id_municipio, r.students, r.rate
FROM rates AS r
JOIN (SELECT ano, AVG(rate) AS mean_rate FROM rates GROUP BY ano) AS years ON years.ano = r.ano
WHERE r.rate > years.mean_rate + 0.001
"""


def sql_extract(spark: SparkSession, source_dir: str, text: str = ABOVE_MEAN_MUNICIPALITIES_SQL) -> DataFrame:
    """Run SQL text over the source tables; by default, list the municipalities whose literacy rate
    among attending students is above the year's mean."""
    return run_sql(spark, source_dir, text)
