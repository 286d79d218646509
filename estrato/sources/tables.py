"""Source tables of the literacy lake, one Parquet table per name in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw source tables the extract and landing jobs receive.
SOURCE_TABLES = (
    "alunos",
    "eventos",
    "dicionario",
    "diretorio_uf",
    "diretorio_municipio",
    "uf",
    "municipio",
    "meta_alfabetizacao_brasil",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_municipio",
)


def table_path(source_dir: str, name: str) -> str:
    """Path of a source table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one source table. Filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    """Scan several source tables by name."""
    return {n: read_source(spark, source_dir, n) for n in names}
