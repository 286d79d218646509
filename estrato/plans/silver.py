"""Silver tables: cleaned entities and the cleaned student records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estrato.operators.cleaning import clean_table
from estrato.plans import extracts, oracle_sql


def clean_students_frame(students_extract: DataFrame) -> DataFrame:
    """The Silver student table from the decoded student extract."""
    return clean_table(students_extract)


def clean_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver students: the decoded extract with normalised municipality keys, NaN scores as
    null and exact duplicate rows removed. Labels, other nulls and repeated business keys stay."""
    return clean_students_frame(extracts.extract_students(spark, source_dir))


def clean_entity(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """A Bronze entity's extract cleaned as the Silver job cleans it."""
    return clean_table(extracts.ENTITY_EXTRACTS[entity](spark, source_dir))


# DuckDB SQL over the source tables, stating what clean_students returns.
CLEAN_STUDENTS_SQL = oracle_sql.CLEAN_STUDENTS_SQL
