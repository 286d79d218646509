"""The six extracts: source tables with names from the directories and decoded labels.

Each extract keeps every source row. Names come from the distinct (key, name) pairs of a
directory matched on the raw key, labels from the dictionary slice of the source table and
column matched on the raw code; a key with k names or a code listed n times multiplies rows.
Dimensions are broadcast after a size check, so the fact table is scanned once with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrato.operators.enrich import decode_columns, dictionary_rows, directory_lookup, fit_broadcast
from estrato.plans import oracle_sql
from estrato.plans.schema import LEVELS, RESULT_CODED, STUDENT_CODED, STUDENT_COLUMNS, TARGETS
from estrato.sources.tables import read_sources


def students_extract(alunos: DataFrame, dicionario: DataFrame, diretorio_municipio: DataFrame) -> DataFrame:
    """Student records with municipality name and decoded grade, network, attendance,
    booklet completion and literacy labels."""
    small_dir, small_dict = fit_broadcast(
        [diretorio_municipio, dictionary_rows(dicionario, "alunos", STUDENT_CODED)]
    )
    named = directory_lookup(
        alunos, diretorio_municipio, "id_municipio", "id_municipio", "nome", "id_municipio_nome",
        broadcast=small_dir,
    )
    decoded = decode_columns(named, dicionario, "alunos", STUDENT_CODED, broadcast=small_dict)
    return decoded.select(*STUDENT_COLUMNS)


def municipal_results_extract(municipio: DataFrame, dicionario: DataFrame, diretorio_municipio: DataFrame) -> DataFrame:
    """Published municipal indicators with name and decoded grade and network labels."""
    small_dir, small_dict = fit_broadcast(
        [diretorio_municipio, dictionary_rows(dicionario, "municipio", RESULT_CODED)]
    )
    named = directory_lookup(
        municipio, diretorio_municipio, "id_municipio", "id_municipio", "nome", "id_municipio_nome",
        broadcast=small_dir,
    )
    decoded = decode_columns(named, dicionario, "municipio", RESULT_CODED, broadcast=small_dict)
    return decoded.select(
        "ano", "id_municipio", "id_municipio_nome", "serie", "rede",
        "taxa_alfabetizacao", "media_portugues", *LEVELS,
    )


def state_results_extract(uf: DataFrame, dicionario: DataFrame, diretorio_uf: DataFrame) -> DataFrame:
    """Published state indicators with state name and decoded grade and network labels."""
    small_dir, small_dict = fit_broadcast([diretorio_uf, dictionary_rows(dicionario, "uf", RESULT_CODED)])
    named = directory_lookup(
        uf, diretorio_uf, "sigla_uf", "sigla", "nome", "sigla_uf_nome", broadcast=small_dir
    )
    decoded = decode_columns(named, dicionario, "uf", RESULT_CODED, broadcast=small_dict)
    return decoded.select(
        "ano", "sigla_uf", "sigla_uf_nome", "serie", "rede",
        "taxa_alfabetizacao", "media_portugues", *LEVELS,
    )


def municipal_targets_extract(meta: DataFrame, diretorio_municipio: DataFrame) -> DataFrame:
    """Municipal targets for 2024 to 2030 with municipality name; the network stays as given."""
    named = directory_lookup(
        meta, diretorio_municipio, "id_municipio", "id_municipio", "nome", "id_municipio_nome"
    )
    return named.select(
        "ano", "id_municipio", "id_municipio_nome", "rede", "taxa_alfabetizacao",
        *TARGETS, "nivel_alfabetizacao", "percentual_participacao",
    )


def state_targets_extract(meta: DataFrame, diretorio_uf: DataFrame) -> DataFrame:
    """State targets for 2024 to 2030 with state name; the network stays as given."""
    named = directory_lookup(meta, diretorio_uf, "sigla_uf", "sigla", "nome", "sigla_uf_nome")
    return named.select(
        "ano", "sigla_uf", "sigla_uf_nome", "rede", "taxa_alfabetizacao",
        *TARGETS, "percentual_participacao",
    )


def national_targets_extract(meta: DataFrame) -> DataFrame:
    """National targets for 2024 to 2030, as published."""
    return meta.select("ano", "rede", "taxa_alfabetizacao", *TARGETS, "percentual_participacao")


# Query entry points over a source folder.

def extract_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student records with names and labels (entity ``dados_alunos``)."""
    t = read_sources(spark, source_dir, "alunos", "dicionario", "diretorio_municipio")
    return students_extract(t["alunos"], t["dicionario"], t["diretorio_municipio"])


def extract_municipal_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published municipal indicators with names and labels (entity ``municipio``)."""
    t = read_sources(spark, source_dir, "municipio", "dicionario", "diretorio_municipio")
    return municipal_results_extract(t["municipio"], t["dicionario"], t["diretorio_municipio"])


def extract_state_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published state indicators with names and labels (entity ``uf``)."""
    t = read_sources(spark, source_dir, "uf", "dicionario", "diretorio_uf")
    return state_results_extract(t["uf"], t["dicionario"], t["diretorio_uf"])


def extract_municipal_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal targets with names (entity ``meta_alfabetizacao_municipio``)."""
    t = read_sources(spark, source_dir, "meta_alfabetizacao_municipio", "diretorio_municipio")
    return municipal_targets_extract(t["meta_alfabetizacao_municipio"], t["diretorio_municipio"])


def extract_state_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """State targets with names (entity ``meta_alfabetizacao_uf``)."""
    t = read_sources(spark, source_dir, "meta_alfabetizacao_uf", "diretorio_uf")
    return state_targets_extract(t["meta_alfabetizacao_uf"], t["diretorio_uf"])


def extract_national_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """National targets (entity ``meta_alfabetizacao_brasil``)."""
    t = read_sources(spark, source_dir, "meta_alfabetizacao_brasil")
    return national_targets_extract(t["meta_alfabetizacao_brasil"])


# Builders of each Bronze entity from a source folder, in storing order.
ENTITY_EXTRACTS = {
    "uf": extract_state_results,
    "municipio": extract_municipal_results,
    "meta_alfabetizacao_brasil": extract_national_targets,
    "meta_alfabetizacao_uf": extract_state_targets,
    "meta_alfabetizacao_municipio": extract_municipal_targets,
    "dados_alunos": extract_students,
}


# DuckDB SQL over the source tables, stating what the extracts return.
def _extract_sql(source: str, key: str, dir_table: str, dir_key: str, name_col: str,
                 decoded: list[str], table: str, columns: list[str]) -> str:
    joins = "\n".join(oracle_sql.decode_join_sql(table, c) for c in decoded)
    select = ", ".join(
        f"v_{c} AS {c}" if c in decoded else (f"dm.nome AS {name_col}" if c == name_col else f"a.{c}")
        for c in columns
    )
    return (
        f"SELECT {select} FROM {source} a "
        f"LEFT JOIN (SELECT DISTINCT {dir_key} AS dm_id, nome FROM {dir_table}) dm ON a.{key} = dm.dm_id\n{joins}"
    )


_RESULTS = ["taxa_alfabetizacao", "media_portugues", *LEVELS]
EXTRACT_STUDENTS_SQL = oracle_sql.STUDENTS_EXTRACT_SQL
EXTRACT_MUNICIPAL_RESULTS_SQL = _extract_sql(
    "municipio", "id_municipio", "diretorio_municipio", "id_municipio", "id_municipio_nome", RESULT_CODED,
    "municipio", ["ano", "id_municipio", "id_municipio_nome", "serie", "rede", *_RESULTS],
)
EXTRACT_STATE_RESULTS_SQL = _extract_sql(
    "uf", "sigla_uf", "diretorio_uf", "sigla", "sigla_uf_nome", RESULT_CODED,
    "uf", ["ano", "sigla_uf", "sigla_uf_nome", "serie", "rede", *_RESULTS],
)
EXTRACT_MUNICIPAL_TARGETS_SQL = _extract_sql(
    "meta_alfabetizacao_municipio", "id_municipio", "diretorio_municipio", "id_municipio", "id_municipio_nome", [],
    "", ["ano", "id_municipio", "id_municipio_nome", "rede", "taxa_alfabetizacao", *TARGETS,
         "nivel_alfabetizacao", "percentual_participacao"],
)
EXTRACT_STATE_TARGETS_SQL = _extract_sql(
    "meta_alfabetizacao_uf", "sigla_uf", "diretorio_uf", "sigla", "sigla_uf_nome", [],
    "", ["ano", "sigla_uf", "sigla_uf_nome", "rede", "taxa_alfabetizacao", *TARGETS, "percentual_participacao"],
)
EXTRACT_NATIONAL_TARGETS_SQL = (
    f"SELECT ano, rede, taxa_alfabetizacao, {', '.join(TARGETS)}, percentual_participacao FROM meta_alfabetizacao_brasil"
)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the student extract, ordered by every column so the preview is
    the same on every run."""
    from estrato.operators.profile import preview_rows as top_rows

    return top_rows(extract_students(spark, source_dir), n)


PREVIEW_ROWS_SQL = (
    f"SELECT * FROM ({EXTRACT_STUDENTS_SQL}) x ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in STUDENT_COLUMNS)
    + " LIMIT 5"
)


# Columns of the preview of all extracts, in order.
PREVIEW_COLUMNS = [
    "ano", "sigla_uf", "sigla_uf_nome", "id_municipio", "id_municipio_nome", "id_escola", "id_aluno", "caderno", "serie",
    "rede", "presenca", "preenchimento_caderno", "alfabetizado", "proficiencia", "peso_aluno", *_RESULTS, *TARGETS,
    "nivel_alfabetizacao", "percentual_participacao",
]


def preview_extracts(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each of the six extracts, numbered, ordered by all their columns. Columns that an
    extract lacks are null."""
    from estrato.operators.profile import preview_rows as top_rows

    parts = []
    for entity, extract in ENTITY_EXTRACTS.items():
        top = top_rows(extract(spark, source_dir), n)
        order = Window.partitionBy(F.lit(entity)).orderBy(*[F.col(c).asc_nulls_last() for c in top.columns])
        parts.append(top.select(F.lit(entity).alias("entity"), F.row_number().over(order).cast("long").alias("posicao"), "*"))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.select("entity", "posicao", *PREVIEW_COLUMNS)


PREVIEW_EXTRACTS_SQL = (
    f"SELECT entity, posicao, {', '.join(PREVIEW_COLUMNS)} FROM ("
    + " UNION ALL BY NAME ".join(
        f"(SELECT '{entity}' AS entity, row_number() OVER () AS posicao, * FROM (SELECT * FROM ({sql}) x ORDER BY ALL ASC NULLS LAST LIMIT 5) y)"
        for entity, sql in {
            "uf": EXTRACT_STATE_RESULTS_SQL,
            "municipio": EXTRACT_MUNICIPAL_RESULTS_SQL,
            "meta_alfabetizacao_brasil": EXTRACT_NATIONAL_TARGETS_SQL,
            "meta_alfabetizacao_uf": EXTRACT_STATE_TARGETS_SQL,
            "meta_alfabetizacao_municipio": EXTRACT_MUNICIPAL_TARGETS_SQL,
            "dados_alunos": EXTRACT_STUDENTS_SQL,
        }.items()
    )
    + ")"
)
