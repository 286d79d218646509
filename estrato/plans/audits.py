"""Quality reports and audits of the Silver students, the directories and the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.functions.text import strip_unicode, zero_pad_key
from estrato.operators.cleaning import clean_table
from estrato.operators.dedup import rows_sharing_key
from estrato.operators.enrich import broadcast_if_small, count_unmatched, orphan_rows
from estrato.operators.profile import null_profile, table_volumes as volumes_of
from estrato.operators.quality import (
    check_critical_nulls, check_exact_duplicates, check_key_duplicates,
    check_referential_integrity, union_all, verdict,
)
from estrato.plans import extracts, oracle_sql, silver
from estrato.plans.schema import STUDENT_CODED, RESULT_CODED, STUDENT_CRITICAL, STUDENT_KEY
from estrato.sources.lake import LINEAGE
from estrato.sources.tables import SOURCE_TABLES, read_source, read_sources

SILVER_STUDENTS = "alfabetizacao_integrado"


def quality_checks(students: DataFrame, table_name: str = SILVER_STUDENTS) -> DataFrame:
    """Duplicate and critical-null checks of the Silver students, with the two verdicts.

    Seven rows: exact duplicates, key duplicates on (id_aluno, ano), nulls in each critical
    column, then 'duplicates_ok' and 'nulls_ok'. Failures are reported, never raised.
    """
    dup_parts = [check_exact_duplicates(students, table_name)]
    key_check = check_key_duplicates(students, table_name, STUDENT_KEY)
    if key_check is not None:
        dup_parts.append(key_check)
    duplicates = union_all(dup_parts)
    nulls = check_critical_nulls(students, table_name, STUDENT_CRITICAL)
    parts = [duplicates]
    verdicts = [verdict(duplicates, table_name, "duplicates_ok", "*")]
    if nulls is not None:
        parts.append(nulls)
        verdicts.append(verdict(nulls, table_name, "nulls_ok", ",".join(STUDENT_CRITICAL)))
    return union_all(parts + verdicts)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality report on the Silver students."""
    return quality_checks(silver.clean_students(spark, source_dir))


def student_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of missing values per column of the Silver students, visible shares only."""
    return null_profile(silver.clean_students(spark, source_dir))


def unmatched_student_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver student rows whose municipality is absent from the cleaned municipal results."""
    students = silver.clean_students(spark, source_dir)
    reference = silver.clean_entity(spark, source_dir, "municipio")
    return count_unmatched(students, reference, "id_municipio").select(
        F.col("rows").alias("linhas"), F.col("unmatched").alias("sem_municipio")
    )


def _normalised_directory_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "diretorio_municipio").select(
        zero_pad_key(F.col("id_municipio")).alias("id_municipio")
    )


def orphan_student_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver student rows whose municipality code is not in the municipality directory."""
    students = silver.clean_students(spark, source_dir)
    return orphan_rows(students, _normalised_directory_ids(spark, source_dir), "id_municipio")


def referential_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every foreign key of the lake checked against its directory, as orphan-row counts."""
    municipio_dir = clean_table(read_source(spark, source_dir, "diretorio_municipio"))
    uf_dir = clean_table(read_source(spark, source_dir, "diretorio_uf"))
    checks = [
        ("dados_alunos", silver.clean_students(spark, source_dir), "id_municipio", "diretorio_municipio", municipio_dir, "id_municipio"),
        ("municipio", silver.clean_entity(spark, source_dir, "municipio"), "id_municipio", "diretorio_municipio", municipio_dir, "id_municipio"),
        ("meta_alfabetizacao_municipio", silver.clean_entity(spark, source_dir, "meta_alfabetizacao_municipio"), "id_municipio", "diretorio_municipio", municipio_dir, "id_municipio"),
        ("uf", silver.clean_entity(spark, source_dir, "uf"), "sigla_uf", "diretorio_uf", uf_dir, "sigla"),
        ("meta_alfabetizacao_uf", silver.clean_entity(spark, source_dir, "meta_alfabetizacao_uf"), "sigla_uf", "diretorio_uf", uf_dir, "sigla"),
    ]
    parts = []
    for table, df, key, ref_table, ref, ref_key in checks:
        r = check_referential_integrity(df, ref, key, table, ref_key)
        parts.append(r.select(
            "table_name", F.lit(key).alias("column_name"), F.lit(ref_table).alias("ref_table"),
            F.col("violations").alias("orphan_rows"), "passed",
        ))
    return union_all(parts)


def key_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver student rows whose (id_aluno, ano) is shared by at least two rows."""
    return rows_sharing_key(silver.clean_students(spark, source_dir), STUDENT_KEY, "linhas_chave")


def undecoded_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null codes of the coded source columns that have no dictionary label, with the
    number of source rows holding each.

    Codes are counted per column first (partial aggregation), so only distinct codes meet
    the dictionary.
    """
    t = read_sources(spark, source_dir, "alunos", "uf", "municipio", "dicionario")
    parts = []
    for table, columns in [("alunos", STUDENT_CODED), ("municipio", RESULT_CODED), ("uf", RESULT_CODED)]:
        entries = F.array(*[
            F.struct(F.lit(c).alias("nome_coluna"), F.col(c).cast("string").alias("chave"))
            for c in columns
        ])
        codes = t[table].select(F.inline(entries)).filter(F.col("chave").isNotNull())
        counted = codes.groupBy("nome_coluna", "chave").agg(F.count(F.lit(1)).cast("long").alias("linhas"))
        parts.append(counted.select(F.lit(table).alias("id_tabela"), "nome_coluna", "chave", "linhas"))
    codes = union_all(parts)
    known = broadcast_if_small(t["dicionario"].select("id_tabela", "nome_coluna", "chave").distinct())
    return codes.join(known, ["id_tabela", "nome_coluna", "chave"], "left_anti")


def directory_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipality codes carrying more than one distinct non-null name in the directory."""
    d = read_source(spark, source_dir, "diretorio_municipio")
    grouped = d.groupBy("id_municipio").agg(
        F.count_distinct("nome").cast("long").alias("nomes"),
        F.count(F.lit(1)).cast("long").alias("linhas"),
    )
    return grouped.filter(F.col("nomes") > 1)


def dictionary_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dictionary entries listed more than once for the same table, column and code."""
    d = read_source(spark, source_dir, "dicionario")
    grouped = d.groupBy("id_tabela", "nome_coluna", "chave").agg(
        F.count(F.lit(1)).cast("long").alias("entradas"),
        F.count_distinct("valor").cast("long").alias("valores"),
    )
    return grouped.filter(F.col("entradas") > 1)


def municipality_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw student municipality codes that normalisation changes or that stay malformed, with
    their row counts and whether the directory knows the normalised code."""
    alunos = read_source(spark, source_dir, "alunos").filter(F.col("id_municipio").isNotNull())
    raw = alunos.groupBy(F.col("id_municipio").alias("id_municipio_bruto")).agg(
        F.count(F.lit(1)).cast("long").alias("linhas")
    )
    normalised = raw.withColumn("id_municipio_normalizado", zero_pad_key(F.col("id_municipio_bruto")))
    flagged = normalised.filter(
        (F.col("id_municipio_normalizado") != F.col("id_municipio_bruto"))
        | ~F.col("id_municipio_normalizado").rlike("^[0-9]{7}$")
    )
    ids = broadcast_if_small(_normalised_directory_ids(spark, source_dir).distinct().withColumn("__known", F.lit(True)))
    joined = flagged.join(ids, flagged["id_municipio_normalizado"] == ids["id_municipio"], "left")
    return joined.select(
        "id_municipio_bruto", "id_municipio_normalizado", "linhas",
        F.col("__known").isNull().alias("ausente_diretorio"),
    )


def legacy_code_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-digit legacy municipality codes in student records mapped to the one seven-digit
    directory code they abbreviate (null when none or several do)."""
    alunos = read_source(spark, source_dir, "alunos")
    trimmed = alunos.select(strip_unicode(F.col("id_municipio")).alias("v")).filter(
        F.col("v").rlike("^[0-9]{6}$")
    )
    legacy = trimmed.groupBy(F.col("v").alias("id_municipio_legado")).agg(
        F.count(F.lit(1)).cast("long").alias("linhas")
    )
    ids = _normalised_directory_ids(spark, source_dir).distinct()
    candidates = ids.groupBy(F.substring("id_municipio", 1, 6).alias("__prefix")).agg(
        F.count(F.lit(1)).alias("__n"), F.max("id_municipio").alias("__id")
    )
    candidates = broadcast_if_small(candidates)
    joined = legacy.join(candidates, legacy["id_municipio_legado"] == candidates["__prefix"], "left")
    return joined.select(
        "id_municipio_legado",
        F.when(F.col("__n") == 1, F.col("__id")).alias("id_municipio_reparado"),
        "linhas",
    )


def table_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of every source table."""
    return volumes_of(read_sources(spark, source_dir, *SOURCE_TABLES))


def entity_null_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null profile of every cleaned Silver entity, the cleaned events included; lineage
    columns are not profiled. All entities' counts are unioned into one result."""
    from estrato.plans.schema import BRONZE_ENTITIES, EVENTS_ENTITY
    from estrato.sources.events import valid_events
    from estrato.streaming.cleaning import clean_events

    frames = {"dados_alunos": silver.clean_students(spark, source_dir)}
    for e in BRONZE_ENTITIES:
        if e != "dados_alunos":
            frames[e] = silver.clean_entity(spark, source_dir, e)
    frames[EVENTS_ENTITY] = clean_events(valid_events(read_source(spark, source_dir, "eventos")))
    parts = [
        null_profile(df, LINEAGE).select(F.lit(name).alias("entity"), "column_name", "null_pct")
        for name, df in frames.items()
    ]
    return union_all(parts)


# DuckDB SQL over the source tables, stating what the audit queries return.
_STUDENT_COLUMNS = [
    "ano", "id_municipio", "id_municipio_nome", "id_escola", "id_aluno", "caderno", "serie", "rede",
    "presenca", "preenchimento_caderno", "alfabetizado", "proficiencia", "peso_aluno",
]

QUALITY_REPORT_SQL = oracle_sql.with_students("""
, counts AS (
  SELECT (SELECT count(*) FROM clean_students) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_students)) AS exact_dups,
         (SELECT count(*) FROM clean_students) - (SELECT count(*) FROM (SELECT DISTINCT id_aluno, ano FROM clean_students)) AS key_dups,
         (SELECT count(*) FILTER (WHERE id_municipio IS NULL) FROM clean_students) AS n_mun,
         (SELECT count(*) FILTER (WHERE ano IS NULL) FROM clean_students) AS n_ano,
         (SELECT count(*) FILTER (WHERE id_aluno IS NULL) FROM clean_students) AS n_aluno
)
SELECT 'alfabetizacao_integrado' AS table_name, check_name, columns, CAST(v AS BIGINT) AS violations, v = 0 AS passed
FROM counts, LATERAL (VALUES
  ('exact_duplicates', '*', exact_dups), ('key_duplicates', 'id_aluno,ano', key_dups),
  ('critical_nulls', 'id_municipio', n_mun), ('critical_nulls', 'ano', n_ano), ('critical_nulls', 'id_aluno', n_aluno)
) x(check_name, columns, v)
UNION ALL SELECT 'alfabetizacao_integrado', 'duplicates_ok', '*', CAST(exact_dups + key_dups AS BIGINT), exact_dups = 0 AND key_dups = 0 FROM counts
UNION ALL SELECT 'alfabetizacao_integrado', 'nulls_ok', 'id_municipio,ano,id_aluno', CAST(n_mun + n_ano + n_aluno AS BIGINT),
                 n_mun = 0 AND n_ano = 0 AND n_aluno = 0 FROM counts
""")

STUDENT_NULL_PROFILE_SQL = oracle_sql.with_students(
    "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {oracle_sql.pct_sql(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)')} AS null_pct "
        f"FROM clean_students HAVING count(*) > 0"
        for c in _STUDENT_COLUMNS
    ) + ") WHERE null_pct > 0"
)

# Cleaning removes no municipality key, so the cleaned results hold the padded keys of the source.
_CLEAN_MUNICIPIO_IDS = f"(SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS id_municipio FROM municipio)"

UNMATCHED_STUDENT_COUNT_SQL = oracle_sql.with_students(f"""
SELECT CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM {_CLEAN_MUNICIPIO_IDS} r WHERE r.id_municipio IS NOT DISTINCT FROM s.id_municipio)) AS BIGINT) AS sem_municipio
FROM clean_students s
""")

ORPHAN_STUDENT_ROWS_SQL = oracle_sql.with_students(f"""
SELECT s.* FROM clean_students s
WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS k FROM diretorio_municipio) d
                  WHERE d.k IS NOT DISTINCT FROM s.id_municipio)
""")

KEY_DUPLICATE_ROWS_SQL = oracle_sql.with_students("""
SELECT * FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY id_aluno, ano) AS BIGINT) AS linhas_chave FROM clean_students
) WHERE linhas_chave >= 2
""")

UNDECODED_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS id_tabela, '{col}' AS nome_coluna, CAST({col} AS VARCHAR) AS chave, CAST(count(*) AS BIGINT) AS linhas
FROM {table} t WHERE {col} IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dicionario d WHERE d.id_tabela = '{table}' AND d.nome_coluna = '{col}' AND d.chave = CAST(t.{col} AS VARCHAR))
GROUP BY {col}"""
    for table, cols in [("alunos", STUDENT_CODED), ("municipio", RESULT_CODED), ("uf", RESULT_CODED)]
    for col in cols
)

DIRECTORY_NAME_CONFLICTS_SQL = """
SELECT id_municipio, CAST(count(DISTINCT nome) AS BIGINT) AS nomes, CAST(count(*) AS BIGINT) AS linhas
FROM diretorio_municipio GROUP BY id_municipio HAVING count(DISTINCT nome) > 1
"""

DICTIONARY_CONFLICTS_SQL = """
SELECT id_tabela, nome_coluna, chave, CAST(count(*) AS BIGINT) AS entradas, CAST(count(DISTINCT valor) AS BIGINT) AS valores
FROM dicionario GROUP BY id_tabela, nome_coluna, chave HAVING count(*) > 1
"""

MUNICIPALITY_KEY_AUDIT_SQL = f"""
WITH raw AS (
  SELECT id_municipio AS bruto, {oracle_sql.pad_sql('id_municipio')} AS norm, CAST(count(*) AS BIGINT) AS linhas
  FROM alunos WHERE id_municipio IS NOT NULL GROUP BY id_municipio
)
SELECT bruto AS id_municipio_bruto, norm AS id_municipio_normalizado, linhas,
       norm NOT IN (SELECT {oracle_sql.pad_sql('id_municipio')} FROM diretorio_municipio) AS ausente_diretorio
FROM raw WHERE norm <> bruto OR NOT regexp_full_match(norm, '[0-9]{{7}}')
"""

LEGACY_CODE_REPAIR_SQL = f"""
WITH legacy AS (
  SELECT {oracle_sql.strip_sql('id_municipio')} AS v, CAST(count(*) AS BIGINT) AS linhas
  FROM alunos WHERE regexp_full_match({oracle_sql.strip_sql('id_municipio')}, '[0-9]{{6}}') GROUP BY 1
), ids AS (SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS id FROM diretorio_municipio)
SELECT v AS id_municipio_legado,
       (SELECT CASE WHEN count(*) = 1 THEN max(id) END FROM ids WHERE left(id, 6) = v) AS id_municipio_reparado,
       linhas
FROM legacy
"""

TABLE_VOLUMES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS linhas, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS BIGINT) AS colunas FROM {t}"
    for t in SOURCE_TABLES
)


def _cleaned_extract_sql(extract_sql: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB: an extract cleaned as the Silver job cleans it (keys normalised, NaN as null,
    exact duplicates removed). ``columns`` are (name, kind) with kind 'double' or 'other'."""
    select = []
    for name, kind in columns:
        if name == "id_municipio":
            select.append(f"{oracle_sql.pad_sql(name)} AS {name}")
        elif name in ("sigla_uf", "uf_sigla"):
            select.append(f"{oracle_sql.code_sql(name)} AS {name}")
        elif kind == "double":
            select.append(f"{oracle_sql.nan_null_sql(name)} AS {name}")
        else:
            select.append(name)
    return f"SELECT DISTINCT {', '.join(select)} FROM ({extract_sql}) x"


def _entity_columns():
    from estrato.plans.schema import LEVELS, TARGETS

    results = [("taxa_alfabetizacao", "double"), ("media_portugues", "double")] + [(c, "double") for c in LEVELS]
    targets = [(c, "double") for c in TARGETS]
    return {
        "uf": [("ano", "o"), ("sigla_uf", "o"), ("sigla_uf_nome", "o"), ("serie", "o"), ("rede", "o"), *results],
        "municipio": [("ano", "o"), ("id_municipio", "o"), ("id_municipio_nome", "o"), ("serie", "o"), ("rede", "o"), *results],
        "meta_alfabetizacao_brasil": [("ano", "o"), ("rede", "o"), ("taxa_alfabetizacao", "double"), *targets,
                                      ("percentual_participacao", "double")],
        "meta_alfabetizacao_uf": [("ano", "o"), ("sigla_uf", "o"), ("sigla_uf_nome", "o"), ("rede", "o"),
                                  ("taxa_alfabetizacao", "double"), *targets, ("percentual_participacao", "double")],
        "meta_alfabetizacao_municipio": [("ano", "o"), ("id_municipio", "o"), ("id_municipio_nome", "o"), ("rede", "o"),
                                         ("taxa_alfabetizacao", "double"), *targets, ("nivel_alfabetizacao", "o"),
                                         ("percentual_participacao", "double")],
    }


def _cleaned_entities_sql() -> dict[str, str]:
    from estrato.plans import events as event_plans

    sources = {
        "uf": extracts.EXTRACT_STATE_RESULTS_SQL,
        "municipio": extracts.EXTRACT_MUNICIPAL_RESULTS_SQL,
        "meta_alfabetizacao_brasil": extracts.EXTRACT_NATIONAL_TARGETS_SQL,
        "meta_alfabetizacao_uf": extracts.EXTRACT_STATE_TARGETS_SQL,
        "meta_alfabetizacao_municipio": extracts.EXTRACT_MUNICIPAL_TARGETS_SQL,
    }
    out = {"dados_alunos": oracle_sql.CLEAN_STUDENTS_SQL}
    for e, cols in _entity_columns().items():
        out[e] = _cleaned_extract_sql(sources[e], cols)
    out["streaming_eventos"] = event_plans.STREAM_CLEAN_EVENTS_SQL
    return out


def _profile_sql(entity: str, body: str, columns: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{entity}' AS entity, '{c}' AS column_name, "
        f"{oracle_sql.pct_sql(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)')} AS null_pct FROM t HAVING count(*) > 0"
        for c in columns
    )
    return f"SELECT * FROM (WITH t AS ({body}) SELECT * FROM ({parts})) WHERE null_pct > 0"


def _entity_null_profiles_sql() -> str:
    from estrato.sources.events import EVENT_COLUMNS

    cleaned = _cleaned_entities_sql()
    columns = {e: [c for c, _ in cols] for e, cols in _entity_columns().items()}
    columns["dados_alunos"] = _STUDENT_COLUMNS
    columns["streaming_eventos"] = EVENT_COLUMNS
    return " UNION ALL ".join(_profile_sql(e, cleaned[e], columns[e]) for e in cleaned)


ENTITY_NULL_PROFILES_SQL = _entity_null_profiles_sql()


def _silver_entities_sql() -> str:
    cleaned = _cleaned_entities_sql()
    return " UNION ALL ".join(
        f"SELECT '{e}' AS entity, '{c}' AS column_name, count(*) AS linhas, count(DISTINCT {c}) AS valores, "
        f"{oracle_sql.pct_sql(f'count(*) FILTER (WHERE {c} IS NULL)', 'nullif(count(*), 0)')} AS null_pct FROM ({cleaned[e]}) t"
        for e, columns in _entity_columns().items() for c, _ in columns
    )


SILVER_ENTITIES_SQL = _silver_entities_sql()


def _integrity_sql() -> str:
    cleaned = _cleaned_entities_sql()
    municipio_dir = f"(SELECT DISTINCT {oracle_sql.pad_sql('id_municipio')} AS k FROM diretorio_municipio)"
    uf_dir = "(SELECT DISTINCT sigla AS k FROM diretorio_uf)"
    checks = [
        ("dados_alunos", "id_municipio", "diretorio_municipio", municipio_dir),
        ("municipio", "id_municipio", "diretorio_municipio", municipio_dir),
        ("meta_alfabetizacao_municipio", "id_municipio", "diretorio_municipio", municipio_dir),
        ("uf", "sigla_uf", "diretorio_uf", uf_dir),
        ("meta_alfabetizacao_uf", "sigla_uf", "diretorio_uf", uf_dir),
    ]
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS ref_table, "
        f"CAST(count(*) AS BIGINT) AS orphan_rows, count(*) = 0 AS passed "
        f"FROM ({cleaned[t]}) child WHERE NOT EXISTS (SELECT 1 FROM {ref} p WHERE p.k IS NOT DISTINCT FROM child.{c})"
        for t, c, r, ref in checks
    )


REFERENTIAL_INTEGRITY_CHECK_SQL = _integrity_sql()
