"""Shared pieces of the DuckDB SQL that states, over the source tables, what the
queries return. Each query's own SQL sits beside its code; these are the common expressions."""

from estrato.functions.text import UNICODE_WHITESPACE

# The white-space characters as a DuckDB string expression.
WHITESPACE = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def strip_sql(x: str) -> str:
    """DuckDB expression: ``x`` as text without leading or trailing Unicode white space."""
    return f"trim(CAST({x} AS VARCHAR), {WHITESPACE})"


def pad_sql(x: str) -> str:
    """DuckDB expression: ``x`` stripped and zero-padded to seven characters after a sign."""
    s = strip_sql(x)
    return (
        f"(CASE WHEN {s} IS NULL THEN NULL WHEN length({s}) >= 7 THEN {s} "
        f"WHEN left({s}, 1) IN ('+', '-') THEN left({s}, 1) || lpad(substr({s}, 2), 6, '0') "
        f"ELSE lpad({s}, 7, '0') END)"
    )


def code_sql(x: str) -> str:
    """DuckDB expression: a state code stripped and upper-cased."""
    return f"upper({strip_sql(x)})"


def round2_sql(x: str) -> str:
    """DuckDB expression: ``x`` rounded half to even at two decimals by scaling."""
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


def pct_sql(num: str, den: str) -> str:
    """DuckDB expression: 100 * num / den rounded as the jobs round percentages."""
    return round2_sql(f"100.0 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE)")


def nan_null_sql(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def decode_join_sql(table: str, column: str, source_alias: str = "a") -> str:
    """DuckDB join clause decoding one coded column from the dictionary slice."""
    return (
        f"LEFT JOIN (SELECT chave AS c_{column}, valor AS v_{column} FROM dicionario "
        f"WHERE id_tabela = '{table}' AND nome_coluna = '{column}') ON {source_alias}.{column} = c_{column}"
    )


STUDENTS_EXTRACT_SQL = f"""
SELECT a.ano, a.id_municipio, dm.nome AS id_municipio_nome, a.id_escola, a.id_aluno, a.caderno,
       v_serie AS serie, v_rede AS rede, v_presenca AS presenca,
       v_preenchimento_caderno AS preenchimento_caderno, v_alfabetizado AS alfabetizado,
       a.proficiencia, a.peso_aluno
FROM alunos a
LEFT JOIN (SELECT DISTINCT id_municipio AS dm_id, nome FROM diretorio_municipio) dm ON a.id_municipio = dm.dm_id
{decode_join_sql('alunos', 'serie')}
{decode_join_sql('alunos', 'rede')}
{decode_join_sql('alunos', 'presenca')}
{decode_join_sql('alunos', 'preenchimento_caderno')}
{decode_join_sql('alunos', 'alfabetizado')}
"""

CLEAN_STUDENTS_SQL = f"""
SELECT DISTINCT ano, {pad_sql('id_municipio')} AS id_municipio, id_municipio_nome, id_escola, id_aluno,
       caderno, serie, rede, presenca, preenchimento_caderno, alfabetizado,
       {nan_null_sql('proficiencia')} AS proficiencia, {nan_null_sql('peso_aluno')} AS peso_aluno
FROM ({STUDENTS_EXTRACT_SQL}) e
"""


def with_students(body: str) -> str:
    """A query over a ``clean_students`` common table expression."""
    return f"WITH clean_students AS ({CLEAN_STUDENTS_SQL})\n{body}"


def rate_sql(flag_col: str = "alfabetizado", label: str = "Sim") -> str:
    """DuckDB aggregate: percentage of rows whose column is exactly ``label``, rounded."""
    return round2_sql(f"100.0 * avg(CASE WHEN {flag_col} = '{label}' THEN 1.0 ELSE 0.0 END)")
