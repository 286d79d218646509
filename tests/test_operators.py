"""Edge cases of the enrichment joins and the quality checks on small built tables."""

from __future__ import annotations

from estrato.operators.enrich import decode_columns, directory_lookup
from estrato.operators.quality import (
    check_critical_nulls, check_key_duplicates, check_referential_integrity,
)
from estrato.plans.audits import quality_checks


def test_decoding_keeps_rows_and_multiplies_repeated_entries(spark):
    dictionary = spark.createDataFrame([
        ("alunos", "rede", "1", "Federal"),
        ("alunos", "rede", "3", "Municipal"),
        ("alunos", "rede", "3", "Municipal"),
        ("uf", "rede", "2", "Estadual (agregada)"),
    ], "id_tabela string, nome_coluna string, chave string, valor string")
    rows = spark.createDataFrame([(1, "1"), (2, "9"), (3, None), (4, "2"), (5, "3")], "k int, rede string")
    got = sorted((tuple(r) for r in decode_columns(rows, dictionary, "alunos", ["rede"]).collect()), key=repr)
    assert got == sorted([(1, "Federal"), (2, None), (3, None), (4, None), (5, "Municipal"), (5, "Municipal")], key=repr)


def test_directory_lookup_uses_distinct_pairs(spark):
    directory = spark.createDataFrame(
        [("A", "Alfa"), ("A", "Alfa"), ("B", "Beta"), ("B", "BETA"), ("C", None)], "sigla string, nome string"
    )
    rows = spark.createDataFrame([("A",), ("B",), ("C",), ("a",), (None,)], "sigla_uf string")
    got = sorted(
        (tuple(r) for r in directory_lookup(rows, directory, "sigla_uf", "sigla", "nome", "sigla_uf_nome").collect()),
        key=repr,
    )
    assert got == sorted([("A", "Alfa"), ("B", "Beta"), ("B", "BETA"), ("C", None), ("a", None), (None, None)], key=repr)


def test_key_check_uses_the_columns_present(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "id_aluno int, other string")
    report = check_key_duplicates(df, "t", ["id_aluno", "ano"]).first()
    assert (report.columns, report.violations, report.passed) == ("id_aluno", 1, False)
    assert check_key_duplicates(df, "t", ["missing"]) is None


def test_only_exact_duplicates_decide_when_no_key_column_exists(spark):
    df = spark.createDataFrame([("a",), ("a",)], "x string")
    report = {r.check_name: (r.violations, r.passed) for r in quality_checks(df).collect()}
    assert "key_duplicates" not in report and "critical_nulls" not in report
    assert report["exact_duplicates"] == (1, False)
    assert report["duplicates_ok"] == (1, False)


def test_absent_columns_skip_null_checks_and_fail_integrity(spark):
    df = spark.createDataFrame([(1,)], "ano int")
    nulls = check_critical_nulls(df, "t", ["id_municipio", "ano"])
    assert [(r.columns, r.violations) for r in nulls.collect()] == [("ano", 0)]
    ref = spark.createDataFrame([("1",)], "id_municipio string")
    integrity = check_referential_integrity(df, ref, "id_municipio", "t").first()
    assert integrity.violations is None and integrity.passed is False
