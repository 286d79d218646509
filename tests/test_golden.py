"""Hand-worked cases: cleaning, the three Gold tables, checks and column names."""

from __future__ import annotations

import pytest

from estrato.operators.cleaning import clean_table
from estrato.operators.columns import normalize_column_names
from estrato.operators.enrich import orphan_rows
from estrato.operators.profile import null_profile
from estrato.plans import gold
from estrato.plans.audits import quality_checks

STUDENTS = [
    (2023, "3550308", "a1", "Sim"),
    (2023, " 3550308 ", "a1", "Sim"),
    (2023, "3550308", "a2", "Não"),
    (2023, "3550308", "a3", None),
    (2024, "3550308", "a1", "Sim"),
    (2024, "3550308", None, "Sim"),
    (2024, "12345", "a4", "sim"),
    (2024, "12345", "a4", "Sim"),
    (2024, "99999999", "a5", "Não"),
    (None, "3550308", "a6", "Sim"),
    (2024, None, "a7", "Não"),
]
TARGETS = [
    ("3550308", 2023, "Municipal", 60.0),
    ("3550308", 2023, "Estadual", 60.0),
    ("12345", 2024, "Municipal", 55.0),
    ("12345", 2024, "Estadual", 58.0),
    ("3550308", None, "Municipal", 61.0),
]


@pytest.fixture()
def students(spark):
    raw = spark.createDataFrame(STUDENTS, "` ANO ` long, Id_Municipio string, id_aluno string, alfabetizado string")
    return clean_table(raw)


@pytest.fixture()
def targets(spark):
    return spark.createDataFrame(
        TARGETS, "id_municipio string, ano long, rede string, meta_alfabetizacao_2024 double"
    )


def test_cleaning_removes_one_row_and_reports_nulls(spark, students):
    assert students.columns == ["ano", "id_municipio", "id_aluno", "alfabetizado"]
    assert students.count() == 10
    profile = {r.column_name: r.null_pct for r in null_profile(students).collect()}
    assert profile == {"ano": 10.0, "id_municipio": 10.0, "id_aluno": 10.0, "alfabetizado": 10.0}


def test_cleaning_is_idempotent(spark, students):
    again = clean_table(students)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, students.collect()), key=repr)


def test_gold_tables(spark, students, targets):
    indicator = gold.municipal_indicator(students)
    result = gold.attach_targets(indicator, gold.prepare_targets(targets))
    got = sorted((tuple(r) for r in result.collect()), key=repr)
    assert got == sorted([
        ("0012345", 2024, 50.0, 2, 55.0), ("0012345", 2024, 50.0, 2, 58.0),
        ("3550308", 2023, 33.33, 3, 60.0), ("3550308", 2024, 100.0, 1, None),
        ("3550308", None, 100.0, 1, 61.0), ("99999999", 2024, 0.0, 1, None),
        (None, 2024, 0.0, 1, None),
    ], key=repr)
    assert indicator.count() == 6
    trend = [tuple(r) for r in gold.rate_trend(students).collect()]
    assert trend == [(2023, 33.33), (2024, 50.0), (None, 100.0)]


def test_quality_checks(spark, students):
    report = {(r.check_name, r.columns): (r.violations, r.passed) for r in quality_checks(students).collect()}
    assert report[("exact_duplicates", "*")] == (0, True)
    assert report[("key_duplicates", "id_aluno,ano")] == (1, False)
    assert report[("critical_nulls", "id_municipio")] == (1, False)
    assert report[("critical_nulls", "ano")] == (1, False)
    assert report[("critical_nulls", "id_aluno")] == (1, False)
    assert report[("duplicates_ok", "*")] == (1, False)
    assert report[("nulls_ok", "id_municipio,ano,id_aluno")] == (3, False)


def test_orphans_match_null_only_to_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    ref = spark.createDataFrame([(1,), (None,)], "k int")
    assert [r.k for r in orphan_rows(df, ref, "k").collect()] == [2]


def test_null_profile_counts_nan_and_hides_tiny_shares(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "x double")
    assert [tuple(r) for r in null_profile(df).collect()] == [("x", 66.67)]
    many = spark.range(25_000).selectExpr("CASE WHEN id = 0 THEN NULL ELSE id END AS x")
    assert null_profile(many).count() == 0
    assert null_profile(many.limit(0)).count() == 0


def test_column_name_collision_fails_at_once(spark):
    df = spark.createDataFrame([(1, 2)], "A int, ` a` int")
    with pytest.raises(ValueError):
        normalize_column_names(df)


def test_broadcast_check_measures_bytes(spark):
    from estrato.operators.enrich import fit_broadcast

    short = spark.range(1000).selectExpr("id", "'x' AS nome")
    long = spark.range(1000).selectExpr("id", "repeat('x', 10000) AS nome")
    assert fit_broadcast([short, long], max_bytes=1_000_000) == [True, False]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from estrato.plans import audits, silver

    def run():
        students = silver.clean_students(spark, sf0001)
        return (
            sorted((tuple(r) for r in gold.municipal_indicator(students).collect()), key=repr),
            [tuple(r) for r in gold.rate_trend(students).collect()],
            sorted((tuple(r) for r in audits.quality_checks(students).collect()), key=repr),
        )

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(run())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2]
