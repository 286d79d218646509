"""The quality gate on made-up student records."""

from __future__ import annotations

from estrato.plans.gate import QUARANTINED, TRUSTED, apply_gate


def test_records_are_trusted_or_quarantined_with_their_reasons(spark, scratch):
    rows = [
        ("a", 2024, "1", "x"), ("a", 2024, "0000001 ", "x"),  # one record once cleaned: trusted
        ("b", 2024, "1", "x"), ("b", 2024, "1", "y"), (None, 2024, "1", "x"), (None, 2024, "1", "y"),
        ("c", 2024, "9", "x"), ("d", 2024, None, "x"), ("a", 2023, "1", "x"),
    ]
    students = spark.createDataFrame(rows, "id_aluno string, ano bigint, id_municipio string, serie string")
    known = spark.createDataFrame([("1",), ("1 ",), (None,)], "id_municipio string")
    for _ in range(2):  # A rerun replaces both tables.
        tables = {k: sorted((tuple(r) for r in df.collect()), key=repr) for k, df in apply_gate(spark, students, known, scratch).items()}
    assert tables[TRUSTED] == [("a", 2023, "0000001", "x", ""), ("a", 2024, "0000001", "x", "")]
    both = "chave_duplicada,nulo_critico"
    assert tables[QUARANTINED] == sorted([
        ("b", 2024, "0000001", "x", "chave_duplicada"), ("b", 2024, "0000001", "y", "chave_duplicada"),
        (None, 2024, "0000001", "x", both), (None, 2024, "0000001", "y", both),
        ("c", 2024, "0000009", "x", "municipio_orfao"), ("d", 2024, None, "x", "municipio_orfao,nulo_critico"),
    ], key=repr)
    none = apply_gate(spark, students.limit(0), known, f"{scratch}/empty")
    assert [df.count() for df in none.values()] == [0, 0]
