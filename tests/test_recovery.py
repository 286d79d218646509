"""Recovery of municipality codes on made-up student records."""

from __future__ import annotations

import os

from estrato.plans.recovery import recover_municipalities

DIRECTORY = ["1100015", "1100023", "2200011", "2200012", "0033333"]
STUDENTS = [
    # code, school, student, label: what becomes of the code
    ("1100015", "s1", "a", "1"),  # right
    ("　 1100015.0\t", "s1", "b", "0"),  # damaged
    ("110001", "s1", "c", None),  # outdated
    (None, "s1", "d", "1"),  # from the school
    (None, "s1", "d", "1"),  # a copy
    ("9999999", "s1", "d", "1"),  # unknown, from the school, then the same record
    ("220001", "s2", "e", "1"),  # abbreviates two codes
    ("2200011", "s3", "f", "1"),
    ("1100023", "s3", "g", "0"),
    ("", "s3", "h", "1"),  # two municipalities in the school
    ("x", "s3", "h", "1"),  # lost too, and then the same record
    ("33333", "s4", "i", "1"),  # short codes are padded
]


def test_codes_return_to_their_municipality(spark, scratch):
    directory = spark.createDataFrame([(c,) for c in [*DIRECTORY, DIRECTORY[0]]], "id_municipio string")
    students = spark.createDataFrame(
        [(2024, c, s, a, v, float("nan")) for c, s, a, v in STUDENTS],
        "ano bigint, id_municipio string, id_escola string, id_aluno string, alfabetizado string, proficiencia double",
    )
    for _ in range(2):  # A rerun replaces what is stored.
        got = {tuple(r)[0]: tuple(r)[1:] for r in recover_municipalities(spark, students, directory, scratch).collect()}
    assert got == {
        "1100015": (2024, 50.0, 4, 5),
        "1100023": (2024, 0.0, 1, 0),
        "2200011": (2024, 100.0, 1, 0),
        "0033333": (2024, 100.0, 1, 0),
        None: (2024, 100.0, 2, 0),
    }
    stored = spark.read.parquet(os.path.join(scratch, "silver", "alunos_recuperados"))
    assert sorted(r.id_aluno for r in stored.collect()) == ["a", "b", "c", "d", "f", "g", "i"]
    lost = spark.read.parquet(os.path.join(scratch, "quarantine", "alunos_sem_municipio"))
    assert sorted((r.id_municipio, r.id_aluno) for r in lost.collect()) == [("", "h"), ("220001", "e"), ("x", "h")]
