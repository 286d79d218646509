"""The municipal indicator as of past days and kept up to date, on made-up student snapshots."""

from __future__ import annotations

import os

import pytest

from estrato.plans.refresh import refresh_indicator
from estrato.plans.revisions import indicator_as_of, revision_report
from estrato.sources import lake

COLUMNS = "id_municipio string, ano bigint, id_aluno string, alfabetizado string"


def _store(spark, entity, day, rows):
    lake.write_snapshot(spark.createDataFrame(rows, COLUMNS), entity, day, "made-up")


def test_only_revised_results_are_listed(spark, scratch):
    entity = os.path.join(scratch, "dados_alunos")
    kept = [("1", 2024, "a", "Sim"), ("1", 2024, "b", "Não"), (None, 2024, "c", "Sim")]
    _store(spark, entity, "2026-01-10", [*kept, ("2", 2024, "d", "Sim"), ("3", 2024, "e", "Não")])
    _store(spark, entity, "2026-01-20", [*kept, kept[0], (None, 2024, None, "Não"), ("3", 2024, "e", "Não"), ("4", 2023, "f", None)])
    report = revision_report(spark, entity, "2026-01-19", "2026-02-01")
    assert report.columns == ["id_municipio", "ano", "taxa_a", "taxa_b", "total_a", "total_b"]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in report.collect()}
    # A repeated row (municipality 1) revises nothing; a student without an id changes only the rate.
    assert got == {
        (None, 2024): (100.0, 50.0, 1, 1),
        ("0000002", 2024): (100.0, None, 1, None),
        ("0000004", 2023): (None, 0.0, None, 1),
    }
    swapped = {tuple(r)[:2]: tuple(r)[2:] for r in revision_report(spark, entity, "2026-02-01", "2026-01-10").collect()}
    assert swapped == {k: (b, a, d, c) for k, (a, b, c, d) in got.items()}
    assert revision_report(spark, entity, "2026-01-10", "2026-01-19").count() == 0
    with pytest.raises(FileNotFoundError):
        revision_report(spark, entity, "2026-01-09", "2026-02-01")
    assert [s.day for s in lake.list_snapshots(spark, entity)] == ["2026-01-10", "2026-01-20"]


def test_refresh_dates_rows_and_equals_a_rebuild(spark, scratch):
    entity, table = os.path.join(scratch, "dados_alunos"), os.path.join(scratch, "gold")
    first = [("1", 2024, "a", "Sim"), (" 1", 2024, "a", "Sim"), ("2", 2024, "b", "Não"), ("3", 2024, "c", "Sim"), (None, 2024, "d", "Sim")]
    second = [*first[:1], *first[2:3], (None, 2024, "d", "Não"), ("4", 2024, "e", "Sim")]
    days = {"2026-01-10": first, "2026-01-20": second, "2026-01-30": [*second, second[0]]}
    for day, rows in days.items():
        _store(spark, entity, day, rows)
        got = {tuple(r)[:2]: (*tuple(r)[2:4], str(r.atualizado_em)) for r in refresh_indicator(spark, entity, table).collect()}
        rebuilt = indicator_as_of(spark, entity, day).collect()
        assert {k: v[:2] for k, v in got.items()} == {tuple(r)[:2]: tuple(r)[2:] for r in rebuilt}
    # Municipality 1 only lost and regained copies, 3 left, 4 came, and the rate without a municipality fell.
    assert got == {
        ("0000001", 2024): (100.0, 1, "2026-01-10"), ("0000002", 2024): (0.0, 1, "2026-01-10"),
        (None, 2024): (0.0, 1, "2026-01-20"), ("0000004", 2024): (100.0, 1, "2026-01-20"),
    }
    before = sorted(os.listdir(table))
    refresh_indicator(spark, entity, table)
    assert sorted(os.listdir(table)) == before
