"""Layer jobs end to end on the smallest tables: a same-day rerun gives the same rows and one
snapshot per day, Gold matches the queries it stores, and a missing entity fails loudly."""

from __future__ import annotations

import json
import os

import pytest

from estrato.plans import audits, gold, jobs
from estrato.plans.schema import BRONZE_ENTITIES
from estrato.session import work_dir
from estrato.sources import lake


def test_refresh_twice_is_idempotent(spark, sf0001, scratch):
    root = os.path.join(scratch, "lake")
    first = sorted(tuple(r) for r in jobs.run_lake_refresh(spark, sf0001, root, "2026-03-01").collect())
    second = sorted(tuple(r) for r in jobs.run_lake_refresh(spark, sf0001, root, "2026-03-01").collect())
    assert first == second
    assert [s.day for s in lake.list_snapshots(spark, os.path.join(root, "bronze", "dados_alunos"))] == ["2026-03-01"]
    report = spark.read.parquet(os.path.join(root, "silver", "quality_report"))
    assert report.count() == 7
    stored = spark.read.parquet(os.path.join(root, "gold", "indicador_por_municipio"))
    expected = gold.rate_by_municipality_year(spark, sf0001)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    trend = [tuple(r) for r in spark.read.parquet(os.path.join(root, "gold", "evolucao_temporal")).collect()]
    assert trend == [tuple(r) for r in gold.yearly_rate_trend(spark, sf0001).collect()]


def test_bronze_counts_match_the_extracts(spark, sf0001, scratch):
    from estrato.plans import extracts

    root = os.path.join(scratch, "lake")
    counts = {r.entity: r.row_count for r in jobs.run_bronze_ingest(spark, sf0001, root, "2026-03-02").collect()}
    for entity, build in extracts.ENTITY_EXTRACTS.items():
        assert counts[entity] == build(spark, sf0001).count()
    stored = lake.read_latest_snapshot(spark, os.path.join(root, "bronze", "uf"))
    assert {r._ingestion_date for r in stored.select("_ingestion_date").distinct().collect()} == {"2026-03-02"}
    assert {r._source for r in stored.select("_source").distinct().collect()} == {"basedosdados_batch"}


def test_silver_without_a_snapshot_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.run_silver_build(spark, os.path.join(scratch, "empty-lake"))


def test_quality_report_is_stored_beside_silver(spark, odd):
    report = jobs.quality_report(spark, odd)
    assert all("/silver/quality_report/" in f for f in report.inputFiles())
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, audits.quality_report(spark, odd).collect()))


def _store_bronze(spark, root, **rows):
    """Made-up Bronze snapshots of all entities; those not given have no rows."""
    for entity in BRONZE_ENTITIES:
        df = spark.createDataFrame(rows.get(entity, []), "id_municipio string, sigla_uf string, taxa double")
        lake.write_snapshot(df, os.path.join(root, "bronze", entity), "2026-01-01", "made-up")


def test_silver_counts_on_hand_worked_rows(spark, scratch):
    nan = float("nan")
    _store_bronze(
        spark, scratch,
        dados_alunos=[("1", "sp", 1.0), (" 0000001 ", "SP", 1.0), ("2", "SP", nan), ("2", "SP", None), (None, None, None), ("9", "RJ", 2.0)],
        municipio=[("1", "SP", 1.0), ("1", "SP", 1.0), ("0000002", "SP", 2.0)],
        uf=[(None, " sp", nan), (None, "SP", None), (None, "sp", 3.0)],
    )
    expected = {
        "dados_alunos": (6, 2, 4, 2),  # the municipalities 9 and null are not in the results
        "municipio": (3, 1, 2, None),
        "uf": (3, 1, 2, None),
        "streaming_eventos": (0, 0, 0, None),
        **{e: (0, 0, 0, None) for e in BRONZE_ENTITIES if e.startswith("meta")},
    }
    for _ in range(2):  # A rerun replaces what is stored.
        got = {r.entity: tuple(r)[1:] for r in jobs.run_silver_build(spark, scratch).collect()}
        assert got == expected
    assert not os.path.exists(os.path.join(scratch, "silver", "streaming_eventos_silver"))
    stored = spark.read.parquet(os.path.join(scratch, "silver", "uf"))
    assert sorted(map(str, (r.taxa for r in stored.collect()))) == ["3.0", "None"] and "_source" in stored.columns

    # Events landed twice, once under another spelling of the state, stay once.
    event = {"event_id": "e", "uf_sigla": "SP", "ano": 2024}
    landed = os.path.join(scratch, "bronze", "streaming_eventos", "ingestion_date=2026-01-01")
    os.makedirs(landed)
    with open(os.path.join(landed, "part.json"), "w") as out:
        out.writelines(json.dumps(e) + "\n" for e in (event, event, event | {"uf_sigla": " sp"}, event | {"ano": 2023}))
    got = {r.entity: tuple(r)[1:] for r in jobs.run_silver_build(spark, scratch).collect()}
    assert got == expected | {"streaming_eventos": (4, 2, 2, None)}


def test_profile_of_stored_entities(spark, scratch):
    _store_bronze(spark, scratch, uf=[(None, "a", 0.0), (None, "A ", -0.0), ("5", "b", float("nan")), (None, "b", 1.5)])
    got = {(r.entity, r.column_name): tuple(r)[2:] for r in jobs.run_silver_entities(spark, scratch).collect()}
    assert len(got) == 5 * 3 and got["municipio", "taxa"] == (0, 0, None)
    # The rows of state A differ only in the sign of a zero, which is no difference.
    rows = spark.read.parquet(os.path.join(scratch, "silver", "uf")).count()
    nulls = rows - 1
    assert got["uf", "id_municipio"] == (rows, 1, round(100 * nulls / rows, 2))
    assert got["uf", "sigla_uf"] == (rows, 2, 0.0) and got["uf", "taxa"][:2] == (rows, 2)
    with pytest.raises(FileNotFoundError):
        jobs.run_silver_entities(spark, os.path.join(scratch, "nothing"))


def test_gold_build_makes_only_what_gold_reads(spark, sf0001, monkeypatch):
    roots = []
    monkeypatch.setattr(jobs, "work_dir", lambda *a: roots.append(work_dir(*a)) or roots[-1])
    counts = {r.table_name: r.row_count for r in jobs.gold_build(spark, sf0001).collect()}
    assert counts["indicador_por_municipio"] == gold.rate_by_municipality_year(spark, sf0001).count()
    assert sorted(os.listdir(os.path.join(roots[0], "bronze"))) == ["dados_alunos", "meta_alfabetizacao_municipio"]
    assert os.listdir(os.path.join(roots[0], "silver")) == ["alfabetizacao_integrado"]
