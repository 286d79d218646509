"""Publishing a lake: only changed parts are sent, readers see whole publications, an interrupted one is repeated."""

from __future__ import annotations

import os

import pytest

from estrato.plans import jobs, publish
from estrato.plans.schema import BRONZE_ENTITIES, EVENTS_ENTITY
from estrato.sources import lake
from estrato.sources.files import list_folder


def _states(spark, root):
    return {(r.table_name, r.ingestion_date): (r.row_count, r.situacao) for r in publish.published_parts(spark, root).collect()}


def _folders(spark, root, table):
    return len(list_folder(spark, f"{root}/bronze/{table}"))


def test_only_changed_parts_are_sent(spark, scratch, monkeypatch):
    lake_root, root = os.path.join(scratch, "lake"), os.path.join(scratch, "published")
    entity = f"{lake_root}/bronze/uf"
    rows = spark.createDataFrame([(1, "a"), (2, None)], "x int, y string")
    lake.write_snapshot(rows, entity, "2026-01-01", "made-up")
    lake.write_snapshot(rows, entity, "2026-01-02", "made-up")
    lake.write_table(rows, f"{lake_root}/gold/evolucao_temporal")
    publish.publish(spark, lake_root, root)
    gold = ("evolucao_temporal", None)
    assert _states(spark, root) == {("uf", "2026-01-01"): (2, "novo"), ("uf", "2026-01-02"): (2, "novo"), gold: (2, "novo")}

    lake.write_snapshot(rows.orderBy("x", ascending=False), entity, "2026-01-01", "made-up")
    lake.write_snapshot(rows.limit(0), entity, "2026-01-02", "made-up")
    # Between columns, too, a null in another place is a change.
    lake.write_table(spark.createDataFrame([(1, "a"), (None, "2")], "x int, y string"), f"{lake_root}/gold/evolucao_temporal")
    mark = publish.rows_mark

    def interrupted(df):
        if df.filter("x is null").count():
            raise OSError("made-up failure while the other parts are sent")
        return mark(df)

    with monkeypatch.context() as broken:
        broken.setattr(publish, "rows_mark", interrupted)
        with pytest.raises(OSError):
            publish.publish(spark, lake_root, root)
    assert _states(spark, root)[("uf", "2026-01-02")] == (2, "novo") and _states(spark, root)[gold] == (2, "novo")

    publish.publish(spark, lake_root, root)
    assert _states(spark, root) == {("uf", "2026-01-01"): (2, "igual"), ("uf", "2026-01-02"): (0, "alterado"), gold: (2, "alterado")}
    days = {str(r.ingestion_date) for r in publish.read_published(spark, root, "bronze", "uf").collect()}
    assert days == {"2026-01-01"}
    sent = _folders(spark, root, "uf")
    publish.publish(spark, lake_root, root)
    assert {s for _, s in _states(spark, root).values()} == {"igual"} and _folders(spark, root, "uf") == sent


def test_a_published_lake_reads_like_the_lake(spark, sf0001, scratch):
    lake_root, root = os.path.join(scratch, "lake"), os.path.join(scratch, "published")
    jobs.run_lake_refresh(spark, sf0001, lake_root, "2026-04-01")
    publish.publish(spark, lake_root, root)
    for part in publish.lake_parts(spark, lake_root):
        seen = publish.read_published(spark, root, part.layer, part.table)
        if part.day:
            seen = seen.filter(seen[lake.PARTITION] == part.day).drop(lake.PARTITION)
        assert publish.rows_mark(seen) == publish.rows_mark(part.read()), part.key
    tables = {(p.layer, p.table) for p in publish.lake_parts(spark, lake_root)}
    assert len(tables) == len(BRONZE_ENTITIES) + 1 + 2 + 3 and ("bronze", EVENTS_ENTITY) in tables


def test_a_table_never_published_is_missing(spark, scratch):
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, scratch, "gold", "evolucao_temporal")
    assert publish.publish(spark, os.path.join(scratch, "no-lake"), os.path.join(scratch, "out")).count() == 0
