"""Snapshot lifecycle: same-day rewrite, empty days, latest pick, in-progress days, diffs,
inventory and the per-file event log."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from estrato.sources import lake
from estrato.sources.events import EVENT_SCHEMA


def _rows(spark, n, start=0):
    return spark.createDataFrame([(f"S{i}", f"Estado {i}") for i in range(start, start + n)], "sigla string, nome string")


def test_same_day_rewrite_replaces_only_that_day(spark, scratch):
    entity = os.path.join(scratch, "diretorio_uf")
    lake.write_snapshot(_rows(spark, 5), entity, "2025-01-01", "basedosdados_batch")
    lake.write_snapshot(_rows(spark, 4), entity, "2025-01-02", "basedosdados_batch")
    lake.write_snapshot(_rows(spark, 2, 10), entity, "2025-01-02", "basedosdados_batch")
    stored = lake.read_all_snapshots(spark, entity)
    per_day = {str(r[0]): r[1] for r in stored.groupBy("ingestion_date").count().collect()}
    assert per_day == {"2025-01-01": 5, "2025-01-02": 2}
    latest = lake.read_latest_snapshot(spark, entity)
    assert latest.columns == ["sigla", "nome", "_ingestion_date", "_source"]
    assert sorted(r.sigla for r in latest.collect()) == ["S10", "S11"]
    assert {r._ingestion_date for r in latest.collect()} == {"2025-01-02"}
    assert not any("_temporary" in d for _, d, _ in os.walk(entity))


def test_empty_latest_snapshot_reads_no_rows(spark, scratch):
    entity = os.path.join(scratch, "e")
    lake.write_snapshot(_rows(spark, 3), entity, "2025-01-01", "s")
    lake.write_snapshot(_rows(spark, 3).filter(F.lit(False)), entity, "2025-01-03", "s")
    assert lake.read_latest_snapshot(spark, entity).count() == 0


def test_missing_entity_raises_file_not_found(spark, scratch):
    with pytest.raises(FileNotFoundError):
        lake.read_latest_snapshot(spark, os.path.join(scratch, "nothing"))


def test_day_being_written_is_skipped(spark, scratch):
    entity = os.path.join(scratch, "e")
    lake.write_snapshot(_rows(spark, 3), entity, "2025-01-01", "s")
    os.makedirs(os.path.join(entity, "ingestion_date=2025-01-09", "_temporary"))
    assert [s.day for s in lake.list_snapshots(spark, entity)] == ["2025-01-01"]
    assert lake.read_latest_snapshot(spark, entity).count() == 3


def test_snapshot_diff_is_a_multiset_difference(spark, scratch):
    entity = os.path.join(scratch, "e")
    d1 = spark.createDataFrame([("a", 1), ("b", None), ("b", None), ("c", 3)], "k string, v int")
    d2 = spark.createDataFrame([("a", 1), ("b", None), ("c", 4), ("d", 5), ("d", 5)], "k string, v int")
    lake.write_snapshot(d1, entity, "2025-01-01", "s")
    lake.write_snapshot(d2, entity, "2025-01-02", "s")
    got = sorted((tuple(r) for r in lake.snapshot_diff(spark, entity).collect()), key=repr)
    expected = [
        ("removed", "b", None), ("removed", "c", 3), ("added", "c", 4), ("added", "d", 5), ("added", "d", 5),
    ]
    assert got == sorted(expected, key=repr)


def test_inventory_counts_days_and_marks_latest(spark, scratch):
    bronze = os.path.join(scratch, "bronze")
    lake.write_snapshot(_rows(spark, 5), os.path.join(bronze, "a"), "2025-01-01", "s")
    lake.write_snapshot(_rows(spark, 2), os.path.join(bronze, "a"), "2025-01-02", "s")
    lake.write_snapshot(_rows(spark, 2).filter(F.lit(False)), os.path.join(bronze, "b"), "2025-01-01", "s")
    inv = {(r.entity, str(r.ingestion_date)): (r.linhas, r.colunas, r.mais_recente)
           for r in lake.snapshot_inventory(spark, bronze, ["a", "b"]).collect()}
    assert inv == {
        ("a", "2025-01-01"): (5, 4, False),
        ("a", "2025-01-02"): (2, 4, True),
        ("b", "2025-01-01"): (0, 4, True),
    }


def test_event_log_reads_one_row_per_event_file(spark, scratch):
    root = os.path.join(scratch, "log")
    day = os.path.join(root, "ingestion_date=2025-01-01")
    os.makedirs(day)
    for i in range(3):
        with open(os.path.join(day, f"evento_{i}.json"), "w") as fh:
            json.dump({"event_id": str(i), "ano": 2024, "taxa_alfabetizacao": 50.5}, fh, indent=2)
    with open(os.path.join(day, "other.json"), "w") as fh:
        fh.write('{"event_id": "x"}')
    rows = lake.read_event_log(spark, root, EVENT_SCHEMA).collect()
    assert sorted(r.event_id for r in rows) == ["0", "1", "2"]
    assert {r.ano for r in rows} == {2024}
    assert lake.read_event_log(spark, os.path.join(scratch, "missing"), EVENT_SCHEMA).count() == 0
    # The table that is returned does not list the log's many files.
    assert not any("evento_" in f for f in lake.read_event_log(spark, root, EVENT_SCHEMA).inputFiles())
