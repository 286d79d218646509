"""The Gold tables that join several sides of the lake, on made-up rows."""

from __future__ import annotations

import datetime as dt

from estrato.plans.panels import rates_beside_events, scorecard
from estrato.plans.schema import TARGETS


def _targets(spark, keys, rows):
    """Target rows (keys..., ano, 2024 target, 2025 target); later targets are null."""
    columns = [*keys.split(","), "ano bigint", *[f"{t} double" for t in TARGETS]]
    return spark.createDataFrame([(*r, *[None] * 5) for r in rows], ", ".join(columns))


def test_scorecard_takes_the_largest_target_of_the_year(spark):
    nan = float("nan")
    indicator = spark.createDataFrame(
        [("0000001", 2024, 50.0, 9), ("0000002", 2025, 60.0, 8), ("0000003", 2023, 70.0, 7), (None, 2024, 80.0, 6)],
        "id_municipio string, ano bigint, taxa_alfabetizacao_calculada double, total_alunos bigint",
    )
    directory = spark.createDataFrame(
        [("1", "b", "SP"), (" 1", "B", "SP"), ("1", None, "RJ"), ("3", None, "SP")], "id_municipio string, nome string, sigla_uf string"
    )
    municipal = _targets(spark, "id_municipio string,rede string", [
        ("1 ", "Municipal", 2024, 40.0, 99.0), ("1", "Estadual", 2024, 50.0, 99.0), ("1", "Estadual", 2024, nan, 99.0),
        ("1", "Estadual", 2023, 90.0, 90.0), ("2", "Municipal", 2025, 10.0, None), ("3", "Municipal", 2023, 1.0, 1.0),
    ])
    state = _targets(spark, "sigla_uf string,rede string", [(" sp", "Pública", 2024, 51.0, 1.0), ("SP", "Municipal", 2024, 99.0, 1.0)])
    national = _targets(spark, "rede string", [("Pública", 2024, 60.0, 1.0), ("Pública", 2025, 1.0, 60.0), ("Total", 2024, 99.0, 1.0)])
    got = sorted((tuple(r) for r in scorecard(indicator, directory, municipal, state, national).collect()), key=repr)
    assert got == sorted([
        ("0000001", "B", "SP", 2024, 50.0, 9, 50.0, 51.0, 60.0, True, False, False),
        ("0000001", "B", "RJ", 2024, 50.0, 9, 50.0, None, 60.0, True, None, False),
        ("0000002", None, None, 2025, 60.0, 8, None, None, 60.0, None, None, True),
        ("0000003", None, "SP", 2023, 70.0, 7, None, None, None, None, None, None),
        (None, None, None, 2024, 80.0, 6, None, None, 60.0, None, None, True),
    ], key=repr)


def test_rates_beside_events_keep_both_sides(spark):
    rates = spark.createDataFrame(
        [("SP", 2024, 50.123, 5), (None, 2024, 1.0, 4), ("RJ", 2023, 2.0, 3)],
        "sigla_uf string, ano bigint, taxa_alfabetizacao_calculada double, total_alunos bigint",
    )
    when = dt.datetime(2026, 3, 1)
    state = spark.createDataFrame(
        [("SP", 2024, 60.0, 70.0, when), ("RJ", 2024, None, 71.0, when)],
        "uf_sigla string, ano bigint, taxa_alfabetizacao double, meta_pactuada double, event_ts timestamp",
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rates_beside_events(rates, state).collect()}
    assert got == {
        ("SP", 2024): (50.123, 5, 60.0, 70.0, when, 9.88),
        (None, 2024): (1.0, 4, None, None, None, None),
        ("RJ", 2023): (2.0, 3, None, None, None, None),
        ("RJ", 2024): (None, None, None, 71.0, when, None),
    }
