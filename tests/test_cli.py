"""The command line runs a query into Parquet and the layer jobs into a lake."""

from __future__ import annotations

import os

from estrato.__main__ import main
from estrato.plans import gold


def test_run_stores_a_query_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "trend")
    main(["run", "estrato.plans.gold:yearly_rate_trend", "--source", sf0001, "--out", out], spark=spark)
    stored = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in gold.yearly_rate_trend(spark, sf0001).collect())
    assert stored == expected


def test_layer_commands_build_the_lake(spark, sf0001, scratch):
    lake = os.path.join(scratch, "lake")
    for command in (["bronze", "--source", sf0001], ["land", "--source", sf0001], ["silver"], ["quality"], ["gold"]):
        main([command[0], *command[1:], "--lake", lake, "--date", "2026-03-05"], spark=spark)
    assert spark.read.parquet(os.path.join(lake, "gold", "evolucao_temporal")).count() == 2
    assert spark.read.parquet(os.path.join(lake, "silver", "quality_report")).count() == 7
