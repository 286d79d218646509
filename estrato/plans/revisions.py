"""Revisions of published results: the municipal indicator rebuilt from Bronze as it stood on past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.plans.gold import INDICATOR_KEYS, municipal_indicator
from estrato.plans.silver import clean_students_frame
from estrato.sources import lake
from estrato.sources.lake import LINEAGE


def indicator_as_of(spark: SparkSession, students_dir: str, day: str) -> DataFrame:
    """The municipal indicator from the latest student snapshot stored on ``day`` or before.

    ``FileNotFoundError`` when no snapshot is old enough. Only reads; nothing stored is changed."""
    snapshot = lake.read_snapshot(spark, lake.snapshot_as_of(spark, students_dir, day))
    return municipal_indicator(clean_students_frame(snapshot.drop(*LINEAGE)))


def revised_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Municipalities and years whose rate or number of students differs between two indicators, or that
    only one of them has, with both values; null keys are keys like others.

    Both sides are grouped together, so a key with nulls needs no special join."""
    values = {"taxa": "taxa_alfabetizacao_calculada", "total": "total_alunos"}
    sides = [
        side.select(*INDICATOR_KEYS, F.struct(*[F.col(c).alias(n) for n, c in values.items()]).alias("v"), F.lit(name).alias("side"))
        for name, side in (("a", before), ("b", after))
    ]
    both = sides[0].unionByName(sides[1]).groupBy(*INDICATOR_KEYS).agg(
        *[F.max(F.when(F.col("side") == side, F.col("v"))).alias(side) for side in ("a", "b")]
    )
    changed = both.filter(~F.col("a").eqNullSafe(F.col("b")))
    return changed.select(*INDICATOR_KEYS, *[F.col(f"{side}.{n}").alias(f"{n}_{side}") for n in values for side in ("a", "b")])


def revision_report(spark: SparkSession, students_dir: str, day_a: str, day_b: str) -> DataFrame:
    """What changed in the municipal indicator between its rebuilds as of two days, from the Bronze
    snapshots under ``students_dir``."""
    return revised_results(indicator_as_of(spark, students_dir, day_a), indicator_as_of(spark, students_dir, day_b))
