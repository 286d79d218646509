"""The municipal indicator kept up to date snapshot by snapshot, without rebuilding it.

Removing repeated records shuffles every student row, so a refresh does it only for municipalities and years whose
rows changed. These are found by fingerprints: the number of rows and two sums of row hashes, added up on each
task and stored with the table. Each refresh writes a new version, named after its snapshot; a version that was
not completed is ignored and written again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.operators.cleaning import normalize_keys
from estrato.operators.columns import normalize_column_names
from estrato.operators.enrich import broadcast_if_small, join_null_safe
from estrato.plans.gold import INDICATOR_KEYS, municipal_indicator
from estrato.plans.silver import clean_students_frame
from estrato.sources import lake
from estrato.sources.files import child, list_folder

VALUES = ["taxa_alfabetizacao_calculada", "total_alunos"]
MARKS = ["mark_rows", "mark_low", "mark_high"]
UPDATED = "atualizado_em"


def row_marks(students: DataFrame) -> DataFrame:
    """A fingerprint of the rows of each municipality and year, whatever their order. The halves of the row hashes
    are summed apart, so the sums stay below the largest whole number."""
    row = F.xxhash64(*students.columns)
    return students.groupBy(*INDICATOR_KEYS).agg(
        F.count(F.lit(1)).alias("mark_rows"),
        F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("mark_low"),
        F.sum(F.shiftrightunsigned(row, 32)).alias("mark_high"),
    )


def stored_versions(spark: SparkSession, table_dir: str) -> list[lake.Snapshot]:
    """The complete versions of the table, oldest first, each with the day of its snapshot."""
    found = [lake.Snapshot(s.getPath().getName().removeprefix("version="), s.getPath().toString()) for s in list_folder(spark, table_dir)]
    return sorted((v for v in found if child(spark, v.path, "_SUCCESS")), key=lambda v: v.day)


def refresh_indicator(spark: SparkSession, students_dir: str, table_dir: str) -> DataFrame:
    """Bring the table up to the latest student snapshot and return it.

    ``atualizado_em`` is the day of the snapshot that last added a row or changed its values. Municipalities and years
    that the snapshot lacks disappear. Without a newer snapshot nothing is written."""
    snapshot, versions = lake.latest_snapshot(spark, students_dir), stored_versions(spark, table_dir)
    if not versions or versions[-1].day < snapshot.day:
        rows = normalize_keys(normalize_column_names(lake.read_snapshot(spark, snapshot).drop(*lake.LINEAGE)))
        marks = row_marks(rows)
        if versions:
            old = lake.read_table(spark, versions[-1].path)
        else:
            old = municipal_indicator(rows.limit(0)).withColumns({UPDATED: F.lit(None).cast("date"), **{m: F.lit(None).cast("long") for m in MARKS}})
        old = old.withColumnsRenamed({c: f"old_{c}" for c in [*VALUES, *MARKS, UPDATED]})
        compared = join_null_safe(marks, old, INDICATOR_KEYS, "left")
        same_rows = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"old_{m}")) for m in MARKS])
        changed = broadcast_if_small(compared.filter(~same_rows).select(*INDICATOR_KEYS))
        computed = municipal_indicator(clean_students_frame(join_null_safe(rows, changed, INDICATOR_KEYS, "left_semi")))
        merged = join_null_safe(compared, computed, INDICATOR_KEYS, "left")
        values = {v: F.when(same_rows, F.col(f"old_{v}")).otherwise(F.col(v)) for v in VALUES}
        same_values = reduce(lambda a, b: a & b, [value.eqNullSafe(F.col(f"old_{v}")) for v, value in values.items()])
        updated = F.when(same_values, F.col(f"old_{UPDATED}")).otherwise(F.lit(snapshot.day).cast("date"))
        table = merged.select(*INDICATOR_KEYS, *[value.alias(v) for v, value in values.items()], updated.alias(UPDATED), *MARKS)
        lake.write_table(table, f"{table_dir}/version={snapshot.day}")
    return read_indicator(spark, table_dir)


def read_indicator(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete version of the table."""
    return lake.read_table(spark, stored_versions(spark, table_dir)[-1].path).drop(*MARKS)
