"""Publish a lake to a second storage root, from which its consumers read.

A part is one day of a Bronze table or a whole Silver or Gold table. A publication stores only the parts
whose rows changed, each in a folder of its own that is never written again, and at last its catalogue: one
row per part with the publication that holds it. Readers follow the newest whole catalogue. So they see
either all of a publication or nothing of it, and one that was interrupted is simply repeated::

    <root>/_catalogo/<publication>/
    <root>/<layer>/<table>/publicacao=<publication>/[ingestion_date=<day>/]
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.plans.jobs import GOLD_TABLES, SILVER_EVENTS, SILVER_STUDENTS, run_concurrently
from estrato.plans.schema import BRONZE_ENTITIES, EVENTS_ENTITY
from estrato.sources import lake
from estrato.sources.files import child, list_folder, path_exists
from estrato.streaming.feed import read_landed

CATALOGUE, PUBLICATION = "_catalogo", "publicacao"
NEW, SAME, CHANGED = "novo", "igual", "alterado"
ENTRY = (
    "layer string, table_name string, ingestion_date string, publicacao string, "
    "arquivos string, linhas bigint, marca string, situacao string"
)


@dataclass(frozen=True)
class Part:
    """A part of the lake: where its files lie and how its rows are read."""

    layer: str
    table: str
    day: str | None
    path: str
    read: Callable[[], DataFrame]

    @property
    def key(self) -> tuple[str, str, str | None]:
        return self.layer, self.table, self.day


def lake_parts(spark: SparkSession, lake_root: str) -> list[Part]:
    """All parts that a refreshed lake holds; tables that were never stored have none."""
    parts = []
    for entity in BRONZE_ENTITIES:
        for s in lake.list_snapshots(spark, f"{lake_root}/bronze/{entity}"):
            parts.append(Part("bronze", entity, s.day, s.path, partial(spark.read.parquet, s.path)))
    landed = f"{lake_root}/bronze/{EVENTS_ENTITY}"
    for s in lake.list_snapshots(spark, landed):
        # The log of the landing stream, not the folder, says which files count.
        rows = partial(lambda day: read_landed(spark, landed).filter(F.col(lake.PARTITION) == day).drop(lake.PARTITION), s.day)
        parts.append(Part("bronze", EVENTS_ENTITY, s.day, s.path, rows))
    for layer, tables in {"silver": [SILVER_STUDENTS, SILVER_EVENTS], "gold": GOLD_TABLES}.items():
        for table in tables:
            path = f"{lake_root}/{layer}/{table}"
            if path_exists(spark, path):
                parts.append(Part(layer, table, None, path, partial(spark.read.parquet, path)))
    return parts


def rows_mark(df: DataFrame) -> tuple[int, str]:
    """The number of rows and a mark that tables with equal columns and rows share, in whatever order."""
    # Hashes skip nulls, so a second column says where they are.
    nulls = F.concat(F.lit(""), *[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in df.columns])
    columns = [F.col(f"`{c}`") for c in df.columns]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns, nulls).cast("decimal(38,0)"))
    r = df.agg(F.count(F.lit(1)).alias("n"), total(1).alias("a"), total(2).alias("b")).first()
    return r["n"], f"{df.schema.simpleString()} {r['a']} {r['b']}"


def _files(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files in a folder."""
    found = [s for s in list_folder(spark, path) if s.isFile()]
    return " ".join(sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in found))


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The parts of the newest whole publication; none if there is none."""
    folders = sorted(s.getPath().toString() for s in list_folder(spark, f"{root}/{CATALOGUE}"))
    whole = [f for f in folders if child(spark, f, "_SUCCESS")]
    return spark.read.schema(ENTRY).parquet(whole[-1]) if whole else spark.createDataFrame([], ENTRY)


def _part_path(root: str, publication: str, layer: str, table: str, day: str | None) -> str:
    path = f"{root}/{layer}/{table}/{PUBLICATION}={publication}"
    return path if day is None else lake.snapshot_path(path, day)


def publish(spark: SparkSession, lake_root: str, root: str) -> DataFrame:
    """Bring the published lake under ``root`` up to date; returns its catalogue.

    A part whose files are those of the last publication is not read. One that was rewritten with the same
    rows is read but not sent. A part that the lake no longer has is no longer published. The lake itself
    stays untouched. Publications to one root must not overlap."""
    before = {(r["layer"], r["table_name"], r["ingestion_date"]): r for r in catalogue(spark, root).collect()}
    last = max((int(s.getPath().getName().split("-")[0]) for s in list_folder(spark, f"{root}/{CATALOGUE}")), default=0)
    publication = f"{last + 1:08d}-{uuid.uuid4().hex[:8]}"

    def send(part: Part) -> tuple:
        files, old = _files(spark, part.path), before.get(part.key)
        if old and old["arquivos"] == files:
            return (*part.key, old[PUBLICATION], files, old["linhas"], old["marca"], SAME)
        rows, mark = rows_mark(part.read())
        if old and (old["linhas"], old["marca"]) == (rows, mark):
            return (*part.key, old[PUBLICATION], files, rows, mark, SAME)
        part.read().write.parquet(_part_path(root, publication, *part.key))
        return (*part.key, publication, files, rows, mark, CHANGED if old else NEW)

    parts = lake_parts(spark, lake_root)
    entries = run_concurrently({part.key: partial(send, part) for part in parts}) if parts else {}
    spark.createDataFrame(list(entries.values()), ENTRY).coalesce(1).write.parquet(f"{root}/{CATALOGUE}/{publication}")
    return catalogue(spark, root)


def read_published(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """A table as last published; Bronze tables have their day as ``ingestion_date``.

    A table that isn't published raises ``FileNotFoundError``."""
    parts = catalogue(spark, root).filter((F.col("layer") == layer) & (F.col("table_name") == table)).collect()
    if not parts:
        raise FileNotFoundError(f"{layer}/{table} is not published under {root}")
    paths = [_part_path(root, p[PUBLICATION], layer, table, p["ingestion_date"]) for p in parts]
    return spark.read.option("basePath", f"{root}/{layer}/{table}").parquet(*paths).drop(PUBLICATION)


def published_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each published part with its rows, read back from ``root``, and what the last publication did to it."""
    parts = catalogue(spark, root)
    tables = [(r["layer"], r["table_name"]) for r in parts.select("layer", "table_name").distinct().collect()]

    def count(layer: str, table: str) -> list[tuple]:
        rows = read_published(spark, root, layer, table)
        day = F.col(lake.PARTITION).cast("string") if layer == "bronze" else F.lit(None).cast("string")
        return [(layer, table, *r) for r in rows.groupBy(day.alias("day")).count().collect()]

    counted = run_concurrently({t: partial(count, *t) for t in tables}) if tables else {}
    counts = spark.createDataFrame([r for rows in counted.values() for r in rows], "l string, t string, d string, n bigint")
    same = (F.col("layer") == F.col("l")) & (F.col("table_name") == F.col("t")) & F.col("ingestion_date").eqNullSafe(F.col("d"))
    return parts.join(counts, same, "left").select(
        "layer", "table_name", "ingestion_date", F.coalesce("n", F.lit(0)).alias("row_count"), "situacao"
    )
