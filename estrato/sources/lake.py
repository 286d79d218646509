"""Dated snapshots and layer tables of the lake.

An entity folder holds one sub-folder per day, ``ingestion_date=YYYY-MM-DD``. Writing a day
replaces that folder and leaves the others; readers take the folder whose name sorts last.
Folders are listed through Hadoop's FileSystem API, so the lake can live on HDFS or an object
store; a day still being written (it holds a ``_temporary`` folder) is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrato.operators.columns import stamp_lineage
from estrato.session import work_dir
from estrato.sources.files import child, list_folder

PARTITION = "ingestion_date"
IN_PROGRESS = "_temporary"
# Columns stamped on every stored row.
LINEAGE = ("_ingestion_date", "_source")
# Names of the files of a per-event log.
EVENT_FILES = "evento_*.json"


@dataclass(frozen=True)
class Snapshot:
    """One stored day of an entity."""

    day: str
    path: str


def list_snapshots(spark: SparkSession, entity_dir: str) -> list[Snapshot]:
    """Complete snapshots of an entity, oldest first by folder name; none when the entity
    folder is missing."""
    out = []
    for status in list_folder(spark, entity_dir):
        name, path = status.getPath().getName(), status.getPath().toString()
        if status.isDirectory() and name.startswith(f"{PARTITION}=") and not child(spark, path, IN_PROGRESS):
            out.append(Snapshot(day=name.split("=", 1)[1], path=path))
    return sorted(out, key=lambda s: f"{PARTITION}={s.day}")


def latest_snapshot(spark: SparkSession, entity_dir: str) -> Snapshot:
    """The snapshot whose folder name sorts last; ``FileNotFoundError`` when there is none."""
    snaps = list_snapshots(spark, entity_dir)
    if not snaps:
        raise FileNotFoundError(f"no snapshot under {entity_dir}")
    return snaps[-1]


def snapshot_path(entity_dir: str, day: str) -> str:
    return f"{entity_dir.rstrip('/')}/{PARTITION}={day}"


def snapshot_as_of(spark: SparkSession, entity_dir: str, day: str) -> Snapshot:
    """The latest snapshot stored for ``day`` or an earlier one; ``FileNotFoundError`` when there is none."""
    snaps = [s for s in list_snapshots(spark, entity_dir) if s.day <= day]
    if not snaps:
        raise FileNotFoundError(f"no snapshot of {day} or earlier under {entity_dir}")
    return snaps[-1]


def write_snapshot(df: DataFrame, entity_dir: str, day: str, source: str) -> str:
    """Store ``df`` with lineage columns as the snapshot of ``day``, replacing only that day.

    The write goes through Spark's commit protocol: files appear when the job commits and no
    temporary folder is left after success. An empty table stores an empty snapshot.
    """
    path = snapshot_path(entity_dir, day)
    stamp_lineage(df, day, source).write.mode("overwrite").parquet(path)
    return path


def read_snapshot(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """All files of one snapshot, lineage included, without the partition column."""
    return spark.read.parquet(snapshot.path)


def read_latest_snapshot(spark: SparkSession, entity_dir: str) -> DataFrame:
    """Only the newest complete snapshot of an entity."""
    return read_snapshot(spark, latest_snapshot(spark, entity_dir))


def read_all_snapshots(spark: SparkSession, entity_dir: str) -> DataFrame:
    """Every complete snapshot of an entity, with ``ingestion_date`` as a DATE column."""
    snaps = list_snapshots(spark, entity_dir)
    if not snaps:
        raise FileNotFoundError(f"no snapshot under {entity_dir}")
    return spark.read.option("basePath", entity_dir).parquet(*[s.path for s in snaps])


def snapshot_inventory(spark: SparkSession, bronze_dir: str, entities: list[str]) -> DataFrame:
    """Per (entity, day) snapshot: rows, columns (lineage included) and whether a reader would
    take it. Rows are counted by one grouped scan per entity."""
    schema = T.StructType([
        T.StructField("entity", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("linhas", T.LongType()),
        T.StructField("colunas", T.LongType()),
        T.StructField("mais_recente", T.BooleanType()),
    ])
    listing, counts = [], []
    import datetime as _dt

    for entity in entities:
        entity_dir = f"{bronze_dir.rstrip('/')}/{entity}"
        snaps = list_snapshots(spark, entity_dir)
        for i, s in enumerate(snaps):
            ncols = len(spark.read.parquet(s.path).columns)
            listing.append((entity, _dt.date.fromisoformat(s.day), 0, ncols, i == len(snaps) - 1))
        if snaps:
            stored = read_all_snapshots(spark, entity_dir)
            counts.append(stored.groupBy(F.col(PARTITION).alias("ingestion_date")).agg(
                F.count(F.lit(1)).cast("long").alias("__n")
            ).withColumn("entity", F.lit(entity)))
    base = spark.createDataFrame(listing, schema)
    if not counts:
        return base
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    joined = base.join(all_counts, ["entity", "ingestion_date"], "left")
    return joined.select(
        "entity", "ingestion_date", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("linhas"),
        "colunas", "mais_recente",
    )


def snapshot_diff(spark: SparkSession, entity_dir: str, ignore: tuple[str, ...] = LINEAGE) -> DataFrame:
    """Rows added and removed between the two latest snapshots, compared as multisets with
    lineage ignored and null equal to null (EXCEPT ALL in both directions)."""
    snaps = list_snapshots(spark, entity_dir)
    if len(snaps) < 2:
        raise FileNotFoundError(f"fewer than two snapshots under {entity_dir}")
    old, new = (read_snapshot(spark, s) for s in snaps[-2:])
    cols = [c for c in new.columns if c not in ignore]
    old, new = old.select(*cols), new.select(*cols)
    added = new.exceptAll(old).select(F.lit("added").alias("mudanca"), *cols)
    removed = old.exceptAll(new).select(F.lit("removed").alias("mudanca"), *cols)
    return added.unionByName(removed)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a Silver or Gold Parquet table."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table of a layer."""
    return spark.read.parquet(path)


def read_event_log(spark: SparkSession, root: str, schema: T.StructType, file_glob: str = EVENT_FILES) -> DataFrame:
    """An event log kept as one indented JSON object per file, across all date folders.

    Only files matching ``file_glob`` are read, one row per file; a missing root is an
    empty table. The date folders become no column. Folders are read one after the other into one
    stored table, so the driver never holds the files of more than one of them.
    """
    found = [s for s in list_folder(spark, root) if s.getPath().getName()[0] not in "._"]
    paths = [[s.getPath().toString()] for s in found if s.isDirectory()]
    paths.append([s.getPath().toString() for s in found if s.isFile()])
    stored = work_dir(spark, "event-log-rows")
    spark.createDataFrame([], schema).write.parquet(stored)
    reader = spark.read.schema(schema).option("multiLine", True).option("pathGlobFilter", file_glob).option("recursiveFileLookup", True)
    for some in filter(None, paths):
        reader.json(some).select(*schema.fieldNames()).write.mode("append").parquet(stored)
    return spark.read.schema(schema).parquet(stored)
