"""Layer jobs of the literacy lake, each reading only what earlier layers stored.

Layout under a lake root::

    bronze/<entity>/ingestion_date=<day>/    dated snapshots of the six extracts
    bronze/streaming_eventos/ingestion_date=<day>/   landed events (JSON records)
    silver/alfabetizacao_integrado/          cleaned students, lineage kept
    silver/<entity>/                         the five other entities, cleaned, lineage kept
    silver/streaming_eventos_silver/         cleaned events, when there are any
    silver/null_profile/, silver/quality_report/
    gold/indicador_por_municipio/, gold/metas_vs_resultados/, gold/evolucao_temporal/
    gold/painel_municipal/, gold/indicador_estadual_hibrido/
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estrato.operators.cleaning import clean_table
from estrato.operators.enrich import count_unmatched
from estrato.operators.profile import column_values, null_profile
from estrato.operators.quality import union_all
from estrato.plans import audits, events, extracts, gold
from estrato.plans.schema import BRONZE_ENTITIES, BRONZE_SOURCE, EVENTS_ENTITY
from estrato.plans.silver import clean_students
from estrato.session import work_dir
from estrato.sources import lake
from estrato.sources.events import EVENT_COLUMNS
from estrato.streaming.cleaning import clean_events
from estrato.sources.files import path_exists
from estrato.streaming.feed import read_landed

T = TypeVar("T")

SILVER_STUDENTS = "alfabetizacao_integrado"
SILVER_EVENTS = "streaming_eventos_silver"
STUDENTS_ENTITY = "dados_alunos"
OTHER_ENTITIES = [e for e in BRONZE_ENTITIES if e != STUDENTS_ENTITY]
GOLD_TABLES = ["indicador_por_municipio", "metas_vs_resultados", "evolucao_temporal"]


def today_utc() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _count(df: DataFrame) -> int:
    return df.count()


def write_counted(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` and return the rows it wrote, counted by an observation during
    the write itself instead of a second pass."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def run_concurrently(tasks: dict[str, Callable[[], T]], workers: int = 6) -> dict[str, T]:
    """Run independent Spark jobs from several driver threads so that their stages share the
    cluster instead of queueing; returns each task's result by name."""
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def store_cleaned(raw: DataFrame, path: str, clean: Callable[[DataFrame], DataFrame] = clean_table) -> tuple[int, int]:
    """Clean a table and store it, replacing what was there; returns its rows before and after cleaning, both
    counted while it is written."""
    before = Observation()
    after = write_counted(clean(raw.observe(before, F.count(F.lit(1)).alias("rows"))), lambda df: lake.write_table(df, path))
    # Adaptive execution takes an empty table out of the plan, and its count with it.
    return int(before.get["rows"]) if after else 0, after


def run_bronze_ingest(
    spark: SparkSession, source_dir: str, lake_root: str, run_date: str, entities: Sequence[str] = BRONZE_ENTITIES
) -> DataFrame:
    """Store the extracts, all six by default, stamped with lineage, as the Bronze snapshot of ``run_date``.

    Contents are not cleaned. Returns (entity, row_count) counted from what was stored.
    """
    def store(entity: str) -> Callable[[], int]:
        def task() -> int:
            extract = extracts.ENTITY_EXTRACTS[entity](spark, source_dir)
            return write_counted(
                extract,
                lambda df: lake.write_snapshot(df, f"{lake_root}/bronze/{entity}", run_date, BRONZE_SOURCE),
            )
        return task

    counts = run_concurrently({e: store(e) for e in entities})
    return _rows(spark, [(e, counts[e]) for e in entities], "entity string, row_count bigint")


def silver_path(lake_root: str, entity: str) -> str:
    """Where Silver keeps a cleaned entity."""
    return f"{lake_root}/silver/{SILVER_STUDENTS if entity == STUDENTS_ENTITY else entity}"


def store_entities(spark: SparkSession, lake_root: str, entities: Sequence[str]) -> dict[str, tuple[int, int]]:
    """Clean the latest Bronze snapshot of each entity once and store it in Silver, replacing what was there.

    Returns the rows of each before and after. Every snapshot is looked up before anything is written, so an
    entity without one raises ``FileNotFoundError`` and leaves Silver as it was."""
    raw = {e: lake.read_latest_snapshot(spark, f"{lake_root}/bronze/{e}") for e in entities}
    return run_concurrently({e: partial(store_cleaned, raw[e], silver_path(lake_root, e)) for e in entities})


def run_silver_entities(spark: SparkSession, lake_root: str) -> DataFrame:
    """Store the five non-student entities in Silver and describe every column of the stored tables: rows,
    distinct values and share of nulls."""
    store_entities(spark, lake_root, OTHER_ENTITIES)
    return column_values({e: lake.read_table(spark, silver_path(lake_root, e)) for e in OTHER_ENTITIES}, lake.LINEAGE)


def run_silver_build(spark: SparkSession, lake_root: str) -> DataFrame:
    """Clean the latest Bronze snapshot of each entity and all landed events, each once; store them in
    Silver (events only when there are any) with the null profile of every entity.

    Returns per entity rows before and after removing exact duplicates and, for students,
    the rows whose municipality is absent from the cleaned municipal results (counted, never
    dropped). An entity without a snapshot raises ``FileNotFoundError``.
    """
    events_path = f"{lake_root}/silver/{SILVER_EVENTS}"
    landed = read_landed(spark, f"{lake_root}/bronze/{EVENTS_ENTITY}").select(*EVENT_COLUMNS)
    counts = store_entities(spark, lake_root, BRONZE_ENTITIES)
    counts[EVENTS_ENTITY] = (0, 0) if landed.isEmpty() else store_cleaned(landed, events_path, clean_events)

    stored = {e: lake.read_table(spark, silver_path(lake_root, e)) for e in BRONZE_ENTITIES}
    if counts[EVENTS_ENTITY][0]:
        stored[EVENTS_ENTITY] = lake.read_table(spark, events_path)
    profile = union_all(
        [null_profile(df, lake.LINEAGE).select(F.lit(e).alias("entity"), "*") for e, df in stored.items()]
    )
    side_results = run_concurrently({
        "unmatched": lambda: count_unmatched(stored[STUDENTS_ENTITY], stored["municipio"], "id_municipio").first()["unmatched"],
        "profile": lambda: write_counted(profile, lambda df: lake.write_table(df, f"{lake_root}/silver/null_profile")),
    })
    rows = [
        (e, before, before - after, after, side_results["unmatched"] if e == STUDENTS_ENTITY else None)
        for e, (before, after) in counts.items()
    ]
    return _rows(
        spark, rows,
        "entity string, rows_before bigint, duplicates_removed bigint, rows_after bigint, unmatched bigint",
    )


def run_quality_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Quality report on the stored Silver students, stored beside Silver and read back."""
    students = lake.read_table(spark, f"{lake_root}/silver/{SILVER_STUDENTS}")
    path = f"{lake_root}/silver/quality_report"
    lake.write_table(audits.quality_checks(students), path)
    return lake.read_table(spark, path)


def run_gold_build(spark: SparkSession, lake_root: str) -> DataFrame:
    """Build and store the three Gold tables from Silver students and the latest Bronze
    municipal targets; a rerun replaces them. Returns (table_name, row_count) as stored.

    The municipal indicator is stored first and read back for the target comparison, so the
    student table is aggregated once.
    """
    students = lake.read_table(spark, f"{lake_root}/silver/{SILVER_STUDENTS}")
    targets = gold.prepare_targets(
        lake.read_latest_snapshot(spark, f"{lake_root}/bronze/meta_alfabetizacao_municipio")
    )
    out = f"{lake_root}/gold"

    def indicator_and_targets() -> int:
        n = write_counted(
            gold.municipal_indicator(students), lambda df: lake.write_table(df, f"{out}/indicador_por_municipio")
        )
        indicator = lake.read_table(spark, f"{out}/indicador_por_municipio")
        counts["metas_vs_resultados"] = write_counted(
            gold.attach_targets(indicator, targets), lambda df: lake.write_table(df, f"{out}/metas_vs_resultados")
        )
        return n

    def trend() -> int:
        return write_counted(
            gold.rate_trend(students).coalesce(1), lambda df: lake.write_table(df, f"{out}/evolucao_temporal")
        )

    counts: dict[str, int] = {}
    counts.update(run_concurrently({"indicador_por_municipio": indicator_and_targets, "evolucao_temporal": trend}))
    return _rows(spark, [(t, counts[t]) for t in GOLD_TABLES], "table_name string, row_count bigint")


def run_lake_refresh(
    spark: SparkSession, source_dir: str, lake_root: str, run_date: str, events_until: dt.datetime | None = None
) -> DataFrame:
    """Bronze ingest, event landing, Silver, quality report and Gold, in order, for one run
    date; then one row per stored table with its row count read back from storage. With
    ``events_until``, event deliveries that arrived at that instant or later wait for the next run.

    A second run with the same date and inputs replaces the day's snapshots and the Silver and
    Gold tables, and event landing resumes from its checkpoint, so it gives the same rows.
    """
    run_bronze_ingest(spark, source_dir, lake_root, run_date)
    events.land_feed(spark, source_dir, lake_root, until=events_until)
    run_silver_build(spark, lake_root)
    run_quality_report(spark, lake_root)
    run_gold_build(spark, lake_root)
    rows = []
    for e in BRONZE_ENTITIES:
        path = lake.snapshot_path(f"{lake_root}/bronze/{e}", run_date)
        rows.append(("bronze", e, _count(spark.read.parquet(path))))
    rows.append(("bronze", EVENTS_ENTITY, _count(read_landed(spark, f"{lake_root}/bronze/{EVENTS_ENTITY}"))))
    for t in [SILVER_STUDENTS, SILVER_EVENTS]:
        path = f"{lake_root}/silver/{t}"
        rows.append(("silver", t, _count(lake.read_table(spark, path)) if path_exists(spark, path) else 0))
    for t in GOLD_TABLES:
        rows.append(("gold", t, _count(lake.read_table(spark, f"{lake_root}/gold/{t}"))))
    return _rows(spark, rows, "layer string, table_name string, row_count bigint")


# Query entry points over a source folder; each works in a fresh lake under the shared folder.

def bronze_ingest(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Extract, stamp and snapshot the six Bronze entities for a run date (default today, UTC)."""
    return run_bronze_ingest(spark, source_dir, work_dir(spark, "lake"), run_date or today_utc())


def silver_entities(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Bronze ingest of the five non-student entities, then their cleaned Silver tables, one row per stored
    column with its rows, distinct values and share of nulls."""
    root = work_dir(spark, "lake")
    run_bronze_ingest(spark, source_dir, root, run_date or today_utc(), OTHER_ENTITIES)
    return run_silver_entities(spark, root)


def silver_build(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Bronze ingest and event landing, then the Silver build and its per-entity counts."""
    root = work_dir(spark, "lake")
    run_bronze_ingest(spark, source_dir, root, run_date or today_utc())
    events.land_feed(spark, source_dir, root)
    return run_silver_build(spark, root)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the Silver students, then their quality report beside them; failed checks are reported."""
    root = work_dir(spark, "lake")
    lake.write_table(clean_students(spark, source_dir), f"{root}/silver/{SILVER_STUDENTS}")
    return run_quality_report(spark, root)


def gold_build(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """The three Gold tables and their row counts, from a new lake that holds only what Gold reads: the
    students in Bronze and Silver and the municipal targets in Bronze."""
    root = work_dir(spark, "lake")
    run_bronze_ingest(spark, source_dir, root, run_date or today_utc(), [STUDENTS_ENTITY, "meta_alfabetizacao_municipio"])
    store_entities(spark, root, [STUDENTS_ENTITY])
    return run_gold_build(spark, root)


def lake_refresh(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """The whole refresh for one run date in a fresh lake; one row per stored table."""
    return run_lake_refresh(spark, source_dir, work_dir(spark, "lake"), run_date or today_utc())
