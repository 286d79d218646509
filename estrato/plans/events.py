"""Event jobs over the feed: validation, landing, Silver cleaning and batch reports.

Streaming jobs write under a fresh folder of the cluster's shared folder and return what they
stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.functions.text import normalize_code
from estrato.functions.time import ISO_INSTANT, iso_instant
from estrato.plans import oracle_sql
from estrato.plans.schema import EVENTS_ENTITY
from estrato.session import work_dir
from estrato.sources import events as feed_events
from estrato.sources.events import EVENT_COLUMNS, EVENT_SCHEMA, FEED_SCHEMA, utc_date
from estrato.sources.files import path_exists
from estrato.sources.tables import read_source
from estrato.streaming import cleaning, landing
from estrato.streaming.feed import landed_stream, read_landed, receipts_stream
from estrato.streaming.landing import finish
from estrato.streaming.receipts import mark_read, receive

#: Files of the feed handled in one micro-batch.
FILES_PER_TRIGGER = 64


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "eventos")


def validate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw delivery parsed against the event schema and marked valid or invalid. Invalid ones
    are also stored with their raw body as a quarantine table in a new folder of the shared folder."""
    feed = _feed(spark, source_dir)
    quarantine = f"{work_dir(spark, 'validation')}/quarantine/streaming_eventos"
    feed_events.quarantined_events(feed).write.parquet(quarantine)
    return feed_events.validate_events(feed)


def event_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid deliveries with their raw body."""
    return feed_events.quarantined_events(_feed(spark, source_dir))


def land_feed(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER, until: dt.datetime | None = None
) -> str:
    """Land every delivery of the feed in ``source_dir`` under ``root``, or only those that arrived before
    ``until``; returns the Bronze event folder. Re-running with the same root lands what the feed has gained since, whether in
    new files or in a longer file of the same name, and what an interrupted run left undone."""
    bronze = f"{root}/bronze/{EVENTS_ENTITY}"
    feed = _feed(spark, source_dir)
    if until is not None:
        feed = feed.filter(F.col("arrival_ts") < F.lit(until))
    waiting = receive(spark, feed, f"{root}/inbox/eventos")
    if waiting:
        landing.land_available(
            receipts_stream(spark, waiting, max_files_per_trigger), bronze, f"{root}/quarantine/{EVENTS_ENTITY}",
            f"{root}/_checkpoints/landing",
        )
        mark_read(spark, waiting)
    return bronze


def valid_stream(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """The valid deliveries of the feed read as a stream from a new inbox under ``root``."""
    received = receive(spark, _feed(spark, source_dir), f"{root}/inbox/eventos")
    return landing.landing_records(receipts_stream(spark, received, FILES_PER_TRIGGER))


def stream_land_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries landed by the streaming job into Bronze, read back with their arrival day."""
    bronze = land_feed(spark, source_dir, work_dir(spark, "landing"))
    return read_landed(spark, bronze).select("ingestion_date", *EVENT_COLUMNS)


def clean_landed(spark: SparkSession, bronze_dir: str, silver_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Stream landed events into the Silver event table until the landed log is exhausted."""
    if not path_exists(spark, bronze_dir):
        return
    stream = landed_stream(spark, bronze_dir, max_files_per_trigger)
    q = cleaning.start_silver_events(cleaning.clean_events(stream), silver_dir, checkpoint)
    finish(q)


def read_silver_events(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The stored Silver event table; nothing stored reads as no rows."""
    if not path_exists(spark, silver_dir):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).parquet(silver_dir)


def stream_clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver events: landed events cleaned by a stateful streaming de-duplication over all
    history, stored and read back."""
    root = work_dir(spark, "events")
    bronze = land_feed(spark, source_dir, root)
    silver_dir = f"{root}/silver/streaming_eventos_silver"
    clean_landed(spark, bronze, silver_dir, f"{root}/_checkpoints/silver_events", max_files_per_trigger=8)
    return read_silver_events(spark, silver_dir)


def stream_clean_events_watermarked(
    spark: SparkSession, source_dir: str, delay: str = "1 day", days: int = 7
) -> DataFrame:
    """Silver events de-duplicated within an event-time watermark, so state stays bounded;
    events later than the watermark are dropped.

    The query runs once for each ``days`` days of arrivals, in order, as a scheduled job would. The
    watermark moves on between micro-batches, so an event is late if it is more than ``delay`` older
    than the newest event of the runs before."""
    root = work_dir(spark, "events-wm")
    silver_dir = f"{root}/silver/streaming_eventos_silver"
    for receipt in receive(spark, _feed(spark, source_dir), f"{root}/inbox/eventos", days):
        valid = landing.landing_records(receipts_stream(spark, [receipt], FILES_PER_TRIGGER))
        finish(cleaning.start_silver_events(
            cleaning.clean_events_within_watermark(valid, delay), silver_dir, f"{root}/_checkpoints/silver"
        ))
    return read_silver_events(spark, silver_dir)


def _valid_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid deliveries with the state code stripped and upper-cased and the event time read."""
    valid = feed_events.valid_events(_feed(spark, source_dir))
    return valid.withColumn("uf_sigla", normalize_code(F.col("uf_sigla"))).withColumn(
        "event_time", iso_instant(F.col("event_timestamp"))
    )


def late_event_report(spark: SparkSession, source_dir: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Deliveries that arrived more than ``max_delay_seconds`` after their event time."""
    ev = _valid_normalized(spark, source_dir).filter(F.col("event_time").isNotNull())
    delay = (F.unix_micros(F.col("arrival_ts")) - F.unix_micros(F.col("event_time"))) / F.lit(1e6)
    return ev.select("seq", "event_id", "uf_sigla", delay.alias("atraso_segundos")).filter(
        F.col("atraso_segundos") > max_delay_seconds
    )


def event_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events delivered more than once, with deliveries, differing versions and first and
    last arrival. Versions are counted on a hash-free struct of the seven fields."""
    ev = _valid_normalized(spark, source_dir).filter(F.col("event_id").isNotNull())
    payload = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    grouped = ev.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("long").alias("entregas"),
        F.count_distinct(payload).cast("long").alias("versoes"),
        F.min("arrival_ts").alias("primeira_chegada"),
        F.max("arrival_ts").alias("ultima_chegada"),
    )
    return grouped.filter(F.col("entregas") > 1)


def event_landing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC arrival day: valid deliveries, distinct events and deliveries whose event day is
    earlier than their arrival day."""
    ev = feed_events.valid_events(_feed(spark, source_dir)).withColumn(
        "event_time", iso_instant(F.col("event_timestamp"))
    )
    day = utc_date(F.col("arrival_ts"))
    late = F.col("event_time").isNotNull() & (utc_date(F.col("event_time")) < day)
    return ev.groupBy(day.cast("string").alias("ingestion_date")).agg(
        F.count(F.lit(1)).cast("long").alias("entregas"),
        F.count_distinct("event_id").cast("long").alias("eventos"),
        F.count_if(late).cast("long").alias("atrasados"),
    )


def event_counts_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and deliveries per hour of event time, state and event type, counted by a
    streaming aggregation over the feed."""
    from estrato.streaming import counts

    root = work_dir(spark, "hourly")
    valid = valid_stream(spark, source_dir, root)
    q = counts.start_hourly_counts(valid, f"{root}/per_event", f"{root}/_checkpoints/hourly")
    finish(q)
    return counts.read_hourly_counts(spark, f"{root}/per_event")


def event_state_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and year, the values of the latest event, merged batch by batch into a
    state table from the feed read as a stream."""
    from estrato.streaming import upsert

    root = work_dir(spark, "upsert")
    valid = valid_stream(spark, source_dir, root)
    q = upsert.start_upsert(valid, f"{root}/state_table", f"{root}/_checkpoints/upsert")
    finish(q)
    return upsert.read_state(spark, f"{root}/state_table")


def feed_activity(spark: SparkSession, source_dir: str, pause: float = 600.0) -> DataFrame:
    """Each unbroken period of the feed, read as a stream: its deliveries, how many are invalid, and the silence
    before it. More than ``pause`` seconds between two deliveries end a period."""
    from estrato.streaming import activity

    root = work_dir(spark, "activity")
    received = receive(spark, _feed(spark, source_dir), f"{root}/inbox/eventos")
    feed = receipts_stream(spark, received, FILES_PER_TRIGGER)
    finish(activity.start_activity(feed, f"{root}/slices", f"{root}/_checkpoints/activity", pause))
    return activity.read_activity(spark, f"{root}/slices", pause)


def event_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field and type that event bodies really have, how often and since when, beside the type the event
    schema expects; schema fields that an object lacks count as missing."""
    return feed_events.field_types(_feed(spark, source_dir))


def event_upsert_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version the current-state table held per state and year, with the arrival day whose batch set
    it and the one whose batch ended it, stored as a table and read back."""
    from estrato.streaming import history

    return history.apply_deliveries(
        spark, feed_events.valid_events(_feed(spark, source_dir)), f"{work_dir(spark, 'history')}/silver/event_history"
    )


# DuckDB SQL over the source tables, stating what the event queries return.
def _string_ok(f: str) -> str:
    return f"coalesce(json_type(j, '$.{f}') IN ('VARCHAR', 'NULL'), true)"


def _int_ok(f: str) -> str:
    return f"coalesce(json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT', 'NULL'), true)"


def _num_ok(f: str) -> str:
    return f"coalesce(json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)"


VALIDATED_SQL = f"""
wellformed AS (
  SELECT seq, arrival_ts, CASE WHEN json_valid(body) THEN body END AS j FROM eventos
), validated AS (
  SELECT seq, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts,
         coalesce(json_type(j) = 'OBJECT'
           AND {_string_ok('event_id')} AND {_string_ok('event_type')} AND {_string_ok('event_timestamp')}
           AND {_string_ok('uf_sigla')} AND {_int_ok('ano')} AND {_num_ok('taxa_alfabetizacao')}
           AND {_num_ok('meta_pactuada')}, false) AS valid,
         j
  FROM wellformed
), parsed AS (
  SELECT seq, arrival_ts, valid,
         CASE WHEN valid THEN json_extract_string(j, '$.event_id') END AS event_id,
         CASE WHEN valid THEN json_extract_string(j, '$.event_type') END AS event_type,
         CASE WHEN valid THEN json_extract_string(j, '$.event_timestamp') END AS event_timestamp,
         CASE WHEN valid THEN json_extract_string(j, '$.uf_sigla') END AS uf_sigla,
         CASE WHEN valid THEN CAST(json_extract(j, '$.ano') AS BIGINT) END AS ano,
         CASE WHEN valid THEN CAST(json_extract(j, '$.taxa_alfabetizacao') AS DOUBLE) END AS taxa_alfabetizacao,
         CASE WHEN valid THEN CAST(json_extract(j, '$.meta_pactuada') AS DOUBLE) END AS meta_pactuada
  FROM validated
), valid_events AS (
  SELECT *, {oracle_sql.code_sql('uf_sigla')} AS uf_norm,
         CASE WHEN regexp_matches(event_timestamp, '{ISO_INSTANT}')
              THEN TRY_CAST(event_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time
  FROM parsed WHERE valid
)
"""

VALIDATE_EVENTS_SQL = f"WITH {VALIDATED_SQL} SELECT * FROM parsed"

STREAM_LAND_EVENTS_SQL = f"""WITH {VALIDATED_SQL}
SELECT strftime(arrival_ts, '%Y-%m-%d') AS ingestion_date, event_id, event_type, event_timestamp,
       uf_sigla, ano, taxa_alfabetizacao, meta_pactuada
FROM valid_events
"""

STREAM_CLEAN_EVENTS_SQL = f"""WITH {VALIDATED_SQL}
SELECT DISTINCT event_id, event_type, event_timestamp, uf_norm AS uf_sigla, ano, taxa_alfabetizacao, meta_pactuada
FROM valid_events
"""

LATE_EVENT_REPORT_SQL = f"""WITH {VALIDATED_SQL}
SELECT seq, event_id, uf_norm AS uf_sigla,
       (epoch_us(arrival_ts) - epoch_us(event_time)) / 1e6 AS atraso_segundos
FROM valid_events
WHERE event_time IS NOT NULL AND (epoch_us(arrival_ts) - epoch_us(event_time)) / 1e6 > 3600
"""

EVENT_DUPLICATE_AUDIT_SQL = f"""WITH {VALIDATED_SQL}
SELECT event_id, CAST(count(*) AS BIGINT) AS entregas,
       CAST(count(DISTINCT (event_id, event_type, event_timestamp, uf_norm, ano, taxa_alfabetizacao, meta_pactuada)) AS BIGINT) AS versoes,
       min(arrival_ts) AS primeira_chegada, max(arrival_ts) AS ultima_chegada
FROM valid_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
"""

EVENT_LANDING_COUNTS_SQL = f"""WITH {VALIDATED_SQL}
SELECT strftime(arrival_ts, '%Y-%m-%d') AS ingestion_date, CAST(count(*) AS BIGINT) AS entregas,
       CAST(count(DISTINCT event_id) AS BIGINT) AS eventos,
       CAST(count(*) FILTER (WHERE event_time IS NOT NULL AND CAST(event_time AS DATE) < CAST(arrival_ts AS DATE)) AS BIGINT) AS atrasados
FROM valid_events GROUP BY 1
"""

EVENT_COUNTS_HOURLY_SQL = f"""WITH {VALIDATED_SQL}
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS janela_inicio,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS janela_fim,
       uf_norm AS uf_sigla, event_type,
       CAST(count(DISTINCT event_id) AS BIGINT) AS eventos, CAST(count(*) AS BIGINT) AS entregas
FROM valid_events WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

EVENT_STATE_UPSERT_SQL = f"""WITH {VALIDATED_SQL}
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uf_norm, ano ORDER BY event_time DESC, arrival_ts DESC, seq DESC) AS rn,
         count(DISTINCT event_id) OVER (PARTITION BY uf_norm, ano) AS n_events
  FROM valid_events WHERE uf_norm IS NOT NULL AND ano IS NOT NULL AND event_time IS NOT NULL
)
SELECT uf_norm AS uf_sigla, ano, event_id, event_type, event_time AS event_ts, taxa_alfabetizacao,
       meta_pactuada, CAST(n_events AS BIGINT) AS eventos
FROM ranked WHERE rn = 1
"""

# The state after each day, from all deliveries up to it, and then the days that changed it.
EVENT_UPSERT_HISTORY_SQL = f"""WITH {VALIDATED_SQL}
, used AS (
  SELECT *, CAST(arrival_ts AS DATE) AS dia FROM valid_events
  WHERE uf_norm IS NOT NULL AND ano IS NOT NULL AND event_time IS NOT NULL
), days AS (SELECT DISTINCT uf_norm, ano, dia AS lote FROM used), held AS (
  SELECT d.uf_norm, d.ano, d.lote, u.event_id, u.event_type, u.event_time, u.taxa_alfabetizacao, u.meta_pactuada
  FROM days d JOIN used u ON u.uf_norm = d.uf_norm AND u.ano = d.ano AND u.dia <= d.lote
  QUALIFY row_number() OVER (PARTITION BY d.uf_norm, d.ano, d.lote
                             ORDER BY u.event_time DESC, u.arrival_ts DESC, u.seq DESC) = 1
), compared AS (
  SELECT *, (event_id, event_type, event_time, taxa_alfabetizacao, meta_pactuada) AS valores,
         lag((event_id, event_type, event_time, taxa_alfabetizacao, meta_pactuada)) OVER k AS antes,
         row_number() OVER k AS n
  FROM held WINDOW k AS (PARTITION BY uf_norm, ano ORDER BY lote)
), started AS (SELECT * FROM compared WHERE n = 1 OR valores IS DISTINCT FROM antes)
SELECT uf_norm AS uf_sigla, ano, lote, lead(lote) OVER (PARTITION BY uf_norm, ano ORDER BY lote) AS lote_fim,
       event_id, event_type, event_time AS event_ts, taxa_alfabetizacao, meta_pactuada
FROM started
"""

FEED_ACTIVITY_SQL = f"""WITH {VALIDATED_SQL}
, marked AS (
  SELECT *, coalesce(epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER (ORDER BY arrival_ts)) > 600000000, true) AS starts FROM parsed
), numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (ORDER BY arrival_ts) AS k FROM marked)
SELECT min(arrival_ts) AS inicio, max(arrival_ts) AS fim, CAST(count(*) AS BIGINT) AS entregas,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalidas,
       (epoch_us(min(arrival_ts)) - epoch_us(lag(max(arrival_ts)) OVER (ORDER BY k))) / 1e6 AS silencio_segundos
FROM numbered GROUP BY k
"""

EVENT_SCHEMA_DRIFT_SQL = f"""WITH {VALIDATED_SQL}
, objects AS (SELECT seq, arrival_ts, j FROM validated WHERE json_type(j) = 'OBJECT'),
fields AS (
  SELECT arrival_ts, campo, json_type(j, '$."' || campo || '"') AS t FROM objects, LATERAL unnest(list_distinct(json_keys(j))) u(campo)
  UNION ALL
  SELECT arrival_ts, campo, 'MISSING' FROM objects, (VALUES {', '.join(f"('{c}')" for c in EVENT_COLUMNS)}) v(campo)
  WHERE NOT list_contains(json_keys(j), campo)
)
SELECT campo, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' WHEN t = 'VARCHAR' THEN 'string' ELSE lower(t) END AS tipo,
       CASE WHEN campo IN ('ano', 'taxa_alfabetizacao', 'meta_pactuada') THEN 'number'
            WHEN campo IN ('event_id', 'event_type', 'event_timestamp', 'uf_sigla') THEN 'string' END AS esperado,
       CAST(count(*) AS BIGINT) AS entregas, min(arrival_ts) AS primeira_chegada, max(arrival_ts) AS ultima_chegada
FROM fields GROUP BY 1, 2
"""

EVENT_QUARANTINE_SQL = f"""WITH {VALIDATED_SQL}
SELECT v.seq, v.arrival_ts, e.body FROM validated v JOIN eventos e ON v.seq = e.seq WHERE NOT v.valid
"""
