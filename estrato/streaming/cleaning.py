"""Silver events: landed events with state codes normalised and repeated events removed.

Without a watermark the de-duplication state keeps every distinct event ever seen, which is
what removing repeats "across all history" requires; with one, state is bounded and events
later than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estrato.functions.text import normalize_code
from estrato.functions.time import iso_instant
from estrato.sources.events import EVENT_COLUMNS


def normalized_events(events: DataFrame) -> DataFrame:
    """The seven event fields with ``uf_sigla`` stripped and upper-cased; nothing else changes."""
    return events.select(
        *[normalize_code(F.col(c)).alias(c) if c == "uf_sigla" else F.col(c) for c in EVENT_COLUMNS]
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Events normalised and kept once per distinct seven-field record, null equal to null.
    Works on a batch or a streaming DataFrame; on a stream the state spans all history."""
    return normalized_events(events).dropDuplicates(EVENT_COLUMNS)


def clean_events_within_watermark(events: DataFrame, delay: str = "1 day") -> DataFrame:
    """Events normalised and de-duplicated only within an event-time watermark of ``delay``.

    State older than the watermark is dropped, and so are events arriving later than it, or
    with an unreadable event time.
    """
    timed = normalized_events(events).withColumn("__event_time", iso_instant(F.col("event_timestamp")))
    timed = timed.filter(F.col("__event_time").isNotNull())
    deduped = timed.withWatermark("__event_time", delay).dropDuplicatesWithinWatermark(EVENT_COLUMNS)
    return deduped.drop("__event_time")


def start_silver_events(
    cleaned: DataFrame, silver_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append cleaned events to the Silver Parquet table through a checkpointed file sink."""
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(silver_dir)
