"""Hourly event counts from the feed read as a stream, with no lateness limit.

A streaming aggregation keeps, per (hour of event time, state, event type, event id), the
number of deliveries. Each micro-batch's updated rows are written to a folder named after the
batch, replacing it when a batch is replayed, so the output is exactly-once. The final
counts take each key's latest (largest) delivery count and then count events and deliveries
per hour, state and type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estrato.functions.text import normalize_code
from estrato.functions.time import iso_instant

KEY = ["janela_inicio", "uf_sigla", "event_type", "event_id"]


def hourly_keys(valid_events: DataFrame, window: str = "1 hour") -> DataFrame:
    """Valid events with the state code normalised and the start of their event-time hour;
    events without a readable event time are left out."""
    timed = valid_events.withColumn("__t", iso_instant(F.col("event_timestamp"))).filter(
        F.col("__t").isNotNull()
    )
    return timed.select(
        F.window("__t", window).start.alias("janela_inicio"),
        normalize_code(F.col("uf_sigla")).alias("uf_sigla"),
        F.col("event_type"),
        F.col("event_id"),
    )


def delivery_counts(keys: DataFrame) -> DataFrame:
    """Deliveries per (hour, state, type, event id); on a stream, a stateful aggregation."""
    return keys.groupBy(*KEY).agg(F.count(F.lit(1)).alias("entregas"))


def start_hourly_counts(valid_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Stream the per-event delivery counts into batch-named folders under ``out_dir``."""
    counts = delivery_counts(hourly_keys(valid_stream))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def hourly_totals(per_event: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Events (distinct non-null ids) and deliveries per hour, state and type from the stored
    per-event counts; a key updated in several batches counts with its latest value."""
    latest = per_event.groupBy(*KEY).agg(F.max("entregas").alias("entregas"))
    grouped = latest.groupBy("janela_inicio", "uf_sigla", "event_type").agg(
        F.count("event_id").cast("long").alias("eventos"),
        F.sum("entregas").cast("long").alias("entregas"),
    )
    return grouped.select(
        "janela_inicio",
        (F.col("janela_inicio") + F.make_interval(secs=F.lit(window_seconds))).alias("janela_fim"),
        "uf_sigla", "event_type", "eventos", "entregas",
    )


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final hourly counts from what the streaming query stored."""
    return hourly_totals(spark.read.parquet(out_dir))
