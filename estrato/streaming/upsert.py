"""Current-state table of the event feed: per (state, year), the values of the latest event.

Each micro-batch is merged into a versioned Parquet state table in ``foreachBatch``: the
batch's latest event per key is combined with the previous version's by taking the greater
of (event time, arrival time, seq), and the result is stored as the version named after the
batch. The distinct event ids applied to each key are stored per batch too. A replayed batch
reads the version before it and overwrites its own folders, so replays and any split of the
feed into micro-batches give the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from estrato.functions.text import normalize_code
from estrato.functions.time import iso_instant
from estrato.sources.files import child, list_folder

KEY = ["uf_sigla", "ano"]
LATEST_FIELDS = ["event_ts", "arrival_ts", "seq", "event_id", "event_type", "taxa_alfabetizacao", "meta_pactuada"]


def upsert_input(valid_events: DataFrame) -> DataFrame:
    """Valid deliveries with a normalised state code, a year and a readable event time."""
    ev = valid_events.withColumn("uf_sigla", normalize_code(F.col("uf_sigla"))).withColumn(
        "event_ts", iso_instant(F.col("event_timestamp"))
    )
    return ev.filter(F.col("uf_sigla").isNotNull() & F.col("ano").isNotNull() & F.col("event_ts").isNotNull())


def latest_per_key(events: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per key, the event with the greatest (event time, arrival time, seq)."""
    return events.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in LATEST_FIELDS])).alias("latest"))


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """The complete versions stored in a folder, oldest first."""
    names = [s.getPath().getName() for s in list_folder(spark, folder) if s.isDirectory()]
    whole = [n for n in names if n.startswith("version=") and child(spark, f"{folder}/{n}", "_SUCCESS")]
    return sorted(int(n.split("=", 1)[1]) for n in whole)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Merge one batch of upsert input into the state table as version ``batch_id``."""
    ids = batch.select(*KEY, "event_id").filter(F.col("event_id").isNotNull()).distinct()
    ids.write.mode("overwrite").parquet(f"{state_dir}/ids/batch={batch_id}")
    merged = latest_per_key(batch)
    earlier = [v for v in _versions(spark, f"{state_dir}/state") if v < batch_id]
    if earlier:
        previous = spark.read.parquet(f"{state_dir}/state/version={earlier[-1]}")
        merged = previous.unionByName(merged).groupBy(*KEY).agg(F.max("latest").alias("latest"))
    merged.write.mode("overwrite").parquet(f"{state_dir}/state/version={batch_id}")


def start_upsert(valid_stream: DataFrame, state_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Stream valid deliveries into the state table until the available input is applied."""
    stream = upsert_input(valid_stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes; keep it in memory so the feed is parsed once.
        batch.persist()
        try:
            merge_batch(batch.sparkSession, batch, batch_id, state_dir)
        finally:
            batch.unpersist()

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


STATE_SCHEMA = T.StructType([
    T.StructField("uf_sigla", T.StringType()),
    T.StructField("ano", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("taxa_alfabetizacao", T.DoubleType()),
    T.StructField("meta_pactuada", T.DoubleType()),
    T.StructField("eventos", T.LongType()),
])


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current state table: latest version, with the distinct events applied per key."""
    versions = _versions(spark, f"{state_dir}/state")
    if not versions:
        return spark.createDataFrame([], STATE_SCHEMA)
    state = spark.read.parquet(f"{state_dir}/state/version={versions[-1]}")
    ids = spark.read.parquet(f"{state_dir}/ids").select(*KEY, "event_id")
    counts = ids.groupBy(*KEY).agg(F.count_distinct("event_id").cast("long").alias("eventos"))
    joined = state.join(counts, KEY, "left")
    return joined.select(
        *KEY, "latest.event_id", "latest.event_type", "latest.event_ts",
        "latest.taxa_alfabetizacao", "latest.meta_pactuada",
        F.coalesce(F.col("eventos"), F.lit(0)).cast("long").alias("eventos"),
    )


def upsert_batch_frame(valid_events: DataFrame) -> DataFrame:
    """The same table computed in one batch over all deliveries, for comparison."""
    ev = upsert_input(valid_events)
    latest = latest_per_key(ev)
    counts = ev.filter(F.col("event_id").isNotNull()).groupBy(*KEY).agg(
        F.count_distinct("event_id").cast("long").alias("eventos")
    )
    joined = latest.join(counts, KEY, "left")
    return joined.select(
        *KEY, "latest.event_id", "latest.event_type", "latest.event_ts",
        "latest.taxa_alfabetizacao", "latest.meta_pactuada",
        F.coalesce(F.col("eventos"), F.lit(0)).cast("long").alias("eventos"),
    )
