"""Every version of the current-state table: what it held per state and year, from when to when.

Deliveries are merged in batches, one per UTC day of arrival. Each call of ``apply_deliveries`` appends
the latest delivery per key and day to a log and rebuilds the history from it. The latest of several
candidates does not depend on their order or number, so replaying a day, or applying it in parts, gives
the same history. The log has one small row per key and day, whatever the number of deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrato.sources import lake
from estrato.sources.events import utc_date
from estrato.streaming.upsert import KEY, latest_per_key, upsert_input

#: What a version holds; a batch that changes none of these values starts no version.
HELD = ["event_id", "event_type", "event_ts", "taxa_alfabetizacao", "meta_pactuada"]

HISTORY_SCHEMA = T.StructType([
    T.StructField("uf_sigla", T.StringType()),
    T.StructField("ano", T.LongType()),
    T.StructField("lote", T.DateType()),
    T.StructField("lote_fim", T.DateType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("taxa_alfabetizacao", T.DoubleType()),
    T.StructField("meta_pactuada", T.DoubleType()),
])


def latest_by_day(valid_events: DataFrame) -> DataFrame:
    """Per key and UTC day of arrival (``lote``), the delivery with the latest event time; ties go to the
    later arrival, then to the greater ``seq``."""
    return latest_per_key(upsert_input(valid_events).withColumn("lote", utc_date(F.col("arrival_ts"))), [*KEY, "lote"])


def versions(by_day: DataFrame) -> DataFrame:
    """The versions that the latest deliveries per key and day lead to.

    A version starts with the batch ``lote`` that changed the held values, null equal to null, and ends
    with the batch ``lote_fim`` that changed them again, null while it is current. Repeated rows count once."""
    by_key = Window.partitionBy(*KEY).orderBy("lote")
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = by_day.groupBy(*KEY, "lote").agg(F.max("latest").alias("latest"))
    held = days.withColumn("latest", F.max("latest").over(so_far)).select(*KEY, "lote", *[F.col(f"latest.{c}") for c in HELD])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(by_key)) for c in HELD])
    started = held.withColumn("kept", same & (F.row_number().over(by_key) > 1)).filter(~F.col("kept"))
    return started.withColumn("lote_fim", F.lead("lote").over(by_key)).select(*HISTORY_SCHEMA.names)


def apply_deliveries(spark: SparkSession, valid_events: DataFrame, table_dir: str) -> DataFrame:
    """Merge valid deliveries of one or more days into the history stored under ``table_dir`` and return it.

    Days may come in any order; a day applied again, whole or in part, changes nothing."""
    latest_by_day(valid_events).write.mode("append").parquet(f"{table_dir}/latest_by_day")
    lake.write_table(versions(spark.read.parquet(f"{table_dir}/latest_by_day")), f"{table_dir}/versions")
    return read_history(spark, table_dir)


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored history."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{table_dir}/versions")
