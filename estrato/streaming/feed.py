"""Streaming sources: the raw feed and the landed Bronze event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estrato.sources.events import EVENT_FIELDS, FEED_SCHEMA
from estrato.sources.files import path_exists
from estrato.streaming.receipts import Receipt

# Schema of a landed event record: arrival day (the partition), delivery and event fields.
LANDED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True), T.StructField("arrival_ts", T.TimestampType(), True)]
    + [T.StructField(n, t, True) for n, t in EVENT_FIELDS]
    + [T.StructField("ingestion_date", T.StringType(), True)]
)


def feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed (seq, arrival_ts, body) read as a stream of the Parquet files in ``folder``, at most
    ``max_files_per_trigger`` of them in a micro-batch."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def receipts_stream(
    spark: SparkSession, received: Sequence[Receipt], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The deliveries of some receipts of one inbox read as a stream."""
    parent = received[0].path.rsplit("/", 1)[0]
    names = ",".join(r.path.rsplit("/", 1)[1] for r in received)
    return feed_stream(spark, f"{parent}/{{{names}}}", max_files_per_trigger)


def landed_stream(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed Bronze event log read as a stream of JSON files."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(bronze_dir)


def read_landed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The landed Bronze event log in batch; the arrival day is text. A missing log is empty."""
    if not path_exists(spark, bronze_dir):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).json(bronze_dir)
