"""Activity of the event feed: unbroken periods of deliveries and the silence between them.

Time is cut into slices as long as the pause that ends a period, so two deliveries of one slice always belong to
the same period. The feed is read as a stream that only counts each slice's deliveries and keeps its first and last
one. These few rows are put in order when the periods are read, so neither micro-batches nor the order of the
deliveries matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estrato.sources.events import parse_events

#: Silence, in seconds, that ends a period.
PAUSE = 600.0


def slice_counts(feed: DataFrame, pause: float = PAUSE) -> DataFrame:
    """Per slice of time with deliveries: the first and last arrival, deliveries, and how many are invalid."""
    return parse_events(feed).groupBy(F.floor(F.unix_micros("arrival_ts") / F.lit(pause * 1e6)).alias("slice")).agg(
        F.min("arrival_ts").alias("inicio"), F.max("arrival_ts").alias("fim"),
        F.count(F.lit(1)).alias("entregas"), F.count_if(~F.col("valid")).alias("invalidas"),
    )


def start_activity(feed: DataFrame, slices_dir: str, checkpoint_dir: str, pause: float = PAUSE) -> StreamingQuery:
    """Store the slices of each micro-batch in a folder named after it, which a replay replaces."""
    def write(batch: DataFrame, batch_id: int) -> None:
        slice_counts(batch, pause).write.mode("overwrite").parquet(f"{slices_dir}/batch={batch_id}")

    return feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def read_activity(spark: SparkSession, slices_dir: str, pause: float = PAUSE) -> DataFrame:
    """All periods so far with ``silencio_segundos``, the silence before each; null for the first.

    ``pause`` is the one the slices were made with. One task orders them, at most 144 a day for ten minutes."""
    slices = spark.read.parquet(slices_dir).groupBy("slice").agg(
        F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.sum("entregas").alias("entregas"), F.sum("invalidas").alias("invalidas")
    )
    in_order = Window.partitionBy().orderBy("slice")
    silence = _seconds(F.col("inicio"), F.lag("fim").over(in_order))
    starts = slices.withColumn("silence", silence).withColumn("starts", F.coalesce(F.col("silence") > pause, F.lit(True)))
    return starts.withColumn("period", F.count_if("starts").over(in_order)).groupBy("period").agg(
        F.min("inicio").alias("inicio"), F.max("fim").alias("fim"),
        F.sum("entregas").alias("entregas"), F.sum("invalidas").alias("invalidas"),
        F.max(F.when(F.col("starts"), F.col("silence"))).alias("silencio_segundos"),
    ).drop("period")
