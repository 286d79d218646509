"""Ordered prefix sums within groups, computed without putting a group in one task.

A window over a whole group sorts all of its rows in a single task. Here the rows are
range-partitioned on (group, order) into ``blocks`` contiguous, ordered blocks of about equal
size (Spark samples the keys to place the boundaries), each row is stamped with its block and
the result is written to the shared folder, so block numbers stay fixed if a task is retried. Block totals are summed in a small table, and each block's running sum is offset by
the totals of the blocks before it in the same group. No task holds more than about
``1 / blocks`` of the rows, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrato.operators.enrich import broadcast_if_small, join_null_safe
from estrato.session import work_dir


def prefix_sum_before(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    out: str,
    blocks: int | None = None,
) -> DataFrame:
    """Add ``out``: per row, the sum of ``value`` over the rows of its group whose ``order`` is
    strictly smaller. ``order`` must be distinct within a group and not null. ``blocks``
    defaults to the session's shuffle partition count."""
    group = list(group)
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + [F.col(order).asc()]
    # The input is written once to the shared folder: placing range boundaries samples it,
    # and reading it back keeps that sample from recomputing everything upstream. The blocked
    # rows are written too, so block numbers stay fixed if a later task is retried.
    root = work_dir(spark, "prefix-scan")
    df.write.parquet(f"{root}/input")
    stored = spark.read.parquet(f"{root}/input")
    stored.repartitionByRange(n, *keys).withColumn("__block", F.spark_partition_id()).write.parquet(
        f"{root}/blocks"
    )
    blocked = spark.read.parquet(f"{root}/blocks")
    totals = blocked.groupBy(*group, "__block").agg(F.sum(value).alias("__block_sum"))
    before_blocks = Window.partitionBy(*group).orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group, "__block",
        F.coalesce(F.sum("__block_sum").over(before_blocks), F.lit(0)).alias("__offset"),
    )
    offsets = broadcast_if_small(offsets)
    within = Window.partitionBy(*group, "__block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = blocked.withColumn("__local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = join_null_safe(local, offsets, [*group, "__block"])
    return joined.withColumn(out, F.col("__offset") + F.col("__local")).drop(
        "__block", "__offset", "__local"
    )
