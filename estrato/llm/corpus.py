"""Reading the corpus tables and storing intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estrato.session import work_dir

#: Spark's setting that removes the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``embeddings``, ``labels``) of a folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Stored:
    """A folder in the cluster's shared storage for the intermediate tables of one run.

    A table that several later steps read is written once and read back: the steps do not repeat
    the work above it, and a lost executor costs its own tasks only. Once it is written, the shuffle
    files that led to it are freed."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = work_dir(spark, label)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return the stored table."""
        before = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(f"{self.root}/{name}")
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")
