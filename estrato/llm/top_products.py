"""Exact search for the vectors with the largest inner products.

Queries are dealt in blocks, and each block meets every vector in slices that are worked on in
parallel, longest vectors first. The best scores so far bound what is still worth looking at: an
inner product is at most the product of the two lengths. Vectors are also rotated to the axes of
their singular value decomposition, so that the first few components hold most of a product and the
lengths of the remaining parts bound the rest. Only pairs that pass both bounds are scored in full."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrato.llm.corpus import Stored, read_table

#: Queries that one task holds.
QUERY_BLOCK = 1024
#: Vectors scored together.
VECTOR_BLOCK = 2048
#: Leading components of the rotated vectors that are multiplied before the bound is checked.
LEADING = 16


def whole_components(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Replace each component x by ``floor(scale * x)``; rows with a null vector or a component that
    is null or not finite are left out."""
    good = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(column, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    return vectors.where(F.col(column).isNotNull() & good).withColumn(column, scaled)


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors as columns, strongest first.

    Tasks add up products of components, so only ``width`` squared sums reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], ["cell", "value"])

    summed = vectors.select("vector").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    products = np.zeros(width**2)
    for cell, value in summed.collect():
        products[cell] = value
    return np.linalg.eigh(products.reshape(width, width))[1][:, ::-1]


class _BlockSearch:
    """The best ``k`` vectors so far for each query of one block."""

    def __init__(self, ids: np.ndarray, marks: np.ndarray, queries: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.marks, self.queries, self.axes, self.k = ids, marks, queries, axes, k
        self.lead, self.rest, self.length = _rotated(queries, axes)
        self.least = np.full(len(ids), -np.inf)
        self.best = np.zeros((3, 0), np.int64)
        self.step = 4 * k

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score vectors that are no longer than those added before."""
        lo = 0
        while lo < len(ids):
            hi = min(lo + self.step, len(ids))
            self.step = min(2 * self.step, VECTOR_BLOCK)
            self._score(ids[lo:hi], vectors[lo:hi])
            lo = hi

    def _score(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lead, rest, length = _rotated(vectors, self.axes)
        open_ = np.flatnonzero(self.length * length.max() * (1 + 1e-9) + 1 >= self.least)
        if not len(open_):
            return
        bound = self.lead[open_] @ lead.T + np.outer(self.rest[open_], rest)
        worth = bound * (1 + 1e-9 * np.sign(bound)) + 1 >= self.least[open_, None]
        worth &= self.ids[open_, None] != ids[None, :]
        q, v = np.nonzero(worth)
        if not len(q):
            return
        q = open_[q]
        if self.length.max() * length.max() < 2**52:
            if len(q) > worth.size // 16:
                score = (self.queries @ vectors.T)[q, v]
            else:
                score = np.einsum("ij,ij->i", self.queries[q], vectors[v])
            score = score.astype(np.int64)
        else:
            score = np.einsum("ij,ij->i", self.queries[q].astype(np.int64), vectors[v].astype(np.int64))
        keep = score >= self.least[q]
        found = np.concatenate((self.best, np.stack((q[keep], score[keep], ids[v[keep]]))), axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.best = found[:, place < self.k]
        last = self.best[:, place[place < self.k] == self.k - 1]
        self.least[last[0]] = last[1]

    def result(self) -> pa.RecordBatch:
        q, score, ids = self.best
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[q]), pa.array(self.marks[q]), pa.array(ids), pa.array(score)],
            ["query_id", "mark", "vec_id", "score"],
        )


def _rotated(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leading components on the new axes, length of the remaining part and whole length."""
    turned = vectors @ axes
    lead, rest = turned[:, :LEADING], turned[:, LEADING:]
    return lead, np.sqrt((rest**2).sum(axis=1)), np.sqrt((vectors**2).sum(axis=1))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row its ``k`` best other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers as doubles without nulls; scores must fit
    64 bits. Missing trailing components count as 0. Ties go to the smaller ``vec_id``. Rows with the
    query's own id are never its partners, rows without an id take no part, and a query with fewer
    than ``k`` partners returns all of them. Rows equal in id and vector count as one row, as queries
    and as partners; rows of one id with different vectors are queries of their own, each with ranks
    from 1."""
    spark = vectors.sparkSession
    stored = Stored(spark, "top-products")
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query"))
    vectors = stored.keep(vectors.groupBy("vec_id", "vector").agg(F.max("is_query").alias("is_query")), "vectors")
    width, asked = vectors.agg(F.max(F.size("vector")), F.count_if("is_query")).first()
    if not width or not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    vectors = vectors.withColumn("vector", padded)
    axes = spark.sparkContext.broadcast(_axes(vectors, width))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-asked // QUERY_BLOCK)
    slices = -(-tasks // blocks)

    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    row = vectors.withColumns({"square": square, "mark": F.xxhash64("vector")})
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    columns = ["block", "slice", "candidate", "vec_id", "vector", "square", "mark"]
    queries = row.where("is_query").withColumns({"block": deal(blocks, 1), "candidate": F.lit(0)})
    partners = row.withColumns({"slice": deal(slices, 2), "candidate": F.lit(1)})
    both = queries.withColumn("slice", every(slices)).select(columns).unionByName(
        partners.withColumn("block", every(blocks)).select(columns)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, at, waiting = None, None, []
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy() for c in range(3)])
            ids = batch.column(3).to_numpy()
            rows = batch.column(4).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(ids)]):
                if lo == hi:
                    continue
                if at != tuple(key[:2, lo]):
                    if search:
                        yield search.result()
                    search, at, waiting = None, tuple(key[:2, lo]), []
                if not key[2, lo]:
                    waiting.append((ids[lo:hi], batch.column(6).to_numpy()[lo:hi], rows[lo:hi]))
                elif waiting:
                    search = search or _BlockSearch(*map(np.concatenate, zip(*waiting)), axes.value, k)
                    search.add(ids[lo:hi], rows[lo:hi])
        if search:
            yield search.result()

    best = (
        both.repartition(max(tasks, blocks), "block", "slice")
        .sortWithinPartitions("block", "slice", "candidate", F.desc("square"))
        .mapInArrow(run, "query_id long, mark long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def closest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth embedding, with each
    component as a whole number of 1/256."""
    embeddings = read_table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_inner_products(whole_components(embeddings, "vector", 256), F.col("vec_id") % 50 == 0)
