"""Connected components of a graph held as a table of links.

Alternating star contraction: in turn, each node links its larger neighbours, then its smaller
ones, to the smallest neighbour it knows. The links turn into stars around each component's
smallest node after a number of turns that grows with the logarithm of the graph. Every step is a
grouped minimum and a join, so no task or driver holds a whole component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrato.llm.corpus import Stored


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links by links from its neighbours to its smallest neighbour."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    if larger_only:
        lowest = lowest.select("u", F.least("u", "m").alias("m"))
    joined = links.join(lowest, "u")
    if larger_only:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        lowest.select("u", F.col("m").alias("v"))
    )


def connected_components(links: DataFrame, stored: Stored, label: str) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node of its component, for every linked node.

    ``links`` has two columns of one comparable type; their order, repeats and self-links do not
    matter, and links with a null end are ignored. No links give an empty table."""
    a, b = (F.col(c) for c in links.columns[:2])
    state = stored.keep(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        f"{label}-0",
    )
    before, turn = None, 0
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, turn = now, turn + 1
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_minimum(both, larger_only=True).distinct()
        state = stored.keep(_toward_minimum(large, larger_only=False).distinct(), f"{label}-{turn}")
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
