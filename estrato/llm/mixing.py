"""Mix documents so that each source fills its share of the training words.

Entropy balancing: among all ways to weight documents that meet the word targets, take the one
closest to the corpus as it is. Its dual is convex, and its solution gives each document the rate
``exp(sum of the multipliers of its groups)``, up to a limit. Newton steps on the logarithm of each
group's words find the multipliers from grouped sums, without looking at single documents again.
The rates are then rounded into whole copies so that each source's words meet its target closely."""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrato.llm.corpus import Stored, read_table, unused_name

#: Documents rounded together in one task; the rounding error of each such group is a few words.
GROUP_ROWS = 20_000
#: Power of a source's size that weighs it by default: below 1, small sources gain on large ones.
SIZE_POWER = 0.7
#: Most times that one document may be taken.
MOST_COPIES = 3


def count_words(text) -> F.Column:
    """Runs of characters other than the space and the ASCII control blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shared_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``: each source's part of all words, by ``weight``, never more than
    ``most_copies`` times its ``source_size``. What a full source cannot take goes to the others by
    weight. ``sources`` has one row per source.

    Sources fill up in the order of their limit per unit of weight, so running sums in that order
    tell which are full and what one unit of weight is worth for the rest."""
    limit = (most_copies * F.col("source_size")).cast("double")
    everything = Window.partitionBy()
    by_limit = everything.orderBy(limit / F.col("weight"), "weight")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    unit = left / F.sum("weight").over(later)
    return (
        sources.withColumn("unit", unit)
        .withColumn("unit", F.max(F.when(F.col("unit") * F.col("weight") <= limit, F.col("unit"))).over(everything))
        .withColumn("target", F.least(limit, F.coalesce(F.col("unit") * F.col("weight"), limit)))
        .drop("unit")
    )


def balanced_rates(
    cells: DataFrame,
    targets: Mapping[str, DataFrame],
    stored: Stored,
    most_copies: int = MOST_COPIES,
    tolerance: float = 1e-6,
    turns: int = 50,
) -> DataFrame:
    """Add ``rate`` to ``cells``, which has the words (``size``) of each combination of groups.

    ``targets`` names, per grouping column, a table of that column and its ``target``. One column is
    met exactly; several are met together as far as ``most_copies`` and the data allow."""
    state = stored.keep(cells.withColumn("pull", F.lit(0.0)), "pull-0")
    taken = F.col("size") * F.least(F.exp("pull"), F.lit(float(most_copies)))
    for turn in range(1, turns + 1):
        off = F.lit(0.0)
        for column, wanted in targets.items():
            goal = wanted.select(F.col(column).alias("of"), "target")
            total = state.groupBy(F.col(column).alias("of")).agg(F.sum(taken).alias("taken"))
            step = total.join(goal, total["of"].eqNullSafe(goal["of"])).select(
                total["of"], F.when(F.col("taken") > 0, F.log(F.greatest("target", F.lit(1e-9)) / F.col("taken"))).alias("step")
            )
            state = state.join(step, state[column].eqNullSafe(step["of"]), "left").drop("of")
            state = state.withColumn("pull", F.col("pull") + F.coalesce("step", F.lit(0.0)))
            off = F.greatest(off, F.abs(F.coalesce("step", F.lit(0.0))))
            state = state.withColumn("off", off).drop("step")
            off = F.col("off")
        state = stored.keep(state, f"pull-{turn}")
        if (state.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
        state = state.drop("off")
    return state.withColumn("rate", F.least(F.exp("pull"), F.lit(float(most_copies)))).drop("pull", "off")


def round_to_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for documents with a ``rate``: each gets the rate rounded down or up, longest
    first, and what rounding leaves over or takes too much is made up by the shorter ones."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
        low = int(rate + 1e-6)
        more = size > 0 and rate - low > 1e-6 and owed + (rate - low) * size >= size / 2
        copies.append(low + more if size else 0)
        owed += (rate - copies[-1]) * size
    return group.assign(copies=copies)[["doc_id", "no_id", "source", "size", "copies"]]


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of
    its source and ``copies``, how often the mix takes the document.

    ``weights`` has a ``weight`` above 0 for each ``source``, 1 for those it leaves out. Without it, a
    source weighs its size to the power SIZE_POWER. The mix is as long as the corpus. A null source is a source of its own,
    and a document without words is never taken. Repeated rows are counted and taken separately,
    and so are documents without an id. The same rows give the same copies."""
    stored = Stored(documents.sparkSession, "mix")
    sized = stored.keep(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            count_words(F.col("text")).alias("size"),
        ),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow(F.greatest("source_size", F.lit(1)), F.lit(SIZE_POWER)))
    else:
        named = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(named, sources["source"].eqNullSafe(named["of"]), "left").drop("of")
        sources = sources.fillna(1.0, ["weight"])
    sources = stored.keep(shared_targets(sources, most_copies), "targets")
    rates = balanced_rates(
        sources.select("source", F.col("source_size").alias("size")), {"source": sources}, stored, most_copies
    ).select(F.col("source").alias("of"), "rate")
    plan = sources.join(rates, sources["source"].eqNullSafe(rates["of"])).drop("of", "weight")
    plan = stored.keep(plan.withColumnRenamed("source", "of"), "plan")
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / GROUP_ROWS))
    # A missing id would turn the ids of its whole group into doubles in pandas.
    whole_id = F.coalesce("doc_id", F.lit(0)).alias("doc_id")
    copies = (
        sized.join(plan, sized["source"].eqNullSafe(plan["of"]))
        .select(whole_id, F.isnull("doc_id").alias("no_id"), "source", "size", "rate", part.alias("part"))
        .groupBy("source", "part")
        .applyInPandas(round_to_copies, "doc_id long, no_id boolean, source string, size long, copies long")
        .withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id")))
    )
    return copies.join(plan, copies["source"].eqNullSafe(plan["of"])).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it. Rows that
    repeat an id are taken alike, and so are all documents without one."""
    of, copies, copy = (unused_name(documents, name) for name in ("taken_id", "copies", "copy"))
    taken = mix_sources(documents).where("copies > 0").groupBy(F.col("doc_id").alias(of)).agg(F.max("copies").cast("int").alias(copies))
    joined = documents.join(taken.hint("merge"), documents["doc_id"].eqNullSafe(taken[of]))
    return joined.select(documents["*"], F.explode(F.sequence(F.lit(1), taken[copies])).alias(copy)).drop(copy)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources, by name, weigh 1, 2, 3, 1
    and so on."""
    documents = read_table(spark, source_dir, "documents")
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    weights = documents.select("source").distinct().select(
        "source", (1 + (F.row_number().over(by_name) - 1) % 3).alias("weight")
    )
    return mix_sources(documents, weights).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
