"""Exact Jaccard self-join of documents on their word shingles, returned as groups of links.

Two documents link when their shingle sets are at least ``percent`` percent alike. Candidates come
from adaptive multi-match prefixes. Every set is put in one common order, rare shingles first. Two
sets that are alike must share at least m shingles within their first
``size - ceil(size * percent / 100) + m`` ones, for any m. A document takes a longer prefix and asks
for more matches as long as the comparisons this is expected to spare cost more than the lists of
the shingles it adds.

Large groups of near copies are never expanded into all their pairs:

1. documents with equal sets are one node from the start;
2. each list of nodes that share a prefix shingle is first compared with a few hubs of its own,
   and the links found are merged into components;
3. only pairs of nodes that are still in different components, share enough prefix shingles and
   have not been compared yet are compared then, so no link between components is missed. Sketches
   of the whole sets rule out most of them before any text is moved: a document that is a little
   too different from a large group would otherwise be compared with every member of it.

The frequency table only decides the order of shingles and the prefix lengths. Any table gives
the same result; a good one gives few candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrato.llm.components import connected_components
from estrato.llm.corpus import Stored, read_table
from estrato.llm.words import mix, shingle_sets

#: Most frequent shingles known to every task: 16 bytes each, so at most 1 MiB is broadcast.
FREQUENT_SHINGLES = 1 << 16
#: Repeats within one batch of documents from which a shingle is counted as possibly frequent.
REPEATS_IN_BATCH = 4
#: Rows of shared shingles that cost as much as comparing two texts.
COMPARISON_ROWS = 4
#: Nodes of each shared-shingle list that all others of the list are compared with first.
HUBS = 4
#: Parts into which the list of a frequent shingle is split while lists are formed.
SALTS = 64
#: Columns with the sketch of a set, 64 bits each.
SKETCH = ["sketch1", "sketch2", "sketch3", "sketch4"]


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit name for a whole set; equal sets have equal names."""
    spread = mix(shingles * np.uint64(2) + np.uint64(1))
    name = mix(np.array([spread.sum() + np.uint64(len(shingles))], np.uint64))
    return int(name.view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of the set's shingles fall on them.

    A shingle that only one of two sets has changes one bit, so the sketches of two sets differ in no
    more bits than the sets differ in shingles."""
    bits = 64 * len(SKETCH)
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profile(documents: DataFrame, words: int) -> DataFrame:
    """Rows of two kinds: ``doc_id, size, node`` for each document, and ``shingle, repeats`` for
    shingles that occur in several documents of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            nodes = pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, nodes, none, none], names)
            held = np.sort(np.concatenate([np.zeros(0, np.uint64), *sets]))
            first = np.flatnonzero(np.concatenate(([True], held[1:] != held[:-1]))) if len(held) else []
            repeats = np.diff(np.append(first, len(held)))
            often = repeats >= REPEATS_IN_BATCH
            none = pa.nulls(int(often.sum()), pa.int64())
            shingles = pa.array(held[first][often].view(np.int64) if len(held) else [], pa.int64())
            counts = pa.array(repeats[often] if len(held) else [], pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, shingles, counts], names)

    names = ["doc_id", "size", "node", "shingle", "repeats"]
    return documents.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _matches(lists: np.ndarray, base: int) -> int:
    """How many shared prefix shingles a document asks for, from the lengths of its shingles' lists,
    shortest first, of which it must take ``base`` for one match.

    Sizes and places already hold apart most documents that meet in a long list, so a document has
    few candidates, and each further match halves them. A shingle is taken while its list is shorter
    than the comparisons it spares are worth."""
    matches, spared = 1, COMPARISON_ROWS / 2
    while base + matches <= len(lists) and lists[base + matches - 1] < spared:
        matches, spared = matches + 1, spared / 2
    return matches


def _prefixes(documents: DataFrame, words: int, percent: int, frequent: list) -> DataFrame:
    """The prefix shingles of each distinct set of a batch: ``shingle, node, size, place, matches,
    salt``. ``matches`` is how many shared prefix shingles the document asks for; ``salt`` deals the
    list of a frequent shingle over parts from 1 on and is 0 for the others."""
    known = np.array([r.shingle for r in frequent], np.int64).view(np.uint64)
    counts = np.array([r.repeats for r in frequent], np.float64)
    by_value = np.argsort(known)
    table = documents.sparkSession.sparkContext.broadcast((known[by_value], counts[by_value]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = table.value
        for batch in batches:
            seen: set[int] = set()
            parts: list[tuple] = []
            for s in shingle_sets(batch.column(0).to_pylist(), words):
                if not len(s) or (node := _set_id(s)) in seen:
                    continue
                seen.add(node)
                often = np.zeros(len(s))
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    often = np.where(known[at] == s, counts[at], 0)
                order = np.argsort(often, kind="stable")
                base = len(s) - -(-len(s) * percent // 100) + 1
                matches = _matches(np.maximum(often[order], 1), base)
                take = order[: base + matches - 1]
                parts.append((s[take], np.where(often[take] > 0, 1 + node % SALTS, 0), node, len(s), matches))
            if not parts:
                continue
            n = [len(p[0]) for p in parts]
            repeat = lambda k: np.repeat(np.array([p[k] for p in parts], np.int64), n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)),
                    pa.array(repeat(2)),
                    pa.array(repeat(3).astype(np.int32)),
                    pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in n])),
                    pa.array(repeat(4).astype(np.int32)),
                    pa.array(np.concatenate([p[1] for p in parts]).astype(np.int32)),
                ],
                ["shingle", "node", "size", "place", "matches", "salt"],
            )

    return documents.select("text").mapInArrow(
        run, "shingle long, node long, size int, place int, matches int, salt int"
    )


def _texts_by_node(documents: DataFrame, words: int) -> DataFrame:
    """``node, text`` and the set's sketch: one text for each distinct set of a batch, so copies are
    not moved about."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(0).to_pylist(), words)
            first: dict[int, int] = {}
            for k, s in enumerate(sets):
                if len(s):
                    first.setdefault(_set_id(s), k)
            texts = batch.column(0).take(pa.array(first.values(), pa.int64()))
            sketches = np.array([_sketch(sets[k]) for k in first.values()], np.int64).reshape(-1, len(SKETCH))
            columns = [pa.array(first.keys(), pa.int64()), texts, *(pa.array(c) for c in sketches.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "text", *SKETCH])

    return documents.select("text").mapInArrow(run, ", ".join(["node long, text string", *(f"{c} long" for c in SKETCH)]))


def _shared(prefixes: DataFrame) -> DataFrame:
    """Keep prefix shingles that at least two nodes have. Lists of frequent shingles are known to
    be shared, so they are dealt over many tasks; the lists of the others are short."""
    of_list = Window.partitionBy("shingle", "salt")
    return (
        prefixes.withColumn("shared", F.min("node").over(of_list) != F.max("node").over(of_list))
        .where("salt > 0 or shared")
        .select("shingle", "node", "size", "place", "matches")
        .distinct()
    )


def _candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` (a < b) of two prefix lists that share enough prefix shingles.

    The sizes of a pair fix how many shingles it must share, so only the first
    ``size - needed + matches`` shingles of either set count; this is tighter than the prefix a
    document takes for partners of any size. It also fixes how many shingles only one of the two may
    have, which rules out pairs whose sketches differ in more bits. Lists with a ``component`` have
    sketches and give only pairs of different components."""
    x, y = left.alias("x"), right.alias("y")
    needed = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    spare = F.least("x.matches", "y.matches") - needed
    pairs = x.join(y, "shingle").where(
        (F.col("x.node") != F.col("y.node"))
        & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
        & (F.col("x.place") < F.col("x.size") + spare)
        & (F.col("y.place") < F.col("y.size") + spare)
    )
    if "component" in left.columns:
        apart = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SKETCH)
        pairs = pairs.where((F.col("x.component") < F.col("y.component")) & (apart <= F.col("x.size") + F.col("y.size") - 2 * needed))
    return (
        pairs.select(
            F.least("x.node", "y.node").alias("a"),
            F.greatest("x.node", "y.node").alias("b"),
            F.least("x.matches", "y.matches").alias("matches"),
            "shingle",
        )
        .groupBy("a", "b")
        .agg(F.count_distinct("shingle").alias("found"), F.min("matches").alias("matches"))
        .where("found >= matches")
        .select("a", "b")
    )


def _compare(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Each pair with ``linked``: whether the whole shingle sets are alike enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = shingle_sets(batch.column(2).to_pylist(), words)
            right = shingle_sets(batch.column(3).to_pylist(), words)
            linked = []
            for s, t in zip(left, right):
                both = np.sort(np.concatenate((s, t)))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"]
            )

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    whole = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return whole.mapInArrow(run, "a long, b long, linked boolean")


def link_similar_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 75,
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id among the
    documents it reaches by links, itself included.

    A null, empty or blank text has no shingles and links with nothing. A document without an id
    keeps a row with its set size and no component. Rows that repeat an id are each returned.
    Other columns are ignored."""
    spark = documents.sparkSession
    stored = Stored(spark, "shingle-join")
    documents = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    profile = stored.keep(_profile(documents, words), "profile")
    frequent = (
        profile.where("shingle is not null")
        .groupBy("shingle")
        .agg(F.sum("repeats").alias("repeats"))
        .orderBy(F.desc("repeats"), "shingle")
        .limit(FREQUENT_SHINGLES)
        .collect()
    )
    profile = profile.where("shingle is null").select("doc_id", "size", "node")
    first = profile.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))

    identified = documents.where("doc_id is not null")
    shared = stored.keep(_shared(_prefixes(identified, words, percent, frequent)), "shared")
    wanted = shared.select("node").distinct()
    texts = stored.keep(
        _texts_by_node(identified, words).join(wanted, "node", "left_semi").dropDuplicates(["node"]), "texts"
    )

    # Of near copies, those without shingles of their own are the most alike to all others.
    by_turn = Window.partitionBy("shingle").orderBy("place", F.xxhash64("node"), "node")
    hubs = shared.withColumn("turn", F.row_number().over(by_turn)).where(F.col("turn") <= HUBS).drop("turn")
    tried = stored.keep(_compare(_candidates(shared, hubs, percent), texts, words, percent), "hub-pairs")
    merged = stored.keep(connected_components(tried.where("linked"), stored, "merged"), "merged")

    placed = shared.join(merged, "node", "left").join(texts.select("node", *SKETCH), "node").select(
        shared["*"], F.coalesce("root", "node").alias("component"), *SKETCH
    )
    rest = _candidates(placed, placed, percent).join(tried, ["a", "b"], "left_anti")
    late = stored.keep(_compare(rest, texts, words, percent), "other-pairs")
    links = tried.where("linked").select("a", "b").unionByName(late.where("linked").select("a", "b"))
    roots = stored.keep(connected_components(links, stored, "linked"), "linked")

    group = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = group.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_node = group.join(smallest, "root").select("node", "component_id")
    return profile.join(of_node, "node", "left").select(
        F.col("doc_id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of five-word shingles and its group of documents that are at
    least 75 percent alike."""
    return link_similar_documents(read_table(spark, source_dir, "documents"))
