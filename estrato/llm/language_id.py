"""Identify the language of documents from their text and from what is said about them.

The text gives the likelihood of each language under a model of three-byte runs, learnt from all
documents that declare a language. By Bayes' rule it is combined with the declared language, the
address suffix and the host. How far to trust a declaration is counted from the corpus. The prior is
that of the host, which leans on its suffix where the host has few documents, as the suffix leans on the
whole corpus.
A text that fits no language better than random bytes is rejected."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from estrato.llm.corpus import Stored, read_table
from estrato.llm.words import byte_groups

#: Language given to texts that fit none.
UNKNOWN = "und"
#: Cells that the three-byte runs are hashed to.
CELLS = 1 << 16
#: Each byte is part of three runs, and neighbours depend on each other: runs count for less.
RUN_WEIGHT = 0.2
#: Digits say nothing about the language, so they count as blanks.
WITHOUT_DIGITS = bytes.maketrans(b"0123456789", b" " * 10)
#: Documents' worth of belief in the wider level when a host's or a declaration's languages are counted.
PRIOR_DOCUMENTS = 5.0


def _runs(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of texts: first text, hashed three-byte runs of all texts, first run of each text."""
    raw = [b"  " + (t or "").encode("utf-8", "replace").lower().translate(WITHOUT_DIGITS) for t in texts]
    for lo, hi in byte_groups(raw, 1 << 22):
        data = np.frombuffer(b"".join(raw[lo:hi]) + b"  ", np.uint8).astype(np.uint32)
        cells = (data[:-2] * np.uint32(961) + data[1:-1] * np.uint32(31) * np.uint32(7) + data[2:]) * np.uint32(40503)
        starts = np.cumsum([0] + [len(r) for r in raw[lo : hi - 1]])
        yield lo, (cells >> np.uint32(8)) & np.uint32(CELLS - 1), starts


def _count_runs(documents: DataFrame) -> DataFrame:
    """``declared, cell, runs`` over all documents that declare a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            declared = np.array(batch.column(1).to_pylist(), object)
            for lo, cells, starts in _runs(batch.column(0).to_pylist()):
                sizes = np.diff(np.append(starts, len(cells)))
                own = np.repeat(declared[lo : lo + len(starts)], sizes)
                for language in set(declared[lo : lo + len(starts)]):
                    counts = np.bincount(cells[own == language], minlength=CELLS)
                    totals[language] = totals.get(language, 0) + counts
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["declared", "cell", "runs"]
            )

    given = documents.where("declared is not null").select("text", "declared")
    return given.mapInArrow(run, "declared string, cell long, runs long").groupBy("declared", "cell").agg(F.sum("runs").alias("runs"))


def _likelihoods(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """Add ``fit``: per language, and last for none, the log-likelihood of the whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(table)
    kept = [c for c in documents.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.zeros((batch.num_rows, len(shared.value)))
            for lo, cells, starts in _runs(batch.column(0).to_pylist()):
                for k, logs in enumerate(shared.value):
                    fits[lo : lo + len(starts), k] = np.add.reduceat(logs[cells], starts)
            fit = pa.FixedSizeListArray.from_arrays(pa.array(fits.ravel()), fits.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], fit], [*kept, "fit"])

    schema = documents.select(kept).schema.add("fit", ArrayType(DoubleType()))
    return documents.select("text", *kept).mapInArrow(run, schema)


def _best(scores: Column, names: list[str]) -> Column:
    """The name with the greatest score; the first of equals."""
    return F.get(F.array(*map(F.lit, names)), (F.array_position(scores, F.array_max(scores)) - 1).cast("int"))


def _shares(seen: DataFrame, keys: list[str], names: list[str], wider: Column) -> DataFrame:
    """Per combination of ``keys``, the share of each language among its documents, leaning on ``wider``."""
    counts = F.array(*(F.count_if(F.col("by_text") == n) for n in names))
    grouped = seen.where(F.col(keys[0]).isNotNull()).groupBy(*(F.col(k).alias(f"{k}_of") for k in keys)).agg(
        counts.alias("counts"), F.count("*").alias("all")
    )
    if len(keys) > 1:
        grouped = grouped.join(_shares(seen, keys[1:], names, wider), f"{keys[1]}_of", "left")
        wider = F.coalesce(f"{keys[1]}_shares", wider)
    share = F.zip_with("counts", wider, lambda n, w: (n + PRIOR_DOCUMENTS * w) / (F.col("all") + PRIOR_DOCUMENTS))
    return grouped.select(*(f"{k}_of" for k in keys), share.alias(f"{keys[0]}_shares"))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id, language, confidence, accepted``.

    ``documents`` has ``doc_id``, ``text`` and any of ``declared`` (language in markup or metadata),
    ``suffix`` (end of the host name) and ``host``; missing columns and nulls say nothing. Languages are
    declared by two letters, with or without a region (``pt-BR`` is ``pt``); other declarations say nothing,
    so there are never more than 676 models. A text
    without letters, a null text, and one that fits no known language are ``und`` and not
    accepted, as are all documents if none declares a language. Repeated rows each give a row."""
    spark = documents.sparkSession
    stored = Stored(spark, "languages")
    clues = ["declared", "suffix", "host"]
    given = documents.select(
        "doc_id", F.col("text").cast("string").alias("text"),
        *((F.col(c) if c in documents.columns else F.lit(None)).cast("string").alias(c) for c in clues),
    )
    code = F.lower(F.regexp_extract("declared", r"^\s*([A-Za-z]{2})(?:[-_].*)?\s*$", 1))
    given = given.withColumn("declared", F.when(code != "", code))
    counted = _count_runs(given).toPandas()
    names = [*sorted(counted["declared"].unique()), UNKNOWN]
    table = np.full((len(names), CELLS), -np.log(CELLS))
    for k, name in enumerate(names[:-1]):
        own = counted[counted["declared"] == name]
        runs = np.full(CELLS, 0.01)
        runs[own["cell"].to_numpy()] += own["runs"].to_numpy()
        table[k] = np.log(runs / runs.sum())
    words = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("words")
    fitted = stored.keep(_likelihoods(given.select("*", words), table.astype(np.float32)), "fitted")
    fitted = fitted.withColumn("by_text", _best(F.col("fit"), names))

    totals = fitted.agg(*(F.count_if(F.col("by_text") == n) for n in names)).first()
    wider = [(n + 1) / (sum(totals) + len(names)) for n in totals]
    everywhere = F.array(*map(F.lit, wider))
    add_logs = lambda scores, shares, sign: F.zip_with(scores, shares, lambda s, w: s + sign * F.log(w))
    hosts = _shares(fitted, ["host", "suffix"], names, everywhere).withColumnRenamed("suffix_of", "host_suffix")
    same_host = (F.col("host") == F.col("host_of")) & F.col("suffix").eqNullSafe(F.col("host_suffix"))
    joined = fitted.join(hosts, same_host, "left")
    for clue in ("suffix", "declared"):
        joined = joined.join(_shares(fitted, [clue], names, everywhere), F.col(clue) == F.col(f"{clue}_of"), "left")
    scores = F.transform("fit", lambda x: RUN_WEIGHT * x)
    scores = add_logs(scores, F.coalesce("host_shares", "suffix_shares", everywhere), 1)
    # A declaration multiplies the odds by how much commoner the language is where it is made.
    scores = add_logs(add_logs(scores, F.coalesce("declared_shares", everywhere), 1), everywhere, -1)
    top = F.array_max("scores")
    mass = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - F.array_max("scores")))
    language = F.when(F.col("words"), _best(F.col("scores"), names)).otherwise(F.lit(UNKNOWN))
    return joined.withColumn("scores", scores).select(
        "doc_id", language.alias("language"), F.when(top.isNotNull(), 1 / mass).alias("confidence")
    ).withColumn("accepted", F.col("language") != UNKNOWN)


def page_clues(pages: DataFrame) -> DataFrame:
    """Web pages as input for ``identify_languages``: text without markup, the language that the page
    declares, the suffix of its host name, and its host."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    empty = lambda c: F.when(c != "", c)
    return pages.select(
        F.col("page_id").alias("doc_id"), text.alias("text"), empty(declared).alias("declared"),
        empty(F.regexp_extract(host, r"([^.]+)$", 1)).alias("suffix"), empty(host).alias("host"),
    )


def document_clues(documents: DataFrame) -> DataFrame:
    """Documents as input for ``identify_languages``: ``lang`` is declared, the source is the host."""
    return documents.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from its text, declared language and source."""
    return identify_languages(document_clues(read_table(spark, source_dir, "documents")))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup language, address suffix and host."""
    return identify_languages(page_clues(read_table(spark, source_dir, "pages"))).withColumnRenamed("doc_id", "page_id")
