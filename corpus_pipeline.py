"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes what the one before it kept and returns documents with the same columns; the last
returns sequences. A stage is a function of (session, documents, source folder), so it can also be
run alone on any table with the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.llm.corpus import Stored, read_table
from estrato.llm.language_id import document_clues, identify_languages
from estrato.llm.line_dedup import remove_repeated_lines
from estrato.llm.mixing import mixed_documents
from estrato.llm.packing import pack_documents
from estrato.llm.shingle_join import link_similar_documents


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; documents without an id stay."""
    gone = dropped.select(F.col("doc_id").alias("gone"))
    return documents.join(gone, documents["doc_id"] == gone["gone"], "left_anti")


def keep_known_languages(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return _without(documents, identify_languages(document_clues(documents)).where("not accepted"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Take out lines that occur earlier in the corpus; every document stays, if only as an empty text."""
    left = remove_repeated_lines(documents).drop("lines_removed")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    return _without(documents, link_similar_documents(documents).where("doc_id != component_id").hint("merge"))


def balance_sources(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source fills its share of the words."""
    return mixed_documents(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(documents)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_each_group),
    ("mix", balance_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed sequences."""
    stored = Stored(spark, "corpus")
    documents = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        documents = stored.keep(stage(spark, documents, source_dir), name)
    return documents
