"""Turn documents into fill-in-the-middle training texts, and back.

A text is cut between words at two places. The model then sees the beginning and the end first
and learns to write the middle. Where the words end is kept as a compressed set of positions, so
the two cuts are found without splitting the text. Spark puts the parts together: only the
cut positions come back from Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrato.llm.boundary_set import CONTAINER, BoundarySet
from estrato.llm.corpus import read_table

#: Marks before the beginning (prefix), the end (suffix) and the middle of a document.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of documents that are turned, and percent of those that begin with the suffix.
TURNED, SUFFIX_FIRST = 50, 80
CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")])


def word_ends(text: str) -> BoundarySet:
    """Where each unit of a text ends, in characters. A unit is a word with the blanks before it; blanks
    at the end of the text are a unit of their own."""
    ends = BoundarySet()
    for base in range(0, len(text), CONTAINER):
        part = text[base : base + CONTAINER + 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        blank = (codes == 32) | (codes - np.uint32(9) < 5)
        last = len(codes) <= CONTAINER
        ending = ~blank & np.concatenate((blank[1:], [True]))
        if last:
            ending[-1] = True
        # Position p + 1 is kept as p, so that the end of a full container still fits it.
        ends.add(base, np.flatnonzero(ending if last else ending[:-1]))
    return ends


def cut_places(text: str, draws: tuple[int, int]) -> tuple[int, int, int]:
    """The number n of units, and the characters before the first and the second cut. Each draw,
    modulo n + 1, is the number of units before a cut."""
    ends = word_ends(text)
    units = sorted(d % (len(ends) + 1) for d in draws)
    first, second = (ends.select(k - 1) + 1 if k else 0 for k in units)
    return len(ends), first, second


@F.arrow_udf(CUTS)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    rows = zip(texts, one.to_pylist(), other.to_pylist())
    cuts = np.array([cut_places(t.as_py(), (a, b)) for t, a, b in rows], np.int64).reshape(-1, 3)
    return pa.StructArray.from_arrays([pa.array(cuts[:, k]) for k in range(3)], CUTS.names)


def _draw(digest: Column, k: int) -> Column:
    """The k-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 42,
    turned: int = TURNED,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """One row per document: its id, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    ``form`` is ``plain`` (the text as it is, without cuts), ``psm`` (prefix, suffix, middle) or ``spm``
    (suffix, prefix, middle). Empty texts and texts that hold a mark stay plain, so every output
    can be turned back. A null text counts as empty. All choices follow from the seed and the id:
    reruns and repeated ids choose alike, and documents without an id as if it were empty.
    Other columns are ignored."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    given = documents.select(F.col(id_column), text.alias("text"), digest.alias("digest"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (_draw(F.col("digest"), 2) % 100 >= turned)
    form = F.when(plain, "plain").when(_draw(F.col("digest"), 3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = given.select(
        id_column, "text", form.alias("form"), _cuts("text", _draw(F.col("digest"), 0), _draw(F.col("digest"), 1)).alias("cut")
    )
    prefix = F.substring("text", F.lit(1), F.col("cut.first").cast("int"))
    middle = F.substring("text", (F.col("cut.first") + 1).cast("int"), (F.col("cut.second") - F.col("cut.first")).cast("int"))
    suffix = F.substring("text", (F.col("cut.second") + 1).cast("int"), F.length("text"))
    turned_text = F.when(
        F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    ).when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    cuts_used = F.col("form") != "plain"
    return cut.select(
        id_column,
        F.col("cut.n").alias("n"),
        "form",
        F.when(cuts_used, F.col("cut.first")).alias("prefix_chars"),
        F.when(cuts_used, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.coalesce(turned_text, F.col("text")).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text of a document from its output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document turned for fill-in-the-middle training, with digests of the output and of
    the text restored from it."""
    turned = fill_in_middle(read_table(spark, source_dir, "documents"))
    return turned.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
