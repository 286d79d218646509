"""Find runs in texts: stretches of words that repeat over and over, and take out the repeats.

The search is online. After each appended word, for every power of two the block that just ends there
is compared with the one aligned block of that size that lies a fitting distance before it. Equal
blocks catch a square, a stretch followed by itself. Its suffix comparisons go on in both
directions as long as words one period apart are the same, so squares of one period merge into
their run. A text of n words takes about n comparisons for each power of two below n. The same
comparison of all appended words is made in one array operation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrato.llm.words import mix

#: A run repeats its period at least this often, and has at least so many words.
LEAST_TURNS, LEAST_WORDS = 4, 6


def number_words(words: list[bytes]) -> np.ndarray:
    """A number for each word; the same words, case included, have the same number."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)


def _same_ahead(words: np.ndarray, at: int, period: int, step: int) -> int:
    """The first place from ``at`` on, in direction ``step``, whose word differs from the one a period
    before it; the text's end if there is none."""
    last, size = (len(words) if step > 0 else period - 1), 16
    while at != last:
        near = min(size, abs(last - at))
        here = np.arange(at, at + step * near, step)
        differs = np.flatnonzero(words[here] != words[here - period])
        if len(differs):
            return at + step * int(differs[0])
        at, size = at + step * near, 4 * size
    return last


def find_runs(words: np.ndarray, turns: int = LEAST_TURNS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of numbered words, by start, then period.

    A run has the smallest period it can, at least ``turns`` times that many words (two or more) and at
    least ``least`` words, and neither neighbouring word goes on with the period."""
    n = len(words)
    runs: dict[tuple[int, int], int] = {}
    # Per word, the run known to go on longest from it, to leave out multiples of its period.
    until, by = np.zeros(n, np.int64), np.ones(n, np.int64)
    suffix, block = mix(words.astype(np.uint64) + np.uint64(1)), 1
    place = np.arange(n)
    while True:
        # Words repeated one period later reach over (turns - 1) periods, which hold an aligned block.
        shortest = max(-(-(2 * block - 1) // (turns - 1)), 1)
        longest = min(-(-(4 * block - 1) // (turns - 1)) - 1, n // turns)
        if shortest > n // turns:
            break
        for nearest in range(shortest, longest + 1, block):
            # The distance to the aligned block of this size, if it is at least ``nearest``.
            period = nearest + ((place + 1 - nearest) & (block - 1))
            ends = np.flatnonzero((period <= longest) & (place - period >= block - 1))
            ends = ends[suffix[ends] == suffix[ends - period[ends]]]
            order = ends[np.argsort(period[ends], kind="stable")]
            for caught in np.split(order, np.flatnonzero(np.diff(period[order])) + 1) if len(order) else ():
                _merge_squares(words, caught, int(period[caught[0]]), block, turns, least, runs, until, by)
        if 2 * block > n:
            break
        suffix[block:] = mix(suffix[block:] + mix(suffix[:-block] + np.uint64(block)))
        block *= 2
    return sorted((start, stop - start, period) for (start, stop), period in runs.items())


def _merge_squares(words, ends, period, block, turns, least, runs, until, by) -> None:
    """Merge the squares of one period, caught at the ascending ``ends``, into runs."""
    first = ends - period - block + 1
    ends = ends[(until[first] <= ends) | (period % by[first] != 0)]
    k = 0
    while k < len(ends):
        stop = _same_ahead(words, int(ends[k]), period, 1)
        start = _same_ahead(words, int(ends[k]), period, -1) + 1 - period
        if stop - start >= max(turns * period, least):
            runs.setdefault((start, stop), period)
            longer = start + np.flatnonzero(until[start:stop] < stop)
            until[longer], by[longer] = stop, runs[start, stop]
        k = max(k + 1, int(np.searchsorted(ends, stop)))


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` (an array of ``start, length, period`` in words, by start,
    then period) and ``collapsed``, the words outside runs and the first period of each run,
    joined by single spaces.

    A word is a run of characters other than the space and the ASCII control blanks. A null text counts
    as empty and gives no runs and an empty text. Ids of any type are kept as they are, repeated
    rows each give a row, and other columns are ignored."""
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                runs = find_runs(number_words(words))
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                found.append([{"start": a, "length": n, "period": p} for a, n, p in runs])
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(run_type)), pa.array(texts, pa.string())],
                [id_column, "runs", "collapsed"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    given = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    return given.mapInArrow(
        search, f"`{id_column}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """The runs of each document: how many, the one that repeats most often, and digests of all runs
    and of the collapsed text. Of equally often repeated runs, the first one counts."""
    found = collapse_runs(documents)
    ranked = F.transform(
        "runs",
        lambda r: F.struct((r["length"] / r["period"]).alias("turns"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")),
    )
    written = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    best = found.select("*", F.array_max(ranked).alias("best"), F.concat(written, F.when(F.size("runs") > 0, "\n").otherwise("")).alias("written"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div (-best.period)").alias("exponent_milli"),
        F.sha2("written", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
