"""Pack documents into training sequences of several permitted lengths.

Each task packs the documents it reads in blocks, so no row is shuffled, memory stays bounded and
a lost task is simply run again. Within a block, documents go longest first into the open sequence
whose room they fill best. When none has room, a new sequence opens. Which length to open is
decided for all permitted lengths together: the block is packed once for each smallest length
allowed to open, every sequence is then cut down to the shortest length that holds its contents,
and the packing of least cost stays. A sequence costs its length, padding included, plus a fixed
amount."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.llm.corpus import read_table

#: Permitted sequence lengths in words.
LENGTHS = (512, 1024, 2048, 4096, 8192)
#: What a sequence costs besides its length, in words.
SEQUENCE_COST = 16
#: Characters of text packed together; the waste of a block is a few sequences at most.
BLOCK_CHARS = 1 << 25
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut_text(text: str, longest: int) -> list[tuple[int, int, str]]:
    """The text as pieces ``(start, words, text)`` of at most ``longest`` words each.

    The pieces joined in order are the text; a text without words gives none."""
    total = len(text.encode("utf-8", "replace").split())
    if total <= longest:
        return [(0, total, text)] if total else []
    starts = [m.start() for k, m in enumerate(WORD.finditer(text)) if k % longest == 0]
    starts[0] = 0
    ends = [*starts[1:], len(text)]
    words = [longest] * (len(starts) - 1) + [total - longest * (len(starts) - 1)]
    return [(a, n, text[a:b]) for a, b, n in zip(starts, ends, words)]


def _fill(sizes: Sequence[int], order: Sequence[int], lengths: Sequence[int]) -> list[list[int]]:
    """Best-fit bins of item numbers; new bins take the shortest of ``lengths`` that holds the item."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for item in order:
        size = sizes[item]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, chosen = room.pop(at)
            bins[chosen].append(item)
        else:
            left, chosen = lengths[bisect_left(lengths, size)], len(bins)
            bins.append([item])
        if left > size:
            insort(room, (left - size, chosen))
    return bins


def pack_sizes(
    sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, sequence_cost: int = SEQUENCE_COST
) -> list[tuple[int, list[int]]]:
    """``(length, item numbers)`` of each sequence of the cheapest packing found.

    Every size must be at least 1 and at most the longest permitted length."""
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    best: tuple[int, list] = (0, [])
    for k in range(len(lengths)):
        bins = _fill(sizes, order, lengths[k:])
        cut = [(lengths[bisect_left(lengths, sum(sizes[i] for i in b))], b) for b in bins]
        cost = sum(length + sequence_cost for length, _ in cut)
        if not k or cost < best[0]:
            best = (cost, cut)
    return best[1]


def pack_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lengths: Sequence[int] = LENGTHS,
    sequence_cost: int = SEQUENCE_COST,
) -> DataFrame:
    """Training sequences: ``sequence_id``, ``length`` (the permitted length it takes), ``words``
    (its contents) and ``pieces`` of documents with their id, first character, words and text.

    Documents longer than the longest length are cut between words into pieces that join back to
    the whole text. Null texts and texts without words need no room and are left out. Repeated
    rows are packed as often as they occur, and a null id stays null. Other columns are ignored."""
    lengths = sorted(set(lengths))
    piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("words", pa.int64()), ("text", pa.string())])

    def sequences(block: list[dict], first: int) -> pa.RecordBatch:
        packed = pack_sizes([p["words"] for p in block], lengths, sequence_cost)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(range(first, first + len(packed)), pa.int64()),
                pa.array([length for length, _ in packed], pa.int64()),
                pa.array([sum(block[i]["words"] for i in items) for _, items in packed], pa.int64()),
                pa.array([[block[i] for i in items] for _, items in packed], pa.list_(piece)),
            ],
            ["sequence_id", "length", "words", "pieces"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, held = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for start, words, part in cut_text(text or "", lengths[-1]):
                    block.append({"doc_id": doc_id, "start": start, "words": words, "text": part})
                    held += len(part)
                if held >= BLOCK_CHARS:
                    out = sequences(block, number)
                    number, block, held = number + out.num_rows, [], 0
                    yield out
        if block:
            yield sequences(block, number)

    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    ).mapInArrow(
        run,
        "sequence_id long, length long, words long, "
        "pieces array<struct<doc_id: long, start: long, words: long, text: string>>",
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 8192 words."""
    return pack_documents(read_table(spark, source_dir, "documents"))
