"""Byte-level BPE ids of whole texts, and back.

A text is encoded in halves, down to short pieces, and neighbours are joined on the way up. A join
encodes a window around the cut again and keeps the tokens outside it. That is right as soon as the
window and each half agree on a token away from their own ends: both the splitting of a text into
words and the merging of bytes look only at close neighbours, so what follows an agreed token in one
of them also follows it in the whole text. Until then the window grows. No step is given a long text
unless tokens really depend on far ones, as in an endless row of one letter."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.llm.corpus import read_table

#: How texts are split before bytes are merged: contractions, then words, numbers and other signs
#: with the space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, and tokens on each side of a cut in the first window.
PIECE, WINDOW = 4096, 16
#: Bytes around a boundary that decide it: three characters of a contraction and the one before them.
REACH = 16
#: Tokens joined at once when decoding.
DECODED = 4096
#: White space, as the split pattern knows it, in rows too long for its look-ahead.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and their ids from a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """A vocabulary that encodes and decodes texts of any length."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.by_words = tiktoken.Encoding("words", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self.as_one = tiktoken.Encoding("one", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens])
        # A token that begins inside a character cannot begin a window.
        self.inside = np.array([bool(t) and t[0] >> 6 == 2 for t in self.tokens])

    def _encode_piece(self, text: str) -> np.ndarray:
        ids, done = [], 0
        for blanks in LONG_BLANKS.finditer(text) if len(text) >= 65536 else ():
            # The last blank before a word belongs to what follows it.
            end = blanks.end() - (blanks.end() < len(text))
            ids += self.by_words.encode_ordinary(text[done : blanks.start()])
            ids += self.as_one.encode_ordinary(text[blanks.start() : end])
            done = end
        return np.array(ids + self.by_words.encode_ordinary(text[done:]), np.int32)

    def _agree(self, window: np.ndarray, half: np.ndarray) -> bool:
        """Whether both begin with the same tokens up to one that lies REACH bytes from the window's
        begin and from the half's end."""
        most = min(len(window), len(half))
        same = int(np.argmin(np.append(window[:most] == half[:most], False)))
        ends = np.cumsum(self.sizes[half])
        return bool(((ends - self.sizes[half] >= REACH) & (ends <= ends[-1:] - REACH))[:same].any())

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring texts together, from the ids of each."""
        back, ahead = WINDOW, WINDOW
        while True:
            first, last = max(len(left) - back, 0), min(ahead, len(right))
            while first and self.inside[left[first]]:
                first -= 1
            while last < len(right) and self.inside[right[last]]:
                last += 1
            window = self._encode_piece(self.decode(np.concatenate((left[first:], right[:last]))).decode())
            left_agrees = not first or self._agree(window, left[first:])
            right_agrees = last == len(right) or self._agree(window[::-1], right[:last][::-1])
            if left_agrees and right_agrees:
                return np.concatenate((left[:first], window, right[last:]))
            back, ahead = back * (1 if left_agrees else 4), ahead * (1 if right_agrees else 4)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if len(text) <= PIECE:
            return self._encode_piece(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes of a row of ids: those of its halves, joined."""
        if len(ids) <= DECODED:
            return b"".join([self.tokens[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_built: list = []


def _vocabulary(shared) -> ByteBpe:
    """The vocabulary of a broadcast rank table, built once in each Python worker."""
    if not _built or _built[0] is not shared:
        _built[:] = [shared, ByteBpe(shared.value)]
    return _built[1]


def encode_documents(
    documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and ``ids``, the tokens of its whole text.

    A null text counts as empty and has no tokens. Strings that look like special tokens are ordinary
    text. Ids of any type are kept as they are, repeated rows each give a row, and other columns are
    ignored. The rank file, of a fixed size, is read once here and sent to the tasks."""
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(shared)
        for batch in batches:
            ids = [bpe.encode(text.as_py() or "") for text in batch.column(1)]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], [id_column, "ids"])

    kind = documents.schema[id_column].dataType.simpleString()
    given = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    return given.mapInArrow(run, f"`{id_column}` {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of each row of ids; null ids give null. A column of that
    name is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(ids: pa.Array) -> pa.Array:
        bpe = _vocabulary(shared)
        rows = (row.values for row in ids)
        return pa.array([None if row is None else bpe.decode(row.to_numpy(zero_copy_only=False).tolist()) for row in rows], pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(run, "binary")(F.col(ids_column)))


def document_tokens(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of every document: how many, a digest of the ids and one of the text decoded from them.

    The rank file defaults to the vocabulary for many languages in the folder TOKENIZER_DIR names."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, source_dir, "documents"), rank_file), rank_file)
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
