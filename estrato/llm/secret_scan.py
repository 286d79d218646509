"""Find credentials in whole texts: all rules in one pass over the bytes.

The rules are compiled into one automaton. Texts are cut at bytes that no match can hold, and all
pieces advance together, one byte per step. Where the automaton finds a rule, the rule's own
expression then gives the exact spans in that piece."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.llm.automaton import Automaton, compile_rules
from estrato.llm.corpus import read_table


@dataclass(frozen=True)
class Rule:
    """``lead`` followed by at least ``least`` characters of the set ``value``. Matches are taken from
    the left, as long as they go; those with a shorter value are then left out."""

    kind: str
    lead: str
    value: str
    least: int
    ignore_case: bool = False


# Credential forms: named values, access key ids, hexadecimal keys, code-host tokens, private keys.
RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12, True),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
    Rule("host_token", "gh[pousr]_", "[A-Za-z0-9]", 20),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "[-]", 5),
)
#: Characters of a value that the automaton counts. Counting them all for every rule multiplies its
#: states; the exact expressions check the full length of the few values that get this far.
COUNTED = 8
#: Bytes scanned together.
SCAN_BYTES = 1 << 22


def compile_secret_rules(rules: Sequence[Rule] = RULES) -> Automaton:
    """The automaton that finds where a value of any rule begins to be long enough."""
    return compile_rules([(f"{r.lead}{r.value}{{{min(r.least, COUNTED)},}}", r.ignore_case) for r in rules])


def _pieces_with_matches(data: np.ndarray, rules: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and found rules (as bits) of the pieces of ``data`` in which a rule matches."""
    cuts = np.concatenate(([-1], np.flatnonzero(rules.resets[data]), [len(data)]))
    starts, sizes = cuts[:-1] + 1, np.diff(cuts) - 1
    order = np.argsort(-sizes, kind="stable")[: int((sizes > 0).sum())]
    starts, sizes = starts[order], sizes[order]
    moves = rules.byte_class[data]
    state, found = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int64)
    active = len(starts) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
    for k, n in enumerate(active.tolist()):
        now = rules.steps[state[:n] * rules.classes + moves[starts[:n] + k]]
        state[:n] = now
        found[:n] |= rules.found[now]
    hit = found > 0
    return starts[hit], starts[hit] + sizes[hit], found[hit]


def find_spans(texts: Sequence[str], automaton: Automaton, rules: Sequence[Rule] = RULES) -> list[list[tuple[int, int, int]]]:
    """Per text its matches as ``(start, rule number, end)`` in characters, in that order."""
    exact = [re.compile(f"{r.lead}({r.value}+)", re.ASCII | re.IGNORECASE * r.ignore_case) for r in rules]
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    raw = [t.encode("utf-8", "replace") for t in texts]
    lo = 0
    while lo < len(raw):
        hi, held = lo, 0
        while hi < len(raw) and (hi == lo or held + len(raw[hi]) < SCAN_BYTES):
            held, hi = held + len(raw[hi]) + 1, hi + 1
        data = b"\n".join(raw[lo:hi])
        begins = np.cumsum([0] + [len(r) + 1 for r in raw[lo : hi - 1]])
        pieces = sorted(zip(*(part.tolist() for part in _pieces_with_matches(np.frombuffer(data, np.uint8), automaton))))
        texts_of = np.searchsorted(begins, [start for start, _, _ in pieces], side="right") - 1
        last, at, before = -1, 0, 0
        for text, (start, end, found) in zip(texts_of.tolist(), pieces):
            if text != last:
                last, at, before = text, int(begins[text]), 0
            before, at = before + len(data[at:start].decode()), start
            piece = data[start:end].decode()
            for k, rule in enumerate(rules):
                if found >> k & 1:
                    for m in exact[k].finditer(piece):
                        if len(m[1]) >= rule.least:
                            out[lo + text].append((before + m.start(), k, before + m.end()))
        lo = hi
    return [sorted(spans) for spans in out]


def scan_secrets(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``kind, start, end`` (characters, end
    exclusive) in order of start, then of the rules.

    A null text counts as empty, and a text without matches has an empty array. Ids of any type are
    kept as they are, repeated rows each give a row, and other columns are ignored. No rule may
    match across lines."""
    automaton = compile_secret_rules(rules)
    if not automaton.resets[10]:
        raise ValueError("rules must not match line breaks")
    shared = documents.sparkSession.sparkContext.broadcast(automaton)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([t or "" for t in batch.column(1).to_pylist()], shared.value, rules)
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in s] for s in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], [id_column, "spans"])

    given = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    kind = documents.schema[id_column].dataType.simpleString()
    return given.mapInArrow(run, f"`{id_column}` {kind}, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts of named values, access keys and hexadecimal keys, a
    digest of their spans, and all spans as text."""
    found = scan_secrets(read_table(spark, source_dir, "documents"))
    base = ("assign", "access", "hex")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    first = of_kinds(*base)
    return found.select(
        "doc_id", *counts, F.sha2(written(first), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
