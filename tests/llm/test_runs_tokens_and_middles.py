"""Runs of words against brute force, tokens against the tokenizer library, and exact round trips of
fill-in-the-middle texts, all on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from estrato.llm import byte_bpe
from estrato.llm.boundary_set import BitmapContainer, BoundarySet, ListContainer, RunContainer
from estrato.llm.fill_in_middle import fill_in_middle, restored_text
from estrato.llm.word_runs import collapse_runs, find_runs, run_report

BLANKS = r"[\x20\x09-\x0D]"
SCHEMA = "doc_id long, text string, ids string, runs string, cut string, digest string"


def _texts():
    """Made-up texts: null, empty, blank, marked, very long, with rare letters and repeated words."""
    rng = random.Random(8)
    parts = ["a ", "word ", "\n", "é", "don't ", "  ", "中文。", "12 ", "x", "　", "😀", "--", " 's"]
    texts = [None, "", " ", "\t\n ", "one", " lead", "trail \n", "has <S> mark", "<P><M>", "ab " * 70000, "y" * 70000, " " * 70000 + "z"]
    return texts + ["".join(rng.choices(parts, k=rng.randint(1, 3000))) for _ in range(60)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "other", "other", "other", "other") for k, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None)], SCHEMA)


def _runs_by_force(words, turns, least):
    """Every stretch whose words repeat after a period, each with its smallest period."""
    found = {}
    for period in range(1, len(words) // turns + 1):
        at = period
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - first + period >= max(turns * period, least):
                found.setdefault((first - period, at - first + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("turns,least", [(4, 6), (2, 2), (3, 10)])
def test_runs_equal_brute_force(turns, least):
    rng = random.Random(turns)
    for _ in range(1500):
        words, letters = [], range(rng.choice([1, 2, 3, 6]))
        for _ in range(rng.randint(0, 8)):
            stretch = rng.choices(letters, k=rng.randint(1, 9))
            words += (stretch * 40)[: rng.choice([1, 3, rng.randint(1, 40)])]
        assert find_runs(np.array(words, np.int64), turns, least) == _runs_by_force(words, turns, least)


def test_very_long_runs_are_one_run_each():
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert find_runs(np.arange(200_000) % 50_000) == [(0, 200_000, 50_000)]
    assert len(find_runs(np.repeat(np.arange(20_000), 7))) == 20_000


def test_collapsed_texts_keep_the_first_period(spark):
    texts = ["go " * 9 + "home", "a b a b a b a b a c", "A a A a A a", None, "", "x  y\nz"]
    df = spark.createDataFrame([(k, t, "r") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(df).collect()}
    assert got == {0: ([(0, 9, 1)], "go home"), 1: ([(0, 9, 2)], "a b c"), 2: ([], "A a A a A a"), 3: ([], ""), 4: ([], ""), 5: ([], "x y z")}
    report = {r.doc_id: tuple(r)[1:6] for r in run_report(df).collect()}
    assert report[0] == (1, 0, 9, 1, 9000) and report[1] == (1, 0, 9, 2, 4500) and report[3] == (0, None, None, None, None)


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_joined_halves_equal_the_library(rank_file, monkeypatch):
    bpe, rng = byte_bpe.ByteBpe(byte_bpe.read_ranks(rank_file)), random.Random(4)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'", "''", "'re", "the", "é", "1", "中", "。", "...", " the", "ing", "aaaa", "　", "😀", "x'll"]
    for piece in (8, 60):
        monkeypatch.setattr(byte_bpe, "PIECE", piece)
        for _ in range(1500):
            text = "".join(rng.choices(rng.sample(parts, rng.choice([2, 5, 21])), k=rng.randint(0, 150)))
            assert bpe.encode(text).tolist() == bpe.by_words.encode_ordinary(text), text


def test_tokens_of_documents_decode_to_their_texts(documents, rank_file):
    texts, bpe = dict(enumerate(_texts())) | {None: "no id"}, byte_bpe.ByteBpe(byte_bpe.read_ranks(rank_file))
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(documents, rank_file), rank_file).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
        assert row.ids == bpe.by_words.encode_ordinary(texts[row.doc_id] or "")


def test_blanks_too_long_for_the_library(rank_file):
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(rank_file))
    text = "word" + " " * 1_200_000 + "word"
    ids = bpe.encode(text)
    assert bpe.decode(ids).decode() == text and ids[-1] == bpe.by_words.encode_ordinary(" word")[0]


def test_positions_are_found_in_every_kind_of_container():
    rng = np.random.default_rng(1)
    scattered = np.flatnonzero(rng.random(65536) < 0.4)
    parts = [(0, np.array([0, 5, 65535])), (65536, scattered), (3 * 65536, np.arange(100, 60000)), (4 * 65536, np.zeros(0, int))]
    positions = BoundarySet()
    for base, offsets in parts:
        positions.add(base, offsets)
    assert [type(c) for c in positions.containers] == [ListContainer, BitmapContainer, RunContainer]
    members = np.concatenate([base + offsets for base, offsets in parts])
    assert len(positions) == len(members)
    for k in [0, 1, 2, 3, 4, len(members) - 1, *rng.integers(0, len(members), 500).tolist()]:
        assert positions.select(k) == members[k]
    with pytest.raises(IndexError):
        positions.select(len(members))


def test_middles_are_cut_between_words_and_restored(documents):
    unit = re.compile(f"{BLANKS}*[^\\x20\\x09-\\x0D]+|{BLANKS}+")
    texts = dict(enumerate(_texts())) | {None: "no id"}
    turned = fill_in_middle(documents, turned=90)
    rows = turned.withColumn("restored", restored_text(turned["output"], turned["form"])).collect()
    assert len(rows) == len(texts) + 1 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row.doc_id] or ""
        units = unit.findall(text)
        assert row.restored == text and row.n == len(units)
        key = f"42:{'' if row.doc_id is None else row.doc_id}"
        draws = [int(hashlib.sha256(key.encode()).hexdigest()[a : a + 8], 16) % (row.n + 1) for a in (0, 8)]
        prefix, middle = "".join(units[: min(draws)]), "".join(units[min(draws) : max(draws)])
        suffix = "".join(units[max(draws) :])
        if row.form == "plain":
            assert (row.output, row.prefix_chars, row.middle_chars) == (text, None, None)
        else:
            assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
            first = f"<P>{prefix}<S>{suffix}" if row.form == "psm" else f"<S>{suffix}<P>{prefix}"
            assert row.output == f"{first}<M>{middle}"


def test_no_documents_give_no_rows(spark, rank_file):
    none = spark.createDataFrame([], SCHEMA)
    encoded = byte_bpe.encode_documents(none, rank_file)
    for result in (run_report(none), fill_in_middle(none), byte_bpe.decode_documents(encoded, rank_file)):
        assert result.count() == 0
