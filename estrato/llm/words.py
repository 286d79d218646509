"""Words and word shingles of whole texts as 64-bit hashes, for many texts in one call.

A word is a run of characters other than the space and the ASCII control blanks (tab to carriage
return); the letters A-Z count as a-z. Texts are joined into one byte buffer that is hashed with
a few array operations per chunk, so the cost per word is that of reading its bytes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def is_blank(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or an ASCII control blank."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def _chunks(data: np.ndarray):
    """Bounds of consecutive pieces of about CHUNK_BYTES that end at a blank."""
    lo = 0
    while lo < len(data):
        hi, step = lo + CHUNK_BYTES, 4096
        while hi < len(data):
            blank = np.flatnonzero(is_blank(data[hi : hi + step]))
            if len(blank):
                hi += int(blank[0])
                break
            hi, step = hi + step, 2 * step
        yield lo, min(hi, len(data))
        lo = hi


def hash_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and the bounds of each text's words.

    Text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``; a null text has none."""
    raw = [b"" if t is None else t.encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b"\n".join(raw), np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw]) if raw else np.zeros(0, np.int64)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for lo, hi in _chunks(data):
        piece = data[lo:hi]
        blank = is_blank(piece)
        first = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
        if not len(first):
            continue
        value = _LETTERS[piece]
        value[blank] = 0
        value *= _power_table(_BASE, len(piece))
        hashes.append(mix(np.add.reduceat(value, first) * _power_table(_INVERSE, len(piece))[first]))
        starts.append(first + lo)
    bounds = np.concatenate(([0], np.searchsorted(np.concatenate(starts), ends)))
    return np.concatenate(hashes), bounds


def shingle_sets(texts: Sequence[str | None], words: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``words`` consecutive words.

    A text with fewer words is one shingle as a whole; a text without words has none."""
    hashes, bounds = hash_words(texts)
    last = max(len(hashes) - words + 1, 0)
    runs = np.full(last, words, np.uint64)
    for k in range(words):
        runs = mix(runs + hashes[k : k + last])
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            s = np.sort(runs[a : b - words + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole + h)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def byte_groups(raw: Sequence[bytes], most: int):
    """Bounds of consecutive groups of texts of up to ``most`` bytes; a longer text is alone."""
    lo, held = 0, 0
    for k, text in enumerate(raw):
        if k > lo and held + len(text) > most:
            yield lo, k
            lo, held = k, 0
        held += len(text)
    if lo < len(raw):
        yield lo, len(raw)
