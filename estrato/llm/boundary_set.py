"""A compressed sorted set of positions that finds its k-th member without unpacking.

Positions are kept in containers of 65,536 each, as a list, a bitmap or runs, whichever is
smallest. Counts of members before each container lead to the right one, and a local search ends
there."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

CONTAINER = 1 << 16


class ListContainer:
    """Few members: their offsets in order, two bytes each."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class BitmapContainer:
    """Many scattered members: one bit per position, and the members before each 64-bit word."""

    def __init__(self, offsets: np.ndarray):
        bits = np.zeros(CONTAINER, np.uint8)
        bits[offsets] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        left = int(self.words[word])
        for _ in range(k - int(self.before[word])):
            left &= left - 1
        return word * 64 + (left & -left).bit_length() - 1


class RunContainer:
    """Members in long rows: the first member of each row, and the members before it."""

    def __init__(self, offsets: np.ndarray):
        first = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
        self.starts, self.before = offsets[first].astype(np.uint16), first

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def smallest_container(offsets: np.ndarray) -> ListContainer | BitmapContainer | RunContainer:
    """The container that stores the ascending ``offsets`` (below 65,536) in the fewest bytes."""
    runs = int((np.diff(offsets, prepend=-2) != 1).sum())
    sizes = {ListContainer: 2 * len(offsets), BitmapContainer: CONTAINER // 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.get)(offsets)


class BoundarySet:
    """Positions added one container at a time, in order."""

    def __init__(self) -> None:
        self.containers: list = []
        self.bases: list[int] = []
        self.before = [0]

    def __len__(self) -> int:
        return self.before[-1]

    def add(self, base: int, offsets: np.ndarray) -> None:
        """Add ``base + offsets``; the ascending offsets are below 65,536, and bases must ascend."""
        if len(offsets):
            self.containers.append(smallest_container(offsets))
            self.bases.append(base)
            self.before.append(self.before[-1] + len(offsets))

    def select(self, k: int) -> int:
        """The member with ``k`` members before it."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = bisect_right(self.before, k) - 1
        return self.bases[at] + self.containers[at].select(k - self.before[at])
