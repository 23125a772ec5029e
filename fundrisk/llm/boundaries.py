"""Sorted sets of text offsets that find their k-th member quickly and stay small.

Offsets are split by their upper bits into containers of 65,536 values. Each container takes
the smallest of three forms: a sorted array, a bitmap, or runs of successive values. Counts of
the members before each container lead to the one that holds the k-th member.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np

CHUNK = 1 << 16
#: Offset of each set bit within a byte, by the byte's value and the bit's rank.
_BIT_PLACES = [np.flatnonzero(np.unpackbits(np.array([b], np.uint8), bitorder="little")) for b in range(256)]
_BIT_COUNTS = np.array([len(p) for p in _BIT_PLACES], np.int64)


class ArrayContainer:
    """Sorted values, 2 bytes each."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class BitmapContainer:
    """One bit for each possible value: 8,192 bytes."""

    def __init__(self, values: np.ndarray):
        marks = np.zeros(CHUNK, np.uint8)
        marks[values] = 1
        self.bits = np.packbits(marks, bitorder="little")

    def select(self, k: int) -> int:
        upto = np.cumsum(_BIT_COUNTS[self.bits])
        byte = int(np.searchsorted(upto, k, "right"))
        return byte * 8 + int(_BIT_PLACES[self.bits[byte]][k - (int(upto[byte - 1]) if byte else 0)])


class RunContainer:
    """First value and number of values before each run of successive values, 4 bytes a run."""

    def __init__(self, starts: np.ndarray, before: np.ndarray):
        self.starts, self.before = starts.astype(np.uint16), before.astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1 if len(self.before) > 1 else 0
        return int(self.starts[run]) + k - int(self.before[run])


def container_of(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for rising ``values`` below 65,536 (at least one)."""
    before = np.concatenate([[0], np.flatnonzero(np.diff(values) != 1) + 1])
    if 4 * len(before) <= min(2 * len(values), CHUNK // 8):
        return RunContainer(values[before], before)
    return ArrayContainer(values) if 2 * len(values) <= CHUNK // 8 else BitmapContainer(values)


class BoundarySet:
    """A sorted set of offsets; ``select(k)`` is its k-th member, from 0."""

    def __init__(self, containers: Iterable[tuple[int, int, ArrayContainer | BitmapContainer | RunContainer]]):
        """``containers`` gives, in order, each chunk's number, its count of members, and their container."""
        self.chunks: list[int] = []
        self.containers: list = []
        #: Members before each container.
        self.before: list[int] = []
        self.size = 0
        for chunk, count, container in containers:
            self.chunks.append(chunk)
            self.containers.append(container)
            self.before.append(self.size)
            self.size += count

    def __len__(self) -> int:
        return self.size

    def select(self, k: int) -> int:
        if not 0 <= k < self.size:
            raise IndexError(k)
        at = bisect_right(self.before, k) - 1
        return self.chunks[at] * CHUNK + self.containers[at].select(k - self.before[at])

    @classmethod
    def of(cls, offsets: Iterable[int]) -> BoundarySet:
        """The set of rising ``offsets``, read one chunk at a time."""

        def chunks() -> Iterator:
            for chunk, members in groupby(offsets, lambda o: o // CHUNK):
                values = np.fromiter(members, np.int64) - chunk * CHUNK
                yield chunk, len(values), container_of(values)

        return cls(chunks())

    @classmethod
    def of_code_points(cls, text: bytes) -> BoundarySet:
        """Byte offsets in a UTF-8 text at which a code point begins, and the text's end."""

        def chunks() -> Iterator:
            whole = RunContainer(np.zeros(1, np.int64), np.zeros(1, np.int64))
            ended = len(text) + 1
            for start in range(0, ended, CHUNK):
                part = text[start : start + CHUNK]
                span = min(CHUNK, ended - start)
                if part.isascii():
                    yield start // CHUNK, span, whole
                    continue
                begins = np.ones(span, bool)
                begins[: len(part)] = (np.frombuffer(part, np.uint8) & 0xC0) != 0x80
                values = np.flatnonzero(begins)
                if len(values):
                    yield start // CHUNK, len(values), container_of(values)

        return cls(chunks())
