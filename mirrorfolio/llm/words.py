"""Words of UTF-8 texts as 64-bit codes, computed for whole batches of texts at once.

A word is a run of ASCII letters or digits and non-ASCII characters; A-Z count as a-z. Equal
words have equal codes on every machine, so codes can be joined, counted and compared across
tasks without moving the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20  # texts of one slice, which bounds a task's memory; a longer text is a slice alone

# What each byte counts as; 0 ends a word.
LETTERS = np.zeros(256, np.uint8)
LETTERS[np.r_[48:58, 97:123, 128:256]] = np.r_[48:58, 97:123, 128:256]
LETTERS[65:91] = np.arange(97, 123)
# Words as they stand between white space; a zero byte takes the free place of the space.
UNSPACED = np.arange(256, dtype=np.uint8)
UNSPACED[0] = 32
UNSPACED[np.r_[9:14, 32]] = 0
_MASK = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def slices(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of at most SLICE_BYTES each, or of one longer text."""
    start, held = 0, 0
    for at, text in enumerate(texts):
        size = len(text or b"")
        if held and held + size > SLICE_BYTES:
            yield start, at
            start, held = at, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words of some texts: their codes, and where each text's words begin.

    ``codes[first[i]:first[i + 1]]`` are the words of text ``i``; a null text has none. ``kind``
    says which bytes form words and which of them count as equal.
    """

    def __init__(self, texts: list[bytes | None], kind: np.ndarray = LETTERS):
        lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
        data = kind[np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n" * 9, np.uint8)]
        inside = data != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.r_[0, edges]
        self._data, self._starts = data, edges[::2]
        self._sizes = edges[1::2] - self._starts
        self.first = np.searchsorted(self._starts, np.r_[0, np.cumsum(lengths)])
        self.codes = self._hash()

    def _eight(self, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The first eight bytes, or ``sizes`` if fewer, from each offset as one number."""
        every = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return every[at] & _MASK[np.minimum(sizes, 8)]

    def _hash(self) -> np.ndarray:
        codes = mix(self._eight(self._starts, self._sizes) + np.uint64(0x9E3779B97F4A7C15))
        more, at = np.flatnonzero(self._sizes > 8), 8
        while len(more):
            codes[more] = mix(codes[more] * np.uint64(31) + self._eight(self._starts[more] + at, self._sizes[more] - at))
            at += 8
            more = more[self._sizes[more] > at]
        return codes

    def leading(self, size: int) -> np.ndarray:
        """A code of each word's first ``size`` (at most 8) bytes, another code for each size."""
        return mix(self._eight(self._starts, np.minimum(self._sizes, size)) + np.uint64(size))

    def trailing(self, size: int) -> np.ndarray:
        """A code of each word's last ``size`` (at most 8) bytes."""
        kept = np.minimum(self._sizes, size)
        return mix(self._eight(self._starts + self._sizes - kept, kept) + np.uint64(64 + size))

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Per text, the sorted distinct codes of ``width`` successive words (of all, if fewer)."""
        codes = self.codes
        runs = codes.copy()
        for step in range(1, width):
            runs[:-step] = mix(runs[:-step] * np.uint64(31) + codes[step:])
        out = []
        for start, end in zip(self.first[:-1], self.first[1:]):
            if end - start >= width:
                out.append(np.unique(runs[start : end - width + 1]))
            elif end > start:
                code = codes[start : start + 1]
                for at in range(start + 1, end):
                    code = mix(code * np.uint64(31) + codes[at : at + 1])
                out.append(code)
            else:
                out.append(codes[:0])
        return out


def byte_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, null as None."""
    return column.cast(pa.large_binary()).to_pylist()


class CodeIndex:
    """Exact lookup of codes in a fixed set, quick for the many codes that are not in it."""

    def __init__(self, known: np.ndarray):
        self.known = known  # sorted and distinct
        self._seen = np.zeros(1 << 20, bool)
        self._seen[known >> np.uint64(44)] = True

    def places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` of known codes, and their positions in ``known``."""
        maybe = np.flatnonzero(self._seen[codes >> np.uint64(44)])
        place = np.searchsorted(self.known, codes[maybe])
        place[place == len(self.known)] = 0
        sure = self.known[place] == codes[maybe] if len(self.known) else np.zeros(len(maybe), bool)
        return maybe[sure], place[sure]
