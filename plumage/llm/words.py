"""Vectorised hashing of the words of many texts at once.

A word is a run of bytes other than ASCII white space; ASCII letters are folded
to lower case.  Every word gets a 64-bit polynomial hash, read off running sums,
so a task spends a few numpy passes on a batch of texts instead of a Python
step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\r\x0b\x0c"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLOCK = 1 << 20  # bytes hashed in one go; words are never cut


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_values() -> np.ndarray:
    """One random-looking 64-bit value per byte, equal for both cases of an ASCII letter."""
    folded = np.arange(256)
    folded[65:91] += 32
    return mix((folded + 1).astype(np.uint64) * MULTIPLIER)


def texts_of(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def text_groups(column: pa.Array, size: int) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes, a few at a time: a group ends once it has ``size`` bytes.

    So only one group is held as Python objects, however large the batch is.
    """
    group, total = [], 0
    for text in column.cast(pa.binary()):
        group.append(text.as_py() or b"")
        total += len(group[-1])
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


class WordHasher:
    """Hashes words; keeps its tables between calls of one task."""

    def __init__(self, prefixes: tuple[int, ...] = ()):
        """``prefixes``: also hash each word's first so many bytes."""
        self.prefixes = prefixes
        self.values = byte_values()
        self.is_word = np.ones(256, np.int8)
        self.is_word[list(SPACE)] = 0
        self._grow(BLOCK + 1)

    def _grow(self, n: int) -> None:
        self.up, self.down = powers(MULTIPLIER, n), powers(INVERSE, n)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order (one row; one more per prefix), and each text's first word.

        The second array has one entry more than there are texts: text i has
        the words ``first[i]`` to ``first[i + 1]``.
        """
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(self.is_word[data], prepend=np.int8(0)))
        starts, ends = edges[::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths + 1)]))
        out = np.empty((1 + len(self.prefixes), len(starts)), np.uint64)
        k = 0
        while k < len(starts):
            base = starts[k]
            stop = max(k + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
            size = int(ends[stop - 1] - base)
            if size >= len(self.up):  # one word longer than a block
                self._grow(size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self.values[data[base:base + size]] * self.up[:size], out=sums[1:])
            s, e = starts[k:stop] - base, ends[k:stop] - base
            for row, upto in enumerate((None, *self.prefixes)):
                end = e if upto is None else np.minimum(e, s + upto)
                out[row, k:stop] = mix((sums[end] - sums[s]) * self.down[s])
            k = stop
        return out, first


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words[:0]
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + words[i:i + n]
    return mix(total + np.uint64(size))
