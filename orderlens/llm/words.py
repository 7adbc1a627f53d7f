"""Words and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes are polynomials modulo 2**64 over random byte values, so every word and
every window of words costs a difference of two prefix sums.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse."""
    out = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, int(size).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each begins (one more offset than texts); null counts as empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_string())
    array = pc.fill_null(array.cast(pa.large_string()), "")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def segment_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each segment."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin])


class Words:
    """The words of a batch of texts.

    ``begin`` and ``end`` are byte positions of each word, ``first`` holds the
    number of the first word of each text (one more entry than texts), ``text``
    the text of each word and ``hash`` a 64-bit hash of its bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        space = _IS_SPACE[data]
        filled = offsets[:-1][np.diff(offsets) > 0]
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        before[filled] = True
        after[filled - 1] = True
        self.begin = np.flatnonzero(~space & before)
        self.end = np.flatnonzero(~space & after) + 1
        self.first = np.searchsorted(self.begin, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.hash = segment_hashes(data, self.begin, self.end)

    def __len__(self) -> int:
        return len(self.begin)

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; meaningless where the text ends before (see ``fits``)."""
        count = len(self)
        power, inverse = powers(count + 1)
        sums = np.zeros(count + 1, np.uint64)
        np.cumsum(self.hash * power[:count], out=sums[1:])
        start = np.arange(count)
        return mix((sums[np.minimum(start + size, count)] - sums[start]) * inverse[:count] + np.uint64(size))

    def fits(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on lie in the same text."""
        return np.arange(len(self)) + size <= self.first[self.text + 1]

    def place(self) -> np.ndarray:
        """Place of each word in its text, from 0."""
        return np.arange(len(self)) - self.first[self.text]
