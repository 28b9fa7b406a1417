"""Words of Arrow text columns as 64-bit hashes, found with array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Everything works on the UTF-8
buffer of a whole batch, so no Python loop runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0

# the same for words of letters, digits and non-ASCII characters only
ALPHANUMERIC_BYTES = _BYTE_VALUES.copy()
ALPHANUMERIC_BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker outlives its tasks and shares its machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    Null texts count as empty.  A row longer than ``limit`` forms a chunk alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    release_memory()


class WordHasher:
    """Hashes the words of text chunks.  Make one per task: it keeps tables that every chunk uses.

    ``byte_values`` gives each byte its share of a hash; bytes with 0 divide words.
    """

    def __init__(self, byte_values: np.ndarray = _BYTE_VALUES) -> None:
        self._values = byte_values
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def _grow(self, size: int) -> None:
        """Powers of the hash base and of its inverse for chunks of up to ``size`` bytes."""
        tables = []
        for base in (_STEP, _INVERSE):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            tables.append(np.multiply.accumulate(powers))
        self._powers, self._inverses = tables

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in a chunk, and for each row the index of its first word."""
        inside = self._values[data] != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows = offsets[:-1][offsets[1:] > offsets[:-1]]
        begins[rows] = inside[rows]
        at = np.flatnonzero(begins)
        bounds = np.searchsorted(at, offsets)
        if not len(at):
            return np.zeros(0, np.uint64), bounds
        if len(data) > len(self._powers):
            self._grow(1 << len(data).bit_length())
        values = self._values[data]
        values *= self._powers[: len(data)]
        return mix(np.add.reduceat(values, at) * self._inverses[at]), bounds


def hash_ngrams(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's ``n``-word sequences, and each row's first index among them.

    A row of fewer than ``n`` words has its whole sequence as its only one; a
    row without words has none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    if not starts[-1]:
        return np.zeros(0, np.uint64), starts
    full = max(0, len(words) - n + 1)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(n):
        rolled[:full] = rolled[:full] * U64(_STEP) + words[k : k + full]
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], sizes)
    out = mix(rolled[at])
    for row in np.flatnonzero((counts > 0) & (counts < n)):
        h = int(counts[row])
        for w in words[bounds[row] : bounds[row + 1]].tolist():
            h = ((h ^ (h >> 29)) * _STEP + w) & ((1 << 64) - 1)
        out[starts[row]] = h
    return out, starts
