"""Words of whole text columns as numpy arrays.

Text is handled as UTF-8 bytes: a byte belongs to a word or separates words,
and ASCII capitals count as small letters.  A word's 64-bit hash is a
polynomial of its bytes, read off one running sum over the column, so the work
is a few vector operations however many words there are.  Two different words
share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
#: Powers are computed so many more at a time, and kept.
POWERS_STEP = 1 << 18

_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: An odd 64-bit number for each byte value; and the same with capitals as small letters.
BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SMALL_LETTER_VALUES = BYTE_VALUES[_LOWER]

#: Bytes of words that are split at white space alone.
NOT_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(-(-n // POWERS_STEP) * POWERS_STEP, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a newline, and the n + 1
    offsets at which texts begin.  A null is an empty text."""
    nothing, newline = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    texts = pc.fill_null(texts.cast(pa.large_string()), nothing)
    texts = pc.binary_join_element_wise(texts, newline, nothing)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give free memory back to the system.  Python workers go on to other tasks, and
    would keep the most that any task has taken."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:  # only glibc has it
        trim(0)


def chunks(batches: Iterable[pa.RecordBatch], text: str,
           most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text each; a
    longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False) + 1)
        first = 0
        while first < batch.num_rows:
            begun = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begun + most, "right")))
            yield batch.slice(first, last - first)
            first = last
    release_memory()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to before each end."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts])


def string_hashes(data: np.ndarray, size: int | np.ndarray, values: np.ndarray,
                  starts: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Hashes, not mixed yet, of the strings of ``size`` bytes at all places, or
    at ``starts``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=sums[1:])
    if isinstance(starts, slice):
        return (sums[size:] - sums[:-size]) * powers(_BASE_INVERSE, max(0, len(sums) - size))
    return (sums[starts + size] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts]


@dataclass
class Words:
    """Words in reading order: where their bytes start and end, their hashes,
    and for each text the number of its first word (n + 1 entries)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: pa.Array, letters: np.ndarray) -> Words:
    """Split texts into runs of the bytes that ``letters`` marks."""
    data, offsets = utf8(texts)
    inside = letters[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    hashes = span_hashes(data, starts, ends, SMALL_LETTER_VALUES)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_hashes(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the text of
    each.  A text of fewer words, but not none, is one run."""
    counts = np.diff(found.first)
    text = found.text_of_word()
    left = found.first[1:][text] - np.arange(len(text))
    out = np.zeros(len(text), np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    for i in range(size):
        out = np.where(left > i, mix(out + padded[i:i + len(text)]), out)
    keep = (left >= size) | ((counts[text] < size) & (left == counts[text]))
    return out[keep], text[keep]
