"""Suffix arrays of token sequences in numpy.

Suffixes are first sorted by as many tokens as fit in a machine word.  Groups of
suffixes that are still equal are then sorted by the rank of the suffix that
begins where the compared part ends, which doubles the compared length each
time (Larsson and Sadakane).  Suffixes with a place of their own aren't touched
again.  Keys carry the position in their low bits, so that a plain sort of
unsigned integers does the work of an indirect one.
"""

from __future__ import annotations

import numpy as np


def _sorted(high: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The values in order, and where each came from."""
    low = max(1, (len(high) - 1).bit_length())
    if bits + low > 64:
        order = np.argsort(high, kind="stable")
        return high[order], order
    packed = high << np.uint64(low)
    packed |= np.arange(len(high), dtype=np.uint64)
    packed.sort()
    return packed >> np.uint64(low), (packed & np.uint64((1 << low) - 1)).view(np.int64)


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in order of their first ``depth`` tokens at
    least; beyond the end a suffix continues with tokens smaller than any."""
    n = len(tokens)
    if not n:
        return np.zeros(0, np.int64)
    place_bits = n.bit_length()
    token_bits = (int(tokens.max()) + 1).bit_length()
    done = max(1, (64 - place_bits) // token_bits)
    padded = np.concatenate([tokens.astype(np.uint64) + np.uint64(1), np.zeros(done, np.uint64)])
    keys = padded[:n].copy()
    for i in range(1, done):
        keys <<= np.uint64(token_bits)
        keys |= padded[i:i + n]
    del padded
    keys, order = _sorted(keys, done * token_bits)
    slots, rank = np.arange(n), np.zeros(n + 1, np.int64)
    group = np.zeros(n, np.int64)
    while True:
        begins = np.concatenate([[True], keys[1:] != keys[:-1]])
        group = np.maximum.accumulate(np.where(begins, slots, 0))
        rank[order[slots]] = group + 1
        alone = begins & np.concatenate([begins[1:], [True]])
        slots, group = slots[~alone], group[~alone]
        if not len(slots) or done >= depth:
            return order
        at = order[slots]
        after = rank[np.minimum(at + done, n)]
        keys, moved = _sorted(group.astype(np.uint64) << np.uint64(place_bits) | after.astype(np.uint64),
                              2 * place_bits)
        order[slots] = at[moved]
        done *= 2


def narrow(tokens: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray,
           offset: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: within each range of the suffix array whose suffixes share
    their first ``offset`` tokens, the part that goes on with the wanted token."""
    edges = []
    for above in (False, True):
        a, b = low.copy(), high.copy()
        while (a < b).any():
            middle = (a + b) // 2
            at = order[np.minimum(middle, len(order) - 1)] + offset
            token = np.where(at < len(tokens), tokens[np.minimum(at, len(tokens) - 1)], -1)
            right = (a < b) & ((token <= wanted) if above else (token < wanted))
            a, b = np.where(right, middle + 1, a), np.where(right | (a >= b), b, middle)
        edges.append(a)
    return edges[0], edges[1]
