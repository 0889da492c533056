"""Suffix arrays by two-stage sorting, exact up to a given depth.

A suffix smaller than the one that starts a byte later is *rising*, any other
*falling*. Only the rising ones are sorted directly. A scan over the buckets of
first bytes then puts each falling suffix right after the place that the suffix
behind it has earned it.
"""

from __future__ import annotations

import numpy as np


def _blocks(text: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there as one number that sorts like them; zeros follow the end."""
    wide = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        wide = (wide[:-step] << np.uint64(8 * step)) | wide[step:]
    return wide[:len(text)]


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; in a run of equal bytes, the byte after it decides."""
    n = len(text)
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    end = changes[np.searchsorted(changes, np.arange(n))]
    after = np.append(text[1:].astype(np.int16), -1)
    return after[end] > text[end]


def _sorted_directly(rising: np.ndarray, blocks: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their next ``depth`` bytes: eight bytes at a time, and only where all before are the same."""
    n = len(blocks)
    order = rising[np.argsort(blocks[rising], kind="stable")]
    at = np.arange(len(order))
    group = np.cumsum(np.append(True, blocks[order][1:] != blocks[order][:-1])) if len(order) else at
    for skip in range(8, depth, 8):
        same = np.append(False, group[1:] == group[:-1])
        tied = np.flatnonzero(same | np.append(same[1:], False))
        if not len(tied):
            break
        at, group = at[tied], group[tied]
        places = order[at] + skip
        key = np.where(places < n, blocks[np.minimum(places, n - 1)], np.uint64(0))
        by = np.lexsort((key, group))
        order[at], key = order[at][by], key[by]
        group = np.cumsum(np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])))
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a byte array in the order of their first ``depth`` bytes, at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    is_rising = _rising(text)
    rising = _sorted_directly(np.flatnonzero(is_rising), _blocks(text), depth)
    bounds = np.searchsorted(text[rising], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []

    def induce(placed: np.ndarray) -> None:
        before = placed[placed > 0] - 1
        before = before[~is_rising[before]]
        first = text[before]
        by = np.argsort(first, kind="stable")
        before, first = before[by], first[by]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else []
        for part in np.split(before, starts[1:]) if len(first) else []:
            waiting[text[part[0]]].append(part)

    waiting[text[-1]].append(np.array([n - 1]))
    for byte in range(256):
        while waiting[byte]:  # a run of one byte adds to the bucket that is being scanned
            now = np.concatenate(waiting[byte])
            waiting[byte] = []
            result.append(now)
            induce(now)
        own = rising[bounds[byte]:bounds[byte + 1]]
        if len(own):
            result.append(own)
            induce(own)
    return np.concatenate(result)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix has in common with the one before it in the array, counted up to ``depth``; 0 for the first."""
    n, found = len(text), np.zeros(len(suffixes), np.int64)
    left = np.arange(1, len(suffixes))
    blocks = _blocks(text)
    for skip in range(0, depth, 8):
        a, b = suffixes[left - 1] + skip, suffixes[left] + skip
        inside = np.maximum(a, b) < n
        left, a, b = left[inside], a[inside], b[inside]
        differ = blocks[a] ^ blocks[b]
        # The highest differing byte tells how many before it agree; nothing beyond the text's end counts.
        agree = np.full(len(left), 8)
        for i in range(8):
            agree = np.where((agree == 8) & ((differ >> np.uint64(56 - 8 * i)) & np.uint64(255) != 0), i, agree)
        agree = np.minimum(agree, n - np.maximum(a, b))
        found[left] += agree
        left = left[agree == 8]
    return np.minimum(found, depth)
