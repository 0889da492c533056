"""Word hashes of many texts at once, for operators that work on sequences of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from xxhash import xxh64_intdigest

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, a-z (A-Z lower-cased) and non-ASCII characters; none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """What spaces, tabs and line ends leave, letters kept as they are; none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def hashed(texts: Iterable[str | None], words: Callable[[str | None], list[bytes]], at_once: int = 150_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of consecutive texts: the number of words of each, and the 64-bit hashes of all their words.

    A run ends with the text that brings it to ``at_once`` words, which bounds the memory.
    """
    counts: list[int] = []
    parts: list[np.ndarray] = []
    held = 0
    for text in texts:
        own = words(text)
        counts.append(len(own))
        parts.append(np.fromiter(map(xxh64_intdigest, own), np.uint64, len(own)))
        held += len(own)
        if held >= at_once:
            yield np.array(counts), np.concatenate(parts)
            counts, parts, held = [], [], 0
    if counts:
        yield np.array(counts), np.concatenate(parts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that equal ones stay equal and others look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs_of_words(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; the last ``size - 1`` words start none."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mixed(total + np.uint64(size))
