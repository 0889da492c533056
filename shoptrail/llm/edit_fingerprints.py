"""Fingerprints whose likeness follows the edit distance of texts.

A text's pairs of neighbouring words are numbered by occurrence, so repeats
count, and hashed. The hashes fall into ``SLOTS`` parts of equal size. In each
part the two least are taken, put back into the order they have in the text, and
hashed together (order MinHash). Moving text about changes such pairs although
the set of words is the same.

Text without white space, such as Chinese or minified code, has no words to tell an
edit from the rest. So longer runs are cut into short pieces that end at certain bytes:
an edit changes the piece it is in, and those after it stay as they were.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shoptrail.llm.words import hashed, mixed, spaced_words

#: A power of two; each slot is four hexadecimal digits of the fingerprint, 0000 if no hash falls there.
SLOTS = 64

LONGEST_WORD = 32

# A quarter of all bytes end a piece, and 16 bytes without one of them are a piece too.
_ENDS = re.escape(bytes(range(3, 256, 4)))
_PIECE = re.compile(b"[^%b]{0,15}[%b]|[^%b]{1,16}" % (_ENDS, _ENDS, _ENDS))

_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _pieces(text: str | None) -> list[bytes]:
    """The words of a text, those of over ``LONGEST_WORD`` bytes in pieces."""
    return [piece for word in spaced_words(text) for piece in (_PIECE.findall(word) if len(word) > LONGEST_WORD else (word,))]


def _numbered(pairs: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hash each pair with the number of equal ones before it in its text."""
    own = pairs ^ mixed(doc.astype(np.uint64) + _STEP)
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
    number = np.empty(len(own), np.uint64)
    number[order] = (np.arange(len(own)) - first).astype(np.uint64)
    return mixed(pairs + number * _STEP)


def _signatures(counts: np.ndarray, words: np.ndarray) -> list[str]:
    """The fingerprints of consecutive texts."""
    table = np.zeros((len(counts), SLOTS), np.uint16)
    if len(words):
        doc = np.repeat(np.arange(len(counts)), counts)
        follows = np.append(words[1:], _END)
        follows[np.cumsum(counts)[counts > 0] - 1] = _END  # the last word of a text is paired with its end
        hashes = _numbered(mixed(words * _STEP + follows), doc)
        order = np.lexsort((hashes, doc))
        place = doc[order] * SLOTS + (hashes[order] >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)
        least = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        second = np.minimum(least + 1, len(place) - 1)
        second = np.where(place[second] == place[least], second, least)
        a, b = np.minimum(order[least], order[second]), np.maximum(order[least], order[second])
        tuples = mixed(hashes[a] * _STEP + hashes[b])
        table.ravel()[place[least]] = np.maximum(tuples >> np.uint64(48), np.uint64(1)).astype(np.uint16)
    return [row.astype(">u2").tobytes().hex() for row in table]


def fingerprints(texts: Iterable[str | None]) -> list[str]:
    """The fingerprints of texts, for code that already runs in a task."""
    return [s for counts, words in hashed(texts, _pieces) for s in _signatures(counts, words)]


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series(fingerprints(texts), dtype=object)


def likenesses(left: Iterable[str], right: Iterable[str]) -> np.ndarray:
    """How alike the fingerprints of each pair are, for code that already runs in a task."""
    a, b = (np.frombuffer(bytes.fromhex("".join(side)), np.uint16).reshape(-1, SLOTS) for side in (left, right))
    used = ((a != 0) | (b != 0)).sum(axis=1)
    return np.where(used == 0, 1.0, ((a == b) & (a != 0)).sum(axis=1) / np.maximum(used, 1))


@F.pandas_udf(DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series(likenesses(left, right))


def edit_fingerprint(text: Column) -> Column:
    """The fingerprint of a text; equal texts have equal ones, and NULL that of an empty text."""
    return _fingerprint(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of the used slots in which two fingerprints agree, from 0 to 1; two empty texts are alike."""
    return _likeness(left, right)
