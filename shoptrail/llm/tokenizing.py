"""Turn whole texts into token ids with a ready-made tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a tokenizer that treats white space as a mere separator.

    Words repeat far more often than texts, so each word's ids are kept and
    reused. Two generations of at most ``keep`` words bound the memory: when the
    newer is full, it replaces the older, and words still in use move on.
    """

    def __init__(self, path: str, keep: int = 350_000):
        self._whole = Tokenizer.from_file(path)
        sample = ["a b", "a", "b", " "]
        both, first, second, blank = (self._whole.encode(s, add_special_tokens=False).ids for s in sample)
        if both != first + second or blank:
            raise ValueError(f"{path} gives white space ids of its own, so texts can't be encoded by word")
        self._model = self._whole.model
        self.vocabulary = self._whole.get_vocab_size(with_added_tokens=True)
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        self._added = [a["content"] for a in told["added_tokens"]]
        self._pieces = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x21, 0x130) if chr(c).isprintable()}
        self._keep, self._new, self._old = keep, _Missing(self._fill), {}
        self._new[""] = b""

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, without special tokens; NULL counts as empty."""
        if not text:
            return b""
        ids = b"".join(map(self._new.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self._new) > self._keep:
            self._old, self._new = dict(self._new), _Missing(self._fill)
            self._new[""] = b""
        return ids

    def trim(self) -> None:
        """Give back the memory of the older generation between tasks."""
        self._old = {}

    def _fill(self, word: str) -> bytes:
        ids = self._old.get(word)
        if ids is None:
            ids = self._encode_word(word)
        if len(word) <= 64:
            self._new[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        """The library's model alone encodes plain Latin words: they need no normalizing but lower case."""
        if max(word) >= "\u0130" or not word.isprintable() or any(a in word for a in self._added):
            return _as_bytes(self._whole.encode(word, add_special_tokens=False).ids)
        pieces = self._pieces(word.lower())
        if len(pieces) == 1:
            return _as_bytes([t.id for t in self._model.tokenize(pieces[0].translate(self._letters))])
        return b"".join(self._piece(p) for p in pieces)

    def _piece(self, piece: str) -> bytes:
        ids = self._new.get(piece)
        if ids is None:
            ids = _as_bytes([t.id for t in self._model.tokenize(piece.translate(self._letters))])
            if self._pieces(piece) == [piece] and len(piece) <= 64:
                self._new[piece] = ids
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class _Missing(dict):
    """A dict that asks a function for keys it lacks."""

    def __init__(self, fill):
        super().__init__()
        self._fill = fill

    def __missing__(self, key):
        return self._fill(key)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process."""
    return WordTokenizer(path)
