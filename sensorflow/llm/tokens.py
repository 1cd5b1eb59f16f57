"""Token ids of whole texts by a word-splitting BPE vocabulary of the tokenizers library.

Such a vocabulary treats every word between spaces by itself, so the ids of a text are the ids
of its words one after another. Each Python worker remembers the ids of the words it has met,
up to a fixed number; a word beyond that number is encoded each time it comes.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Appended to each document.
END_ID = 2

#: About 250 bytes each; a worker keeps them between tasks.
REMEMBERED_WORDS = 300_000
_LONGEST_REMEMBERED = 48
_PUNCTUATION = ".,;:!?%*#$&"


def _is_latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a printable byte as its Latin-1 letter, the n-th other byte as letter 256 + n."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds(dict):
    """Maps a text without spaces to its ids, as little-endian 16- or 32-bit integers."""

    def __init__(self, vocabulary_json: str):
        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._model = self._tokenizer.model
        self._marks = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self.size = self._tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def _letters_only(self, word: str) -> bytes:
        """A lower-case word of letters is one piece, which needs the vocabulary's merges only."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._letters)
        return array(self.kind.char, [t.id for t in self._model.tokenize(word)]).tobytes()

    def _encoded(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_PUNCTUATION)
        if core != word and core.isalpha():
            ids = self[core] + self[word[len(core) :]]
        elif core.isalpha() and core.islower() and (core.isascii() or unicodedata.is_normalized("NFC", core)):
            ids = self._letters_only(core)
        else:
            ids = self._encoded(word)
        if len(word) <= _LONGEST_REMEMBERED and len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a whole text and the end id. Null is empty."""
        text = (text or "").replace("\n", " ")
        lower = text.lower() if _is_latin(text) else text  # the vocabulary's own lower-casing, where it is this simple
        if not any(mark in lower for mark in self._marks):
            text = lower
        words = text.split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)) + END_ID.to_bytes(self.kind.itemsize, "little"), self.kind)


@functools.lru_cache(maxsize=2)
def word_ids(vocabulary_json: str) -> WordIds:
    """One per Python worker and vocabulary."""
    return WordIds(vocabulary_json)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text, to hand to tasks: they may run where the file is not.

    path: default word_bpe_49k.json in the folder that the variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
