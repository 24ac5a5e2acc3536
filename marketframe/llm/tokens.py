"""Token ids of texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

KNOWN_WORDS = 500_000
"""Words whose ids an encoder remembers before it starts afresh."""
MARKS = string.punctuation
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = dict(zip([b for b in range(256) if b not in VISIBLE], range(256, 324), strict=True))
"""Byte-level tokenizers write bytes that aren't visible characters as letters from 256 on."""


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """The ids of each word seen so far; a new word is encoded when it is first looked up.

    With ``letters``, an encoder of lower-case Latin words, a word's capitals and the marks at its
    end are taken off first, so that all forms of a word share one encoding.
    """

    def __init__(self, encode: Callable[[str], bytes],
                 letters: Callable[[str], bytes] | None) -> None:
        super().__init__()
        self.encode, self.letters = encode, letters

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(MARKS)
        if self.letters and core.isalpha() and (
                core.isascii() or max(core) < "\u0250" and "\u0130" not in core):
            plain = core.lower()
            if plain == text:
                ids = self.letters(text)
            else:
                ids = self[plain.encode()]
                if len(core) < len(text):
                    ids += self[text[len(core):].encode()]
        else:
            ids = self.encode(text)
        self[word] = ids
        return ids


class Encoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids.

    A tokenizer that drops white space encodes each word alone, so the ids of a text are those of
    its words in turn.  Repeated words are then encoded once.  If it also lower-cases and parts
    letters from marks, a word of Latin letters skips the normalization.  Any other tokenizer
    encodes whole texts.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        probe = "Some words, said\n twice  (some Words) 12\tend."
        self.by_word = self._encode(probe) == b"".join(map(self._encode, probe.split()))
        by_letters = self.by_word and all(
            self._encode(w + end) == self._letters(w.lower()) + self._encode(end)
            for w in ("Some", "\u00c9T\u00c9", "Stra\u00dfe") for end in (",", ".", "'", "?!", "$$$"))
        self.known = WordIds(self._encode, self._letters if by_letters else None)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a lower-case word of Latin letters, which normalization leaves as it is."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, as bytes."""
        if not self.by_word:
            return [self._encode(t.decode()) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        return [b"".join(map(self.known.__getitem__, t.split())) for t in texts]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept between the tasks of a worker."""
    return Encoder(path)
