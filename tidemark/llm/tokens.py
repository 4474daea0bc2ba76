"""Token ids of whole texts, looked up word by word.

No token of the supported tokenizers spans the border between a visible
character and white space, so a text's ids are those of its words in order.
Words repeat a lot; each is encoded once per worker process and then found in a
dictionary.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
from tokenizers import Tokenizer

MAX_WORDS = 500_000  # remembered per process, about 100 MB; later words are encoded each time
# Python calls these white space, the tokenizers do not.
_SEPARATORS = ["\x1c", "\x1d", "\x1e", "\x1f"]
_WORD_WITH_SPACE = re.compile(r"\s*\S+|\s+")
# Words that every supported tokenizer splits alike: letters, with the space before them, then points and commas.
_PLAIN_WORD = re.compile("(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]*)|[.,]+|\n")
_PLAIN_CHARACTERS = [chr(c) for c in range(0x250) if _PLAIN_WORD.fullmatch(chr(c))] + list("\n .,")


class WordEncoder(dict):
    """Maps a word to its ids as little-endian 32-bit integers, encoding it when first seen.

    Plain words go straight to the tokenizer's vocabulary model, which skips its slow bookkeeping of
    character positions; all others take the whole encoder.

    Control strings in a text (such as an end-of-text mark) become their control ids, as the tokenizers
    library does by default; with ``plain`` they are ordinary text.
    """

    def __init__(self, definition: str, plain: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        controls = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.undivided = [*_SEPARATORS, *controls]  # texts that hold one are encoded in one piece
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # byte-level vocabularies keep white space, word vocabularies drop it
        self.split = _WORD_WITH_SPACE.findall if self.encode(" ") else str.split
        self.model = self.tokenizer.model
        self.spelling = str.maketrans({c: self._spelled(c) for c in _PLAIN_CHARACTERS})

    def _spelled(self, character: str) -> str:
        """A character as the vocabulary spells it."""
        normalizer = self.tokenizer.normalizer
        plain = normalizer.normalize_str(character) if normalizer else character
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = self.encode(word)
        elif plain[2] == word or not plain[2]:
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word.translate(self.spelling))])
        else:
            ids = b"".join([self[part] for part in plain.groups() if part])
        if len(self) < MAX_WORDS and len(word) < 40:
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """All ids of a text; null counts as empty."""
        if not text:
            return b""
        if any([mark in text for mark in self.undivided]):
            return self.encode(text)
        return b"".join(map(self.__getitem__, self.split(text)))


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str, plain: bool = False) -> WordEncoder:
    """The process's encoder for a tokenizer definition (the JSON text of its file)."""
    return WordEncoder(definition, plain)


def vocabulary_size(definition: str) -> int:
    """One more than the largest id a tokenizer definition can give."""
    parsed = json.loads(definition)
    return 1 + max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])])
