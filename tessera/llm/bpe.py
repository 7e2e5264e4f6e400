"""Byte-pair encoding of single words with a tokenizer file, for callers that remember words.

A byte-level tokenizer cuts a text into words, writes their bytes as printable characters and merges
those. Doing the cut here leaves only the merging to the library, which is several times faster
than handing it one word after another as a text.
"""

from __future__ import annotations

import os
import struct

import regex
from tokenizers import Tokenizer

#: Words remembered (some 100 MB). When half as many are new, those not met since the last time go, so
#: common words stay.
REMEMBERED = 500_000
ID_BYTES = 4

#: How the tokenizers cut a text: English endings, letters, digits, other signs. The first gives a
#: space to the word after it and keeps white space, the second drops it and cuts at every digit.
WITH_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WITHOUT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: its Latin-1 one if that is printable, else the next
    free one from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of words under the tokenizer ``definition`` (the text of its file)."""

    def __init__(self, definition: str, words: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._cut = regex.compile(words).findall
        self._model = self.tokenizer.model
        self._characters = byte_characters()
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids of a short text without special tokens, as little-endian 32-bit integers."""
        out = []
        for word in self._cut(text):
            ids = self._known.get(word)
            if ids is None:
                if len(self._known) >= REMEMBERED // 2:
                    self._known, self._earlier = {}, self._known
                ids = self._earlier.get(word)
                if ids is None:
                    shown = word.encode().decode("latin-1").translate(self._characters)
                    ids = packed([token.id for token in self._model.tokenize(shown)])
                self._known[word] = ids
            out.append(ids)
        return out[0] if len(out) == 1 else b"".join(out)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
