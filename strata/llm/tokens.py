"""Token ids of whole texts, faster than the tokenizer alone and equal to its own.

Byte-level BPE works on each word by itself, and most words of a text have been
seen before. Texts are cut at spaces, the ids of each part are kept, and only
new parts reach the tokenizer. Parts of letters, digits and punctuation go
straight to its merge table; any others through the whole tokenizer.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from tokenizers import Tokenizer

END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# Parts kept by one Python worker; at about 200 bytes each.
KEPT_PARTS = 1_000_000

# A space before white space does not belong to the word after it.
_UNEVEN = re.compile(r" (?=\s|$)")
_CUT = re.compile(r"(?= \S)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = r"!-&(-/:-@\[-`{-~"
_SIMPLE = re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|\n(?=[{_LETTERS}0-9{_MARKS}])")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: itself, or the next free one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer; a special token spelled out in a text is that token."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            tokens = self.merges.tokenize(word.encode().decode("latin-1").translate(self.letters))
            ids = self.words[word] = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def _learn(self, parts: set[str], special: bool) -> None:
        """Keep the ids of new parts, some of which may hold ``special`` tokens."""
        self.tokenizer.encode_special_tokens = not special
        hard = []
        for part in parts:
            words = _SIMPLE.findall(part)
            if sum(map(len, words)) == len(part) and not (special and any(t in part for t in self.special)):
                self.parts[part] = b"".join(map(self._word, words))
            else:
                hard.append(part)
        for part, encoding in zip(hard, self.tokenizer.encode_batch_fast(hard, add_special_tokens=False), strict=True):
            self.parts[part] = array("I", encoding.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers in the machine's (little-endian) order."""
        if len(self.parts) + len(self.words) > KEPT_PARTS:
            self.parts, self.words = {}, {}
        cut = [_CUT.split(t) if _UNEVEN.search(t) else t.replace(" ", "\0 ").split("\0") if "\0" not in t else [t] for t in texts]
        self._learn(set().union(*cut) - self.parts.keys(), any(s in t for t in texts for s in self.special))
        return [b"".join(map(self.parts.__getitem__, parts)) for parts in cut]


@cache
def _loaded(path: str) -> TextEncoder:
    return TextEncoder(path)


@contextmanager
def encoder(path: str) -> Iterator[TextEncoder]:
    """An encoder for one task. The vocabulary stays with the Python worker, what the task learnt does not."""
    loaded = _loaded(path)
    try:
        yield loaded
    finally:
        loaded.words, loaded.parts = {}, {}
