"""Token ids of whole texts through the tokenizers library, with a word memo.

Both byte-level vocabularies used here cut a text at white space before any
merge is applied, so the ids of a text are the ids of its blank-separated parts
one after another.  A worker keeps the ids of the parts it has met; only new
parts go through the library, and those that are one word go straight to its merge
step.  Tests compare the result with encoding the text in one piece.
"""

from __future__ import annotations

import json
import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

MEMO_PARTS = 200_000  # parts remembered before the ones not met since are forgotten; bounds memory, never changes ids
LONGEST_PART = 64  # longer parts are rarely met again and aren't remembered

# A blank next to other white space or at an end isn't a safe cut where white space has ids of its own.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
# Digits and marks after a word have ids of their own.
WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-@\[-`{-~]+)")
# Letters that every Unicode version in use agrees on: Latin, Greek and Cyrillic.
LAST_LETTER = "\u052f"


def byte_letters() -> str:
    """The letter that stands for each byte value in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the others are numbered from U+0100 on.
    """
    letters, next_free = [], 256
    for value in range(256):
        plain = 33 <= value <= 126 or (value >= 161 and value != 173)
        letters.append(chr(value if plain else next_free))
        next_free += not plain
    return "".join(letters)


BYTE_LETTERS = byte_letters()


class UnsafeCut(Exception):
    """A part has white space at an end, so the blank beside it belongs to a longer gap."""


def _edged(part: str) -> bool:
    return not part or part[0].isspace() or part[-1].isspace()


class Memo(dict[str, bytes]):
    """Ids of text parts, found when a part is first looked up.

    A full memo becomes the older one and a new one is begun; parts met again move
    to it, so frequent words stay and those met once are forgotten.
    """

    def __init__(self, encoder: Encoder, lead: str, most_parts: int) -> None:
        self.encoder, self.lead, self.most_parts = encoder, lead, most_parts
        self.older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            ids = self._find(part)
        if len(part) <= LONGEST_PART:
            if len(self) >= self.most_parts:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids

    def _find(self, part: str) -> bytes:
        encoder = self.encoder
        if part.isalpha():
            if encoder.drops_space and part.isascii() and not part.islower():
                return self[part.lower()]
            return encoder.word(self.lead, part)
        if not encoder.drops_space and _edged(part):
            raise UnsafeCut
        if "\n" in part:
            lines = part.split("\n")
            if encoder.drops_space or not any(map(_edged, lines)):
                return self[lines[0]] + b"".join(encoder.line + encoder.first[line] for line in lines[1:])
        cut = WORD_AND_MARKS.fullmatch(part)
        if cut and cut[1].isalpha():
            return self[cut[1]] + encoder.first[cut[2]]
        return encoder.whole(self.lead + part)


class Encoder:
    """Encodes texts with one vocabulary file, to the ids the library gives without added special tokens.

    A control string inside a text, such as ``<|endoftext|>``, thus gets its control id.
    """

    _open: dict[str, Encoder] = {}

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            content = file.read()
        self.tokenizer = Tokenizer.from_str(content)
        self.controls = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.normalizer, self.model = self.tokenizer.normalizer, self.tokenizer.model
        # White space has no ids where a normaliser collapses it and the word pattern skips it.
        self.drops_space = json.loads(content)["normalizer"] is not None
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.line = self.whole("\n")
        # Without ids for white space, one memo serves all parts and may be twice as large.
        self.first = Memo(self, "", MEMO_PARTS * (1 + self.drops_space))
        self.later = self.first if self.drops_space else Memo(self, " ", MEMO_PARTS)

    @classmethod
    def open(cls, path: str) -> Encoder:
        """The worker's encoder for ``path``; its memo lives as long as the worker."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def whole(self, text: str) -> bytes:
        """Ids of ``text`` encoded in one piece."""
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def word(self, lead: str, word: str) -> bytes:
        """Ids of ``lead`` and a word of letters only, which no step before the merges cuts."""
        if word.isascii():  # normalisers do no more than lower-case these letters
            letters = (lead and BYTE_LETTERS[32]) + (word if self.normalizer is None else word.lower())
        else:
            plain = word if self.normalizer is None else self.normalizer.normalize_str(word)
            if not plain.isalpha() or max(plain) > LAST_LETTER:
                return self.whole(lead + word)
            letters = (lead + plain).encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = [token.id for token in self.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def _encode(self, text: str) -> bytes:
        if any(control in text for control in self.controls):
            return self.whole(text)
        parts = iter(text.split(" "))
        try:
            return self.first[next(parts)] + b"".join(map(self.later.__getitem__, parts))
        except UnsafeCut:
            found, memo = [], self.first
            for part in SAFE_CUT.split(text):
                found.append(self.whole(memo.lead + part) if _edged(part) or " " in part else memo[part])
                memo = self.later
            return b"".join(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text in ``self.dtype``."""
        return [self._encode(text) for text in texts]
