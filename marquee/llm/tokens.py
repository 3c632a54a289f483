"""Token ids of whole texts, encoded on the executors with a tokenizer file.

Encoding a text from scratch costs a hundred times more than looking up its words, and a corpus repeats
its words.  A text is therefore cut at blanks that no token of the supported tokenizers spans, and each
worker keeps the ids of the pieces that it has met in a bounded cache.
"""

from __future__ import annotations

import functools
import os
import re
from struct import pack

import numpy as np
import regex

from marquee.llm.common import in_use

#: Where a text may be cut and how a piece splits into words, by whether the tokenizer keeps white space.
KEEPS_BLANKS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
DROPS_BLANKS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

#: A blank next to other white space, which may share a token with it, and one that stands alone.
BLANK_IN_RUN, LONE_BLANK = re.compile(r" (?:\s|(?<=\s ))"), re.compile(r" (?<!\s )(?!\s)")

#: Cached words and pieces per worker, about 300 MB when full.  A word costs most, a piece of known words little.
CACHED_WORDS, CACHED_PIECES = 1_200_000, 300_000


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies spell each byte as a printable character: itself, or one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class _Words(dict):
    """Ids of single words, as little-endian bytes."""

    def __init__(self, model):
        super().__init__()
        self.model, self.letters = model, _byte_letters()
        model._resize_cache(0)  # every word comes here once, so its own cache only costs time

    def __missing__(self, word: str) -> bytes:
        plain = word.isascii() and word.isalpha()  # spelled as it is
        spelled = word if plain else word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        ids = pack(f"<{len(found := [token.id for token in self.model.tokenize(spelled)])}I", *found)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


class _Pieces(dict):
    """Ids of what stands between two cuts."""

    def __init__(self, tokenizer, keeps_blanks: bool):
        super().__init__()
        self.words = _Words(tokenizer.model)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else None
        self.split = (KEEPS_BLANKS if keeps_blanks else DROPS_BLANKS).findall

    def __missing__(self, piece: str) -> bytes:
        if not self.normalize:
            text = piece
        elif piece.isascii() or max(piece) < "\u0250":  # Latin letters without marks of their own only change case
            text = piece.lower()
        else:
            text = self.normalize(piece)
        bare = text[1:] if text[:1] == " " else text
        if bare.isalpha() and (bare is text or not self.normalize):
            ids = self.words[text]
        elif bare[:-1].isalpha() and bare[-1] in ".," and (bare is text or not self.normalize):
            ids = self.words[text[:-1]] + self.words[text[-1]]
        else:
            ids = b"".join(map(self.words.__getitem__, self.split(text)))
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) < 200:
            self[piece] = ids
        return ids


class Encoder:
    """``encode(text)`` gives the ids of a whole text as little-endian unsigned 32-bit integers.

    The ids equal those of the tokenizer's own ``encode(text, add_special_tokens=False)``.  A text that spells
    out a special token is left to the tokenizer, which gives that token's id.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.tokenizer = tokenizer
        added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.spells_special = re.compile("|".join(map(re.escape, added)) or r"(?!)").search
        self.size = tokenizer.get_vocab_size()
        # a vocabulary that drops white space normalises its input first
        self.keeps_blanks = tokenizer.normalizer is None
        self.pieces = _Pieces(tokenizer, self.keeps_blanks)

    def clear(self) -> None:
        """Forget the words met so far."""
        self.pieces.clear()
        self.pieces.words.clear()

    def encode(self, text: str) -> bytes:
        if self.spells_special(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        found = self.pieces.__getitem__
        if not self.keeps_blanks:
            return b"".join(map(found, text.replace("\n", " ").split(" ")))
        first, *rest = LONE_BLANK.split(text) if BLANK_IN_RUN.search(text) else text.split(" ")
        return found(first) + b"".join(map(found, [" " + piece for piece in rest]))


_open = functools.cache(Encoder)


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; its cache outlives a task."""
    return in_use(_open(path))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
