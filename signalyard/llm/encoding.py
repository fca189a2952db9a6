"""Byte-level BPE encoding that merges each distinct word once per worker.

The vocabularies' split pattern always starts a new piece at a space that follows a
non-space character, so a text's ids are the ids of its first word and then of each
further word with its leading space. Words repeat a lot, and looking one up is far
cheaper than merging it again. Texts with runs of white space or with the string of a
special token are encoded whole.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache
from itertools import repeat

import numpy as np

# White space directly before a space: there a piece could span the cut.
_RUN = re.compile(r"\s ")
# How byte-level vocabularies cut a text into pieces before merging.
# The file separators count as white space in Python only.
_LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{50000,}")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Maps a word to the packed ids of the word with one leading space."""

    special: tuple[str, ...] = ()
    # Twice as many words are held at most; a million take some 250 MB in every worker.
    most_words = 500_000

    def __init__(self) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        raise NotImplementedError

    def encode_word(self, word: str) -> bytes:
        return self.encode_whole(" " + word)

    def count_whole(self, text: str) -> int:
        return len(self.encode_whole(text)) // 4

    def __missing__(self, word: str) -> bytes:
        packed = self[word] = self.older.get(word) or self.encode_word(word)
        return packed

    def encode(self, text: str | None) -> bytes:
        """The packed ids of the whole text, equal to encoding it in one call; null is empty."""
        if not text:
            return b""
        if _RUN.search(text) or any(token in text for token in self.special):
            return self.encode_whole(text)
        if len(self) > self.most_words:
            # Words in use come back from the older ones; the rest go with the next turn.
            self.older = dict(self)
            self.clear()
        first, *rest = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self.__getitem__, rest))


class RankEncoder(WordEncoder):
    """Encodes with a file of merge ranks; merging is cheap here, so it keeps fewer words."""

    most_words = 350_000

    def __init__(self, path: str):
        super().__init__()
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.core = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.uncut = tiktoken.Encoding("uncut", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode_whole(self, text: str) -> bytes:
        return pack(self.ids(text))

    def count_whole(self, text: str) -> int:
        return len(self.ids(text))

    def ids(self, text: str) -> list[int]:
        """Encodes all at once but for very long runs of white space, on which the pattern would overflow.

        Such a run is one piece, but for its last character where more text follows.
        """
        if len(text) < 50_000:
            return self.core.encode_ordinary(text)
        found, start = [], 0
        for run in _LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += self.core.encode_ordinary(text[start:run.start()]) + self.uncut.encode_ordinary(text[run.start():end])
            start = end
        return found + self.core.encode_ordinary(text[start:])

    def byte_ends(self, ids: bytes) -> np.ndarray:
        """Where each token of a packed text ends, in bytes from the text's start."""
        return np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")])


class ModelEncoder(WordEncoder):
    """Encodes with a tokenizer file, special tokens in a text included."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = tuple(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        # The printable symbol that the vocabulary uses for each byte.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.symbols = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self.pieces: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_word(self, word: str) -> bytes:
        if word.isalpha():
            return self.merge(" " + word)
        if _SEPARATORS.search(word) or not word.isascii() and any(c.isnumeric() > c.isdecimal() for c in word):
            return self.encode_whole(" " + word)
        # Runs of letters, digits and symbols are merged on their own, and most were seen before.
        return b"".join(self[piece[1:]] if piece[0] == " " and piece[1:].isalpha() else self.piece(piece)
                        for piece in _PIECES.findall(" " + word))

    def piece(self, text: str) -> bytes:
        found = self.pieces.get(text)
        if found is None:
            if len(self.pieces) >= 100_000:
                self.pieces.clear()
            found = self.pieces[text] = self.merge(text)
        return found

    def merge(self, piece: str) -> bytes:
        """The ids of what the vocabulary's pattern never cuts."""
        if piece.isascii() and piece.isprintable():  # only the space has another symbol then
            symbols = piece.replace(" ", self.symbols[32])
        else:
            symbols = piece.encode().decode("latin-1").translate(self.symbols)
        return pack([token.id for token in self.model.tokenize(symbols)])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file; its cache lives as long as the worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return RankEncoder(path) if path.endswith(".tiktoken") else ModelEncoder(path)


class TokenCounter(dict):
    """Maps a word to its number of tokens with one leading space.

    Small numbers take no memory of their own, so it holds more words than an encoder.
    """

    most_words = 1_000_000

    def __init__(self, encoder: WordEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> int:
        count = self[word] = self.encoder.count_whole(" " + word)
        return count

    def count(self, text: str | None) -> int:
        """The number of tokens of the whole text; null is empty."""
        if not text:
            return 0
        if _RUN.search(text) or any(token in text for token in self.encoder.special):
            return self.encoder.count_whole(text)
        first, *rest = text.split(" ")
        start = self.encoder.count_whole(first)
        if len(self) < self.most_words:
            return start + sum(map(self.__getitem__, rest))
        # Once full, it encodes a text's new words together, which costs less than one by one.
        new = [word for word in rest if word not in self]
        more = self.encoder.count_whole(" " + " ".join(new)) if new else 0
        return start + sum(map(self.get, rest, repeat(0))) + more


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The worker's token counter for a vocabulary file."""
    return TokenCounter(encoder(path))
