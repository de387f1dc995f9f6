"""Token ids of a public byte-level BPE vocabulary, with a cache of words."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 1
# the vocabulary's one special token, which its tokenizer finds anywhere in a text
SPECIAL_TOKEN, SPECIAL_ID = "<|endoftext|>", 50256

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOUBLE_SPACE = re.compile(r" (?:\s|$)")
_BEFORE_WORD = re.compile(r" (?=\S)")
_CACHED_WORDS = 300_000
_LONGEST_CACHED = 64


class WordEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit numbers.

    The vocabulary's split pattern never joins a single space and the character
    after it to what stands before, so a text can be cut there and the pieces
    looked up. Words are kept in two generations: when the new one is full it
    becomes the old one, and words found there move up. The special token's string
    gets its own id wherever it stands.
    """

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.vocabulary = tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.old: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece) or self.ids(" " + piece)
        if len(piece) <= _LONGEST_CACHED:
            if len(self) >= _CACHED_WORDS:
                self.old = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return array("I", self.vocabulary.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        return array("I", [SPECIAL_ID]).tobytes().join(map(self._encode_plain, text.split(SPECIAL_TOKEN)))

    def _encode_plain(self, text: str) -> bytes:
        pieces = _BEFORE_WORD.split(text) if _DOUBLE_SPACE.search(text) else text.split(" ")
        return self.ids(pieces[0]) + b"".join(map(self.__getitem__, pieces[1:]))


@lru_cache(maxsize=1)
def word_encoder(ranks_path: str) -> WordEncoder:
    """The encoder of this Python process; later tasks find its words cached."""
    return WordEncoder(ranks_path)


def ranks_file(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
