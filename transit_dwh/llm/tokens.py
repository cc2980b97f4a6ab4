"""Token ids from a byte-level BPE vocabulary, with a cache of whole words."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken

# How the vocabulary splits a text before merging; part of its definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Strings that are one token wherever they stand in a text, with their ids.
ADDED_TOKENS = {"<|endoftext|>": 50256}
# Words kept with their ids in each Python worker, about 200 bytes each.
CACHED_WORDS = 100_000


def vocabulary(path: str | None = None) -> bytes:
    """The rank file's content, read on the driver and sent along with the tasks.

    The default is byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class _OddSpacing(Exception):
    """A word that follows white space other than one space."""


class _Ids(dict):
    """Ids of ' ' + word for the words seen so far, as little-endian uint32."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _OddSpacing
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self.encode(" " + word)
        if len(word) < 40:
            self[word] = ids
        return ids


class Encoder:
    """Encodes word by word: a token never spans the single space between words."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=ADDED_TOKENS)
        self._encode = lambda text: b"".join(i.to_bytes(4, "little") for i in encoding.encode(text, allowed_special="all"))
        self._ids = _Ids(self._encode)

    def encode(self, text: str) -> bytes:
        """All ids as little-endian uint32."""
        words = text.split(" ")
        try:
            return self._encode(words[0]) + b"".join(map(self._ids.__getitem__, words[1:]))
        except _OddSpacing:
            return self._encode(text)


@functools.lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(ranks)
