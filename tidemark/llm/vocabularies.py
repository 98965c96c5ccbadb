"""Tokenizer files on the driver, and encoders built from them inside tasks."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Signs and digits stand alone; a clitic keeps its apostrophe.
ALONE = re.compile(r"'(?:[stmd]|re|ve|ll)|(?:[^\s\w]|_)+|\d")
#: Texts with other characters than plain white space, ASCII, Latin letters and common signs, or with what could be the name
#: of a special token.
UNCOMMON = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧€]|<\|")


def read_file(name: str) -> bytes:
    """A tokenizer file (a few megabytes); a name without a folder is looked up below TOKENIZER_DIR."""
    with open(name if os.path.dirname(name) else os.path.join(os.environ.get("TOKENIZER_DIR", ""), name), "rb") as file:
        return file.read()


def byte_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def token_bytes(vocabulary: dict[str, int], ending: str = "") -> dict[bytes, int]:
    """Bytes and id of each token; the mark of a word's end, if the vocabulary has one, becomes a blank."""
    byte = byte_signs()
    cut = lambda token: (token.removesuffix(ending), b" ") if ending and token.endswith(ending) else (token, b"")
    return {bytes(byte[c] for c in text) + end: i for token, i in vocabulary.items() for text, end in [cut(token)]
            if all(c in byte for c in text)}


def parts(text: str, size: int) -> list[str]:
    """The text cut before a blank that follows a letter or digit, into parts of ``size`` characters or somewhat more.

    No token of the vocabularies used here reaches across such a place.
    """
    found, at = [], 0
    while len(text) - at > size:
        cut = re.compile(r"(?<=[^\W_]) ").search(text, at + size)
        if not cut:
            break
        found.append(text[at:cut.start()])
        at = cut.start()
    return [*found, text[at:]]


class ByteEncoder:
    """Ids of a byte-level vocabulary that keeps every byte of the text."""

    def __init__(self, file: bytes):
        tokens = token_bytes(json.loads(file)["model"]["vocab"])
        specials = {t["id"] for t in json.loads(file)["added_tokens"]}
        self.tokens = {i: t for t, i in tokens.items() if i not in specials}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={t: i for i, t in self.tokens.items()},
                                          special_tokens={})

    def __call__(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)


class WordEncoder:
    """Ids of a lower-case vocabulary with word ends.

    Common text is encoded as bytes: each word gets a blank behind it, which stands for the mark of a word's end. That
    gives the tokenizer's own ids, as every token of the vocabulary encodes to itself. Other text goes to the tokenizer.
    """

    def __init__(self, file: bytes):
        self.file, self.tokenizer = file, None
        ranks = token_bytes(json.loads(file)["model"]["vocab"], "</w>")
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if not UNCOMMON.search(text):
            text = ALONE.sub(r" \g<0> ", text.lower()).replace("\n", " ").replace("\r", " ").replace("\t", " ")
            return self.encoding.encode_to_numpy(text + " ", disallowed_special=())
        if not self.tokenizer:
            self.tokenizer = Tokenizer.from_buffer(self.file)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
