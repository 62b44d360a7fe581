"""Token ids of texts under byte-level tokenizer files."""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import tiktoken

#: How byte-level tokenizers cut a text before they merge bytes: endings, letters, digits, marks, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
#: Inside a long run of white space a new piece starts at the last character, if another character follows.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}(?=[\S\x1c-\x1f])")
ODD_SPACE = re.compile(r"\s (?=\S)| (?=\s)")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_words(text: str) -> list[str]:
    """Cut ``text`` before every single space between two other characters.

    A byte-level pre-tokenizer always starts a new piece there, so the ids of the
    parts, put together, are the ids of the text.
    """
    if ODD_SPACE.search(text) or text[:1] == " ":
        cuts = [0, *(m.start() for m in SINGLE_SPACE.finditer(text)), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    first, *rest = text.split(" ")
    return [first, *[" " + w for w in rest]]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(0x100 + n): b for n, b in enumerate(others)}}


class ByteEncoder:
    """Encodes texts with a byte-level tokenizer file, without adding tokens.

    The file's ids have to rise in the order of its merges. The strings of special
    tokens become these tokens, or are plain text where ``special`` is false.
    """

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        letters, vocabulary = byte_letters(), content["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
            raise ValueError(f"the ids of {path} do not rise in the order of its merges")
        #: The bytes of every token.
        self.bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items() if token not in added}
        self.model = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks={b: i for i, b in self.bytes.items()},
                                       special_tokens=added if special else {})
        self.bytes.update({i: token.encode() for token, i in added.items()})
        self.sizes = np.zeros(max(self.bytes) + 1, np.int64)
        self.sizes[list(self.bytes)] = list(map(len, self.bytes.values()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers."""
        return list(map(self._encode, texts))

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self.model.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # the pattern steps back through a run of white space, and its memory for that is limited
            cuts = [0, *(m.end() - 1 for m in LONG_SPACE.finditer(text)), len(text)]
            if len(cuts) == 2:
                raise
            return np.concatenate([self._encode(text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])

    def measure(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Characters and tokens of each word of each text."""
        out = []
        for text, ids in zip(texts, self.encode(texts), strict=True):
            words = split_words(text)
            chars = np.fromiter(map(len, words), np.int64, len(words))
            sizes = chars if text.isascii() else np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
            tokens = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes), side="right")
            out.append((chars, np.diff(tokens, prepend=0)))
        return out


@cache
def encoder(path: str, special: bool = True) -> ByteEncoder:
    """The process's encoder for one tokenizer file."""
    return ByteEncoder(path, special)
