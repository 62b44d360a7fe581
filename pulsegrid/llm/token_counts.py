"""Token counts that follow edits without encoding whole documents again."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from pulsegrid.llm.tokens import encoder

#: Characters that a leaf holds at least when a tree is built, the last leaf aside.
LEAF_CHARS = 512
#: Parallel arrays in heap order: node 1 is the root, node i has the children 2i and 2i + 1, and the leaves
#: come last. Node 0 is unused.
TREE = StructType([StructField("chars", ArrayType(IntegerType())), StructField("tokens", ArrayType(IntegerType()))])


def _leaves(chars: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over runs of whole words of about ``LEAF_CHARS`` characters."""
    starts = np.flatnonzero(np.diff((np.cumsum(chars) - chars) // LEAF_CHARS, prepend=-1))
    return np.add.reduceat(chars, starts), np.add.reduceat(tokens, starts)


def _tree(leaf_values: np.ndarray) -> np.ndarray:
    """Heap of subtree sums over the leaves."""
    width = 1 << max(0, len(leaf_values) - 1).bit_length()
    level = np.zeros(width, np.int64)
    level[:len(leaf_values)] = leaf_values
    levels = [level]
    while len(level) > 1:
        level = level.reshape(-1, 2).sum(axis=1)
        levels.append(level)
    return np.concatenate([[0], *reversed(levels)])


def _leaf_at(chars: np.ndarray, place: int) -> tuple[int, int]:
    """The leaf node that holds a character, and the characters before that leaf."""
    node, before = 1, 0
    while 2 * node < len(chars):
        node *= 2
        if place - before >= chars[node]:
            before += int(chars[node])
            node += 1
    return node, before


def edit_tree(text: str, chars: np.ndarray, tokens: np.ndarray, edit: tuple[int, int, str], path: str) -> tuple[str, int]:
    """Apply one edit to a text and, in place, to its tree. Returns the new text and the characters encoded.

    Leaves are cut before a single space between two other characters, where a
    byte-level tokenizer always starts a new piece. The leaves that the edit touches
    are encoded again, with two characters before it and one behind, so every cut
    that stays keeps its own surroundings.
    """
    at = min(max(edit[0], 0), len(text))
    end = min(at + max(edit[1], 0), len(text))
    last_char = max(len(text) - 1, 0)
    first, start = _leaf_at(chars, min(max(at - 2, 0), last_char))
    last, last_start = _leaf_at(chars, min(end, last_char))
    stop = last_start + int(chars[last])
    region = text[start:at] + edit[2] + text[end:stop]
    word_chars, word_tokens = encoder(path).measure([region])[0]
    shares = np.minimum((np.cumsum(word_chars) - word_chars) * (last - first + 1) // max(1, len(region)), last - first)
    for values, new in ((chars, word_chars), (tokens, word_tokens)):
        values[first:last + 1] = np.bincount(shares, new, last - first + 1)
        low, high = first // 2, last // 2
        while low:
            values[low:high + 1] = values[2 * low:2 * high + 2].reshape(-1, 2).sum(axis=1)
            low, high = low // 2, high // 2
    return text[:at] + edit[2] + text[end:], len(region)


def build_trees(texts: pd.Series, tokenizer_path: str) -> pd.DataFrame:
    """The tree of each text. The words of one text at a time are held in memory."""
    measured = [_leaves(*encoder(tokenizer_path).measure([t or ""])[0]) for t in texts]
    return pd.DataFrame({"chars": [_tree(c) for c, _ in measured], "tokens": [_tree(t) for _, t in measured]})


def token_tree(text: Column, tokenizer_path: str) -> Column:
    """A document's tree of characters and tokens; ``tokens[1]`` is its token count. Null counts as empty."""
    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        return build_trees(texts, tokenizer_path)
    return build(text)


def apply_edits(text: Column, tree: Column, edits: Column, tokenizer_path: str) -> Column:
    """Apply each row's edits in order and bring its tree up to date.

    ``edits`` is an array of (at, removed, inserted): so many characters from a
    place on give way to a text. Places and lengths beyond the text are cut to it,
    null numbers count as 0, null texts as empty, null or no edits change nothing.
    Returns a structure of ``text``, ``tree``, ``n_tokens`` and ``encoded_chars``,
    the characters that were encoded again.
    """
    kind = StructType([StructField("text", StringType()), StructField("tree", TREE), StructField("n_tokens", LongType()),
                       StructField("encoded_chars", LongType())])

    @F.pandas_udf(kind)
    def update(texts: pd.Series, chars: pd.Series, tokens: pd.Series, changes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, c, t, edits_ in zip(texts, chars, tokens, changes, strict=True):
            text, c, t, encoded = text or "", np.array(c, np.int64), np.array(t, np.int64), 0
            for e in edits_ if edits_ is not None else ():
                text, n = edit_tree(text, c, t, (int(e["at"] or 0), int(e["removed"] or 0), e["inserted"] or ""), tokenizer_path)
                encoded += n
            rows.append((text, {"chars": c.tolist(), "tokens": t.tolist()}, int(t[1]), encoded))
        return pd.DataFrame(rows, columns=["text", "tree", "n_tokens", "encoded_chars"])
    return update(text, tree["chars"], tree["tokens"], edits)
