"""How the tokens of two tokenizers correspond: groups over the same bytes, and which tokens end together."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pulsegrid.llm.tokens import encoder, split_words

#: New words that a process remembers before it forgets those not met since the last time.
REMEMBERED_WORDS = 80_000
#: New words aligned in one go, and texts put together at a time.
WORDS_PER_LINE = 500
TEXTS_AT_ONCE = 64
ALIGNED = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_overlaps", pa.int64()),
                     ("groups", pa.string()), ("link_a", pa.list_(pa.int32())), ("link_b", pa.list_(pa.int32()))])


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the groups of intervals that hang together; an interval that starts where all before it have ended opens one.

    The intervals come in order of their starts.
    """
    reached = np.maximum.accumulate(ends)
    return np.cumsum(np.append(False, starts[1:] >= reached[:-1])) if len(starts) else starts


def overlaps(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B interval that share a byte. Each side covers the text without gaps."""
    first, last = np.searchsorted(b_ends, a_starts, side="right"), np.searchsorted(b_starts, a_ends)
    met = last - first
    a = np.repeat(np.arange(len(met)), met)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(met) - met, met) + first[a]


class Aligner:
    """Aligns texts token by token, each different word once.

    Neither tokenizer joins bytes across a single space between two other characters, so
    a text's alignment is that of its words. A word maps to its groups as text, its links, the
    numbers of its A and B tokens and of the overlaps, or to None if the B tokens do not spell it.
    """

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = encoder(a_path, special=False), SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)
        self.joins_words = any(re.search("[^▁]▁", p) for p in pieces)
        #: Every A id, then every B id, with each mark that can follow.
        self.texts = [f"{i}{mark}" for sizes in (self.a.sizes, self.b_sizes) for i in range(len(sizes)) for mark in ",|;"]
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def _learn(self, words: set[str]) -> None:
        """Align new words; those without white space but their first character share a line."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        words = {w for w in words if w not in self.known}
        met = [w for w in words if w in self.older]
        self.known.update((w, self.older[w]) for w in met)
        words.difference_update(met)
        plain = [w for w in words if w[:1] == " " and w[1:2].strip() and w[-1:].strip()]
        lines = [plain[i:i + WORDS_PER_LINE] for i in range(0, len(plain), WORDS_PER_LINE)]
        for line in [*lines, *([w] for w in words.difference(plain))]:
            self._learn_line(line)

    def _learn_line(self, line: list[str]) -> None:
        text = "".join(line)
        a_ids, b_ids = self.a.encode([text])[0].astype(np.int64), np.array(self.b.encode(text[1:]), np.int64)
        if b"".join(map(self.b_bytes.__getitem__, b_ids.tolist())) != text.encode():
            for word in line:
                if len(line) > 1:
                    self._learn_line([word])
                else:
                    self.known[word] = None
            return
        a_ends, b_ends = np.cumsum(self.a.sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_starts, b_starts = a_ends - self.a.sizes[a_ids], b_ends - self.b_sizes[b_ids]
        starts, ends, ids = np.append(a_starts, b_starts), np.append(a_ends, b_ends), np.append(a_ids, b_ids)
        is_b = np.arange(len(ids)) >= len(a_ids)
        order = np.lexsort((is_b, starts))
        group = np.empty(len(ids), np.int64)
        group[order] = coalesce(starts[order], ends[order])
        order = np.lexsort((starts, is_b, group))
        after = np.append(order[1:], order[0])
        marks = np.where(group[order] != group[after], 2, is_b[after] & ~is_b[order])
        marks[-1] = 2  # the mark behind a token: "," between tokens of one side, "|" before the B tokens, ";" at a group's end
        numbers = 3 * ids[order] + marks
        texts = np.where(is_b[order], numbers + 3 * len(self.a.sizes), numbers).tolist()
        texts = list(map(self.texts.__getitem__, texts))
        a_met, b_met = overlaps(a_starts, a_ends, b_starts, b_ends)
        together = a_ends[a_met] == b_ends[b_met]
        links = np.stack((a_ids[a_met[together]], b_ids[b_met[together]]), axis=1).astype(np.int32).tobytes()
        # Where each word's part of the line's text, links, tokens and overlaps begins and ends.
        word_ends = np.cumsum([len(w.encode()) for w in line])
        a_cuts, b_cuts, met_cuts, link_cuts = (np.append(0, np.searchsorted(e, word_ends, side="right")) for e in (a_ends, b_ends, a_ends[a_met], a_ends[a_met[together]]))
        text_cuts = np.append(0, np.cumsum(list(map(len, texts))))[a_cuts + b_cuts].tolist()
        text, link_cuts = "".join(texts), (8 * link_cuts).tolist()
        self.known.update(zip(line, zip([text[i:j] for i, j in pairwise(text_cuts)], [links[i:j] for i, j in pairwise(link_cuts)],
                                        *(np.diff(c).tolist() for c in (a_cuts, b_cuts, met_cuts)), strict=True), strict=True))

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """One row per text, as :func:`align_tokens` describes them."""
        split = []
        for text in texts:
            words = [text] if self.joins_words or not text else split_words(text)
            if len(words) > 1 and words[-1] == " ":  # alone, a last space would be no text behind a space
                words[-2:] = [words[-2] + " "]
            split.append([" " + words[0], *words[1:]] if text else [])
        self._learn({w for words in split for w in words})
        rows = []
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if not found or None in found:
                rows.append((0, 0, 0, 0, "", [], []))
                continue
            groups, links, a, b, met = zip(*found, strict=True)
            linked = np.frombuffer(b"".join(links), np.int32).reshape(-1, 2)
            groups = "".join(groups)[:-1]
            rows.append((sum(a), sum(b), groups.count(";") + 1, sum(met), groups, linked[:, 0], linked[:, 1]))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), ALIGNED, strict=True)], schema=ALIGNED)


@cache
def aligner(a_path: str, b_path: str) -> Aligner:
    """The process's aligner for two tokenizer files."""
    return Aligner(a_path, b_path)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens that a byte-level tokenizer (A) and a SentencePiece model (B) make of each text.

    Both read the text behind one space. All tokens are put in order of their first
    byte, and a group ends wherever a token starts at the furthest byte reached so far; within a
    group, tokens that share bytes overlap, and those of them that end at the same byte are linked.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_overlaps``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2``) and the linked ids, side by side in ``link_a`` and ``link_b``. Null and empty texts, and
    texts that the tokens do not spell byte by byte, have no tokens. Strings of special tokens are plain text. Repeated
    rows are aligned like any others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, len(rows), TEXTS_AT_ONCE):
                some = rows.slice(at, TEXTS_AT_ONCE)
                found = aligner(a_path, b_path).align([t or "" for t in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([some.column(0), *found.columns], names=["doc_id", *ALIGNED.names])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_overlaps long, "
                                "groups string, link_a array<int>, link_b array<int>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all documents join each A id to each B id: ``a_id``, ``b_id``, ``n_links``."""
    return (aligned.select(F.explode(F.arrays_zip("link_a", "link_b")).alias("link"))
            .groupBy(F.col("link.link_a").alias("a_id"), F.col("link.link_b").alias("b_id")).agg(F.count(F.lit(1)).alias("n_links")))


def link_support(link_a: Column, link_b: Column, counts: DataFrame) -> Column:
    """How well each document's links agree with :func:`link_counts` of all documents.

    A structure of ``n_best``, the links whose pair is the most frequent one of its B id
    (ties included), and ``count_sum``, the sum of the links' counts.

    Of two tokens that end together one is the end of the other, so the different pairs number at
    most about the bytes of both vocabularies, however large the corpus; every task gets them all.
    """
    table = counts.toPandas().sort_values(["a_id", "b_id"])
    keys = table.a_id.to_numpy(np.int64) << 32 | table.b_id.to_numpy(np.int64)
    number = table.n_links.to_numpy(np.int64)
    best = number == table.groupby("b_id").n_links.transform("max").to_numpy()

    def sums(a: pa.Array, b: pa.Array) -> list[np.ndarray]:
        sizes = a.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        at, ends = np.searchsorted(keys, a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy()), np.cumsum(sizes)
        totals = [np.append(0, np.cumsum(values[at], dtype=np.int64)) for values in (best, number)]
        return [t[ends] - t[ends - sizes] for t in totals]

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def support(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [sums(a.slice(i, TEXTS_AT_ONCE), b.slice(i, TEXTS_AT_ONCE)) for i in range(0, len(a), TEXTS_AT_ONCE)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["n_best", "count_sum"])
    return support(link_a, link_b)
