"""Near-duplicates by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.common import WORD_PATTERN, components, materialise, row_key, take_rows

WORDS = re.compile(WORD_PATTERN.encode())
#: Fingerprints in a tile at most, about; a pair of tiles is compared as one matrix.
TILE_ROWS = 1024
#: A fingerprint is cut into so many equal parts whose bits are counted.
PARTS = 4


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text as an unsigned 64-bit number: a bit is set if over half the shingles' hashes set it."""
    words = WORDS.findall((text or "").encode().lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, view = xxhash.xxh64_intdigest, memoryview(line)
    hashes = np.fromiter((digest(view[a:b], seed) for a, b in zip(starts, ends, strict=False)), np.uint64, len(ends))
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):  # a very long text is counted in parts
        bits = np.unpackbits(hashes[at:at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """:func:`text_fingerprint` of a column, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))
    return simhash(text)


def _nearby(radius: int) -> list[tuple[int, ...]]:
    """Differences of part counts that fingerprints within ``radius`` can have, one of each opposite pair."""
    steps = [d for d in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, d)) <= radius]
    return [d for d in steps if d >= (0,) * PARTS]


def _compare(radius: int):
    def link(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        """Links that connect what lies within the radius: a star per group, not every pair."""
        left, right = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
        low_a, low_b = a.copy(), b.copy()
        while len(left):
            before = low_a.copy(), low_b.copy()
            np.minimum.at(low_a, left, low_b[right])
            np.minimum.at(low_b, right, low_a[left])
            if np.array_equal(before[0], low_a) and np.array_equal(before[1], low_b):
                break
        links = pd.DataFrame({"a": np.concatenate((a, b)), "b": np.concatenate((low_a, low_b))})
        return links[links.a != links.b].drop_duplicates()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [link(np.asarray(a), np.asarray(b)) for a, b in zip(frame.left, frame.right, strict=True)]
            if found:
                yield pd.concat(found)
    return compare


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``fingerprint`` within ``radius`` bits.

    Fingerprints with the same population counts of their parts form a cell, and a
    cell is cut into tiles. Tile pairs whose counts differ beyond the radius are
    skipped; all others are compared in full, by exclusive-or and bit counts.
    """
    shift = 64 // PARTS
    mask = F.lit((1 << shift) - 1)
    counts = F.array(*[F.bit_count(F.shiftrightunsigned("fingerprint", i * shift).bitwiseAND(mask)) for i in range(PARTS)])
    rows = distinct.select("fingerprint", counts.alias("cell"))
    # At most 17 ** 4 cells exist, whatever the number of fingerprints.
    sizes = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(TILE_ROWS)).alias("tiles"))
    tiles = (rows.join(F.broadcast(sizes), "cell")
             .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
             .agg(F.collect_list("fingerprint").alias("values")))
    tiles = materialise(tiles, "fingerprint-tiles")
    near = F.array(*[F.struct(F.lit(i).alias("step"), F.array(*[F.col("cell")[k] + F.lit(d[k]) for k in range(PARTS)]).alias("cell"))
                     for i, d in enumerate(_nearby(radius))])
    left = tiles.select(F.explode(near).alias("near"), F.col("tile").alias("left_tile"), F.col("values").alias("left"))
    right = tiles.select(F.col("cell").alias("right_cell"), F.col("tile").alias("right_tile"), F.col("values").alias("right"))
    own = F.col("near.step") == F.lit(_nearby(radius).index((0,) * PARTS))
    pairs = left.join(right, F.col("near.cell") == F.col("right_cell")).where(~own | (F.col("left_tile") <= F.col("right_tile")))
    return pairs.select("left", "right").mapInPandas(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints link up within ``radius`` bits.

    Words are split at ASCII white space after lower-casing A-Z. A text of fewer
    words than a shingle is one shingle; one without words, null included, has
    fingerprint zero and links like any other. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the
    smallest id reachable, null ids aside), ``root`` (the group's smallest
    fingerprint, as a number) and ``row_key``. No rows give no rows.
    """
    rows = materialise(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint"),
                                   row_key(F.col(id_col), F.col(text_col)).alias("row_key")), "fingerprints")
    distinct = materialise(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints-distinct")
    roots = components(near_links(distinct.select("fingerprint"), radius), "fingerprint-links")
    roots = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = materialise(roots.join(least, "root").select("fingerprint", "root", "component_id"), "fingerprint-groups")
    return (rows.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "root", "row_key"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`: the one with the smallest id."""
    found = near_duplicates(docs, shingle_words, radius, id_col, text_col)
    stay = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min("row_key").alias("row_key"))
    return take_rows(docs, stay.select("row_key", F.lit(1).alias("copies")), id_col, text_col)
