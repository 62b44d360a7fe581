"""Remove long strings that occur more than once in a corpus, with suffix arrays.

Every string of the given length holds one anchor: its substring of least hash,
about a third as long. Equal strings have equal anchors at the same place, so only
the surroundings of anchors that repeat can hold repeated strings. Anchors are
counted over the corpus; surroundings that differ although their anchor repeats are
brought together and compared by a suffix array. Where an anchor has too many
surroundings for one array, they are cut into shorter ones whose strings hold the
anchor at nearly the same place. These share a longer core, which becomes their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.common import materialise

#: Bytes of surroundings in one suffix array, about. Sorting takes some hundred times as much memory.
ARRAY_BYTES = 400_000


def anchor_size(length: int) -> int:
    """Bytes of an anchor in strings of ``length`` bytes: a power of two."""
    return 1 << max(1, length // 3).bit_length() - 1


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings that share an anchor, the anchor's place and its hash, in order."""
    strings = len(text) - length + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < anchor_size(length):
        hashes = (hashes[:-size] * np.uint64(0xD6E8FEB86659FD93 + 2 * size)) ^ (hashes[size:] + (hashes[:-size] >> np.uint64(32)))
        size *= 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    width = length - anchor_size(length) + 1
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the first place
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:strings], least[width - size:width - size + strings])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.append(first[1:], strings) - 1, place[first], hashes[place[first]]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes, by two-stage sorting.

    Only the suffixes smaller than their successors are sorted directly. Every other
    suffix follows from the place of its successor, in one pass over the buckets of
    first bytes: those with a smaller second byte first, then runs of one byte by
    their length. Suffixes that agree in their first ``depth`` bytes stand together.
    """
    n = len(text)
    strings = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.zeros(depth, np.uint8))), depth)
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    turns = np.flatnonzero(step)
    to_turn = turns[np.searchsorted(turns, np.arange(n))]
    small = step[to_turn] > 0
    run = to_turn - np.arange(n)  # equal bytes that follow
    direct = np.flatnonzero(small)
    heads = np.ascontiguousarray(strings[direct]).view(f"S{depth}").ravel()
    order = np.argsort(heads)
    heads = heads[order]
    begins = np.concatenate((np.ones(min(1, len(heads)), bool), heads[1:] != heads[:-1]))
    group = np.zeros(len(direct), np.int64)  # place among the directly sorted, the same for equal heads
    group[order] = np.maximum.accumulate(np.where(begins, np.arange(len(heads)), 0))
    rank = np.zeros(n + 1, np.int64)  # the empty suffix is the smallest
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    smaller = np.bincount(text[direct], minlength=256)
    before = np.cumsum(smaller) - smaller  # directly sorted suffixes with a smaller first byte
    byte = text[direct]
    rank[direct] = 1 + ends[byte] - smaller[byte] + group - before[byte]
    induced = np.flatnonzero(~small)
    induced = induced[np.lexsort((run[induced], text[induced]))]
    cuts = np.flatnonzero(np.diff(text[induced].astype(np.int64) * (n + 1) + run[induced], prepend=-1))
    filled = ends - counts
    for lo, hi in zip(cuts, np.append(cuts[1:], len(induced)), strict=True):
        some = induced[lo:hi]
        after = rank[some + 1]
        order = np.argsort(after, kind="stable")
        ties = np.diff(after[order], prepend=-1) != 0
        c = text[some[0]]
        rank[some[order]] = 1 + filled[c] + np.maximum.accumulate(np.where(ties, np.arange(len(some)), 0))
        filled[c] += len(some)
    return np.argsort(rank[:n], kind="stable")


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` bytes also begin at another of them."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_order(text, length)
    order = order[wanted[order]]
    eight = np.ndarray(max(0, len(text) - 7), np.uint64, text.tobytes(), strides=(1,))  # the bytes from each place on
    same = np.arange(len(order) - 1)  # neighbours whose common prefix is long enough so far
    for at in [*range(0, length - 7, 8), length - 8]:
        same = same[eight[order[same] + at] == eight[order[same + 1] + at]]
    return np.unique(np.concatenate((order[same], order[same + 1])))


def _find_anchors(length: int):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, around = [], []
            for text in frame.text:
                raw = text.encode()
                found.append(anchors(raw, length))
                around += [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(found[-1][0].tolist(), (found[-1][1] + length).tolist(), strict=True)]
            first, last, place, hashes = map(np.concatenate, zip(*found, strict=True))
            yield pd.DataFrame({"key": np.repeat(frame.key.to_numpy(), [len(f[0]) for f in found]), "first": first, "last": last, "at": place - first,
                                "anchor": hashes.view(np.int64), "around": np.array(around, np.uint64).view(np.int64)})
    return find


def _cut_out(length: int):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text, places in zip(frame.key, frame.text, frame.places, strict=True):
                raw = text.encode()
                rows += [(p["anchor"], key, p["first"], p["last"], p["at"], raw[p["first"]:p["last"] + length]) for p in places]
            yield pd.DataFrame(rows, columns=["anchor", "key", "first", "last", "at", "bytes"])
    return cut


def _lengthen_anchors(length: int, width: int):
    """Cut surroundings so that the anchor has at most ``width`` places in the strings of each part."""
    def lengthen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for r in frame.itertuples():
                least = r.at - (r.last - r.first)  # the anchor's place in the last string; in the first it is r.at
                for low in range(least - least % width, r.at + 1, width):
                    begin, end = r.at - min(r.at, low + width - 1), r.at - max(least, low)
                    core, part = r.bytes[r.at - low:r.at - low - width + 1 + length], r.bytes[begin:end + length]
                    rows.append((_signed(xxhash.xxh3_64_intdigest(core, low)), _signed(xxhash.xxh3_64_intdigest(part)),
                                 r.key, r.first + begin, r.first + end, r.at - begin, part))
            yield pd.DataFrame(rows, columns=["anchor", "around", "key", "first", "last", "at", "bytes"])
    return lengthen


def _signed(number: int) -> int:
    return number - (number >> 63 << 64)


def _compare(length: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group.bytes.map(len).to_numpy()
        ends = np.cumsum(sizes)
        text = np.frombuffer(b"".join(group.bytes), np.uint8)
        begins = ends - sizes
        number = sizes - length + 1
        starts = np.repeat(begins, number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        found = repeated_starts(text, starts, length)
        piece = np.searchsorted(ends, found, side="right")
        place = found - begins[piece] + group["first"].to_numpy()[piece]
        cuts = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
        last = np.append(cuts[1:], len(found))[:len(cuts)] - 1  # none if nothing repeats
        return pd.DataFrame({"key": group.key.to_numpy()[piece[cuts]], "first": place[cuts], "last": place[last]})
    return compare


def _remove(length: int):
    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text, places in zip(frame.doc_id, frame.text, frame.places, strict=True):
                raw, kept, end, spans, removed = text.encode(), [], 0, 0, 0
                for first, last in sorted((p["first"], p["last"]) for p in places) if places is not None else ():
                    if first > end or not spans:
                        kept.append(raw[end:first])
                        spans += 1
                        end = first
                    removed += max(0, last + length - end)
                    end = max(end, last + length)
                kept.append(raw[end:])
                rows.append((doc, len(raw), removed, spans, b"".join(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return remove


def _meet(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places whose surroundings occur again, and one of each of the surroundings whose anchor has others too."""
    anchor = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("differ")).where("n > 1")
    again = materialise(found.join(anchor.drop("n"), "anchor"), "repeated-anchors")
    place = F.struct(*[c for c in found.columns if c not in ("anchor", "around")])
    kinds = materialise(again.where("differ").groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")), "surroundings")
    alike = again.where("not differ").drop("differ").unionByName(
        again.where("differ").drop("differ").join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi"))
    return alike.select("key", "first", "last"), kinds.select("anchor", "one.*")


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    The other start may be in the same text, and the two may overlap. Strings never
    cross texts and are judged on the input. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept`` (the bytes that stay). Null texts are empty; repeated rows remove each
    other. No rows give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col), text, F.length(text)).alias("key"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = materialise(rows.select("key", "text").mapInPandas(_find_anchors(length), "key long, first int, last int, at int, anchor long, around long"), "anchors")
    # Equal surroundings are all repeats. Of each, one goes on to meet the others that share its anchor.
    repeats, unlike = _meet(found)
    unlike = unlike.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last", "at")).alias("places"))
    place = "key long, first int, last int, at int, bytes binary"
    pieces = materialise(rows.dropDuplicates(["key"]).select("key", "text").join(unlike, "key")
                         .mapInPandas(_cut_out(length), f"anchor long, {place}"), "pieces")
    width = length - anchor_size(length) + 1
    while True:
        sizes = pieces.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("size"))
        # Few anchors can have this much each.
        common = materialise(sizes.where(F.col("size") > ARRAY_BYTES).select("anchor"), "common-anchors")
        rest = pieces.join(F.broadcast(common), "anchor", "left_anti")
        size = rest.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]
        repeats = repeats.unionByName(rest.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(size // ARRAY_BYTES + 1)).alias("part"))
                                      .applyInPandas(_compare(length), "key long, first int, last int"))
        if common.isEmpty():
            break
        width = -(-width // 4)  # at 1, a core is a whole string and has no others
        cut = pieces.join(F.broadcast(common), "anchor").mapInPandas(_lengthen_anchors(length, width), f"anchor long, around long, {place}")
        alike, pieces = _meet(materialise(cut, "longer-anchors"))
        repeats = repeats.unionByName(alike)
    places = (repeats.distinct()
              .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("places")))
    return (rows.join(materialise(places, "repeats"), "key", "left").select("doc_id", "text", "places")
            .mapInPandas(_remove(length), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))

