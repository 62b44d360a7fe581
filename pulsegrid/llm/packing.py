"""Pack tokenised documents into training sequences of one length."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tokens import encoder

#: Rests of documents that are balanced over windows together.
RESTS_PER_GROUP = 2048
TEXTS_AT_ONCE = 500


def balance(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` sets of near-equal total length, by Karmarkar-Karp differencing.

    Every item begins as a partial partition of its own. The two partitions with
    the largest imbalance are merged again and again, the fullest sets of one with
    the emptiest of the other, until one is left. A partition stores its sets that
    hold items, by falling excess over its emptiest set.
    """
    tie = count()
    heap = [(-n, next(tie), [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        met = max(0, len(a) + len(b) - windows)
        both = [(x + y, p + q) for (x, p), (y, q) in zip(a[len(a) - met:], reversed(b[len(b) - met:]), strict=True)]
        sets = sorted(a[:len(a) - met] + b[:len(b) - met] + both, key=lambda s: -s[0])
        if len(sets) == windows and (least := sets[-1][0]):
            sets = [(n - least, items) for n, items in sets]
        heapq.heappush(heap, (-sets[0][0] if len(sets) < windows else sets[-1][0] - sets[0][0], next(tie), sets))
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Deal items to the fewest windows that hold them, as lists of (item, start, length).

    The windows come near-equal from :func:`balance`. What still exceeds the
    capacity is cut off the end of a window's items and moves to windows with room;
    the number of windows is raised until their capacity suffices, so there is room.
    """
    windows = [[(i, 0, lengths[i]) for i in items] for items in balance(lengths, -(-sum(lengths) // capacity))]
    over = []
    for window in windows:
        excess = sum(n for _, _, n in window) - capacity
        while excess > 0:
            item, start, n = window.pop()
            cut = min(n, excess)
            over.append((item, start + n - cut, cut))
            excess -= cut
            if n > cut:
                window.append((item, start, n - cut))
    for window in windows:
        room = capacity - sum(n for _, _, n in window)
        while over and room > 0:
            item, start, n = over.pop()
            window.append((item, start, min(n, room)))
            if n > room:
                over.append((item, start + room, n - room))
            room -= min(n, room)
    return windows


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack every document into sequences of at most ``capacity`` tokens.

    A document is its ids under the tokenizer file, then ``end_id``; a null text is
    empty. Whole multiples of the capacity become sequences of their own, and the
    rests are balanced over shared windows in groups. Each task packs what it reads
    and moves nothing; a repeated task over the same rows gives the same pieces.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, gapless from 0.
    Repeated rows are packed like any others. No rows give no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = count(TaskContext.get().partitionId() << 33)
        rests, pieces = [], []

        def deal_out():
            for window in fill_windows([len(ids) for _, _, ids, _ in rests], capacity):
                sequence, offset = next(sequences), 0
                for item, start, n in window:
                    doc, before, ids, total = rests[item]
                    pieces.append((doc, before + start, n, ids[start:start + n].tobytes(), total, sequence, offset))
                    offset += n
            rests.clear()

        def batch() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*pieces, strict=True)] or [[]] * len(schema)
            pieces.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        schema = None
        for rows in batches:
            schema = schema or pa.schema([("doc_id", rows.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()),
                                          ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                                          ("offset", pa.int64())])
            for at in range(0, len(rows), TEXTS_AT_ONCE):
                some = rows.slice(at, TEXTS_AT_ONCE)
                texts = encoder(tokenizer_path).encode([t or "" for t in some.column(1).to_pylist()])
                for doc, text in zip(some.column(0).to_pylist(), texts, strict=True):
                    ids = np.append(text, np.uint32(end_id)).astype("<u4")
                    whole = len(ids) // capacity * capacity
                    pieces += [(doc, i, capacity, ids[i:i + capacity].tobytes(), len(ids), next(sequences), 0)
                               for i in range(0, whole, capacity)]
                    if whole < len(ids):
                        rests.append((doc, whole, ids[whole:].copy(), len(ids)))
                    if len(rests) == RESTS_PER_GROUP:
                        deal_out()
                yield batch()
        if rests:
            deal_out()
            yield batch()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
