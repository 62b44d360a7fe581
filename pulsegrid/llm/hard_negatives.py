"""Hard negatives: vectors of another label that score close to an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.common import materialise

#: Vectors in a shard and anchors in a block at most, about; a tile multiplies one of each, so many anchors at a time.
SHARD_ROWS = 16_384
BLOCK_ROWS = 32_768
ANCHORS_AT_ONCE = 256
SCORED = "anchor_id long, less long, is_negative boolean, vec_id long"
WINDOWS = "positives array<struct<vec_id: long, score: long>>"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _first(wanted: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest of the wanted scores, ties to the earlier place."""
    places = np.flatnonzero(wanted)
    if len(places) > k:
        found = scores[places]
        least = np.partition(found, len(found) - k)[len(found) - k]
        above = places[found > least]
        places = np.append(above, places[found == least][:k - len(above)])
    return places


def window(positive_score: int, least: int, most: int) -> tuple[int, int]:
    """The lowest and the highest whole score between ``least`` and ``most`` percent of a positive's."""
    return -(-least * positive_score // 100), most * positive_score // 100


def _score_tiles(anchors: DataFrame, vectors: DataFrame, choose) -> DataFrame:
    """Score every anchor with every other vector, tile by tile, and keep what ``choose`` names.

    ``choose`` takes an anchor's row, and the scores and labels of a shard, and
    yields places with whether they are negatives.
    """
    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            right = right.sort_by("vec_id")  # so that equal scores stand in order of id
            ids, labels, held = right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"])
            for start in range(0, len(left), ANCHORS_AT_ONCE):
                some = left.slice(start, ANCHORS_AT_ONCE)
                asked = _matrix(some["vector"])
                width = min(asked.shape[1], held.shape[1])
                exact = float(np.abs(asked).max(initial=0)) * float(np.abs(held).max(initial=0)) * width < 2 ** 53
                kind = np.float64 if exact else np.int64
                products = (asked[:, :width].astype(kind) @ held[:, :width].astype(kind).T).astype(np.int64)
                for anchor, scores in zip(some.drop_columns("vector").to_pylist(), products, strict=True):
                    for places, negative in choose(anchor, scores, labels, ids != anchor["vec_id"]):
                        rows.append((np.full(len(places), anchor["vec_id"]), -scores[places], np.full(len(places), negative), ids[places]))
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)] or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64())
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor_id", "less", "is_negative", "vec_id"])

    shards = max(-(-vectors.count() // SHARD_ROWS), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = max(1, -(-anchors.count() // BLOCK_ROWS))

    def place(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")

    def each(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    left = anchors.withColumn("_block", place(blocks)).withColumn("_shard", each(shards))
    right = vectors.withColumn("_shard", place(shards)).withColumn("_block", each(blocks))
    return left.groupBy("_shard", "_block").cogroup(right.groupBy("_shard", "_block")).applyInArrow(tile, SCORED)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels within a window of scores.

    Both inputs have ``vec_id`` (long), ``label`` and ``vector`` (array of long). A
    row's score is its inner product with the anchor. Higher scores come first, ties
    by the smaller id. An anchor's positives are its first rows of the same label, itself left
    out; a negative of a positive scores ``least`` to ``most`` percent of it.

    First every shard of vectors names its own best positives, and their windows are set. Then every shard
    names the pairs that could be among the first of a window, so what is shuffled does not grow
    with the rows of a label. These go to the anchor's partition, sorted by (anchor, falling
    score, id), and are read there as a stream: a positive opens its window, later rows fill it, and nothing of an
    anchor is held but its positives.

    Rows that repeat an id count once, with the smallest label and vector. Null ids,
    labels and vectors take no part; shorter vectors are filled with zeros. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    def once(df: DataFrame, name: str) -> DataFrame:
        rows = df.where("vec_id is not null and label is not null and vector is not null")
        return materialise(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), name)

    held, asked = once(vectors, "vectors"), once(anchors, "anchors")

    def nearest(anchor, scores, labels, others):
        yield _first(others & (labels == anchor["label"]), scores, positives), False

    best = _score_tiles(asked, held, nearest).withColumn(
        "place", F.row_number().over(Window.partitionBy("anchor_id").orderBy("less", "vec_id"))).where(F.col("place") <= positives)
    best = materialise(best, "positives")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(-F.col("less")).alias("positive_scores"))

    def in_windows(anchor, scores, labels, others):
        others = others & (labels != anchor["label"])
        chosen = [_first(others & (scores >= low) & (scores <= high), scores, negatives)
                  for low, high in (window(s, least, most) for s in set(anchor["positive_scores"]))]
        yield np.unique(np.concatenate(chosen)), True

    pairs = _score_tiles(asked.join(windows, "vec_id"), held, in_windows).unionByName(best.drop("place"))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        now, opened = None, []
        for batch in batches:
            rows = []
            for anchor, less, is_negative, vec in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != now:
                    now, opened = anchor, []
                if not is_negative:
                    opened.append([vec, -less, *window(-less, least, most), 0])
                    continue
                for positive in opened:
                    if positive[2] <= -less <= positive[3] and positive[4] < negatives:
                        positive[4] += 1
                        rows.append((anchor, positive[0], positive[4], vec, positive[1], -less))
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    # At equal scores positives come first: a score of zero lies in its own window.
    return (pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", "less", "is_negative", "vec_id")
            .mapInArrow(stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
