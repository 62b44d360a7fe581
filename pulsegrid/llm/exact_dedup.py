"""Exact duplicates by an exchange of compressed fingerprints.

Every input partition sends its sorted fingerprints, Golomb-Rice coded, to the
owners of the fingerprint ranges. An owner answers each sender with a bitmap of
the fingerprints that another sender holds too. Only the texts behind marked
fingerprints are shuffled and compared byte by byte, so a corpus without copies
moves a few bytes per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.common import materialise, row_key, take_rows

#: Bits of a fingerprint. False matches only cost a text comparison.
FINGERPRINT_BITS = 48
#: Fingerprints that one owner compares at most, about, if they are spread evenly.
ROWS_PER_OWNER = 2_000_000
SENT = "sender long, owner long, n long, low_bits int, high binary, low binary, repeated binary"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    is_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def rice_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of rising whole numbers: low bits per gap, unary high parts, low parts."""
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    low_bits = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    ends = np.cumsum((gaps >> np.uint64(low_bits)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = (gaps[:, None] >> shifts & np.uint64(1)).astype(np.uint8)
    return low_bits, np.packbits(unary).tobytes(), np.packbits(low).tobytes()


def rice_decode(n: int, low_bits: int, high: bytes, low: bytes) -> np.ndarray:
    """The values that :func:`rice_encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:n]
    gaps = np.diff(ends, prepend=-1) - 1 << low_bits
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=n * low_bits).reshape(n, low_bits)
    return np.cumsum(gaps + bits @ (1 << np.arange(low_bits, dtype=np.int64)))


def _send(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        if not parts:
            return
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        width = -(-(1 << FINGERPRINT_BITS) // owners)
        sender = TaskContext.get().partitionId()
        cuts = np.flatnonzero(np.diff(values // width, prepend=-1))
        rows = []
        for lo, hi in zip(cuts, [*cuts[1:], len(values)], strict=True):
            owner = int(values[lo] // width)
            low_bits, high, low = rice_encode(values[lo:hi] - owner * width)
            rows.append({"sender": sender, "owner": owner, "n": int(hi - lo), "low_bits": low_bits, "high": high,
                         "low": low, "repeated": np.packbits(counts[lo:hi] > 1).tobytes()})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("sender", pa.int64()), ("owner", pa.int64()), ("n", pa.int64()), ("low_bits", pa.int32()),
                ("high", pa.binary()), ("low", pa.binary()), ("repeated", pa.binary())]))
    return send


def _answer(sent: pd.DataFrame) -> pd.DataFrame:
    """One owner's bitmaps: for each sender, which of its fingerprints another sender holds."""
    values = [rice_decode(*r) for r in zip(sent.n, sent.low_bits, sent.high, sent.low, strict=True)]
    _, place, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = np.split(counts[place] > 1, np.cumsum(sent.n)[:-1])
    return pd.DataFrame({"sender": sent.sender, "owner": sent.owner, "shared": [np.packbits(x).tobytes() for x in shared]})


def _suspects(owners: int):
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                marks = np.frombuffer(r.shared, np.uint8) | np.frombuffer(r.repeated, np.uint8)
                values = rice_decode(r.n, r.low_bits, r.high, r.low)
                yield pd.DataFrame({"fingerprint": values[np.unpackbits(marks, count=r.n) > 0] + r.owner * width})
    return suspects


def shared_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of the single column ``fingerprint`` that stand in two rows or more."""
    owners = max(1, -(-fingerprints.count() // ROWS_PER_OWNER),
                 int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sent = materialise(fingerprints.select("fingerprint").mapInArrow(_send(owners), SENT), "fingerprints-sent")
    answers = sent.groupBy("owner").applyInPandas(_answer, "sender long, owner long, shared binary")
    marked = sent.join(answers, ["sender", "owner"]).mapInPandas(_suspects(owners), "fingerprint long")
    return materialise(marked.distinct(), "fingerprints-shared")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for each document whether it stays among documents of equal text.

    Texts are equal when their bytes are, after lower-casing A-Z; null counts as
    empty. Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id
    among equal texts), ``group_size``, ``kept``, ``text_sha256`` (hexadecimal, of
    the lower-cased bytes) and ``row_key``. Rows that repeat id and text are all
    marked kept and share their ``row_key``. A null id loses to any other id. No
    rows give no rows; other columns are ignored.
    """
    digest = F.unhex(F.sha2(lower_ascii(F.col(text_col)), 256))
    as_number = F.conv(F.substring(F.hex("digest"), 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")
    rows = materialise(docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest"),
                                   row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
                       .withColumn("fingerprint", as_number), "text-digests")
    suspects = shared_fingerprints(rows)
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), digest.alias("digest"))
             .select("doc_id", "text", "digest", as_number.alias("fingerprint"))
             .join(suspects, "fingerprint", "left_semi"))
    groups = (texts.groupBy(lower_ascii(F.col("text")).alias("lowered"))
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.unhex(F.sha2("lowered", 256)).alias("digest"), "keep_id", "group_size"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(groups, "digest", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "row_key"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text: the one with the largest id, in its own spelling."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select("row_key").distinct()
    return take_rows(docs, kept.withColumn("copies", F.lit(1)), id_col, text_col)
