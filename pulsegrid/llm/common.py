"""Helpers shared by the operators: tables in shared storage, row identity, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.session import run_dir

#: A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs one task and not the steps before it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(row_id: Column, text: Column) -> Column:
    """A non-null key shared by rows that repeat both their id and their text."""
    return F.concat_ws(":", F.coalesce(row_id.cast("string"), F.lit("")), row_id.isNull().cast("string"),
                       F.xxhash64(text).cast("string"), text.isNull().cast("string"))


def take_rows(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` as often as ``chosen`` says.

    ``chosen`` has a :func:`row_key` and a number of ``copies`` per row; the copies
    of repeated rows are added up. Only repeated rows are compared as a whole, and they are
    merged before the shuffle, so a row repeated many times costs one row per task.
    """
    key, copies = "_row_key_to_take", "_copies_to_take"
    keyed = docs.withColumn(key, row_key(docs[id_col], docs[text_col]))
    repeated = materialise(keyed.groupBy(key).count().where("count > 1").select(key), "repeated-rows")
    once = keyed.join(repeated, key, "left_anti")
    if not repeated.isEmpty():
        once = once.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    wanted = (chosen.groupBy(F.col("row_key").alias(key)).agg(F.sum("copies").cast("int").alias(copies))
              .where(F.col(copies) > 0))
    return (once.join(wanted, key).withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies))))
            .drop(key, copies))


def components(links: DataFrame, name: str) -> DataFrame:
    """Connected components of an undirected graph, by alternating star contraction.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Returns
    ``node`` and ``root``, the smallest node that ``node`` reaches; nodes without
    links are absent. Each round rewires links towards the smallest neighbour, so
    the number of rounds grows with the logarithm of the longest chain. Every
    round's links are written to shared storage.
    """
    edges = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), name)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(low.select("a", F.least("a", "low").alias("low")), "a")
                 .where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialise(large.join(low, "a")
                            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                            .select("e.a", "e.b").where("a <> b").distinct(), name)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
