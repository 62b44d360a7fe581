"""Mix documents of several sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.common import WORD_PATTERN, materialise, row_key, take_rows

#: Documents of one source fall into strata of similar size, and each stratum into so many slices.
SLICES = 256
STRATA_PER_DOUBLING = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3) -> DataFrame:
    """Share the total size over the sources by weight.

    ``sizes`` has one row per source: ``source`` and ``source_size``. The weights
    are dealt out again and again to the sources in code point order, null last. A
    target stops at ``most_repeats`` times its source's size; what is over goes to
    the others by weight. The targets then are ``min(limit, level * weight)`` for
    one level: sources reach their limit in the order of limit / weight, and
    running sums in that order show how many do.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place - 1, F.lit(len(weights))).cast("int") + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    full = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("left", F.sum("source_size").over(every) - F.coalesce(
        F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    rows = rows.withColumn("open", F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max(F.when(F.col("left") / F.col("open") <= F.col("most") / F.col("weight"), F.col("left") / F.col("open"))).over(every)
    return rows.select("source", "source_size", F.least("most", F.coalesce(level * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3, seed: int = 42) -> DataFrame:
    """Choose how often each document enters the mix.

    Within a source, every document expects ``target / source_size`` copies. These
    are summed up over the documents in order of size, after one random start per
    source, and a document is taken once for each whole number that its own share
    crosses: the expected number rounded down or up. Ordering by size keeps the
    words taken close to the target. Reruns with the same seed agree.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words, null
    text 0), ``source_size``, ``target``, ``copies`` and ``row_key``.
    Documents without words and sources without words take part with size 0. No
    rows give no rows.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
                       F.xxhash64(text_col).alias("text_hash"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
    rows = (rows.withColumn("stratum", F.floor(F.log2(F.col("size") + 1.0) * STRATA_PER_DOUBLING))
            .withColumn("slice", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(SLICES))))
    rows = materialise(rows, "document-sizes")
    cells = rows.groupBy("source", "stratum", "slice").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    # At most SLICES rows for each stratum of a source, however many documents it has.
    in_order = Window.partitionBy("source").orderBy("stratum", "slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = materialise(cells.withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0))), "size-strata")
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    cells = cells.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("stratum").alias("s"), F.col("slice").alias("p"), "before", "source_size", "target",
        start.alias("start"), F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("expected"))
    rows = rows.withColumn("in_cell", F.row_number().over(
        Window.partitionBy("source", "stratum", "slice").orderBy("size", "doc_id", "text_hash")))
    place = F.col("before") + F.col("in_cell")
    copies = (F.floor(F.col("start") + place * F.col("expected")) - F.floor(F.col("start") + (place - 1) * F.col("expected")))
    return (rows.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("stratum") == F.col("s")) & (F.col("slice") == F.col("p")))
            .select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"), "row_key"))


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_sources` takes them."""
    return take_rows(docs, mix_sources(docs, id_col, text_col, source_col, **options), id_col, text_col)
