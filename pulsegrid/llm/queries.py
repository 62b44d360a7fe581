"""Queries over a folder of tables: each applies one operator to a whole table.

Every function takes ``(spark, base_dir)`` and reads ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import exact_dedup, hard_negatives, html_text, mixing, packing, secret_scan, simhash, suffix_dedup, token_alignment, topk, toxicity
from pulsegrid.llm.common import materialise
from pulsegrid.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
OTHER_TOKENIZER_FILE = "piece_bpe_32k.model"


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _usable_vector() -> Column:
    return F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by inner product of components in 64ths."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = _read(spark, base_dir, "embeddings").where(_usable_vector()).select("vec_id", parts.alias("vector"))
    return topk.exact_top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_read(spark, base_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, the copy that stays among texts equal but for the case of A-Z."""
    return exact_dedup.exact_duplicates(_read(spark, base_dir, "documents")).drop("row_key")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document enter a mix of all sources with weights 1, 2, 3 in turn."""
    mixed = mixing.mix_sources(_read(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and group of each document, linked at two differing bits or fewer."""
    return simhash.near_duplicates(_read(spark, base_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def toxicity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labels that may be learned from: a fixed quarter is held out, to measure scores on."""
    return _read(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_labels(spark, base_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity_score").alias("score"),
                         F.col("is_toxic").cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _read(spark, base_dir, "pages")
    text = html_text.extract_text(F.col("html"), html_text.tag_costs(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document once all 200-byte strings that occur elsewhere are removed."""
    left = suffix_dedup.remove_repeats(_read(spark, base_dir, "documents"), 200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document's tokens under two tokenizers correspond, and how usual the links are in all documents."""
    aligned = token_alignment.align_tokens(_read(spark, base_dir, "documents"), tokenizer_path(), tokenizer_path(OTHER_TOKENIZER_FILE))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialise(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    support = token_alignment.link_support(F.col("link_a"), F.col("link_b"), token_alignment.link_counts(aligned))
    return (aligned.withColumn("support", support)
            .select("doc_id", "n_a", "n_b", "n_groups", F.size("link_a").cast("long").alias("n_links"), "support.n_best", "support.count_sum",
                    "groups_sha256", "n_overlaps"))


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten hard negatives for each of the five positives of every hundredth vector.

    Every seventh vector has the next label, so that some labels contradict the vectors, as they do in practice.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _read(spark, base_dir, "embeddings").where(_usable_vector()).select("vec_id", label.alias("label"), parts.alias("vector"))
    return hard_negatives.hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds secrets: findings per rule, and all spans with those that the network adds."""
    found = secret_scan.scan_secrets(_read(spark, base_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in secret_scan.KINDS]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, secret_scan.KINDS, strict=True)]
    by_rule = F.filter("spans", lambda s: s["kind"] != secret_scan.ADDED)
    return found.select("doc_id", *counts, F.sha2(joined(by_rule), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
