"""From raw documents to training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.llm import exact_dedup, mixing, packing, simhash, toxicity
from pulsegrid.llm.common import materialise
from pulsegrid.llm.queries import tokenizer_path, toxicity_labels
from pulsegrid.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects. It learns from the ``labels`` table."""
    return toxicity.drop_toxic(docs, toxicity_labels(spark, base_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text, whatever the case of A-Z."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of SimHash fingerprints linked at two differing bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents of each source, some repeatedly, until the sources have their target shares."""
    return mixing.repeat_by_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 2048."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [("toxicity", remove_toxic), ("exact dedup", remove_copies), ("near dedup", remove_near_copies),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
